"""Declared schemas of the eleven operational source tables and the data tests declared on them.

Columns are in DDL order. ``NULLABLE`` lists the columns the DDL allows to be NULL; the
declared not-null *tests* (``NOT_NULL_TESTS``) are narrower than the DDL for a few columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, TS = StringType(), DateType(), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


_STAFF = (("id", S), ("nom", S), ("email", S), ("telephone", S), ("created_at", TS))

SCHEMAS: dict[str, StructType] = {
    "agents": _schema(*_STAFF),
    "techniciens": _schema(*_STAFF),
    "abonnes": _schema(
        ("id", S), ("agent_id", S), ("box_id", S), ("nom", S), ("prenom", S), ("email", S),
        ("telephone", S), ("adresse", S), ("latitude", DoubleType()), ("longitude", DoubleType()),
        ("created_at", TS),
    ),
    "forfaits": _schema(("id", LongType()), ("nom", S), ("prix_mensuel", IntegerType())),
    "soumissions": _schema(("id", S), ("client_id", S), ("date_soumission", D), ("statut", S)),
    "installations": _schema(
        ("id", S), ("soumission_id", S), ("date_planifiee", D), ("date_realisation", D), ("date_appel", D)
    ),
    "installation_techniciens": _schema(("installation_id", S), ("technicien_id", S)),
    "boxes": _schema(
        ("numero_serie", S), ("client_id", S), ("modele", S), ("date_fabrication", D), ("wifi_ssid", S)
    ),
    "abonnements": _schema(
        ("id", S), ("client_id", S), ("forfait_id", LongType()), ("installation_id", S),
        ("date_debut", D), ("date_fin", D), ("duree_renouvellement", IntegerType()),
    ),
    "paiements": _schema(
        ("id", S), ("client_id", S), ("abonnement_id", S), ("montant", IntegerType()),
        ("type_paiement", S), ("date_paiement", D),
    ),
    "feedback": _schema(
        ("id", S), ("client_id", S), ("installation_id", S), ("satisfaction_produit", ShortType()),
        ("note_techniciens", ShortType()), ("commentaires", S), ("date_soumission", D),
    ),
}

# Tables in load order: parents before children.
SOURCE_TABLES = (
    "agents", "techniciens", "abonnes", "forfaits", "soumissions", "installations",
    "installation_techniciens", "boxes", "abonnements", "paiements", "feedback",
)

# Columns the DDL allows to be NULL.
NULLABLE: dict[str, tuple[str, ...]] = {
    "abonnes": ("box_id",),
    "installations": ("date_realisation",),
    "paiements": ("abonnement_id",),
    "feedback": ("commentaires",),
}

# Columns the declared not-null tests leave out (the rest of every table is tested).
NOT_NULL_EXEMPT: dict[str, tuple[str, ...]] = {
    "agents": ("telephone",),
    "techniciens": ("telephone",),
    "abonnes": ("box_id", "telephone", "adresse"),
    "installations": ("date_realisation",),
    "boxes": ("wifi_ssid",),
    "paiements": ("abonnement_id",),
    "feedback": ("commentaires",),
}

# Maximum lengths in characters of bounded text columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "agents": {"nom": 255, "email": 255, "telephone": 50},
    "techniciens": {"nom": 255, "email": 255, "telephone": 50},
    "abonnes": {"box_id": 50, "nom": 255, "prenom": 255, "email": 255, "telephone": 50},
    "forfaits": {"nom": 50},
    "boxes": {"numero_serie": 50, "modele": 100, "wifi_ssid": 100},
    "paiements": {"type_paiement": 50},
}

# Declared unique keys (single columns), in declaration order.
UNIQUE_TESTS: tuple[tuple[str, str], ...] = (
    ("agents", "id"), ("agents", "email"),
    ("techniciens", "id"), ("techniciens", "email"),
    ("abonnes", "id"), ("abonnes", "email"),
    ("soumissions", "id"),
    ("installations", "id"),
    ("boxes", "numero_serie"), ("boxes", "client_id"),
    ("abonnements", "id"),
    ("paiements", "id"),
    ("feedback", "id"),
    ("forfaits", "id"),
)
# The crew bridge's composite primary key.
UNIQUE_PAIRS: tuple[tuple[str, tuple[str, str]], ...] = (
    ("installation_techniciens", ("installation_id", "technicien_id")),
)

# Declared relationships: (child table, child column, parent table); parents are keyed on id.
RELATIONSHIP_TESTS: tuple[tuple[str, str, str], ...] = (
    ("abonnes", "agent_id", "agents"),
    ("soumissions", "client_id", "abonnes"),
    ("installations", "soumission_id", "soumissions"),
    ("installation_techniciens", "installation_id", "installations"),
    ("installation_techniciens", "technicien_id", "techniciens"),
    ("boxes", "client_id", "abonnes"),
    ("abonnements", "client_id", "abonnes"),
    ("abonnements", "installation_id", "installations"),
    ("paiements", "client_id", "abonnes"),
    ("paiements", "abonnement_id", "abonnements"),
    ("feedback", "client_id", "abonnes"),
    ("feedback", "installation_id", "installations"),
)

# Declared lists of accepted values.
ACCEPTED_VALUES: tuple[tuple[str, str, tuple], ...] = (
    ("soumissions", "statut", ("soumis", "planifié", "complété")),
    ("abonnements", "duree_renouvellement", (1, 3, 6, 12)),
    ("paiements", "type_paiement", ("initial", "renouvellement")),
    ("forfaits", "nom", ("50 Mbps", "200 Mbps")),
    ("forfaits", "prix_mensuel", (15000, 30000)),
)

# Declared inclusive ranges.
ACCEPTED_RANGES: tuple[tuple[str, str, int, int], ...] = (
    ("feedback", "satisfaction_produit", 1, 5),
    ("feedback", "note_techniciens", 1, 5),
)


def not_null_tests() -> list[tuple[str, str]]:
    """Every (table, column) covered by a declared not-null test, in table and DDL order."""
    out = []
    for table in SOURCE_TABLES:
        exempt = NOT_NULL_EXEMPT.get(table, ())
        out.extend((table, f.name) for f in SCHEMAS[table].fields if f.name not in exempt)
    return out


def required_columns(table: str) -> list[str]:
    """Columns the DDL declares NOT NULL."""
    nullable = NULLABLE.get(table, ())
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]


def key_column(table: str) -> str:
    """First column of a table, used to name a row in reports."""
    return SCHEMAS[table].fields[0].name
