"""Correction of known defects in the landed tables, with a log of every change.

Statuses, payment types and router models that differ from a known value only in case or surrounding white space become
that value, and feedback goes to the client whose visit it rates. The corrected tables are written beside the log; the
landed tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibremart.functions.text import trimmed
from fibremart.sources.schemas import SCHEMAS

KNOWN_VALUES = {
    ("soumissions", "statut"): ("soumis", "planifié", "complété"),
    ("paiements", "type_paiement"): ("initial", "renouvellement"),
    ("boxes", "modele"): ("Huawei HG8245H", "ZTE F609", "Nokia G-240W-A"),
}


def known_value(column: str, known: tuple[str, ...]) -> Column:
    """The known value that ``column`` spells in another way, else the value itself."""
    plain = F.lower(trimmed(column))
    return F.coalesce(*(F.when(plain == F.lower(F.lit(value)), value) for value in known), F.col(column))


def with_corrections(tables: Mapping[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """For each table to correct, the column at fault and all stored rows with its right value as ``_right``."""
    found = {table: (column, tables[table].withColumn("_right", known_value(column, known))) for (table, column), known in KNOWN_VALUES.items()}
    requests = tables["soumissions"].select(F.col("id").alias("soumission_id"), F.col("client_id").alias("_right"))
    visits = tables["installations"].select(F.col("id").alias("installation_id"), "soumission_id").join(requests, "soumission_id")
    rated = visits.groupBy("installation_id").agg(F.min("_right").alias("_right"))
    feedback = tables["feedback"].join(rated, "installation_id", "left")
    found["feedback"] = ("client_id", feedback.withColumn("_right", F.when(F.col("client_id").isNotNull(), F.coalesce("_right", "client_id"))))
    return found


def correct_source_values(spark: SparkSession, tables: Mapping[str, DataFrame], corrected_dir: str) -> DataFrame:
    """Write the corrected tables and the log of changes under ``corrected_dir``, and return the log.

    ``<corrected_dir>/<table>.parquet`` holds every stored row with all other columns unchanged, and
    ``<corrected_dir>/changes`` one row for each stored value that changed. The log is written last, so where it is complete
    the tables are too.
    """
    changes = []
    for table, (column, rows) in with_corrections(tables).items():
        names = [f.name for f in SCHEMAS[table].fields]
        rows.select(*(F.col("_right").alias(c) if c == column else c for c in names)).write.mode("overwrite").parquet(
            f"{corrected_dir}/{table}.parquet")
        changes.append(rows.where(F.col("_right") != F.col(column)).select(
            F.lit(table).alias("table_name"), F.col(names[0]).alias("row_id"), F.lit(column).alias("column_name"),
            F.col(column).alias("old_value"), F.col("_right").alias("new_value")))
    reduce(DataFrame.unionByName, changes).write.mode("overwrite").parquet(f"{corrected_dir}/changes")
    return spark.read.parquet(f"{corrected_dir}/changes")


# What the log of changes holds.
CORRECTIONS_SQL = """
WITH known(t, c, v) AS (VALUES
    ('soumissions', 'statut', 'soumis'), ('soumissions', 'statut', 'planifié'), ('soumissions', 'statut', 'complété'),
    ('paiements', 'type_paiement', 'initial'), ('paiements', 'type_paiement', 'renouvellement'),
    ('boxes', 'modele', 'Huawei HG8245H'), ('boxes', 'modele', 'ZTE F609'), ('boxes', 'modele', 'Nokia G-240W-A')),
stored(t, row_id, old_value) AS (
    SELECT 'soumissions', id, statut FROM soumissions UNION ALL SELECT 'paiements', id, type_paiement FROM paiements
    UNION ALL SELECT 'boxes', numero_serie, modele FROM boxes)
SELECT t AS table_name, row_id, c AS column_name, old_value, v AS new_value
FROM stored JOIN known USING (t) WHERE lower(trim(old_value)) = lower(v) AND old_value <> v
UNION ALL
SELECT 'feedback', f.id, 'client_id', f.client_id, s.client_id
FROM feedback f JOIN installations i ON i.id = f.installation_id JOIN soumissions s ON s.id = i.soumission_id
WHERE f.client_id <> s.client_id
"""
