"""Data-quality audits over landed source tables.

Each check returns the offending rows, so an empty result is a pass. The declared checks
(not null, unique, relationships, accepted values and ranges) run every declaration in one
job: the per-table scans are unioned into one stream of (table, column, value) facts that is
aggregated or anti-joined once, instead of one shuffle per declared column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fibremart.functions.dates import business_days_between
from fibremart.operators.joins import broadcast_if_small
from fibremart.sources.schemas import (
    ACCEPTED_RANGES,
    ACCEPTED_VALUES,
    LENGTH_LIMITS,
    RELATIONSHIP_TESTS,
    SCHEMAS,
    UNIQUE_PAIRS,
    UNIQUE_TESTS,
    key_column,
    not_null_tests,
    required_columns,
)

Tables = Mapping[str, DataFrame]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _text(c: F.Column) -> F.Column:
    return c.cast("string")


# --------------------------------------------------------------------------------------------
# Declared checks
# --------------------------------------------------------------------------------------------


def check_not_null(tables: Tables) -> DataFrame:
    """One row per stored row and declared not-null column holding NULL: table_name, column_name, row_id."""
    by_table: dict[str, list[str]] = {}
    for table, column in not_null_tests():
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df = tables[table]
        # One SQL expression per table: the names of the declared columns that are NULL in the row.
        flags = ", ".join(f"CASE WHEN `{c}` IS NULL THEN '{c}' END" for c in columns)
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.explode(F.expr(f"filter(array({flags}), x -> x IS NOT NULL)")).alias("column_name"),
                _text(F.col(key_column(table))).alias("row_id"),
            )
        )
    return _union(parts)


def _facts_per_table(tables: Tables, items: dict[str, list[F.Column]], fields: list[str]) -> DataFrame:
    """One scan per table: each row emits the non-NULL structs of its table's ``items``, exploded."""
    return _union([
        tables[table].select(
            F.explode(F.filter(F.array(*cols), lambda x: x.isNotNull())).alias("_f")
        ).select(*[F.col(f"_f.{f}").alias(f) for f in fields])
        for table, cols in items.items()
    ])


def check_unique(tables: Tables) -> DataFrame:
    """One row per declared key and non-NULL value stored more than once, with its occurrences.

    Each table is scanned once, emitting one (table, key, value) fact per declared key.
    """
    items: dict[str, list[F.Column]] = {}
    for table, column in UNIQUE_TESTS:
        items.setdefault(table, []).append(F.when(F.col(column).isNotNull(), F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _text(F.col(column)).alias("key_value")
        )))
    for table, (a, b) in UNIQUE_PAIRS:
        items.setdefault(table, []).append(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
            F.lit(table).alias("table_name"), F.lit(f"{a},{b}").alias("column_name"),
            F.concat_ws("|", _text(F.col(a)), _text(F.col(b))).alias("key_value"),
        )))
    facts = _facts_per_table(tables, items, ["table_name", "column_name", "key_value"])
    counted = facts.groupBy("table_name", "column_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def check_relationships(tables: Tables) -> DataFrame:
    """One row per declared relationship and non-NULL child key with no parent id, with the child rows holding it.

    Each table is scanned once: child rows emit a fact per declared relationship, parent rows one
    with their id, and the counted facts of one parent and value are then looked at together.
    """
    items: dict[str, list[F.Column]] = {}

    def emit(table: str, column: str, parent: str, declared: str | None) -> None:
        items.setdefault(table, []).append(F.when(F.col(column).isNotNull(), F.struct(
            F.lit(table).alias("table_name"), F.lit(declared).cast("string").alias("column_name"),
            F.lit(parent).alias("parent"), _text(F.col(column)).alias("orphan_value"),
        )))

    for child, column, parent in RELATIONSHIP_TESTS:
        emit(child, column, parent, column)
    for parent in sorted({p for _, _, p in RELATIONSHIP_TESTS}):
        emit(parent, "id", parent, None)
    keys = ["table_name", "column_name", "parent", "orphan_value"]
    counted = _facts_per_table(tables, items, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    known = _any_in_group(F.col("column_name").isNull(), "orphan_value")
    return counted.withColumn("_known", known).where(F.col("column_name").isNotNull() & ~F.col("_known")).select(
        "table_name", "column_name", "orphan_value", "rows"
    )


def _any_in_group(is_parent: F.Column, value: str) -> F.Column:
    """Whether a row for which ``is_parent`` holds shares the row's parent table and value.

    For counted facts only: they have at most one row per declared check for a value, so no group is large.
    """
    return F.bool_or(is_parent).over(Window.partitionBy("parent", value))


def check_accepted_values(tables: Tables) -> DataFrame:
    """One row per declared list and distinct non-NULL value outside it, with its occurrences."""
    facts = _union([
        tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _text(F.col(column)).alias("value")
        )
        for table, column, values in ACCEPTED_VALUES
    ])
    return facts.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def check_accepted_range(tables: Tables) -> DataFrame:
    """One row per stored row and declared range column whose value lies outside the inclusive range."""
    return _union([
        tables[table].where(~F.col(column).between(lo, hi)).select(
            _text(F.col(key_column(table))).alias("id"), F.lit(column).alias("column_name"), F.col(column).alias("value")
        )
        for table, column, lo, hi in ACCEPTED_RANGES
    ])


def declared_tests(spark: SparkSession) -> DataFrame:
    """The 84 declared tests as a small table: table_name, column_name, test."""
    rows = [(t, c, "not_null") for t, c in not_null_tests()]
    rows += [(t, c, "unique") for t, c in UNIQUE_TESTS]
    rows += [(t, c, "relationships") for t, c, _ in RELATIONSHIP_TESTS]
    rows += [(t, c, "accepted_values") for t, c, _ in ACCEPTED_VALUES]
    rows += [(t, c, "accepted_range") for t, c, _, _ in ACCEPTED_RANGES]
    schema = StructType([StructField(n, StringType(), False) for n in ("table_name", "column_name", "test")])
    return spark.createDataFrame(rows, schema)


def quality_report(tables: Tables) -> DataFrame:
    """Failure count of every declared test, passing ones included (always one row per test).

    not_null, relationships and accepted_range count failing stored rows; unique and
    accepted_values count distinct offending values. Each table is scanned once: every row
    emits the facts all its tests need into one stream, which is aggregated once by (test,
    table, column, value). Parent rows emit their ids as facts too, so no join is needed.
    """
    spark = next(iter(tables.values())).sparkSession
    plans: dict[str, list[str]] = {}

    def emit(table: str, cond: str, test: str, column: str, value: str, parent: str | None = None) -> None:
        # Each fact is one SQL CASE expression, so a table's facts are built in a single call.
        parent_sql = f"'{parent}'" if parent else "CAST(NULL AS STRING)"
        plans.setdefault(table, []).append(
            f"CASE WHEN {cond} THEN named_struct('test', '{test}', 'column_name', '{column}', "
            f"'parent', {parent_sql}, 'value', CAST({value} AS STRING)) END"
        )

    for table, column in not_null_tests():
        emit(table, f"`{column}` IS NULL", "not_null", column, "NULL")
    for table, column in UNIQUE_TESTS:
        emit(table, f"`{column}` IS NOT NULL", "unique", column, f"`{column}`")
    for child, column, parent in RELATIONSHIP_TESTS:
        emit(child, f"`{column}` IS NOT NULL", "relationships", column, f"`{column}`", parent)
    for parent in sorted({p for _, _, p in RELATIONSHIP_TESTS}):
        emit(parent, "`id` IS NOT NULL", "parent_id", "id", "`id`", parent)
    for table, column, values in ACCEPTED_VALUES:
        listed = ", ".join(_sql_literal(v) for v in values)
        emit(table, f"`{column}` IS NOT NULL AND `{column}` NOT IN ({listed})", "accepted_values", column, f"`{column}`")
    for table, column, lo, hi in ACCEPTED_RANGES:
        emit(table, f"NOT (`{column}` BETWEEN {lo} AND {hi})", "accepted_range", column, "NULL")

    facts = _union([
        tables[table].select(
            F.lit(table).alias("table_name"),
            F.explode(F.expr(f"filter(array({', '.join(items)}), x -> x IS NOT NULL)")).alias("f"),
        ).select("table_name", "f.*")
        for table, items in plans.items()
    ])
    counted = facts.groupBy("test", "table_name", "column_name", "parent", "value").agg(F.count(F.lit(1)).alias("n"))
    orphan = (F.col("test") == "relationships") & ~F.col("_known")
    failing = counted.withColumn("_known", _any_in_group(F.col("test") == "parent_id", "value"))
    failures = failing.groupBy("test", "table_name", "column_name").agg(
        F.sum(F.when(F.col("test").isin("not_null", "accepted_range") | orphan, F.col("n"))
              .when((F.col("test") == "unique") & (F.col("n") > 1), 1)
              .when(F.col("test") == "accepted_values", 1)
              .otherwise(0)).alias("failures")
    )
    report = F.broadcast(declared_tests(spark)).join(failures, ["table_name", "column_name", "test"], "left")
    return report.select(
        "table_name", "column_name", "test", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )


# --------------------------------------------------------------------------------------------
# Business-rule audits
# --------------------------------------------------------------------------------------------


def audit_installation_dates(
    soumissions: DataFrame, installations: DataFrame,
    planned_window: tuple[int, int] = (2, 7), call_window: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Visits whose planned date is not 2-7 business days after the request, or (when there was a
    call) whose call is not 1-2 business days before the visit; first broken rule only."""
    pairs = installations.join(soumissions.select(F.col("id").alias("_sid"), "date_soumission"),
                               F.col("soumission_id") == F.col("_sid"))
    planned = business_days_between("date_soumission", "date_planifiee")
    call = business_days_between("date_appel", "date_planifiee")
    planned_bad = ~planned.between(*planned_window)
    call_bad = F.col("date_appel").isNotNull() & ~call.between(*call_window)
    scored = pairs.select(
        F.col("id").alias("installation_id"),
        F.when(planned_bad, "planned_window").when(call_bad, "call_window").alias("reason"),
        F.when(planned_bad, planned).when(call_bad, call).alias("business_days"),
    )
    return scored.where(F.col("reason").isNotNull())


def audit_subscription_durations(abonnements: DataFrame, tolerance_days: int = 1) -> DataFrame:
    """Periods whose length differs by more than ``tolerance_days`` from 30 days per month of duration."""
    actual = F.datediff("date_fin", "date_debut")
    expected = F.col("duree_renouvellement") * 30
    return abonnements.where(F.abs(actual - expected) > tolerance_days).select(
        "id", actual.alias("actual_days"), expected.alias("expected_days")
    )


def audit_payment_amounts(
    paiements: DataFrame, abonnements: DataFrame, forfaits: DataFrame, initial_fee: int = 25000
) -> DataFrame:
    """Payments breaking the billing rules: initial fee, renewal = price x months, known type.

    Payments without a period skip the joins, which would send them all to one task.
    """
    periods = abonnements.select(F.col("id").alias("_pid"), "forfait_id", "duree_renouvellement")
    prices = broadcast_if_small(forfaits.select(F.col("id").alias("_plan_id"), "prix_mensuel"))
    payments = paiements.select("id", "abonnement_id", "type_paiement", "montant")
    billed = payments.where(F.col("abonnement_id").isNotNull()).join(periods, F.col("abonnement_id") == F.col("_pid"), "left").join(
        prices, F.col("forfait_id") == F.col("_plan_id"), "left"
    )
    rows = billed.unionByName(payments.where(F.col("abonnement_id").isNull()), allowMissingColumns=True)
    kind, amount = F.col("type_paiement"), F.col("montant")
    product = F.col("prix_mensuel") * F.col("duree_renouvellement")
    missing_terms = F.col("_pid").isNull() | F.col("prix_mensuel").isNull()
    is_initial = F.coalesce(kind == "initial", F.lit(False))
    is_renewal = F.coalesce(kind == "renouvellement", F.lit(False))
    reason = (
        F.when(is_initial, F.when(~F.coalesce(amount == initial_fee, F.lit(False)), "initial_amount"))
        .when(is_renewal, F.when(missing_terms, "renewal_missing_terms")
              .when(~F.coalesce(amount == product, F.lit(False)), "renewal_amount"))
        .otherwise("unknown_type")
    )
    expected = F.when(is_initial, F.lit(initial_fee)).when(is_renewal & ~missing_terms, product)
    return rows.select("id", reason.alias("reason"), "montant", expected.cast("int").alias("expected_amount")).where(
        F.col("reason").isNotNull()
    )


def audit_staff_hire_dates(
    abonnes: DataFrame, agents: DataFrame, crews: DataFrame, installations: DataFrame,
    soumissions: DataFrame, techniciens: DataFrame,
) -> DataFrame:
    """Subscribers signed by an agent hired later, and crew members hired after the visit's request date."""
    agent_hired = broadcast_if_small(agents.select(F.col("id").alias("_aid"), F.to_date("created_at").alias("_hired")))
    signed = abonnes.join(agent_hired, F.col("agent_id") == F.col("_aid")).where(
        F.col("_hired") > F.to_date("created_at")
    ).select(
        F.lit("agent_hired_later").alias("rule"), F.col("id").alias("row_id"), F.col("agent_id").alias("staff_id"),
        F.datediff("_hired", F.to_date("created_at")).alias("days_early"),
    )
    tech_hired = broadcast_if_small(
        techniciens.select(F.col("id").alias("_tid"), F.to_date("created_at").alias("_hired"))
    )
    pairs = crews.where(F.col("installation_id").isNotNull() & F.col("technicien_id").isNotNull()).distinct()
    visits = installations.select(F.col("id").alias("_iid"), "soumission_id")
    requests = soumissions.select(F.col("id").alias("_sid"), "date_soumission")
    crew = (
        pairs.join(visits, F.col("installation_id") == F.col("_iid"))
        .join(requests, F.col("soumission_id") == F.col("_sid"))
        .join(tech_hired, F.col("technicien_id") == F.col("_tid"))
        .where(F.col("_hired") > F.col("date_soumission"))
        .select(
            F.lit("installer_hired_later").alias("rule"), F.col("installation_id").alias("row_id"),
            F.col("technicien_id").alias("staff_id"), F.datediff("_hired", "date_soumission").alias("days_early"),
        )
    )
    return signed.unionByName(crew)


# --------------------------------------------------------------------------------------------
# Source conformance
# --------------------------------------------------------------------------------------------


def rejection_reason(table: str) -> F.Column:
    """First failing check of a row in DDL order ('missing:COL' before 'too_long:COL'), NULL if none."""
    required = set(required_columns(table))
    limits = LENGTH_LIMITS.get(table, {})
    checks = []
    for field in SCHEMAS[table].fields:
        c = F.col(field.name)
        if field.name in required:
            checks.append(F.when(c.isNull(), F.lit(f"missing:{field.name}")))
        if field.name in limits:
            checks.append(F.when(F.length(c) > limits[field.name], F.lit(f"too_long:{field.name}")))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def whole_row(table: str) -> F.Column:
    """All columns of a landed row as JSON, NULLs included, so that a row without an id can be found and mended."""
    return F.to_json(F.struct(*(f.name for f in SCHEMAS[table].fields)), {"ignoreNullFields": "false"}).alias("source_row")


def conform_source(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a landed table into (conformed rows unchanged, rejected rows as table_name, row_id, reason, source_row)."""
    tagged = df.withColumn("_reason", rejection_reason(table))
    conformed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), _text(F.col(key_column(table))).alias("row_id"), F.col("_reason").alias("reason"),
        whole_row(table),
    )
    return conformed, rejected


# --------------------------------------------------------------------------------------------
# KPI alerts
# --------------------------------------------------------------------------------------------

DEFAULT_INSTALLATION_BOUNDS = (
    # (metric, bound, direction): alert when the value is strictly below or above the bound.
    ("completion_rate_percent", 85.0, "below"),
    ("on_time_rate_percent", 80.0, "below"),
    ("failure_rate_percent", 15.0, "above"),
)


def kpi_threshold_alerts(mart: DataFrame, key: str, bounds=DEFAULT_INSTALLATION_BOUNDS) -> DataFrame:
    """Rows of a KPI mart whose metrics cross caller-supplied bounds, one row per (key, metric)."""
    spark = mart.sparkSession
    metrics = sorted({m for m, _, _ in bounds})
    long = mart.select(
        key, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        .alias("_kv")
    ).select(key, "_kv.metric", "_kv.value")
    bound_df = spark.createDataFrame(
        [(m, float(b), d) for m, b, d in bounds],
        StructType([StructField("metric", StringType()), StructField("bound", DoubleType()),
                    StructField("direction", StringType())]),
    )
    joined = long.join(F.broadcast(bound_df), "metric")
    breaks = F.when(F.col("direction") == "below", F.col("value") < F.col("bound")).otherwise(
        F.col("value") > F.col("bound")
    )
    return joined.where(breaks).select(key, "metric", "value", "bound", "direction")



# DuckDB statements for the same checks, generated from the declarations above.
def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _bd_sql(d: str) -> str:
    return f"(5 * floor(({d} - DATE '1970-01-05') / 7) + least(isodow({d}), 5))"


def _bdays_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE "
            f"CAST({_bd_sql(f'greatest({a}, {b})')} - {_bd_sql(f'(least({a}, {b}) - 1)')} AS INTEGER) END")


def _check_not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({key_column(t)} AS VARCHAR) AS row_id "
        f"FROM {t} WHERE {c} IS NULL"
        for t, c in not_null_tests()
    )


def _check_unique_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in UNIQUE_TESTS
    ]
    parts += [
        f"SELECT '{t}', '{a},{b}', CAST({a} AS VARCHAR) || '|' || CAST({b} AS VARCHAR), CAST(count(*) AS BIGINT) "
        f"FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b} HAVING count(*) > 1"
        for t, (a, b) in UNIQUE_PAIRS
    ]
    return "\nUNION ALL\n".join(parts)


def _check_relationships_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{ch}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS orphan_value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {ch} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN "
        f"(SELECT CAST(id AS VARCHAR) FROM {pa} WHERE id IS NOT NULL) GROUP BY {c}"
        for ch, c, pa in RELATIONSHIP_TESTS
    )


def _check_accepted_values_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"({', '.join(_sql_literal(v) for v in values)}) GROUP BY {c}"
        for t, c, values in ACCEPTED_VALUES
    )


def _check_accepted_range_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({key_column(t)} AS VARCHAR) AS id, '{c}' AS column_name, {c} AS value FROM {t} "
        f"WHERE NOT ({c} BETWEEN {lo} AND {hi})"
        for t, c, lo, hi in ACCEPTED_RANGES
    )


def _quality_report_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}"
        for t, c in not_null_tests()
    ]
    parts += [
        f"SELECT '{t}', '{c}', 'unique', CAST((SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1)) AS BIGINT)"
        for t, c in UNIQUE_TESTS
    ]
    parts += [
        f"SELECT '{ch}', '{c}', 'relationships', CAST(count(*) AS BIGINT) FROM {ch} WHERE {c} IS NOT NULL AND "
        f"CAST({c} AS VARCHAR) NOT IN (SELECT CAST(id AS VARCHAR) FROM {pa} WHERE id IS NOT NULL)"
        for ch, c, pa in RELATIONSHIP_TESTS
    ]
    parts += [
        f"SELECT '{t}', '{c}', 'accepted_values', CAST(count(DISTINCT {c}) FILTER (WHERE {c} NOT IN "
        f"({', '.join(_sql_literal(v) for v in values)})) AS BIGINT) FROM {t}"
        for t, c, values in ACCEPTED_VALUES
    ]
    parts += [
        f"SELECT '{t}', '{c}', 'accepted_range', CAST(count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi})) AS BIGINT) "
        f"FROM {t}"
        for t, c, lo, hi in ACCEPTED_RANGES
    ]
    return "\nUNION ALL\n".join(parts)


def rejection_sql_case(t: str) -> str:
    """DuckDB CASE giving the first failing conformance check of a row of table ``t``."""
    required = set(required_columns(t))
    limits = LENGTH_LIMITS.get(t, {})
    whens = []
    for f in SCHEMAS[t].fields:
        if f.name in required:
            whens.append(f"WHEN {f.name} IS NULL THEN 'missing:{f.name}'")
        if f.name in limits:
            whens.append(f"WHEN length({f.name}) > {limits[f.name]} THEN 'too_long:{f.name}'")
    return f"CASE {' '.join(whens)} END"


def _conform_source_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT * FROM (SELECT '{t}' AS table_name, CAST({key_column(t)} AS VARCHAR) AS row_id, "
        f"{rejection_sql_case(t)} AS reason FROM {t}) WHERE reason IS NOT NULL"
        for t in SCHEMAS
    )


CHECK_NOT_NULL_SQL = _check_not_null_sql()
CHECK_UNIQUE_SQL = _check_unique_sql()
CHECK_RELATIONSHIPS_SQL = _check_relationships_sql()
CHECK_ACCEPTED_VALUES_SQL = _check_accepted_values_sql()
CHECK_ACCEPTED_RANGE_SQL = _check_accepted_range_sql()
QUALITY_REPORT_SQL = _quality_report_sql()
CONFORM_SOURCE_SQL = _conform_source_sql()

AUDIT_INSTALLATION_DATES_SQL = f"""
WITH p AS (
  SELECT i.id AS installation_id, {_bdays_sql('s.date_soumission', 'i.date_planifiee')} AS pl,
         CASE WHEN i.date_appel IS NOT NULL THEN {_bdays_sql('i.date_appel', 'i.date_planifiee')} END AS ca
  FROM installations i JOIN soumissions s ON i.soumission_id = s.id
),
r AS (
  SELECT installation_id,
         CASE WHEN NOT (pl BETWEEN 2 AND 7) THEN 'planned_window' WHEN ca IS NOT NULL AND NOT (ca BETWEEN 1 AND 2)
              THEN 'call_window' END AS reason,
         CASE WHEN NOT (pl BETWEEN 2 AND 7) THEN pl WHEN ca IS NOT NULL AND NOT (ca BETWEEN 1 AND 2) THEN ca END
           AS business_days
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

AUDIT_SUBSCRIPTION_DURATIONS_SQL = """
SELECT id, CAST(date_fin - date_debut AS INTEGER) AS actual_days, CAST(30 * duree_renouvellement AS INTEGER) AS expected_days
FROM abonnements WHERE abs((date_fin - date_debut) - 30 * duree_renouvellement) > 1
"""

AUDIT_PAYMENT_AMOUNTS_SQL = """
SELECT * FROM (
  SELECT p.id,
         CASE WHEN p.type_paiement = 'initial' THEN
                CASE WHEN NOT COALESCE(p.montant = 25000, false) THEN 'initial_amount' END
              WHEN p.type_paiement = 'renouvellement' THEN
                CASE WHEN a.id IS NULL OR f.prix_mensuel IS NULL THEN 'renewal_missing_terms'
                     WHEN NOT COALESCE(p.montant = f.prix_mensuel * a.duree_renouvellement, false) THEN 'renewal_amount' END
              ELSE 'unknown_type' END AS reason,
         p.montant,
         CAST(CASE WHEN p.type_paiement = 'initial' THEN 25000
                   WHEN p.type_paiement = 'renouvellement' AND a.id IS NOT NULL AND f.prix_mensuel IS NOT NULL
                   THEN f.prix_mensuel * a.duree_renouvellement END AS INTEGER) AS expected_amount
  FROM paiements p LEFT JOIN abonnements a ON p.abonnement_id = a.id LEFT JOIN forfaits f ON a.forfait_id = f.id
) WHERE reason IS NOT NULL
"""

AUDIT_STAFF_HIRE_DATES_SQL = """
SELECT 'agent_hired_later' AS rule, c.id AS row_id, c.agent_id AS staff_id,
       CAST(CAST(a.created_at AS DATE) - CAST(c.created_at AS DATE) AS INTEGER) AS days_early
FROM abonnes c JOIN agents a ON c.agent_id = a.id
WHERE CAST(a.created_at AS DATE) > CAST(c.created_at AS DATE)
UNION ALL
SELECT 'installer_hired_later', p.installation_id, p.technicien_id,
       CAST(CAST(t.created_at AS DATE) - s.date_soumission AS INTEGER)
FROM (SELECT DISTINCT installation_id, technicien_id FROM installation_techniciens
      WHERE installation_id IS NOT NULL AND technicien_id IS NOT NULL) p
JOIN installations i ON p.installation_id = i.id JOIN soumissions s ON i.soumission_id = s.id
JOIN techniciens t ON p.technicien_id = t.id
WHERE CAST(t.created_at AS DATE) > s.date_soumission
"""


def _kpi_threshold_alerts_sql() -> str:
    from fibremart.operators.marts import FACT_INSTALLATION_EFFICIENCY_SQL

    unions = "\n  UNION ALL\n".join(
        f"  SELECT installation_month, '{m}' AS metric, CAST({m} AS DOUBLE) AS value, CAST({b} AS DOUBLE) AS bound, "
        f"'{d}' AS direction FROM e"
        for m, b, d in DEFAULT_INSTALLATION_BOUNDS
    )
    return f"""
WITH e AS ({FACT_INSTALLATION_EFFICIENCY_SQL}),
l AS (
{unions}
)
SELECT * FROM l WHERE (direction = 'below' AND value < bound) OR (direction = 'above' AND value > bound)
"""


KPI_THRESHOLD_ALERTS_SQL = _kpi_threshold_alerts_sql()


def audit_plan_constraints(abonnements: DataFrame, forfaits: DataFrame) -> DataFrame:
    """Values that break the plan rules: periods on a plan that does not exist, and plan names used twice.

    One row per value: table_name, column_name, violation, value (as text) and rows, the number of
    stored rows that hold it. Names compare exactly; NULLs break neither rule.
    """
    plans = forfaits.where(F.col("id").isNotNull()).select(F.col("id").alias("forfait_id")).distinct()
    counted = abonnements.where(F.col("forfait_id").isNotNull()).groupBy("forfait_id").agg(F.count("*").alias("rows"))
    unknown = counted.join(plans, "forfait_id", "left_anti").select(
        F.lit("abonnements").alias("table_name"), F.lit("forfait_id").alias("column_name"),
        F.lit("unknown_plan").alias("violation"), F.col("forfait_id").cast("string").alias("value"), "rows")
    names = forfaits.where(F.col("nom").isNotNull()).groupBy("nom").agg(F.count("*").alias("rows")).where("rows > 1")
    return unknown.unionByName(names.select(
        F.lit("forfaits").alias("table_name"), F.lit("nom").alias("column_name"),
        F.lit("repeated_name").alias("violation"), F.col("nom").alias("value"), "rows"))


AUDIT_PLAN_CONSTRAINTS_SQL = """
SELECT 'abonnements' AS table_name, 'forfait_id' AS column_name, 'unknown_plan' AS violation,
       CAST(forfait_id AS VARCHAR) AS value, count(*) AS rows
FROM abonnements WHERE forfait_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM forfaits f WHERE f.id = forfait_id)
GROUP BY forfait_id
UNION ALL
SELECT 'forfaits', 'nom', 'repeated_name', nom, count(*) FROM forfaits WHERE nom IS NOT NULL GROUP BY nom HAVING count(*) > 1
"""
