"""Warehouse builds and partitioned writes.

- ``materialize_warehouse``: full refresh of the 31 models in dependency order (raw, then
  dimensions and facts, then marts). Each build writes under its own run folder; a model whose
  write finished is skipped on restart; the run is published last, so readers only ever read
  complete tables of a published run.
- ``write_partitioned``: month or zone partitions with dynamic partition overwrite.
- ``incremental_append``: daily append of new source rows, idempotent on rerun.
- ``refresh_months``: a fact stored by month, of which only changed months are written again.
- ``refresh_marts``: all marts stored in parts (months, or groups of clients), of which only changed ones are written again.
- ``track_changes``: every past version of each record, with the days it was valid.
- ``scd1_upsert`` and ``publish_version``: type 1 dimension update written to a new version
  folder; readers take the latest complete version.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibremart.operators import dimensions as dims
from fibremart.operators import facts, marts
from fibremart.session import cut_lineage, input_digest, list_children, stored, write_complete
from fibremart.sources.tables import RAW_MODELS, raw_copy

ModelFn = Callable[[Mapping[str, DataFrame]], DataFrame]

#: Name under which builders find the payments without repeated rows, so that they are sorted out once and not by each mart.
DISTINCT_PAYMENTS = "distinct_payments"


def warehouse_models(spark: SparkSession, as_of: date) -> list[tuple[str, str, ModelFn]]:
    """The 31 models as (name, layer, builder) in build order; builders read the raw layer.

    Marts that count repeated payments once read them from ``DISTINCT_PAYMENTS`` where the caller has stored them there.
    """
    models: list[tuple[str, str, ModelFn]] = [
        (name, "raw", (lambda t, src=src: raw_copy(t[src], src))) for name, src in RAW_MODELS.items()
    ]
    r = {  # raw model name of each source table
        src: name for name, src in RAW_MODELS.items()
    }

    def paid(t: Mapping[str, DataFrame]) -> DataFrame:
        return t[DISTINCT_PAYMENTS if DISTINCT_PAYMENTS in t else r["paiements"]]

    models += [
        ("dim_dates", "staging", lambda t: dims.dim_dates(spark, as_of)),
        ("dim_agents", "staging", lambda t: dims.dim_agents(t[r["agents"]], as_of)),
        ("dim_technicians", "staging", lambda t: dims.dim_technicians(t[r["techniciens"]], as_of)),
        ("dim_clients", "staging", lambda t: dims.dim_clients(t[r["abonnes"]], as_of)),
        ("dim_boxes", "staging", lambda t: dims.dim_boxes(t[r["boxes"]], as_of)),
        ("dim_subscription_plans", "staging", lambda t: dims.dim_subscription_plans(t[r["forfaits"]])),
        ("fact_submissions", "staging", lambda t: facts.fact_submissions(t[r["soumissions"]], as_of)),
        ("fact_installations", "staging",
         lambda t: facts.fact_installations(t[r["installations"]], t[r["installation_techniciens"]], as_of)),
        ("fact_subscriptions", "staging", lambda t: facts.fact_subscriptions(t[r["abonnements"]], t[r["forfaits"]], as_of)),
        ("fact_payments", "staging", lambda t: facts.fact_payments(t[r["paiements"]], as_of)),
        ("fact_feedback", "staging", lambda t: facts.fact_feedback(t[r["feedback"]], as_of)),
        ("fact_monthly_revenue", "marts",
         lambda t: marts.fact_monthly_revenue(paid(t), t[r["abonnements"]], t[r["forfaits"]], as_of, DISTINCT_PAYMENTS in t)),
        ("fact_customer_ltv", "marts", lambda t: marts.fact_customer_ltv(paid(t), as_of, DISTINCT_PAYMENTS in t)),
        ("fact_payment_success_rate", "marts", lambda t: marts.fact_payment_success_rate(paid(t), as_of, DISTINCT_PAYMENTS in t)),
        ("fact_customer_acquisition", "marts",
         lambda t: marts.fact_customer_acquisition(t[r["abonnes"]], t[r["agents"]], t[r["abonnements"]], t[r["paiements"]])),
        ("fact_customer_lifecycle", "marts",
         lambda t: marts.fact_customer_lifecycle(t[r["abonnes"]], t[r["agents"]], t[r["abonnements"]],
                                                 paid(t), t[r["feedback"]], as_of, DISTINCT_PAYMENTS in t)),
        ("fact_installation_efficiency", "marts", lambda t: marts.fact_installation_efficiency(t[r["installations"]], as_of)),
        ("fact_technician_performance", "marts",
         lambda t: marts.fact_technician_performance(t[r["techniciens"]], t[r["installations"]],
                                                     t[r["installation_techniciens"]], as_of)),
        ("fact_customer_satisfaction", "marts",
         lambda t: marts.fact_customer_satisfaction(t[r["feedback"]], t[r["abonnes"]], as_of)),
        ("fact_churn_analysis", "marts", lambda t: marts.fact_churn_analysis(t[r["abonnements"]], t[r["forfaits"]], as_of)),
    ]
    return models


def _distinct_payments(paiements: DataFrame) -> DataFrame:
    """Payments without repeated rows, stored for the marts, none of which reads the payment's own id."""
    return stored(marts.distinct_rows(paiements).drop("id"), "distinct-payments", compression="zstd")


def materialize_warehouse(
    spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str, as_of: date
) -> DataFrame:
    """Full refresh of all models; returns model, layer and rows written, one row per model.

    A build that was stopped before it was published goes on where it stopped, as long as its input is
    unchanged. A published build is never taken up again: the next call builds everything anew.
    """
    key = f"{as_of}-{input_digest(sources)}"
    earlier = [r for r in list_children(spark, f"{warehouse_dir}/published") if f"-{key}-" in r]
    key = f"{key}-{sum(write_complete(spark, f'{warehouse_dir}/published/{r}') for r in earlier)}"
    run_dir = f"{warehouse_dir}/runs/{key}"
    written: dict[str, DataFrame] = {}
    counts = []
    for name, layer, build in warehouse_models(spark, as_of):
        path = f"{run_dir}/{layer}/{name}"
        if not write_complete(spark, path):
            inputs = dict(sources) if layer == "raw" else written
            if layer == "marts" and DISTINCT_PAYMENTS not in written:
                written[DISTINCT_PAYMENTS] = _distinct_payments(written["raw_payments"])
            build(inputs).write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
        counts.append((name, layer, written[name].count()))
    report = spark.createDataFrame(counts, "model string, layer string, rows bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/report")
    spark.createDataFrame([(key,)], "run string").coalesce(1).write.mode("overwrite").parquet(
        f"{warehouse_dir}/published/{time.time_ns():020d}-{key}"
    )
    return spark.read.parquet(f"{run_dir}/report")


def read_model(spark: SparkSession, warehouse_dir: str, layer: str, model: str) -> DataFrame:
    """A model of the most recently published build."""
    published = [r for r in list_children(spark, f"{warehouse_dir}/published")
                 if write_complete(spark, f"{warehouse_dir}/published/{r}")]
    if not published:
        raise FileNotFoundError(f"no published build under {warehouse_dir}")
    latest = max(published).split("-", 1)[1]
    return spark.read.parquet(f"{warehouse_dir}/runs/{latest}/{layer}/{model}")


# --------------------------------------------------------------------------------------------
# Partitioned writes
# --------------------------------------------------------------------------------------------


def write_partitioned(
    df: DataFrame, path: str, column: str, writers_per_value: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write ``df`` partitioned by ``column``; rewriting replaces only the partitions present in ``df``.

    NULL values of the column land in one partition of their own. Rows are shuffled on the
    partition value plus a deterministic salt, so each value is written by several tasks: a
    value holding a large share of the rows (a zone holds a quarter of all visits) is not
    funnelled through one task. By default a value gets one writer per 16 shuffle partitions
    of the session (which should be sized to the input), and no file exceeds
    ``max_records_per_file`` rows.
    """
    if writers_per_value is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writers_per_value = max(1, partitions // 16)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(writers_per_value))
    (
        df.repartition(F.col(column), salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(column)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema, column: str) -> DataFrame:
    """Read a partitioned table back with its declared schema (the partition column stays text)."""
    return spark.read.schema(schema).parquet(path)


def partition_counts(spark: SparkSession, path: str, schema, column: str, table_name: str, out_name: str) -> DataFrame:
    """Rows per partition of a written table (answered from file metadata and the partition column)."""
    df = read_partitioned(spark, path, schema, column)
    return df.groupBy(F.col(column).alias(out_name)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), out_name, "rows"
    )


def installations_with_zone(installations_fact: DataFrame, soumissions: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """The visit fact with the geographic zone of its request's client (NULL when a link is missing).

    Requests and clients are reduced to one row per id first, so each visit appears once.
    """
    request_client = soumissions.groupBy(F.col("id").alias("_sid")).agg(F.min("client_id").alias("_cid"))
    client_zone = clients_dim.groupBy(F.col("client_id").alias("_zcid")).agg(F.min("geographic_zone").alias("geographic_zone"))
    return (
        installations_fact.join(request_client, F.col("soumission_id") == F.col("_sid"), "left")
        .join(client_zone, F.col("_cid") == F.col("_zcid"), "left")
        .drop("_sid", "_cid", "_zcid")
    )


# --------------------------------------------------------------------------------------------
# Incremental loads and type 1 updates
# --------------------------------------------------------------------------------------------


def incremental_append(spark: SparkSession, target_path: str, source: DataFrame, key: str, created_col: str) -> DataFrame:
    """Append source rows created at or after the target's latest creation time whose key is new.

    Existing target rows are never rewritten. Rows created before that watermark and missing
    from the target stay missing (the watermark does not see them). Rerunning, also after a
    stop, adds nothing: the anti-join runs against the target as written.
    """
    target = spark.read.schema(source.schema).parquet(target_path)
    watermark = target.agg(F.max(created_col).cast("string")).first()[0]  # as text: no time zone of the Python process
    latest = F.lit(watermark).cast(source.schema[created_col].dataType)
    candidates = source if watermark is None else source.where(F.col(created_col) >= latest)
    new_rows = candidates.join(target.select(key), key, "left_anti")
    new_rows.write.mode("append").parquet(target_path)
    return spark.read.schema(source.schema).parquet(target_path)


def _row_digests(df: DataFrame) -> list[Column]:
    """Two hashes over all values of a row, which together tell different rows apart; NULL equals NULL."""
    values = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def _month_digests(fact: DataFrame, column: str) -> dict[str | None, tuple[int, str]]:
    """Row count and digest of each month of ``fact``; the digest depends on every value and on how often a row occurs."""
    sums = [F.sum(digest.cast("decimal(20,0)")).cast("string") for digest in _row_digests(fact)]
    months = fact.groupBy(column).agg(F.count(F.lit(1)), F.concat_ws(":", *sums))
    return {month: (rows, digest) for month, rows, digest in months.collect()}


def _stored_months(spark: SparkSession, table_dir: str) -> dict[str | None, tuple[int, str, str]]:
    """Rows, digest and folder of each month in the latest published state of a table; empty before the first one."""
    published = f"{table_dir}/published"
    states = [s for s in list_children(spark, published) if write_complete(spark, f"{published}/{s}")]
    return {r[0]: tuple(r[1:]) for r in spark.read.parquet(f"{published}/{states[-1]}").collect()} if states else {}


def refresh_months(spark: SparkSession, fact: DataFrame, table_dir: str, column: str) -> DataFrame:
    """Bring a table stored by month up to ``fact``; returns ym, rows_before, rows_after and rewritten per month.

    Months whose rows are unchanged keep their files and are not read: a digest kept with each month tells.
    Changed months go to a new folder, and a list of the folders in use is published last. A stopped
    refresh therefore changes nothing for readers, and the next one does it anew. NULL is a month of its own.
    """
    before, now = _stored_months(spark, table_dir), _month_digests(fact, column)
    changed = [m for m in now if before.get(m, (0, ""))[:2] != now[m]]
    version = f"{time.time_ns():020d}"
    if changed:
        written = F.col(column).isin([m for m in changed if m is not None])
        written = F.coalesce(written, F.lit(None in changed))
        write_partitioned(fact.where(written), f"{table_dir}/months/{version}", column)
    if changed or before.keys() - now.keys():
        state = [(m, *now[m], version if m in changed else before[m][2]) for m in now]
        spark.createDataFrame(state, "ym string, rows bigint, digest string, folder string").coalesce(1).write.parquet(
            f"{table_dir}/published/{version}")
    report = [(m, before.get(m, (0,))[0], now.get(m, (0,))[0], m in changed or m not in now) for m in {**before, **now}]
    return spark.createDataFrame(report, "ym string, rows_before bigint, rows_after bigint, rewritten boolean")


def read_months(spark: SparkSession, table_dir: str, schema: StructType, column: str) -> DataFrame:
    """The table that ``refresh_months`` keeps in ``table_dir``, as last published."""
    folders: dict[str, list[str | None]] = {}
    for month, (_, _, folder) in _stored_months(spark, table_dir).items():
        folders.setdefault(folder, []).append(month)
    table = spark.createDataFrame([], schema)
    for folder, months in folders.items():
        part = read_partitioned(spark, f"{table_dir}/months/{folder}", schema, column)
        kept = F.coalesce(F.col(column).isin([m for m in months if m is not None]), F.lit(None in months))
        table = table.unionByName(part.where(kept))
    return table


def refresh_monthly_facts(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str, as_of: date) -> DataFrame:
    """``refresh_months`` for the payment and the subscription fact; the report names the table."""
    payments = facts.fact_payments(sources["paiements"], as_of)
    periods = facts.fact_subscriptions(sources["abonnements"], sources["forfaits"], as_of)
    reports = [
        refresh_months(spark, fact, f"{warehouse_dir}/{name}", column).select(F.lit(name).alias("table_name"), "*")
        for name, fact, column in (("fact_payments", payments, "payment_ym"), ("fact_subscriptions", periods, "start_ym"))
    ]
    return reports[0].unionByName(reports[1])


#: How each mart is stored: the month its rows belong to, or the id whose hash deals them into groups.
MART_MONTHS = {
    "fact_monthly_revenue": "payment_ym", "fact_payment_success_rate": "payment_ym", "fact_customer_acquisition": "acquisition_month",
    "fact_installation_efficiency": "installation_month", "fact_customer_satisfaction": "feedback_month",
}
MART_IDS = {
    "fact_customer_ltv": "client_id", "fact_customer_lifecycle": "client_id", "fact_technician_performance": "technician_id",
    "fact_churn_analysis": "client_id",
}
_PART = "mart_part"


def _in_parts(mart: DataFrame, name: str, groups: int) -> DataFrame:
    part = F.col(MART_MONTHS[name]) if name in MART_MONTHS else F.pmod(F.xxhash64(MART_IDS[name]), F.lit(groups))
    return mart.withColumn(_PART, part.cast("string"))


def refresh_marts(
    spark: SparkSession, sources: Mapping[str, DataFrame], marts_dir: str, as_of: date, groups: int = 16,
) -> DataFrame:
    """Bring all nine marts under ``marts_dir`` up to ``sources`` and ``as_of``, writing only what changed.

    Each mart is worked out anew, compared part by part with what is stored, and published as by ``refresh_months``: parts whose rows are unchanged
    keep their files, readers see a mart before or after its refresh, and a refresh that was stopped is completed by the next one. The first
    one stores all marts. Returns model, rows_before, rows_after, and rows_removed and rows_added, in which a changed row counts once each.
    """
    raw = {name: build(sources) for name, layer, build in warehouse_models(spark, as_of) if layer == "raw"}
    raw[DISTINCT_PAYMENTS] = _distinct_payments(raw["raw_payments"])
    report = []
    for name, layer, build in warehouse_models(spark, as_of):
        if layer != "marts":
            continue
        mart, folder = cut_lineage(_in_parts(build(raw), name, groups)), f"{marts_dir}/{name}"
        before = read_months(spark, folder, mart.schema, _PART)
        parts = refresh_months(spark, mart, folder, _PART).collect()
        removed = sum(r["rows_before"] for r in parts if not r["rows_after"])
        added = sum(r["rows_after"] for r in parts if not r["rows_before"])
        changed = [r["ym"] for r in parts if r["rewritten"] and r["rows_before"] and r["rows_after"]]
        if changed:  # only parts that exist on both sides need their rows compared, by digests instead of whole rows
            touched = F.coalesce(F.col(_PART).isin([p for p in changed if p is not None]), F.lit(None in changed))
            old, new = (side.where(touched).select(*(d.alias(f"_d{i}") for i, d in enumerate(_row_digests(mart))), F.lit(more).alias("_more"))
                        for side, more in ((before, -1), (mart, 1)))
            more = old.unionByName(new).groupBy("_d0", "_d1").agg(F.sum("_more").alias("_more")).agg(
                F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.sum(F.greatest("_more", F.lit(0)))).first()
            removed, added = removed + more[0], added + more[1]
        report.append((name, sum(r["rows_before"] for r in parts), sum(r["rows_after"] for r in parts), removed, added))
    return spark.createDataFrame(report, "model string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint")


def read_mart(spark: SparkSession, marts_dir: str, name: str, schema: StructType) -> DataFrame:
    """A mart with the columns of ``schema`` as last published by ``refresh_marts``."""
    return read_months(spark, f"{marts_dir}/{name}", StructType([*schema.fields]).add(_PART, "string"), _PART).drop(_PART)


def track_changes(spark: SparkSession, extract: DataFrame, history_dir: str, key: str, taken_on: date) -> DataFrame:
    """Add what changed in ``extract``, taken on ``taken_on``, to the history of its records and return the history.

    A record that is new or differs in any column opens a version (valid_from), which closes the one before
    (valid_to). Records missing from the extract stay current. An extract older than the latest change is
    passed over, and one applied twice changes nothing. Of rows that repeat a key the greatest counts.
    """
    columns, day = extract.columns, F.lit(taken_on)
    new = extract.groupBy(F.col(key).alias("_new_key")).agg(F.max(F.struct(*columns)).alias("_new"))
    if not list_children(spark, history_dir):
        first = new.select("_new.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        return publish_version(spark, first, history_dir)
    history = read_current_version(spark, history_dir)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and taken_on < latest:
        return history
    current = history.where("valid_to IS NULL").select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"), "valid_from")

    def version(row: str, begin: Column, end: Column) -> Column:
        return F.struct(F.col(row).alias("row"), begin.alias("valid_from"), end.cast("date").alias("valid_to"))

    opened, kept = version("_new", day, F.lit(None)), version("_old", F.col("valid_from"), F.lit(None))
    versions = (
        F.when(F.col("_new").isNull() | F.col("_old").eqNullSafe(F.col("_new")), F.array(kept))
        .when(F.col("_old").isNull() | (F.col("valid_from") == day), F.array(opened))
        .otherwise(F.array(version("_old", F.col("valid_from"), day), opened))
    )
    joined = current.join(new, F.col("_key").eqNullSafe(F.col("_new_key")), "full").select(F.explode(versions).alias("_v"))
    now = joined.select("_v.row.*", "_v.valid_from", "_v.valid_to")
    return publish_version(spark, history.where("valid_to IS NOT NULL").unionByName(now), history_dir)


def scd1_upsert(dimension: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Type 1 update: change rows replace dimension rows by key, new keys are inserted.

    Changes holding one key several times keep one version (the greatest row), so the result
    is deterministic.
    """
    cols = dimension.columns
    latest = changes.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    kept = dimension.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)


def publish_version(spark: SparkSession, df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as a new version folder of a table and return the table as readers now see it."""
    version = f"v{time.time_ns():020d}"
    df.write.mode("overwrite").parquet(f"{table_root}/{version}")
    return read_current_version(spark, table_root)


def read_current_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest complete version of a versioned table."""
    versions = [v for v in list_children(spark, table_root) if write_complete(spark, f"{table_root}/{v}")]
    if not versions:
        raise FileNotFoundError(f"no complete version under {table_root}")
    return spark.read.parquet(f"{table_root}/{versions[-1]}")


# DuckDB statements for the reports of the builds above (as_of 2025-12-31).
MART_SQL = {
    "fact_monthly_revenue": marts.FACT_MONTHLY_REVENUE_SQL, "fact_customer_ltv": marts.FACT_CUSTOMER_LTV_SQL,
    "fact_payment_success_rate": marts.FACT_PAYMENT_SUCCESS_RATE_SQL,
    "fact_customer_acquisition": marts.FACT_CUSTOMER_ACQUISITION_SQL,
    "fact_customer_lifecycle": marts.FACT_CUSTOMER_LIFECYCLE_SQL,
    "fact_installation_efficiency": marts.FACT_INSTALLATION_EFFICIENCY_SQL,
    "fact_technician_performance": marts.FACT_TECHNICIAN_PERFORMANCE_SQL,
    "fact_customer_satisfaction": marts.FACT_CUSTOMER_SATISFACTION_SQL,
    "fact_churn_analysis": marts.FACT_CHURN_ANALYSIS_SQL,
}


def _materialize_warehouse_sql() -> str:
    from fibremart.operators import dimensions as d, facts as f

    staging = {
        "dim_agents": d.DIM_AGENTS_SQL, "dim_technicians": d.DIM_TECHNICIANS_SQL, "dim_clients": d.DIM_CLIENTS_SQL,
        "dim_boxes": d.DIM_BOXES_SQL, "dim_subscription_plans": d.DIM_SUBSCRIPTION_PLANS_SQL,
        "fact_submissions": f.FACT_SUBMISSIONS_SQL, "fact_installations": f.FACT_INSTALLATIONS_SQL,
        "fact_subscriptions": f.FACT_SUBSCRIPTIONS_SQL, "fact_payments": f.FACT_PAYMENTS_SQL,
        "fact_feedback": f.FACT_FEEDBACK_SQL,
    }
    parts = [f"SELECT '{name}' AS model, 'raw' AS layer, CAST(count(*) AS BIGINT) AS rows FROM {src}"
             for name, src in RAW_MODELS.items()]
    parts.append("SELECT 'dim_dates', 'staging', CAST(DATE '2026-12-31' - DATE '2020-01-01' + 1 AS BIGINT)")
    parts += [f"SELECT '{n}', 'staging', CAST(count(*) AS BIGINT) FROM ({q})" for n, q in staging.items()]
    parts += [f"SELECT '{n}', 'marts', CAST(count(*) AS BIGINT) FROM ({q})" for n, q in MART_SQL.items()]
    return "\nUNION ALL\n".join(parts)


def _write_by_month_sql() -> str:
    from fibremart.operators.facts import FACT_PAYMENTS_SQL, FACT_SUBSCRIPTIONS_SQL

    return f"""
SELECT 'fact_payments' AS table_name, payment_ym AS ym, CAST(count(*) AS BIGINT) AS rows FROM ({FACT_PAYMENTS_SQL}) GROUP BY 2
UNION ALL
SELECT 'fact_subscriptions', start_ym, CAST(count(*) AS BIGINT) FROM ({FACT_SUBSCRIPTIONS_SQL}) GROUP BY 2
"""


def _write_by_zone_sql() -> str:
    from fibremart.operators.dimensions import DIM_CLIENTS_SQL

    return f"""
WITH dc AS ({DIM_CLIENTS_SQL}),
rc AS (SELECT id, min(client_id) AS client_id FROM soumissions GROUP BY id),
cz AS (SELECT client_id, min(geographic_zone) AS zone FROM dc GROUP BY client_id)
SELECT 'dim_clients' AS table_name, geographic_zone, CAST(count(*) AS BIGINT) AS rows FROM dc GROUP BY 2
UNION ALL
SELECT 'fact_installations', cz.zone, CAST(count(*) AS BIGINT)
FROM installations i LEFT JOIN rc ON i.soumission_id = rc.id LEFT JOIN cz ON rc.client_id = cz.client_id
GROUP BY 2
"""


MATERIALIZE_WAREHOUSE_SQL = _materialize_warehouse_sql()
WRITE_BY_MONTH_SQL = _write_by_month_sql()
WRITE_BY_ZONE_SQL = _write_by_zone_sql()
