"""Loading landed source tables: conformance, quarantine and an all-or-nothing source store.

Store layout (all under ``store_dir``)::

    tables/<table>/load_id=<id>/      rows loaded by one load
    quarantine/<table>/load_id=<id>/  rejected rows with their reason
    reports/load_id=<id>/             rows loaded and rejected per table
    commits/<id>/                     written last: the load is published

A load's id is derived from its input files with their sizes and times, so rerunning the same input (also after a stop
half-way) rewrites the same unpublished folders and publishes once. Readers only see
published loads, so all tables of a load appear together or not at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fibremart.operators.quality import conform_source, rejection_reason, whole_row
from fibremart.session import input_digest, list_children, remove_path, write_complete
from fibremart.sources.schemas import SCHEMAS, key_column

# Parents before children.
LOAD_ORDER = (
    "agents", "techniciens", "abonnes", "soumissions", "installations", "installation_techniciens", "boxes",
    "abonnements", "paiements", "feedback",
)

# Key of each loaded table (the first column, both columns for the crew bridge).
LOAD_KEYS = {t: [key_column(t)] for t in LOAD_ORDER}
LOAD_KEYS["installation_techniciens"] = ["installation_id", "technicien_id"]


# Values of columns that a landed table may lack as a whole.
COLUMN_DEFAULTS = {t: {"created_at": F.localtimestamp} for t in ("agents", "techniciens", "abonnes")} | {
    "soumissions": {"statut": lambda: F.lit("soumis")}}


def with_defaults(df: DataFrame, table: str, load_time: datetime | None = None) -> DataFrame:
    """``df`` with absent columns filled by their defaults; a column that is present keeps its NULLs.

    ``load_time`` is the creation time of rows that lack one, by default the present time.
    """
    absent = {c: v for c, v in COLUMN_DEFAULTS.get(table, {}).items() if c not in df.columns}
    if load_time and "created_at" in absent:
        absent["created_at"] = lambda: F.lit(load_time)
    return df.withColumns({c: v().cast(SCHEMAS[table][c].dataType) for c, v in absent.items()}) if absent else df


def conform_sources(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write conformed rows per table to ``out_dir/conformed/<table>`` and rejected rows (with reasons)
    to ``out_dir/quarantine/table_name=<table>``; returns the quarantine table."""
    for table, df in tables.items():
        conformed, rejected = conform_source(df, table)
        conformed.write.mode("overwrite").parquet(f"{out_dir}/conformed/{table}")
        # One folder per table, so rerunning a table replaces its own rejects and nothing else.
        rejected.drop("table_name").write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={table}")
    return spark.read.schema("row_id string, reason string, table_name string").parquet(
        f"{out_dir}/quarantine"
    ).select("table_name", "row_id", "reason")


def load_extracts(
    spark: SparkSession, extracts: Mapping[str, Sequence[DataFrame]], out_dir: str, load_time: datetime | None = None,
) -> DataFrame:
    """Load several extracts of each table, of which some lack columns that others have.

    Each extract takes the defaults of the columns it lacks before the extracts of a table are put together, so a NULL in a column that
    an extract does have stays one. Columns that no table declares are dropped, and an absent column without a default is NULL. Rows are then
    checked and written as by ``conform_sources``. Returns table_name, row_id, created_at and statut of the loaded rows.
    """
    tables = {}
    for table, parts in extracts.items():
        columns = SCHEMAS[table].fields
        filled = (with_defaults(part, table, load_time) for part in parts)
        tables[table] = reduce(DataFrame.unionByName, (
            df.select(*((F.col(c.name) if c.name in df.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns)) for df in filled))
    conform_sources(spark, tables, out_dir)

    def loaded(table: str) -> DataFrame:
        rows, names = spark.read.parquet(f"{out_dir}/conformed/{table}"), SCHEMAS[table].fieldNames()
        kept = {c: F.col(c) if c in names else F.lit(None).cast(t) for c, t in (("created_at", "timestamp_ntz"), ("statut", "string"))}
        return rows.select(F.lit(table).alias("table_name"), F.col(key_column(table)).cast("string").alias("row_id"), *(v.alias(c) for c, v in kept.items()))

    return reduce(DataFrame.unionByName, map(loaded, tables))


def committed_loads(spark: SparkSession, store_dir: str) -> list[str]:
    return [name for name in list_children(spark, f"{store_dir}/commits") if write_complete(spark, f"{store_dir}/commits/{name}")]


def read_store_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Rows of a store table from published loads only."""
    loads = committed_loads(spark, store_dir)
    schema = StructType(SCHEMAS[table].fields + [StructField("load_id", StringType())])
    empty = spark.createDataFrame([], schema)
    paths = [f"{store_dir}/tables/{table}/load_id={i}" for i in loads]
    if not paths:
        return empty.drop("load_id")
    return spark.read.schema(schema).option("basePath", f"{store_dir}/tables/{table}").parquet(*paths).drop("load_id")


def load_sources(spark: SparkSession, tables: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Validate and append landed tables to the store, parents first, publishing all tables together.

    Per table: absent columns take their defaults (see ``with_defaults``), which do not count when a row is compared with
    the store; rows failing conformance are quarantined; exact repeated rows load once; rows
    whose key appears in more than one distinct row are quarantined as 'duplicate_key'. A row that the
    store already holds counts as a repeat; one with a stored key but other values is quarantined as
    'existing_key'. The quarantine keeps each row whole, as JSON in source_row. Returns table_name, rows_loaded, rows_rejected.

    Each landed table is scanned and shuffled once: its distinct rows, with their number of stored copies,
    their conformance result and the number of distinct rows of their key, are written to a staging folder that the rest of the load
    reads. The staging folder is removed once the load is published.
    """
    load_id = input_digest(tables)
    report_path = f"{store_dir}/reports/load_id={load_id}"
    published = committed_loads(spark, store_dir)
    if load_id in published:
        return spark.read.parquet(report_path)

    staging_root = f"{store_dir}/staging/load_id={load_id}"
    counts = []
    for table in LOAD_ORDER:
        keys = LOAD_KEYS[table]
        columns = [f.name for f in SCHEMAS[table].fields]
        staging = f"{staging_root}/{table}"
        # Rows are dealt out by key once: that brings copies together, and the distinct rows of a key.
        versions = F.count(F.when(F.col("_reason").isNull(), 1)).over(Window.partitionBy(*keys))
        with_defaults(tables[table], table).withColumn("_reason", rejection_reason(table)).repartition(*keys).groupBy(*columns, "_reason").agg(
            F.count(F.lit(1)).alias("_copies")
        ).withColumn("_versions", versions).write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging)

        conformed = staged.where(F.col("_reason").isNull())
        clashing = conformed.where(F.col("_versions") > 1).select(*columns)
        fresh = single = conformed.where(F.col("_versions") == 1).select(*columns)
        changed = single.limit(0)
        if published:
            stored = read_store_table(spark, store_dir, table).select(*columns)
            existing = stored.select(*keys).distinct()
            fresh = single.join(existing, keys, "left_anti")
            given = [c for c in columns if c in tables[table].columns]
            changed = with_defaults(single.join(existing, keys, "left_semi").select(*given).subtract(stored.select(*given)), table).select(*columns)
        row_id = F.col(key_column(table)).cast("string").alias("row_id")
        rejected = staged.where(F.col("_reason").isNotNull()).select(
            F.lit(table).alias("table_name"), row_id, F.col("_reason").alias("reason"), whole_row(table),
            F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
        ).drop("_copy")
        conflicts = clashing.withColumn("reason", F.lit("duplicate_key")).unionByName(
            changed.withColumn("reason", F.lit("existing_key"))
        ).select(F.lit(table).alias("table_name"), row_id, "reason", whole_row(table))
        rows_path = f"{store_dir}/tables/{table}/load_id={load_id}"
        quarantine_path = f"{store_dir}/quarantine/{table}/load_id={load_id}"
        fresh.write.mode("overwrite").parquet(rows_path)
        rejected.unionByName(conflicts).write.mode("overwrite").parquet(quarantine_path)
        counts.append((table, spark.read.parquet(rows_path).count(), spark.read.parquet(quarantine_path).count()))

    report = spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_rejected bigint")
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("overwrite").parquet(
        f"{store_dir}/commits/{load_id}"
    )
    remove_path(spark, staging_root)
    return spark.read.parquet(report_path)


def _load_sources_sql() -> str:
    from fibremart.operators.quality import rejection_sql_case

    parts = []
    for t in LOAD_ORDER:
        keys = LOAD_KEYS[t]
        on = " AND ".join(f"d.{k} = k.{k}" for k in keys)
        parts.append(f"""SELECT '{t}' AS table_name,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE ({rejection_sql_case(t)}) IS NULL) d
        WHERE NOT EXISTS (SELECT 1 FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT * FROM {t}
              WHERE ({rejection_sql_case(t)}) IS NULL) GROUP BY {', '.join(keys)} HAVING count(*) > 1) k WHERE {on})) AS BIGINT)
    AS rows_loaded,
  CAST((SELECT count(*) FROM {t} WHERE ({rejection_sql_case(t)}) IS NOT NULL)
     + (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE ({rejection_sql_case(t)}) IS NULL) d
        WHERE EXISTS (SELECT 1 FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT * FROM {t}
              WHERE ({rejection_sql_case(t)}) IS NULL) GROUP BY {', '.join(keys)} HAVING count(*) > 1) k WHERE {on}))
    AS BIGINT) AS rows_rejected""")
    return "\nUNION ALL\n".join(parts)


LOAD_SOURCES_SQL = _load_sources_sql()
