"""Structured Streaming jobs over landed payment and feedback files.

Every job reads landed Parquet files as a stream with the declared schema, keeps its progress
in a checkpoint folder and writes through ``foreachBatch`` sinks that are idempotent per batch
id: a batch replayed after a stop rewrites exactly the folders it wrote the first time, so a
restart neither loses nor repeats rows.

- ``ingest_payments``: quarantine rows failing conformance and upsert the rest by payment id
  (the last version in stored order wins: landed file name, then row within the file). Each batch adds a part to the table;
  parts are merged in sizes that grow, and readers merge the few that are left (merge on read).
- ``running_monthly_revenue``: collected revenue per month over distinct successful payments,
  with streaming de-duplication and aggregation, so late rows for an old month update it.
- ``running_feedback_nps``: NPS per month with Spark's stateful de-duplication and aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibremart.operators.quality import rejection_reason, whole_row
from fibremart.session import list_children, path_exists, remove_path, write_complete
from fibremart.sources.schemas import SCHEMAS

PAYMENT_COLUMNS = [f.name for f in SCHEMAS["paiements"].fields]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a landing folder as is, a single file as a one-file glob."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def read_landed_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files of a table as a stream, with ``_pos`` = (file, row) giving each row's stored place."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, landing)).select(
        "*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_pos")
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------------------------
# Payment ingestion with upsert by id
# --------------------------------------------------------------------------------------------


def _latest_per_id(df: DataFrame, order: str) -> DataFrame:
    row = F.struct(*[F.col(c) for c in PAYMENT_COLUMNS])
    return df.groupBy("id").agg(F.max_by(row, F.col(order)).alias("_r"), F.max(order).alias(order)).select(
        *[F.col(f"_r.{c}").alias(c) for c in PAYMENT_COLUMNS], order
    )


def _parts(spark: SparkSession, table_dir: str) -> list[tuple[int, int]]:
    """The fewest finished parts, each as its first and last batch, that together hold every finished batch."""
    longest: dict[int, int] = {}
    for name in list_children(spark, table_dir):
        if write_complete(spark, f"{table_dir}/{name}"):
            first, last = (int(n) for n in name.split("-"))
            longest[first] = max(last, longest.get(first, last))
    chosen, first = [], 0
    while first in longest:
        chosen.append((first, longest[first]))
        first = longest[first] + 1
    return chosen


def _part_path(table_dir: str, part: tuple[int, int]) -> str:
    return f"{table_dir}/{part[0]:012d}-{part[1]:012d}"


def _merged_versions(spark: SparkSession, table_dir: str, parts: list[tuple[int, int]]) -> DataFrame:
    """Latest version per id, with its order, over some parts of the table."""
    return _latest_per_id(spark.read.parquet(*(_part_path(table_dir, p) for p in parts)), "_order")


def read_payments_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted payments table: its parts merged, the last version of each payment."""
    parts = _parts(spark, table_dir)
    return _merged_versions(spark, table_dir, parts).select(*PAYMENT_COLUMNS) if parts else spark.createDataFrame([], SCHEMAS["paiements"])


def ingest_payments(
    spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str, quarantine_dir: str,
    compact_every: int = 10, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingestion stream over everything landed so far and return the payments table.

    Each batch writes a part of the table. Every ``compact_every`` parts of one size are merged into one of the next size, so
    a row is rewritten once for each size, however long the stream has run, and readers merge few parts. Merged parts
    that this run wrote are removed at the next merge, which leaves readers under way time to finish.
    """
    written: set[tuple[int, int]] = set()
    merged: list[tuple[int, int]] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_reason", rejection_reason("paiements"))
        tagged.where(F.col("_reason").isNotNull()).select(
            F.lit("paiements").alias("table_name"), F.col("id").alias("row_id"), F.col("_reason").alias("reason"), whole_row("paiements")
        ).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        # Stored order is a property of the row (landed file, then row in it), not of the batch
        # that read it, so the result does not depend on how the stream is cut into batches.
        good = tagged.where(F.col("_reason").isNull()).withColumn("_order", F.col("_pos"))
        _latest_per_id(good, "_order").write.mode("overwrite").parquet(_part_path(table_dir, (batch_id, batch_id)))
        written.add((batch_id, batch_id))
        size = compact_every
        while compact_every > 1 and (batch_id + 1) % size == 0:
            size *= compact_every
        size //= max(compact_every, 1)
        if size > 1:
            for old in merged:
                remove_path(spark, _part_path(table_dir, old))
            whole = (batch_id + 1 - size, batch_id)
            merged[:] = [p for p in written if whole[0] <= p[0]]
            if not write_complete(spark, _part_path(table_dir, whole)):
                inside = [p for p in _parts(spark, table_dir) if whole[0] <= p[0]]
                _merged_versions(spark, table_dir, inside).write.mode("overwrite").parquet(_part_path(table_dir, whole))
            written.difference_update(merged)
            written.add(whole)

    query = (
        read_landed_stream(spark, landing, "paiements", max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_payments_table(spark, table_dir)


# --------------------------------------------------------------------------------------------
# Running figures per month
# --------------------------------------------------------------------------------------------


def _keep_months_current(figures: DataFrame, result_dir: str, checkpoint_dir: str) -> None:
    """Run a streaming aggregate by month over everything landed; each batch replaces the months it changed.

    The aggregate's state lies in the checkpoint, so the result holds one folder per month however long the stream has run.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(result_dir)

    _run(figures.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def running_monthly_revenue(
    spark: SparkSession, landing: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the revenue stream over everything landed so far and return month, collected_revenue,
    successful_payments and paying_clients.

    Two streams read the same files: one drops exact repeats and sums the payments, the other counts each client once
    a month. Spark's keyed state remembers what was seen, so a batch costs lookups for its own rows only and
    late rows for an old month update it.
    """
    paid = read_landed_stream(spark, landing, "paiements", max_files_per_trigger).where(F.col("montant") > 0)
    month = F.date_format("date_paiement", "yyyy-MM").alias("month")
    money = paid.select(*PAYMENT_COLUMNS).dropDuplicates().groupBy(month).agg(
        F.sum("montant").cast("long").alias("collected_revenue"), F.count(F.lit(1)).alias("successful_payments"))
    clients = paid.where(F.col("client_id").isNotNull()).select(month, "client_id").dropDuplicates().groupBy("month").agg(
        F.count(F.lit(1)).alias("paying_clients"))
    results = []
    for name, figures in (("money", money), ("clients", clients)):
        _keep_months_current(figures, f"{state_dir}/{name}", f"{checkpoint_dir}/{name}")
        stored = f"{state_dir}/{name}"
        results.append(spark.read.schema(figures.schema).parquet(stored) if path_exists(spark, stored) else spark.createDataFrame([], figures.schema))
    money, clients = results
    return money.join(clients, money["month"].eqNullSafe(clients["month"]), "left").select(
        money["month"], "collected_revenue", "successful_payments", F.coalesce("paying_clients", F.lit(0)).alias("paying_clients"))


def running_feedback_nps(
    spark: SparkSession, landing: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the NPS stream over everything landed so far and return month, feedbacks, promoters,
    detractors and nps_score.

    Exact repeats are removed by Spark's streaming de-duplication, whose state lives in the
    checkpoint (use the RocksDB state store for large histories); the per-month counts are
    a streaming aggregation in update mode, merged into the result by month.
    """
    result_dir = f"{state_dir}/result"
    score = F.col("satisfaction_produit")
    columns = [f.name for f in SCHEMAS["feedback"].fields]
    stream = read_landed_stream(spark, landing, "feedback", max_files_per_trigger).select(*columns).dropDuplicates()
    counts = stream.groupBy(F.date_format("date_soumission", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("feedbacks"),
        F.count_if(score >= 4).alias("promoters"),
        F.count_if(score <= 2).alias("detractors"),
    )

    nps = (F.col("promoters") - F.col("detractors")).cast("double") / F.col("feedbacks") * 100.0
    _keep_months_current(counts.withColumn("nps_score", nps), result_dir, checkpoint_dir)
    schema = "feedbacks bigint, promoters bigint, detractors bigint, nps_score double, month string"
    return spark.read.schema(schema).parquet(result_dir).select("month", "feedbacks", "promoters", "detractors", "nps_score")


# DuckDB statements for the final results of the running aggregates.
STREAM_MONTHLY_REVENUE_SQL = """
SELECT strftime(date_paiement, '%Y-%m') AS month, CAST(sum(montant) AS BIGINT) AS collected_revenue,
       CAST(count(*) AS BIGINT) AS successful_payments, CAST(count(DISTINCT client_id) AS BIGINT) AS paying_clients
FROM (SELECT DISTINCT * FROM paiements) WHERE montant > 0 GROUP BY 1
"""

STREAM_FEEDBACK_NPS_SQL = """
SELECT strftime(date_soumission, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS feedbacks,
       CAST(count(*) FILTER (WHERE satisfaction_produit >= 4) AS BIGINT) AS promoters,
       CAST(count(*) FILTER (WHERE satisfaction_produit <= 2) AS BIGINT) AS detractors,
       (CAST(count(*) FILTER (WHERE satisfaction_produit >= 4) - count(*) FILTER (WHERE satisfaction_produit <= 2) AS DOUBLE)
        / count(*)) * 100 AS nps_score
FROM (SELECT DISTINCT * FROM feedback) GROUP BY 1
"""
