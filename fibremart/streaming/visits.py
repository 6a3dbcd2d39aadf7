"""Live alerts for installation visits that were not done on their planned day.

Events arrive day by day: ``planned`` on the day a visit should take place, ``done`` on the day it was done, and ``day``, which
belongs to no visit, when a new day begins. Between batches a table holds the visits of which one of the two events is
still to come. Each batch brings it up to date as a whole and raises the alerts of all days that are over by then,
so no later event of a visit is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibremart.session import path_exists, remove_path

EVENTS = "installation_id string, soumission_id string, event string, day date"
ALERTS = "installation_id string, soumission_id string, planned_date date, alert_date date"
FOLLOWED = "installation_id string, plan struct<day: date, soumission_id: string>, done date, latest date, alerted boolean, due boolean"


def follow_visits(followed: DataFrame, events: DataFrame, today: date | None) -> DataFrame:
    """The visits ``followed`` so far, and those of new ``events``, as they stand on ``today``; ``due`` marks those to alert now.

    Visits of which both events were known before are left out. The row without installation_id keeps the latest day.
    """
    def on(event: str) -> Column:
        return F.col("event") == event

    new = events.select(
        "installation_id", F.when(on("planned"), F.struct("day", "soumission_id")).alias("plan"), F.when(on("done"), F.col("day")).alias("done"),
        F.when(F.col("installation_id").isNull(), F.lit(today)).alias("latest"), F.lit(False).alias("alerted"))
    waiting = followed.where("plan IS NULL OR done IS NULL").drop("due")
    visits = waiting.unionByName(new).groupBy("installation_id").agg(
        F.max("plan").alias("plan"), F.min("done").alias("done"), F.max("latest").alias("latest"), F.max("alerted").alias("alerted"))
    missed = F.col("installation_id").isNotNull() & (F.col("plan.day") < F.lit(today)) & (F.col("done").isNull() | (F.col("done") > F.col("plan.day")))
    missed = F.coalesce(missed, F.lit(False))
    return visits.select("installation_id", "plan", "done", "latest", (F.col("alerted") | missed).alias("alerted"), (missed & ~F.col("alerted")).alias("due"))


def missed_visits(spark: SparkSession, landing: str, alerts_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the events landed since the last run, write an alert for each visit missed by now, and return all alerts.

    Events have the columns of ``EVENTS`` and arrive in order of date, in any order within a day. A day ends when an event of a
    later day arrives. Each batch writes its alerts, and the visits to follow, to folders of its own, which a repeated batch
    writes again from what the batch before it left.
    """
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = f"{checkpoint_dir}/visits/{batch_id - 1}"
        followed = session.read.schema(FOLLOWED).parquet(before) if batch_id else session.createDataFrame([], FOLLOWED)
        days = batch.select("day").unionByName(followed.select(F.col("latest").alias("day")))
        today = days.agg(F.max("day")).first()[0]
        # One event more, of no visit, so that the latest day is kept whichever events the batch holds.
        begun = session.createDataFrame([(None, None, "day", today)], EVENTS)
        path = f"{checkpoint_dir}/visits/{batch_id}"
        follow_visits(followed, batch.unionByName(begun), today).write.mode("overwrite").parquet(path)
        session.read.schema(FOLLOWED).parquet(path).where("due").select(
            "installation_id", "plan.soumission_id", F.col("plan.day").alias("planned_date"), F.date_add("plan.day", 1).alias("alert_date"),
        ).write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")
        written.append(path)
        if len(written) > 2:  # this run wrote it, and no batch can need it again
            remove_path(session, written.pop(0))

    query = reader.parquet(landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(alerts_dir).select("installation_id", "soumission_id", "planned_date", "alert_date")
