"""Days on which a daily figure is far from usual, judged by its own recent past."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.dates import CALENDAR_START
from fibremart.operators.marts import distinct_rows

METRICS = ("new_clients", "collected_revenue", "completed_installations", "feedbacks")
WEEKS = 8
#: How many times the usual spread a value may be off.
SPREADS = 5


def _median(values):
    """Median of a sorted array of ``WEEKS`` values (an even number); NULL for a shorter one."""
    return (F.get(values, F.lit(WEEKS // 2 - 1)) + F.get(values, F.lit(WEEKS // 2))) / 2


def daily_figures(abonnes: DataFrame, paiements: DataFrame, installations: DataFrame, feedback: DataFrame) -> DataFrame:
    """day, metric and value of sign-ups, collected revenue, completed visits and feedback; days without rows are absent."""
    counted = (
        (abonnes, "created_at", F.lit(1)),
        (distinct_rows(paiements).where(F.col("montant") > 0), "date_paiement", F.col("montant")),
        (installations, "date_realisation", F.lit(1)),
        (distinct_rows(feedback), "date_soumission", F.lit(1)),
    )
    return reduce(DataFrame.unionByName, (
        df.where(F.col(day).isNotNull()).groupBy(F.to_date(day).alias("day")).agg(F.sum(amount).cast("long").alias("value")).withColumn("metric", F.lit(metric))
        for metric, (df, day, amount) in zip(METRICS, counted, strict=True)))


def unusual_days(figures: DataFrame, as_of: date, first_day: date = CALENDAR_START, metrics=METRICS) -> DataFrame:
    """Days from ``first_day`` to ``as_of`` whose value is more than ``SPREADS`` spreads off the baseline.

    The baseline is the median of the same weekday in the ``WEEKS`` weeks before, the spread the median distance of those values from it,
    so single incidents shift neither. A day without a value has 0; without any spread nothing is unusual.
    """
    spark = figures.sparkSession
    start = first_day - timedelta(weeks=WEEKS)
    days = spark.range((as_of - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    grid = days.select("day", F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    same_weekday = Window.partitionBy("metric", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    filled = grid.join(figures, ["day", "metric"], "left").select("day", "metric", F.coalesce("value", F.lit(0)).alias("value"))
    past = filled.withColumn("_past", F.sort_array(F.collect_list("value").over(same_weekday))).where(F.col("day") >= F.lit(first_day))
    judged = past.withColumn("baseline", _median(F.col("_past"))).withColumn(
        "spread", _median(F.sort_array(F.transform("_past", lambda v: F.abs(v - F.col("baseline"))))))
    return judged.where((F.col("spread") > 0) & (F.abs(F.col("value") - F.col("baseline")) > SPREADS * F.col("spread"))).select(
        "day", "metric", "value", "baseline", "spread")


# DuckDB statement computing the same over the source tables (as_of 2025-12-31).
UNUSUAL_KPI_DAYS_SQL = """
WITH f AS (
  SELECT 'new_clients' AS metric, CAST(created_at AS DATE) AS day, count(*) AS value FROM abonnes GROUP BY ALL
  UNION ALL SELECT 'collected_revenue', CAST(date_paiement AS DATE), sum(montant) FROM (SELECT DISTINCT * FROM paiements) WHERE montant > 0 GROUP BY ALL
  UNION ALL SELECT 'completed_installations', CAST(date_realisation AS DATE), count(*) FROM installations GROUP BY ALL
  UNION ALL SELECT 'feedbacks', CAST(date_soumission AS DATE), count(*) FROM (SELECT DISTINCT * FROM feedback) GROUP BY ALL),
d AS (SELECT CAST(d AS DATE) AS day, metric FROM generate_series(TIMESTAMP '2019-11-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d),
      (SELECT DISTINCT metric FROM f)),
v AS (SELECT d.day, d.metric, CAST(COALESCE(f.value, 0) AS BIGINT) AS value FROM d LEFT JOIN f ON f.day = d.day AND f.metric = d.metric),
b AS (SELECT v.day, v.metric, any_value(v.value) AS value, list(p.value) AS past, median(p.value) AS baseline
      FROM v JOIN v p ON p.metric = v.metric AND p.day < v.day AND p.day >= v.day - 56 AND (v.day - p.day) % 7 = 0
      WHERE v.day >= DATE '2020-01-01' GROUP BY ALL),
s AS (SELECT *, (SELECT median(abs(x - baseline)) FROM (SELECT unnest(past) AS x)) AS spread FROM b)
SELECT day, metric, value, baseline, spread FROM s WHERE spread > 0 AND abs(value - baseline) > 5 * spread
"""
