"""Approximate aggregates for dashboards over the full history.

Quantiles use Spark's ``percentile_approx`` (a mergeable sketch built per partition and merged,
so no group is ever sorted whole); its rank error is at most n / ``accuracy``. Distinct counts
use HyperLogLog++ (``approx_count_distinct``) with a relative standard deviation of ``rsd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.functions.dates import month_key

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10 000, well inside 1% of n
DISTINCT_RSD = 0.01  # 1% standard error: 5% is five standard errors away


def approx_installation_delay_quantiles(installations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per planned month, completed visits and the approximate median and 90th percentile delay in days."""
    done = installations.where(F.col("date_realisation").isNotNull()).select(
        month_key("date_planifiee").alias("planned_month"),
        F.datediff("date_realisation", "date_planifiee").alias("_delay"),
    )
    q = F.percentile_approx("_delay", [0.5, 0.9], accuracy)
    return done.groupBy("planned_month").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "planned_month", "visits",
        F.col("_q")[0].cast("int").alias("p50_delay_days"), F.col("_q")[1].cast("int").alias("p90_delay_days"),
    )


def approx_monthly_paying_clients(paiements: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per payment month, an estimate of distinct paying subscribers and the exact successful payment rows."""
    ok = paiements.where(F.col("montant") > 0)
    return ok.groupBy(month_key("date_paiement").alias("month")).agg(
        F.approx_count_distinct("client_id", rsd).alias("paying_clients_estimate"),
        F.count(F.lit(1)).alias("successful_payments"),
    )


def approx_payment_amount_quantiles(paiements: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment month and stored payment type, approximate median, 90th and 99th percentile amounts."""
    rows = paiements.where(F.col("montant").isNotNull())
    q = F.percentile_approx("montant", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(month_key("date_paiement").alias("month"), "type_paiement").agg(
        F.count("montant").alias("payments"), q.alias("_q")
    ).select(
        "month", "type_paiement", "payments",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
