"""Ordered scans equal plain windows (hot key included); plans stay JVM-side with no pair explosions."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fibremart.operators.sequence import ordered_scan
from fibremart.plans import jobs

LAZY_JOBS = [
    "fact_monthly_revenue", "fact_customer_lifecycle", "fact_technician_performance", "fact_customer_acquisition",
    "cohort_retention", "customer_status_history", "plan_change_flows", "subscription_tenure_spells",
    "billing_reconciliation", "client_360", "zone_performance", "failed_payment_recovery", "check_relationships",
    "audit_staff_hire_dates", "open_submissions", "attach_boxes", "resolve_feedback_clients",
]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ordered_scan_equals_a_window(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        # One hot key holds about a third of the rows; NULL keys and repeated days are included.
        key = "hot" if rng.random() < 0.33 else rng.choice(["a", "b", "c", None])
        day = date(2024, 1, 1) + timedelta(days=rng.randrange(40))
        rows.append((key, day, f"id{i:04d}", rng.randrange(5), rng.choice([1, 3, None])))
    df = spark.createDataFrame(rows, "k string, d date, t string, v int, p int")
    got = ordered_scan(df, "k", "d", "t", sum_cols=["v"], lag_cols=["p"]).select("t", "seq", "cum_v", "prev_p")
    w = Window.partitionBy("k").orderBy("d", "t")
    want = df.select(
        "t", F.row_number().over(w).alias("seq"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_v"),
        F.lag("p").over(w).alias("prev_p"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_pair_explosion(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    plan = jobs.active_subscriptions(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_debut), IsNotNull(date_fin), LessThanOrEqual(date_debut" in plan
    ltv = jobs.fact_customer_ltv(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(montant,0)" in ltv
