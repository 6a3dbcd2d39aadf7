"""Dimensions, facts and marts against DuckDB statements over the same landed tables."""

from __future__ import annotations

import pytest

from fibremart.operators import dimensions, facts, marts
from fibremart.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "dim_agents": (jobs.dim_agents, dimensions.DIM_AGENTS_SQL),
    "dim_technicians": (jobs.dim_technicians, dimensions.DIM_TECHNICIANS_SQL),
    "dim_clients": (jobs.dim_clients, dimensions.DIM_CLIENTS_SQL),
    "dim_boxes": (jobs.dim_boxes, dimensions.DIM_BOXES_SQL),
    "dim_subscription_plans": (jobs.dim_subscription_plans, dimensions.DIM_SUBSCRIPTION_PLANS_SQL),
    "fact_submissions": (jobs.fact_submissions, facts.FACT_SUBMISSIONS_SQL),
    "fact_installations": (jobs.fact_installations, facts.FACT_INSTALLATIONS_SQL),
    "fact_subscriptions": (jobs.fact_subscriptions, facts.FACT_SUBSCRIPTIONS_SQL),
    "fact_payments": (jobs.fact_payments, facts.FACT_PAYMENTS_SQL),
    "fact_feedback": (jobs.fact_feedback, facts.FACT_FEEDBACK_SQL),
    "fact_monthly_revenue": (jobs.fact_monthly_revenue, marts.FACT_MONTHLY_REVENUE_SQL),
    "fact_customer_ltv": (jobs.fact_customer_ltv, marts.FACT_CUSTOMER_LTV_SQL),
    "fact_payment_success_rate": (jobs.fact_payment_success_rate, marts.FACT_PAYMENT_SUCCESS_RATE_SQL),
    "fact_customer_acquisition": (jobs.fact_customer_acquisition, marts.FACT_CUSTOMER_ACQUISITION_SQL),
    "fact_customer_lifecycle": (jobs.fact_customer_lifecycle, marts.FACT_CUSTOMER_LIFECYCLE_SQL),
    "fact_installation_efficiency": (jobs.fact_installation_efficiency, marts.FACT_INSTALLATION_EFFICIENCY_SQL),
    "fact_technician_performance": (jobs.fact_technician_performance, marts.FACT_TECHNICIAN_PERFORMANCE_SQL),
    "fact_customer_satisfaction": (jobs.fact_customer_satisfaction, marts.FACT_CUSTOMER_SATISFACTION_SQL),
    "fact_churn_analysis": (jobs.fact_churn_analysis, marts.FACT_CHURN_ANALYSIS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf_medium, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_medium), sql, sf_medium)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
