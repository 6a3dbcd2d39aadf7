"""Analyses against DuckDB statements over the same landed tables."""

from __future__ import annotations

import pytest

from fibremart.operators import analyses, monitoring, retention
from fibremart.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "monthly_renewal_rate": (jobs.monthly_renewal_rate, analyses.MONTHLY_RENEWAL_RATE_SQL),
    "installation_business_delay": (jobs.installation_business_delay, analyses.INSTALLATION_BUSINESS_DELAY_SQL),
    "satisfaction_by_box_model": (jobs.satisfaction_by_box_model, analyses.SATISFACTION_BY_BOX_MODEL_SQL),
    "load_summary": (jobs.load_summary, analyses.LOAD_SUMMARY_SQL),
    "monthly_new_clients": (jobs.monthly_new_clients, analyses.MONTHLY_NEW_CLIENTS_SQL),
    "active_subscriptions": (jobs.active_subscriptions, analyses.ACTIVE_SUBSCRIPTIONS_SQL),
    "cohort_retention": (jobs.cohort_retention, analyses.COHORT_RETENTION_SQL),
    "subscription_tenure_spells": (jobs.subscription_tenure_spells, analyses.SUBSCRIPTION_TENURE_SPELLS_SQL),
    "customer_status_history": (jobs.customer_status_history, analyses.CUSTOMER_STATUS_HISTORY_SQL),
    "plan_change_flows": (jobs.plan_change_flows, analyses.PLAN_CHANGE_FLOWS_SQL),
    "billing_reconciliation": (jobs.billing_reconciliation, analyses.BILLING_RECONCILIATION_SQL),
    "unpaid_periods": (jobs.unpaid_periods, analyses.UNPAID_PERIODS_SQL),
    "installation_backlog": (jobs.installation_backlog, analyses.INSTALLATION_BACKLOG_SQL),
    "failed_payment_recovery": (jobs.failed_payment_recovery, analyses.FAILED_PAYMENT_RECOVERY_SQL),
    "monthly_kpi_scorecard": (jobs.monthly_kpi_scorecard, analyses.MONTHLY_KPI_SCORECARD_SQL),
    "zone_performance": (jobs.zone_performance, analyses.ZONE_PERFORMANCE_SQL),
    "agent_scorecard": (jobs.agent_scorecard, analyses.AGENT_SCORECARD_SQL),
    "box_model_experience": (jobs.box_model_experience, analyses.BOX_MODEL_EXPERIENCE_SQL),
    "client_360": (jobs.client_360, analyses.CLIENT_360_SQL),
    "technician_weekly_workload": (jobs.technician_weekly_workload, analyses.TECHNICIAN_WEEKLY_WORKLOAD_SQL),
    "late_payment_report": (jobs.late_payment_report, analyses.LATE_PAYMENT_REPORT_SQL),
    "visit_retry_report": (jobs.visit_retry_report, analyses.VISIT_RETRY_REPORT_SQL),
    "mrr_movements": (jobs.mrr_movements, retention.MRR_MOVEMENTS_SQL),
    "churn_drivers": (jobs.churn_drivers, retention.CHURN_DRIVERS_SQL),
    "subscriber_survival": (jobs.subscriber_survival, retention.SUBSCRIBER_SURVIVAL_SQL),
    "unusual_kpi_days": (jobs.unusual_kpi_days, monitoring.UNUSUAL_KPI_DAYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf_medium, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_medium), sql, sf_medium)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
