"""Runnable jobs: each reads the landed source tables of one folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with business defaults
(``as_of`` is the extract date of the landed data). Jobs only compose the operators; the
logic lives in ``fibremart.operators`` and ``fibremart.streaming``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibremart import DEFAULT_AS_OF
from fibremart.operators import dimensions as dims
from fibremart.operators import facts
from fibremart.operators import (
    analyses, approx, derivations, graph, marts, models, monitoring, nearby, planning, quality, retention, visits,
)
from fibremart.plans import corrections, loads, warehouse
from fibremart.session import new_run_dir
from fibremart.streaming import payments as payments_stream
from fibremart.sources.tables import Sources, read_in_stored_order


# ---- dimensions -------------------------------------------------------------------------------

def dim_agents(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales-agent dimension: copied attributes, hiring period and tenure in days (negative if hired later)."""
    return dims.dim_agents(Sources(spark, source_dir)["agents"], as_of)


def dim_technicians(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Installer dimension: copied attributes, hiring period and tenure in days."""
    return dims.dim_technicians(Sources(spark, source_dir)["techniciens"], as_of)


def dim_clients(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Subscriber dimension: profile, acquisition period, tenure and geographic zone."""
    return dims.dim_clients(Sources(spark, source_dir)["abonnes"], as_of)


def dim_boxes(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Router dimension: standard model name, tier of the exact raw name and age in days."""
    return dims.dim_boxes(Sources(spark, source_dir)["boxes"], as_of)


def dim_subscription_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan dimension: tier and bandwidth by monthly price, and annual value."""
    return dims.dim_subscription_plans(Sources(spark, source_dir)["forfaits"])


# ---- facts ------------------------------------------------------------------------------------

def fact_submissions(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Installation requests with calendar context and the peak-period flag (day >= 25 or <= 8)."""
    return facts.fact_submissions(Sources(spark, source_dir)["soumissions"], as_of)


def fact_installations(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Visits with crew, calendar parts per date role, delay, lead time and outcome flags."""
    src = Sources(spark, source_dir)
    return facts.fact_installations(src["installations"], src["installation_techniciens"], as_of)


def fact_subscriptions(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Paid periods with calendar parts, activity (end >= as_of), length, value and days remaining."""
    src = Sources(spark, source_dir)
    return facts.fact_subscriptions(src["abonnements"], src["forfaits"], as_of)


def fact_payments(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Payments with calendar parts, success flag (amount > 0), simplified type and amount band."""
    return facts.fact_payments(Sources(spark, source_dir)["paiements"], as_of)


def fact_feedback(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Feedback with calendar parts, rating categories, NPS class and completeness."""
    return facts.fact_feedback(Sources(spark, source_dir)["feedback"], as_of)


# ---- marts ------------------------------------------------------------------------------------

def fact_monthly_revenue(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly collected revenue against revenue expected from periods starting that month."""
    src = Sources(spark, source_dir)
    return marts.fact_monthly_revenue(src["paiements"], src["abonnements"], src["forfaits"], as_of)


def fact_customer_ltv(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per-client lifetime value over distinct successful payments, with recency status and value segment."""
    return marts.fact_customer_ltv(Sources(spark, source_dir)["paiements"], as_of)


def fact_payment_success_rate(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Payment success by count and by amount per payment month and simplified payment type."""
    return marts.fact_payment_success_rate(Sources(spark, source_dir)["paiements"], as_of)


def fact_customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up funnel per acquisition month, zone and agent name, with the agent's share of the month."""
    src = Sources(spark, source_dir)
    return marts.fact_customer_acquisition(src["abonnes"], src["agents"], src["abonnements"], src["paiements"])


def fact_customer_lifecycle(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One profile per subscriber, including those who never subscribed."""
    src = Sources(spark, source_dir)
    return marts.fact_customer_lifecycle(
        src["abonnes"], src["agents"], src["abonnements"], src["paiements"], src["feedback"], as_of
    )


def fact_installation_efficiency(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly completion, punctuality and failure rates by planned month, with month-over-month change."""
    return marts.fact_installation_efficiency(Sources(spark, source_dir)["installations"], as_of)


def fact_technician_performance(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Weighted scorecard per installer, idle ones included (counts 0, score NULL, 'Poor')."""
    src = Sources(spark, source_dir)
    return marts.fact_technician_performance(
        src["techniciens"], src["installations"], src["installation_techniciens"], as_of
    )


def fact_customer_satisfaction(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """NPS and satisfaction per feedback month and client zone, with change from the zone's previous month."""
    src = Sources(spark, source_dir)
    return marts.fact_customer_satisfaction(src["feedback"], src["abonnes"], as_of)


def fact_churn_analysis(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per-client churn counts, churned revenue (monthly price of churned periods), rate and segments."""
    src = Sources(spark, source_dir)
    return marts.fact_churn_analysis(src["abonnements"], src["forfaits"], as_of)


# ---- analyses ---------------------------------------------------------------------------------

def monthly_renewal_rate(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per end month, the percentage of ended periods whose client has a period starting on that end date."""
    return analyses.monthly_renewal_rate(Sources(spark, source_dir)["abonnements"], as_of)


def installation_business_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean Monday-to-Friday days (both ends counted) from request to completed visit; one row."""
    src = Sources(spark, source_dir)
    return analyses.installation_business_delay(src["soumissions"], src["installations"])


def satisfaction_by_box_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean product and technician ratings per raw router model, pairing feedback and routers on the client."""
    src = Sources(spark, source_dir)
    return analyses.satisfaction_by_box_model(src["feedback"], src["boxes"])


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of stored-row counts per table, completed visits, periods by duration and the sign-up range."""
    src = Sources(spark, source_dir)
    return analyses.load_summary(
        src["agents"], src["techniciens"], src["abonnes"], src["installations"], src["abonnements"],
        src["paiements"], src["feedback"], src["boxes"],
    )


def monthly_new_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers created per calendar month ('yyyy-MM'), with no calendar limit."""
    return analyses.monthly_new_clients(Sources(spark, source_dir)["abonnes"])


def active_subscriptions(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Periods running on ``as_of``: started on or before it and ending on or after it."""
    return analyses.active_subscriptions(Sources(spark, source_dir)["abonnements"], as_of)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-period cohort covered by a period k months after the cohort month starts."""
    return analyses.cohort_retention(Sources(spark, source_dir)["abonnements"], as_of)


def subscription_tenure_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each subscriber's periods into continuous spells (touching or overlapping periods join)."""
    return analyses.subscription_tenure_spells(Sources(spark, source_dir)["abonnements"])


def customer_status_history(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Month-end counts of subscribers by lifecycle status (Active, At Risk, Churned)."""
    return analyses.customer_status_history(Sources(spark, source_dir)["abonnements"], as_of)


def plan_change_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan transitions between each subscriber's consecutive periods, per month of the later period."""
    src = Sources(spark, source_dir)
    return analyses.plan_change_flows(src["abonnements"], src["forfaits"])


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per period: expected bill (25000 for a subscriber's first period, else price x months) against amounts
    collected and refunded on it, with a status.
    """
    src = Sources(spark, source_dir)
    return analyses.billing_reconciliation(src["abonnements"], src["forfaits"], src["paiements"])


def unpaid_periods(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Started periods with no successful payment linked, with days since start and failed attempts."""
    src = Sources(spark, source_dir)
    return analyses.unpaid_periods(src["abonnements"], src["paiements"], as_of)


def installation_backlog(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Open requests (filed by ``as_of``, no visit completed by then) with their wait in business days."""
    src = Sources(spark, source_dir)
    return analyses.installation_backlog(src["soumissions"], src["installations"], as_of)


def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, failed payments (amount 0, linked to a period) and how many a successful retry for the same
    client and period recovered within ``window_days`` days.
    """
    return analyses.failed_payment_recovery(Sources(spark, source_dir)["paiements"])


def deduplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per payment id: the last stored version, its number of versions and whether they conflict."""
    return analyses.deduplicate_payments(read_in_stored_order(spark, source_dir, "paiements"))


def monthly_kpi_scorecard(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per month from ``first_month`` to ``as_of``'s month with the headline KPIs; 0 for empty months."""
    src = Sources(spark, source_dir)
    return analyses.monthly_kpi_scorecard(
        src["abonnes"], src["paiements"], src["abonnements"], src["forfaits"], src["installations"], src["feedback"],
        as_of,
    )


def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare zones on subscribers, paying subscribers, revenue, visit completion and satisfaction."""
    src = Sources(spark, source_dir)
    return analyses.zone_performance(
        src["abonnes"], src["paiements"], src["soumissions"], src["installations"], src["feedback"]
    )


def agent_scorecard(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per sales agent (by id, so namesakes stay apart): subscribers signed, converted, active and revenue."""
    src = Sources(spark, source_dir)
    return analyses.agent_scorecard(src["agents"], src["abonnes"], src["abonnements"], src["paiements"], as_of)


def box_model_experience(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per standard router model: routers, subscribers, their mean ratings and the churn of their periods."""
    src = Sources(spark, source_dir)
    return analyses.box_model_experience(src["boxes"], src["feedback"], src["abonnements"], as_of)


def client_360(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One wide row per subscriber: zone, lifetime value, churn, current router and latest feedback."""
    src = Sources(spark, source_dir)
    return analyses.client_360(
        src["abonnes"], src["paiements"], src["abonnements"], src["forfaits"], src["boxes"], src["feedback"], as_of
    )


# ---- data quality -----------------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stored row and declared not-null column holding NULL: table_name, column_name, row_id."""
    return quality.check_not_null(Sources(spark, source_dir).all())


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared key and non-NULL value stored more than once, with its occurrences."""
    return quality.check_unique(Sources(spark, source_dir).all())


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared relationship and non-NULL child key with no parent id, with the child rows holding it."""
    return quality.check_relationships(Sources(spark, source_dir).all())


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared list and distinct non-NULL value outside it, with its occurrences."""
    return quality.check_accepted_values(Sources(spark, source_dir).all())


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stored row and declared range column whose value lies outside the inclusive range."""
    return quality.check_accepted_range(Sources(spark, source_dir).all())


def quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every declared test in one job and write the report table; returns the written report."""
    report = quality.quality_report(Sources(spark, source_dir).all())
    path = f"{out_dir or new_run_dir(spark, 'quality')}/quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def audit_installation_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits whose planned date is not 2-7 business days after the request, or (when there was a call) whose call
    is not 1-2 business days before the visit; first broken rule only.
    """
    src = Sources(spark, source_dir)
    return quality.audit_installation_dates(src["soumissions"], src["installations"])


def audit_subscription_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods whose length differs by more than ``tolerance_days`` from 30 days per month of duration."""
    return quality.audit_subscription_durations(Sources(spark, source_dir)["abonnements"])


def audit_payment_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments breaking the billing rules: initial fee, renewal = price x months, known type."""
    src = Sources(spark, source_dir)
    return quality.audit_payment_amounts(src["paiements"], src["abonnements"], src["forfaits"])


def audit_staff_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers signed by an agent hired later, and crew members hired after the visit's request date."""
    src = Sources(spark, source_dir)
    return quality.audit_staff_hire_dates(
        src["abonnes"], src["agents"], src["installation_techniciens"], src["installations"], src["soumissions"],
        src["techniciens"],
    )


def conform_source(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform every landed table: write conformed rows per table and the quarantine; return the quarantine."""
    return loads.conform_sources(spark, Sources(spark, source_dir).all(), out_dir or new_run_dir(spark, "conform"))


def kpi_threshold_alerts(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, bounds=quality.DEFAULT_INSTALLATION_BOUNDS
) -> DataFrame:
    """Monthly completion, punctuality and failure rates by planned month, with month-over-month change."""
    mart = marts.fact_installation_efficiency(Sources(spark, source_dir)["installations"], as_of)
    return quality.kpi_threshold_alerts(mart, "installation_month", bounds)


# ---- loads and warehouse builds ---------------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the landed tables into a source store (a fresh one unless ``store_dir`` is given)."""
    return loads.load_sources(spark, Sources(spark, source_dir).all(), store_dir or new_run_dir(spark, "store"))


def materialize_warehouse(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, warehouse_dir: str | None = None
) -> DataFrame:
    """Full refresh of all 31 models into a warehouse folder (a fresh one unless given)."""
    return warehouse.materialize_warehouse(
        spark, Sources(spark, source_dir).all(), warehouse_dir or new_run_dir(spark, "warehouse"), as_of
    )


def write_by_month(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the payment and subscription facts partitioned by month; rows per partition."""
    src = Sources(spark, source_dir)
    out = out_dir or new_run_dir(spark, "by_month")
    pay = facts.fact_payments(src["paiements"], as_of)
    subs = facts.fact_subscriptions(src["abonnements"], src["forfaits"], as_of)
    warehouse.write_partitioned(pay, f"{out}/fact_payments", "payment_ym")
    warehouse.write_partitioned(subs, f"{out}/fact_subscriptions", "start_ym")
    return warehouse.partition_counts(spark, f"{out}/fact_payments", pay.schema, "payment_ym", "fact_payments", "ym").unionByName(
        warehouse.partition_counts(spark, f"{out}/fact_subscriptions", subs.schema, "start_ym", "fact_subscriptions", "ym")
    )


def write_by_zone(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the subscriber dimension and the visit fact partitioned by zone; rows per partition."""
    src = Sources(spark, source_dir)
    out = out_dir or new_run_dir(spark, "by_zone")
    clients = dims.dim_clients(src["abonnes"], as_of)
    visits = warehouse.installations_with_zone(
        facts.fact_installations(src["installations"], src["installation_techniciens"], as_of), src["soumissions"], clients
    )
    warehouse.write_partitioned(clients, f"{out}/dim_clients", "geographic_zone")
    warehouse.write_partitioned(visits, f"{out}/fact_installations", "geographic_zone")
    return warehouse.partition_counts(
        spark, f"{out}/dim_clients", clients.schema, "geographic_zone", "dim_clients", "geographic_zone"
    ).unionByName(
        warehouse.partition_counts(
            spark, f"{out}/fact_installations", visits.schema, "geographic_zone", "fact_installations", "geographic_zone"
        )
    )


def refresh_monthly_facts(spark: SparkSession, source_dir: str, warehouse_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bring the payment and subscription facts in ``warehouse_dir`` up to date, writing changed months only."""
    return warehouse.refresh_monthly_facts(spark, Sources(spark, source_dir).all(), warehouse_dir, as_of)


def track_subscriber_changes(spark: SparkSession, source_dir: str, history_dir: str, taken_on: date) -> DataFrame:
    """Add the subscribers landed in ``source_dir`` on ``taken_on`` to their history; returns every version."""
    return warehouse.track_changes(spark, Sources(spark, source_dir)["abonnes"], history_dir, "id", taken_on)


# ---- derivations ------------------------------------------------------------------------------

def open_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One installation request per subscriber, dated at sign-up, with status 'soumis'."""
    return derivations.open_submissions(Sources(spark, source_dir)["abonnes"])


def attach_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill each subscriber's router serial with their latest router (by manufacture date, then serial)."""
    src = Sources(spark, source_dir)
    return derivations.attach_boxes(src["abonnes"], src["boxes"])


def resolve_feedback_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set each feedback row's client from its visit's request; rows with an unknown visit or request drop out."""
    src = Sources(spark, source_dir)
    return derivations.resolve_feedback_clients(src["feedback"], src["installations"], src["soumissions"])


# ---- graphs -----------------------------------------------------------------------------------

def client_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber records of the same person, linked transitively through a shared email or phone."""
    return graph.client_identity_clusters(Sources(spark, source_dir)["abonnes"])


def crew_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of installers connected by shared visits, transitively; lone installers form their own."""
    return graph.crew_components(Sources(spark, source_dir)["installation_techniciens"])


# ---- streams ----------------------------------------------------------------------------------

def stream_payment_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the landed payments as a stream into an upserted payments table; returns the table."""
    root = work_dir or new_run_dir(spark, "payment_ingest")
    return payments_stream.ingest_payments(
        spark, f"{source_dir}/paiements.parquet", f"{root}/table", f"{root}/checkpoint", f"{root}/quarantine"
    )


def stream_monthly_revenue(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running monthly collected revenue over the landed payments read as a stream."""
    root = work_dir or new_run_dir(spark, "revenue_stream")
    return payments_stream.running_monthly_revenue(
        spark, f"{source_dir}/paiements.parquet", f"{root}/state", f"{root}/checkpoint"
    )


def stream_feedback_nps(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running NPS per month over the landed feedback read as a stream."""
    root = work_dir or new_run_dir(spark, "nps_stream")
    return payments_stream.running_feedback_nps(
        spark, f"{source_dir}/feedback.parquet", f"{root}/state", f"{root}/checkpoint"
    )


# ---- approximate aggregates -------------------------------------------------------------------

def approx_installation_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per planned month, completed visits and the approximate median and 90th percentile delay in days."""
    return approx.approx_installation_delay_quantiles(Sources(spark, source_dir)["installations"])


def approx_monthly_paying_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment month, an estimate of distinct paying subscribers and the exact successful payment rows."""
    return approx.approx_monthly_paying_clients(Sources(spark, source_dir)["paiements"])


def approx_payment_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment month and stored payment type, approximate median, 90th and 99th percentile amounts."""
    return approx.approx_payment_amount_quantiles(Sources(spark, source_dir)["paiements"])


# ---- models -----------------------------------------------------------------------------------

def churn_propensity_model(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, model_dir: str | None = None
) -> DataFrame:
    """Train the renewal-churn model on early periods, save it, and score recent periods."""
    src = Sources(spark, source_dir)
    return models.churn_propensity_model(
        src["abonnes"], src["abonnements"], src["paiements"], src["feedback"], src["forfaits"], as_of,
        model_dir or new_run_dir(spark, "churn_model"),
    )


def comment_sentiment_model(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the comment sentiment model on early feedback, save it, and predict later feedback."""
    return models.comment_sentiment_model(
        Sources(spark, source_dir)["feedback"], model_dir or new_run_dir(spark, "sentiment_model")
    )


# ---- planning ---------------------------------------------------------------------------------

def monthly_revenue_forecast(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, horizon: int = 6
) -> DataFrame:
    """Forecast collected revenue for the ``horizon`` months after ``as_of``'s month."""
    src = Sources(spark, source_dir)
    return planning.monthly_revenue_forecast(src["paiements"], src["abonnements"], src["forfaits"], as_of, horizon)


def service_area_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """One row per service area: hub position, subscribers, mean and 90th percentile distance to the hub."""
    return planning.service_area_clusters(Sources(spark, source_dir)["abonnes"], k)


def technician_weekly_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per installer and week (Monday of the planned date's week): visits assigned, completed, completed on time,
    and the share completed on time. Assignments are distinct (visit, installer) pairs whose visit exists.
    """
    src = Sources(spark, source_dir)
    return analyses.technician_weekly_workload(src["installations"], src["installation_techniciens"])


def late_payment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start month of the billed period: successful renewal payments, how many were paid after the period
    started, how many more than ``late_after_days`` days after, and the mean delay of the late ones. Over
    distinct payment rows linked to a known period.
    """
    src = Sources(spark, source_dir)
    return analyses.late_payment_report(src["paiements"], src["abonnements"])


def visit_retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request month ('yyyy-MM' of the request date): requests with at least one visit, those whose first
    visit (earliest planned date, then id) was not completed, those that got a second visit after such a
    failure, and requests completed by any visit, with their rates.
    """
    src = Sources(spark, source_dir)
    return analyses.visit_retry_report(src["soumissions"], src["installations"])


def audit_plan_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods on plans that do not exist and plan names used more than once."""
    src = Sources(spark, source_dir)
    return quality.audit_plan_constraints(src["abonnements"], src["forfaits"])


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of initial, renewal and other payments in each zone, for collections planning."""
    src = Sources(spark, source_dir)
    return analyses.payment_method_mix(src["paiements"], src["abonnes"])


# ---- retention and monitoring -----------------------------------------------------------------


def mrr_movements(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly recurring revenue and what moved it: new, returning, growing, shrinking and lost subscribers."""
    src = Sources(spark, source_dir)
    return retention.mrr_movements(src["abonnements"], src["forfaits"], as_of)


def churn_drivers(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Which plans, durations, zones, visits and ratings go with subscribers who do not renew."""
    src = Sources(spark, source_dir)
    return retention.churn_drivers(src["abonnements"], src["abonnes"], src["installations"], src["feedback"], as_of)


def subscriber_survival(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of subscribers of each zone still served after each month, running subscriptions included."""
    src = Sources(spark, source_dir)
    return retention.subscriber_survival(src["abonnements"], src["abonnes"], as_of)


def unusual_kpi_days(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Days whose sign-ups, revenue, completed visits or feedback are far from usual: incidents and broken loads."""
    src = Sources(spark, source_dir)
    return monitoring.unusual_days(monitoring.daily_figures(src["abonnes"], src["paiements"], src["installations"], src["feedback"]), as_of)


# ---- field operations and data care -----------------------------------------------------------


def nearest_connected_neighbours(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` nearest connected subscribers of each open request, to see whether fibre reaches the place."""
    src = Sources(spark, source_dir)
    return nearby.nearest_connected_neighbours(src["soumissions"], src["installations"], src["abonnes"], src["abonnements"], as_of, k)


def plan_open_visits(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """A visit day and a crew of two for every open request, oldest first, within the installers' daily capacity."""
    src = Sources(spark, source_dir)
    return visits.plan_open_visits(src["soumissions"], src["installations"], src["techniciens"], as_of)


def correct_source_values(spark: SparkSession, source_dir: str, corrected_dir: str | None = None) -> DataFrame:
    """Write the landed tables without their known defects, and return the log of every changed value."""
    return corrections.correct_source_values(spark, Sources(spark, source_dir), corrected_dir or new_run_dir(spark, "corrected"))
