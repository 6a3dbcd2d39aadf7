"""KPI marts: finance, marketing, operations and customer.

Every mart aggregates before it joins, and per-client aggregates are partial on each map task,
so a hot key such as the corporate account (a tenth of all payments) never lands whole in one
task. Distinct counts are planned by Spark as an aggregation on (group key, counted column)
before the group-key shuffle, which spreads a hot group the same way.
Rows are returned unsorted; sorting a mart is a presentation step left to the reader.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.dates import calendar_parts, in_calendar, month_key, whole_months
from fibremart.functions.rules import geographic_zone, pct, simplified_payment_type, value_segment
from fibremart.operators.joins import broadcast_if_small


def distinct_rows(df: DataFrame, distinct: bool = False) -> DataFrame:
    """Exact repeated rows counted once; ``distinct`` tells that ``df`` has none, which spares a shuffle of all rows."""
    return df if distinct else df.dropDuplicates()


def _plan_prices(forfaits: DataFrame) -> DataFrame:
    return broadcast_if_small(forfaits.select(F.col("id").alias("_plan_id"), F.col("prix_mensuel")))


# --------------------------------------------------------------------------------------------
# Finance
# --------------------------------------------------------------------------------------------


def fact_monthly_revenue(paiements: DataFrame, abonnements: DataFrame, forfaits: DataFrame, as_of: date, distinct: bool = False) -> DataFrame:
    """Monthly collected revenue against revenue expected from periods starting that month.

    Collected side: distinct successful payments per payment month. Expected side: plan price
    times months of periods per start month. The two sides are full-outer joined on equal,
    non-NULL month keys without merging the keys, so a month with periods but no successful
    payment has NULL payment_year/month/ym. MRR is cash received that month.
    """
    paid = distinct_rows(paiements, distinct).where(F.col("montant") > 0).select(
        *calendar_parts("date_paiement", "payment", as_of)[:2],
        calendar_parts("date_paiement", "payment", as_of)[3],
        "client_id", "abonnement_id", "montant",
    )
    collected = paid.groupBy("payment_year", "payment_month", "payment_ym").agg(
        F.sum("montant").alias("total_revenue"),
        F.countDistinct("client_id").alias("paying_clients"),
        F.countDistinct("abonnement_id").alias("transactions"),
        F.avg("montant").alias("avg_transaction_value"),
    )
    subs = abonnements.join(_plan_prices(forfaits), F.col("forfait_id") == F.col("_plan_id"), "left").select(
        F.when(in_calendar("date_debut", as_of), month_key("date_debut")).alias("start_ym"),
        "client_id",
        (F.col("prix_mensuel") * F.col("duree_renouvellement")).cast("long").alias("value"),
    )
    expected = subs.groupBy("start_ym").agg(
        F.sum("value").alias("expected_revenue"), F.countDistinct("client_id").alias("subscribed_clients")
    )

    joined = collected.join(expected, collected["payment_ym"] == expected["start_ym"], "full")
    return joined.select(
        "payment_year", "payment_month", "payment_ym",
        F.col("total_revenue").cast("long").alias("total_revenue"),
        F.col("paying_clients").cast("long").alias("paying_clients"),
        "transactions",
        "avg_transaction_value",
        F.col("expected_revenue").cast("long").alias("expected_revenue"),
        F.col("subscribed_clients").cast("long").alias("subscribed_clients"),
        F.when(F.col("transactions") > 0, F.col("total_revenue")).otherwise(F.lit(0)).cast("long").alias("mrr"),
        F.when(F.col("paying_clients").isNotNull(),
               pct("paying_clients", F.coalesce("subscribed_clients", F.lit(0)))).alias("conversion_rate_percent"),
    )


def fact_customer_ltv(paiements: DataFrame, as_of: date, distinct: bool = False) -> DataFrame:
    """Per-client lifetime value over distinct successful payments, with recency status and value segment.

    ``engagement_months`` counts whole months (a month counts once its day is reached).
    Status: last payment on or after as_of minus one month 'Active', minus three months
    'At Risk', else 'Churned'.
    """
    paid = distinct_rows(paiements, distinct).where(F.col("montant") > 0)
    # Per (client, period) first, so a client with very many payments is pre-aggregated on every task.
    per_period = paid.groupBy("client_id", "abonnement_id").agg(
        F.min("date_paiement").alias("first"), F.max("date_paiement").alias("last"),
        F.sum("montant").alias("revenue"), F.count(F.lit(1)).alias("n"),
    )
    per_client = per_period.groupBy("client_id").agg(
        F.min("first").alias("first_payment_date"),
        F.max("last").alias("last_payment_date"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.count("abonnement_id").alias("total_subscriptions"),
        F.sum("n").cast("long").alias("total_payments"),
    )
    months = whole_months("first_payment_date", "last_payment_date")
    last = F.col("last_payment_date")
    return per_client.select(
        "client_id", "first_payment_date", "last_payment_date", "total_revenue", "total_subscriptions",
        "total_payments",
        (F.col("total_revenue") / F.col("total_payments")).alias("avg_payment_amount"),
        months.alias("engagement_months"),
        F.when(months > 0, F.col("total_revenue") / months).otherwise(F.lit(0.0)).alias("monthly_ltv"),
        F.when(last >= F.add_months(F.lit(as_of), -1), "Active")
        .when(last >= F.add_months(F.lit(as_of), -3), "At Risk")
        .otherwise("Churned").alias("customer_status"),
        value_segment("total_revenue").alias("customer_value_segment"),
    )


def fact_payment_success_rate(paiements: DataFrame, as_of: date, distinct: bool = False) -> DataFrame:
    """Payment success by count and by amount per payment month and simplified payment type.

    Over distinct payment rows; a payment succeeds when its amount is positive (NULL fails). Where a group has no
    amount at all, the processed, failed and average amounts are NULL.
    ``avg_payment_amount`` truncates toward zero.
    """
    amount = F.col("montant")
    ok = amount > 0
    rows = distinct_rows(paiements, distinct).select(
        *calendar_parts("date_paiement", "payment", as_of)[:2],
        calendar_parts("date_paiement", "payment", as_of)[3],
        simplified_payment_type("type_paiement").alias("simplified_payment_type"),
        amount,
    )
    agg = rows.groupBy("payment_year", "payment_month", "payment_ym", "simplified_payment_type").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(ok).alias("successful_payments"),
        F.sum(amount).cast("long").alias("total_amount_processed"),
        F.sum(F.when(ok, amount).otherwise(F.lit(0))).cast("long").alias("successful_amount"),
        F.sum(F.when(ok, F.lit(0)).otherwise(amount)).cast("long").alias("failed_amount"),
    )
    return agg.select(
        "payment_year", "payment_month", "payment_ym", "simplified_payment_type", "total_payments",
        "successful_payments",
        (F.col("total_payments") - F.col("successful_payments")).alias("failed_payments"),
        "total_amount_processed", "successful_amount", "failed_amount",
        pct("successful_payments", "total_payments").alias("success_rate_percent"),
        pct("successful_amount", "total_amount_processed").alias("amount_success_rate_percent"),
        F.expr("total_amount_processed div total_payments").alias("avg_payment_amount"),
    )


# --------------------------------------------------------------------------------------------
# Marketing
# --------------------------------------------------------------------------------------------


def _client_keys(df: DataFrame, flag: str) -> DataFrame:
    """One row per distinct non-NULL client_id of ``df`` with a true ``flag`` column."""
    return df.where(F.col("client_id").isNotNull()).select("client_id").distinct().withColumn(flag, F.lit(True))


def fact_customer_acquisition(abonnes: DataFrame, agents: DataFrame, abonnements: DataFrame, paiements: DataFrame) -> DataFrame:
    """Sign-up funnel per acquisition month, zone and agent name, with the agent's share of the month.

    Namesake agents merge into one row because the grouping is by name. ``payment_rate_percent``
    can exceed 100 since paying is judged by any payment row, converted or not.
    """
    names = broadcast_if_small(agents.select(F.col("id").alias("_agent_id"), F.col("nom").alias("agent_name")))
    clients = (
        abonnes.select(
            F.col("id").alias("client_id"), "agent_id",
            month_key("created_at").alias("acquisition_month"),
            geographic_zone("latitude", "longitude").alias("geographic_zone"),
        )
        .join(_client_keys(abonnements, "converted"), "client_id", "left")
        .join(_client_keys(paiements, "paying"), "client_id", "left")
        .join(names, F.col("agent_id") == F.col("_agent_id"), "left")
    )
    grouped = clients.groupBy("acquisition_month", "geographic_zone", "agent_name").agg(
        F.count(F.lit(1)).alias("new_clients"),
        F.count_if(F.col("converted").isNotNull()).alias("converted_clients"),
        F.count_if(F.col("paying").isNotNull()).alias("paying_clients"),
    )
    month = Window.partitionBy("acquisition_month")
    return grouped.select(
        "acquisition_month", "geographic_zone", "agent_name", "new_clients", "converted_clients", "paying_clients",
        pct("converted_clients", "new_clients").alias("conversion_rate_percent"),
        pct("paying_clients", "converted_clients").alias("payment_rate_percent"),
        pct("new_clients", F.sum("new_clients").over(month)).alias("agent_market_share_percent"),
    )


def fact_customer_lifecycle(
    abonnes: DataFrame, agents: DataFrame, abonnements: DataFrame, paiements: DataFrame, feedback: DataFrame,
    as_of: date, distinct: bool = False,
) -> DataFrame:
    """One profile per subscriber, including those who never subscribed.

    Revenue is the sum of any-sign amounts of distinct payments linked to the subscriber's
    periods, multiplied by max(distinct feedback rows of the subscriber, 1): the profile keeps
    the fan-out of a payments-beside-feedback join, so ``total_revenue`` overstates cash for
    clients who rated more than once. Use ``fact_customer_ltv`` for cash received.
    """
    paid = distinct_rows(paiements, distinct).select("abonnement_id", "montant").where(F.col("abonnement_id").isNotNull())
    per_period_revenue = paid.groupBy("abonnement_id").agg(F.sum("montant").alias("_rev"))
    # One pipeline over the periods: per (client, period) dates, the period's revenue joined on
    # its id, then per-client figures, so the periods are scanned and shuffled once: dealt out by id, they serve the join too.
    per_period = abonnements.select("client_id", "id", "date_debut", "date_fin").repartition("id").groupBy("client_id", "id").agg(
        F.min("date_debut").alias("_first"), F.max("date_fin").alias("_last")
    ).join(per_period_revenue, F.col("id") == F.col("abonnement_id"), "left")
    per_client_periods = per_period.groupBy("client_id").agg(
        F.min("_first").alias("first_subscription_date"),
        F.max("_last").alias("last_subscription_date"),
        F.count("id").alias("total_subscriptions"),
        F.sum("_rev").alias("_revenue"),
    )
    fb = distinct_rows(feedback).groupBy("client_id").agg(
        F.max("date_soumission").alias("last_feedback_date"),
        F.avg("satisfaction_produit").alias("avg_product_satisfaction"),
        F.avg("note_techniciens").alias("avg_technician_rating"),
        F.count(F.lit(1)).alias("_feedbacks"),
    )
    names = broadcast_if_small(agents.select(F.col("id").alias("_agent_id"), F.col("nom").alias("agent_name")))
    base = abonnes.select(
        F.col("id").alias("client_id"),
        F.col("prenom").alias("client_first_name"),
        F.col("nom").alias("client_last_name"),
        F.col("email").alias("client_email"),
        F.col("created_at").alias("client_created_at"),
        geographic_zone("latitude", "longitude").alias("geographic_zone"),
        "agent_id",
    )
    joined = (
        base.join(names, F.col("agent_id") == F.col("_agent_id"), "left")
        .join(per_client_periods, "client_id", "left")
        .join(fb, "client_id", "left")
    )
    first, last = F.col("first_subscription_date"), F.col("last_subscription_date")
    revenue_col = (F.col("_revenue") * F.greatest(F.coalesce("_feedbacks", F.lit(0)), F.lit(1))).cast("long")
    months = F.coalesce(whole_months(first, last), F.lit(0))
    return joined.select(
        "client_id", "client_first_name", "client_last_name", "client_email", "client_created_at",
        "geographic_zone", "agent_id", "agent_name", "first_subscription_date", "last_subscription_date",
        F.coalesce("total_subscriptions", F.lit(0)).alias("total_subscriptions"),
        revenue_col.alias("total_revenue"),
        "last_feedback_date", "avg_product_satisfaction", "avg_technician_rating",
        F.coalesce(F.datediff(last, first), F.lit(0)).alias("total_engagement_days"),
        months.alias("total_engagement_months"),
        F.when(months > 0, revenue_col / months).otherwise(F.lit(0.0)).alias("monthly_value"),
        F.when(last.isNull(), "Prospect")
        .when(last >= F.lit(as_of), "Active")
        .when(last >= F.add_months(F.lit(as_of), -3), "At Risk")
        .otherwise("Churned").alias("customer_status"),
        value_segment(revenue_col).alias("value_segment"),
        F.when(months > 12, "Loyal").when(months > 6, "Engaged").when(months > 0, "New")
        .otherwise("Prospect").alias("engagement_segment"),
    )


# --------------------------------------------------------------------------------------------
# Operations
# --------------------------------------------------------------------------------------------


def fact_installation_efficiency(installations: DataFrame, as_of: date) -> DataFrame:
    """Monthly completion, punctuality and failure rates by planned month, with month-over-month change.

    Changes compare with the previous row in month order, the NULL month last. The window runs
    over one row per month, so it stays small at any data size.
    """
    planned, actual, call = F.col("date_planifiee"), F.col("date_realisation"), F.col("date_appel")
    done = actual.isNotNull()
    agg = installations.select(
        F.when(in_calendar(planned, as_of), month_key(planned)).alias("installation_month"), planned, actual, call
    ).groupBy("installation_month").agg(
        F.count(F.lit(1)).alias("total_installations"),
        F.count_if(done).alias("completed_installations"),
        F.count_if(done & (actual <= planned)).alias("on_time_installations"),
        F.count_if(done & (actual > planned)).alias("delayed_installations"),
        F.count_if(~done).alias("failed_installations"),
        F.avg(F.datediff(actual, planned)).alias("avg_delay_days"),
        F.avg(F.datediff(actual, call)).alias("avg_lead_time_days"),
    )
    order = Window.orderBy(F.col("installation_month").asc_nulls_last())
    rates = agg.select(
        "*",
        pct("completed_installations", "total_installations").alias("completion_rate_percent"),
        pct("on_time_installations", "completed_installations").alias("on_time_rate_percent"),
        pct("failed_installations", "total_installations").alias("failure_rate_percent"),
    )
    return rates.select(
        "*",
        (F.col("completion_rate_percent") - F.lag("completion_rate_percent").over(order)).alias("completion_rate_change"),
        (F.col("on_time_rate_percent") - F.lag("on_time_rate_percent").over(order)).alias("on_time_rate_change"),
    )


def fact_technician_performance(
    techniciens: DataFrame, installations: DataFrame, crews: DataFrame, as_of: date
) -> DataFrame:
    """Weighted scorecard per installer, idle ones included (counts 0, score NULL, 'Poor').

    Assignments are distinct (visit, installer) pairs whose visit exists; the crew array is
    exploded into an equi-join rather than probed with array membership.
    """
    planned, actual, call = F.col("date_planifiee"), F.col("date_realisation"), F.col("date_appel")
    pairs = crews.where(F.col("installation_id").isNotNull() & F.col("technicien_id").isNotNull()).dropDuplicates(
        ["installation_id", "technicien_id"]
    )
    visits = installations.select(F.col("id").alias("installation_id"), planned, actual, call)
    assigned = pairs.join(visits, "installation_id")
    done = actual.isNotNull()
    per_tech = assigned.groupBy("technicien_id").agg(
        F.count(F.lit(1)).alias("total_assignments"),
        F.count_if(done).alias("completed_installations"),
        F.count_if(actual <= planned).alias("on_time_installations"),
        F.count_if(~done).alias("failed_installations"),
        F.avg(F.datediff(actual, planned)).alias("avg_delay_days"),
        F.avg(F.datediff(actual, call)).alias("avg_lead_time_days"),
        F.max(actual).alias("last_installation_date"),
    )
    tech = techniciens.select(
        F.col("id").alias("technician_id"), F.col("nom").alias("technician_name"),
        F.col("created_at").alias("technician_created_at"),
    )
    joined = tech.join(per_tech, tech["technician_id"] == per_tech["technicien_id"], "left")
    counts = ["total_assignments", "completed_installations", "on_time_installations", "failed_installations"]
    base = joined.select(
        "technician_id", "technician_name", "technician_created_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "avg_delay_days", "avg_lead_time_days", "last_installation_date",
    )
    tenure = F.datediff(F.lit(as_of), F.to_date("technician_created_at"))
    scored = base.select(
        "*",
        pct("completed_installations", "total_assignments").alias("success_rate_percent"),
        pct("on_time_installations", "completed_installations").alias("on_time_rate_percent"),
        tenure.alias("technician_tenure_days"),
    )
    score = (
        F.col("success_rate_percent") * 0.4 + F.col("on_time_rate_percent") * 0.4
        + (F.lit(100.0) - F.col("avg_delay_days")) * 0.2
    )
    return scored.select(
        "*",
        F.when(
            F.col("technician_tenure_days") > 0,
            F.col("completed_installations") / (F.col("technician_tenure_days") / 30.0),
        ).otherwise(F.lit(0.0)).alias("installations_per_month"),
        score.alias("performance_score"),
    ).withColumn(
        "performance_category",
        F.when(F.col("performance_score") >= 80, "Excellent")
        .when(F.col("performance_score") >= 60, "Good")
        .when(F.col("performance_score") >= 40, "Average")
        .otherwise("Poor"),
    ).select(
        "technician_id", "technician_name", "technician_created_at", *counts, "avg_delay_days",
        "avg_lead_time_days", "last_installation_date", "success_rate_percent", "on_time_rate_percent",
        "technician_tenure_days", "installations_per_month", "performance_score", "performance_category",
    )


# --------------------------------------------------------------------------------------------
# Customer
# --------------------------------------------------------------------------------------------


def fact_customer_satisfaction(feedback: DataFrame, abonnes: DataFrame, as_of: date) -> DataFrame:
    """NPS and satisfaction per feedback month and client zone, with change from the zone's previous month.

    Over distinct feedback rows; the zone is NULL for feedback of an unknown client.
    """
    product, tech = F.col("satisfaction_produit"), F.col("note_techniciens")
    zones = abonnes.select(F.col("id").alias("_cid"), geographic_zone("latitude", "longitude").alias("geographic_zone"))
    # Counts and sums per (client, month) first, so only one row per client and month meets the zone.
    counts = {
        "total_feedbacks": F.lit(True),
        "complete_feedbacks": product.isNotNull() & tech.isNotNull(),
        "positive_product_feedbacks": product >= 4,
        "positive_technician_feedbacks": tech >= 4,
        "neutral_product_feedbacks": product == 3,
        "neutral_technician_feedbacks": tech == 3,
        "negative_product_feedbacks": product <= 2,
        "negative_technician_feedbacks": tech <= 2,
    }
    per_client = distinct_rows(feedback).groupBy(
        "client_id",
        F.when(in_calendar("date_soumission", as_of), month_key("date_soumission")).alias("feedback_month"),
    ).agg(
        *[F.count_if(cond).alias(name) for name, cond in counts.items()],
        F.sum(product).alias("_ps"), F.count(product).alias("_pn"), F.sum(tech).alias("_ts"), F.count(tech).alias("_tn"),
    )
    rows = per_client.join(zones, F.col("client_id") == F.col("_cid"), "left")
    agg = rows.groupBy("feedback_month", "geographic_zone").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.sum("_ps").alias("_ps"), F.sum("_pn").alias("_pn"), F.sum("_ts").alias("_ts"), F.sum("_tn").alias("_tn"),
    ).select(
        "feedback_month", "geographic_zone", "total_feedbacks", "complete_feedbacks",
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_product_satisfaction"),
        F.when(F.col("_tn") > 0, F.col("_ts") / F.col("_tn")).alias("avg_technician_rating"),
        *[name for name in counts if name not in ("total_feedbacks", "complete_feedbacks")],
    )
    scored = agg.select(
        "*",
        ((F.col("positive_product_feedbacks") - F.col("negative_product_feedbacks")).cast("double")
         / F.col("total_feedbacks") * 100.0).alias("nps_score"),
        pct("positive_product_feedbacks", "total_feedbacks").alias("product_satisfaction_rate_percent"),
        pct("positive_technician_feedbacks", "total_feedbacks").alias("technician_satisfaction_rate_percent"),
        pct("complete_feedbacks", "total_feedbacks").alias("complete_feedback_rate_percent"),
        ((F.col("avg_product_satisfaction") + F.col("avg_technician_rating")) / 2).alias("overall_satisfaction_score"),
    )
    zone = Window.partitionBy("geographic_zone").orderBy(F.col("feedback_month").asc_nulls_last())
    return scored.select(
        "*",
        (F.col("nps_score") - F.lag("nps_score").over(zone)).alias("nps_change"),
        (F.col("overall_satisfaction_score") - F.lag("overall_satisfaction_score").over(zone)).alias(
            "satisfaction_change"
        ),
    )


def fact_churn_analysis(abonnements: DataFrame, forfaits: DataFrame, as_of: date) -> DataFrame:
    """Per-client churn counts, churned revenue (monthly price of churned periods), rate and segments.

    Every expired period counts as churn, renewed or not; ``monthly_renewal_rate`` is the
    measure that accounts for renewals.
    """
    end = F.col("date_fin")
    today = F.lit(as_of)
    churned = end < today
    rows = abonnements.join(_plan_prices(forfaits), F.col("forfait_id") == F.col("_plan_id"), "left")
    agg = rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_if(end >= today).alias("active_subscriptions"),
        F.count_if(churned & (end >= F.date_sub(today, 30))).alias("recent_churns"),
        F.count_if(end < F.date_sub(today, 30)).alias("historical_churns"),
        F.avg(F.datediff(end, F.col("date_debut"))).alias("avg_subscription_duration"),
        F.coalesce(F.sum(F.when(churned, F.col("prix_mensuel")).otherwise(F.lit(0))), F.lit(0))
        .cast("long").alias("churned_revenue"),
    )
    base = agg.select(
        "client_id", "total_subscriptions", "active_subscriptions", "recent_churns", "historical_churns",
        (F.col("recent_churns") + F.col("historical_churns")).alias("total_churns"),
        "avg_subscription_duration", "churned_revenue",
    )
    rate = pct("total_churns", "total_subscriptions")
    scored = base.select(
        "*",
        rate.alias("churn_rate_percent"),
        F.when(F.col("total_churns") > 0, F.expr("churned_revenue div total_churns"))
        .otherwise(F.lit(0)).cast("long").alias("avg_churned_subscription_value"),
    )
    r, n = F.col("churn_rate_percent"), F.col("total_subscriptions")
    return scored.select(
        "*",
        F.when(r >= 50, "High Risk").when(r >= 25, "Medium Risk").when(r >= 10, "Low Risk")
        .otherwise("Stable").alias("churn_risk_category"),
        F.when((n > 5) & (r < 20), "Loyal").when((n > 2) & (r < 30), "Engaged")
        .when((n <= 2) & (r >= 30), "High Churn Risk").otherwise("Standard").alias("customer_behavior_segment"),
    )


# DuckDB statements computing the same marts over the source tables (as_of 2025-12-31).
_CAL = "BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'"
_ZONE_SQL = """CASE WHEN latitude BETWEEN 6.3 AND 6.5 AND longitude BETWEEN 2.2 AND 2.5 THEN 'Cotonou'
         WHEN latitude BETWEEN 6.6 AND 6.8 AND longitude BETWEEN 2.0 AND 2.3 THEN 'Porto-Novo'
         WHEN latitude BETWEEN 6.4 AND 6.6 AND longitude BETWEEN 2.1 AND 2.3 THEN 'Ouidah'
         ELSE 'Autre' END"""
_MONTHS_SQL = "(CAST(date_part('year', age({b}, {a})) AS INTEGER) * 12 + CAST(date_part('month', age({b}, {a})) AS INTEGER))"

FACT_MONTHLY_REVENUE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM paiements),
a AS (
  SELECT CASE WHEN date_paiement {_CAL} THEN CAST(year(date_paiement) AS INTEGER) END AS payment_year,
         CASE WHEN date_paiement {_CAL} THEN CAST(month(date_paiement) AS INTEGER) END AS payment_month,
         CASE WHEN date_paiement {_CAL} THEN strftime(date_paiement, '%Y-%m') END AS payment_ym,
         CAST(sum(montant) AS BIGINT) AS total_revenue,
         count(DISTINCT client_id) AS paying_clients,
         count(DISTINCT abonnement_id) AS transactions,
         avg(montant) AS avg_transaction_value
  FROM p WHERE montant > 0 GROUP BY 1, 2, 3
),
b AS (
  SELECT CASE WHEN s.date_debut {_CAL} THEN strftime(s.date_debut, '%Y-%m') END AS start_ym,
         CAST(sum(CAST(f.prix_mensuel AS BIGINT) * s.duree_renouvellement) AS BIGINT) AS expected_revenue,
         count(DISTINCT s.client_id) AS subscribed_clients
  FROM abonnements s LEFT JOIN forfaits f ON s.forfait_id = f.id GROUP BY 1
)
SELECT a.payment_year, a.payment_month, a.payment_ym, a.total_revenue,
       CAST(a.paying_clients AS BIGINT) AS paying_clients, CAST(a.transactions AS BIGINT) AS transactions,
       a.avg_transaction_value, b.expected_revenue, CAST(b.subscribed_clients AS BIGINT) AS subscribed_clients,
       CAST(CASE WHEN a.transactions > 0 THEN a.total_revenue ELSE 0 END AS BIGINT) AS mrr,
       CASE WHEN a.paying_clients IS NULL THEN NULL
            WHEN COALESCE(b.subscribed_clients, 0) > 0 THEN (CAST(a.paying_clients AS DOUBLE) / b.subscribed_clients) * 100
            ELSE 0.0 END AS conversion_rate_percent
FROM a FULL OUTER JOIN b ON a.payment_ym = b.start_ym
"""

FACT_CUSTOMER_LTV_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM paiements),
c AS (
  SELECT client_id, min(date_paiement) AS first_payment_date, max(date_paiement) AS last_payment_date,
         CAST(sum(montant) AS BIGINT) AS total_revenue, count(DISTINCT abonnement_id) AS total_subscriptions,
         count(*) AS total_payments, avg(montant) AS avg_payment_amount
  FROM p WHERE montant > 0 GROUP BY client_id
)
SELECT client_id, first_payment_date, last_payment_date, total_revenue,
       CAST(total_subscriptions AS BIGINT) AS total_subscriptions, CAST(total_payments AS BIGINT) AS total_payments,
       avg_payment_amount,
       {_MONTHS_SQL.format(a='first_payment_date', b='last_payment_date')} AS engagement_months,
       CASE WHEN {_MONTHS_SQL.format(a='first_payment_date', b='last_payment_date')} > 0
            THEN total_revenue / {_MONTHS_SQL.format(a='first_payment_date', b='last_payment_date')} ELSE 0.0 END AS monthly_ltv,
       CASE WHEN last_payment_date >= DATE '2025-12-31' - INTERVAL 1 MONTH THEN 'Active'
            WHEN last_payment_date >= DATE '2025-12-31' - INTERVAL 3 MONTH THEN 'At Risk'
            ELSE 'Churned' END AS customer_status,
       CASE WHEN total_revenue > 100000 THEN 'VIP' WHEN total_revenue > 50000 THEN 'Premium'
            WHEN total_revenue > 20000 THEN 'Regular' ELSE 'New' END AS customer_value_segment
FROM c
"""

FACT_PAYMENT_SUCCESS_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM paiements),
g AS (
  SELECT CASE WHEN date_paiement {_CAL} THEN CAST(year(date_paiement) AS INTEGER) END AS payment_year,
         CASE WHEN date_paiement {_CAL} THEN CAST(month(date_paiement) AS INTEGER) END AS payment_month,
         CASE WHEN date_paiement {_CAL} THEN strftime(date_paiement, '%Y-%m') END AS payment_ym,
         CASE WHEN type_paiement = 'initial' THEN 'Initial' WHEN type_paiement = 'renouvellement' THEN 'Renewal'
              ELSE 'Other' END AS simplified_payment_type,
         count(*) AS total_payments,
         count(*) FILTER (WHERE montant > 0) AS successful_payments,
         CAST(sum(montant) AS BIGINT) AS total_amount_processed,
         CAST(sum(CASE WHEN montant > 0 THEN montant ELSE 0 END) AS BIGINT) AS successful_amount,
         CAST(sum(CASE WHEN montant > 0 THEN 0 ELSE montant END) AS BIGINT) AS failed_amount
  FROM p GROUP BY 1, 2, 3, 4
)
SELECT payment_year, payment_month, payment_ym, simplified_payment_type,
       CAST(total_payments AS BIGINT) AS total_payments, CAST(successful_payments AS BIGINT) AS successful_payments,
       CAST(total_payments - successful_payments AS BIGINT) AS failed_payments,
       total_amount_processed, successful_amount, failed_amount,
       CASE WHEN total_payments > 0 THEN (CAST(successful_payments AS DOUBLE) / total_payments) * 100 ELSE 0.0 END
         AS success_rate_percent,
       CASE WHEN total_amount_processed > 0 THEN (CAST(successful_amount AS DOUBLE) / total_amount_processed) * 100
            ELSE 0.0 END AS amount_success_rate_percent,
       CAST(trunc(total_amount_processed / total_payments) AS BIGINT) AS avg_payment_amount
FROM g
"""

FACT_CUSTOMER_ACQUISITION_SQL = f"""
WITH c AS (
  SELECT strftime(c.created_at, '%Y-%m') AS acquisition_month,
         {_ZONE_SQL.replace('latitude', 'c.latitude').replace('longitude', 'c.longitude')} AS geographic_zone,
         ag.nom AS agent_name,
         EXISTS (SELECT 1 FROM abonnements s WHERE s.client_id = c.id) AS converted,
         EXISTS (SELECT 1 FROM paiements p WHERE p.client_id = c.id) AS paying
  FROM abonnes c LEFT JOIN agents ag ON c.agent_id = ag.id
),
g AS (
  SELECT acquisition_month, geographic_zone, agent_name, count(*) AS new_clients,
         count(*) FILTER (WHERE converted) AS converted_clients, count(*) FILTER (WHERE paying) AS paying_clients
  FROM c GROUP BY 1, 2, 3
)
SELECT acquisition_month, geographic_zone, agent_name, CAST(new_clients AS BIGINT) AS new_clients,
       CAST(converted_clients AS BIGINT) AS converted_clients, CAST(paying_clients AS BIGINT) AS paying_clients,
       CASE WHEN new_clients > 0 THEN (CAST(converted_clients AS DOUBLE) / new_clients) * 100 ELSE 0.0 END
         AS conversion_rate_percent,
       CASE WHEN converted_clients > 0 THEN (CAST(paying_clients AS DOUBLE) / converted_clients) * 100 ELSE 0.0 END
         AS payment_rate_percent,
       (CAST(new_clients AS DOUBLE) / sum(new_clients) OVER (PARTITION BY acquisition_month)) * 100
         AS agent_market_share_percent
FROM g
"""

FACT_CUSTOMER_LIFECYCLE_SQL = f"""
WITH per AS (
  SELECT client_id, min(date_debut) AS first_subscription_date, max(date_fin) AS last_subscription_date,
         count(DISTINCT id) AS total_subscriptions
  FROM abonnements GROUP BY client_id
),
owner AS (SELECT DISTINCT id, client_id FROM abonnements WHERE id IS NOT NULL),
p AS (SELECT DISTINCT * FROM paiements),
rev AS (
  SELECT o.client_id, sum(p.montant) AS revenue
  FROM p JOIN owner o ON p.abonnement_id = o.id GROUP BY o.client_id
),
fb AS (
  SELECT client_id, max(date_soumission) AS last_feedback_date, avg(satisfaction_produit) AS avg_product_satisfaction,
         avg(note_techniciens) AS avg_technician_rating, count(*) AS feedbacks
  FROM (SELECT DISTINCT * FROM feedback) GROUP BY client_id
),
j AS (
  SELECT c.id AS client_id, c.prenom AS client_first_name, c.nom AS client_last_name, c.email AS client_email,
         c.created_at AS client_created_at,
         {_ZONE_SQL.replace('latitude', 'c.latitude').replace('longitude', 'c.longitude')} AS geographic_zone,
         c.agent_id, ag.nom AS agent_name, per.first_subscription_date, per.last_subscription_date,
         CAST(COALESCE(per.total_subscriptions, 0) AS BIGINT) AS total_subscriptions,
         CAST(rev.revenue * greatest(COALESCE(fb.feedbacks, 0), 1) AS BIGINT) AS total_revenue,
         fb.last_feedback_date, fb.avg_product_satisfaction, fb.avg_technician_rating,
         CAST(COALESCE(per.last_subscription_date - per.first_subscription_date, 0) AS INTEGER) AS total_engagement_days,
         COALESCE({_MONTHS_SQL.format(a='per.first_subscription_date', b='per.last_subscription_date')}, 0)
           AS total_engagement_months
  FROM abonnes c LEFT JOIN agents ag ON c.agent_id = ag.id
       LEFT JOIN per ON per.client_id = c.id LEFT JOIN rev ON rev.client_id = c.id
       LEFT JOIN fb ON fb.client_id = c.id
)
SELECT client_id, client_first_name, client_last_name, client_email, client_created_at, geographic_zone,
       agent_id, agent_name, first_subscription_date, last_subscription_date, total_subscriptions, total_revenue,
       last_feedback_date, avg_product_satisfaction, avg_technician_rating, total_engagement_days,
       total_engagement_months,
       CASE WHEN total_engagement_months > 0 THEN total_revenue / total_engagement_months ELSE 0.0 END AS monthly_value,
       CASE WHEN last_subscription_date IS NULL THEN 'Prospect'
            WHEN last_subscription_date >= DATE '2025-12-31' THEN 'Active'
            WHEN last_subscription_date >= DATE '2025-12-31' - INTERVAL 3 MONTH THEN 'At Risk'
            ELSE 'Churned' END AS customer_status,
       CASE WHEN total_revenue > 100000 THEN 'VIP' WHEN total_revenue > 50000 THEN 'Premium'
            WHEN total_revenue > 20000 THEN 'Regular' ELSE 'New' END AS value_segment,
       CASE WHEN total_engagement_months > 12 THEN 'Loyal' WHEN total_engagement_months > 6 THEN 'Engaged'
            WHEN total_engagement_months > 0 THEN 'New' ELSE 'Prospect' END AS engagement_segment
FROM j
"""

FACT_INSTALLATION_EFFICIENCY_SQL = f"""
WITH g AS (
  SELECT CASE WHEN date_planifiee {_CAL} THEN strftime(date_planifiee, '%Y-%m') END AS installation_month,
         count(*) AS total_installations,
         count(*) FILTER (WHERE date_realisation IS NOT NULL) AS completed_installations,
         count(*) FILTER (WHERE date_realisation IS NOT NULL AND date_realisation <= date_planifiee) AS on_time_installations,
         count(*) FILTER (WHERE date_realisation IS NOT NULL AND date_realisation > date_planifiee) AS delayed_installations,
         count(*) FILTER (WHERE date_realisation IS NULL) AS failed_installations,
         avg(date_realisation - date_planifiee) AS avg_delay_days,
         avg(date_realisation - date_appel) AS avg_lead_time_days
  FROM installations GROUP BY 1
),
r AS (
  SELECT *,
         CASE WHEN total_installations > 0 THEN (CAST(completed_installations AS DOUBLE) / total_installations) * 100 ELSE 0.0 END AS completion_rate_percent,
         CASE WHEN completed_installations > 0 THEN (CAST(on_time_installations AS DOUBLE) / completed_installations) * 100 ELSE 0.0 END AS on_time_rate_percent,
         CASE WHEN total_installations > 0 THEN (CAST(failed_installations AS DOUBLE) / total_installations) * 100 ELSE 0.0 END AS failure_rate_percent
  FROM g
)
SELECT installation_month, CAST(total_installations AS BIGINT) AS total_installations,
       CAST(completed_installations AS BIGINT) AS completed_installations,
       CAST(on_time_installations AS BIGINT) AS on_time_installations,
       CAST(delayed_installations AS BIGINT) AS delayed_installations,
       CAST(failed_installations AS BIGINT) AS failed_installations,
       avg_delay_days, avg_lead_time_days, completion_rate_percent, on_time_rate_percent, failure_rate_percent,
       completion_rate_percent - lag(completion_rate_percent) OVER (ORDER BY installation_month ASC NULLS LAST) AS completion_rate_change,
       on_time_rate_percent - lag(on_time_rate_percent) OVER (ORDER BY installation_month ASC NULLS LAST) AS on_time_rate_change
FROM r
"""

FACT_TECHNICIAN_PERFORMANCE_SQL = """
WITH a AS (
  SELECT DISTINCT it.installation_id, it.technicien_id, i.date_planifiee, i.date_realisation, i.date_appel
  FROM installation_techniciens it JOIN installations i ON it.installation_id = i.id
  WHERE it.technicien_id IS NOT NULL
),
g AS (
  SELECT technicien_id, count(*) AS total_assignments,
         count(*) FILTER (WHERE date_realisation IS NOT NULL) AS completed_installations,
         count(*) FILTER (WHERE date_realisation <= date_planifiee) AS on_time_installations,
         count(*) FILTER (WHERE date_realisation IS NULL) AS failed_installations,
         avg(date_realisation - date_planifiee) AS avg_delay_days,
         avg(date_realisation - date_appel) AS avg_lead_time_days,
         max(date_realisation) AS last_installation_date
  FROM a GROUP BY technicien_id
),
t AS (
  SELECT t.id AS technician_id, t.nom AS technician_name, t.created_at AS technician_created_at,
         CAST(COALESCE(g.total_assignments, 0) AS BIGINT) AS total_assignments,
         CAST(COALESCE(g.completed_installations, 0) AS BIGINT) AS completed_installations,
         CAST(COALESCE(g.on_time_installations, 0) AS BIGINT) AS on_time_installations,
         CAST(COALESCE(g.failed_installations, 0) AS BIGINT) AS failed_installations,
         g.avg_delay_days, g.avg_lead_time_days, g.last_installation_date,
         CAST(DATE '2025-12-31' - CAST(t.created_at AS DATE) AS INTEGER) AS technician_tenure_days
  FROM techniciens t LEFT JOIN g ON g.technicien_id = t.id
),
s AS (
  SELECT *,
         CASE WHEN total_assignments > 0 THEN (CAST(completed_installations AS DOUBLE) / total_assignments) * 100 ELSE 0.0 END AS success_rate_percent,
         CASE WHEN completed_installations > 0 THEN (CAST(on_time_installations AS DOUBLE) / completed_installations) * 100 ELSE 0.0 END AS on_time_rate_percent
  FROM t
),
f AS (
  SELECT *,
         CASE WHEN technician_tenure_days > 0 THEN completed_installations / (technician_tenure_days / 30.0::DOUBLE) ELSE 0.0 END AS installations_per_month,
         success_rate_percent * 0.4 + on_time_rate_percent * 0.4 + (100.0 - avg_delay_days) * 0.2 AS performance_score
  FROM s
)
SELECT technician_id, technician_name, technician_created_at, total_assignments, completed_installations,
       on_time_installations, failed_installations, avg_delay_days, avg_lead_time_days, last_installation_date,
       success_rate_percent, on_time_rate_percent, technician_tenure_days, installations_per_month, performance_score,
       CASE WHEN performance_score >= 80 THEN 'Excellent' WHEN performance_score >= 60 THEN 'Good'
            WHEN performance_score >= 40 THEN 'Average' ELSE 'Poor' END AS performance_category
FROM f
"""

FACT_CUSTOMER_SATISFACTION_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feedback),
z AS (SELECT id, {_ZONE_SQL} AS geographic_zone FROM abonnes),
g AS (
  SELECT CASE WHEN f.date_soumission {_CAL} THEN strftime(f.date_soumission, '%Y-%m') END AS feedback_month,
         z.geographic_zone,
         count(*) AS total_feedbacks,
         count(*) FILTER (WHERE satisfaction_produit IS NOT NULL AND note_techniciens IS NOT NULL) AS complete_feedbacks,
         avg(satisfaction_produit) AS avg_product_satisfaction, avg(note_techniciens) AS avg_technician_rating,
         count(*) FILTER (WHERE satisfaction_produit >= 4) AS positive_product_feedbacks,
         count(*) FILTER (WHERE note_techniciens >= 4) AS positive_technician_feedbacks,
         count(*) FILTER (WHERE satisfaction_produit = 3) AS neutral_product_feedbacks,
         count(*) FILTER (WHERE note_techniciens = 3) AS neutral_technician_feedbacks,
         count(*) FILTER (WHERE satisfaction_produit <= 2) AS negative_product_feedbacks,
         count(*) FILTER (WHERE note_techniciens <= 2) AS negative_technician_feedbacks
  FROM f LEFT JOIN z ON f.client_id = z.id GROUP BY 1, 2
),
s AS (
  SELECT *,
         (CAST(positive_product_feedbacks - negative_product_feedbacks AS DOUBLE) / total_feedbacks) * 100 AS nps_score,
         (CAST(positive_product_feedbacks AS DOUBLE) / total_feedbacks) * 100 AS product_satisfaction_rate_percent,
         (CAST(positive_technician_feedbacks AS DOUBLE) / total_feedbacks) * 100 AS technician_satisfaction_rate_percent,
         (CAST(complete_feedbacks AS DOUBLE) / total_feedbacks) * 100 AS complete_feedback_rate_percent,
         (avg_product_satisfaction + avg_technician_rating) / 2 AS overall_satisfaction_score
  FROM g
)
SELECT feedback_month, geographic_zone,
       CAST(total_feedbacks AS BIGINT) AS total_feedbacks, CAST(complete_feedbacks AS BIGINT) AS complete_feedbacks,
       avg_product_satisfaction, avg_technician_rating,
       CAST(positive_product_feedbacks AS BIGINT) AS positive_product_feedbacks,
       CAST(positive_technician_feedbacks AS BIGINT) AS positive_technician_feedbacks,
       CAST(neutral_product_feedbacks AS BIGINT) AS neutral_product_feedbacks,
       CAST(neutral_technician_feedbacks AS BIGINT) AS neutral_technician_feedbacks,
       CAST(negative_product_feedbacks AS BIGINT) AS negative_product_feedbacks,
       CAST(negative_technician_feedbacks AS BIGINT) AS negative_technician_feedbacks,
       nps_score, product_satisfaction_rate_percent, technician_satisfaction_rate_percent,
       complete_feedback_rate_percent, overall_satisfaction_score,
       nps_score - lag(nps_score) OVER w AS nps_change,
       overall_satisfaction_score - lag(overall_satisfaction_score) OVER w AS satisfaction_change
FROM s
WINDOW w AS (PARTITION BY geographic_zone ORDER BY feedback_month ASC NULLS LAST)
"""

FACT_CHURN_ANALYSIS_SQL = """
WITH g AS (
  SELECT s.client_id, count(*) AS total_subscriptions,
         count(*) FILTER (WHERE s.date_fin >= DATE '2025-12-31') AS active_subscriptions,
         count(*) FILTER (WHERE s.date_fin < DATE '2025-12-31' AND s.date_fin >= DATE '2025-12-31' - 30) AS recent_churns,
         count(*) FILTER (WHERE s.date_fin < DATE '2025-12-31' - 30) AS historical_churns,
         avg(s.date_fin - s.date_debut) AS avg_subscription_duration,
         CAST(COALESCE(sum(CASE WHEN s.date_fin < DATE '2025-12-31' THEN f.prix_mensuel ELSE 0 END), 0) AS BIGINT) AS churned_revenue
  FROM abonnements s LEFT JOIN forfaits f ON s.forfait_id = f.id GROUP BY s.client_id
),
r AS (
  SELECT *, recent_churns + historical_churns AS total_churns,
         CASE WHEN total_subscriptions > 0 THEN (CAST(recent_churns + historical_churns AS DOUBLE) / total_subscriptions) * 100 ELSE 0.0 END AS churn_rate_percent
  FROM g
)
SELECT client_id, CAST(total_subscriptions AS BIGINT) AS total_subscriptions,
       CAST(active_subscriptions AS BIGINT) AS active_subscriptions, CAST(recent_churns AS BIGINT) AS recent_churns,
       CAST(historical_churns AS BIGINT) AS historical_churns, CAST(total_churns AS BIGINT) AS total_churns,
       avg_subscription_duration, churned_revenue, churn_rate_percent,
       CAST(CASE WHEN total_churns > 0 THEN churned_revenue // total_churns ELSE 0 END AS BIGINT) AS avg_churned_subscription_value,
       CASE WHEN churn_rate_percent >= 50 THEN 'High Risk' WHEN churn_rate_percent >= 25 THEN 'Medium Risk'
            WHEN churn_rate_percent >= 10 THEN 'Low Risk' ELSE 'Stable' END AS churn_risk_category,
       CASE WHEN total_subscriptions > 5 AND churn_rate_percent < 20 THEN 'Loyal'
            WHEN total_subscriptions > 2 AND churn_rate_percent < 30 THEN 'Engaged'
            WHEN total_subscriptions <= 2 AND churn_rate_percent >= 30 THEN 'High Churn Risk'
            ELSE 'Standard' END AS customer_behavior_segment
FROM r
"""
