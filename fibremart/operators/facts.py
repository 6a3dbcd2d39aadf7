"""Staging facts: requests, visits, paid periods, payments and feedback.

Facts keep the grain of their input: one row per stored row, repeats included. Calendar
parts are computed inline and are NULL outside the reporting calendar (2020-01-01 to one
year after ``as_of``), which replaces a join to the calendar per date role.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.functions.dates import calendar_parts, in_calendar
from fibremart.functions.rules import (
    amount_category,
    nps_category,
    rating_category,
    simplified_payment_type,
)
from fibremart.operators.joins import broadcast_if_small


def fact_submissions(soumissions: DataFrame, as_of: date) -> DataFrame:
    """Installation requests with calendar context and the peak-period flag (day >= 25 or <= 8)."""
    d = F.col("date_soumission")
    inside = in_calendar(d, as_of)
    day = F.dayofmonth(d)
    return soumissions.select(
        F.col("id").alias("submission_id"),
        "client_id",
        d.alias("submission_date"),
        F.col("statut").alias("submission_status"),
        *calendar_parts(d, "submission", as_of),
        F.when(inside, F.weekday(d) >= 5).alias("submission_on_weekend"),
        F.when(inside, day == 1).alias("submission_on_month_start"),
        F.when(inside, F.last_day(d) == d).alias("submission_on_month_end"),
        F.coalesce(inside & ((day >= 25) | (day <= 8)), F.lit(False)).alias("is_peak_period"),
    )


def visit_crews(crews: DataFrame) -> DataFrame:
    """Per visit, the ascending array of distinct installers and its size."""
    return crews.groupBy("installation_id").agg(
        F.sort_array(F.collect_set("technicien_id")).alias("technician_ids")
    ).withColumn("technician_count", F.size("technician_ids"))


def fact_installations(installations: DataFrame, crews: DataFrame, as_of: date) -> DataFrame:
    """Visits with crew, calendar parts per date role, delay, lead time and outcome flags.

    With no crew row both crew columns are NULL (not an empty array and 0).
    """
    planned, actual, call = F.col("date_planifiee"), F.col("date_realisation"), F.col("date_appel")
    crew = visit_crews(crews.where(F.col("installation_id").isNotNull()))
    return installations.join(crew, installations["id"] == crew["installation_id"], "left").select(
        installations["id"].alias("installation_id"),
        "soumission_id",
        planned.alias("planned_date"),
        actual.alias("actual_date"),
        call.alias("call_date"),
        "technician_ids",
        "technician_count",
        *calendar_parts(planned, "planned", as_of),
        *calendar_parts(actual, "actual", as_of),
        *calendar_parts(call, "call", as_of),
        F.datediff(actual, planned).alias("days_delay"),
        actual.isNotNull().alias("is_completed"),
        F.coalesce(actual <= planned, F.lit(False)).alias("is_on_time"),
        F.datediff(actual, call).alias("days_between_call_and_installation"),
    )


def fact_subscriptions(abonnements: DataFrame, forfaits: DataFrame, as_of: date) -> DataFrame:
    """Paid periods with calendar parts, activity (end >= as_of), length, value and days remaining."""
    plans = broadcast_if_small(forfaits.select(F.col("id").alias("_plan_id"), "prix_mensuel"))
    start, end = F.col("date_debut"), F.col("date_fin")
    return abonnements.join(plans, abonnements["forfait_id"] == plans["_plan_id"], "left").select(
        F.col("id").alias("subscription_id"),
        "client_id",
        F.col("forfait_id").alias("plan_id"),
        "installation_id",
        start.alias("start_date"),
        end.alias("end_date"),
        F.col("duree_renouvellement").alias("renewal_duration_months"),
        *calendar_parts(start, "start", as_of),
        *calendar_parts(end, "end", as_of),
        (end >= F.lit(as_of)).alias("is_active"),
        F.datediff(end, start).alias("subscription_duration_days"),
        (F.col("prix_mensuel") * F.col("duree_renouvellement")).alias("total_subscription_value"),
        F.greatest(F.datediff(end, F.lit(as_of)), F.lit(0)).alias("days_remaining"),
    )


def fact_payments(paiements: DataFrame, as_of: date) -> DataFrame:
    """Payments with calendar parts, success flag (amount > 0), simplified type and amount band."""
    amount = F.col("montant")
    return paiements.select(
        F.col("id").alias("payment_id"),
        "client_id",
        F.col("abonnement_id").alias("subscription_id"),
        amount.alias("amount"),
        F.col("type_paiement").alias("payment_type"),
        F.col("date_paiement").alias("payment_date"),
        *calendar_parts("date_paiement", "payment", as_of),
        F.coalesce(amount > 0, F.lit(False)).alias("is_successful"),
        simplified_payment_type("type_paiement").alias("simplified_payment_type"),
        amount_category(amount).alias("amount_category"),
    )


def fact_feedback(feedback: DataFrame, as_of: date) -> DataFrame:
    """Feedback with calendar parts, rating categories, NPS class and completeness."""
    product, tech = F.col("satisfaction_produit"), F.col("note_techniciens")
    return feedback.select(
        F.col("id").alias("feedback_id"),
        "client_id",
        "installation_id",
        product.alias("product_satisfaction"),
        tech.alias("technician_rating"),
        F.col("commentaires").alias("comments"),
        F.col("date_soumission").alias("feedback_date"),
        *calendar_parts("date_soumission", "feedback", as_of),
        rating_category(product).alias("product_satisfaction_category"),
        rating_category(tech).alias("technician_rating_category"),
        nps_category(product).alias("nps_category"),
        (product.isNotNull() & tech.isNotNull()).alias("is_complete_feedback"),
    )


# DuckDB statements computing the same facts over the source tables (as_of 2025-12-31).
def _cal_sql(d: str, prefix: str) -> str:
    inside = f"{d} BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'"
    return (
        f"CASE WHEN {inside} THEN CAST(year({d}) AS INTEGER) END AS {prefix}_year, "
        f"CASE WHEN {inside} THEN CAST(month({d}) AS INTEGER) END AS {prefix}_month, "
        f"CASE WHEN {inside} THEN CAST(quarter({d}) AS INTEGER) END AS {prefix}_quarter, "
        f"CASE WHEN {inside} THEN strftime({d}, '%Y-%m') END AS {prefix}_ym"
    )


FACT_SUBMISSIONS_SQL = f"""
SELECT id AS submission_id, client_id, date_soumission AS submission_date, statut AS submission_status,
       {_cal_sql('date_soumission', 'submission')},
       CASE WHEN date_soumission BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN isodow(date_soumission) >= 6 END AS submission_on_weekend,
       CASE WHEN date_soumission BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN day(date_soumission) = 1 END AS submission_on_month_start,
       CASE WHEN date_soumission BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN last_day(date_soumission) = date_soumission END AS submission_on_month_end,
       COALESCE(date_soumission BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            AND (day(date_soumission) >= 25 OR day(date_soumission) <= 8), false) AS is_peak_period
FROM soumissions
"""

FACT_INSTALLATIONS_SQL = f"""
WITH crew AS (
  SELECT installation_id, list_sort(list_distinct(list(technicien_id))) AS technician_ids
  FROM installation_techniciens WHERE installation_id IS NOT NULL GROUP BY installation_id
)
SELECT i.id AS installation_id, i.soumission_id, i.date_planifiee AS planned_date,
       i.date_realisation AS actual_date, i.date_appel AS call_date,
       c.technician_ids, CAST(len(c.technician_ids) AS INTEGER) AS technician_count,
       {_cal_sql('i.date_planifiee', 'planned')},
       {_cal_sql('i.date_realisation', 'actual')},
       {_cal_sql('i.date_appel', 'call')},
       CAST(i.date_realisation - i.date_planifiee AS INTEGER) AS days_delay,
       i.date_realisation IS NOT NULL AS is_completed,
       COALESCE(i.date_realisation <= i.date_planifiee, false) AS is_on_time,
       CAST(i.date_realisation - i.date_appel AS INTEGER) AS days_between_call_and_installation
FROM installations i LEFT JOIN crew c ON i.id = c.installation_id
"""

FACT_SUBSCRIPTIONS_SQL = f"""
SELECT a.id AS subscription_id, a.client_id, a.forfait_id AS plan_id, a.installation_id,
       a.date_debut AS start_date, a.date_fin AS end_date, a.duree_renouvellement AS renewal_duration_months,
       {_cal_sql('a.date_debut', 'start')},
       {_cal_sql('a.date_fin', 'end')},
       a.date_fin >= DATE '2025-12-31' AS is_active,
       CAST(a.date_fin - a.date_debut AS INTEGER) AS subscription_duration_days,
       CAST(f.prix_mensuel * a.duree_renouvellement AS INTEGER) AS total_subscription_value,
       CAST(greatest(a.date_fin - DATE '2025-12-31', 0) AS INTEGER) AS days_remaining
FROM abonnements a LEFT JOIN forfaits f ON a.forfait_id = f.id
"""

FACT_PAYMENTS_SQL = f"""
SELECT id AS payment_id, client_id, abonnement_id AS subscription_id, montant AS amount,
       type_paiement AS payment_type, date_paiement AS payment_date,
       {_cal_sql('date_paiement', 'payment')},
       COALESCE(montant > 0, false) AS is_successful,
       CASE WHEN type_paiement = 'initial' THEN 'Initial'
            WHEN type_paiement = 'renouvellement' THEN 'Renewal' ELSE 'Other' END AS simplified_payment_type,
       CASE WHEN montant IS NULL THEN 'Unknown' WHEN montant <= 15000 THEN 'Low'
            WHEN montant <= 30000 THEN 'Medium' ELSE 'High' END AS amount_category
FROM paiements
"""

FACT_FEEDBACK_SQL = f"""
SELECT id AS feedback_id, client_id, installation_id, satisfaction_produit AS product_satisfaction,
       note_techniciens AS technician_rating, commentaires AS comments, date_soumission AS feedback_date,
       {_cal_sql('date_soumission', 'feedback')},
       CASE WHEN satisfaction_produit IS NULL THEN 'Unknown' WHEN satisfaction_produit >= 4 THEN 'Positive'
            WHEN satisfaction_produit >= 3 THEN 'Neutral' ELSE 'Negative' END AS product_satisfaction_category,
       CASE WHEN note_techniciens IS NULL THEN 'Unknown' WHEN note_techniciens >= 4 THEN 'Positive'
            WHEN note_techniciens >= 3 THEN 'Neutral' ELSE 'Negative' END AS technician_rating_category,
       CASE WHEN satisfaction_produit IS NULL THEN 'Unknown' WHEN satisfaction_produit >= 4 THEN 'Promoter'
            WHEN satisfaction_produit >= 3 THEN 'Passive' ELSE 'Detractor' END AS nps_category,
       satisfaction_produit IS NOT NULL AND note_techniciens IS NOT NULL AS is_complete_feedback
FROM feedback
"""
