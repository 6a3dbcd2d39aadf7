"""Hand-worked cases on small rows built by the tests (the values are made up for the tests)."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fibremart.functions import dates, rules
from fibremart.operators import dimensions, marts

AS_OF = date(2024, 6, 30)

PLANS = [(1, "50 Mbps", 15000), (2, "200 Mbps", 30000)]
PERIODS = [
    ("s1", "c1", 1, "i1", "2024-01-10", "2024-02-09", 1),
    ("s2", "c1", 2, "i1", "2024-02-09", "2024-05-09", 3),
    ("s3", "c2", 1, "i2", "2024-02-02", "2024-03-03", 1),
    ("s4", "c2", 1, "i2", "2024-06-15", "2024-07-15", 1),
]
PAYMENTS = [
    ("p1", "c1", "s1", 25000, "initial", "2024-01-05"),
    ("p2", "c2", "s3", 25000, "initial", "2024-01-31"),
    ("p3", "c1", "s2", 90000, "renouvellement", "2024-02-09"),
    ("p4", "c2", None, 15000, "renouvellement", "2024-04-30"),
    ("p5", "c2", "s4", 0, "renouvellement", "2024-06-15"),
    ("p3", "c1", "s2", 90000, "renouvellement", "2024-02-09"),  # an exact repeat, counted once
]


@pytest.fixture()
def tables(spark):
    plans = spark.createDataFrame(PLANS, "id bigint, nom string, prix_mensuel int")
    periods = spark.createDataFrame(
        PERIODS, "id string, client_id string, forfait_id bigint, installation_id string, date_debut string, "
                 "date_fin string, duree_renouvellement int",
    ).withColumn("date_debut", F.to_date("date_debut")).withColumn("date_fin", F.to_date("date_fin"))
    payments = spark.createDataFrame(
        PAYMENTS, "id string, client_id string, abonnement_id string, montant int, type_paiement string, "
                  "date_paiement string",
    ).withColumn("date_paiement", F.to_date("date_paiement"))
    return plans, periods, payments


def test_monthly_revenue_keeps_unmatched_months(tables):
    plans, periods, payments = tables
    rows = {(r["payment_ym"]): r for r in marts.fact_monthly_revenue(payments, periods, plans, AS_OF).collect()}
    assert set(rows) == {"2024-01", "2024-02", "2024-04", None}
    jan, feb, apr, june = rows["2024-01"], rows["2024-02"], rows["2024-04"], rows[None]
    assert (jan["total_revenue"], jan["paying_clients"], jan["transactions"], jan["expected_revenue"],
            jan["subscribed_clients"], jan["mrr"], jan["conversion_rate_percent"]) == (50000, 2, 2, 15000, 1, 50000, 200.0)
    assert (feb["total_revenue"], feb["expected_revenue"], feb["subscribed_clients"], feb["conversion_rate_percent"]) == (
        90000, 105000, 2, 50.0)
    assert (apr["transactions"], apr["expected_revenue"], apr["mrr"], apr["conversion_rate_percent"]) == (0, None, 0, 0.0)
    assert (june["payment_year"], june["expected_revenue"], june["mrr"], june["conversion_rate_percent"]) == (
        None, 15000, 0, None)


def test_customer_ltv_counts_whole_months(tables):
    _, _, payments = tables
    rows = {r["client_id"]: r for r in marts.fact_customer_ltv(payments, AS_OF).collect()}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1["total_revenue"], c1["total_subscriptions"], c1["engagement_months"], c1["monthly_ltv"],
            c1["customer_status"], c1["customer_value_segment"]) == (115000, 2, 1, 115000.0, "Churned", "VIP")
    assert (c2["total_revenue"], c2["total_subscriptions"], c2["engagement_months"], c2["monthly_ltv"],
            c2["customer_status"], c2["customer_value_segment"]) == (40000, 1, 2, 20000.0, "At Risk", "Regular")


def test_churn_counts_renewed_periods(tables):
    plans, periods, _ = tables
    rows = {r["client_id"]: r for r in marts.fact_churn_analysis(periods, plans, AS_OF).collect()}
    assert (rows["c1"]["total_churns"], rows["c1"]["churned_revenue"], rows["c1"]["churn_rate_percent"],
            rows["c1"]["avg_churned_subscription_value"], rows["c1"]["churn_risk_category"]) == (
        2, 45000, 100.0, 22500, "High Risk")
    assert (rows["c2"]["total_churns"], rows["c2"]["churned_revenue"], rows["c2"]["churn_rate_percent"],
            rows["c2"]["avg_churned_subscription_value"], rows["c2"]["churn_risk_category"]) == (
        1, 15000, 50.0, 15000, "High Risk")


def test_technician_score_example(spark):
    techs = spark.createDataFrame([("t1", "Tech One", None)], "id string, nom string, created_at timestamp_ntz")
    visits = spark.createDataFrame(
        [("v1", "r1", date(2024, 3, 1), date(2024, 3, 1), None), ("v2", "r2", date(2024, 3, 4), date(2024, 3, 6), None)],
        "id string, soumission_id string, date_planifiee date, date_realisation date, date_appel date",
    )
    crews = spark.createDataFrame([("v1", "t1"), ("v2", "t1"), ("v2", "t1")], "installation_id string, technicien_id string")
    row = marts.fact_technician_performance(techs, visits, crews, AS_OF).first()
    assert row["total_assignments"] == 2 and round(row["performance_score"], 6) == 79.8
    assert row["performance_category"] == "Good"


def test_nps_example(spark):
    fb = spark.createDataFrame(
        [(f"f{i}", "c1", "v1", s, 4, None, date(2024, 5, 1)) for i, s in enumerate([5, 4, 3, 1])],
        "id string, client_id string, installation_id string, satisfaction_produit smallint, note_techniciens smallint, "
        "commentaires string, date_soumission date",
    )
    clients = spark.createDataFrame([("c1", 6.45, 2.25)], "id string, latitude double, longitude double")
    row = marts.fact_customer_satisfaction(fb, clients, AS_OF).first()
    assert row["nps_score"] == 25.0 and row["geographic_zone"] == "Cotonou"


def test_expressions(spark):
    df = spark.createDataFrame(
        [(date(2024, 1, 5), date(2024, 1, 8)), (date(2024, 1, 8), date(2024, 1, 5)), (date(2024, 1, 8), date(2024, 1, 17)),
         (date(2024, 1, 6), None)],
        "a date, b date",
    )
    got = [r[0] for r in df.select(dates.business_days_between("a", "b")).collect()]
    assert got == [2, 2, 8, None]
    sat = spark.createDataFrame([(date(2024, 1, 6),)], "d date")
    r = sat.select(dates.add_business_days("d", 1).alias("p"), dates.subtract_business_days("d", 1).alias("m")).first()
    assert (r["p"], r["m"]) == (date(2024, 1, 8), date(2024, 1, 5))
    months = spark.createDataFrame([(date(2024, 1, 31), date(2024, 2, 29)), (date(2024, 2, 2), date(2024, 4, 30))], "a date, b date")
    assert [r[0] for r in months.select(dates.whole_months("a", "b")).collect()] == [0, 2]
    zones = spark.createDataFrame([(6.45, 2.25), (6.6, 2.2), (6.5, 2.15), (0.0, 0.0)], "lat double, lon double")
    assert [r[0] for r in zones.select(rules.geographic_zone("lat", "lon")).collect()] == [
        "Cotonou", "Porto-Novo", "Ouidah", "Autre"]
    cal = spark.createDataFrame([(date(2019, 12, 31),), (date(2024, 2, 10),)], "d date")
    parts = cal.select(*dates.calendar_parts("d", "x", AS_OF)).collect()
    assert parts[0]["x_year"] is None and parts[1]["x_ym"] == "2024-02"


def test_calendar_dimension(spark):
    cal = dimensions.dim_dates(spark, AS_OF)
    assert cal.count() == (date(2025, 6, 30) - date(2020, 1, 1)).days + 1
    row = cal.where(F.col("date") == date(2024, 12, 1)).first()
    assert (row["day_of_week"], row["iso_day_of_week"], row["month_name"], row["day_name"]) == (0, 7, "December ", "Sunday   ")
    assert (row["is_weekend"], row["is_month_start"], row["season"]) == (True, True, "Harmattan")
    assert cal.where(F.col("date") == date(2024, 9, 30)).first()["season"] == "Sécheresse"
