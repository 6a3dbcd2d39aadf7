"""Revenue movements, lapses, survival, unusual days and partial extracts on rows made up for the tests, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from fibremart.operators import monitoring, retention
from fibremart.plans import loads
from fibremart.sources.schemas import SCHEMAS

AS_OF = date(2025, 6, 30)


def _periods(spark, *rows):
    columns = "id string, client_id string, forfait_id long, installation_id string, date_debut date, date_fin date, duree_renouvellement int"
    return spark.createDataFrame([(f"p{i}", c, plan, visit, date(*a), date(*b), 1) for i, (c, plan, visit, a, b) in enumerate(rows)], columns)


def test_revenue_moves_add_up(spark):
    plans = spark.createDataFrame([(1, 10), (2, 25)], "id long, prix_mensuel int")
    periods = _periods(
        spark,
        ("grows", 1, "v", (2025, 1, 10), (2025, 3, 10)), ("grows", 2, "v", (2025, 3, 10), (2025, 12, 31)),
        ("back", 2, "v", (2025, 1, 31), (2025, 2, 28)), ("back", 1, "v", (2025, 5, 31), (2025, 7, 1)),
        ("both", 1, "v", (2025, 2, 1), (2025, 5, 1)), ("both", 2, "v", (2025, 2, 1), (2025, 4, 30)),
        ("unknown plan", 9, "v", (2025, 1, 1), (2025, 12, 31)), ("unknown plan", 1, "v", (2025, 6, 1), (2025, 12, 31)),
        ("same day", 1, "v", (2025, 2, 5), (2025, 2, 5)), ("future", 1, "v", (2025, 7, 1), (2025, 12, 31)),
        ("ends today", 1, "v", (2025, 4, 2), (2025, 6, 30)))
    got = {r["month"]: tuple(r)[1:] for r in retention.mrr_movements(periods, plans, AS_OF).collect()}
    assert got["2025-01"] == (0, 35, 0, 0, 0, 0, 35)
    assert got["2025-02"] == (35, 35, 0, 0, 0, 25, 45)  # the period of "back" ends on the last day, which it doesn't cover
    assert got["2025-03"] == (45, 0, 0, 15, 0, 0, 60)
    assert got["2025-04"] == (60, 10, 0, 0, 25, 0, 45)
    assert got["2025-05"] == (45, 0, 10, 0, 0, 10, 45)
    assert got["2025-06"] == (45, 0, 10, 0, 0, 10, 45)
    assert len(got) == 66 and all(o + n + r + e - c - x == z for o, n, r, e, c, x, z in got.values())


def test_lapses_by_factor_take_the_latest_feedback_before_the_end(spark):
    periods = _periods(
        spark,
        ("a", 1, "late", (2025, 1, 1), (2025, 1, 31)), ("a", 1, "late", (2025, 3, 2), (2025, 4, 1)),  # 30 days later: followed
        ("b", 2, "none", (2025, 1, 1), (2025, 1, 31)), ("b", 2, "none", (2025, 3, 3), (2025, 6, 15)),  # 31 days later: lapsed; the other is too recent
        ("c", 1, "on time", (2025, 2, 2), (2025, 2, 1)))  # ends before it starts: not judged
    clients = spark.createDataFrame([("a", 6.4, 2.3)], "id string, latitude double, longitude double")
    visits = spark.createDataFrame([("late", date(2025, 1, 1), date(2025, 1, 2)), ("on time", date(2025, 1, 1), date(2025, 1, 1))],
                                   "id string, date_planifiee date, date_realisation date")
    ratings = [("f1", "a", 5, 1, date(2025, 1, 31)), ("f2", "a", 3, None, date(2025, 1, 31)), ("f3", "a", 1, 1, date(2025, 2, 1)), ("f4", "b", 1, 1, date(2025, 2, 1))]
    feedback = spark.createDataFrame(ratings, "id string, client_id string, satisfaction_produit int, note_techniciens int, date_soumission date")
    got = {(r["factor"], r["value"]): (r["periods"], r["lapsed"], r["lapse_rate_percent"])
           for r in retention.churn_drivers(periods, clients, visits, feedback, AS_OF).collect()}
    assert got == {
        ("plan", "1"): (2, 1, 50.0), ("plan", "2"): (1, 1, 100.0), ("duration", "1"): (3, 2, pytest.approx(200 / 3)),
        ("zone", "Cotonou"): (2, 1, 50.0), ("zone", "Unknown"): (1, 1, 100.0), ("visit", "late"): (2, 1, 50.0), ("visit", "Unknown"): (1, 1, 100.0),
        ("product", "Neutral"): (1, 0, 0.0), ("product", "Negative"): (1, 1, 100.0), ("product", "Unknown"): (1, 1, 100.0),
        ("technician", "Unknown"): (2, 1, 50.0), ("technician", "Negative"): (1, 1, 100.0)}


def test_survival_counts_running_subscribers_as_far_as_known(spark):
    periods = _periods(
        spark, ("ended at 1", 1, "v", (2025, 1, 1), (2025, 2, 5)), ("ended at 2", 1, "v", (2025, 1, 1), (2025, 3, 2)), ("ended at 2", 1, "v", (2025, 6, 1), (2025, 6, 20)),
        ("running at 1", 1, "v", (2025, 5, 20), (2025, 12, 31)), ("running at 3", 1, "v", (2025, 4, 1), (2025, 6, 10)))
    got = [tuple(r)[1:] for r in retention.subscriber_survival(periods, spark.createDataFrame([], "id string, latitude double, longitude double"), AS_OF)
           .orderBy("month").collect()]
    # running at 3 is 70 days long: two whole months
    assert got == [(0, 4, 0, 0, 100.0), (1, 4, 1, 1, 75.0), (2, 2, 1, 1, 37.5)]


def test_only_days_far_from_the_usual_are_listed(spark):
    first = date(2025, 1, 1)
    days = [(first + timedelta(k), "feedbacks", 100 + k // 7 % 3) for k in range(150)]
    days[100], days[101] = (days[100][0], "feedbacks", 0), (days[101][0], "feedbacks", 105)
    figures = spark.createDataFrame(days, "day date, metric string, value long")
    got = monitoring.unusual_days(figures, days[-1][0], first + timedelta(56), ["feedbacks"]).collect()
    assert [(r["day"], r["value"]) for r in got] == [(days[100][0], 0)]


def test_extracts_that_lack_a_column_take_its_default(spark, tmp_path):
    def requests(columns, *rows):
        return spark.createDataFrame(rows, columns)

    day = date(2025, 1, 1)
    whole = requests("id string, client_id string, date_soumission date, statut string", ("a", "c", day, "complété"), ("b", "c", day, None))
    short = requests("date_soumission date, id string, client_id string, extra int", (day, "d", "c", 1), (day, "e", None, 1))
    staff = requests("id string, nom string, email string, telephone string", ("t", "n", "e", "1"))
    got = loads.load_extracts(spark, {"soumissions": [whole, short], "agents": [staff]}, str(tmp_path), datetime(2025, 2, 3))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("agents", "t", datetime(2025, 2, 3), None), ("soumissions", "a", None, "complété"), ("soumissions", "d", None, "soumis")]
    assert spark.read.parquet(f"{tmp_path}/conformed/soumissions").columns == SCHEMAS["soumissions"].fieldNames()
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert {(r["row_id"], r["reason"]) for r in rejected.collect()} == {("b", "missing:statut"), ("e", "missing:client_id")}
