"""Whole jobs on a few rows made up for each test, with the results worked out by hand."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest

from fibremart.operators import analyses, derivations, marts
from fibremart.plans import warehouse
from fibremart.sources.schemas import SCHEMAS
from fibremart.sources.tables import Sources


def _table(spark, name, *rows):
    """A landed table of ``rows``, given by column; columns left out are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def _period(key, client, start, end, plan=1, months=1):
    return {"id": key, "client_id": client, "date_debut": start, "date_fin": end, "forfait_id": plan, "duree_renouvellement": months}


@pytest.fixture(scope="module")
def plans(spark):
    return _table(spark, "forfaits", {"id": 1, "prix_mensuel": 15000}, {"id": 2, "prix_mensuel": 30000})


def test_renewal_counts_a_start_on_the_very_end_date(spark):
    jan, feb, march = date(2025, 1, 10), date(2025, 2, 9), date(2025, 3, 11)
    periods = _table(
        spark, "abonnements", _period("1", "a", jan, feb), _period("2", "a", feb, march), _period("3", "a", feb, march),
        _period("4", "b", jan, feb), _period("5", "b", date(2025, 2, 10), date(2025, 12, 31)),
    )
    got = {r["mois"]: r["taux_renouvellement"] for r in analyses.monthly_renewal_rate(periods, date(2025, 12, 31)).collect()}
    assert got == {date(2025, 2, 1): 50.0, date(2025, 3, 1): 0.0}


def test_reconciliation_names_what_each_period_still_owes(spark, plans):
    day = [date(2025, m, 1) for m in range(1, 8)]
    periods = _table(spark, "abonnements", *(
        _period(str(k), "a", day[k], day[k + 1], plan=9 if k == 5 else 1) for k in range(6)))
    amounts = [("x", "0", 25000), ("y", "1", 10000), ("y", "1", 10000), ("z", "2", 20000), ("r", "2", -5000), ("f", "3", 0), ("u", "5", 1)]
    paid = _table(spark, "paiements", *({"id": i, "abonnement_id": p, "montant": m} for i, p, m in amounts))
    got = {r["subscription_id"]: tuple(r)[2:] for r in analyses.billing_reconciliation(periods, plans, paid).collect()}
    assert got == {
        "0": (25000, 25000, 0, 1, "paid"), "1": (15000, 10000, 0, 1, "partial"), "2": (15000, 20000, 5000, 2, "overpaid"),
        "3": (15000, 0, 0, 1, "unpaid"), "4": (15000, 0, 0, 0, "unpaid"), "5": (None, 1, 0, 1, "unknown_plan"),
    }


def test_bills_come_early_but_not_before_the_last_period_ends(spark, plans):
    clients = _table(spark, "abonnes", {"id": "a", "created_at": datetime(2025, 1, 2, 9)})
    periods = _table(
        spark, "abonnements", _period("first", "a", date(2025, 1, 10), date(2025, 2, 9)),
        _period("next", "a", date(2025, 2, 10), date(2025, 3, 12), 2, 1), _period("paused", "a", date(2025, 5, 1), date(2025, 7, 30), 2, 3),
        _period("backwards", "a", date(2025, 9, 9), date(2025, 9, 1)),
    ).selectExpr("*", "3 AS days_early")
    got = {r["abonnement_id"]: (r["montant"], r["type_paiement"], r["date_paiement"])
           for r in derivations.derive_payment_schedule(clients, periods, plans).collect()}
    assert got == {
        "first": (25000, "initial", date(2025, 1, 2)), "next": (30000, "renouvellement", date(2025, 2, 9)),
        "paused": (90000, "renouvellement", date(2025, 4, 28)),
    }


def test_agents_sign_only_after_they_were_hired(spark):
    agents = _table(spark, "agents", *({"id": i, "created_at": datetime(2025, m, 5, 12)} for i, m in (("x", 1), ("y", 2), ("z", 3))))
    clients = _table(spark, "abonnes", *({"id": i, "created_at": datetime(2025, m, d, 8)} for i, m, d in (
        ("none", 1, 4), ("same-day", 1, 5), ("two", 2, 20), ("three", 3, 20)))).selectExpr("*", "4 AS pick")
    got = {r["client_id"]: r["agent_id"] for r in derivations.assign_agents(clients, agents).collect()}
    assert got == {"same-day": "x", "two": "x", "three": "y"}


def test_acquisition_shares_sum_to_100_in_each_month(spark, sf_medium):
    t = Sources(spark, sf_medium)
    shares = defaultdict(float)
    for r in marts.fact_customer_acquisition(t["abonnes"], t["agents"], t["abonnements"], t["paiements"]).collect():
        shares[r["acquisition_month"]] += r["agent_market_share_percent"]
        assert r["converted_clients"] <= r["new_clients"]
    assert len(shares) > 12 and all(abs(total - 100) < 1e-6 for total in shares.values())


def test_every_visit_is_on_time_delayed_or_failed(spark):
    days = [(6, 6, 5), (6, 5, None), (6, 10, 4), (7, None, 6)]
    visits = _table(spark, "installations", *(
        {"id": str(k), "date_planifiee": date(2025, 3, p), "date_realisation": r and date(2025, 3, r), "date_appel": c and date(2025, 3, c)}
        for k, (p, r, c) in enumerate(days)), {"id": "april", "date_planifiee": date(2025, 4, 1)})
    march, april = marts.fact_installation_efficiency(visits, date(2025, 12, 31)).orderBy("installation_month").collect()
    assert tuple(march)[:6] == ("2025-03", 4, 3, 2, 1, 1)
    assert (march["avg_delay_days"], march["avg_lead_time_days"], march["completion_rate_change"]) == (1.0, 3.5, None)
    assert tuple(april)[1:6] == (1, 0, 0, 0, 1) and april["on_time_rate_percent"] == 0 and april["completion_rate_change"] == -75


def test_rewriting_one_month_leaves_the_others_alone(spark, tmp_path):
    def write(*rows):
        df = spark.createDataFrame(rows, "id int, ym string")
        warehouse.write_partitioned(df, str(tmp_path), "ym")
        return sorted(map(tuple, warehouse.read_partitioned(spark, str(tmp_path), df.schema, "ym").select("id", "ym").collect()))

    write((1, "2025-01"), (2, "2025-01"), (3, "2025-02"))
    assert write((9, "2025-01")) == [(3, "2025-02"), (9, "2025-01")]
