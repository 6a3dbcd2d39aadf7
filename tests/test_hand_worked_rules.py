"""Business rules on a few rows made up for each test, with the results worked out by hand."""

from __future__ import annotations

import json
import re
from datetime import date, datetime

from fibremart.operators import marts, quality
from fibremart.plans import loads
from fibremart.sources.schemas import SCHEMAS
from fibremart.sources.tables import Sources
from fibremart.streaming import payments


def _table(spark, name, *rows):
    """A landed table of ``rows``, given by column; columns left out are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def _payment(key, period, kind, amount, day=datetime(2025, 3, 5)):
    return {"id": key, "client_id": "c1", "abonnement_id": period, "type_paiement": kind, "montant": amount, "date_paiement": day}


def test_payment_amounts_with_and_without_a_period(spark):
    periods = spark.createDataFrame([("p1", 1, 3), ("p2", 9, 1)], "id string, forfait_id int, duree_renouvellement int")
    plans = spark.createDataFrame([(1, 15000)], "id int, prix_mensuel int")
    paid = _table(
        spark, "paiements",
        _payment("right-renewal", "p1", "renouvellement", 45000), _payment("short-renewal", "p1", "renouvellement", 30000),
        _payment("unknown-plan", "p2", "renouvellement", 15000), _payment("no-period", None, "renouvellement", 15000),
        _payment("right-first", None, "initial", 25000), _payment("low-first", None, "initial", 20000),
        _payment("other", None, "don", 5),
    )
    got = {r["id"]: (r["reason"], r["expected_amount"]) for r in quality.audit_payment_amounts(paid, periods, plans).collect()}
    assert got == {
        "short-renewal": ("renewal_amount", 45000), "unknown-plan": ("renewal_missing_terms", None),
        "no-period": ("renewal_missing_terms", None), "low-first": ("initial_amount", 25000), "other": ("unknown_type", None),
    }


def test_subscription_durations_allow_one_day(spark):
    start = date(2025, 1, 1)
    rows = [("exact", start, date(2025, 1, 31), 1), ("one-over", start, date(2025, 2, 1), 1), ("two-over", start, date(2025, 2, 2), 1),
            ("two-under", start, date(2025, 2, 27), 2), ("three-months", start, date(2025, 4, 1), 3)]
    periods = spark.createDataFrame(rows, "id string, date_debut date, date_fin date, duree_renouvellement int")
    got = sorted(map(tuple, quality.audit_subscription_durations(periods).collect()))
    assert got == [("two-over", 32, 30), ("two-under", 57, 60)]


def test_installation_dates_count_business_days_and_name_the_first_broken_rule(spark):
    # The request came on a Monday; the first and the last day both count.
    asked = spark.createDataFrame([("s1", date(2025, 3, 3))], "id string, date_soumission date")
    rows = [("right", "s1", date(2025, 3, 6), date(2025, 3, 5)), ("no-call", "s1", date(2025, 3, 6), None),
            ("too-soon", "s1", date(2025, 3, 3), date(2025, 3, 3)), ("early-call", "s1", date(2025, 3, 7), date(2025, 3, 3))]
    visits = spark.createDataFrame(rows, "id string, soumission_id string, date_planifiee date, date_appel date")
    got = {r["installation_id"]: (r["reason"], r["business_days"]) for r in quality.audit_installation_dates(asked, visits).collect()}
    assert got == {"too-soon": ("planned_window", 1), "early-call": ("call_window", 5)}


def test_payment_success_rate_counts_missing_amounts_as_failed(spark):
    paid = _table(
        spark, "paiements", _payment("a", "p", "renouvellement", 30000), _payment("b", "p", "renouvellement", 10000),
        _payment("b", "p", "renouvellement", 10000), _payment("c", "p", "renouvellement", 0),
        _payment("d", "p", "renouvellement", None, datetime(2025, 4, 1)),
    )
    march, april = marts.fact_payment_success_rate(paid, date(2025, 6, 30)).orderBy("payment_ym").collect()
    assert (march["total_payments"], march["successful_payments"], march["failed_payments"]) == (3, 2, 1)
    assert (march["total_amount_processed"], march["successful_amount"], march["avg_payment_amount"]) == (40000, 40000, 13333)
    assert (april["total_payments"], april["successful_payments"], april["failed_amount"]) == (1, 0, None)
    assert (april["total_amount_processed"], april["successful_amount"], april["avg_payment_amount"]) == (None, 0, None)


def test_orphans_are_counted_per_relationship(spark, sf_small):
    tables = {name: Sources(spark, sf_small)[name].limit(0) for name in SCHEMAS}
    tables["abonnes"] = _table(spark, "abonnes", {"id": "c1"}, {"id": "c1"})
    tables["paiements"] = _table(
        spark, "paiements", _payment("a", None, "initial", 1), {"id": "b", "client_id": "gone"}, {"id": "c", "client_id": "gone"})
    got = [tuple(r) for r in quality.check_relationships(tables).collect()]
    assert got == [("paiements", "client_id", "gone", 2)]
    report = {(r["table_name"], r["column_name"], r["test"]): r["failures"] for r in quality.quality_report(tables).collect()}
    assert len(report) == 84
    assert {k: v for k, v in report.items() if k[2] == "relationships" and v} == {("paiements", "client_id", "relationships"): 2}


def test_quality_checks_scan_each_table_once(spark, sf_small):
    tables = Sources(spark, sf_small)
    tables = {name: tables[name] for name in SCHEMAS}
    for check in (quality.quality_report, quality.check_relationships):
        plan = check(tables)._jdf.queryExecution().executedPlan().toString()
        scanned = re.findall(r"FileScan parquet.*?/(\w+)\.parquet", plan)
        assert scanned and len(scanned) == len(set(scanned)), check.__name__


def test_rejected_row_without_an_id_is_kept_whole(spark, tmp_path):
    paid = _table(spark, "paiements", _payment(None, "p7", "initial", 25000), _payment("a", "p7", "initial", 25000))
    out = str(tmp_path)
    assert loads.conform_sources(spark, {"paiements": paid}, out).select("row_id", "reason").collect() == [(None, "missing:id")]
    (row,) = spark.read.parquet(f"{out}/quarantine/table_name=paiements").collect()
    kept = json.loads(row["source_row"])
    assert (kept["id"], kept["abonnement_id"], kept["montant"]) == (None, "p7", 25000)


def test_payment_stream_merges_its_parts_and_removes_what_they_replace(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), tmp_path / "table"
    for k in range(7):
        rows = _table(spark, "paiements", _payment("same", "p", "initial", k), _payment(f"own-{k}", "p", "initial", k))
        rows.coalesce(1).write.mode("append").parquet(landing)
    got = payments.ingest_payments(spark, landing, str(table), str(tmp_path / "cp"), str(tmp_path / "q"), 2, 1)
    assert got.count() == 8 and got.where("id LIKE 'own%'").agg({"montant": "sum"}).first()[0] == sum(range(7))
    left = sorted(tuple(int(n) for n in p.name.split("-")) for p in table.iterdir())
    assert left == [(0, 3), (4, 4), (4, 5), (5, 5), (6, 6)]
    assert payments._parts(spark, str(table)) == [(0, 3), (4, 5), (6, 6)]
