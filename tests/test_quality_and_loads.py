"""Audits, conformance, loads and warehouse builds against DuckDB statements and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fibremart.operators import quality
from fibremart.plans import jobs, loads, warehouse
from fibremart.sources.tables import Sources
from tests.compare import assert_same_rows

CASES = {
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_relationships": (jobs.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_accepted_range": (jobs.check_accepted_range, quality.CHECK_ACCEPTED_RANGE_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "audit_installation_dates": (jobs.audit_installation_dates, quality.AUDIT_INSTALLATION_DATES_SQL),
    "audit_subscription_durations": (jobs.audit_subscription_durations, quality.AUDIT_SUBSCRIPTION_DURATIONS_SQL),
    "audit_payment_amounts": (jobs.audit_payment_amounts, quality.AUDIT_PAYMENT_AMOUNTS_SQL),
    "audit_staff_hire_dates": (jobs.audit_staff_hire_dates, quality.AUDIT_STAFF_HIRE_DATES_SQL),
    "conform_source": (jobs.conform_source, quality.CONFORM_SOURCE_SQL),
    "kpi_threshold_alerts": (jobs.kpi_threshold_alerts, quality.KPI_THRESHOLD_ALERTS_SQL),
    "load_sources": (jobs.load_sources, loads.LOAD_SOURCES_SQL),
    "materialize_warehouse": (jobs.materialize_warehouse, warehouse.MATERIALIZE_WAREHOUSE_SQL),
    "write_by_month": (jobs.write_by_month, warehouse.WRITE_BY_MONTH_SQL),
    "write_by_zone": (jobs.write_by_zone, warehouse.WRITE_BY_ZONE_SQL),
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


def test_quality_report_has_every_declared_test(spark, sf_small):
    assert jobs.quality_report(spark, sf_small).count() == 84


def test_absent_columns_take_their_defaults(spark, sf_small, tmp_path):
    src, store = Sources(spark, sf_small), str(tmp_path / "store")
    whole = {t: src[t] for t in loads.LOAD_ORDER}
    lacking = whole | {"agents": whole["agents"].drop("created_at"), "soumissions": whole["soumissions"].drop("statut")}
    report = {r["table_name"]: r for r in loads.load_sources(spark, lacking, store).collect()}
    assert report["agents"]["rows_loaded"] > 0 and report["soumissions"]["rows_loaded"] > 0
    assert loads.read_store_table(spark, store, "agents").where("created_at IS NULL").count() == 0
    assert [r[0] for r in loads.read_store_table(spark, store, "soumissions").select("statut").distinct().collect()] == ["soumis"]


def test_load_law_and_rerun_adds_nothing(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    store = str(tmp_path / "store")
    report = {r["table_name"]: r for r in jobs.load_sources(spark, odd, store).collect()}
    src = Sources(spark, odd)
    for table in loads.LOAD_ORDER:
        stored = src[table].count()
        conformed, _ = quality.conform_source(src[table], table)
        repeats = conformed.count() - conformed.distinct().count()
        r = report[table]
        assert r["rows_loaded"] + r["rows_rejected"] + repeats == stored, table
    before = {t: loads.read_store_table(spark, store, t).count() for t in loads.LOAD_ORDER}
    jobs.load_sources(spark, odd, store)
    after = {t: loads.read_store_table(spark, store, t).count() for t in loads.LOAD_ORDER}
    assert before == after


def test_warehouse_rebuild_is_identical_and_tables_match_jobs(spark, sf_small, tmp_path):
    wh = str(tmp_path / "wh")
    first = {r["model"]: r["rows"] for r in jobs.materialize_warehouse(spark, sf_small, warehouse_dir=wh).collect()}
    second = {r["model"]: r["rows"] for r in jobs.materialize_warehouse(spark, sf_small, warehouse_dir=wh).collect()}
    assert first == second and len(first) == 31
    built = warehouse.read_model(spark, wh, "marts", "fact_churn_analysis")
    direct = jobs.fact_churn_analysis(spark, sf_small)
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0


def test_reading_one_month_back_returns_its_rows(spark, sf_small, tmp_path):
    out = str(tmp_path / "m")
    counts = {(r["table_name"], r["ym"]): r["rows"] for r in jobs.write_by_month(spark, sf_small, out_dir=out).collect()}
    pay = jobs.fact_payments(spark, sf_small)
    back = spark.read.schema(pay.schema).parquet(f"{out}/fact_payments").where(F.col("payment_ym") == "2025-06")
    back = back.select(*pay.columns)
    assert back.count() == counts[("fact_payments", "2025-06")]
    assert back.exceptAll(pay.where(F.col("payment_ym") == "2025-06")).count() == 0
    assert sum(v for (t, _), v in counts.items() if t == "fact_payments") == pay.count()


def test_first_load_deals_each_table_out_once(spark, sf_small, tmp_path):
    spark.sparkContext.setJobGroup("first load", "a load into an empty store")
    jobs.load_sources(spark, sf_small, str(tmp_path / "store"))
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("first load") for s in tracker.getJobInfo(job).stageIds}
    assert len(stages) < 250
