"""Loads, builds and appends must see input that changes under the same file names or in another time zone."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fibremart.operators import analyses, quality
from fibremart.plans import jobs, loads, warehouse
from fibremart.sources.schemas import SCHEMAS
from fibremart.sources.tables import Sources


@pytest.fixture
def landed(spark, sf_small, tmp_path):
    """A copy of the small landed tables that a test may replace."""
    folder = tmp_path / "landed"
    for name in SCHEMAS:
        spark.read.parquet(f"{sf_small}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _replace(spark, landed, table, change):
    path = f"{landed}/{table}.parquet"
    rows = spark.createDataFrame(change(spark.read.parquet(path)).collect(), spark.read.parquet(path).schema)
    rows.coalesce(1).write.mode("overwrite").parquet(path)


def test_second_load_accounts_for_every_row(spark, landed, tmp_path):
    store = str(tmp_path / "store")
    first = {r["table_name"]: r for r in jobs.load_sources(spark, landed, store).collect()}
    _replace(spark, landed, "agents", lambda df: df.withColumn("nom", F.concat("nom", F.lit(" X"))))
    second = {r["table_name"]: r for r in jobs.load_sources(spark, landed, store).collect()}
    assert second["agents"]["rows_loaded"] == 0
    assert second["agents"]["rows_rejected"] == first["agents"]["rows_loaded"] + first["agents"]["rows_rejected"]
    reasons = spark.read.parquet(f"{store}/quarantine/agents").select("reason").distinct().collect()
    assert "existing_key" in {r[0] for r in reasons}
    assert second["boxes"]["rows_loaded"] == 0
    assert second["boxes"]["rows_rejected"] == first["boxes"]["rows_rejected"]
    assert loads.read_store_table(spark, store, "agents").count() == first["agents"]["rows_loaded"]


def test_build_follows_replaced_input_and_resumes_when_stopped(spark, landed, tmp_path, monkeypatch):
    target = str(tmp_path / "warehouse")
    names = ["raw_agents", "raw_technicians"]
    models = [m for m in warehouse.warehouse_models(spark, date(2025, 12, 31)) if m[0] in names]
    built = []

    def counted(fail):
        def wrap(name, fn):
            def build(tables):
                if name == fail:
                    raise RuntimeError("stopped")
                built.append(name)
                return fn(tables)
            return build
        return lambda *_: [(n, layer, wrap(n, fn)) for n, layer, fn in models]

    monkeypatch.setattr(warehouse, "warehouse_models", counted("raw_technicians"))
    with pytest.raises(RuntimeError):
        jobs.materialize_warehouse(spark, landed, warehouse_dir=target)
    monkeypatch.setattr(warehouse, "warehouse_models", counted(None))
    before = {r["model"]: r["rows"] for r in jobs.materialize_warehouse(spark, landed, warehouse_dir=target).collect()}
    assert built == names  # the first model was not built twice
    _replace(spark, landed, "agents", lambda df: df.limit(2))
    after = {r["model"]: r["rows"] for r in jobs.materialize_warehouse(spark, landed, warehouse_dir=target).collect()}
    assert before["raw_agents"] > 2 and after["raw_agents"] == 2


def test_append_sees_rows_after_the_watermark_in_any_time_zone(spark, tmp_path):
    path, schema = str(tmp_path / "target"), "id string, created timestamp_ntz"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Porto-Novo")
    try:
        rows = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP_NTZ '2025-06-01 12:00:00'), ('b', TIMESTAMP_NTZ '2025-06-01 12:30:00') AS t(id, created)")
        rows.where("id = 'a'").write.parquet(path)
        got = warehouse.incremental_append(spark, path, rows.to(spark.createDataFrame([], schema).schema), "id", "created")
        assert sorted(r["id"] for r in got.collect()) == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("as_of", [date(2026, 3, 31), date(2026, 5, 31), date(2024, 1, 15)])
def test_forecast_runs_for_any_day(spark, sf_small, as_of):
    assert jobs.monthly_revenue_forecast(spark, sf_small, as_of=as_of).count() == 6


def test_plan_constraints_by_hand(spark):
    periods = spark.createDataFrame([(1,), (9,), (9,), (None,)], "forfait_id long")
    plans = spark.createDataFrame([(1, "A"), (2, "A"), (3, "a"), (4, None), (5, None)], "id long, nom string")
    got = {tuple(r) for r in quality.audit_plan_constraints(periods, plans).collect()}
    assert got == {("abonnements", "forfait_id", "unknown_plan", "9", 2), ("forfaits", "nom", "repeated_name", "A", 2)}


def test_payment_mix_by_hand_and_shares_sum_to_100(spark, sf_small):
    paid = spark.createDataFrame(
        [("1", "x", 100, "initial", date(2025, 1, 2)), ("1", "x", 100, "initial", date(2025, 1, 2)),
         ("2", "x", 300, "renouvellement", date(2025, 1, 3)), ("3", "x", -50, "INITIAL", date(2025, 1, 4)),
         ("4", "x", None, "renouvellement", date(2025, 1, 5)), ("5", "?", 0, "initial", date(2025, 1, 6))],
        "id string, client_id string, montant int, type_paiement string, date_paiement date")
    people = spark.createDataFrame([("x", 0.0, 0.0)], "id string, latitude double, longitude double")
    got = {(r["geographic_zone"] is None, r["simplified_payment_type"]): tuple(r)[3:] for r in analyses.payment_method_mix(paid, people).collect()}
    assert got == {(False, "Initial"): (1, 100, 25.0, 25.0), (False, "Renewal"): (2, 300, 50.0, 75.0),
                   (False, "Other"): (1, 0, 25.0, 0.0), (True, "Initial"): (1, 0, 100.0, 0.0)}
    sums = jobs.payment_method_mix(spark, sf_small).groupBy("month", "geographic_zone").agg(F.sum("payment_share_percent").alias("s"))
    assert all(abs(r["s"] - 100) < 1e-9 for r in sums.collect())
    assert Sources(spark, sf_small)["paiements"].count()
