"""Month-wise refreshes and record histories on a few rows made up for each test."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fibremart.operators import marts
from fibremart.plans import warehouse
from fibremart.sources.tables import Sources
from tests.compare import normalise


def test_refresh_writes_changed_months_only(spark, tmp_path):
    table, schema = str(tmp_path / "fact"), "id int, note string, other string, ym string"

    def refresh(*rows):
        fact = spark.createDataFrame(rows, schema)
        report = {r["ym"]: tuple(r[1:]) for r in warehouse.refresh_months(spark, fact, table, "ym").collect()}
        stored = warehouse.read_months(spark, table, fact.schema, "ym").select(fact.columns).collect()
        assert sorted(map(repr, stored)) == sorted(map(repr, fact.collect()))
        return report

    same, twice, gone, unknown = (1, "a", None, "2025-01"), (2, "b", "c", "2025-02"), (3, "d", "e", "2025-03"), (4, None, None, None)
    assert refresh(same, twice, gone) == {"2025-01": (0, 1, True), "2025-02": (0, 1, True), "2025-03": (0, 1, True)}
    files = sorted(p for p in tmp_path.rglob("*.parquet") if "2025-01" in str(p))
    assert refresh(same, twice, twice, unknown) == {
        "2025-01": (1, 1, False), "2025-02": (1, 2, True), "2025-03": (1, 0, True), None: (0, 1, True)}
    assert files == sorted(p for p in tmp_path.rglob("*.parquet") if "2025-01" in str(p))
    assert not any(r[2] for r in refresh(same, twice, twice, unknown).values())
    assert refresh((1, None, "a", "2025-01"), twice, twice, unknown)["2025-01"] == (1, 1, True)


def test_history_keeps_every_version(spark, tmp_path):
    first, second, third = date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)

    def apply(day, *rows):
        extract = spark.createDataFrame(rows, "id string, phone string")
        return sorted(map(tuple, warehouse.track_changes(spark, extract, str(tmp_path), "id", day).collect()), key=repr)

    apply(first, ("a", "1"), ("b", None))
    apply(second, ("a", None), ("b", None), ("c", "3"))
    want = sorted([("a", "1", first, second), ("a", None, second, third), ("a", "1", third, None), ("b", None, first, None),
                   ("c", "3", second, None)], key=repr)
    assert apply(third, ("a", "1"), ("b", None)) == want
    assert apply(third, ("a", "1"), ("b", None)) == want
    assert apply(first, ("a", "0"), ("b", None)) == want


def test_refreshed_marts_equal_a_full_build_and_keep_unchanged_months(spark, sf_small, tmp_path):
    sources, day, folder = Sources(spark, sf_small).all(), date(2025, 12, 31), str(tmp_path)
    late = F.date_format("date_paiement", "yyyy-MM") == "2024-06"
    first = warehouse.refresh_marts(spark, sources | {"paiements": sources["paiements"].where(~late)}, folder, day)
    assert all(r["rows_before"] == 0 and r["rows_added"] == r["rows_after"] > 0 for r in first.collect())
    files = {p for p in tmp_path.rglob("*.parquet") if "/months/" in str(p)}
    second = {r["model"]: r for r in warehouse.refresh_marts(spark, sources, folder, day).collect()}
    assert all(r["rows_before"] - r["rows_removed"] + r["rows_added"] == r["rows_after"] for r in second.values())
    assert second["fact_payment_success_rate"]["rows_added"] > 0 == second["fact_installation_efficiency"]["rows_added"]
    new = {p for p in tmp_path.rglob("*.parquet") if "/months/" in str(p)} - files
    assert {p.parent.name for p in new if "fact_payment_success_rate" in str(p)} == {"mart_part=2024-06"}
    raw = {name: build(sources) for name, layer, build in warehouse.warehouse_models(spark, day) if layer == "raw"}
    for name, layer, build in warehouse.warehouse_models(spark, day):
        if layer == "marts":
            whole = build(raw)
            stored = warehouse.read_mart(spark, folder, name, whole.schema)
            assert stored.columns == whole.columns and normalise(map(tuple, stored.collect())) == normalise(map(tuple, whole.collect()))
    third = warehouse.refresh_marts(spark, sources, folder, day)
    assert third.where("rows_removed + rows_added > 0").count() == 0
    assert {p for p in tmp_path.rglob("*.parquet") if "/months/" in str(p)} == files | new


@pytest.mark.parametrize("build", [warehouse.refresh_marts, warehouse.materialize_warehouse])
def test_repeated_payments_are_sorted_out_once_for_all_marts(spark, sf_small, tmp_path, monkeypatch, build):
    shuffled, distinct_rows = [], marts.distinct_rows

    def counted(df, *distinct):
        if "montant" in df.columns and not any(distinct):
            shuffled.append(df)
        return distinct_rows(df, *distinct)

    monkeypatch.setattr(marts, "distinct_rows", counted)
    build(spark, Sources(spark, sf_small).all(), str(tmp_path / "tables"), date(2025, 12, 31))
    assert len(shuffled) == 1
