"""Streams: final results against DuckDB and brute force, across batches and a restart."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from fibremart.plans import jobs
from fibremart.streaming import payments
from tests.compare import assert_same_rows

COLS = ["id", "client_id", "abonnement_id", "montant", "type_paiement", "date_paiement"]


def _land_in_parts(src: str, landing, parts: int) -> list[str]:
    """Split a landed table into ``parts`` files, in stored order, named so they sort in that order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    landing.mkdir(parents=True, exist_ok=True)
    names = []
    for i in range(parts):
        name = landing / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(str(name))
    return names


def _expected_ingest(src: str) -> dict:
    rows = pq.read_table(src, columns=COLS).to_pylist()
    out = {}
    for r in rows:
        if any(r[c] is None for c in COLS if c != "abonnement_id"):
            continue
        if len(r["type_paiement"]) > 50:
            continue
        out[r["id"]] = tuple(r[c] for c in COLS)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_keeps_last_valid_version(spark, data_root, folder):
    src = f"{data_root}/{folder}/paiements.parquet"
    got = {r["id"]: tuple(r[c] for c in COLS) for r in jobs.stream_payment_ingest(spark, f"{data_root}/{folder}").collect()}
    assert got == _expected_ingest(src)


def test_ingest_same_result_across_batches_and_restart(spark, data_root, tmp_path):
    src = f"{data_root}/odd/paiements.parquet"
    landing = tmp_path / "landing"
    files = _land_in_parts(src, tmp_path / "all", 6)
    root = str(tmp_path / "run")
    landing.mkdir()
    # The later files land first and the earlier ones after a restart: stored order (file name,
    # then row) must still decide which version of a payment wins.
    for f in files[3:]:
        (landing / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    payments.ingest_payments(spark, str(landing), f"{root}/t", f"{root}/cp", f"{root}/q", compact_every=2,
                             max_files_per_trigger=1)
    for f in files[:3]:
        (landing / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    table = payments.ingest_payments(spark, str(landing), f"{root}/t", f"{root}/cp", f"{root}/q", compact_every=2,
                                     max_files_per_trigger=1)
    got = {r["id"]: tuple(r[c] for c in COLS) for r in table.collect()}
    assert got == _expected_ingest(src)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_revenue_matches_duckdb(spark, data_root, folder):
    assert_same_rows(jobs.stream_monthly_revenue(spark, f"{data_root}/{folder}"),
                     payments.STREAM_MONTHLY_REVENUE_SQL, f"{data_root}/{folder}")


def test_running_revenue_with_late_rows_and_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    files = _land_in_parts(f"{folder}/paiements.parquet", tmp_path / "all", 5)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "run")
    # Land the newest part first so older months receive late rows in later batches.
    order = [files[4], files[0], files[3], files[1], files[2]]
    for i, f in enumerate(order):
        (landing / f"{i:03d}.parquet").write_bytes(open(f, "rb").read())
        result = payments.running_monthly_revenue(spark, str(landing), f"{root}/s", f"{root}/cp")
    assert_same_rows(result, payments.STREAM_MONTHLY_REVENUE_SQL, folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_nps_matches_duckdb(spark, data_root, folder):
    assert_same_rows(jobs.stream_feedback_nps(spark, f"{data_root}/{folder}"),
                     payments.STREAM_FEEDBACK_NPS_SQL, f"{data_root}/{folder}")


def test_running_nps_across_batches(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    landing = tmp_path / "landing"
    _land_in_parts(f"{folder}/feedback.parquet", landing, 4)
    # Land one part again: its rows are exact repeats and must not count twice.
    (landing / "part-999.parquet").write_bytes((landing / "part-000.parquet").read_bytes())
    root = str(tmp_path / "run")
    result = payments.running_feedback_nps(spark, str(landing), f"{root}/s", f"{root}/cp", max_files_per_trigger=1)
    assert_same_rows(result, payments.STREAM_FEEDBACK_NPS_SQL, folder)




def test_running_nps_across_a_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    files = _land_in_parts(f"{folder}/feedback.parquet", tmp_path / "all", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "run")
    for f in files[:2]:
        (landing / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    payments.running_feedback_nps(spark, str(landing), f"{root}/s", f"{root}/cp")
    for f in files[2:]:
        (landing / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    result = payments.running_feedback_nps(spark, str(landing), f"{root}/s", f"{root}/cp")
    assert_same_rows(result, payments.STREAM_FEEDBACK_NPS_SQL, folder)
