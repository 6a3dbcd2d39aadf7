"""Approximate aggregates against exact brute force within their stated error bounds."""

from __future__ import annotations

import duckdb
import pytest

from fibremart.plans import jobs


def _exact(sql: str, folder: str):
    con = duckdb.connect()
    for t in ("installations", "paiements"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(sorted_values, value, q) -> bool:
    """Whether ``value`` sits at a rank within 1% of n of the exact rank q * n."""
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    groups = {}
    for month, delay in _exact(
        "SELECT strftime(date_planifiee, '%Y-%m'), date_realisation - date_planifiee FROM installations "
        "WHERE date_realisation IS NOT NULL", path
    ):
        groups.setdefault(month, []).append(delay)
    got = jobs.approx_installation_delay_quantiles(spark, path).collect()
    assert {r["planned_month"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["planned_month"]])
        assert r["visits"] == len(values)
        assert _rank_ok(values, r["p50_delay_days"], 0.5) and _rank_ok(values, r["p90_delay_days"], 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paying_clients_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {m: (c, n) for m, c, n in _exact(
        "SELECT strftime(date_paiement, '%Y-%m'), count(DISTINCT client_id), count(*) FROM paiements "
        "WHERE montant > 0 GROUP BY 1", path
    )}
    got = jobs.approx_monthly_paying_clients(spark, path).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        clients, rows = exact[r["month"]]
        assert r["successful_payments"] == rows
        assert abs(r["paying_clients_estimate"] - clients) <= 0.05 * clients


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    groups = {}
    for month, kind, amount in _exact(
        "SELECT strftime(date_paiement, '%Y-%m'), type_paiement, montant FROM paiements WHERE montant IS NOT NULL", path
    ):
        groups.setdefault((month, kind), []).append(amount)
    got = jobs.approx_payment_amount_quantiles(spark, path).collect()
    assert {(r["month"], r["type_paiement"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["month"], r["type_paiement"])])
        assert r["payments"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r, col)
