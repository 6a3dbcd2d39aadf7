"""Payment de-duplication against a brute-force pass over the landed file in stored order."""

from __future__ import annotations

import pyarrow.parquet as pq

from fibremart.plans import jobs

COLS = ["id", "client_id", "abonnement_id", "montant", "type_paiement", "date_paiement"]


def _brute_force(path):
    rows = pq.read_table(path, columns=COLS).to_pylist()
    out = {}
    for r in rows:
        key = r["id"]
        versions = out.setdefault(key, [])
        versions.append(tuple(r[c] for c in COLS))
    return {
        k: (v[-1], len(v), len(set(v)) > 1)
        for k, v in out.items()
    }


def _check(spark, folder):
    got = {r["id"]: (tuple(r[c] for c in COLS), r["versions"], r["conflict"])
           for r in jobs.deduplicate_payments(spark, folder).collect()}
    want = _brute_force(f"{folder}/paiements.parquet")
    assert got == want


def test_dedup_matches_brute_force(spark, sf_medium):
    _check(spark, sf_medium)


def test_dedup_on_odd_rows(spark, data_root):
    _check(spark, f"{data_root}/odd")
