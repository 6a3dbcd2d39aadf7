"""Compare a Spark DataFrame with the result of a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = (
    "agents", "techniciens", "abonnes", "forfaits", "soumissions", "installations",
    "installation_techniciens", "boxes", "abonnements", "paiements", "feedback",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, source_dir: str, max_report: int = 5) -> None:
    """Assert the DataFrame equals the DuckDB result as a multiset of rows, with the same column names."""
    names, expected = duckdb_rows(sql, source_dir)
    assert df.columns == names, f"columns differ:\n spark  {df.columns}\n duckdb {names}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"row count differs: spark {len(got)} duckdb {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        lines = "\n".join(f" spark  {g}\n duckdb {w}" for g, w in bad[:max_report])
        raise AssertionError(f"{len(bad)} rows differ, first ones:\n{lines}")
