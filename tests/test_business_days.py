"""Closed-form business-day expressions against a plain day-by-day count on random dates."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from fibremart.functions import dates


def _is_business(d: date) -> bool:
    return d.weekday() < 5


def _between(a: date, b: date) -> int:
    lo, hi = min(a, b), max(a, b)
    return sum(_is_business(lo + timedelta(days=i)) for i in range((hi - lo).days + 1))


def _add(d: date, k: int) -> date:
    while k > 0:
        d += timedelta(days=1)
        if _is_business(d):
            k -= 1
    return d


def _sub(d: date, k: int) -> date:
    while k > 0:
        d -= timedelta(days=1)
        if _is_business(d):
            k -= 1
    return d


def test_against_day_by_day_counts(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        a = date(1960, 1, 1) + timedelta(days=rng.randrange(30000))
        b = a + timedelta(days=rng.randrange(-60, 60))
        rows.append((a, b, rng.randrange(-2, 25)))
    df = spark.createDataFrame(rows, "a date, b date, k int")
    got = df.select(
        "a", "b", "k",
        dates.business_days_between("a", "b").alias("between"),
        dates.add_business_days(F.col("a"), F.col("k")).alias("plus"),
        dates.subtract_business_days(F.col("a"), F.col("k")).alias("minus"),
    ).collect()
    for r in got:
        assert r["between"] == _between(r["a"], r["b"]), r
        assert r["plus"] == _add(r["a"], r["k"]), r
        assert r["minus"] == _sub(r["a"], r["k"]), r
