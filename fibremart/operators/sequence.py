"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A window partitioned by subscriber sends all of a subscriber's rows to one task; the corporate
account, which holds a tenth of all periods, would make that task a straggler. The scans here
split each key by day instead:

1. rows are summarised per (key, day) with partial aggregation;
2. a window per key runs over those summaries only, whose size is bounded by the number of
   distinct days of a key, not by its row count;
3. the carried-in values are joined back on (key, day), and a window partitioned by
   (key, day) finishes the scan inside each day.

The result equals a window over ``Window.partitionBy(key).orderBy(day, tie)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(
    df: DataFrame,
    key: str,
    day: str,
    tie: str,
    sum_cols: Sequence[str] = (),
    lag_cols: Sequence[str] = (),
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add per-key running columns in (day, tie) order.

    Adds ``seq`` (1-based position), ``cum_<c>`` (inclusive running sum of each ``sum_cols``
    column) and ``prev_<c>`` (the previous row's value of each ``lag_cols`` column, NULL for
    the first row of a key). ``tie`` should be unique within a key for a deterministic order.

    ``per_key`` (one row per key) adds its other columns to every row; it is attached to the
    (key, day) summary, so a key with very many rows still reaches its rows through one row
    per day rather than as a single join key.
    """
    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    summary_aggs += [F.sum(c).alias(f"_s_{c}") for c in sum_cols]
    if lag_cols:
        summary_aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag_cols]), F.col(tie)).alias("_last"))
    summary = df.groupBy(key, day).agg(*summary_aggs)
    extra: list[str] = []
    if per_key is not None:
        extra = [c for c in per_key.columns if c != key]
        summary = summary.join(per_key, key, "left")

    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before")]
    carry_cols += [F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_s_before_{c}") for c in sum_cols]
    if lag_cols:
        carry_cols.append(F.lag("_last").over(Window.partitionBy(key).orderBy(day)).alias("_carry"))
    carry = summary.select(F.col(key).alias("_ck"), F.col(day).alias("_cd"), *carry_cols, *extra)

    inside = Window.partitionBy(key, day).orderBy(tie)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select(
        "*",
        F.row_number().over(inside).alias("_rn"),
        *[F.sum(c).over(running).alias(f"_cum_{c}") for c in sum_cols],
        *[F.lag(c).over(inside).alias(f"_prev_{c}") for c in lag_cols],
    )
    # NULL keys and days form their own group, as in a window partitioned by key.
    joined = local.join(
        carry, F.col(key).eqNullSafe(F.col("_ck")) & F.col(day).eqNullSafe(F.col("_cd")), "left"
    )
    out_cols = [F.col(c) for c in df.columns] + [F.col(c) for c in extra]
    out_cols.append((F.col("_n_before") + F.col("_rn")).alias("seq"))
    out_cols += [(F.col(f"_s_before_{c}") + F.col(f"_cum_{c}")).alias(f"cum_{c}") for c in sum_cols]
    out_cols += [
        F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}")
        for c in lag_cols
    ]
    return joined.select(*out_cols)


def first_per_key(df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key with ``value_cols`` of its first row in ``order``; a partial aggregation, not a window."""
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    return df.groupBy(key).agg(first.alias("_first")).select(
        key, *[F.col(f"_first._v_{c}").alias(c) for c in value_cols]
    )
