"""Join helpers.

``broadcast_if_small`` broadcasts a lookup side only after proving its size: it counts at
most ``max_rows + 1`` rows and leaves the side unhinted (shuffle join) above the bound, so a
lookup table that grows with the business never turns into an oversized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner", salts: int = 64) -> DataFrame:
    """``left`` joined to ``right`` (one row per ``key``), with rows of a hot key spread over ``salts`` tasks.

    The distinct (key, salt) pairs of ``left``, at most ``salts`` for each key, fetch the values of
    ``right``; the rows then join those pairs on both columns. Works without skew hints and
    whatever partitioning either side has. ``how`` is ``inner`` or ``left``.
    """
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(salts)))
    pairs = salted.select(key, "_salt").where(F.col(key).isNotNull()).distinct().join(right, key)
    return salted.join(pairs, [key, "_salt"], how).drop("_salt")
