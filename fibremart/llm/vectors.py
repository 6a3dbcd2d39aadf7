"""Shared parts of the vector searches: clean vectors, blocks of queries against blocks of rows, best scores."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048


def clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector (doubles), one row for each id, without NULL, empty, infinite or NaN vectors.

    Rows that repeat an id count once, by their smallest vector. All vectors need the same length.
    """
    whole = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = whole.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return kept.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors as a matrix, picked by a hash of their ids, so the same ones each time."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").toPandas()["vector"]
    return np.stack(picked.to_list()) if len(picked) else np.zeros((0, 0))


def score_in_blocks(members: DataFrame, queries: DataFrame, score: Callable, schema: str) -> DataFrame:
    """Rows of ``score(queries, members)`` for every cell that both sides share, in blocks of bounded size.

    ``members`` has cell, vec_id and vector, ``queries`` has cell, query_id and vector; there are few
    cells. A large cell is split on both sides, and every two blocks of a cell meet in a task.
    """
    counts = members.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("_vs")).join(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("_qs")), "cell"
    )
    key = ["cell", "_v", "_q"]
    left = members.join(F.broadcast(counts), "cell").withColumn("_v", F.pmod(F.xxhash64("vec_id"), "_vs")).withColumn(
        "_q", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_qs") - 1)))
    right = queries.join(F.broadcast(counts), "cell").withColumn("_q", F.pmod(F.xxhash64("query_id"), "_qs")).withColumn(
        "_v", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_vs") - 1)))

    def pair(rows):
        asked = rows["asks"].to_numpy(dtype=bool)
        if asked.all() or not asked.any():
            return _no_rows()
        return score(rows[asked].rename(columns={"id": "query_id"}), rows[~asked].rename(columns={"id": "vec_id"}))

    both = left.drop("_vs", "_qs").withColumnRenamed("vec_id", "id").withColumn("asks", F.lit(False)).unionByName(
        right.drop("_vs", "_qs").withColumnRenamed("query_id", "id").withColumn("asks", F.lit(True)), allowMissingColumns=True
    )
    return both.groupBy(*key).applyInPandas(pair, schema)


def _no_rows():
    import pandas as pd

    return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})


def best_in_block(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, best: int):
    """The ``best`` highest scores of each query (a row of ``scores``), ties to the smaller vec_id, without itself."""
    import pandas as pd

    order = np.argsort(vec_ids, kind="stable")
    vec_ids, losses = vec_ids[order], -scores[:, order]
    worst = np.inf if losses.dtype.kind == "f" else np.iinfo(losses.dtype).max
    at = np.minimum(np.searchsorted(vec_ids, query_ids), len(vec_ids) - 1)
    own = np.flatnonzero(vec_ids[at] == query_ids)
    losses[own, at[own]] = worst
    top = np.argsort(losses, axis=1, kind="stable")[:, :best]
    found = np.take_along_axis(losses, top, axis=1)
    row, column = np.nonzero(found != worst)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": vec_ids[top[row, column]], "score": -found[row, column]})


def ranked(scored: DataFrame, best: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``best`` highest scores, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
