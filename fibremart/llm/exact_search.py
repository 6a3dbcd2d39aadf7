"""Exact search for the highest inner products of whole-number vectors.

Vectors are taken in order of length, longest first. An inner product is at most the product of the
lengths, which rules out whole bands of short vectors, and after an SVD rotation the first
components carry most of a product, so a partial sum plus the product of what is left of both
lengths rules out most of the others. What remains is computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.vectors import best_in_block, clean_vectors, ranked, sample_vectors, score_in_blocks
from fibremart.session import cut_lineage

BANDS = 32
ROTATION_SAMPLE = 10_000
_CHUNK = 1024


def _rotation(sample: np.ndarray) -> np.ndarray:
    """Orthogonal matrix whose first columns are the directions in which the sampled vectors are longest."""
    return np.linalg.svd(sample.T @ sample)[0]


def _search_block(asked: pd.DataFrame, rows: pd.DataFrame, rotation: np.ndarray, head: int, best: int) -> pd.DataFrame:
    """Best scores of a block of queries among a block of rows, pruned as the thresholds rise."""
    queries, vectors = np.stack(asked["vector"].to_list()), np.stack(rows["vector"].to_list())
    ids, query_ids = rows["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    floor = asked["floor"].to_numpy().astype(np.float64)
    size, length = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    exact = np.float64 if size.max() * length.max() < 2**53 else np.int64
    order = np.argsort(-length, kind="stable")
    turned, spun = queries @ rotation, vectors @ rotation
    rest_q, rest_v = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(spun[:, head:], axis=1)
    found = []
    for at in range(0, len(order), _CHUNK):
        part = order[at : at + _CHUNK]
        slack = 1e-9 * size * length[part[0]] + 1e-6
        open_ = np.flatnonzero(size * length[part[0]] + slack >= floor)
        if not len(open_):
            break
        bound = turned[open_, :head] @ spun[part, :head].T + np.outer(rest_q[open_], rest_v[part]) + slack[open_, None]
        likely = bound >= floor[open_, None]
        open_, near = open_[likely.any(axis=1)], part[likely.any(axis=0)]
        if len(open_) and len(near):
            scores = queries[open_].astype(exact) @ vectors[near].astype(exact).T
            top = best_in_block(query_ids[open_], ids[near], scores.astype(np.int64), best)
            found.append(top)
            if scores.shape[1] > best:
                kth = top.groupby("query_id")["score"].agg(["min", "size"]).reindex(query_ids[open_])
                full = (kth["size"] == best).to_numpy()
                floor[open_[full]] = np.maximum(floor[open_[full]], kth["min"].to_numpy()[full])
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def exact_top_products(df: DataFrame, vec_id: str, vector: str, every: int = 100, best: int = 10, scale: int = 1024) -> DataFrame:
    """The ``best`` highest inner products of each query with all other vectors, as whole numbers.

    Components count as floor(scale * x). Queries are the rows whose id is divisible by ``every``.
    Returns query_id, rank, vec_id and score, ties to the smaller vec_id, and fewer rows where there are
    fewer vectors. See ``clean_vectors`` for NULL, non-finite and repeated rows.
    """
    whole = clean_vectors(df, vec_id, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    whole = cut_lineage(whole.withColumn("_length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))))
    sample = sample_vectors(whole, ROTATION_SAMPLE)
    rotation = _rotation(sample) if len(sample) else np.zeros((0, 0))
    head = max(1, len(rotation) // 2)
    edges = sorted(set(whole.approxQuantile("_length", [k / BANDS for k in range(1, BANDS)], 0.005)), reverse=True)
    shorter = sum((F.when(F.col("_length") < e, 1).otherwise(0) for e in edges), F.lit(0))
    members = whole.withColumn("cell", shorter)
    queries = whole.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id").withColumn("floor", F.lit(float("-inf")))
    longest = members.groupBy("cell").agg(F.max("_length").alias("_most"), F.count("*").alias("_n")).orderBy("cell").collect()
    schema = "query_id long, vec_id long, score long"

    def search(asked, rows):
        return _search_block(asked, rows, rotation, head, best)

    def run(cells: list, asked: DataFrame) -> DataFrame:
        bounds = F.array(*(F.struct(F.lit(r["cell"]).alias("cell"), F.lit(r["_most"]).alias("most")) for r in cells))
        slack = 1e-9
        reach = F.filter(bounds, lambda b: F.col("_length") * b["most"] * (1 + slack) + 1 >= F.col("floor"))
        placed = asked.withColumn("cell", F.explode(F.transform(reach, lambda b: b["cell"])))
        chosen = members.where(F.col("cell").isin([r["cell"] for r in cells]))
        return score_in_blocks(chosen.select("cell", "vec_id", "vector"), placed.select("cell", "query_id", "vector", "floor"), search, schema)

    if not longest:
        return ranked(df.sparkSession.createDataFrame([], schema), best)
    first = cut_lineage(ranked(run(longest[:1], queries), best))
    if len(longest) == 1:
        return first
    known = first.where(F.col("rank") == best).select("query_id", F.col("score").cast("double").alias("_kth"))
    raised = queries.join(known, "query_id", "left").withColumn("floor", F.coalesce("_kth", "floor")).drop("_kth")
    return ranked(first.drop("rank").unionByName(run(longest[1:], raised)), best)
