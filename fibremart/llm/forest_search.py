"""Approximate nearest neighbours by inner product through a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then filed under one leaf of each tree.
A query keeps one priority queue for all trees, ordered by how far it lies on the wrong side of the
splits passed so far, opens the most promising leaves and scores all vectors in them exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.vectors import best_in_block, clean_vectors, ranked, sample_vectors, score_in_blocks
from fibremart.session import cut_lineage

TREES = 2
DEPTH = 8
LEAVES_OPENED = 256
FOREST_SAMPLE = 20_000


class Forest:
    """Trees of ``depth`` splits; node k of a tree has the children 2k and 2k + 1, the root is 1.

    The largest inner product is the nearest direction once every vector is filled up to the same
    length ``longest`` by one more component; queries have 0 there.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 7):
        self.longest, self.depth = longest, depth
        points, rng = self.filled(sample), np.random.default_rng(seed)
        self.normals = np.zeros((trees, 2**depth, points.shape[1]))
        self.cuts = np.zeros((trees, 2**depth))
        for normal, cut in zip(self.normals, self.cuts, strict=True):
            members = {1: np.arange(len(points))}
            for node in range(1, 2**depth):
                here = members.pop(node)
                a, b = points[rng.choice(here, 2)] if len(here) else np.zeros((2, points.shape[1]))
                way = a - b if (a != b).any() else rng.normal(size=points.shape[1])
                normal[node] = way / np.linalg.norm(way)
                along = points[here] @ normal[node]
                cut[node] = np.median(along) if len(here) else 0
                members[2 * node], members[2 * node + 1] = here[along < cut[node]], here[along >= cut[node]]

    def filled(self, vectors: np.ndarray) -> np.ndarray:
        left = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, left[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered through all trees."""
        points, out = self.filled(vectors), []
        for tree, (normal, cut) in enumerate(zip(self.normals, self.cuts, strict=True)):
            node = np.ones(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + ((points * normal[node]).sum(axis=1) >= cut[node])
            out.append(node + (tree - 1) * 2**self.depth)
        return np.stack(out, axis=1)

    def opened(self, query: np.ndarray, count: int, sizes: np.ndarray, least: int) -> list[int]:
        """The ``count`` most promising leaves of all trees for a query, best first.

        More are opened until those of one tree hold ``least`` vectors by ``sizes``, or none is left.
        """
        margins = self.normals[:, :, :-1] @ query - self.cuts
        queue, found = [(0.0, tree, 1) for tree in range(len(margins))], []
        held = [0] * len(margins)
        while queue and (len(found) < count or max(held) < least):
            wrong, tree, node = heapq.heappop(queue)
            if node >= 2**self.depth:
                found.append(node + (tree - 1) * 2**self.depth)
                held[tree] += int(sizes[found[-1]])
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (wrong + min(margin, 0.0) ** 2, tree, 2 * node + 1))
            heapq.heappush(queue, (wrong + max(margin, 0.0) ** 2, tree, 2 * node))
        return found


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed in component order, so equal vectors always get equal scores."""
    total, turned = np.zeros((len(queries), len(vectors))), np.ascontiguousarray(vectors.T)
    for k in range(0, len(queries), 64):
        for component, values in enumerate(turned):
            total[k : k + 64] += queries[k : k + 64, component, None] * values
    return total


def nearest_by_forest(
    df: DataFrame, vec_id: str, vector: str, every: int = 20, best: int = 20,
    trees: int = TREES, depth: int = DEPTH, opened: int = LEAVES_OPENED,
) -> DataFrame:
    """The ``best`` largest inner products found for each query among all other vectors.

    Queries are the rows whose id is divisible by ``every``. Returns query_id, rank, vec_id and the exact
    score, ties to the smaller vec_id. Zero vectors take no part; see ``clean_vectors`` for other odd
    rows. The share of leaves opened, and with it the recall, is the same at every size, but
    a query gets ``best`` rows, or all others if there are fewer.
    """
    whole = clean_vectors(df, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    whole = cut_lineage(whole)
    schema = "query_id long, vec_id long, score double"
    sample = sample_vectors(whole, FOREST_SAMPLE)
    if not len(sample):
        return ranked(df.sparkSession.createDataFrame([], schema), best)
    longest = whole.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    forest = Forest(sample, longest, trees, depth)

    def file(frames):
        for rows in frames:
            cells = forest.leaves(np.stack(rows["vector"].to_list())) if len(rows) else np.zeros((0, trees))
            yield pd.DataFrame({"cells": list(cells), "vec_id": rows["vec_id"], "vector": rows["vector"]})

    def ask(frames):
        for rows in frames:
            cells = [forest.opened(v, opened, sizes, best + 1) for v in rows["vector"]]
            yield pd.DataFrame({"cells": cells, "query_id": rows["vec_id"], "vector": rows["vector"]})

    members = whole.mapInPandas(file, "cells array<long>, vec_id long, vector array<double>")
    sizes = np.zeros(trees * 2**depth, dtype=np.int64)
    for cell, count in members.groupBy("vec_id").agg(F.min("cells").alias("cells")).select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        sizes[cell] = count
    queries = whole.where(F.col("vec_id") % every == 0).mapInPandas(ask, "cells array<long>, query_id long, vector array<double>")

    def score(asked, rows):
        products = _products(np.stack(asked["vector"].to_list()), np.stack(rows["vector"].to_list()))
        return best_in_block(asked["query_id"].to_numpy(), rows["vec_id"].to_numpy(), products, best)

    scored = score_in_blocks(
        members.select(F.explode("cells").alias("cell"), "vec_id", "vector"),
        queries.select(F.explode("cells").alias("cell"), "query_id", "vector"), score, schema,
    )
    return ranked(scored.dropDuplicates(["query_id", "vec_id"]), best)
