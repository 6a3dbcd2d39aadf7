"""Connected components over DataFrames, and the two groupings built on them.

The edges are de-duplicated and stored once. Each round points every node at the smallest node
among itself and its neighbours, follows those pointers to their roots by pointer jumping, and
carries only the edges between different roots into the next round, so the graph shrinks fast.
What a round leaves is checkpointed to the shared checkpoint folder: lineage stays short and a
lost executor only repeats the current round. A hub shared by a third of all edges is spread over
many tasks at every join.

Edges come from shared keys as stars (every member linked to the key's smallest member), never
as all pairs within a group, so a key shared by a third of all rows still yields one edge per
row, and the star join is salted so such a key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.operators.joins import join_spread
from fibremart.session import cut_lineage


def star_edges(df: DataFrame, node: str, key: str, salt_buckets: int = 64) -> DataFrame:
    """Edges (src, dst) linking each row's node to the smallest node sharing its non-NULL key.

    Members are salted by a hash of their node: the hub of a key is found per (key, salt) and
    then per key, and members meet their hub on (key, salt). A key shared by a third of all
    rows is therefore spread over ``salt_buckets`` tasks, and the hub side holds at most
    ``salt_buckets`` rows per key.
    """
    members = df.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(
        F.col(node).alias("src"), F.col(key).alias("_k"),
        F.pmod(F.xxhash64(F.col(node)), F.lit(salt_buckets)).alias("_s"),
    )
    per_salt = members.groupBy("_k", "_s").agg(F.min("src").alias("_m"))
    hub = per_salt.groupBy("_k").agg(F.min("_m").alias("dst"))
    hubs = per_salt.select("_k", "_s").join(hub, "_k")
    return members.join(hubs, ["_k", "_s"]).where(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: (node, component), the component named by its smallest node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``. Raises if the labels
    have not settled after ``max_rounds`` rounds rather than returning a partial answer.
    """
    left = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct()
    )
    labels = None
    for _ in range(max_rounds):
        if left.isEmpty():
            distinct = nodes.where(F.col("node").isNotNull()).distinct()
            if labels is None:
                return distinct.select("node", F.col("node").alias("component"))
            return distinct.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("component"))
        ends = left.select(F.col("hi").alias("x"), F.col("lo").alias("n")).unionByName(
            left.select(F.col("lo").alias("x"), F.col("hi").alias("n"))
        )
        roots = _jump_to_roots(cut_lineage(ends.groupBy("x").agg(F.least(F.min("n"), F.first("x")).alias("to"))), max_rounds)
        if labels is None:
            labels = roots.select(F.col("x").alias("node"), F.col("to").alias("label"))
        else:
            moved = join_spread(labels, roots.withColumnRenamed("x", "label"), "label", "left")
            labels = cut_lineage(moved.select("node", F.coalesce("to", "label").alias("label")))
        lower = join_spread(left, roots.select(F.col("x").alias("lo"), F.col("to").alias("a")), "lo")
        both = join_spread(lower, roots.select(F.col("x").alias("hi"), F.col("to").alias("b")), "hi")
        left = cut_lineage(
            both.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct()
        )
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def _jump_to_roots(pointers: DataFrame, max_rounds: int) -> DataFrame:
    """Follow ``x -> to`` pointers (each pointing to a smaller or equal label) to their roots.

    Pointer jumping doubles the distance covered each pass, so a chain of length L settles in
    about log2(L) passes.
    """
    for _ in range(max_rounds):
        hop = pointers.select(F.col("x").alias("to"), F.col("to").alias("next"))
        moved = cut_lineage(join_spread(pointers, hop, "to"))
        if moved.where(F.col("next") != F.col("to")).isEmpty():
            return pointers
        pointers = moved.select("x", F.col("next").alias("to"))
    raise RuntimeError(f"pointer jumping did not settle within {max_rounds} passes")


def _components_with_size(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_spread(comps, sizes, "component")


def normalised_email(c: F.Column) -> F.Column:
    """Email compared without surrounding blanks and case."""
    return F.lower(F.trim(c))


def normalised_phone(c: F.Column) -> F.Column:
    """Phone digits only, without a leading country code 229."""
    return F.regexp_replace(F.regexp_replace(c, r"[^0-9]", ""), r"^229", "")


def client_identity_clusters(abonnes: DataFrame) -> DataFrame:
    """Subscriber records of the same person, linked transitively through a shared email or phone.

    One row per subscriber in a cluster of two or more: client_id, cluster_id (smallest id),
    cluster_size.
    """
    keyed = abonnes.select(
        "id", normalised_email(F.col("email")).alias("_email"), normalised_phone(F.col("telephone")).alias("_phone")
    )
    edges = star_edges(keyed, "id", "_email").unionByName(star_edges(keyed, "id", "_phone"))
    comps = _components_with_size(abonnes.select(F.col("id").alias("node")), edges)
    return comps.where(F.col("size") >= 2).select(
        F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def crew_components(crews: DataFrame) -> DataFrame:
    """Groups of installers connected by shared visits, transitively; lone installers form their own."""
    nodes = crews.select(F.col("technicien_id").alias("node"))
    edges = star_edges(crews, "technicien_id", "installation_id")
    return _components_with_size(nodes, edges).select(
        F.col("node").alias("technicien_id"), F.col("component").alias("component_id"),
        F.col("size").alias("component_size"),
    )


# DuckDB statements: reachability by recursive query (fine for checking small tables).
CLIENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE k AS (
  SELECT id, lower(trim(email)) AS em,
         regexp_replace(regexp_replace(telephone, '[^0-9]', '', 'g'), '^229', '') AS ph
  FROM abonnes WHERE id IS NOT NULL
),
e AS (
  SELECT a.id AS x, b.id AS y FROM k a JOIN k b ON a.em = b.em AND a.id <> b.id
  UNION SELECT a.id, b.id FROM k a JOIN k b ON a.ph = b.ph AND a.id <> b.id
),
reach(a, b) AS (
  SELECT DISTINCT id, id FROM k
  UNION SELECT r.a, e.y FROM reach r JOIN e ON r.b = e.x
),
c AS (SELECT a AS client_id, min(b) AS cluster_id FROM reach GROUP BY a),
s AS (SELECT cluster_id, count(*) AS n FROM c GROUP BY cluster_id)
SELECT c.client_id, c.cluster_id, CAST(s.n AS BIGINT) AS cluster_size FROM c JOIN s USING (cluster_id) WHERE s.n >= 2
"""

CREW_COMPONENTS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT technicien_id AS t FROM installation_techniciens WHERE technicien_id IS NOT NULL),
e AS (
  SELECT DISTINCT a.technicien_id AS x, b.technicien_id AS y FROM installation_techniciens a
  JOIN installation_techniciens b ON a.installation_id = b.installation_id AND a.technicien_id <> b.technicien_id
),
reach(a, b) AS (SELECT t, t FROM n UNION SELECT r.a, e.y FROM reach r JOIN e ON r.b = e.x),
c AS (SELECT a AS technicien_id, min(b) AS component_id FROM reach GROUP BY a),
s AS (SELECT component_id, count(*) AS n FROM c GROUP BY component_id)
SELECT c.technicien_id, c.component_id, CAST(s.n AS BIGINT) AS component_size FROM c JOIN s USING (component_id)
"""
