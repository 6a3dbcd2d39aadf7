"""Connected components: DuckDB reachability on the landed tables and a hand-built graph."""

from __future__ import annotations

import pytest

from fibremart.operators import graph
from fibremart.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "client_identity_clusters": (jobs.client_identity_clusters, graph.CLIENT_IDENTITY_CLUSTERS_SQL),
    "crew_components": (jobs.crew_components, graph.CREW_COMPONENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_long_chain_and_laws(spark):
    # A path of 40 nodes (long diameter), a star, a lone node and a duplicated edge.
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(39)]
    star = [("s0", f"s{i}") for i in range(1, 6)]
    edges = spark.createDataFrame(chain + star + [("n05", "n04")], "src string, dst string")
    names = {x for e in chain + star for x in e} | {"lone"}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(40))
    assert all(got[f"s{i}"] == "s0" for i in range(6))
    assert got["lone"] == "lone"


def test_identity_normalisation(spark):
    # Made-up subscribers: case and blanks of emails and phone punctuation must not matter.
    rows = [
        ("c1", "A@X.com ", "+229 97-00-00-01"),
        ("c2", "a@x.com", None),
        ("c3", None, "97000001"),
        ("c4", "other@x.com", "12"),
    ]
    df = spark.createDataFrame(rows, "id string, email string, telephone string")
    got = {r["client_id"]: (r["cluster_id"], r["cluster_size"]) for r in graph.client_identity_clusters(df).collect()}
    assert got == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3)}


def test_a_third_sharing_one_phone(spark):
    # Made-up subscribers: every third one gives the same phone, the others unique phones and
    # emails; pairs of namesakes share an email.
    rows = []
    for i in range(900):
        phone = "+229 90 00 00 00" if i % 3 == 0 else f"229{i:08d}"
        email = f"user{i // 2}@x.com" if i % 3 != 0 else f"solo{i}@x.com"
        rows.append((f"c{i:04d}", email, phone))
    df = spark.createDataFrame(rows, "id string, email string, telephone string")
    got = {r["client_id"]: (r["cluster_id"], r["cluster_size"]) for r in graph.client_identity_clusters(df).collect()}
    hot = [f"c{i:04d}" for i in range(0, 900, 3)]
    assert all(got[c] == ("c0000", 300) for c in hot)
    # An email pair that never touches the shared phone forms its own cluster of two.
    assert got["c0004"] == ("c0004", 2) and got["c0005"] == ("c0004", 2)
    edges = graph.star_edges(df.select("id", graph.normalised_phone(df["telephone"]).alias("p")), "id", "p")
    assert edges.count() == 299
