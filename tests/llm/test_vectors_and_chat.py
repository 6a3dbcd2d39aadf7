"""Vector searches against all products, and chat formatting as an exact round trip; all rows are made up."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pytest

from fibremart.llm import chat, exact_search, forest_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors of varied length with ties and repeats, and rows that take no part."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1))
    points[100:160] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [float("nan")] * 12), (2002, [None] * 12), (2003, [float("inf")] * 12), (None, rows[0][1]), rows[5]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), points


def _best(products, own, best):
    return [j for j in np.lexsort((np.arange(len(products)), -products)) if j != own][:best]


def test_exact_search_equals_all_products(vectors):
    df, points = vectors
    whole = np.floor(1024 * points).astype(np.int64)
    got = exact_search.exact_top_products(df, "vec_id", "embedding").orderBy("query_id", "rank").collect()
    want = [(q, k + 1, int(j), int(whole[q] @ whole[j])) for q in range(0, 900, 100) for k, j in enumerate(_best(whole @ whole[q], q, 10))]
    assert [tuple(r) for r in got] == want
    assert exact_search.exact_top_products(df.where("false"), "vec_id", "embedding").count() == 0


@pytest.mark.parametrize("count", [15, 25])
def test_forest_search_of_a_small_table_gives_all_it_can(vectors, count):
    found = forest_search.nearest_by_forest(vectors[0].where(f"vec_id < {count}"), "vec_id", "embedding", every=5).groupBy("query_id").count().collect()
    assert {tuple(r) for r in found} == {(q, min(count - 1, 20)) for q in range(0, count, 5)}


def test_forest_finds_most_of_the_nearest(vectors):
    df, points = vectors
    found = {}
    for r in forest_search.nearest_by_forest(df, "vec_id", "embedding").collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert abs(r["score"] - points[r["query_id"]] @ points[r["vec_id"]]) < 1e-9
    shares = [len(found[q] & set(_best(points @ points[q], q, 20))) / 20 for q in range(0, 900, 20)]
    assert np.mean(shares) >= 0.9
    assert forest_search.nearest_by_forest(df.where("false"), "vec_id", "embedding").count() == 0


RECORDS = [
    ({"messages": [{"role": "system", "content": "\\</s>\\\\[INST]"}, {"content": "<<s>", "role": "assistant"}]}, "messages",
     [("system", "\\</s>\\\\[INST]"), ("assistant", "<<s>")]),
    ({"messages": []}, "messages", []),
    ({"conversations": [{"from": "human", "value": "a\n"}, {"from": "gpt", "value": None}]}, "conversations", [("user", "a\n"), ("assistant", "")]),
    ({"prompt": "<s>user[INST]x</s>", "response": "[/INST] 😀 </s"}, "prompt", [("user", "<s>user[INST]x</s>"), ("assistant", "[/INST] 😀 </s")]),
    ({"instruction": "do", "input": "this", "output": 7}, "instruction", [("user", "do\n\nthis"), ("assistant", "7")]),
    ({"instruction": "do", "output": "ok"}, "instruction", [("user", "do"), ("assistant", "ok")]),
    ({"something": "else"}, None, None),
]


def test_layouts_become_turns_that_read_back_exactly(spark):
    rows = [(i, json.dumps(r)) for i, (r, _, _) in enumerate(RECORDS)] + [(98, "no json"), (99, None)]
    df = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string"), "record"))
    got = df.withColumn("read", chat.read_turns(df["formatted"])).withColumn("loss", chat.read_loss_text(df["formatted"], df["loss_spans"])).orderBy("conv_id").collect()
    for r, (_, layout, turns) in zip(got, RECORDS, strict=False):
        assert r["layout"] == layout
        assert (r["read"] and [tuple(t) for t in r["read"]]) == turns
        assert r["loss"] == (None if turns is None else "".join(t for role, t in turns if role == "assistant"))
    assert [r["turns"] for r in got[-2:]] == [None, None]
    assert len({r["schema_fingerprint"] for r in got[:7]}) == 7


def test_chat_digests_describe_what_reads_back(spark):
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", None)]  # made up of the template's own marks
    record = json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})
    records = spark.createDataFrame([(-7, record), (1, '{"messages": []}')], "conv_id long, record string")
    got = {r["conv_id"]: r for r in chat.chat_digests(records).collect()}
    told = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    learned = turns[1][1]
    assert (got[-7]["n_turns"], got[-7]["loss_chars"], got[1]["n_turns"]) == (3, len(learned), 0)
    assert got[-7]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert got[-7]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.chat_digests(records.where("false")).count() == 0
