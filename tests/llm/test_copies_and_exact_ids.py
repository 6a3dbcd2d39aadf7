"""Copies among many holders of their parts, texts made to share a hash, and every stage of the pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from fibremart.llm import pii
from fibremart.llm.encoding import PieceEncoder
from fibremart.llm.reuse import ChunkEncoder


def _prose(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_made_to_share_a_hash_get_their_own_ids(file):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    turned = str.maketrans("ab", "ba")
    text = "a"
    while len(text) < 2048:  # this sequence and its complement share every polynomial hash modulo a power of two
        text += text.translate(turned)
    texts = [text, text.translate(turned), f"so {text} it", f"so {text.translate(turned)} it", ""]
    data, bounds = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    for encoder in (PieceEncoder(path), ChunkEncoder(PieceEncoder(path))):
        ids, at = encoder.encode_rows(data, bounds)
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_many_matches_in_one_text_keep_their_places(spark):
    text = "".join(f"né {i} u{i}@example.org, " for i in range(1500))
    row = pii.find_personal_data(spark.createDataFrame([(text, "kept")], "text string, _matches string")).first()
    assert [text[s["start"] : s["end"]] for s in row["findings"]] == [f"u{i}@example.org" for i in range(1500)] and row["_matches"] == "kept"
    masked = pii.mask_personal_data(spark.createDataFrame([(text, "kept")], "text string, findings string")).first()
    assert masked["text"] == "".join(f"né {i} <email>, " for i in range(1500)) and masked["findings"] == "kept"


def test_each_stage_of_the_pipeline_does_its_part(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(3000)]

    def text(n):
        return rng.choices(words, k=n)

    passage = text(80)
    rows = [(i, " ".join(text(90))) for i in range(200)] + [(i, " ".join(w.upper() + "$$" for w in text(90))) for i in range(200, 300)]
    rows += [(300, rows[0][1]), (301, " ".join(text(60) + passage + text(60))), (302, " ".join(text(70) + passage + text(50))),
             (303, " ".join(text(90)) + " write to made.up@example.org"), (304, None), (305, "")]
    columns = "doc_id long, text string, findings string, _row string, n_chars int"
    docs = spark.createDataFrame([(i, t, "f", "r", len(t or "")) for i, t in rows], columns)
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], str(tmp_path)).cache())
        assert kept[-1].columns == docs.columns
    good, single, cut, masked = ({r["doc_id"]: r for r in df.collect()} for df in kept[1:])
    assert set(range(200)) <= good.keys() and not set(range(200, 300)) & good.keys()
    assert 300 not in single and good.keys() - single.keys() <= {300, 304, 305}
    assert cut.keys() == single.keys() and {i for i in cut if cut[i]["text"] != single[i]["text"]} == {302}
    assert masked[303]["text"].endswith("write to <email>") and all(r["findings"] == "f" and r["_row"] == "r" for r in masked.values())
    assert masked[302]["n_chars"] == len(masked[302]["text"])
    packed = corpus_pipeline.STAGES[-1][1](spark, kept[-1], str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == masked.keys()
