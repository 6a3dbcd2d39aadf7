"""Score text quality with learned vectors of hashed words and character n-grams.

Every word and every run of ``GRAM`` bytes falls into one of ``BUCKETS`` buckets, each with a learned
vector. A document is the mean of its vectors, put through a softmax. Training is stochastic gradient
descent in numpy over a bounded sample of labelled documents. For scoring, each bucket's vector
and the output weights are one number, so a document costs one look-up per word and byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibremart.llm.tasks import map_texts
from fibremart.llm.textbytes import RangeHash, text_slices, word_ranges

BUCKETS = 1 << 17
GRAM = 4
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
SAMPLE_PER_CLASS = 3000
_REPEATED = 12345


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every word and its row bounds, bucket of every byte n-gram and its row bounds.

    A word equal to the one before it counts as one special word, so runs of any word look alike.
    """
    start, end, first = word_ranges(data, bounds)
    hashes = RangeHash(data)(start, end)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    words = np.where(again, np.uint64(_REPEATED), hashes) & np.uint64(BUCKETS - 1)
    grams = np.zeros(max(len(data) - GRAM + 1, 0), dtype=np.uint32)
    for k in range(GRAM if len(grams) else 0):
        grams |= data[k : k + len(grams)].astype(np.uint32) << np.uint32(8 * k)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    lower = np.minimum(bounds[:-1], len(grams))
    upper = np.clip(bounds[1:] - GRAM + 1, lower, len(grams))
    return words.astype(np.int64), first, grams, np.stack([lower, upper])


def train_model(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Log-odds of label 1 for each bucket, and a constant, from bags (buckets, shares that sum to 1) and 0/1 labels."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = EPOCHS * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        at = order[step % len(bags)]
        buckets, share = bags[at]
        mean = share @ vectors[buckets]
        odds = np.exp((raw := mean @ output + bias) - raw.max())
        wrong = odds / odds.sum()
        wrong[labels[at]] -= 1
        rate = RATE * (1 - step / steps)
        change = output @ wrong
        output -= rate * np.outer(mean, wrong)
        bias -= rate * wrong
        vectors[buckets] -= rate * len(buckets) ** 0.5 * np.outer(share, change)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, float]:
    """Train on at most ``per_class`` documents of each label, chosen by a hash of their ids among those not held out.

    ``labels`` has doc_id and quality (0 or 1; others are ignored). With no example of one label every document
    gets the other one's side; with none at all the score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    chosen = {r["doc_id"]: r["quality"] for r in sample.collect()}
    if len(set(chosen.values())) < 2:
        return np.zeros(BUCKETS, dtype=np.float32), 2.0 * sum(1 if v else -1 for v in set(chosen.values()))

    def bag(keys, data, bounds):
        words, first, grams, (lower, upper) = _features(data, bounds)
        buckets, shares = [], []
        for a, b, c, d in zip(first[:-1], first[1:], lower, upper, strict=True):
            counts = np.bincount(words[a:b], minlength=BUCKETS) / max(b - a, 1) + np.bincount(grams[c:d], minlength=BUCKETS) / max(d - c, 1)
            buckets.append(np.flatnonzero(counts))
            shares.append((counts[buckets[-1]] / 2).astype(np.float32))
        return {"doc_id": keys, "buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))}

    picked = docs.join(F.broadcast(sample.select("doc_id")), "doc_id")
    rows = map_texts(picked, "doc_id", "text", bag, "doc_id long, buckets array<int>, shares array<float>").toArrow()
    rows = rows.combine_chunks().sort_by("doc_id")
    bags = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(rows["buckets"], rows["shares"], strict=True)]
    return train_model(bags, np.array([chosen[i] for i in rows["doc_id"].to_pylist()]))


def _chances(data: np.ndarray, bounds: np.ndarray, odds: np.ndarray, constant: float) -> np.ndarray:
    words, first, grams, (lower, upper) = _features(data, bounds)
    by_word = np.concatenate([[0], np.cumsum(odds[words], dtype=np.float64)])
    by_gram = np.concatenate([[0], np.cumsum(odds[grams], dtype=np.float64)])
    total = (by_word[first[1:]] - by_word[first[:-1]]) / np.maximum(np.diff(first), 1)
    total += (by_gram[upper] - by_gram[lower]) / np.maximum(upper - lower, 1)
    return 1 / (1 + np.exp(-np.clip(total / 2 + constant, -500, 500)))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and the chance (0 to 1) that each whole text has label 1; NULL and empty texts get the model's constant."""
    odds, constant = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def score(keys, data, bounds):
        return {"doc_id": keys, "score": _chances(data, bounds, odds.value, constant)}

    return map_texts(docs, "doc_id", "text", score, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``least`` or more."""
    odds, constant = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def keep(batches):
        for batch in batches:
            scores = [_chances(data, bounds, odds.value, constant) for *_, data, bounds in text_slices(batch["text"])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) for every row of ``docs`` (doc_id, text)."""
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
