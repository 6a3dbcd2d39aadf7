"""Group spelling variants: each word's commoner neighbour at one edit, and the word at the end of that trail.

1. Words are counted over all texts.
2. Replacing, adding or dropping one letter changes the counts of a word's letters by two at most in sum. So for
   each pair of lengths words are looked up in a k-d tree over letter counts, where a branch is left out once its box is out of reach.
3. The top of the trees, fitted on a bounded sample of the words, deals them out to cells; each word is also sent to the other cells
   within reach. Each cell builds the rest of its tree and compares the letters of the words its leaves hold.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
COMMONER = 2
SAMPLE_WORDS = 100_000
CELL_WORDS = 20_000
LEAF_WORDS = 24
_COMPARED = 1 << 22


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and its number of occurrences n, for words of ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences or more."""
    whole = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(whole, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


class Words:
    """Words of letters up to U+00FF as arrays: their bytes one after the other and how often each holds each letter."""

    def __init__(self, words: list[str]):
        coded = [w.encode("latin-1") for w in words]
        self.data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        self.length = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        self.start = np.cumsum(self.length) - self.length
        row = np.repeat(np.arange(len(coded)), self.length)
        letter = np.where(self.data < 0x80, self.data - 0x61, self.data - np.uint8(0xC0 - 26)).astype(np.int64)
        counts = np.bincount(row * 90 + letter, minlength=90 * len(coded)).reshape(-1, 90)
        self.counts = np.minimum(counts, 100).astype(np.int8)

    def letters(self, rows: np.ndarray) -> np.ndarray:
        """Letters of words of one length, a row for each."""
        return self.data[self.start[rows][:, None] + np.arange(self.length[rows[0]])]


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve the words best: words with more of it go right. None if all counts are equal."""
    low, high = counts.min(axis=0), counts.max(axis=0)
    best = None
    for letter in np.flatnonzero(high > low).tolist():
        column = counts[:, letter]
        for limit in range(low[letter], min(high[letter], low[letter] + 3)):
            off = abs(int((column > limit).sum()) * 2 - len(column))
            if best is None or off < best[0]:
                best = off, letter, limit
    return best and best[1:]


def _within_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Which words can have a neighbour in the box from ``low`` to ``high``.

    The neighbour may hold ``more`` letters that the word lacks and lack ``fewer`` that it holds.
    """
    wide = counts.astype(np.int16)
    return (np.maximum(low - wide, 0).sum(axis=1) <= more) & (np.maximum(wide - high, 0).sum(axis=1) <= fewer)


#: Length of a neighbour less that of the word, with the letters it may hold more and fewer.
_PAIRS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def top_cells(sample: list[str], leaf: int) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Cells of each word length: boxes of letter counts that cover all possible words once."""
    words = Words(sample)
    cells: dict[int, list] = {}
    for length in np.unique(words.length).tolist():
        open_ = [(np.flatnonzero(words.length == length), np.zeros(90, np.int16), np.full(90, 100, np.int16))]
        while open_:
            rows, low, high = open_.pop()
            cut = _split(words.counts[rows]) if len(rows) > leaf else None
            if cut is None:
                cells.setdefault(length, []).append((low, high))
                continue
            letter, limit = cut
            right = words.counts[rows, letter] > limit
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = limit, limit + 1
            open_ += [(rows[~right], low, below), (rows[right], above, high)]
    return cells


def _dealt(batches, cells):
    """Each word as a row of its own cell, and as a search in every cell within reach."""
    number, base = {}, 0
    for length in sorted(cells.value):
        number[length] = base
        base += len(cells.value[length])
    for batch in batches:
        words = Words(batch["word"].to_pylist())
        rows, cell, own = [], [], []
        for length in np.unique(words.length).tolist():
            here = np.flatnonzero(words.length == length)
            for step, (more, fewer) in _PAIRS.items():
                boxes = cells.value.get(length + step, [(np.zeros(90, np.int16), np.full(90, 100, np.int16))])
                for k, (low, high) in enumerate(boxes):
                    # Lengths that the sample lacks have one cell, numbered by the length below zero.
                    name = number[length + step] + k if length + step in number else -length - step
                    near = here[_within_reach(words.counts[here], low, high, more, fewer)]
                    rows.append(near)
                    cell.append(np.full(len(near), name))
                    own.append(((words.counts[near] >= low) & (words.counts[near] <= high)).all(axis=1) if step == 0 else np.zeros(len(near), bool))
        if rows:
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cell), pa.int64()), pa.array(np.concatenate(own)), batch["word"].take(pa.array(at)), batch["n"].take(pa.array(at))],
                ["cell", "own", "word", "n"])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which pairs of rows (any of ``short``, any of ``long``) differ by exactly one letter, replaced or added."""
    if short.shape[1] == long.shape[1]:
        return (short[:, None] != long[None]).sum(axis=2) == 1
    front = np.logical_and.accumulate(short[:, None] == long[None, :, :-1], axis=2).sum(axis=2)
    back = np.logical_and.accumulate((short[:, None] == long[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return front + back >= short.shape[1]


def near_words(held: Words, asked: Words):
    """Pairs (position among ``asked``, position among ``held``) of words one edit apart; ``held`` are of one length."""
    for step, (more, fewer) in _PAIRS.items():
        first = np.flatnonzero(asked.length == held.length[0] - step) if len(held.length) else held.length
        open_ = [(np.arange(len(held.length)), first)]
        while open_:
            rows, queries = open_.pop()
            counts = held.counts[rows]
            queries = queries[_within_reach(asked.counts[queries], counts.min(axis=0), counts.max(axis=0), more, fewer)] if len(queries) else queries
            if not len(queries):
                continue
            cut = _split(counts) if len(rows) > LEAF_WORDS else None
            if cut:
                right = counts[:, cut[0]] > cut[1]
                open_ += [(rows[right], queries), (rows[~right], queries)]
                continue
            width = int(held.length[0])
            some = max(1, _COMPARED // (LEAF_WORDS * width))
            for i in range(0, len(rows), LEAF_WORDS):
                leaf = held.letters(rows[i : i + LEAF_WORDS])
                for j in range(0, len(queries), some):
                    part = asked.letters(queries[j : j + some])
                    a, b = np.nonzero(_one_edit(part, leaf) if step >= 0 else _one_edit(leaf, part).T)
                    yield queries[j + a], rows[i + b]


def _neighbours(table: pa.Table) -> pa.Table:
    """Of every word searched for in a cell the number of near words there and the commonest of them."""
    own = table["own"].to_numpy()
    held = table.filter(pa.array(own)).sort_by([("n", "descending"), ("word", "ascending")])
    asked = table.select(["word", "n"])
    count, best = np.zeros(len(asked), np.int64), np.full(len(asked), len(held))
    for a, b in near_words(Words(held["word"].to_pylist()), Words(asked["word"].to_pylist())) if len(held) else ():
        np.add.at(count, a, 1)
        np.minimum.at(best, a, b)
    found = np.flatnonzero(count)
    return pa.table({
        "word": asked["word"].take(pa.array(found)), "n_near": count[found],
        "near": held["word"].take(pa.array(best[found])), "near_n": held["n"].take(pa.array(best[found])),
    })


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of ``word_counts`` with its commonest near word.

    Near words differ by one letter, added, dropped or replaced. Returns word, form (the near word with the largest count, the first in
    code-point order if several have it, and only if it is ``COMMONER`` times as frequent as the word), root (the word that
    forms lead to in the end; the word itself if it has none), n, n_near (number of near words) and form_n. NULL and
    wordless texts hold no words; repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    words = stored(word_counts(docs, text), "words")
    total = words.count()
    every = max(1, total // SAMPLE_WORDS)
    sample = [r["word"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()]
    cells = spark.sparkContext.broadcast(top_cells(sample, max(CELL_WORDS // every, 20)))
    dealt = words.mapInArrow(lambda batches: _dealt(batches, cells), "cell long, own boolean, word string, n long")
    near = dealt.groupBy("cell").applyInArrow(_neighbours, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rare"), "near")).alias("best"))
    common = -F.col("best.rare") >= COMMONER * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rare")).alias("form_n")), "word-forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """word and root of the words that have a form.

    Counts grow at each step, so a trail has no more steps than the largest count can be halved; each pass
    doubles the steps taken.
    """
    trail = formed.where("form is not null").select("word", F.col("form").alias("root"))
    largest = formed.agg(F.max("n")).first()[0] or 1
    for _ in range(max(1, largest.bit_length()).bit_length()):
        further = trail.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        trail = stored(trail.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "word-roots")
    return trail
