"""Find the words of benchmark items in a corpus, and take them out before training.

Every run of ``window`` words of an item (a shorter item whole) goes into a set that all tasks get. Tasks hash the
same runs of each document, look them up, and compare the words of every hit, so equal hashes never
count as equal text. A benchmark over ``BLOCK_CHARS`` characters is searched for in several passes with a part of its items each,
so the set stays small however large the benchmark is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.tasks import free_name
from fibremart.llm.textbytes import LOWER, RangeHash, byte_set, mix, text_slices, word_ranges
from fibremart.session import stored

WINDOW = 10
BLOCK_CHARS = 1_000_000
_APART = ~byte_set([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in ("start_word", "end_word", "start", "end")]))),
    ("items", pa.list_(pa.string())),
])
_FOUND_SQL = "struct<n_words:long,spans:array<struct<start_word:long,end_word:long,start:long,end:long>>,items:array<string>>"


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` neighbouring words."""
    return mix(sum(words[k : len(words) - size + 1 + k] * np.uint64(2 * k + 3) for k in range(size)))


def _run_text(data: np.ndarray, start: list[int], end: list[int]) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(start, end, strict=True))


class WindowSet:
    """The distinct word runs of some items, found by hash and told apart by their text."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        self.names = [name for name, _ in items]
        self.runs: dict[int, dict[int, list[tuple[bytes, list[int]]]]] = {}
        for begin, _, data, bounds in text_slices(texts):
            data = LOWER[data]
            start, end, first = word_ranges(data, bounds, _APART)
            words = RangeHash(data)(start, end)
            for row, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True), begin):
                size = min(window, high - low)
                if not size:
                    continue
                known = self.runs.setdefault(size, {})
                for at, key in enumerate(_run_hashes(words[low:high], size).tolist(), low):
                    text = _run_text(data, start[at : at + size], end[at : at + size])
                    same = known.setdefault(key, [])
                    for other, rows in same:
                        if other == text:
                            rows += [row] * (rows[-1] != row)
                            break
                    else:
                        same.append((text, [row]))
        self.hashes = {size: np.sort(np.fromiter(known, dtype=np.uint64, count=len(known))) for size, known in self.runs.items()}

    def hits(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray):
        """(first word, number of words, items) of every run of the set in the texts, ``row`` naming each word's text."""
        words = RangeHash(data)(start, end)
        for size, wanted in self.hashes.items():
            if len(words) < size:
                continue
            found = _run_hashes(words, size)
            at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            for k in np.flatnonzero((wanted[at] == found) & (row[: len(found)] == row[size - 1 :])).tolist():
                text = _run_text(data, start[k : k + size], end[k : k + size])
                for other, items in self.runs[size][int(found[k])]:
                    if other == text:
                        yield k, size, items


def _scan(batches, known, text: int, into: int):
    """Batches with the struct column ``into`` brought up to date with the hits of one set."""
    windows: WindowSet = known.value
    for batch in batches:
        found = []
        for begin, finish, raw, bounds in text_slices(batch.column(text)):
            data = LOWER[raw]
            start, end, first = word_ranges(data, bounds, _APART)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
            change = np.zeros(len(start) + 1, dtype=np.int64)
            items: list[set[str]] = [set() for _ in bounds[1:]]
            for k, before in enumerate(batch.column(into).slice(begin, finish - begin).to_pylist()):
                for span in before["spans"] if before else ():
                    change[first[k] + span["start_word"]] += 1
                    change[first[k] + span["end_word"]] -= 1
                items[k].update(before["items"] if before else ())
            for at, size, rows in windows.hits(data, start, end, row):
                change[at] += 1
                change[at + size] -= 1
                items[row[at]].update(windows.names[r] for r in rows if windows.names[r] is not None)
            hit = np.cumsum(change[:-1]) > 0
            new = hit.copy()
            new[1:] &= ~hit[:-1] | (row[1:] != row[:-1])
            last = hit.copy()
            last[:-1] &= ~hit[1:] | (row[1:] != row[:-1])
            a, b = np.flatnonzero(new), np.flatnonzero(last)
            chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            spans: list[list[dict]] = [[] for _ in items]
            for k, i, j, left, right in zip(row[a].tolist(), a.tolist(), b.tolist(), chars[start[a]].tolist(), chars[end[b]].tolist(), strict=True):
                low, base = int(first[k]), int(chars[bounds[k]])
                spans[k].append({"start_word": i - low, "end_word": j + 1 - low, "start": left - base, "end": right - base})
            found += [{"n_words": n, "spans": s, "items": sorted(i)} for n, s, i in zip(np.diff(first).tolist(), spans, items, strict=True)]
        yield batch.set_column(into, batch.schema.names[into], pa.array(found, _FOUND))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, into: str = "contamination") -> DataFrame:
    """``docs`` with a struct ``into``: n_words, the spans that ``benchmark`` (item_id, text) holds too, and those items.

    Words are runs of letters, digits and characters beyond ASCII; only A to Z ignore case. Any ``window`` words in a row of an
    item count wherever they stand, and all words of an item with fewer. Spans are merged and give words and code points, from 0, ends
    exclusive. ``items`` holds each item_id as text once, in order; items without an id mark words but are not listed. NULL and
    wordless texts hold nothing and are held by nothing. All rows and columns stay, but a column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // BLOCK_CHARS) or 1
    found = docs.withColumn(into, F.lit(None).cast(_FOUND_SQL))
    place, column = found.columns.index(text), found.columns.index(into)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known = spark.sparkContext.broadcast(WindowSet([(r["item_id"], r["text"]) for r in rows], window))
        source = stored(found, "benchmark-hits") if part else found
        found = source.mapInArrow(lambda batches, known=known: _scan(batches, known, place, column), found.schema)
    return found


def contamination_report(found: DataFrame) -> DataFrame:
    """Per row of ``find_benchmark_text`` the words it has and shares, and how many items and which (as a digest)."""
    hit = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["start_word"])
    return found.select(
        "doc_id", "contamination.n_words", hit.alias("n_hit"), F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", most: float = 0.0) -> DataFrame:
    """``docs`` without those of whose words more than the share ``most`` stand in ``benchmark``."""
    into = free_name(docs, "contamination")
    found = find_benchmark_text(docs, benchmark, text, into=into)
    hit = F.aggregate(f"{into}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["start_word"])
    return found.where(hit <= most * F.col(f"{into}.n_words")).drop(into)


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the words of ``text`` that stand in ``benchmark``; all rows and columns stay, NULL texts too."""
    into = free_name(docs, "contamination")
    found = find_benchmark_text(docs, benchmark, text, into=into)
    columns, place = docs.columns, docs.columns.index(text)

    def cut(batches):
        for batch in batches:
            texts = []
            for whole, hits in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True):
                edges = [0, *(e for s in hits["spans"] for e in (s["start"], s["end"])), None]
                texts.append("".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if hits["spans"] else whole)
            kept = batch.select(columns)
            yield kept.set_column(place, text, pa.array(texts, batch.column(place).type))

    return found.mapInArrow(cut, docs.schema)
