"""Pack token pieces into training sequences of a fixed length with little padding.

Only the histogram of piece lengths (at most one entry per possible length) reaches the Spark
driver. The lengths are placed longest first, each into the open packs that hold the fewest
tokens, so whole groups of equal packs are planned as one pattern with a count. Pieces then find
their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.llm.encoding import encoder
from fibremart.llm.tasks import map_texts, take
from fibremart.session import cut_lineage

RANKED_TOGETHER = 100_000


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut every ``size`` ids.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit integers) and
    doc_tokens. A NULL or empty text is the closing id alone. ``vocabulary`` is the path of a
    ``tokenizers`` file on every machine.
    """

    def scan(keys, data, bounds):
        ids, at = encoder(vocabulary).encode_rows(data, bounds)
        counts = np.diff(at) + 1
        closed = np.insert(ids, at[1:], end_id).astype("<u4")
        begins = np.cumsum(counts) - counts
        pieces = -(-counts // size)
        row = np.repeat(np.arange(len(counts)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(counts[row] - start, size)
        raw = memoryview(closed).cast("B")
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip((begins[row] + start).tolist(), length.tolist(), strict=True)]
        return {
            "doc_id": take(keys, row), "start": start, "length": length,
            "ids_crc32": np.array(crc, dtype=np.int64), "doc_tokens": counts[row],
        }

    return map_texts(docs, "doc_id", "text", scan, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns: (packs, [(length, copies in each pack), ...]) covering the whole histogram.

    Each length, longest first, goes to the open pattern with the most room, splitting a pattern
    when fewer pieces are left than it has packs. When none has room, new packs take as many
    copies as fit.
    """
    open_packs: dict[int, list] = defaultdict(list)
    done = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in open_packs.items() if packs), default=0)
            if room < length:
                copies = min(size // length, left)
                packs, parts, room = left // copies, [], size
            else:
                packs, parts = open_packs[room].pop()
                copies = min(room // length, -(-left // packs))
                if left < packs * copies:
                    copies = max(1, left // packs)
                used = min(packs, left // copies)
                if used < packs:
                    open_packs[room].append((packs - used, parts))
                packs = used
            left -= packs * copies
            rest = room - length * copies
            (open_packs[rest] if rest else done).append((packs, [*parts, (length, copies)]))
    return done + [p for packs in open_packs.values() for p in packs]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, packs, first sequence, offset) for each length of each pattern."""
    ranked: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for packs, parts in patterns:
        offset = 0
        for length, copies in parts:
            low = ranked[length]
            ranked[length] = high = low + packs * copies
            rows.append((length, low, high, packs, sequence, offset))
            offset += length * copies
        sequence += packs
    return rows


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the sequence_id and the offset in that sequence of every piece.

    Needs doc_id, start, length (1 to ``size``) and ids_crc32; equal rows are interchangeable. A
    length that a large share of all pieces has is ranked in parts of about ``RANKED_TOGETHER``
    rows, put one after the other by their counts.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not histogram:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    parts = spark.createDataFrame([(k, -(-n // RANKED_TOGETHER)) for k, n in histogram.items()], "length long, _parts long")
    split = pieces.join(F.broadcast(parts), "length").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("_parts"))
    )
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = split.groupBy("length", "_part").agg(F.count("*").alias("_n")).select(
        "length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "start", "ids_crc32")
    ranked = split.withColumn("_rank", F.row_number().over(order)).join(counts, ["length", "_part"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before") - 1
    )
    places = spark.createDataFrame(
        _places(plan_packs(histogram, size)),
        "length long, _low long, _high long, _packs long, _first long, _offset long",
    )
    at = F.col("_rank") - F.col("_low")
    placed = ranked.join(
        F.broadcast(places),
        (ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")),
    )
    return placed.select(
        *(ranked[c] for c in pieces.columns),
        (F.col("_first") + at % F.col("_packs")).alias("sequence_id"),
        (F.col("_offset") + F.floor(at / F.col("_packs")) * ranked["length"]).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """All token ids of ``docs`` (doc_id, text) packed into sequences of at most ``size`` ids.

    One row per piece, as in ``token_pieces``, with sequence_id and offset. Repeated rows are packed
    once each; a NULL doc_id stays NULL; other columns are ignored; no rows give no rows.
    """
    return pack_pieces(token_pieces(docs, vocabulary, end_id, size), size)
