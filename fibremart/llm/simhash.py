"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are cut into one band more than the allowed distance, so two that link share a band
exactly. Each task sorts its fingerprints by Gray rank and builds a tree of groups over them: a
node holds the bits that all of its members share and its parent's members do not. A fingerprint
walks down from the root of its band value, adds up the bits in which it differs from each node
and drops the whole group once there are too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.tasks import free_name, map_texts
from fibremart.llm.textbytes import ragged, word_ranges
from fibremart.operators.graph import connected_components
from fibremart.operators.joins import join_spread
from fibremart.session import cut_lineage

BITS = 64
LARGEST_GROUP = 4096
_STEP = 8
_WALKED_TOGETHER = 500_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and SimHash ``fingerprint`` (a 64-bit pattern as long) of every whole text.

    A-Z count as a-z. The shingles are all runs of ``words`` words joined by blanks (a shorter text is one
    shingle), repeats included, each hashed by XXH64 with seed 42; a bit is set where over half
    of the hashes have it. Texts without words, NULL ones too, get 0.
    """

    def scan(keys, data, bounds):
        start, end, first = word_ranges(data, bounds)
        size = end - start
        spaced = np.full(int(size.sum()) + len(size), 0x20, dtype=np.uint8)
        begin = np.cumsum(size + 1) - size - 1
        spaced[ragged(begin, size)] = _LOWER[data[ragged(start, size)]]
        count = np.diff(first)
        shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
        at = ragged(first[:-1], shingles)
        last = np.minimum(at + words, np.repeat(first[1:], shingles)) - 1
        raw, digest = spaced.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(raw[a:b], 42) for a, b in zip(begin[at].tolist(), (begin[last] + size[last]).tolist(), strict=True)),
            dtype="<u8", count=len(at),
        )
        out = np.zeros(len(count), dtype="<u8")
        full = np.flatnonzero(shingles)
        if len(full):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            sums = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[full], axis=0, dtype=np.int32)
            out[full] = np.packbits(2 * sums > shingles[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
        return {"doc_id": keys, "fingerprint": out.view(np.int64)}

    return map_texts(docs, "doc_id", "text", scan, "doc_id long, fingerprint long")


def _rotate(codes: np.ndarray, by: int) -> np.ndarray:
    return codes if not by else (codes << np.uint64(by)) | (codes >> np.uint64(BITS - by))


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order; codes with equal leading bits stay together."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over codes in Gray order; the roots hold codes of one group and ``lead`` equal leading bits."""

    def __init__(self, codes: np.ndarray, group: np.ndarray, lead: int):
        rank = _gray_rank(codes)
        self.order = np.lexsort((rank, group))
        self.codes, rank, group = codes[self.order], rank[self.order], group[self.order]
        n, self.levels = len(codes), []
        above, parent_mask = np.zeros(n, dtype=np.int64), np.zeros(1, dtype=np.uint64)
        for depth in [*range(lead, BITS, _STEP), BITS]:
            new = np.ones(n, dtype=bool)
            new[1:] = (group[1:] != group[:-1]) | ((rank[1:] ^ rank[:-1]) >> np.uint64(BITS - depth) != 0)
            first = np.flatnonzero(new)
            shared = ~(np.bitwise_or.reduceat(self.codes, first) ^ np.bitwise_and.reduceat(self.codes, first))
            parent = above[first]
            children = np.searchsorted(parent, np.arange(len(parent_mask) + 1))
            self.levels.append((self.codes[first], shared & ~parent_mask[parent], children))
            above, parent_mask = np.cumsum(new) - 1, shared
            if depth == lead:
                self.root = above

    def near(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) of places in ``order`` in one root whose codes differ in at most ``most`` bits."""
        node, apart = self.root[query], np.zeros(len(query), dtype=np.uint8)
        for depth, (pattern, mask, children) in enumerate(self.levels):
            if depth:
                count = children[node + 1] - children[node]
                query, apart, node = np.repeat(query, count), np.repeat(apart, count), ragged(children[node], count)
            apart = apart + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            kept = apart <= most
            query, node, apart = query[kept], node[kept], apart[kept]
        return query, node


def _spanning_links(codes: np.ndarray, group: np.ndarray, lead: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code position, position of a linked code) that connect all codes within ``most`` bits in a group."""
    index = GrayIndex(codes, group, lead)
    root = np.arange(len(codes))
    sizes = np.bincount(index.root)[index.root]
    begin = 0
    while begin < len(codes):
        end = max(begin + 1, int(np.searchsorted(np.cumsum(sizes[begin:]), _WALKED_TOGETHER)) + begin)
        a, b = index.near(np.arange(begin, end), most)
        begin = end
        while len(a):
            ra, rb = root[a], root[b]
            open_ = ra != rb
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(root, jumped := root[root]):
                root = jumped
    linked = np.flatnonzero(root != np.arange(len(root)))
    return index.order[linked], index.order[root[linked]]


def linked_fingerprints(distinct: DataFrame, most: int) -> DataFrame:
    """Links (src, dst) between members of ``distinct`` (fingerprint, member) that connect all within ``most`` bits.

    A band value with over ``LARGEST_GROUP`` fingerprints is split into blocks, and every two blocks
    meet in a group of their own. A group gives at most one link per fingerprint, never all pairs.
    """
    bands = most + 1
    width = BITS // bands
    if width < 1:
        raise ValueError(f"at most {BITS - 1} differing bits")
    values = F.array(*(
        F.struct(F.lit(b).alias("band"), F.shiftrightunsigned(F.expr(f"shiftleft(fingerprint, {b * width})"), BITS - width).alias("value"))
        for b in range(bands)
    ))
    keyed = distinct.select("fingerprint", "member", F.explode(values).alias("_b")).select("fingerprint", "member", "_b.*")
    keyed = keyed.withColumn("_key", F.struct("band", "value"))
    counts = keyed.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / LARGEST_GROUP)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    grouped = join_spread(keyed, counts, "_key").withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "fingerprint", "member", "band",
        F.xxhash64("value", F.least(own, "_other"), F.greatest(own, "_other")).alias("_group"),
    )

    def link(batches):
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table):
            for band in np.unique(table["band"].to_numpy()).tolist():
                part = table.filter(pa.compute.equal(table["band"], band))
                codes = _rotate(part["fingerprint"].to_numpy().view(np.uint64), band * width)
                a, b = _spanning_links(codes, part["_group"].to_numpy(), width, most)
                member = part["member"].to_numpy()
                yield pa.RecordBatch.from_pydict({"src": member[a], "dst": member[b]})

        for batch in batches:
            groups = batch["_group"].to_numpy()
            cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            held.append(batch.slice(0, cut))
            if sum(map(len, held)) >= 50_000 and cut:
                yield from links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if sum(map(len, held)):
            yield from links(pa.Table.from_batches(held))

    return grouped.repartition("_group").sortWithinPartitions("_group").mapInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others, at ``most`` differing bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the group, for every
    row of ``docs`` (doc_id, text). Rows without a doc_id get the group of their fingerprint, and NULL
    where no row with a doc_id has that fingerprint. Repeated rows stay; other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("member")).where("member IS NOT NULL"))
    groups = connected_components(distinct.select(F.col("member").alias("node")), linked_fingerprints(distinct, most))
    named = distinct.join(groups, distinct["member"] == groups["node"]).select("fingerprint", F.col("component").alias("component_id"))
    return join_spread(marked, named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicates(docs, words, most).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(docs: DataFrame, words: int = 3, most: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near duplicates.

    Rows that repeat both doc_id and text are kept once. Rows that share a doc_id but not the text are judged each
    by its own text. Rows without a doc_id stay.
    """
    groups = cut_lineage(near_duplicates(docs, words, most).where("doc_id IS NOT NULL"))
    copies = groups.where("doc_id <> component_id").select("doc_id", "fingerprint").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1").select("doc_id")
    row = free_name(docs, "_row")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(row, F.xxhash64("doc_id", "text"))
    marked = fingerprints(once.select(F.col(row).alias("doc_id"), "text"), words).toDF("_marked", "_code")
    kept = marked.join(once.select(F.col(row).alias("_marked"), F.col("doc_id").alias("_id")), "_marked").join(
        copies.toDF("_doc", "_copy"), F.expr("_id = _doc AND _code = _copy"), "left_anti").select(F.col("_marked").alias(row))
    once = once.join(kept, row, "left_semi")
    gone = copies.select("doc_id").unionByName(repeated)
    return docs.join(gone, "doc_id", "left_anti").unionByName(once.select(docs.columns)).select(docs.columns)
