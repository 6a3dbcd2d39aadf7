"""Find phrases whose words keep together, through the weighted de Bruijn graph of word runs.

1. Edges are runs of ``LONGEST`` words, joining the two nodes of one word less that they overlap; each carries its count. A task
   counts the edges of its texts and sends each node with the words that follow it. Near the end of a piece runs are shorter.
2. A shorter run is followed by another word or ends its piece, so its count is the sum of the edges that
   leave it plus the runs that end there. No text is read again for it.
3. Nodes with one way in and one way out are compacted, so a phrase comes with the fixed passage it is part of.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.llm.textbytes import LOWER, byte_set, ragged, text_slices, word_ranges
from fibremart.session import stored

LONGEST = 3
LEAST_COUNT = 10
LISTED = 2000
ABSORBED_PERCENT = 50
NO_LANGUAGE = "und"
_CHUNK_WORDS = 2_000_000
_SUMMED_ROWS = 200_000
_MARK = byte_set(b".,;:!?\n\v\f\r")
_APART = _MARK | byte_set(b" \t")


def _words(batches):
    """(languages, words, number of the piece) of runs of whole texts; pieces are numbered in ascending order."""
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch["text"]):
            data = LOWER[data]
            start, stop, first = word_ranges(data, bounds, _APART)
            if not len(start):
                continue
            row = np.repeat(np.arange(end - begin), np.diff(first))
            size = stop - start
            offsets = np.concatenate([[0], np.cumsum(size)])
            words = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[ragged(start, size)]))
            yield batch["lang"].slice(begin, end - begin).take(pa.array(row)), words, np.cumsum(_MARK[data])[start] + row


def _joined(values: pa.Array, first: np.ndarray, by: str) -> pa.Array:
    """Runs of ``values`` that begin at the places ``first``, each as one text."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int64()), values)
    return pc.binary_join(lists, pa.scalar(by, values.type))


def _counted(langs: list, words: list, pieces: list):
    """Nodes of some texts in ascending order with the words that follow them and their counts, a batch for each language."""
    lang = pc.fill_null(pa.concat_arrays(langs), NO_LANGUAGE).dictionary_encode()
    coded = pa.concat_arrays(words).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(1, len(order) + 1)
    word = place[coded.indices.to_numpy()]
    texts = pa.concat_arrays([pa.array([""], pa.large_string()), coded.dictionary.take(pa.array(order))])
    piece = np.concatenate([p + base for p, base in zip(pieces, np.cumsum([0] + [p[-1] + 1 for p in pieces[:-1]]), strict=True)])
    columns = [word]
    for ahead in range(1, LONGEST):
        later = np.zeros_like(word)
        later[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], word[ahead:], 0)
        columns.append(later)
    spoken = lang.indices.to_numpy()
    for code, name in enumerate(lang.dictionary.to_pylist()):
        here = np.flatnonzero(spoken == code)
        run, known = np.zeros(len(here), dtype=np.int64), []
        for column in columns:  # runs of one word more are told apart by the shorter run and the next word
            keys, run = np.unique(run * len(texts) + column[here], return_inverse=True)
            known.append(keys)
        count, (at, following) = np.bincount(run), np.divmod(known.pop(), len(texts))
        first, parts = np.flatnonzero(np.diff(at, prepend=-1)), []
        nodes = np.arange(len(first))
        for keys in reversed(known):
            nodes, last = np.divmod(keys[nodes], len(texts))
            parts.append(texts.take(pa.array(last)))
        node = pc.utf8_rtrim(pc.binary_join_element_wise(*parts[::-1], pa.scalar(" ", pa.large_string())), characters=" ")
        counts = _joined(pa.array(count).cast(pa.large_string()), first, ",")
        counts = pc.if_else(pa.array(np.maximum.reduceat(count, first) > 1), counts, pa.scalar(None, counts.type))
        columns_out = [c.cast(pa.string()) for c in (node, _joined(texts.take(pa.array(following)), first, " "), counts)]
        rows = pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(name), len(node)), *columns_out], ["lang", "node", "following", "counts"])
        for i in range(0, len(rows), 50_000):
            yield rows.slice(i, 50_000)


def _nodes(batches):
    held, size = [], 0
    for part in _words(batches):
        held.append(part)
        size += len(part[2])
        if size >= _CHUNK_WORDS:
            yield from _counted(*map(list, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield from _counted(*map(list, zip(*held, strict=True)))


def _followers(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words that follow the nodes of ``table``, how many each row has, and their counts."""
    following = pc.split_pattern(table["following"].combine_chunks(), " ")
    size = pc.list_value_length(following).to_numpy()
    count, given = np.ones(size.sum(), dtype=np.int64), table["counts"].combine_chunks()
    count[np.repeat(given.is_valid().to_numpy(zero_copy_only=False), size)] = pc.split_pattern(given.drop_null(), ",").flatten().cast(pa.int64())
    return following.flatten(), size, count


def _as_one_row(table: pa.Table) -> pa.Table:
    """Rows of a single node added up, so a node that many tasks met stays small."""
    following, _, count = _followers(table)
    sums = pa.table({"word": following, "n": count}).group_by("word").aggregate([("n", "sum")]).combine_chunks()
    row = {"following": " ".join(sums["word"].to_pylist()), "counts": ",".join(map(str, sums["n_sum"].to_pylist()))}
    return pa.Table.from_pylist([{"lang": table["lang"][0].as_py(), "node": table["node"][0].as_py(), **row}], table.schema)


def _flows(table: pa.Table, new: np.ndarray, least: int) -> pa.RecordBatch:
    """Counts of the frequent edges and nodes in whole nodes' rows, and what these add to the counts of shorter runs."""
    group = np.cumsum(new) - 1
    lang, node = (table[c].combine_chunks().filter(pa.array(new)) for c in ("lang", "node"))
    following, size, count = _followers(table)
    following = following.dictionary_encode()
    words = max(len(following.dictionary), 1)
    keys, edge = np.unique(np.repeat(group, size) * words + following.indices.to_numpy(), return_inverse=True)
    edges = np.bincount(edge, weights=count).astype(np.int64)
    flow = np.bincount(np.repeat(group, size), weights=count).astype(np.int64)

    at, next_word = np.divmod(keys, words)
    goes_on = pc.not_equal(following.dictionary, "").to_numpy(zero_copy_only=False)
    kept = np.flatnonzero((edges >= least) & goes_on[next_word])
    longest = pc.binary_join_element_wise(node.take(pa.array(at[kept])), following.dictionary.take(pa.array(next_word[kept])), " ")
    parts = [(lang.take(pa.array(at[kept])), longest, np.full(len(kept), LONGEST), edges[kept])]
    split = pc.split_pattern(node, " ")
    held = pc.list_value_length(split).to_numpy()
    whole = np.flatnonzero((held == LONGEST - 1) & (flow >= least))
    parts.append((lang.take(pa.array(whole)), node.take(pa.array(whole)), np.full(len(whole), LONGEST - 1), flow[whole]))
    for shorter in range(LONGEST - 1):
        rows = np.flatnonzero(held >= shorter)
        front = pc.binary_join(pc.list_slice(split.take(pa.array(rows)), 0, shorter), " ") if shorter else pa.repeat("", len(rows))
        sums = pa.table({"lang": lang.take(pa.array(rows)), "phrase": front, "n": flow[rows]}).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        parts.append((sums["lang"].combine_chunks(), sums["phrase"].combine_chunks(), np.full(len(sums), shorter), sums["n_sum"].to_numpy()))
    columns = [pa.concat_arrays([p[0] for p in parts]), pa.concat_arrays([p[1] for p in parts])]
    numbers = [pa.array(np.concatenate([p[k] for p in parts]), pa.int64()) for k in (2, 3)]
    return pa.RecordBatch.from_arrays([*columns, *numbers], ["lang", "phrase", "size", "n"])


def _summed(batches, least: int):
    """Flows of the nodes of a partition sorted by node, a few hundred thousand rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < _SUMMED_ROWS:
            continue
        table, new = _node_starts(held)
        last = int(np.flatnonzero(new)[-1])
        if last:
            yield _flows(table.slice(0, last), new[:last], least)
        rest = table.slice(last)
        held, rows = (_as_one_row(rest) if len(rest) > _SUMMED_ROWS // 2 else rest).to_batches(), 0
    if held:
        table, new = _node_starts(held)
        if len(table):
            yield _flows(table, new, least)


def _node_starts(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    new = np.ones(len(table), dtype=bool)
    if len(table) > 1:
        new[1:] = pc.or_(*(pc.not_equal(table[c].slice(1), table[c].slice(0, len(table) - 1)) for c in ("lang", "node"))).to_numpy()
    return table, new


def _first(phrase: str, words: int):
    return F.substring_index(phrase, " ", words)


def _rest(phrase: str):
    return F.regexp_replace(phrase, "^[^ ]+ ", "")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, size (words, up to ``LONGEST``) and n of every phrase with ``least`` occurrences or more.

    The empty phrase of size 0 counts all words of a language.
    """
    nodes = docs.select("lang", "text").mapInArrow(_nodes, "lang string, node string, following string, counts string")
    dealt = nodes.repartition("lang", "node").sortWithinPartitions("lang", "node")
    flows = dealt.mapInArrow(lambda batches: _summed(batches, least), "lang string, phrase string, size long, n long")
    return stored(flows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts of both sides of their weakest cut and its score."""
    cuts = []
    for words in range(2, LONGEST + 1):
        for cut in range(1, words):
            phrases = counts.where(F.col("size") == words).select("lang", "phrase", "size", F.col("n").alias("a"))
            rest = reduce(lambda p, _: F.regexp_replace(p, "^[^ ]+ ", ""), range(cut), F.col("phrase"))
            cuts.append(phrases.select("*", F.lit(cut).alias("cut"), _first("phrase", cut).alias("left"), rest.alias("right")))
    parts = counts.select("lang", "phrase", "n")
    both = reduce(DataFrame.unionByName, cuts)
    for side, count in (("left", "l"), ("right", "r")):
        both = both.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", (exact["a"] * exact["a"]) * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return both.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.l", "weakest.r", "weakest.score")


def _absorbed(counts: DataFrame) -> DataFrame:
    """Phrases inside a longer one that makes up ``ABSORBED_PERCENT`` or more of their occurrences."""
    inner = []
    for words in range(3, LONGEST + 1):
        longer = counts.where(F.col("size") == words).select("lang", F.split("phrase", " ").alias("w"), F.col("n").alias("longer"))
        for part in range(2, words):
            inner += [longer.select("lang", F.array_join(F.slice("w", at, part), " ").alias("phrase"), "longer") for at in range(1, words - part + 2)]
    largest = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return counts.join(largest, ["lang", "phrase"]).where(100 * F.col("longer") >= ABSORBED_PERCENT * F.col("n")).select("lang", "phrase")


def fixed_passages(counts: DataFrame) -> DataFrame:
    """lang, phrase (of ``LONGEST`` words) and the passage that the phrase is always part of among frequent phrases.

    Edges that meet in a node with no other edge are joined. Each edge points at the one before it, and pointers are doubled until all
    reach the first of their passage; phrases on a closed ring have no first one and are left out.
    """
    edges = counts.where(F.col("size") == LONGEST).select("lang", "phrase", _first("phrase", LONGEST - 1).alias("from"), _rest("phrase").alias("to"))
    into = edges.groupBy("lang", F.col("to").alias("node")).agg(F.count("*").alias("ways_in"), F.min("phrase").alias("before"))
    out = edges.groupBy("lang", F.col("from").alias("node")).agg(F.count("*").alias("ways_out"), F.min("phrase").alias("phrase"))
    links = into.join(out, ["lang", "node"]).where("ways_in = 1 and ways_out = 1 and before <> phrase").select("lang", "phrase", "before")
    at = stored(edges.select("lang", "phrase").join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("head"), F.when(F.col("before").isNull(), 0).otherwise(1).alias("steps")), "passage-links")
    heads, left = at.where("steps = 0").select("lang", F.col("phrase").alias("head"), F.lit(True).alias("reached")), None
    while True:
        open_ = at.join(heads, ["lang", "head"], "left").where("reached is null")
        now = open_.count()
        if now in (0, left):
            break
        left = now
        further = at.select("lang", F.col("phrase").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
        at = stored(at.join(further, ["lang", "head"]).select(
            "lang", "phrase", F.col("_head").alias("head"), (F.col("steps") + F.col("_steps")).alias("steps")), "passage-links")
    reached = at.join(heads, ["lang", "head"])
    words = F.sort_array(F.collect_list(F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))))
    texts = reached.groupBy("lang", "head").agg(words.alias("w")).select(
        "lang", "head", F.concat_ws(" ", _first("head", LONGEST - 1), F.array_join("w.word", " ")).alias("passage"))
    return reached.join(texts, ["lang", "head"]).select("lang", "phrase", "passage")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` phrases of each language whose words keep together most.

    ``docs`` has lang and text. Only A to Z ignore case; words are parted by blanks and tabs, and no phrase spans one of ``.,;:!?`` or a
    line end. Phrases have 2 to ``LONGEST`` words and at least ``least`` occurrences (a). Of the ways to cut one in two the one with the lowest
    score counts, the first of equal ones: a squared over the counts of both sides (l and r), in millionths, rounded down. Phrases that
    mostly stand inside a longer one are left out. Returns lang (``NO_LANGUAGE`` if NULL), rank, phrase, a, l, r, n (all words of the
    language), score and passage, the fixed text around a phrase of ``LONGEST`` words. NULL texts count as empty; repeated rows count each time.
    """
    counts = phrase_counts(docs, least)
    totals = counts.where("size = 0").select("lang", "n")
    kept = _scored(counts).join(_absorbed(counts), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    return top.join(totals, "lang").join(fixed_passages(counts), ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage")
