"""Write token sequences as binary shards in a random training order that a key fixes.

Sequence number i of n goes to slot ``permute(i)``: a keyed Feistel network over the smallest even
number of bits that holds n, walked on while the result is n or more, which makes it a permutation
of 0 to n - 1. A shard holds a range of slots as records of one size, so a reader starts anywhere,
reads straight on and resumes from a slot number.
"""

from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibremart.llm.encoding import encoder
from fibremart.llm.textbytes import mix, text_slices

ROUNDS = 6


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of sequence numbers below ``count``: a permutation of 0 to ``count`` - 1 fixed by ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = np.asarray(index).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def _sequences(batches, vocabulary: str, end_id: int, size: int):
    """(first doc_id, last doc_id, ids) of each full run of ``size`` ids of a partition, and of its rest."""
    ids, docs = np.zeros(0, dtype=np.uint32), []
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch.column(1)):
            new, at = encoder(vocabulary).encode_rows(data, bounds)
            closed = np.insert(new, at[1:], end_id)
            keys = batch.column(0).slice(begin, end - begin).to_pylist()
            ends = len(ids) + at[1:] + np.arange(1, len(at))
            docs += list(zip(ends.tolist(), keys, strict=True))
            ids = np.concatenate([ids, closed])
            full = len(ids) // size * size
            first = 0
            for start in range(0, full, size):
                last = first
                while docs[last][0] < start + size:
                    last += 1
                yield docs[first][1], docs[last][1], ids[start : start + size]
                first = last + (docs[last][0] == start + size)
            ids, docs = ids[full:], [(e - full, d) for e, d in docs[first:]]
    if len(ids):
        yield docs[0][1], docs[-1][1], ids


def write_training_order(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, key: int, size: int = 2048, shard_sequences: int = 8192
) -> DataFrame:
    """Write all token ids of ``docs`` (doc_id, text) as shards under the new folder ``path``.

    Each partition's texts follow one another, each closed by ``end_id``, and are cut every ``size``
    ids; the last sequence of a partition is padded with ``end_id``. Ids are little-endian, of two
    bytes for vocabularies up to 65,536 ids and four for others. The texts are encoded twice, once
    to count the sequences, so no copy of the ids is stored but the shards; ``docs`` must therefore
    give the same partitions each time, as a scan of files does, and a changed count is an error.

    Returns one row per sequence: slot, shard, byte_offset, n_tokens (without padding), ids_crc32 (of
    the record), first_doc_id and last_doc_id. NULL texts count as empty; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")

    def count(batches):
        n = sum(1 for _ in _sequences(batches, vocabulary, end_id, size))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [n]})

    counts = dict(sorted((r["part"], r["n"]) for r in texts.mapInArrow(count, "part long, n long").collect()))
    total = sum(counts.values())
    base = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist(), strict=False))
    width = "<u2" if encoder(vocabulary).size <= 1 << 16 else "<u4"
    schema = "slot long, shard long, n_tokens long, first_doc_id long, last_doc_id long, record binary"

    def place(batches):
        part, done = TaskContext.get().partitionId(), 0
        found = _sequences(batches, vocabulary, end_id, size)
        while group := [x for _, x in zip(range(256), found)]:
            slots = permute(np.arange(len(group)) + base[part] + done, total, key)
            done += len(group)
            records = [np.pad(ids, (0, size - len(ids)), constant_values=end_id).astype(width).tobytes() for *_, ids in group]
            yield pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array(slots // shard_sequences), pa.array([len(ids) for *_, ids in group], pa.int64()),
                pa.array([a for a, *_ in group], pa.int64()), pa.array([b for _, b, _ in group], pa.int64()),
                pa.array([pa.compress(r, "zstd", asbytes=True) for r in records], pa.binary()),
            ], ["slot", "shard", "n_tokens", "first_doc_id", "last_doc_id", "record"])
        if done != counts[part]:
            raise RuntimeError(f"partition {part} held {counts[part]} sequences when counted and {done} when written")

    stride = size * np.dtype(width).itemsize

    def write(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, group in groupby(rows, key=lambda row: row["shard"]):
            yield _write_shard(f"{path}/shard-{shard:08d}.bin", group, shard, shard * shard_sequences, stride)

    shards = max(1, -(-total // shard_sequences))
    ordered = texts.mapInArrow(place, schema).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    manifest = ordered.mapInArrow(
        write, "slot long, shard long, byte_offset long, n_tokens long, ids_crc32 long, first_doc_id long, last_doc_id long"
    )
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _write_shard(target: str, rows, shard: int, first_slot: int, stride: int) -> pa.RecordBatch:
    """Write one shard under a name of its own attempt, then give it its name; a repeated attempt writes the same."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(target if "://" in target else f"file://{target.removeprefix('file:')}")
    store.create_dir(name.rpartition("/")[0], recursive=True)
    attempt = f"{name}.{TaskContext.get().taskAttemptId()}"
    out = []
    with store.open_output_stream(attempt) as file:
        for row in rows:
            record = pa.decompress(row.pop("record"), stride, "zstd", asbytes=True)
            at = (row["slot"] - first_slot) * stride
            if at != file.tell():
                raise RuntimeError(f"slot {row['slot']} does not follow the one before it")
            file.write(record)
            out.append({
                "slot": row["slot"], "shard": shard, "byte_offset": at, "n_tokens": row["n_tokens"],
                "ids_crc32": zlib.crc32(record), "first_doc_id": row["first_doc_id"], "last_doc_id": row["last_doc_id"],
            })
    store.move(attempt, name)
    return pa.RecordBatch.from_pylist(out, pa.schema([(c, pa.int64()) for c in out[0]]))


def read_sequences(path: str, slot: int, count: int, size: int = 2048, shard_sequences: int = 8192, width: str = "<u2"):
    """Token ids of ``count`` sequences from ``slot`` on, read straight on from the shards under ``path``."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")
    stride = size * np.dtype(width).itemsize
    while count > 0:
        shard, within = divmod(slot, shard_sequences)
        with store.open_input_file(f"{root}/shard-{shard:08d}.bin") as file:
            file.seek(within * stride)
            for _ in range(min(count, shard_sequences - within)):
                record = file.read(stride)
                if not record:
                    return
                yield np.frombuffer(record, dtype=width)
                slot, count = slot + 1, count - 1
