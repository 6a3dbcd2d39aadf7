"""Encode and decode whole texts exactly, running the tokenizer once for text that recurs.

A rolling hash over the last pieces of text (see ``encoding``) marks chunk ends, so a passage
shared by several documents falls into the same chunks wherever it stands. Ids of a chunk are
reused when a task meets it again. At every joint the two pieces that meet are encoded together;
where the ids differ from those of the chunks, the document is encoded anew as a whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from fibremart.llm.encoding import IdStore, PieceEncoder, encoder, piece_starts
from fibremart.llm.tasks import map_texts
from fibremart.llm.textbytes import mix, ragged, range_keys

CHUNK_PIECES = 128
_WINDOW = 4


class ChunkEncoder:
    """Ids of whole rows through shared chunks of about ``CHUNK_PIECES`` pieces."""

    def __init__(self, pieces: PieceEncoder, max_chunks: int = 50_000):
        self.pieces = pieces
        self.store = IdStore(max_chunks, max_ids=25_000_000)

    def _chunk_ends(self, hashes: np.ndarray) -> np.ndarray:
        rolled = hashes.copy()
        for back in range(1, _WINDOW):
            rolled[back:] += hashes[:-back] * np.uint64(2 * back + 1)
        return mix(rolled) % np.uint64(CHUNK_PIECES) == 0

    def encode_rows(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in order, and the bounds of each row among them (rows + 1 values)."""
        start = piece_starts(data, bounds)
        if not len(start):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        end = np.append(start[1:], len(data))
        hashes = range_keys(data, start, end)
        opens = np.zeros(len(start), dtype=bool)
        opens[1:] = self._chunk_ends(hashes)[:-1]
        row_first = np.searchsorted(start, bounds[:-1][np.diff(bounds) > 0])
        opens[row_first] = True
        first = np.flatnonzero(opens)
        size = np.diff(np.append(first, len(start)))

        def encode_new(at: np.ndarray):
            part = ragged(first[at], size[at])
            ids, counts = self.pieces.encode_ranges(data, start[part], end[part], hashes[part])
            return ids, np.add.reduceat(counts, np.cumsum(size[at]) - size[at])

        within = np.arange(len(start)) - np.repeat(first, size)
        chunks = mix(np.add.reduceat(mix(hashes + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))
        ids, counts = self.store.fetch(chunks, encode_new)
        total = np.concatenate([[0], np.cumsum(counts)])
        row_bounds = total[np.searchsorted(start[first], bounds)]

        joint = first[~np.isin(first, row_first)]
        differs = self._disagreeing(data, start, end, hashes, joint)
        if len(differs):
            ids, row_bounds = self._encode_anew(data, bounds, ids, row_bounds, start[differs])
        return ids, row_bounds

    def _disagreeing(self, data, start, end, hashes, joint) -> np.ndarray:
        """Joints whose two pieces have other ids together than apart."""
        if not len(joint):
            return joint
        both = np.stack([joint - 1, joint], axis=1).ravel()
        apart, counts = self.pieces.encode_ranges(data, start[both], end[both], hashes[both])
        counts = counts.reshape(-1, 2).sum(axis=1)
        texts = [bytes(data[a:b]) for a, b in zip(start[joint - 1].tolist(), end[joint].tolist(), strict=True)]
        together, sizes = self.pieces.encode_pieces(texts)
        same = sizes == counts
        if same.all():
            wrong = np.flatnonzero(together != apart)
            same[np.searchsorted(np.cumsum(sizes), wrong, side="right")] = False
            return joint[~same]
        a, b = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
        for k in np.flatnonzero(same).tolist():
            same[k] = np.array_equal(apart[a[k] : a[k] + counts[k]], together[b[k] : b[k] + sizes[k]])
        return joint[~same]

    def _encode_anew(self, data, bounds, ids, row_bounds, at) -> tuple[np.ndarray, np.ndarray]:
        rows = [ids[a:b] for a, b in zip(row_bounds[:-1].tolist(), row_bounds[1:].tolist(), strict=True)]
        for row in np.unique(np.searchsorted(bounds, at, side="right") - 1).tolist():
            rows[row] = self.pieces.encode_text(bytes(data[bounds[row] : bounds[row + 1]]).decode())
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


_CHUNKS: dict[str, ChunkEncoder] = {}


def _chunks(path: str) -> ChunkEncoder:
    if path not in _CHUNKS:
        _CHUNKS[path] = ChunkEncoder(encoder(path))
    return _CHUNKS[path]


def _token_texts(chunks: ChunkEncoder) -> list[bytes]:
    """UTF-8 text of every id for vocabularies whose decoding joins the tokens with blanks."""
    tokenizer = chunks.pieces.tokenizer
    if tokenizer is None or tokenizer.decoder is not None:
        raise ValueError("only vocabularies without a decoder step can be decoded token by token")
    return [(tokenizer.id_to_token(i) or "").encode() for i in range(chunks.pieces.size)]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and the token ids of every whole text (``ids``, an array)."""

    def scan(keys, data, bounds):
        import pyarrow as pa

        ids, at = _chunks(vocabulary).encode_rows(data, bounds)
        return {"doc_id": keys, "ids": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))}

    return map_texts(docs, "doc_id", "text", scan, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of its token ids, and SHA-256 digests of the ids and of the decoded text.

    Ids count as little-endian 32-bit integers. A NULL or empty text has no ids and decodes to
    an empty text. Repeated rows give repeated rows; other columns are ignored. ``vocabulary`` is
    the path of a ``tokenizers`` file on every machine.
    """
    texts: list[bytes] = []

    def scan(keys, data, bounds):
        chunks = _chunks(vocabulary)
        texts.extend(_token_texts(chunks) if not texts else ())
        ids, at = chunks.encode_rows(data, bounds)
        raw, text_of = memoryview(ids.astype("<u4")).cast("B"), texts.__getitem__
        rows = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
        return {
            "doc_id": keys, "n_tokens": np.diff(at),
            "ids_sha256": [hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in rows],
            "decoded_sha256": [hashlib.sha256(b" ".join(map(text_of, ids[a:b].tolist()))).hexdigest() for a, b in rows],
        }

    return map_texts(
        docs, "doc_id", "text", scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
