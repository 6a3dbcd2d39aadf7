"""Exact byte-pair encoding that encodes each piece of text once and reuses its token ids.

A document is cut where no token of the tokenizer can span: before white space that follows a
word, around line ends, and between a letter and a punctuation mark. Pieces recur all over a
corpus, so a task keeps the ids of pieces it has met and runs the tokenizer only on new ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pandas as pd

from fibremart.llm.textbytes import range_keys, ragged

LONGEST_KEPT = 64


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_BLANK = _byte_set(b" \t\n\v\f\r")
_LETTER = _byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _byte_set(b".,;:!?)\"")


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where a piece begins: every row start and every safe cut inside the rows.

    A multi-byte character with lead byte C2 or E1 to E3 may be white space; no cut follows one.
    White space before a word is split by its last character, so only a line feed right after a word ends a piece.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    before = np.zeros_like(data)
    before[1:] = data[:-1]
    two, three = np.zeros_like(data), np.zeros_like(data)
    two[2:], three[3:] = data[:-2], data[:-3]
    ascii_word = (before < 0x80) & ~_BLANK[before]
    after_word = ascii_word | ((before >= 0x80) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3)))
    cut = _BLANK[data] & after_word
    cut[1:] |= (before[1:] == 0x0A) & after_word[:-1] & (data[1:] < 0x80) & ~_BLANK[data[1:]]
    cut |= _LETTER[before] & _MARK[data]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class IdStore:
    """Token ids of byte ranges met before, by the key of the range; forgotten all at once when full."""

    def __init__(self, max_entries: int, max_ids: int = 50_000_000):
        self.max_entries, self.max_ids = max_entries, max_ids
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint16)
        self.start = np.zeros(1 << 12, dtype=np.int64)
        self.length = np.zeros(1 << 12, dtype=np.int64)
        self.used = 0

    def _add(self, hashes: list[int], flat: np.ndarray, sizes: np.ndarray) -> None:
        count, total = len(self.known), self.used + len(flat)
        if flat.size and self.ids.dtype == np.uint16 and flat.max() > 0xFFFF:
            self.ids = self.ids.astype(np.uint32)
        while total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + len(hashes) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.used : total] = flat
        self.start[count : count + len(hashes)] = self.used + np.cumsum(sizes) - sizes
        self.length[count : count + len(hashes)] = sizes
        self.known.update(zip(hashes, range(count, count + len(hashes)), strict=True))
        self.used = total

    def fetch(self, hashes: np.ndarray, encode_new: Callable) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the ranges in order and the number of ids of each.

        ``encode_new`` gets positions of ranges not met before, one for each hash, and returns
        their ids in a row and the number of ids of each.
        """
        code, distinct = pd.factorize(hashes)
        first = np.zeros(len(distinct), dtype=np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        if len(self.known) + len(distinct) > self.max_entries or self.used > self.max_ids:
            self._forget()
        values = distinct.tolist()
        slot = np.fromiter(map(self.known.get, values, [-1] * len(values)), dtype=np.int64, count=len(values))
        new = np.flatnonzero(slot < 0)
        if len(new):
            flat, sizes = encode_new(first[new])
            slot[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._add(distinct[new].tolist(), flat, sizes)
        slot = slot[code]
        counts = self.length[slot]
        return self.ids[ragged(self.start[slot], counts)].astype(np.uint32), counts


_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _rank_encoder(vocabulary: dict):
    """A faster encoder of the same ids, for a plain byte-level vocabulary file; None for other kinds.

    Such files spell bytes as printable characters: printable Latin-1 bytes as themselves, the
    others from U+0100 on. Ids follow the order of merges, so they serve as merge ranks.
    """
    split = vocabulary.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if vocabulary.get("normalizer") or not plain or vocabulary["model"].get("end_of_word_suffix"):
        return None
    import tiktoken

    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class PieceEncoder:
    """Token ids by the vocabulary file at ``path``, as the ``tokenizers`` library gives them.

    New pieces are encoded many at a time, parted by a special token whose id marks where each
    ends. Pieces over ``LONGEST_KEPT`` bytes or with the first characters of a special token are
    encoded one by one.
    """

    def __init__(self, path: str, max_pieces: int = 400_000):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.ranks = _rank_encoder(vocabulary)
        self.tokenizer = None if self.ranks else self._library(path)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.size = len({*vocabulary["model"]["vocab"], *special})
        self.parting, self.parting_id = next(iter(special.items()))
        self.special_starts = tuple({s[:2].encode() for s in special})
        self.store = IdStore(max_pieces)

    @staticmethod
    def _library(path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of one text, without any reuse."""
        if self.ranks:
            return self.ranks.encode_to_numpy(text, allowed_special="all")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece, one after the other, and the number of ids of each."""
        out = []
        for at in range(0, len(pieces), 2000):
            group = pieces[at : at + 2000]
            joined = b"".join(group)
            if max(map(len, group)) > LONGEST_KEPT or any(s in joined for s in self.special_starts):
                out += [self.encode_text(p.decode()) for p in group]
                continue
            ids = self.encode_text(self.parting.join([p.decode() for p in group]))
            ends = np.append(np.flatnonzero(ids == self.parting_id), len(ids)).tolist()
            out += [ids[a:b] for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends, strict=True)]
        return np.concatenate(out), np.fromiter(map(len, out), dtype=np.int64, count=len(out))

    def encode_ranges(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray):
        """All ids of byte ranges of whole pieces in order, and the number of ids of each range."""
        if not len(start):
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        raw = memoryview(np.ascontiguousarray(data))

        def encode_new(at: np.ndarray):
            return self.encode_pieces([bytes(raw[a:b]) for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)])

        return self.store.fetch(hashes, encode_new)

    def encode_rows(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in order, and the bounds of each row among them (rows + 1 values)."""
        start = piece_starts(data, bounds)
        end = np.append(start[1:], len(data))[: len(start)]
        ids, counts = self.encode_ranges(data, start, end, range_keys(data, start, end))
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(start, bounds)]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder for a vocabulary file, made once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
