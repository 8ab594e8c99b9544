"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is split by a pattern; each match starts as single bytes, and the pair of
neighbours with the lowest rank, the leftmost of equals, is merged until none
has a rank.  A segment tree over the byte positions holds the lowest rank of
each range, so a merge costs a few updates of logarithmic depth, however long
the match is.  Its leaves stand for short runs of positions.  Most matches fit
one leaf; those that are new to a worker merge side by side, a row of an array each.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of ``SPLIT`` crosses a single space between two other characters.
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
_NO_RANK = 1 << 62
#: Positions of one leaf of the segment tree.
_LEAF = 16
#: A worker forgets the ids of its words when they have more characters than this, and 8 for each word.
_REMEMBERED = 6_000_000
#: Texts are encoded together until they have so many characters.
_TOGETHER = 1_000_000


class Encoder:
    """Encodes and decodes with one vocabulary; it remembers the ids of frequent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._decimals = {rank: str(rank) for rank in self.tokens}
        self._pattern = regex.compile(SPLIT)
        self._known: dict[str, tuple[int, ...]] = {}  # of words, and of matches of the pattern
        self._remembered = 0
        self._base = max(self.tokens) + 1
        pairs = {
            ranks[token[:i]] * self._base + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._pair_ranks = np.array([pairs[pair] for pair in self._pairs.tolist()], dtype=np.int64)
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring tokens; ``right`` is -1 behind the end."""
        wanted = left * self._base + right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where((self._pairs[at] == wanted) & (right >= 0), self._pair_ranks[at], _NO_RANK)

    def merge_short(self, matches: list[bytes]) -> list[tuple[int, ...]]:
        """The token ids of matches of at most ``_LEAF`` bytes, each a leaf of its own."""
        sizes = np.fromiter(map(len, matches), dtype=np.int64, count=len(matches))
        places = np.arange(_LEAF + 1)
        ids = np.full((len(matches), _LEAF + 1), -1, dtype=np.int64)
        ids[:, :_LEAF] = self._bytes[np.array(matches, dtype=f"S{_LEAF}").view(np.uint8).reshape(-1, _LEAF)]
        ids[places >= sizes[:, None]] = -1
        ranks = np.full_like(ids, _NO_RANK)
        ranks[:, :_LEAF] = self._rank(ids[:, :-1], ids[:, 1:])
        merged, rows = ids.copy(), np.arange(len(matches))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            open_ = lowest != _NO_RANK
            merged[rows[~open_]] = ids[~open_]
            rows, ids, ranks, at, lowest = rows[open_], ids[open_], ranks[open_], at[open_], lowest[open_]
            each, behind = np.arange(len(rows)), places[:-1] >= at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            ids[each, at] = lowest
            ranks[each, at] = self._rank(lowest, ids[each, at + 1])
            each, at, lowest = each[at > 0], at[at > 0], lowest[at > 0]
            ranks[each, at - 1] = self._rank(ids[each, at - 1], lowest)
        return [tuple(row[:size]) for row, size in zip(merged.tolist(), (merged >= 0).sum(axis=1).tolist())]

    def merge(self, data: bytes) -> tuple[int, ...]:
        """The token ids of one match of the pattern."""
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        size, rank_of = len(data), self.ranks.get
        following, before = list(range(1, size + 1)), list(range(-1, size))
        # each position holds rank * size + position, so the root is the leftmost lowest rank
        values = [_NO_RANK] * size
        for i in range(size - 1):
            rank = rank_of(data[i : i + 2])
            if rank is not None:
                values[i] = rank * size + i
        leaves = 1 << ((size - 1) // _LEAF).bit_length()
        tree = [_NO_RANK] * leaves + [min(values[i : i + _LEAF], default=_NO_RANK) for i in range(0, leaves * _LEAF, _LEAF)]
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_RANK:
            at = tree[1] % size
            gone = following[at]
            end = following[at] = following[gone]
            left = before[end] = at
            values[gone] = values[at] = _NO_RANK
            if end < size:
                rank = rank_of(data[at : following[end]])
                if rank is not None:
                    values[at] = rank * size + at
            if at:
                left = before[at]
                rank = rank_of(data[left:end])
                values[left] = _NO_RANK if rank is None else rank * size + left
            for leaf in {left // _LEAF, at // _LEAF, gone // _LEAF}:
                node = leaves + leaf
                tree[node] = min(values[leaf * _LEAF : (leaf + 1) * _LEAF])
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        found, at = [], 0
        while at < size:
            found.append(self.ranks[data[at : following[at]]])
            at = following[at]
        return tuple(found)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        known = self._known
        matches = {word: self._pattern.findall(word) for word in words}
        short: dict[str, bytes] = {}
        for match in set(chain.from_iterable(matches.values())).difference(known):
            data = match.encode("utf-8", "surrogatepass")
            if len(data) > _LEAF or data in self.ranks:
                known[match] = self.merge(data)
            else:
                short[match] = data
            self._remembered += len(match) + 8
        known.update(zip(short, self.merge_short(list(short.values()))))
        for word, found in matches.items():
            if len(found) != 1:
                known[word] = tuple(chain.from_iterable(map(known.__getitem__, found)))
                self._remembered += len(word) + 8

    def _encode_together(self, texts: list[str]) -> Iterator[list[int]]:
        split = [_WORD_STARTS.split(text) for text in texts]
        words = set(chain.from_iterable(split))
        if self._remembered > _REMEMBERED:  # keep what is in use
            self._known = {word: self._known[word] for word in words if word in self._known}
            self._remembered = sum(map(len, self._known)) + 8 * len(self._known)
        self._learn(words.difference(self._known))
        for words in split:
            yield list(chain.from_iterable(map(self._known.__getitem__, words)))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each text, in order; none for an empty or null one."""
        together, size = [], 0
        for text in texts:
            together.append(text or "")
            size += len(together[-1])
            if size >= _TOGETHER:
                yield from self._encode_together(together)
                together, size = [], 0
        yield from self._encode_together(together)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; none for an empty one."""
        return next(self.encode_all([text]))

    def listed(self, ids: list[int]) -> str:
        """The ids as decimal numbers with a space between."""
        return " ".join([self._decimals[i] for i in ids])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of the tokens, from a vocabulary file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` of the whole text, by a vocabulary file; a null text has none."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(vocabulary)))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids, ends = array("i"), array("i", [0])
        for found in encoder.value.encode_all(text.as_py() for text in texts):
            ids.extend(found)
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))

    return docs.withColumn("token_ids", token_ids("text"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of the ids and of the bytes that they decode to."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(vocabulary)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in encoder.value.encode_all(texts.where(texts.notna(), None)):
            rows.append([len(ids), sha256(encoder.value.listed(ids).encode()).hexdigest(), sha256(encoder.value.decode(ids)).hexdigest()])
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.withColumn("_digests", digests("text"))
    return found.withColumns({c: F.col(f"_digests.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("_digests")
