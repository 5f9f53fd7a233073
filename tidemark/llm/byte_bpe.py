"""Byte-level BPE: texts to token ids by a merge-rank table, and ids back to bytes.

A text is cut by the tokenizer's split pattern into pre-tokens, and each
pre-token's bytes are merged pair by pair, lowest merge rank first and, among
equal ranks, leftmost first.  :class:`RankQueue` finds the next merge: every
rank has a bucket of positions in the linked list of tokens, and a bitmap of
two levels marks the buckets in use, so the lowest one is found with two
find-first-set steps however long the pre-token is.  A pair is queued once its
rank is below its neighbours', as no other can be the next to merge.  Entries whose pair
has changed since they were queued are skipped when they come up.  A
pre-token of ``n`` bytes takes about ``n log n`` steps, where rescanning the
whole list for each merge takes ``n`` squared.

A null or empty text has no ids.  Texts are taken whole, whatever their length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens for the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens, up to so many characters long, that a worker remembers before it starts afresh.
REMEMBERED = 600_000
LONGEST_KEPT = 64

#: In place of a merge rank: the pair makes no token.
NO_TOKEN = 1 << 40

#: Buckets per word of the bitmap, as a power of two.
WORD_BITS = 8


class RankQueue:
    """Positions queued by merge rank; :meth:`pop` gives the leftmost position of the lowest rank."""

    def __init__(self, n_ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self.flags = [1 << (rank & (1 << WORD_BITS) - 1) for rank in range(n_ranks)]
        self.words = [0] * ((n_ranks >> WORD_BITS) + 1)  # which buckets hold positions
        self.used = 0  # which words are not zero

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
            return
        bucket.append(position)
        at = rank >> WORD_BITS
        self.words[at] |= self.flags[rank]
        self.used |= 1 << at

    def pop(self) -> tuple[int, int]:
        used = self.used
        at = (used & -used).bit_length() - 1
        word = self.words[at]
        lowest = word & -word
        rank = (at << WORD_BITS) + lowest.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.words[at] = word ^ lowest
        if word == lowest:
            self.used = used ^ 1 << at
        return rank, bucket.pop()


class ByteBpe:
    """One tokenizer: ``ranks`` maps each token's bytes to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.packed = _Packed(self)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks, queue = self.ranks, self.queue
        if piece in ranks:
            return [ranks[piece]]
        n, get, push, pop = len(piece), ranks.get, queue.push, queue.pop
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # merge ranks of the pairs that start at each position; positions -1 and from n - 1 on have none
        wanted = [get(piece[i : i + 2], NO_TOKEN) for i in range(n - 1)] + [NO_TOKEN, NO_TOKEN]
        left = NO_TOKEN
        for i in range(n - 1):
            rank = wanted[i]
            if left > rank <= wanted[i + 1]:
                push(rank, i)
            left = rank
        while queue.used:
            rank, i = pop()
            if wanted[i] != rank:
                continue
            gone, at = after[i], before[i]
            end = after[i] = after[gone]
            before[end] = i
            was_gone, wanted[gone] = wanted[gone], NO_TOKEN
            right = wanted[end]
            new = wanted[i] = get(piece[i : after[end]], NO_TOKEN) if end < n else NO_TOKEN
            left = NO_TOKEN
            if at >= 0:
                was_left, left = wanted[at], get(piece[at:end], NO_TOKEN)
                wanted[at] = left
                far = before[at]
                if wanted[far] > left <= new and left < NO_TOKEN:
                    push(left, at)
                elif was_left < wanted[far] <= left and wanted[before[far]] > wanted[far]:
                    push(wanted[far], far)
            if left > new <= right:
                push(new, i)
            elif was_gone <= right < new and right <= wanted[after[end]]:
                push(right, end)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        packed = self.packed
        if len(packed) > REMEMBERED:
            packed.clear()
        return b"".join([packed[piece] for piece in self.split(text)])

    def forget(self, kept: int) -> None:
        """Remember only the first ``kept`` pre-tokens met, which are the frequent ones."""
        if len(self.packed) > kept:
            first = dict(islice(self.packed.items(), kept))
            self.packed = _Packed(self)
            self.packed.update(first)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Packed(dict):
    """Packed ids by pre-token, worked out on first use."""

    def __init__(self, codec: ByteBpe):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.codec.merge(piece.encode()), np.int32).tobytes()
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file: one line per token, its bytes in base64 and its rank."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file, a vocabulary of fixed size, on the driver and share it with every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_codecs: dict[tuple[int, str], ByteBpe] = {}


def _codec(ranks: Broadcast, pattern: str) -> ByteBpe:
    """This worker's tokenizer, built once and kept between tasks."""
    content = ranks.value
    key = (hash(content), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(parse_ranks(content), pattern)
    return _codecs[key]


def int_lists(packed: list[bytes]) -> pa.ListArray:
    """One list of 32-bit integers for each packed item."""
    ends = np.cumsum([0] + [len(x) // 4 for x in packed]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def encoded(text: Column, ranks: Broadcast, pattern: str = SPLIT_PATTERN, kept: int = REMEMBERED) -> Column:
    """The token ids of ``text`` as ``array<int>``; workers keep ``kept`` pre-tokens in memory between tasks."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, pattern)
        for batch in batches:
            yield int_lists([codec.encode(x.as_py() or "") for x in batch])
        codec.forget(kept)

    return encode(text)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that ``ids`` stand for; they are valid UTF-8 if the ids came from a whole text."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, SPLIT_PATTERN)
        for batch in batches:
            values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            yield pa.array([codec.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks: Broadcast, text_col: str = "text", ids_col: str = "ids",
                     kept: int = REMEMBERED) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col``, replacing a column of that name."""
    return docs.withColumn(ids_col, encoded(F.col(text_col), ranks, kept=kept))


def decode_documents(docs: DataFrame, ranks: Broadcast, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of each id list in ``bytes_col``, replacing a column of that name."""
    return docs.withColumn(bytes_col, decoded(F.col(ids_col), ranks))
