"""Removing long passages that stand elsewhere in the corpus too, byte by byte.

Every byte covered by a string of ``RUN`` bytes that also starts at another
place goes, wherever that place is; texts shorter than ``RUN`` stay as they are.

Sorting all suffixes would move each text two hundred times.  So every string of
``RUN`` bytes is tied to an anchor in its first ``SPAN`` bytes, the short gram
with the lowest hash, which equal strings have in common.  Neighbouring strings
share their anchor and form one stretch of text around it:

1. Stretches are counted by hash.  Those that occur twice are repeated as a
   whole; those whose core, the part that all their strings share, occurs only
   once are done with.
2. What is left are the edges of copied passages.  One example of each stretch
   is written out as the suffix that begins at its anchor.  Tasks sort their
   suffixes into runs, exchange them front-coded, each as the length of the
   prefix it shares with the one before and the rest, and merge them by loser
   trees that remember shared prefixes and compare only what follows.
3. Suffixes that share a core come out side by side, and their strings are
   compared byte for byte.

A sentence that countless texts hold between other words gives one core with
countless stretches.  Beyond ``HOT`` of them, each string goes its own way, as a
digest that is sorted and merged like a suffix, so no task gets the whole core.

A null or empty text has nothing to remove.  Rows of equal id and text are copies
of each other like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_dir

#: Bytes of a repeated string; of its beginning, which holds the anchor; and of the anchor.
RUN = 200
SPAN = 100
GRAM = 32

#: Bytes from the anchor on that all strings of a stretch share.
CORE = RUN - SPAN + GRAM

#: Starts that are looked at together, and bytes whose stretches are counted before they are sent on.
PIECE = 1 << 16
TOGETHER = 8 << 20

#: Open stretches of one core that a single task compares; the strings of larger groups are spread.
HOT = 10_000

#: Suffixes and digests that are merged together on average; equal cores fall into one bucket.
PER_BUCKET = 20_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, one for each byte of a piece."""
    of = lambda x: np.multiply.accumulate(np.append(np.uint64(1), np.full(PIECE + RUN, x, np.uint64)))
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """First and last start, anchor, core hash and whole hash of each stretch of a piece of ``RUN`` bytes or more."""
    data, n = np.frombuffer(text, np.uint8), len(text)
    power, inverse = _powers()
    total = np.append(np.uint64(0), np.cumsum(_BYTES[data] * power[:n]))
    hashed = lambda start, end: (total[end] - total[start]) * inverse[start]
    grams = (total[GRAM:] - total[:-GRAM]) * inverse[: n - GRAM + 1]
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    place = np.uint64((1 << (PIECE + RUN).bit_length()) - 1)
    lowest, width = grams & ~place | np.arange(len(grams), dtype=np.uint64), 1
    while width < SPAN - GRAM + 1:  # the lowest of ever more neighbours, the leftmost among equals
        step = min(width, SPAN - GRAM + 1 - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    anchors = (lowest[: n - RUN + 1] & place).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    anchors = anchors[first]
    shape = (anchors - first) * 256 + last - first
    whole = hashed(first, last + RUN) ^ shape.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return first, last, anchors, hashed(anchors, anchors + CORE), whole


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, memoryview]]:
    """``(key, offset, bytes)``: each start of a string of ``RUN`` bytes lies in one piece."""
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary())):
            raw = memoryview(text.as_buffer())
            for at in range(0, len(raw) - RUN + 1, PIECE):
                yield key, at, raw[at : at + PIECE + RUN - 1]


def _counted(pieces: list[tuple[int, int, memoryview]]) -> pa.RecordBatch:
    """The stretches of some pieces, keyed so that few of a common core or a common stretch meet in one task.

    ``seen`` is 1 for stretches whose copy is here.  One of the copies stands
    for all, and the others get keys of their own.  Of a core with several
    stretches, the two outer ones show that it has different ones; those
    between, with 2 added to ``seen``, are told apart by their whole hash.
    """
    found = [stretches(raw) for _, _, raw in pieces]
    sizes = [len(x[0]) for x in found]
    first, last, anchor, core, whole = (np.concatenate(x) for x in zip(*found))
    key, offset = (np.repeat(np.array(x, np.int64), sizes) for x in list(zip(*pieces))[:2])
    place = first + offset << 16 | last - first << 8 | anchor - first
    order = np.lexsort((whole, core))
    same_core = core[order][1:] == core[order][:-1]
    equal = same_core & (whole[order][1:] == whole[order][:-1])
    seen, later = np.zeros(len(key), np.int32), order[1:][equal]
    seen[later] = seen[order[:-1][equal]] = 1
    different = order[np.append(True, ~equal)]
    same_core = core[different][1:] == core[different][:-1]
    between = different[np.append(False, same_core) & np.append(same_core, False)]
    seen[between] += 2
    core[between] ^= whole[between]
    core[later] ^= (key[later] ^ place[later] << 20).astype(np.uint64) * np.uint64(_BASE)
    columns = [pa.array(x) for x in (key, place, core.view(np.int64), whole.view(np.int64), seen)]
    return pa.RecordBatch.from_arrays(columns, ["key", "place", "core", "whole", "seen"])


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces, size = [], 0
    for piece in _pieces(batches):
        pieces.append(piece)
        size += len(piece[2])
        if size >= TOGETHER:
            yield _counted(pieces)
            pieces, size = [], 0
    if pieces:
        yield _counted(pieces)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes are equal, of which ``known`` need no look."""
    size = min(len(a), len(b))
    while known < size and a[known : known + 32] == b[known : known + 32]:
        known += 32
    known = min(known, size)
    while known < size and a[known] == b[known]:
        known += 1
    return known


def merged(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Sorted runs as one: ``(bytes shared with the item before, string, item)``.

    A loser tree whose entries keep the prefix they share with the string that
    beat them.  That string is the one put out last when they play again, so the
    longer shared prefix wins, and only equal ones are compared, from there on.
    """
    end = (-1, b"", None)
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, end) for run in runs] + [end] * (size - len(runs))
    known = [-1 if head is end else 0 for head in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        shared = shared_prefix(x, y, known[a])
        if x[shared : shared + 1] > y[shared : shared + 1]:
            a, b = b, a
        known[b] = shared
        return a, b

    winners = list(range(size))
    while len(winners) > 1:
        pairs = [play(a, b) for a, b in zip(winners[::2], winners[1::2])]
        losers[len(pairs) : 2 * len(pairs)] = [loser for _, loser in pairs]
        winners = [winner for winner, _ in pairs]
    best = winners[0]
    while heads[best] is not end:
        yield known[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], end)
        known[best] = heads[best][0]
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


RUNS = "bucket int, shared array<int>, rest array<binary>, before array<binary>, key array<bigint>, place array<bigint>"


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def _spread(strings: dict[bytes, list[tuple[int, int]]]) -> Iterator[tuple[bytes, bytes, int, int]]:
    """Digests with their places.  Two of each go on to meet those of other batches; more need only find each other."""
    for digest, places in strings.items():
        for key, place in places[:2]:
            yield digest, b"", key, place
        if len(places) > 2:
            apart = _digest(digest, b"%d %d" % places[0])
            for key, place in places[1:]:
                yield apart, b"", key, place


def _sorted_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of the open stretches' suffixes, one per bucket and batch."""
    for batch in batches:
        runs: dict[int, list[tuple]] = {}
        strings: dict[bytes, list[tuple[int, int]]] = {}
        texts = batch["text"].cast(pa.binary())
        for key, text, places, hot in zip(batch["key"].to_pylist(), texts, batch["places"].to_pylist(), batch["hot"].to_pylist()):
            raw = memoryview(text.as_buffer())
            for place in places:
                first = place >> 16
                anchor, end = first + (place & 255), first + (place >> 8 & 255) + RUN
                suffix = bytes(raw[anchor:end])
                runs.setdefault(crc32(suffix[:CORE]) % buckets, []).append((suffix, bytes(raw[first:anchor]), key, place))
            for place in hot:
                for start in range(place >> 16, (place >> 16) + (place >> 8 & 255) + 1):
                    strings.setdefault(_digest(raw[start : start + RUN]), []).append((key, start << 16))
        for item in _spread(strings):
            runs.setdefault(crc32(item[0]) % buckets, []).append(item)
        rows = []
        for bucket, run in runs.items():
            run.sort()
            shared = [0, *(shared_prefix(a[0], b[0]) for a, b in zip(run, run[1:]))]
            suffixes, before, keys, places = zip(*run)
            rows.append((bucket, shared, [x[n:] for x, n in zip(suffixes, shared)], before, keys, places))
        if rows:
            kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "shared", "rest", "before", "key", "place"])


def _decoded(run: dict) -> Iterator[tuple[int, bytes, object]]:
    text = b""
    for shared, rest, *item in zip(run["shared"], run["rest"], run["before"], run["key"], run["place"]):
        text = text[:shared] + rest
        yield shared, text, item


def _repeats(group: list[tuple[bytes, list]]) -> Iterator[tuple[int, int, int]]:
    """``(key, start, end)`` of the strings that stand in two stretches of one core."""
    for back in range(SPAN - GRAM + 1 if len(group) > 1 else 0):
        seen: dict[bytes, tuple[int, int] | None] = {}
        for suffix, (before, key, place) in group:
            start = len(before) - back
            if 0 <= start <= place >> 8 & 255:
                string, here = before[start:] + suffix[: RUN - back], (key, (place >> 16) + start)
                if string in seen:
                    earlier, seen[string] = seen[string], None
                    for found in (earlier, here) if earlier else (here,):
                        yield (*found, found[1] + RUN)
                else:
                    seen[string] = here


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated strings of each bucket, whose runs arrive one after another."""

    def found(runs: list[dict]) -> pa.RecordBatch:
        rows, group = [], []
        for shared, suffix, item in merged([_decoded(run) for run in runs]):
            if shared < min(CORE, len(suffix)):  # digests are shorter, and must be equal
                rows += _repeats(group)
                group = []
            group.append((suffix, item))
        rows = np.array([*rows, *_repeats(group)], np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in rows.T], ["key", "start", "end"])

    runs: list[dict] = []
    for batch in batches:
        for run in batch.to_pylist():
            if runs and runs[0]["bucket"] != run["bucket"]:
                yield found(runs)
                runs = []
            runs.append(run)
    if runs:
        yield found(runs)


REMOVED = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"


def _without(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch, spans in texts:
        rows = []
        for text, found in zip(batch.to_pylist(), spans):
            raw, at, parts, runs, reach = text.encode(), 0, [], 0, -1
            if found.is_valid:
                starts, ends = (found.values.field(k).to_numpy() for k in (0, 1))
                for i in np.argsort(starts, kind="stable"):
                    if starts[i] > reach:
                        parts.append(raw[at : starts[i]])
                        runs += 1
                    reach = at = max(at, int(ends[i]))
            kept = b"".join([*parts, raw[at:]])
            rows.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": runs, "kept": kept})
        yield pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every document; ``kept`` holds the remaining UTF-8 bytes."""
    path = work_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("key"), "id", "text")
    found = texts.select("key", "text").mapInArrow(_find_stretches, "key long, place long, core long, whole long, seen int")
    core, whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    place = F.struct("key", "place")
    found = found.withColumns({"lowest": F.min("whole").over(core), "highest": F.max("whole").over(core), "n": F.count("*").over(core)})
    found = found.where("n > 1 or seen > 0").withColumns({"copies": F.count("*").over(whole), "example": F.min(place).over(whole)})
    is_open = ((F.col("lowest") != F.col("highest")) | (F.col("seen") > 1)) & (F.col("example") == place)
    own_core = F.when(F.col("seen") > 1, F.col("core").bitwiseXOR(F.col("whole"))).otherwise(F.col("core"))
    found = found.select(
        "key", "place", ((F.col("copies") > 1) | F.col("seen").isin(1, 3)).alias("repeated"), F.when(is_open, own_core).alias("open")
    ).checkpoint()

    first, length = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(F.lit(255))
    known = found.where("repeated").select("key", first.alias("start"), (first + length + RUN).alias("end"))
    # read back from a file, the hot cores have a known size: while they are few, they are looked up in place
    opened = found.where("open is not null")
    opened.groupBy("open").count().where(F.col("count") > HOT).select(F.col("open").alias("hot")).write.parquet(f"{path}/hot")
    opened = opened.join(docs.sparkSession.read.parquet(f"{path}/hot"), F.col("open") == F.col("hot"), "left")
    items = opened.agg(F.sum(F.when(F.col("hot").isNull(), 1).otherwise(length + 1))).first()[0] or 0
    opened = opened.groupBy("key").agg(
        F.collect_set(F.when(F.col("hot").isNull(), F.col("place"))).alias("places"),
        F.collect_set(F.when(F.col("hot").isNotNull(), F.col("place"))).alias("hot"),
    )
    runs = texts.join(opened, "key").mapInArrow(partial(_sorted_runs, buckets=items // PER_BUCKET + 64), RUNS)
    edges = runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge_runs, "key long, start long, end long")
    spans = known.unionByName(edges).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    removed = F.arrow_udf(_without, REMOVED)("text", "spans")
    return texts.join(spans, "key", "left").select(F.col("id").alias(id_col), removed.alias("_r")).select(id_col, "_r.*")
