"""Near duplicates by SimHash: 64-bit fingerprints of word shingles, linked when few bits differ.

Each document's shingles are hashed and every fingerprint bit takes the
majority of the hashes' bits.  Documents of equal fingerprint form one node.
Nodes that may lie within the radius meet in buckets: the 64 bits are cut into
``radius + 2`` parts, and two fingerprints that differ in at most ``radius``
bits agree in two parts at least, so one bucket per pair of parts finds all.

Inside a bucket fingerprints are stored as bit planes, 64 of them to a machine
word.  Comparing a fingerprint with all the others means adding one plane after
another into carry-save counters, which updates 64 distances at a time, and
words in which every distance exceeds the radius are abandoned.  Only what links
nodes to their group leaves a bucket, never all pairs.  A bucket of more than
``BLOCK`` fingerprints is cut into blocks, and each pair of blocks is a task of
its own.

A null text counts as empty; documents without words have fingerprint zero and
are linked like any other.  A document with a null id takes the component of
its equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import component_labels
from tidemark.session import checkpoint_root

#: Words per shingle, and the most bits in which near duplicates differ.
SHINGLE_WORDS = 3
MAX_BITS = 2

SEED = 42

#: Fingerprints of one bucket that are compared in one task.
BLOCK = 2048

#: Planes added between two looks at which words can be abandoned.
STEP = 8


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; words are cut at ASCII white space, A-Z are lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in parts], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of ``text`` as a ``long``."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(x.as_py() or "", shingle_words) for x in batch], pa.int64())

    return simhash(text)


class BitPlanes:
    """Fingerprints stored by bit: plane ``b`` holds bit ``b`` of all of them, 64 to a word."""

    def __init__(self, fingerprints: np.ndarray):
        self.size = len(fingerprints)
        bits = np.unpackbits(fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1).T
        bits = np.pad(bits, ((0, 0), (0, -self.size % 64)))
        varied = bits[:, : self.size].any(1) & ~bits[:, : self.size].all(1)  # the others never add to a distance
        self.bits = bits[varied]
        self.planes = np.packbits(self.bits, axis=1).view(np.uint64)

    def near(self, queries: np.ndarray, among: np.ndarray, radius: int) -> np.ndarray:
        """Flags of the fingerprints within ``radius`` of any query; ``among`` flags those still of interest."""
        words = np.flatnonzero(among)
        asked = np.where(self.bits[:, queries], ~np.uint64(0), np.uint64(0))
        counters = [np.zeros((len(queries), len(words)), np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros_like(counters[0]) if counters else np.zeros((len(queries), len(words)), np.uint64)
        for at, plane in enumerate(self.planes, 1):
            carry = plane[words] ^ asked[at - 1][:, None]
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            over |= carry
            if at % STEP == 0:
                alive = (~self._exceeded(counters, over, radius)).any(0)
                if not alive.all():
                    words, over, counters = words[alive], over[:, alive], [c[:, alive] for c in counters]
                    if not len(words):
                        break
        found = np.zeros_like(among)
        found[words] = np.bitwise_or.reduce(~self._exceeded(counters, over, radius), axis=0)
        return found & among

    @staticmethod
    def _exceeded(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
        """Where the counted distance is above ``radius``: compared bit by bit from the highest."""
        above, equal = over, ~over
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal = equal & counters[i]
            else:
                above, equal = above | equal & counters[i], equal & ~counters[i]
        return above


def groups_within(fingerprints: np.ndarray, radius: int, at_once: int = 256) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to by steps of at most ``radius`` bits."""
    size = len(fingerprints)
    planes = BitPlanes(fingerprints)
    left = np.packbits(np.pad(np.ones(size, np.uint8), (0, -size % 64))).view(np.uint64)
    group = np.arange(size)
    for first in range(size):
        if group[first] != first or not left[first // 64]:
            continue
        front = np.array([first])
        while len(front):
            queries, front = front[:at_once], front[at_once:]
            left &= ~_flags(queries, size)
            found = planes.near(queries, left, radius)
            left &= ~found
            new = np.flatnonzero(np.unpackbits(found.view(np.uint8))[:size])
            group[new] = first
            front = np.concatenate((front, new))
    return group


def _flags(indices: np.ndarray, size: int) -> np.ndarray:
    bits = np.zeros(size + -size % 64, np.uint8)
    bits[indices] = 1
    return np.packbits(bits).view(np.uint64)


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """One key for each pair of parts that near fingerprints may agree in."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(*(
        F.struct(F.lit(i).alias("parts"), fingerprint.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ))


def links(nodes: DataFrame, radius: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(src, dst)`` between the nodes ``(fingerprint, node)`` such that near ones are connected."""
    keyed = nodes.select(F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("bucket"), "fingerprint", "node")
    keyed = keyed.select("bucket.parts", "bucket.bits", "fingerprint", "node")
    sizes = keyed.groupBy("parts", "bits").count().where("count > 1")
    shared = keyed.join(sizes, ["parts", "bits"]).withColumn("blocks", F.ceil(F.col("count") / block).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # a bucket of one block is task (0, 0); in a larger one each block meets every other
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)
    )
    tasks = shared.withColumn("own", own).withColumn("other", F.explode(others)).select(
        "parts", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "node"
    )
    key = ["parts", "bits", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _runs(batches):
            found = groups_within(rows["fingerprint"], radius)
            linked = np.flatnonzero(found != np.arange(len(found)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["node"][linked]), pa.array(rows["node"][found[linked]])], ["src", "dst"]
                )

    return tasks.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "src long, dst long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The buckets of sorted rows, one after another, also where one runs over several batches."""
    kept: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if kept:
            rows = {name: np.concatenate((kept[name], rows[name])) for name in rows}
        keys = np.stack([rows[name] for name in ("parts", "bits", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            yield tuple(keys[:, a]), {name: rows[name][a:b] for name in rows}
        kept = {name: rows[name][edges[-1] :] for name in rows}
    if kept:
        yield (), kept


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document; the component is the smallest id reachable."""
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    prints = prints.checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")).withColumn("node", F.col("fingerprint")).checkpoint()
    labels = component_labels(links(nodes, max_bits))  # fingerprints link texts whether or not these have an id
    named = nodes.join(labels, "node", "left").select("fingerprint", "smallest", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows with a null id stay, and so do repeated rows of the id that stays.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")
