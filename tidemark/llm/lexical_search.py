"""Ranked search: the highest-scoring documents of a corpus for each of many query texts.

Documents are scored by their terms in whole numbers, so that every run ranks
alike: rarer terms weigh more, and a term's impact levels off with its
occurrences and falls with the document's length.

1. :func:`index_terms` tokenizes the corpus once and stores, per document, its
   length and how often it holds each term that some query uses.
2. Counts over the whole index give each term's weight.
3. Each task turns its part of the index into postings, a :class:`Shard`, and
   answers every query from it; a window keeps the best of all parts.

A shard skips most postings by MaxScore with bounds on pairs.  Of each term it
knows the highest impact.  For terms that follow each other in some query it
also intersects the postings and keeps the highest impact of both together,
which is mostly below the sum of the two maxima, as the document that is best
for one term is rarely best for the other.  At query time these bounds are combined to the
lowest total for the terms still to come; once that is below the score
of the last document wanted, no new document can enter, and the
remaining terms are looked up for the few that still can.

Documents without terms, null texts included, are not indexed and never found.
Queries are the distinct rows of ids and texts, each ranked on its own; those
without terms find nothing.  Repeated documents are ranked as separate rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.session import work_dir

#: Postings that one shard holds, about 30 bytes each in memory.
SHARD_POSTINGS = 4_000_000

#: Terms of the queries that are answered in one pass over the corpus; further queries take further passes.
BLOCK_TERMS = 200_000

#: Bytes of text that are split into terms at once.
TEXT_BYTES = 24 << 20

#: Bytes that are no part of a term become spaces, capitals become small; bytes of other scripts stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def terms_of(text: str | None) -> list[str]:
    """The terms of one text: runs of letters, digits and characters outside ASCII; only A to Z are lower-cased."""
    return (text or "").encode().translate(_FOLD).decode().split(" ") if text else []


def _folded(texts: pa.StringArray) -> pa.StringArray:
    valid, offsets, content = texts.buffers()
    content = pa.py_buffer((content.to_pybytes() if content else b"").translate(_FOLD))
    return pa.StringArray.from_buffers(len(texts), offsets, content, valid, offset=texts.offset)


def index_terms(docs: DataFrame, terms: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with terms.

    ``n`` is the number of all its terms with repeats, ``terms`` the places in
    ``terms.value`` of those it holds, ``counts`` how often it holds each.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms.value, pa.string())
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1).tolist(), len(size)]
            for at, end in zip(cuts, cuts[1:]):
                words = pc.split_pattern(_folded(pc.fill_null(batch.column(1)[at:end], "")), " ")
                doc = np.repeat(np.arange(end - at), pc.list_value_length(words).to_numpy())
                words = words.flatten()
                n = np.bincount(doc[pc.binary_length(words).to_numpy() > 0], minlength=end - at)
                place = pc.fill_null(pc.index_in(words, wanted), -1).to_numpy()
                held, counts = np.unique(doc[place >= 0] * len(wanted) + place[place >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(end - at + 1) * len(wanted)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (held % max(1, len(wanted)), counts)]
                rows = pa.record_batch([batch.column(0)[at:end], pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(n > 0))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(indexed, f"doc_id {rows.schema[0].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


class Shard:
    """Postings of some documents, and bounds on what each term and pair of terms can add to a score.

    ``docs``, ``terms`` and ``impacts`` describe one posting each; documents are
    numbered in the order that decides between equal scores.
    """

    def __init__(self, n_docs: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.scores = np.zeros(n_docs, np.int64)
        self.highest: dict[int, int] = {}
        self.pairs: dict[tuple, int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.impacts[part]

    def add_pairs(self, queries: list[list[tuple[int, int]]]) -> None:
        """Store the bounds of all terms, and of all pairs that follow each other in one of ``queries``."""
        self.highest = {t: int(self.postings(t)[1].max(initial=0)) for t in {t for query in queries for t, _ in query}}
        wanted: dict[tuple, list[tuple]] = {}
        for query in queries:
            held = self._held(query)
            for one, other in zip(held, held[1:]):
                wanted.setdefault(one, []).append(other)
        joint = np.zeros(len(self.scores), np.int64)
        for (term, weight), others in wanted.items():
            docs, impacts = self.postings(term)
            joint[docs] = weight * impacts
            for other in set(others):
                near, more = self.postings(other[0])
                both = int((joint[near] + other[1] * more).max())
                self.pairs[(term, weight), other] = max(both, weight * self.highest[term])
            joint[docs] = 0

    def _held(self, query: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The query's terms that documents here hold, those that can add most first."""
        held = [x for x in query if x[1] and self.highest[x[0]]]
        return sorted(held, key=lambda x: (-x[1] * self.highest[x[0]], x))

    def bounds(self, held: list[tuple[int, int]]) -> list[int]:
        """For each place in ``held``, the most that the terms from there on can add to any document."""
        rest = [0] * (len(held) + 2)
        for i in range(len(held) - 1, -1, -1):
            rest[i] = held[i][1] * self.highest[held[i][0]] + rest[i + 1]
            if i + 1 < len(held):
                rest[i] = min(rest[i], self.pairs[held[i], held[i + 1]] + rest[i + 2])
        return rest

    def best(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the highest scores above 0, and the scores; ``query`` holds terms and their weights."""
        held = self._held(query)
        rest, scores, least, i = self.bounds(held), self.scores, 1, 0
        scores[:] = 0
        while i < len(held) and rest[i] >= least:
            docs, impacts = self.postings(held[i][0])
            scores[docs] += held[i][1] * impacts
            i += 1
            if rest[i] < scores.max():
                least = max(least, _kth(scores, k))
        docs = np.flatnonzero(scores + rest[i] >= least)
        found = scores[docs]
        for j in range(i, len(held)):
            own, impacts = self.postings(held[j][0])
            at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            found = found + np.where(own[at] == docs, held[j][1] * impacts[at], 0)
            least = max(least, _kth(found, k))
            going = found + rest[j + 1] >= least
            docs, found = docs[going], found[going]
        order = np.lexsort((docs, -found))[:k]
        return docs[order], found[order]


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k``-th highest score, or 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def impacts_of(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each occurrence count adds to a score per unit of weight, given the lengths of its document and of the corpus."""
    scale = 75 + 25 * lengths * n_docs // n_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * scale)


def weight_of(n_docs: int, n_holding: int) -> int:
    """The weight of a term that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def blocks_of(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, Counter]]]:
    """The ids and terms of all distinct queries, in blocks of at most ``BLOCK_TERMS`` terms or one query."""
    block, size = [], 0
    for row in queries.select(id_col, text_col).distinct().toLocalIterator():
        terms = Counter(filter(None, terms_of(row[1])))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row[0], terms))
            size += len(terms)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query, equal scores by ascending id."""
    spark, found = docs.sparkSession, None
    for block in blocks_of(queries, query_id_col, query_text_col):
        part = _search_block(docs.select(id_col, text_col).toDF("doc_id", "text"), block, queries.schema[query_id_col].dataType, k)
        found = part if found is None else found.unionAll(part)
    if found is not None:
        return found
    kinds = [x.dataType.simpleString() for x in (queries.schema[query_id_col], docs.schema[id_col])]
    return spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")


def _search_block(docs: DataFrame, block: list[tuple[object, Counter]], id_type, k: int) -> DataFrame:
    spark = docs.sparkSession
    terms = sorted({term for _, own in block for term in own})
    path = work_dir(spark, "search") + "/terms"
    index_terms(docs, spark.sparkContext.broadcast(terms)).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {row.term: row["count"] for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    place = {term: i for i, term in enumerate(terms)}
    weighted = [[(place[t], n * weight_of(n_docs, holding.get(place[t], 0))) for t, n in own.items()] for _, own in block]
    shared = spark.sparkContext.broadcast(([i for i, _ in block], weighted))
    kind, shard_postings = docs.schema["doc_id"].dataType.simpleString(), SHARD_POSTINGS

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        query_ids = pa.array(ids, to_arrow_type(id_type))
        for rows in _gathered(batches, shard_postings):
            rows = rows.take(pc.sort_indices(rows["doc_id"], null_placement="at_start"))
            held, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks().flatten().to_numpy()
            doc = np.repeat(np.arange(len(held), dtype=np.int32), pc.list_value_length(held).to_numpy())
            impacts = impacts_of(counts.astype(np.int64), rows["n"].to_numpy()[doc], n_docs, n_terms)
            shard = Shard(len(held), doc, held.flatten().to_numpy(), impacts, len(terms))
            shard.add_pairs(queries)
            best = [shard.best(query, k) for query in queries]
            number = np.repeat(np.arange(len(best), dtype=np.int32), [len(x) for x, _ in best])
            found = rows["doc_id"].combine_chunks().take(pa.array(np.concatenate([x for x, _ in best])))
            score = pa.array(np.concatenate([x for _, x in best]))
            yield pa.record_batch([pa.array(number), query_ids.take(pa.array(number)), found, score], ["query", "item_id", "doc_id", "score"])

    best = index.mapInArrow(answered, f"query int, item_id {id_type.simpleString()}, doc_id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _gathered(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``most`` postings."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += pc.sum(pc.list_value_length(batch.column("terms"))).as_py() or 0
        if size >= most:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if any(map(len, kept)):
        yield pa.Table.from_batches(kept)
