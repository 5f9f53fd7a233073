"""Token ids stored as Parquet list columns, for training jobs that read them selectively.

:func:`write_tokens` lays documents out in ascending id order, one row per
document: ``doc_id``, ``n_tokens``, ``shard`` (the file it is in) and the list
``ids``.  Row groups and pages have set sizes, id lists are dictionary encoded
where that pays and delta encoded otherwise (Parquet's version 2 writer), and
the page index lets a reader skip to the documents it asks for.  Columns are
stored apart, so :func:`read_index` costs a few bytes per document and never
touches the ids.

Documents with a null id come first; documents of equal id are ordered by their
text.  A null or empty text holds only the end id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.lexicon_bpe import KnownWords, lists_of, parts_of

#: Sizes in bytes of what is read at once: a row group, and a page within it.
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

#: Bytes of text whose distinct words are looked up together, and words given to the tokenizer at once.
TEXT_BYTES = 24 << 20
WORDS_AT_ONCE = 50_000

#: Words whose ids a worker remembers.
REMEMBERED = 600_000


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and so treats each word by itself.

    Texts are cut at ASCII white space and each distinct word goes through the
    tokenizer once, as its ids are remembered from batch to batch: all new ones
    together as one text with a bar between any two, whose id tells where each
    word's ids end.  Words that hold a bar go through it alone.
    """

    BAR = "|"

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.bar = self.ids(self.BAR)
        if len(self.bar) != 1:
            raise ValueError("the tokenizer has no single id for a bar")
        self.known = KnownWords(REMEMBERED)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """The ids of each text, followed by ``end_id``."""
        return pa.concat_arrays([self._encode(part, end_id) for part in parts_of(texts, TEXT_BYTES)])

    def _encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words, counts = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        place, (known,) = self.known.lookup(words.dictionary, self._distinct)
        ids, ends = known.values.to_numpy(), known.offsets.to_numpy()
        # each text's words, then the end id as a last word
        order = np.insert(place[words.indices.to_numpy()], np.cumsum(counts), len(known))
        size = np.append(np.diff(ends), np.int32(1))
        return lists_of(np.append(ids, np.int32(end_id)), ends, size, order, counts + 1)

    def _distinct(self, distinct: pa.StringArray) -> list[pa.ListArray]:
        """The ids of each word."""
        words = distinct.to_pylist()
        alone = {i: self.ids(word) for i, word in enumerate(words) if self.BAR in word}
        joined = ["" if i in alone else word for i, word in enumerate(words)]
        parts = []
        for at in range(0, len(joined), WORDS_AT_ONCE):
            parts += [self.bar, self.ids(f" {self.BAR} ".join(joined[at : at + WORDS_AT_ONCE]))]
        ids = np.concatenate(parts[1:] or [self.bar[:0]])
        ends = np.append(np.flatnonzero(ids == self.bar[0]), len(ids))
        first = np.append(0, ends[:-1] + 1)
        size = ends - first
        for i, own in alone.items():
            first[i], size[i] = len(ids), len(own)
            ids = np.append(ids, own)
        n = len(words)
        return [lists_of(ids, first.astype(np.int32), size.astype(np.int32), np.arange(n), np.ones(n, np.int64))]


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file, a vocabulary of fixed size, on the driver and share it with every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(content: bytes) -> WordTokenizer:
    key = hash(content)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(content)
    return _tokenizers[key]


def write_tokens(docs: DataFrame, tokenizer: Broadcast, path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenize every text, append ``end_id``, and write the ids to the new folder ``path`` in id order."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _tokenizer(tokenizer.value)
        for batch in batches:
            yield words.encode(batch, end_id)

    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    placed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    placed = placed.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(*order)
    (
        placed.select("doc_id", F.spark_partition_id().alias("shard"), ids("text").alias("ids"))
        .select("doc_id", "shard", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.size", str(PAGE_BYTES))
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, start`` of every document: where its ids begin in the whole stream of ids.

    Only the small columns are read.  Totals per file give each file's start,
    and running sums within a file the rest, so no task sees all documents.
    """
    rows = spark.read.parquet(path).select("doc_id", "shard", "n_tokens", F.monotonically_increasing_id().alias("at"))
    return _with_start(rows).drop("shard", "at")


def _with_start(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``; ``at`` keeps documents of equal id in their order in the file."""
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    files = files.select("shard", F.coalesce(F.sum("total").over(before().orderBy("shard")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n_tokens").over(before("shard").orderBy(F.col("doc_id").asc_nulls_first(), "at")), F.lit(0))
    return rows.withColumn("start", within).join(files, "shard").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_tokens(spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids``; with ``doc_ids``, only that inclusive range, found through the page index."""
    rows = spark.read.parquet(path).select("doc_id", "n_tokens", "ids")
    return rows.where(F.col("doc_id").between(*doc_ids)) if doc_ids else rows


def checked(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, the checksum taken over the ids read back."""
    from zlib import crc32

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    rows = spark.read.parquet(path).select(
        "doc_id", "shard", "n_tokens", F.monotonically_increasing_id().alias("at"), checksum("ids").alias("ids_crc32")
    )
    return _with_start(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
