"""From raw documents to training tokens: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes all documents that the one before it kept and its result is
written before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontaminate, personal_data, quality_model, simhash
from tidemark.session import work_dir
from tidemark.sources.tables import read_table


#: Pre-tokens that workers keep between tasks; the other stages run in the same workers and need the memory.
PRETOKENS_KEPT = 50_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier takes for good."""
    model = quality_model.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality_model.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that also stand in the benchmark."""
    return _sized(decontaminate.remove_benchmark(docs, read_table(spark, folder, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data, and words that reveal it, replaced by the names of their kinds."""
    return _sized(personal_data.remove_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and its text as decoded from them."""
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks, kept=PRETOKENS_KEPT), ranks)
    return rows.withColumns({"text": F.col("decoded").cast("string"), "n_tokens": F.size("ids").cast("long")}).drop("decoded")


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


#: Documents that Spark hands to a Python worker at once: whole texts, so far fewer than its default.
DOCUMENTS_AT_ONCE = 1000


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage``, with the session set to hand over few documents at once, as the stages' memory depends on it."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_AT_ONCE))
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("quality classifier", _in_small_batches(drop_low_quality)),
    ("near duplicates", _in_small_batches(drop_near_duplicates)),
    ("benchmark decontamination", _in_small_batches(remove_benchmark)),
    ("personal data", _in_small_batches(remove_personal_data)),
    ("token ids", _in_small_batches(encode)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``, each written as Parquet and read again."""
    docs, path = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
