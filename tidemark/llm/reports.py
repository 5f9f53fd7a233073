"""The operators applied to whole stored tables, one row per document or page.

Every function takes ``(spark, folder)``, reads ``<folder>/documents.parquet``
(or ``pages``) and returns a compact digest of what the operator produced:
counts, checksums and spans by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    credentials,
    decontaminate,
    html_text,
    lexical_search,
    lexicon_bpe,
    personal_data,
    quality_model,
    quality_rules,
    simhash,
    spans,
    suffix_dedup,
    token_alignment,
    token_store,
)
from tidemark.session import work_dir
from tidemark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level vocabulary and decoded again."""
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized, stored in id order, and described from the stored files."""
    path = work_dir(spark, "tokens") + "/documents"
    tokenizer = token_store.load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    token_store.write_tokens(read_table(spark, folder, "documents"), tokenizer, path, end_id=2)
    return token_store.checked(spark, path)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, folder, "benchmark"), clean=False)
    return found.select(
        "doc_id",
        F.col("hits.n_words"),
        F.col("hits.n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and verdict, and whether it was held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    rows = quality_model.scored(docs, model)
    good = (F.col("score") >= quality_model.GOOD_FROM).cast("int")
    return rows.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", good.alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, and all spans as ``kind:start:end``."""
    found = credentials.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found.select("doc_id", "secrets.*"), list(credentials.STRONG), "linked")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it: counts by kind, and all spans."""
    found = personal_data.with_all_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_digest(found.select("doc_id", "personal.*"), list(personal_data.KINDS), "terms")


def _span_digest(found: DataFrame, kinds: list[str], further: str) -> DataFrame:
    base = F.concat(*kinds)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
        spans.listed(F.concat(base, further)).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word, symbol and repetition counts, and whether the quality rules keep it."""
    found = quality_rules.judged(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    found = html_text.main_texts(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a checksum of what is left of it."""
    found = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring documents for each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def lexicon_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the word-end vocabulary, frequent words from a compiled lexicon, and decoded again."""
    tokenizer = lexicon_bpe.load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = lexicon_bpe.encode_documents(docs, tokenizer, lexicon_bpe.build_lexicon(docs, tokenizer))
    rows = lexicon_bpe.decode_documents(rows.select("doc_id", "ids"), tokenizer)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    tokenizers = token_alignment.load_tokenizers(spark, *files)
    aligned = token_alignment.align_documents(read_table(spark, folder, "documents"), tokenizers)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    path = work_dir(spark, "links") + "/documents"
    aligned.select("doc_id", "n_a", "n_b", "pairs", digest.alias("groups_sha256")).write.parquet(path)
    rows = token_alignment.with_link_counts(spark.read.parquet(path), tokenizers)
    n_links = F.size("pairs").cast("long")
    return rows.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "links.n_best", "links.count_sum", "groups_sha256")
