"""Personal data in texts, and the words that give it away, found with SQL functions alone.

Addresses, card and phone numbers are found by pattern.  Removing them may not
be enough: a rare word that appears next to an address still tells whose it is.
So every protected value is counted together with the words around its
mentions, and every such word over the whole corpus.  Seeing a word ``w``
removes the share ``1 - log P(value | w) / log P(value)`` of the uncertainty
about the value.  A word that removes at least ``MIN_SHARE`` of it gives the
value away wherever it stands, so each of its occurrences in any document is a
span of kind ``term``.  Words of any length and values of any number of mentions
are judged; a word that the corpus holds only next to one address reveals it.

A null or empty text has no spans.  Rows of equal id and text count as one
document and all get its spans; a null id is an id like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import spans
from tidemark.session import work_dir

#: Code points on either side of a mention whose words are counted with it.
CONTEXT = 60

#: The share of uncertainty about a value that a revealing word removes.
MIN_SHARE = 0.9

#: What words are made of; marks are the vowel signs and accents that are code points of their own.
LETTER = r"[\p{L}\p{M}]"
BETWEEN_WORDS = r"[^\p{L}\p{M}]+"


def _passes_luhn(found: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(found, "[^0-9]", ""), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


#: The kinds in order of rank.  Card numbers are whole chains of digits with single separators.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: F.forall(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    ),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])", _passes_luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: _digits(found).between(10, 15)),
}


def find_personal_data(docs: DataFrame, text_col: str = "text", found_col: str = "personal") -> DataFrame:
    """``docs`` with the struct ``found_col``, which replaces a column of that name: one array of spans for each kind."""
    return spans.with_spans(docs, text_col, KINDS, found_col)


def _words_near(text: Column, mention: Column) -> Column:
    """The whole words within ``CONTEXT`` of a mention, in small letters."""
    # one more character on the outer side shows whether a word goes on there
    first = F.greatest(mention["start"] - CONTEXT - 1, F.lit(0))
    before = F.substring(text, first + 1, mention["start"] - first)
    before = F.when(mention["start"] > CONTEXT, F.regexp_replace(before, f"^{LETTER}+", "")).otherwise(before)
    after = F.substring(text, mention["end"] + 1, F.lit(CONTEXT + 1))
    after = F.when(F.length(after) > CONTEXT, F.regexp_replace(after, f"(?<!{LETTER}){LETTER}++$", "")).otherwise(after)
    return F.array_distinct(F.transform(F.split(F.concat_ws(" ", before, after), BETWEEN_WORDS), F.lower))


def find_revealing_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, forms)`` of the documents with words that reveal personal data of any document, as they are written there."""
    path = work_dir(docs.sparkSession, "revealing-words")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    mentions = find_personal_data(texts).select("id", "text_hash", "text", F.explode(F.concat(*(f"personal.{kind}" for kind in KINDS))).alias("mention"))
    near = mentions.select(
        "id", "text_hash", F.xxhash64("mention.kind", "mention.value").alias("value"), F.explode(_words_near(F.col("text"), F.col("mention"))).alias("word")
    ).checkpoint()  # a few rows, used twice

    document = F.struct("id", "text_hash")
    pairs = near.where("word != ''").groupBy("value", "word").agg(F.count_distinct(document).alias("together"))
    values = near.groupBy("value").agg(F.count_distinct(document).alias("with_value"))
    # repeated rows share the weight of one document; there are mostly few, so their file is small enough to send to all texts
    copies = texts.groupBy("id", "text_hash").agg(F.count("*").alias("copies")).checkpoint()
    copies.where("copies > 1").select(F.col("id").alias("own"), F.col("text_hash").alias("hash"), "copies").write.parquet(f"{path}/copies")
    repeated = docs.sparkSession.read.parquet(f"{path}/copies")
    weighed = texts.join(repeated, F.col("id").eqNullSafe(F.col("own")) & (F.col("text_hash") == F.col("hash")), "left")
    words = F.explode(F.array_distinct(F.transform(F.split("text", BETWEEN_WORDS), F.lower))).alias("word")
    corpus = weighed.select((1 / F.coalesce("copies", F.lit(1))).alias("weight"), words)
    counts = corpus.groupBy("word").agg(F.round(F.sum("weight")).alias("with_word"))
    total = F.lit(float(max(copies.count(), 2)))
    share = 1 - F.log(F.least(F.col("together") / F.col("with_word"), F.lit(1.0))) / F.log(F.least(F.col("with_value") / total, F.lit(0.5)))
    revealing = pairs.join(counts, "word").join(values, "value").where(share >= MIN_SHARE).select("word").distinct()

    # read back from files, the words have a known size: while they are few, the texts' words are looked up in place
    revealing.write.parquet(f"{path}/words")
    revealing = docs.sparkSession.read.parquet(f"{path}/words")
    forms = texts.select("id", "text_hash", F.explode(F.array_distinct(F.split("text", BETWEEN_WORDS))).alias("form"))
    return forms.join(revealing, F.lower("form") == F.col("word")).groupBy("id", "text_hash").agg(F.collect_set("form").alias("forms"))


def _any_of(words: Column) -> Column:
    """A pattern of any of the words, sorted by their first two letters, so that few are tried at each place."""
    begins = lambda word: F.substring(word, 1, 2)
    rest = lambda start: F.transform(F.filter(words, lambda word: begins(word) == start), lambda word: F.substring(word, 3, F.length(word)))
    starts = F.array_distinct(F.transform(words, begins))
    return F.array_join(F.transform(starts, lambda start: F.concat(start, F.lit("(?:"), F.array_join(rest(start), "|"), F.lit(")"))), "|")


def with_all_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", found_col: str = "personal") -> DataFrame:
    """As :func:`find_personal_data`, with the spans of revealing words outside the others in ``terms``."""
    revealing = find_revealing_words(docs, id_col, text_col).toDF("__id", "__text_hash", "__forms")
    hashed = docs.withColumn("__hash", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    same = F.col("__id").eqNullSafe(F.col(id_col)) & (F.col("__text_hash") == F.col("__hash"))
    joined = hashed.join(revealing, same, "left").drop("__id", "__text_hash", "__hash")
    any_form = F.concat(F.lit(f"(?<!{LETTER})(?:"), _any_of(F.col("__forms")), F.lit(f")(?!{LETTER})"))  # null without forms
    found = spans.with_spans(joined, text_col, KINDS | {"term": (any_form, None)}, found_col).drop("__forms")
    kinds = [F.col(found_col)[kind].alias(kind) for kind in KINDS]
    free = lambda term, near: ~F.exists(near["known"], lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    terms = lambda all_kinds: spans.filter_beside(
        {"term": (all_kinds["term"], free)}, {"known": F.sort_array(F.concat(*(all_kinds[kind] for kind in KINDS)))}, 0
    )
    return found.withColumn(found_col, F.struct(*kinds, spans.let(F.col(found_col), terms).alias("terms")))


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words replaced by the names of their kinds."""
    found = with_all_spans(docs, id_col, text_col, "__personal")
    every = F.concat(*(f"__personal.{kind}" for kind in (*KINDS, "terms")))
    return found.withColumn(text_col, spans.replaced(F.col(text_col), every)).select(*docs.columns)
