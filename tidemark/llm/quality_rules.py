"""Rules that sort out worthless texts, cheapest and most telling first, with SQL functions alone.

:func:`measured` counts words, symbols, repeated lines and repeated word
sequences.  Texts that are too short or mostly repetition fail at once.  The
others pass a cascade of rules: each rule's cost and share of rejections are
estimated on a random sample, the rules are ordered by rejections per second,
and a document is tested only until the first rule rejects it.  The order
changes the time taken, never the verdict.

A null or empty text has no words and fails.  Rows are judged one by one.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import let
from tidemark.session import checkpoint_root

#: Fewest words, and the largest share of words in repeated sequences of three.
MIN_WORDS = 50
MAX_REPEATED = 0.5

#: Documents on which the rules are timed.
SAMPLE = 2000

SPACE = r"[\x20\x09-\x0D]"


def rules(text: Column) -> dict[str, Column]:
    """What rejects a text, by name.  The counts of :func:`measured` are at hand; other rules read the text."""
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) < F.length(text) * F.lit(0.7)
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "word_length": ~(F.col("word_chars") / F.col("n_words")).between(3, 10),
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "ellipses": F.size(F.split(text, r"(?:\.\.\.|…)\s*(?:\n|$)", -1)) - 1 > 0.3 * F.size(F.split(text, "\n")),
    }


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in sequences of three that occur more than once.

    Sequences are compared by a 64-bit hash that gives up as many bits as a
    position in the text needs.  Sorting these numbers brings equal sequences
    together, so a text of ``n`` words takes ``n log n`` steps.
    """
    shift_left = lambda x, bits: F.call_function("shiftleft", x, bits)
    hash_of = lambda x, bits: F.call_function("shiftright", x, bits)

    def windows(text: Column) -> Column:
        three = lambda i: F.xxhash64(*(F.get(text["hashes"], i + k) for k in range(3)))
        starts = F.sequence(F.lit(0), F.size(text["hashes"]) - 3)
        return F.sort_array(F.transform(starts, lambda i: shift_left(three(i), text["bits"]).bitwiseOR(i.cast("long"))))

    def repeated(text: Column) -> Column:
        same = lambda x, i: hash_of(x, text["bits"]) == hash_of(F.get(text["windows"], i), text["bits"])
        found = F.filter(text["windows"], lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(shift_left(F.lit(1).cast("long"), text["bits"]) - 1)))

    # each repeated window adds the words that the one before it has not covered
    add = lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(3).cast("long"), at - done["last"])).alias("words"))
    none = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    bits = F.length(F.bin(F.size(words))).alias("bits")
    hashed = F.struct(F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"), bits)
    covered = let(hashed, lambda text: let(F.struct(windows(text).alias("windows"), text["bits"].alias("bits")), repeated))
    return F.when(F.size(words) >= 3, F.aggregate(covered, none, add)["words"]).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), "")).withColumn("_lines", lines)
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def order_of_rules(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> list[str]:
    """The rules' names, most rejections per second first, as estimated on a random sample of ``docs``."""
    checkpoint_root(docs.sparkSession)
    share = min(1.0, sample / max(docs.count(), 1))
    rows = measured(docs.select(text_col).sample(fraction=share, seed=1), text_col).checkpoint().where(~base_failed())
    tests = rules(F.coalesce(F.col(text_col), F.lit("")))
    rejected = rows.agg(*(F.count_if(test).alias(name) for name, test in tests.items())).first()
    gain = {}
    for name, test in tests.items():
        start = time.perf_counter()
        rows.agg(F.count_if(test)).first()
        gain[name] = rejected[name] / (time.perf_counter() - start)
    return sorted(tests, key=lambda name: -gain[name])


def judged(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of :func:`measured`, ``base_failed`` and the verdict ``kept``."""
    tests = rules(F.coalesce(F.col(text_col), F.lit("")))
    verdict = F.when(base_failed(), False)
    for name in order_of_rules(docs, text_col):
        verdict = verdict.when(tests[name], False)
    return measured(docs, text_col).withColumns({"base_failed": base_failed(), "kept": verdict.otherwise(True)})
