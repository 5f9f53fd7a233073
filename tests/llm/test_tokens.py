"""Token ids against the public tokenizer libraries, and benchmark matches against a plain search."""

import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, decontaminate, token_store

TEXTS = ["", None, " ", "a  b\n\n c", "It's 12 o'clock\tÉtés 東京 <|endoftext|>", "ab" * 5000, "=" * 3000, "x|y | z.", "Ünï. çé,"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks.value), special_tokens={})
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    codec, rng = byte_bpe._codec(ranks, byte_bpe.SPLIT_PATTERN), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("aab e'sÉ\n") for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == known.encode_ordinary(text)


def test_stored_tokens_equal_the_library(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(100 - i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string").repartition(4)
    token_store.write_tokens(docs, token_store.load_tokenizer(spark, path), str(tmp_path / "ids"), end_id=2)
    stored = {row.doc_id: row for row in token_store.checked(spark, str(tmp_path / "ids")).collect()}
    lists = {row.doc_id: row.ids for row in token_store.read_tokens(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for i, text in sorted((100 - i, x) for i, x in enumerate(TEXTS)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert lists[i] == ids
        assert (stored[i].start, stored[i].n_tokens, stored[i].ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_tokens(spark, str(tmp_path / "ids"), (95, 97)).count() == 3


def test_words_of_earlier_batches_are_not_tokenized_again(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        words = token_store.WordTokenizer(file.read())
    texts = pa.array([x for x in TEXTS if x is None or "x|y" not in x], pa.string())
    first = words.encode(texts, 2)
    asked, ids = [], words.ids
    monkeypatch.setattr(words, "ids", lambda text: asked.append(text) or ids(text))
    assert words.encode(pa.concat_arrays([texts, pa.array(["new a"])]), 2).to_pylist() == [*first.to_pylist(), [*ids("new a"), 2]]
    assert sorted("".join(asked).split()) == sorted(["new", *{x for text in texts.to_pylist() for x in (text or "").lower().split() if len(x) > 64}, *"|" * 2])


def plain_matches(words, items, window):
    hit, met = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    met.add(item)
    return len(hit), met


def test_automaton_equals_plain_search():
    rng = random.Random(2)
    draw = lambda letters, most: [rng.choice(letters).encode() for _ in range(rng.randint(0, most))]
    for _ in range(1500):
        window = rng.choice([2, 3, 4])
        items = [(str(i), draw("abc", 9)) for i in range(rng.randint(1, 5))]
        words = draw("abcx", 30)
        runs, met = decontaminate.ItemAutomaton(items, window).matches(words)
        assert (sum(b - a for a, b in runs), met) == plain_matches(words, items, window)


def test_benchmark_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    filler = "word " * 30
    docs = spark.createDataFrame([(1, f"{filler}- One TWO, {passage[8:]}! end"), (2, None), (3, passage), (4, filler)], "doc_id long, text string")
    kept = {row.doc_id: row.text for row in decontaminate.remove_benchmark(docs, items).collect()}
    assert kept == {1: f"{filler}- ! end", 2: None, 4: filler}
    blocks = decontaminate.share_items(items, block_words=5)
    assert docs.select(decontaminate.hits(F.col("text"), blocks)["n_hit"].alias("n")).agg(F.sum("n")).first()[0] == 20
    assert re.fullmatch("[a-z ]+", passage)
