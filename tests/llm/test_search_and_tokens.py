"""Ranked search, the word lexicon and token alignment, against plain versions and the tokenizers' libraries."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import lexical_search, lexicon_bpe, token_alignment

#: Made-up texts with odd cases: nulls, special tokens' names, combining marks, long runs, white space of all kinds.
TEXTS = ["", None, " ", "a  b\n\n c", "It's 12 o'clock\tÉtés 東京 <|endoftext|>x <s>", "ab" * 5000, "=" * 3000, "H̱ ΑΣ", "▁x", "the the house The"]
SCHEMA = "doc_id long, text string, n string, ids string, pairs string, terms string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, "n", "ids", "pairs", "terms") for i, x in enumerate(texts)], SCHEMA).repartition(3)


def random_texts(letters, n, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)]


# --- ranked search


def plain_search(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = {i: own for i, text in docs if (own := Counter(terms(text)))}
    n_docs, total = len(held), sum(sum(own.values()) for own in held.values())
    holding = Counter(term for own in held.values() for term in own)
    rows = []
    for item, text in items:
        scores = Counter()
        for doc, own in held.items():
            m = 100 - 25 + (25 * sum(own.values()) * n_docs) // total
            for term in terms(text):
                if tf := own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    scores[doc] += weight * ((1000000000 * tf) // (1000 * tf + 12 * m))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    texts = random_texts("aabbcde ÉZ1,\n ", 300, 60, 1)
    texts += texts[:40] + [None, "", "!?", "A a " * 500]
    items = [(f"i{i}", x) for i, x in enumerate(random_texts("aabcde ÉZ1 ", 25, 40, 2))] + [("none", None), ("empty", ""), ("unknown", "qqqq")]
    queries = spark.createDataFrame(items + items[:3], "item_id string, text string")
    want = plain_search(list(enumerate(texts)), items, 7)
    for postings, terms in ((4_000_000, 200_000), (100, 30)):
        monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", terms)
        found = lexical_search.search(documents(spark, texts), queries, k=7)
        assert sorted(map(tuple, found.collect())) == want


def test_search_over_empty_tables(spark):
    docs, queries = documents(spark, ["a"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []


def test_bounds_on_pairs_hold_and_tighten():
    rng = np.random.default_rng(3)
    tighter = 0
    for _ in range(300):
        cells = np.flatnonzero(rng.random(30 * 6) < 0.5)
        docs, terms, impacts = cells // 6, cells % 6, rng.integers(1, 9, len(cells))
        shard, query = lexical_search.Shard(30, docs, terms, impacts, 6), [(int(t), int(rng.integers(1, 4))) for t in range(6)]
        shard.add_pairs([query])
        held = shard._held(query)
        table = np.zeros((30, 6), int)
        table[docs, terms] = impacts
        for i, bound in enumerate(shard.bounds(held)[: len(held)]):
            gains = [table[:, t] * w for t, w in held[i:]]
            assert sum(gains).max() <= bound <= sum(x.max() for x in gains)
            tighter += bound < sum(x.max() for x in gains)
    assert tighter > 100


# --- the word lexicon


def test_lexicon_ids_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer = lexicon_bpe.load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    texts = TEXTS + random_texts("aabe'sÉ\n <|>ñ12.", 500, 80, 4)
    docs = documents(spark, texts)
    for words in (0, 50, 10_000):
        rows = lexicon_bpe.encode_documents(docs, tokenizer, lexicon_bpe.build_lexicon(docs, tokenizer, words))
        rows = lexicon_bpe.decode_documents(rows, tokenizer).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
            assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    empty = docs.limit(0)
    assert lexicon_bpe.encode_documents(empty, tokenizer, lexicon_bpe.build_lexicon(empty, tokenizer)).collect() == []


def test_lexicon_is_exact_and_shares_endings():
    words = {f"{a}{b}ing".encode(): lexicon_bpe.packed([i, j]) for i, a in enumerate("abcdef") for j, b in enumerate(["", "x", "yz"])}
    flat = lexicon_bpe.compile_lexicon(words)
    lexicon = lexicon_bpe.Lexicon(flat)
    assert flat[1] == len(words) and flat[0] < 20  # a tree of these words would have over 50 edges
    asked = [*words, b"a", b"aing ", b"ingx", b"", b"zing"]
    sizes = np.array([*map(len, asked)])
    numbers = lexicon.numbers(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    found = [None if n < 0 else lexicon.ids[lexicon.starts[n] : lexicon.starts[n + 1]].tobytes() for n in numbers]
    assert found == [*words.values()] + [None] * 5


# --- token alignment


def plain_alignment(text, a, b):
    """Groups and linked pairs of one text, worked out from sets of token ends."""
    of, spaced = token_alignment.byte_characters(), f" {text}".encode()
    a_found = a.encode(f" {text}", add_special_tokens=False)
    a_tokens = [bytes(of[c] for c in token) for token in a_found.tokens]
    b_ids = b.encode(text or "")
    b_tokens = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in map(b.id_to_piece, b_ids)]
    if not text or b"".join(a_tokens) != spaced or b"".join(b_tokens) != spaced:
        return 0, 0, "", []
    sides = [list(zip(np.cumsum([*map(len, tokens)]).tolist(), ids)) for tokens, ids in ((a_tokens, a_found.ids), (b_tokens, b_ids))]
    groups, pairs, low = [], [], 0
    for cut in sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]}):
        own = [[i for end, i in side if low < end <= cut] for side in sides]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        pairs.append((own[0][-1], own[1][-1]))
        low = cut
    return len(a_found.ids), len(b_ids), ";".join(groups), pairs


def test_alignment_equals_sets_of_token_ends(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_alignment, "LANE_BYTES", 64)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    texts = TEXTS + random_texts("aab e'sÉ\n<|>ñ12.thein", 300, 300, 5) + [" ".join(x.split()) for x in random_texts("aab e'sÉ▁12.", 300, 90, 6)]
    tokenizers = token_alignment.load_tokenizers(spark, *files)
    token_alignment.align_documents(documents(spark, texts), tokenizers).write.parquet(str(tmp_path / "links"))
    rows = token_alignment.with_link_counts(spark.read.parquet(str(tmp_path / "links")), tokenizers).collect()
    want = {i: plain_alignment(text, a, b) for i, text in enumerate(texts)}
    counts = Counter(pair for *_, pairs in want.values() for pair in pairs)
    highest = Counter()
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, groups, pairs = want[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, len(row.pairs)) == (n_a, n_b, groups, len(pairs))
        assert row.links.n_best == sum(counts[x] == highest[x[1]] for x in pairs)
        assert row.links.count_sum == sum(counts[x] for x in pairs)


def test_alignment_of_an_empty_table(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    tokenizers = token_alignment.load_tokenizers(spark, *files)
    aligned = token_alignment.align_documents(documents(spark, ["a"]).limit(0), tokenizers)
    assert token_alignment.with_link_counts(aligned, tokenizers).select("doc_id", F.col("links.n_best")).collect() == []


def test_link_totals_need_little_memory_beside_the_links():
    pair, n, best = np.array([3, 5, 9]), np.array([10, 20, 30]), np.array([True, False, True])
    sizes = np.array([0, 2, 1_500_000, 0, 500_000, 1])
    links = np.random.default_rng(1).choice(pair, sizes.sum())
    ends = np.append(0, np.cumsum(sizes))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links))
    tracemalloc.start()
    found = token_alignment.link_totals(lists, pair, n, best).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    own = [links[a:b] for a, b in zip(ends, ends[1:])]
    assert [(x["n_best"], x["count_sum"]) for x in found] == [((x != 5).sum(), ((x == 3) * 10 + (x == 5) * 20 + (x == 9) * 30).sum()) for x in own]
    assert most < links.nbytes


def test_known_words_are_encoded_once():
    asked = []

    def encode(words):
        asked.append(words.to_pylist())
        return [pa.array([[len(x), ord(x[0])] for x in asked[-1]], pa.list_(pa.int32()))]

    known = lexicon_bpe.KnownWords(4)
    for words in (["a", "bb"], ["bb", "c" * 99, "d"], ["c" * 99, "a"], ["e", "d", "f"], ["d", "a"], []):
        place, (ids,) = known.lookup(pa.array(words, pa.string()), encode)
        assert ids.take(pa.array(place)).to_pylist() == [[len(x), ord(x[0])] for x in words]
    assert asked == [["a", "bb"], ["c" * 99, "d"], ["c" * 99], ["e", "f"], ["a"], []]
