"""Near duplicates and repeated passages against plain comparisons of everything with everything."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import simhash, suffix_dedup
from tidemark.operators import graph


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ a) <= radius):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_bit_planes_equal_plain_distances():
    rng = np.random.default_rng(1)
    for radius in (0, 1, 2, 3, 4) * 10:
        prints = rng.choice(rng.integers(0, 2**62, 3), 80)
        for _ in range(4):
            prints = prints ^ (1 << rng.integers(0, 63, 80))
        prints = np.unique(prints)
        assert simhash.groups_within(prints, radius, at_once=3).tolist() == plain_groups(prints, radius)


def test_large_buckets_lose_no_link(spark):
    prints = np.random.default_rng(2).choice(1 << 14, 600, replace=False)
    nodes = spark.createDataFrame([(int(x), i) for i, x in enumerate(prints)], "fingerprint long, node long")
    found = dict(map(tuple, graph.component_labels(simhash.links(nodes, 1, block=50)).collect()))
    assert [found.get(i, i) for i in range(600)] == plain_groups(prints, 1)


def test_copies_and_odd_rows(spark):
    rows = [(5, "Same text here now"), (3, "same  TEXT here now"), (7, None), (8, " "), (None, "alone"), (9, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 7: 7, 8: 7, 9: 9, None: None}
    assert {row.doc_id for row in simhash.drop_near_duplicates(docs).collect()} == {3, 7, 9, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    chain, rounds, state = [0, *range(200, 0, -1)], [], graph._state
    monkeypatch.setattr(graph, "_state", lambda links: rounds.append(1) or state(links))
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {tuple(row) for row in graph.component_labels(edges).collect()} == {(i, 0) for i in range(1, 201)}
    assert len(rounds) <= 12


def plain_removal(rows, run=suffix_dedup.RUN):
    count = Counter(raw[i : i + run] for _, raw in rows for i in range(len(raw) - run + 1))
    found = Counter()
    for key, raw in rows:
        gone = set()
        for i in range(len(raw) - run + 1):
            if count[raw[i : i + run]] > 1:
                gone |= set(range(i, i + run))
        spans = sum(i - 1 not in gone for i in gone)
        found[key, len(raw), len(gone), spans, bytes(b for i, b in enumerate(raw) if i not in gone)] += 1
    return found


def test_repeated_passages_equal_plain_search(spark):
    rng = random.Random(3)
    source = [" ".join(rng.choice(["aa", "bé", "c"]) for _ in range(200)) for _ in range(5)]
    rows = [(i, rng.choice("xy") + rng.choice(source)[: rng.randint(150, 350)] + rng.choice(source)[rng.randint(0, 200) :]) for i in range(30)]
    rows += [(None, source[0]), (None, source[0]), (40, None), (41, ""), (42, "z" * 450), (43, "q" * 200), (44, "t" * 201)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = Counter((*row[:4], bytes(row[4])) for row in map(tuple, suffix_dedup.remove_repeats(docs).collect()))
    assert found == plain_removal([(i, (text or "").encode()) for i, text in rows])


def test_one_sentence_in_every_text_is_split(spark, monkeypatch):
    """The licence stands between different words each time, so all texts share its cores."""
    rng = random.Random(5)
    words = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    licence = words(230)
    rows = [(i, words(rng.randint(0, 90)) + licence[rng.randint(0, 9) :] + rng.choice(["", "same end", words(150)])) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    wanted = plain_removal([(i, text.encode()) for i, text in rows])
    for hot in (suffix_dedup.HOT, 5):
        monkeypatch.setattr(suffix_dedup, "HOT", hot)
        found = Counter((*row[:4], bytes(row[4])) for row in map(tuple, suffix_dedup.remove_repeats(docs).collect()))
        assert found == wanted


def test_pieces_of_a_long_text_cover_each_start_once():
    text = random.Random(6).randbytes(2 * suffix_dedup.PIECE + 500)
    for size in (0, 199, 200, suffix_dedup.PIECE + 199, suffix_dedup.PIECE + 200, len(text)):
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text[:size]])], ["key", "text"])
        starts = []
        for _, at, piece in suffix_dedup._pieces([batch]):
            for first, last in zip(*suffix_dedup.stretches(piece)[:2]):
                starts += range(at + first, at + last + 1)
        assert starts == list(range(size - suffix_dedup.RUN + 1))


def test_loser_tree_merges_and_keeps_shared_prefixes():
    rng = random.Random(4)
    for _ in range(300):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(0, 6))]
        coded = [iter([(suffix_dedup.shared_prefix(a, b), b, None) for a, b in zip([b"", *run], run)]) for run in runs]
        merged, wanted = list(suffix_dedup.merged(coded)), sorted(sum(runs, []))
        assert [text for _, text, _ in merged] == wanted
        assert [n for n, _, _ in merged[1:]] == [suffix_dedup.shared_prefix(a, b) for a, b in zip(wanted, wanted[1:])]


def test_texts_without_an_id_link_others(spark):
    """Ids 1 and 3 are near duplicates only by way of a row without an id."""
    rows = [(1, "a"), (None, "b"), (3, "c")]
    prints = lambda text, words: F.when(text == "a", F.lit(0)).when(text == "b", F.lit(3)).otherwise(F.lit(15)).cast("long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "fingerprint", prints)
        found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=2).collect()
    assert {(row.doc_id, row.component_id) for row in found} == {(1, 1), (None, 1), (3, 1)}
