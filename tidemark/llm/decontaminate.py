"""Finding and removing benchmark passages in a training corpus.

Test items and documents are compared as word sequences: letters and digits,
lower-cased, everything else ignored.  The items form one generalised suffix
automaton, which a document's words run through in a single pass.  After each
word the automaton knows the longest passage ending there that also occurs in
an item; once that reaches a window of ``WINDOW_WORDS`` words (or a whole item
that is shorter), the window's words are hit and its items are noted.

The automaton is shared with every executor, so its size is bounded: items are
packed into blocks of at most ``BLOCK_WORDS`` words, each block is one
automaton, and documents pass through the blocks one after the other.  One
block holds all common benchmarks.

A null or empty text has no words and no hits; items without words are ignored;
items with equal ids count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words that make a match.
WINDOW_WORDS = 10

#: Most words of one shared automaton, about 300 bytes each.
BLOCK_WORDS = 200_000

#: A document hit in more than this share of its words is a copy of test items and is dropped whole.
MAX_COVERAGE = 0.5

#: Bytes that are no part of a word become spaces, capitals become small; bytes of other scripts stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class ItemAutomaton:
    """A generalised suffix automaton over the words of test items.

    A state stands for passages that end at the same places in the items;
    ``length`` is its longest passage, ``link`` the state of the longest
    shorter ending.  ``found[state]`` lists what a match in that state
    completes: ``(words, item ids)`` for each window length.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: dict[int, set] = {}
        short: dict[int, set] = {}
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    at = state
                    while self.length[self.link[at]] >= window:
                        at = self.link[at]
                    owners.setdefault(at, set()).add(item)
            if 0 < len(words) < window:
                short.setdefault(state, set()).add(item)
        self.found = self._completions(owners, short)

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the passage of state ``last``; the state of the longer passage."""
        following, link, length = self.next, self.link, self.length
        known = following[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._state({}, 0, length[last] + 1)
            while last >= 0 and word not in following[last]:
                following[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = following[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        clone = self._state(dict(following[known]), link[known], length[last] + 1)
        link[known] = clone
        if new >= 0:
            link[new] = clone
        while last >= 0 and following[last].get(word) == known:
            following[last][word] = clone
            last = link[last]
        return new if new >= 0 else clone

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _completions(self, owners: dict[int, set], short: dict[int, set]) -> list[tuple]:
        """For each state, the windows and short items that end wherever the state's longest passage ends."""
        found: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            here = found[self.link[state]]
            if state in short:
                here = (*here, (self.length[state], frozenset(short[state])))
            if state in owners:
                here = (*here, (self.window, frozenset(owners[state])))
            found[state] = here
        return found

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of hit words as ``(first, end)`` positions, and the ids of the items met."""
        following, link, length, found = self.next, self.link, self.length, self.found
        runs: list[tuple[int, int]] = []
        items: set = set()
        root, state, matched = following[0], 0, 0
        for end, word in enumerate(words, 1):
            to = following[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = following[state].get(word)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            matched += 1
            state = to
            if not found[state]:
                continue
            reach = 0
            for size, ids in found[state]:
                if size <= matched:
                    reach = max(reach, size)
                    items |= ids
            if reach:
                first = end - reach
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, end))
        return runs, items


def share_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW_WORDS,
                block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """The benchmark's items as shared automata of bounded size, read block by block."""
    context = benchmark.sparkSession.sparkContext
    shared, block, size = [], [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = words_of(text or "")
        if block and size + len(words) > block_words:
            shared.append(context.broadcast(ItemAutomaton(block, window)))
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    return [*shared, context.broadcast(ItemAutomaton(block, window))]


HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, cleaned: string>"


def hits(text: Column, automata: list[Broadcast], clean: bool = True) -> Column:
    """What ``text`` shares with the items: word counts, sorted item ids, and the text without the hit spans."""

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n_words, n_hit, items, cleaned = [], [], [], []
            for value in batch:
                text = value.as_py()
                words = words_of(text or "")
                hit, met = np.zeros(len(words), bool) if len(automata) > 1 else None, set()
                runs: list[tuple[int, int]] = []
                for automaton in automata:
                    runs, ids = automaton.value.matches(words)
                    met |= ids
                    if hit is not None:
                        for first, end in runs:
                            hit[first:end] = True
                if hit is not None:
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
                    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
                n_words.append(len(words))
                n_hit.append(sum(end - first for first, end in runs))
                items.append(sorted(met, key=lambda x: (x is None, x)))
                cleaned.append(without(text, runs) if runs and clean else text if clean else None)
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(cleaned, pa.string())],
                ["n_words", "n_hit", "items", "cleaned"],
            )

    return scan.asNondeterministic()(text)  # else a filter on the result would run it twice


def without(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the given runs of words, from each run's first letter to its last."""
    raw = text.encode()
    letters = np.frombuffer(raw.translate(_FOLD), np.uint8) != 32
    edges = np.diff(np.concatenate(([0], letters.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    kept, at = [], 0
    for first, end in runs:
        kept.append(raw[at : starts[first]])
        at = ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   out_col: str = "hits", clean: bool = True) -> DataFrame:
    """``docs`` with ``out_col``: a struct of ``n_words``, ``n_hit``, ``items`` and the ``cleaned`` text."""
    return docs.withColumn(out_col, hits(F.col(text_col), share_items(benchmark, item_col), clean))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                     max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with every passage of the benchmark cut out, less the documents that are mostly such passages."""
    found = find_benchmark(docs, benchmark, text_col, out_col="_hits")
    kept = found.where(F.col("_hits.n_hit") <= max_coverage * F.col("_hits.n_words"))
    return kept.withColumn(text_col, F.col("_hits.cleaned")).drop("_hits")
