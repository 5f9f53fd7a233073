"""Which tokens of two tokenizers end at the same byte of a text.

Tokenizer A is byte-level BPE (a ``tokenizers`` file), B is BPE with byte
fallback (a ``sentencepiece`` model), which puts a space before each text; A
gets the same space.  Where an A token and a B token end at the same byte they
are linked, and these bytes cut both id sequences into groups.

:class:`Aligner` merges the token ends of all documents of a batch in lockstep:
one state vector holds a position in A's and in B's tokens for every document,
each step moves the one that lies behind (or both, which makes a link), and
finished documents leave the vector.  Documents longer than ``LANE_BYTES`` take
several places in it, one per stretch, as links within a stretch depend on
nothing before it; a step then always has many documents to work on.

The counts of linked id pairs are taken over the whole corpus.  Two linked
tokens end in the same bytes, so one is an ending of the other: there are at
most as many pairs as the two vocabularies have bytes, about half a million,
and the counts can be shared with every executor whatever the corpus holds.

Where single spaces part the words of a text, neither tokenizer joins anything
across them, so each distinct word is tokenized once and remembered.  Texts with
other white space beside a space are tokenized whole.

Texts that are null or empty, and texts that either tokenizer does not keep
byte by byte, have no tokens and no links.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lexicon_bpe import KnownWords, lists_of, parts_of

#: Bytes of a document that one place in the state vector covers.
LANE_BYTES = 1024

#: Bytes of text that are tokenized and aligned together.
TEXT_BYTES = 1 << 20

#: Bytes of text or words that the tokenizers get at once; their results take a hundred times as much until the ids are taken out.
ENCODED_BYTES = 1 << 16

#: Links whose counts are looked up together.
LINKS_AT_ONCE = 1 << 18

#: Words whose ids a worker remembers.
REMEMBERED = 200_000

#: Texts in which a space touches other white space or an end; their words cannot be tokenized apart.
_WHITE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
UNEVEN_SPACES = f" {_WHITE}|{_WHITE} |^{_WHITE}| $"

#: What stands after an id in a document's groups.
MARKS = [",", "|", ";", ""]
WITHIN, SIDE_ENDS, GROUP_ENDS, TEXT_ENDS = range(4)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, a_file: bytes, b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.a = Tokenizer.from_buffer(a_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=b_file)
        of = byte_characters()
        vocab = {i: token for token, i in json.loads(a_file)["model"]["vocab"].items()}
        a_tokens = [bytes(map(of.__getitem__, vocab.get(i, ""))) for i in range(max(vocab) + 1)]
        b_tokens = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.tokens = pa.array(a_tokens, pa.binary()), pa.array(b_tokens, pa.binary())
        self.lengths = np.array([*map(len, a_tokens)]), np.array([*map(len, b_tokens)])
        self.size = max(len(a_tokens), len(b_tokens))
        pieces = map(self.b.id_to_piece, range(len(b_tokens)))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)  # else a token may span words
        self.known = KnownWords(REMEMBERED, 2)
        self.marked = pa.array([f"{i}{mark}" for mark in MARKS for i in range(self.size)])

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_whole(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Both tokenizers' ids of each text."""
        kind, found = pa.list_(pa.int32()), []
        for part in parts_of(texts, ENCODED_BYTES):
            own = part.to_pylist()
            a = self.a.encode_batch_fast([f" {x}" for x in own], add_special_tokens=False)
            found.append([pa.array([x.ids for x in a], kind), pa.array(self.b.encode(own, num_threads=1), kind)])
        return [pa.concat_arrays(side) for side in zip(*found)]

    def _encode_words(self, texts: pa.StringArray) -> list[pa.ListArray]:
        split = pc.split_pattern(texts, " ")
        chunks = split.flatten().dictionary_encode()
        place, ids = self.known.lookup(chunks.dictionary, self._encode_whole)
        words, counts = place[chunks.indices.to_numpy()], pc.list_value_length(split).to_numpy()
        ends = [x.offsets.to_numpy() for x in ids]
        return [lists_of(x.values.to_numpy(), at[:-1], np.diff(at), words, counts) for x, at in zip(ids, ends)]

    def encode(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """The ids of both tokenizers for each text, none where the tokens do not spell the text."""
        spaced = pc.binary_join_element_wise("", texts, " ")
        whole = pc.or_(pc.match_substring_regex(texts, UNEVEN_SPACES), pc.equal(texts, ""))
        if not self.by_word:
            whole = pc.is_valid(texts)
        lists = self._encode_whole(texts.filter(whole))
        apart = texts.filter(pc.invert(whole))
        if len(apart):
            place = pc.sort_indices(pc.sort_indices(whole))  # texts taken apart first
            lists = [pa.concat_arrays([x, y]).take(place) for x, y in zip(self._encode_words(apart), lists)]
        kept = pc.greater(pc.binary_length(texts), 0)
        for ids, tokens in zip(lists, self.tokens):
            spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b"")
            kept = pc.and_(kept, pc.equal(spelled, spaced.cast(pa.binary())))
        if pc.all(kept).as_py() is False:
            none = pa.scalar([], pa.list_(pa.int32()))
            lists = [pc.if_else(kept, ids, none) for ids in lists]
        return lists

    def align(self, texts: pa.StringArray) -> pa.RecordBatch:
        """``n_a, n_b, groups, pairs`` for each text; see :func:`align_documents`."""
        ids = self.encode(pc.fill_null(texts, ""))
        (a_ids, a_at), (b_ids, b_at) = [(x.values.to_numpy(), x.offsets.to_numpy()) for x in ids]
        ends = [np.append(0, np.cumsum(own[x])) for own, x in zip(self.lengths, (a_ids, b_ids))]
        linked_a, linked_b = linked(ends[0][1:], ends[1][1:], ends[0][a_at])
        links_at = np.searchsorted(linked_a, a_at).astype(np.int32)
        pairs = a_ids[linked_a].astype(np.int64) * self.size + b_ids[linked_b]
        # the ids in the order of the groups: A's tokens of a group, then B's
        before = np.append(0, linked_b + 1)[np.searchsorted(linked_a, np.arange(len(a_ids)))]
        within = (linked_a + 1)[np.searchsorted(linked_b, np.arange(len(b_ids)))]
        a_marks, b_marks = np.full(len(a_ids), WITHIN), np.full(len(b_ids), WITHIN)
        a_marks[linked_a], b_marks[linked_b] = SIDE_ENDS, GROUP_ENDS
        b_marks[b_at[1:][np.diff(b_at) > 0] - 1] = TEXT_ENDS
        order = np.empty(len(a_ids) + len(b_ids), np.int32)
        order[np.arange(len(a_ids)) + before] = a_marks * self.size + a_ids
        order[np.arange(len(b_ids)) + within] = b_marks * self.size + b_ids
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(a_at + b_at), self.marked.take(pa.array(order))), "")
        columns = [pa.array(np.diff(a_at).astype(np.int64)), pa.array(np.diff(b_at).astype(np.int64)), groups,
                   pa.ListArray.from_arrays(pa.array(links_at), pa.array(pairs))]
        return pa.record_batch(columns, ["n_a", "n_b", "groups", "pairs"])


def linked(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a_ends`` and ``b_ends`` whose values are equal, in order.

    Both rise strictly and count bytes through all texts; ``text_ends`` holds 0 and where each text ends.
    """
    sizes = np.diff(text_ends)
    lanes = -(-sizes // LANE_BYTES)
    first = np.repeat(np.cumsum(lanes) - lanes, lanes)
    low = np.repeat(text_ends[:-1], lanes) + (np.arange(len(first)) - first) * LANE_BYTES
    stop = np.minimum(low + LANE_BYTES, np.repeat(text_ends[1:], lanes))
    a, b = np.searchsorted(a_ends, low, "right"), np.searchsorted(b_ends, low, "right")
    beyond = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a_ends, beyond), np.append(b_ends, beyond)
    partner = np.full(len(a_ends), -1, np.int64)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        going = np.maximum(a_end, b_end) <= stop
        if not going.all():
            a, b, stop, a_end, b_end = a[going], b[going], stop[going], a_end[going], b_end[going]
        link = a_end == b_end
        partner[a[link]] = b[link]
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
    found = np.flatnonzero(partner >= 0)
    return found, partner[found]


def load_tokenizers(spark: SparkSession, a_path: str, b_path: str) -> Broadcast:
    """Read both tokenizer files, vocabularies of fixed size, on the driver and share them with every executor."""
    contents = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    return spark.sparkContext.broadcast(tuple(contents))


_aligners: dict[int, Aligner] = {}


def _aligner(contents: tuple[bytes, bytes]) -> Aligner:
    """This worker's tokenizers, built once and kept between tasks."""
    key = hash(contents)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*contents)
    return _aligners[key]


def _drop_aligners() -> None:
    """Free this worker's tokenizers and the words they remember."""
    if _aligners:
        _aligners.clear()
        pa.default_memory_pool().release_unused()


def align_documents(docs: DataFrame, tokenizers: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, groups, pairs``.

    ``groups`` lists A's and B's ids between two common token ends, as in
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds a number for each link in order,
    which stands for its two ids.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers.value)
        for batch in batches:
            at = 0
            for texts in parts_of(batch.column(1), TEXT_BYTES):
                found = aligner.align(texts)
                yield pa.record_batch([batch.column(0)[at : at + len(texts)], *found.columns], ["doc_id", *found.schema.names])
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, groups string, pairs array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many links of the corpus hold each linked id pair."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def link_totals(pairs: pa.ListArray, pair: np.ndarray, n: np.ndarray, best: np.ndarray) -> pa.StructArray:
    """``n_best, count_sum`` of each list of links, given all pairs in order, their counts, and which are their B id's highest."""
    links, ends = pairs.values.to_numpy(), pairs.offsets.to_numpy()
    totals = np.zeros((2, len(pairs)), np.int64)
    for low in range(int(ends[0]), int(ends[-1]), LINKS_AT_ONCE):
        cuts = np.clip(ends, low, min(low + LINKS_AT_ONCE, ends[-1])) - low
        at = np.searchsorted(pair, links[low : low + cuts[-1]])
        for total, counted in zip(totals, (best, n)):
            total += np.diff(np.append(0, np.cumsum(counted[at], dtype=np.int64))[cuts])
    return pa.StructArray.from_arrays([pa.array(x) for x in totals], ["n_best", "count_sum"])


def with_link_counts(aligned: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """``aligned`` with ``links.n_best`` and ``links.count_sum``.

    The first counts the links whose id pair is the most frequent one of its B
    id in the corpus, ties included; the second adds up the counts of all
    links.  ``aligned`` is read twice, so it should be a stored table.
    """
    size = _aligner(tokenizers.value).size
    counts = count_links(aligned).toArrow()
    pair, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, pair % size, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pair, n, n == highest[pair % size]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def summed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _drop_aligners()  # workers outlive their tasks, and counts need no tokenizer
        for batch in batches:
            yield link_totals(batch, *shared.value)

    return aligned.withColumn("links", summed("pairs"))
