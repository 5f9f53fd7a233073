"""BPE with word ends: frequent words from a minimal automaton, all others by exact merging.

A text is cut at ASCII white space, which no token of such a tokenizer crosses,
so each chunk's ids depend on the chunk alone.  :func:`build_lexicon` counts
the chunks of a whole corpus and compiles the frequent ones into a minimal
acyclic transducer: words share their beginnings and their endings, and the
outputs along a word's path add up to its number, under which its ids are
stored.  The transducer is one flat file that Spark hands to every executor;
all workers of a machine map the same copy into memory.

:func:`encode_documents` walks all distinct chunks of a batch through the
transducer at once, one byte at a time.  Chunks that it does not hold are
normalised and cut by the tokenizer file's own rules and merged pair by pair,
lowest rank first and, among equal ranks, leftmost first.  The lexicon
therefore changes the speed, never the ids.

A null or empty text has no ids.  Texts are taken whole.  Special tokens are
recognised in texts, as the tokenizer's library does by default.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

#: Words in the lexicon, and the longest of them in bytes; longer ones are hardly frequent.
LEXICON_WORDS = 100_000
LONGEST_WORD = 64

#: Bytes of text whose distinct chunks are looked up together, and tokens that are decoded together.
TEXT_BYTES = 6 << 20
DECODED_TOKENS = 1 << 20

#: Pieces outside the lexicon whose ids a worker remembers before it starts afresh.
REMEMBERED = 100_000

#: Up to this many symbols, searching the whole list for the next merge is faster than a heap.
SHORT = 48

#: In place of a merge rank: the pair does not merge.
NO_MERGE = 1 << 30


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def lists_of(ids: np.ndarray, first: np.ndarray, size: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list of ids for each text.

    Word ``w`` has ``size[w]`` ids from ``first[w]`` on; ``words`` names the
    words of all texts in order, and ``counts`` says how many each text has.
    """
    sizes = size[words]
    ends = np.append(0, np.cumsum(sizes, dtype=np.int32))
    taken = np.repeat(first[words] - ends[:-1], sizes)
    taken += np.arange(len(taken), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends[np.append(0, np.cumsum(counts))]), pa.array(ids[taken]))


class KnownWords:
    """Words that a worker has met and their ids, kept as Arrow arrays: a tenth of the memory of Python objects."""

    def __init__(self, most: int, tokenizers: int = 1):
        self.most = most
        self.words = pa.array([], pa.string())
        self.ids = [pa.array([], pa.list_(pa.int32()))] * tokenizers

    def lookup(self, words: pa.StringArray, encode: Callable[[pa.StringArray], list[pa.ListArray]]) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Where the ids of each of the distinct ``words`` stand in the lists that follow, one array for each tokenizer.

        ``encode`` gives the ids of words that were not met before.  Beyond
        ``most`` words, only those of this call are remembered.
        """
        found = pc.index_in(words, value_set=self.words)
        unseen = pc.is_null(found)
        place, new = found.fill_null(0).to_numpy().copy(), words.filter(unseen)
        place[unseen.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        ids = [pa.concat_arrays([old, own]) for old, own in zip(self.ids, encode(new))]
        all_words, every = pa.concat_arrays([self.words, new]), np.arange(len(self.words) + len(new))
        kept = np.sort(place) if len(every) > self.most else every
        kept = pa.array(kept[pc.less_equal(pc.binary_length(all_words), LONGEST_WORD).to_numpy(zero_copy_only=False)[kept]])
        if len(kept) < len(every):
            self.words, self.ids = all_words.take(kept), [x.take(kept) for x in ids]
        else:
            self.words, self.ids = all_words, ids
        return place, ids


class WordBpe:
    """Exact ids of any chunk of text, from the content of a tokenizer file."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        library = Tokenizer.from_buffer(content)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        rules = json.loads(content)
        model, added = rules["model"], rules["added_tokens"]
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.vocab, self.size = vocab, max(vocab.values()) + 1
        self.ranks = {vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {token["content"]: token["id"] for token in added}
        self.special_cut = regex.compile("|".join(f"({regex.escape(x)})" for x in self.special) or "(?!)").splititer
        tokens = {i: token for token, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self.known: dict[str, bytes] = {}

    def encode(self, chunk: str) -> bytes:
        """The ids of a chunk that holds no ASCII white space, as packed 32-bit integers."""
        if "<" not in chunk:
            return self._plain(chunk)
        parts = [x for x in self.special_cut(chunk) if x]
        return b"".join([packed([self.special[x]]) if x in self.special else self._plain(x) for x in parts])

    def _plain(self, chunk: str) -> bytes:
        known, ids = self.known, b""
        for piece, _ in self.cut(self.normalize(chunk)):
            own = known.get(piece)
            if own is None:
                own = packed(self.merge(piece))
                if len(piece) <= LONGEST_WORD:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = own
            ids += own
        return ids

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece, given as one character for each of its bytes."""
        vocab = self.vocab
        symbols = [vocab[x] for x in piece[:-1]]
        symbols.append(vocab[piece[-1] + self.end])
        return self._merge_short(symbols) if len(symbols) <= SHORT else self._merge_long(symbols)

    def _merge_short(self, symbols: list[int]) -> list[int]:
        get, size, merged = self.ranks.get, self.size, self.merged
        ranks = [get(a * size + b, NO_MERGE) for a, b in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < NO_MERGE:
            i = ranks.index(rank)
            symbols[i] = new = merged[rank]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(symbols[i - 1] * size + new, NO_MERGE)
            if i < len(ranks):
                ranks[i] = get(new * size + symbols[i + 1], NO_MERGE)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """As for short pieces, with the pairs in a heap; entries whose pair has changed are skipped."""
        get, size, merged, n = self.ranks.get, self.size, self.merged, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = lambda i: get(symbols[i] * size + symbols[after[i]], NO_MERGE) if after[i] < n else NO_MERGE
        heap = [(rank, i) for i in range(n) if (rank := rank_at(i)) < NO_MERGE]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            if symbols[i] < 0 or rank_at(i) != rank:
                continue
            gone = after[i]
            symbols[i], symbols[gone], after[i] = merged[rank], -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and (new := rank_at(at)) < NO_MERGE:
                    heappush(heap, (new, at))
        return [x for x in symbols if x >= 0]


def compile_lexicon(words: dict[bytes, bytes]) -> np.ndarray:
    """The minimal acyclic transducer of ``words`` and their packed ids, as one array of 32-bit integers.

    Words are added in sorted order.  Once no later word can pass through a
    state, it is merged with an equal state met before, so endings are shared.
    The array holds the numbers of edges and words, then for each edge, sorted,
    ``state * 256 + byte``, its target (twice the state, plus one if words end
    there) and its output, then where each word's ids begin, then all ids.
    """
    met: dict[tuple, int] = {}
    states: list[tuple] = []  # (words from here on, ends here, edges)

    def settled(node: list) -> int:
        """The number of the state equal to ``node``, whose targets are settled."""
        key = (node[0], tuple(node[1].items()))
        if key not in met:
            met[key] = len(states)
            states.append((node[0] + sum(states[x][0] for x in node[1].values()), *key))
        return met[key]

    def settle(path: list, depth: int) -> None:
        while len(path) > depth + 1:
            byte, node = path.pop()
            path[-1][1][1][byte] = settled(node)

    path, last, ordered = [(0, [False, {}])], b"", sorted(words)
    for word in ordered:
        shared = len(os.path.commonprefix([word, last]))
        settle(path, shared)
        path += [(byte, [False, {}]) for byte in word[shared:]]
        path[-1][1][0] = True
        last = word
    settle(path, 0)
    root = settled(path[0][1])
    edges = []
    for state, (_, ends, after) in enumerate(states):
        passed = int(ends)
        for byte, target in after:
            edges.append(((root - state) * 256 + byte, (root - target) * 2 + states[target][1], passed))
            passed += states[target][0]
    edges.sort()  # the root was settled last and becomes state 0
    ids = np.frombuffer(b"".join([words[word] for word in ordered]), np.int32)
    starts = np.cumsum([0, *(len(words[word]) // 4 for word in ordered)])
    columns = np.array(edges, np.int32).reshape(-1, 3).T.ravel()
    return np.concatenate([[len(edges), len(words)], columns, starts, ids]).astype(np.int32)


class Lexicon:
    """A compiled lexicon; ``flat`` may be an array in memory or a mapped file."""

    def __init__(self, flat: np.ndarray):
        n_edges, n_words = flat[:2].tolist()
        self.edges, self.targets, self.outputs = flat[2 : 2 + 3 * n_edges].reshape(3, n_edges)
        self.starts = flat[2 + 3 * n_edges :][: n_words + 1]
        self.ids = flat[3 + 3 * n_edges + n_words :]

    def numbers(self, content: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1; a word is ``sizes`` bytes of ``content`` from ``starts`` on."""
        found = np.full(len(starts), -1, np.int64)
        alive = np.flatnonzero((sizes > 0) & (sizes <= LONGEST_WORD))
        at, left = starts[alive].astype(np.int64), sizes[alive].astype(np.int64)
        state, number = np.zeros(len(alive), np.int32), np.zeros(len(alive), np.int32)
        while len(alive) and len(self.edges):
            wanted = (state << 8) | content[at]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            passes = self.edges[edge] == wanted
            edge, alive, at, left = edge[passes], alive[passes], at[passes] + 1, left[passes] - 1
            number, target = number[passes] + self.outputs[edge], self.targets[edge]
            ended = (left == 0) & (target & 1 == 1)
            found[alive[ended]] = number[ended]
            on = left > 0
            alive, at, left, number, state = alive[on], at[on], left[on], number[on], target[on] >> 1
        return found


def parts_of(texts: pa.StringArray, size: int = TEXT_BYTES) -> list[pa.StringArray]:
    """``texts`` in runs of about ``size`` bytes, none of them cut."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """A lexicon and the exact merging of what it lacks."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text."""
        return pa.concat_arrays([self._encode(part) for part in parts_of(pc.fill_null(texts, ""))])

    def _encode(self, texts: pa.StringArray) -> pa.ListArray:
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        return lists_of(*self._distinct(chunks.dictionary), chunks.indices.to_numpy(), pc.list_value_length(split).to_numpy())

    def _distinct(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of all ``words``, and where each word's begin and how many they are."""
        lexicon, encode = self.lexicon, self.bpe.encode
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int32)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
        content = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        number = lexicon.numbers(content, offsets[:-1], np.diff(offsets))
        first, size = lexicon.starts[number], lexicon.starts[number + 1] - lexicon.starts[number]
        unseen = np.flatnonzero(number < 0)
        own = [encode(word) for word in words.take(pa.array(unseen)).to_pylist()]
        size[unseen] = [len(x) // 4 for x in own]
        first[unseen] = len(lexicon.ids) + np.cumsum(size[unseen]) - size[unseen]
        return np.concatenate([lexicon.ids, np.frombuffer(b"".join(own), np.int32)]), first, size


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file, a vocabulary of fixed size, on the driver and share it with every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: the white-space separated words of all texts, up to ``LONGEST_WORD`` bytes, and how often each occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in parts_of(batch.column(0)):
                words = pc.ascii_split_whitespace(texts).flatten()
                size = pc.binary_length(words)
                words = words.filter(pc.and_(pc.greater(size, 0), pc.less_equal(size, LONGEST_WORD)))
                found = pc.value_counts(words)
                yield pa.record_batch([found.field(0), found.field(1)], ["word", "n"])

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer: Broadcast, words: int = LEXICON_WORDS, text_col: str = "text") -> str:
    """Compile up to ``words`` of the most frequent words of ``docs`` and hand the file to every executor; returns its name.

    Words of equal frequency are taken together or not at all, so only the
    words taken reach the driver.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lexicon")
    count_words(docs, text_col).where("n > 1").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    taken, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        taken += row["count"]
        if taken > words:
            break
        least = row.n
    frequent = counts.where(F.col("n") >= least).collect() if least else []
    bpe = WordBpe(tokenizer.value)
    flat = compile_lexicon({row.word.encode(): bpe.encode(row.word) for row in frequent})
    name = folder.rsplit("/", 1)[-1]
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(path)
    out.write(flat.tobytes())
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_encoders: dict[tuple[int, str], Encoder] = {}
_models: dict[int, WordBpe] = {}


def _model(content: bytes) -> WordBpe:
    """This worker's tokenizer, built once and kept between tasks."""
    key = hash(content)
    if key not in _models:
        _models.clear()
        _models[key] = WordBpe(content)
    return _models[key]


def _encoder(content: bytes, name: str) -> Encoder:
    key = (hash(content), name)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(_model(content), Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r")))
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer: Broadcast, lexicon: str, text_col: str = "text",
                     ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col``, replacing a column of that name."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer.value, lexicon)
        for batch in batches:
            yield encoder.encode(batch)
            pa.default_memory_pool().release_unused()

    return docs.withColumn(ids_col, encode(text_col))


def decode_documents(docs: DataFrame, tokenizer: Broadcast, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the tokens of each id list, joined by spaces, in ``text_col``, replacing a column of that name.

    The tokenizer file names no decoder, so tokens stay as they are in the vocabulary, word ends included.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _model(tokenizer.value).tokens
        for batch in batches:
            part = batch.offsets.to_numpy() // DECODED_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(part[1:])) + 1).tolist(), len(batch)]
            lists = [batch[a:b] for a, b in zip(cuts, cuts[1:])]
            joined = (pa.ListArray.from_arrays(pc.subtract(x.offsets, x.offsets[0]), tokens.take(x.flatten())) for x in lists)
            yield pa.concat_arrays([pc.binary_join(x, " ") for x in joined])
            pa.default_memory_pool().release_unused()

    return docs.withColumn(text_col, decode(ids_col))
