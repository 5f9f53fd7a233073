"""A text-quality classifier that reads bytes: a small convolutional network in numpy.

Every byte is looked up as a short vector, learned filters slide over the text,
their responses are averaged within overlapping chunks that together cover the
whole document, and each filter's strongest chunk counts.  One weighted sum of
these maxima gives the probability that a text is good.  Language, source or
document id are no inputs, so the score depends on the text alone.

The network is fitted on the driver to a bounded sample of labelled texts and
then shared with the tasks that score the corpus; it has a few thousand
weights.  Sample, start and order are fixed, so equal input gives equal scores.

A null or empty text is scored like any other, as one chunk of padding.  Labels
other than 0 and 1 are ignored, and so is the order of repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts per class in the training sample, and the most bytes of one of them.
SAMPLE_PER_CLASS = 1500
SAMPLE_TEXT_BYTES = 65_536

#: From this score on a text counts as good.
GOOD_FROM = 0.7

#: Bytes of a long text that are convolved at once.
SEGMENT_BYTES = 1 << 18


class ByteConvNet:
    """``vector`` numbers per byte, ``filters`` of ``width`` bytes every ``stride`` bytes, chunks of ``chunk`` steps."""

    def __init__(self, vector: int = 8, width: int = 8, stride: int = 4, filters: int = 32, chunk: int = 32, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vector, self.width, self.stride, self.chunk = vector, width, stride, chunk
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "vectors": draw(0.5, 256, vector),
            "filters": draw((width * vector) ** -0.5, width * vector, filters),
            "offsets": np.zeros(filters, np.float32),
            "out": draw(0.3, filters),
            "bias": np.zeros(1, np.float32),
        }

    def chunks(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Byte windows, filter responses, where the chunks start, and the mean response in each chunk."""
        data = np.frombuffer(raw, np.uint8)
        short = self.stride * (self.chunk - 1) + self.width - len(data)
        if short > 0:
            data = np.pad(data, (0, short))
        windows = np.lib.stride_tricks.sliding_window_view(data, self.width)[:: self.stride]
        inputs = self.weights["vectors"][windows].reshape(len(windows), -1)
        response = np.maximum(inputs @ self.weights["filters"] + self.weights["offsets"], 0)
        last = len(response) - self.chunk
        starts = np.append(np.arange(0, last, self.chunk // 2), last)
        total = np.concatenate((np.zeros((1, response.shape[1])), np.cumsum(response, 0, dtype=np.float64)))
        means = (total[starts + self.chunk] - total[starts]) / self.chunk
        return windows, response, starts, means

    def score(self, text: str) -> float:
        """The probability that ``text`` is good."""
        raw = text.encode()
        overlap = self.stride * self.chunk + self.width
        strongest = np.max(
            [self.chunks(raw[at : at + SEGMENT_BYTES + overlap])[3].max(0) for at in range(0, max(len(raw), 1), SEGMENT_BYTES)],
            axis=0,
        )
        return float(self._probability(strongest))

    def _probability(self, strongest: np.ndarray) -> float:
        z = float(strongest @ self.weights["out"]) + float(self.weights["bias"][0])
        return 1 / (1 + np.exp(-min(max(z, -30), 30)))

    def fit(self, texts: list[str], labels: list[int], epochs: int = 8, batch: int = 16, rate: float = 3e-3) -> ByteConvNet:
        """Adam on the log loss, both classes weighing the same."""
        rng = np.random.default_rng(1)
        raws = [text.encode() for text in texts]
        share = np.mean(labels) if labels else 0.5
        weight = (0.5 / max(1 - share, 1e-3), 0.5 / max(share, 1e-3))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(raws))
            for at in range(0, len(order), batch):
                slope = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for i in order[at : at + batch]:
                    self._add_slope(slope, raws[i], labels[i], weight[labels[i]])
                step += 1
                now = rate * (1 - epoch / epochs)
                for k, g in slope.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-6)
        return self

    def _add_slope(self, slope: dict[str, np.ndarray], raw: bytes, label: int, weight: float) -> None:
        """Add one text's gradient; only the windows of each filter's strongest chunk have any."""
        windows, response, starts, means = self.chunks(raw)
        best = means.argmax(0)
        filters = np.arange(len(best))
        strongest = means[best, filters].astype(np.float32)
        error = np.float32((self._probability(strongest) - label) * weight)
        slope["out"] += error * strongest
        slope["bias"] += error
        rows = (starts[best][:, None] + np.arange(self.chunk)).ravel()
        column = np.repeat(filters, self.chunk)
        active = (response[rows, column] > 0) * (error * self.weights["out"] / self.chunk)[column]
        slope["offsets"] += active.reshape(-1, self.chunk).sum(1)
        seen = windows[rows]
        inputs = self.weights["vectors"][seen].reshape(len(filters), self.chunk, -1)
        slope["filters"] += np.einsum("fc,fci->if", active.reshape(-1, self.chunk), inputs)
        back = (active[:, None] * self.weights["filters"].T[column]).reshape(-1, self.vector)
        cells = seen.reshape(-1, 1).astype(np.int64) * self.vector + np.arange(self.vector)
        slope["vectors"] += np.bincount(cells.ravel(), back.ravel(), 256 * self.vector).reshape(256, -1).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for testing: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          per_class: int = SAMPLE_PER_CLASS) -> ByteConvNet:
    """A network fitted to at most ``per_class`` good and bad texts, drawn by hash from ids that are not held out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where(F.col("id").isNotNull() & ~held_out(F.col("id"))).distinct()
    order = [F.xxhash64("id"), F.col("id")]
    sample = [known.where(F.col("label") == label).orderBy(*order).limit(per_class) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    rows = texts.join(F.broadcast(sample[0].unionByName(sample[1])), "id").select("id", "text", "label").collect()
    rows = sorted(set(map(tuple, rows)))
    return ByteConvNet().fit([text for _, text, _ in rows], [label for _, _, label in rows])


def scored(docs: DataFrame, model: ByteConvNet, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality score of each text, from 0 to 1, in ``score_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.score(x.as_py() or "") for x in batch], pa.float64())

    # a filter on the score would otherwise work it out a second time
    return docs.withColumn(score_col, score.asNondeterministic()(F.col(text_col)))


def keep_good(docs: DataFrame, model: ByteConvNet, text_col: str = "text", good_from: float = GOOD_FROM) -> DataFrame:
    """The documents whose score is at least ``good_from``."""
    return scored(docs, model, text_col, "_score").where(F.col("_score") >= good_from).drop("_score")
