"""Text quality scores from a small convolutional network over bytes.

Learned filters slide over overlapping chunks that cover the whole text. The
largest response of each filter in a chunk, averaged over the chunks, feeds a logistic output.
Text length therefore does not matter, and a long text is judged by all of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import held_out, map_batches, training_sample
from clicklens.llm.words import blocks, text_buffers

#: Bytes that a filter sees, and by which chunks overlap, so that none is missed.
WIDTH = 6
CHUNK = 256
FILTERS = 8


def chunks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each chunk and its text. Chunks begin every CHUNK - WIDTH + 1
    bytes and end with their text; a text shorter than a filter has none."""
    places = np.maximum(np.diff(ends) - WIDTH + 1, 0)
    counts = -(-places // (CHUNK - WIDTH + 1))
    texts = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return ends[texts] + number * (CHUNK - WIDTH + 1), texts


@dataclass(frozen=True)
class ByteNetwork:
    #: Weight of each byte value at each place of each filter: WIDTH x 256 x FILTERS.
    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def peaks(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, the chunks' first bytes and texts."""
        first, texts = chunks(ends)
        if not len(first):
            return np.zeros((0, self.filters.shape[2]), np.float32), first, texts
        places = len(raw) - WIDTH + 1
        response = self.filters[0][raw[:places]]
        for k in range(1, WIDTH):
            response += self.filters[k][raw[k : k + places]]
        last = np.minimum(first + CHUNK - WIDTH + 1, ends[texts + 1] - WIDTH + 1)
        bounds = np.stack([first, last], 1).ravel()
        if bounds[-1] == places:
            bounds = bounds[:-1]
        return np.maximum.reduceat(response, bounds)[::2], first, texts

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text; null, empty and shorter ones than a filter get 0."""
        raw, ends = text_buffers(texts)
        out = np.zeros(len(texts))
        for a, b in blocks(ends):
            peaks, _, of = self.peaks(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
            if len(of):
                begin = np.flatnonzero(np.diff(of, prepend=-1))
                mean = np.add.reduceat(np.tanh(peaks), begin, dtype=np.float64) / np.diff(np.append(begin, len(of)))[:, None]
                out[a + of[begin]] = 1 / (1 + np.exp(-np.clip(mean @ self.weights + self.bias, -30, 30)))
        return out


def strongest(filters: np.ndarray, raw: np.ndarray, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and filter the byte place of the largest response and the
    response after tanh. `ends` are those of the chunks' texts."""
    places, peaks = np.zeros((len(first), FILTERS), np.int64), np.zeros((len(first), FILTERS), np.float32)
    for a in range(0, len(first), 1024):
        some = slice(a, a + 1024)
        # Short chunks repeat their last place, which does not change the largest response.
        at = np.minimum(first[some, None] + np.arange(CHUNK - WIDTH + 1), ends[some, None] - WIDTH)
        response = filters[0][raw[at]]
        for k in range(1, WIDTH):
            response += filters[k][raw[at + k]]
        best = response.argmax(1)
        places[some] = np.take_along_axis(at, best, 1)
        peaks[some] = np.tanh(np.take_along_axis(response, best[:, None], 1)[:, 0])
    return places, peaks


def train(texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.02) -> ByteNetwork:
    """Fits filters and output together with Adam steps over all chunks of 32 texts. Only
    the byte places that gave a chunk's largest responses receive a gradient."""
    rng = np.random.default_rng(0)
    filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.5, FILTERS), np.zeros(1)
    raw, ends = text_buffers(pa.array(texts, pa.string()))
    first, text_of = chunks(ends)
    # Texts shorter than a filter have no chunk and teach nothing.
    long_enough, begin, held_by = np.unique(text_of, return_index=True, return_counts=True)
    y = np.array(labels, float)[long_enough]
    if not len(y):
        return ByteNetwork(filters, np.zeros(FILTERS), -30.0)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    parameters = [filters, weights, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    turn = 0
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), -(-len(y) // 32)):
            held = held_by[part]
            of = np.repeat(np.arange(len(part)), held)
            chosen = np.concatenate([np.arange(begin[k], begin[k] + held_by[k]) for k in part])
            where, peak = strongest(filters, raw, first[chosen], ends[text_of[chosen] + 1])
            mean = np.zeros((len(part), FILTERS))
            np.add.at(mean, of, peak)
            mean /= held[:, None]
            error = (1 / (1 + np.exp(-np.clip(mean @ weights + bias[0], -30, 30))) - y[part]) * balance[part] / len(part)
            back = (error / held)[of, None] * weights * (1 - peak**2)
            gradient = np.zeros_like(filters)
            for k in range(WIDTH):
                np.add.at(gradient[k], (raw[where + k], np.arange(FILTERS)), back)
            turn += 1
            for value, slope, (m, v) in zip(parameters, (gradient, mean.T @ error, error.sum(keepdims=True)), moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                step = rate * (1 - epoch / epochs) * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
                value -= step.astype(value.dtype)
    return ByteNetwork(filters, weights, float(bias[0]))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> ByteNetwork:
    """A network for labels.quality from at most about `rows` documents of either value.

    Training gives both values the same weight; the output is then moved to
    the odds that they have among all labels that may be learned from."""
    model = train(*training_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), rows))
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("quality")).first()[0]
    odds = 0.0 if share is None else float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    return ByteNetwork(model.filters, model.weights, model.bias + odds)


def score(docs: DataFrame, model: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `threshold` on) for every
    row of docs (doc_id, text). Other columns are not read."""

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(batch.column(2))
        columns = [*batch.columns[:2], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return map_batches(rows, one_batch, "doc_id long, held_out boolean, score double, predicted int")


def of_good_quality(docs: DataFrame, model: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """The rows of docs, with all columns, whose text scores at least `threshold`."""
    where = docs.columns.index("text")

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.scores(batch.column(where)) >= threshold))

    return docs.mapInArrow(lambda batches: map(kept, batches), docs.schema)
