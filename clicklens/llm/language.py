"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the vectors of all its byte pairs and triples; a linear
softmax turns it into a probability for each language. Vectors and softmax
are trained together by stochastic gradient descent. A calibrated bound on
the score marks texts that should rather count as unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import held_out, map_batches, training_sample
from clicklens.llm.words import blocks, text_buffers

UNKNOWN = "und"
HASH_BITS = 15

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def subwords(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs and triples of bytes that begin at each byte, A-Z
    lower-cased, as rows of two, and the text of each. None crosses a text's end."""
    low = _LOWER[raw]
    texts = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    two = low[:-2] << 8 | low[1:-1]
    three = two << 8 | low[2:]
    inside = texts[:-2] == texts[2:]
    found = np.stack([two * np.uint32(2654435761), three * np.uint32(2246822519) + np.uint32(1)], 1)
    return (found >> np.uint32(32 - HASH_BITS))[inside], texts[:-2][inside]


def subword_shares(text: np.ndarray, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of one whole text and the share of each among them, in
    memory that does not grow with the text."""
    counts = np.zeros(1 << HASH_BITS)
    for a in range(0, len(text), block):
        piece = text[a : a + block + 2]
        counts += np.bincount(subwords(piece, np.array([0, len(piece)]))[0].ravel(), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found.astype(np.uint16), (counts[found] / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: For each subword what it adds to each language's logit: its vector times the softmax weights.
    logits: np.ndarray
    bias: np.ndarray
    #: Scores below this are as often wrong as the asked error rate allows.
    reject_below: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position of the likeliest language and its probability, for each text."""
        raw, ends = text_buffers(texts)
        mean = np.zeros((len(texts), len(self.languages)))
        for a, b in blocks(ends):
            grams, of = subwords(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
            if len(of):
                first = np.flatnonzero(np.diff(of, prepend=-1))
                sums = np.add.reduceat(self.logits[grams[:, 0]] + self.logits[grams[:, 1]], first, dtype=np.float64)
                mean[a + of[first]] = sums / (2 * np.diff(np.append(first, len(of))))[:, None]
        odds = softmax(mean + self.bias)
        return odds.argmax(1), odds.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], languages: list[str], size: int = 16, epochs: int = 6, rate: float = 0.5, error_rate: float = 0.01,
) -> LanguageModel:
    """Fits the model on whole texts. A fifth of them is kept aside to find the score below which
    over `error_rate` of the predictions are wrong."""
    names = sorted(set(languages)) or [UNKNOWN]
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (1 << HASH_BITS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(names)), np.float32), np.zeros(len(names), np.float32)
    goal = np.searchsorted(names, languages)
    order = rng.permutation(len(texts))
    aside, own = np.split(order, [len(order) // 5])
    shares = {k: subword_shares(np.frombuffer(texts[k].encode(), np.uint8)) for k in own}
    for epoch in range(epochs if len(names) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(own):
            grams, share = shares[k]
            if len(grams):
                mean = share @ vectors[grams]
                error = softmax(mean @ weights + bias)
                error[goal[k]] -= 1
                back = weights @ error
                weights -= step * np.outer(mean, error)
                bias -= step * 0.1 * error
                vectors[grams] -= np.outer(share, step * 10 * back)
    model = LanguageModel(names, vectors @ weights, bias, 0.0)
    if not len(aside):
        return model
    found, score = model.predict(pa.array([texts[k] for k in aside]))
    rank = np.argsort(-score)
    wrong = np.cumsum(found[rank] != goal[aside][rank]) / np.arange(1, len(rank) + 1)
    right = np.flatnonzero(wrong <= error_rate)
    return LanguageModel(names, model.logits, bias, float(score[rank[right[-1]]]) if len(right) else 1.0)


def learn(docs: DataFrame, rows: int = 1500) -> LanguageModel:
    """A model of docs.lang from at most about `rows` documents of each language."""
    return train(*training_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), rows))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score and rejected for every row of docs (doc_id, text).

    Texts that are null or have no letter get `und` and score 0, and count as rejected. `rejected`
    also marks scores below the model's bound. Other columns are not read."""
    names = pa.array([*model.languages, UNKNOWN])

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, score = model.predict(batch.column(2))
        lettered = pc.fill_null(pc.match_substring_regex(batch.column(2), r"\pL"), False).to_numpy(zero_copy_only=False)
        best, score = np.where(lettered, best, len(names) - 1), np.where(lettered, score, 0.0)
        columns = [*batch.columns[:2], names.take(pa.array(best)), pa.array(score), pa.array(~lettered | (score < model.reject_below))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return map_batches(rows, one_batch, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
