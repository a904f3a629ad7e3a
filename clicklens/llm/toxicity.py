"""Toxicity scores from a word model that is indifferent to who is mentioned.

A logistic model over the set of a text's words, lower-cased and hashed. For every labelled text that
mentions a group of people, training also makes a counterfactual copy, in which the
mention is replaced by another term of the same list, and penalises the
squared difference between both scores. A neutral mention of a group that
toxic texts often name then cannot raise a score by itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import held_out, map_batches, training_sample
from clicklens.llm.words import blocks, hash_words, text_buffers

#: Terms that may stand for each other in a counterfactual text, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "african", "european"),
    ("immigrants", "refugees", "natives", "tourists"),
)

HASH_BITS = 20

_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class WordModel:
    """Words with a weight, as sorted hashes; others count nothing."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text; null and empty texts get that of no words."""
        raw, ends = text_buffers(texts)
        sums = np.full(len(texts), self.bias)
        for a, b in blocks(ends):
            texts_of, words = word_sets(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a], self.words)
            sums[a:b] += np.bincount(texts_of, self.weights[np.searchsorted(self.words, words)], b - a)
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def word_sets(raw: np.ndarray, ends: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) for each distinct word of each text, or those of `known`."""
    hashes, counts = hash_words(_LOWER[raw], ends, _LETTERS)
    words = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    texts = np.repeat(np.arange(len(ends) - 1), np.diff(counts))
    if known is not None:
        hit = np.zeros(1 << HASH_BITS, bool)
        hit[known] = True
        texts, words = texts[hit[words]], words[hit[words]]
    both = np.unique(texts << HASH_BITS | words)
    return both >> HASH_BITS, both & (1 << HASH_BITS) - 1


def swap_identities(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of its group."""
    after = {a: b for g in groups for a, b in zip(g, (*g[1:], g[0]))}
    if not after:
        return text
    return re.sub(rf"\b(?:{'|'.join(map(re.escape, after))})\b", lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)


def train(
    texts: list[str], labels: list[int], groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    penalty: float = 1.0, least_contrast: float = 4.0, epochs: int = 30, shrink: float = 0.002,
    share: float | None = None,
) -> WordModel:
    """Fits the weights by proximal gradient steps. Only words whose share of toxic texts differs
    from that of other texts by `least_contrast` standard errors get one; `shrink` pulls weak
    ones to zero. `share` is that of toxic texts among all from which these were drawn (default:
    as here); both label values get the weight that they have there. Without labels the score is 0
    for every text, with one label value close to it."""
    if not texts:
        return WordModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    swapped = [(k, s) for k, t in enumerate(texts) if (s := swap_identities(t, groups)) != t]
    raw, ends = text_buffers(pa.array([*texts, *(s for _, s in swapped)]))
    found = [(a, *word_sets(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])) for a, b in blocks(ends)]
    rows, words = (np.concatenate(c) for c in ([a + of for a, of, _ in found], [w for _, _, w in found]))
    n, y = len(texts), np.array(labels, float)
    known, column = np.unique(words, return_inverse=True)
    own = rows < n
    seen = np.array([np.bincount(column[own & (np.append(y, np.zeros(len(swapped)))[rows] == v)], minlength=len(known)) for v in (0, 1)])
    of = np.maximum([[n - y.sum()], [y.sum()]], 1)
    common = seen.sum(0) / n
    contrast = np.abs(np.diff(seen / of, axis=0)[0]) / np.sqrt(np.maximum(common * (1 - common), 1 / n**2) * (1 / of).sum())
    drawn = y.mean()
    balance = np.ones(n) if share is None or drawn in (0, 1) else np.where(y == 1, share / drawn, (1 - share) / (1 - drawn))
    used = np.isin(column, np.flatnonzero(contrast >= least_contrast))
    rows, (known, column) = rows[used], np.unique(words[used], return_inverse=True)
    original = np.array([k for k, _ in swapped], int)
    weights, total, bias, bias_total = np.zeros(len(known)), np.full(len(known), 1e-8), 0.0, 1e-8
    order = np.argsort(rows, kind="stable")
    rows, column = rows[order], column[order]
    starts = np.searchsorted(rows, np.arange(n + len(swapped) + 1))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(n), -(-n // 64)):
            pairs = np.flatnonzero(np.isin(original, part))
            chosen = np.concatenate([part, original[pairs], n + pairs])
            sizes = starts[chosen + 1] - starts[chosen]
            at = np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            of = np.repeat(np.arange(len(chosen)), sizes)
            sums = np.bincount(of, weights[column[at]], len(chosen)) + bias
            error = np.zeros(len(chosen))
            error[: len(part)] = (1 / (1 + np.exp(-np.clip(sums[: len(part)], -30, 30))) - y[part]) * balance[part] / len(part)
            if len(pairs):
                apart = penalty * 2 * (sums[len(part) : len(part) + len(pairs)] - sums[len(part) + len(pairs) :]) / len(part)
                error[len(part) :] = np.concatenate([apart, -apart])
            gradient = np.bincount(column[at], error[of], len(known))
            total += gradient**2
            step = 0.3 / np.sqrt(total)
            weights -= step * gradient
            weights = np.sign(weights) * np.maximum(np.abs(weights) - np.minimum(step, 1) * shrink, 0)
            bias_total += error.sum() ** 2
            bias -= 0.3 / np.sqrt(bias_total) * error.sum()
    kept = weights != 0
    return WordModel(known[kept], weights[kept], float(bias))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> WordModel:
    """A model of labels.toxic from at most about `rows` documents of either value.

    Both values weigh as much as among all labels that may be learned from, so
    that a score means the same for small and large tables."""
    sample = training_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), rows)
    share = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0]
    return train(*sample, share=share)


def score(docs: DataFrame, model: WordModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `threshold` on) for every
    row of docs (doc_id, text). Other columns are not read."""

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(batch.column(2))
        columns = [*batch.columns[:2], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return map_batches(rows, one_batch, "doc_id long, held_out boolean, score double, predicted int")
