"""Probability of texts under a language model that mixes several context models.

**Words as bits.** The hash of a word, cut to ten bits, is its code. A text is predicted bit
by bit; the words that share a code then share its probability by their counts.

**Predictors.** For the code's next bit there is a prediction without context and one for each
of several contexts: each of the last three words, and the last two together. They are counts of
codes in hashed contexts, gathered from all training texts.

**Mixing.** Predictions are added up in the logistic domain with weights that a gate (which bit it is, how
many words came before) selects. The weights are learned online from all training words, each with
its own counts taken out: every task goes over its texts once, a few thousand words at a time, and what the tasks
found is added up. A last table corrects the result where it was too sure or not sure enough.

Word counts grow with the vocabulary and are joined, not broadcast, but for
the most frequent words, whose number is bounded. So no key of the join is frequent. The number of
hashed contexts grows with the square root of the text up to `MOST_CONTEXT_BITS`, which bounds what a worker holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.tables import map_batches
from clicklens.llm.words import blocks, hash_words, mix, text_buffers

CODE_BITS = 10
CODES = 1 << CODE_BITS
CONTEXTS = 4
MOST_CONTEXT_BITS = 11
#: Places in a text that have weights of their own: first, second, third and later words.
PLACES = 4
#: Words whose counts are broadcast.
FREQUENT_WORDS = 1 << 19
#: Added to every word's count, and once for all unknown words.
SMOOTHING = 0.1

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_CORRECTED = np.linspace(-8, 8, 33)
#: Weights before anything is learned.
_START = np.array([1.0] + [0.5] * CONTEXTS)
#: Words for one step of learning: few enough to stay in a core's cache.
STEP_WORDS = 8192


def held_out(doc_id: Column) -> Column:
    """True for the tenth of ids that is not learned from: 10 divides crc32 of the
    id as text. Rows without an id count as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(True))


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first text's position, the word hashes of all, each text ended by
    a zero, and the positions at which the texts begin."""
    raw, ends = text_buffers(texts)
    for a, b in blocks(ends):
        hashes, begins = hash_words(_LOWER[raw[ends[a] : ends[b]]], ends[a : b + 1] - ends[a])
        yield a, np.insert(hashes, begins[1:], 0), begins + np.arange(len(begins))


def codes(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def contexts(words: np.ndarray, begins: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed contexts of each word as rows, and its place from 0 to PLACES - 1."""
    place = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
    before = np.zeros((3, len(words)), np.uint64)
    for k in range(1, 4):
        before[k - 1, k:] = np.where(place[k:] >= k, words[: len(words) - k], 1) if len(words) > k else 0
        before[k - 1, : min(k, len(words))] = 1
    keys = [*before, mix(before[0]) + before[1]]
    rows = [mix(key + np.uint64(k)) >> np.uint64(64 - bits) for k, key in enumerate(keys)]
    return np.stack(rows).astype(np.int64), np.minimum(place, PLACES - 1)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, seen): how often each hashed word occurs in the training texts and in all."""

    def tally(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))]
        learned = ~batch.column(0).to_numpy(zero_copy_only=False)
        for first, words, begins in tokens(batch.column(1)):
            own, which = np.unique(words, return_inverse=True)
            train = np.repeat(learned[first : first + len(begins) - 1], np.diff(begins))
            found.append((own, np.bincount(which, train, len(own)), np.bincount(which, minlength=len(own))))
        words, n, seen = map(np.concatenate, zip(*found))
        own, which = np.unique(words, return_inverse=True)
        columns = [own.view(np.int64), *(np.bincount(which, x, len(own)).astype(np.int64) for x in (n, seen))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "seen"])

    counts = map_batches(docs.select(held_out(F.col("doc_id")).alias("held_out"), "text"), tally, "word long, n long, seen long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def count_codes(docs: DataFrame, bits: int) -> np.ndarray:
    """How often each code follows each hashed context in `docs`: CONTEXTS x 2^bits x CODES.

    A task counts in arrays of that size. They are added up in rows, one for the codes that follow one context."""
    size = 1 << bits + CODE_BITS

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, size), np.int32)
        waiting: list[np.ndarray] = []

        def settle() -> None:
            for k in range(CONTEXTS if waiting else 0):
                total[k] += np.bincount(np.concatenate([w[k] for w in waiting]), minlength=size).astype(np.int32)
            waiting.clear()

        for batch in batches:
            for _, words, begins in tokens(batch.column(0)):
                waiting.append((contexts(words, begins, bits)[0] << CODE_BITS | codes(words)).astype(np.int32))
                if sum(w.shape[1] for w in waiting) > size // 4:
                    settle()
        settle()
        yield from packed(total.reshape(-1, CODES))

    def packed(rows: np.ndarray, names: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        some = np.flatnonzero(rows.any(1))
        for part in np.array_split(some, -(-len(some) // 1024)) if len(some) else []:
            own = part if names is None else names[part]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array([r.tobytes() for r in rows[part]])], ["context", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for context, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(counts.as_buffer(), np.int32)
                totals[context] = totals[context] + own if context in totals else own.astype(np.int64)
        yield from packed(np.array([*totals.values()]).reshape(-1, CODES), np.array([*totals]))

    schema = "context int, counts binary"
    found = docs.select("text").mapInArrow(tally, schema).repartition("context").mapInArrow(add, schema).toArrow()
    out = np.zeros((CONTEXTS << bits, CODES), np.float32)
    for context, counts in zip(found.column("context").to_pylist(), found.column("counts")):
        out[context] = np.frombuffer(counts.as_buffer(), np.int64)
    return out.reshape(CONTEXTS, 1 << bits, CODES)


def nodes(counts: np.ndarray) -> np.ndarray:
    """Sums over the codes below each node of the binary tree of codes: node 1 is the root, the
    children of k are 2k and 2k + 1, and the last half are the codes themselves."""
    tree = np.zeros((*counts.shape[:-1], 2 * counts.shape[-1]), np.float32)
    tree[..., counts.shape[-1] :] = counts
    for level in reversed(range(CODE_BITS)):
        below = tree[..., 2 << level : 4 << level]
        tree[..., 1 << level : 2 << level] = below[..., ::2] + below[..., 1::2]
    return tree


def evidence(zeros: np.ndarray, ones: np.ndarray, chance: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """What counts in a context add to the log odds of `chance`, the probability without context."""
    plain = np.log(chance / (1 - chance))
    return np.log((ones + prior * chance) / (zeros + prior * (1 - chance))) - plain


@dataclass(frozen=True)
class BitMixer:
    """Log odds of each node's next bit without context, what each context adds to them,
    weights for each level and place, and corrections for each level."""

    bits: int
    plain: np.ndarray
    added: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def log10(self, rows: np.ndarray, code: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The log10 probability of each code in its contexts."""
        total = np.zeros(len(code), np.float32)
        for level in range(CODE_BITS):
            node = 1 << level | code >> CODE_BITS - level
            bit = code >> CODE_BITS - 1 - level & 1
            weights = self.weights[level, place].T
            odds = weights[0] * self.plain[node]
            for k, row in enumerate(rows):
                odds += weights[k + 1] * self.added[k, row << CODE_BITS | node]
            odds += self.corrections[level][np.rint(np.clip(odds, -8, 8) * 2 + 16).astype(np.int64)]
            total += np.log1p(np.exp(np.where(bit == 1, -odds, odds)))
        return total / -np.log(10)


class WeightLearner:
    """Gathers from words what the weights and corrections of a :class:`BitMixer` follow from.

    For each level and place the log likelihood of the weights is a sum over words. It is kept as a parabola: each
    step adds that of its words, taken at the weights which all earlier steps lead to. Parabolas of
    different words add up, and so do the corrections' counts, wherever the words were read."""

    def __init__(self, plain: np.ndarray, left_out: np.ndarray):
        self.plain, self.left_out = plain, left_out
        self.curve = np.zeros((CODE_BITS, PLACES, CONTEXTS + 1, CONTEXTS + 1))
        self.pull = np.zeros((CODE_BITS, PLACES, CONTEXTS + 1))
        #: Words, ones among the predicted bits and the sum of their probabilities, by the predicted log odds.
        self.seen = np.zeros((3, CODE_BITS, len(_CORRECTED)))

    def sums(self) -> list[np.ndarray]:
        return [self.curve, self.pull, self.seen]

    def add(self, rows: np.ndarray, code: np.ndarray, place: np.ndarray) -> None:
        """Learns from words given by their contexts, codes and places."""
        for p in range(PLACES):
            own = np.flatnonzero(place == p)
            for at in range(0, len(own), STEP_WORDS):
                part = own[at : at + STEP_WORDS]
                self._step([row[part] * (2 * CODES) for row in rows], code[part], p)

    def _step(self, rows: list[np.ndarray], code: np.ndarray, p: int) -> None:
        x = np.empty((CONTEXTS + 1, len(code)), np.float32)
        for level in range(CODE_BITS):
            child = 2 << level | code >> CODE_BITS - 1 - level
            bit = (child & 1).astype(np.float32)
            x[0] = self.plain[child >> 1]
            for k, row in enumerate(rows):
                x[k + 1] = self.left_out[k].take(row + child)
            curve, pull = self.curve[level, p], self.pull[level, p]
            # The first words are gone over several times, until their own weights have settled.
            weights = _best_weights(curve, pull)
            for _ in range(0 if curve.any() else 4):
                weights = _best_weights(*_parabola(x, bit, weights)[2:])
            odds, chance, more_curve, more_pull = _parabola(x, bit, weights)
            curve += more_curve
            pull += more_pull
            spot = np.rint(np.clip(odds, -8, 8) * 2 + 16).astype(np.int64)
            for total, amount in zip(self.seen, (None, bit, chance)):
                total[level] += np.bincount(spot, amount, len(_CORRECTED))


def _parabola(x: np.ndarray, bit: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Predicted log odds and chances of the bits, and the parabola that touches their log likelihood at ``weights``."""
    odds = weights.astype(np.float32) @ x
    chance = 1 / (1 + np.exp(-odds))
    curve = ((x * (chance * (1 - chance))) @ x.T).astype(np.float64)
    return odds, chance, curve, curve @ weights + x @ (bit - chance)


def _best_weights(curve: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Where the parabolas have their top; without many words it stays near the start."""
    return np.linalg.solve(curve + np.eye(CONTEXTS + 1), (pull + _START)[..., None])[..., 0]


def learn_words(docs: DataFrame, learner: WeightLearner, bits: int) -> WeightLearner:
    """``learner`` after all words of ``docs``: each task learns from its own texts, and the sums are added up."""
    names = ["at", "amount"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WeightLearner(learner.plain, learner.left_out)
        for batch in batches:
            for _, words, begins in tokens(batch.column(0)):
                rows, place = contexts(words, begins, bits)
                own.add(rows, codes(words), place)
        amounts = np.concatenate([total.ravel() for total in own.sums()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(amounts), dtype=np.int32)), pa.array(amounts)], names)

    found = docs.select("text").mapInArrow(learn, "at int, amount double").groupBy("at").agg(F.sum("amount").alias("amount")).toArrow()
    amounts = np.zeros(sum(total.size for total in learner.sums()))
    amounts[found.column("at").to_numpy()] = found.column("amount").to_numpy()
    for total in learner.sums():
        total += amounts[: total.size].reshape(total.shape)
        amounts = amounts[total.size :]
    return learner


def fit_mixer(counts: np.ndarray, words: DataFrame | tuple[np.ndarray, np.ndarray, np.ndarray], bits: int) -> BitMixer:
    """Learns weights and corrections from all ``words``, each as if it were not in the counts. They are
    those of a frame's texts, or given by their contexts, codes and places."""
    trees = nodes(counts)
    whole = trees[0].sum(0)
    inner = np.arange(1, CODES)
    chance = np.full(CODES, 0.5, np.float32)
    chance[1:] = (whole[2 * inner + 1] + 0.5) / (whole[inner] + 1)
    plain = np.log(chance / (1 - chance)).astype(np.float32)
    added = np.zeros((CONTEXTS, 1 << bits, CODES), np.float16)
    # What a context adds for a word that goes on to each node, without that word.
    left_out = np.zeros((CONTEXTS, 1 << bits, 2 * CODES), np.float16)
    for k, tree in enumerate(trees):
        zeros, ones = tree[:, 2::2], tree[:, 3::2]
        added[k, :, 1:] = evidence(zeros, ones, chance[1:])
        left_out[k, :, 2::2] = evidence(np.maximum(zeros - 1, 0), ones, chance[1:])
        left_out[k, :, 3::2] = evidence(zeros, np.maximum(ones - 1, 0), chance[1:])
    del trees
    learner = WeightLearner(plain, left_out.reshape(CONTEXTS, -1))
    if isinstance(words, DataFrame):
        learn_words(words, learner, bits)
    else:
        learner.add(*words)
    number, ones, hoped = learner.seen
    up, down = 50 * _odds(1), 50 * _odds(-1)
    corrections = np.log((ones + up) / (hoped + up)) - np.log((number - ones + down) / (number - hoped + down))
    weights = _best_weights(learner.curve, learner.pull)
    return BitMixer(bits, plain, added.reshape(CONTEXTS, -1), weights.astype(np.float32), corrections.astype(np.float32))


def _odds(sign: int) -> np.ndarray:
    return 1 / (1 + np.exp(-sign * _CORRECTED))


def score_texts(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Learns from the rows of docs (doc_id, text) that are not held out, and scores all.

    Words are lower-cased (A-Z) runs of characters other than white space; an end follows each text
    and counts as a word. Returns doc_id, held_out, n_tokens, n_known (words that occur in training texts),
    train_tokens, base_score (log10 probability by smoothed word counts alone), score (log10 probability by the
    mixed model) and bits_per_byte (the same in bits for each byte of the text; null for empty texts).

    All unknown words count as one word, for both scores. A null text is an empty one. Repeated rows stay. Rows
    without doc_id are scored but not learned from. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    training = docs.where(~held_out(F.col("doc_id")))
    counts = materialize(count_words(docs))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("words")).first()
    bits = int(np.clip(round(np.log2(size.n + 1) / 2), 2, MOST_CONTEXT_BITS))
    mixer = fit_mixer(count_codes(training, bits), training, bits)
    # The words of a code share its probability by their smoothed counts.
    shares = np.full(CODES, SMOOTHING)
    code = F.shiftrightunsigned("word", 64 - CODE_BITS).alias("code")
    for r in counts.where("n > 0").groupBy(code).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        shares[r.code] += r.n + SMOOTHING * r.words
    # Words by the power of two below their count, most frequent first, as far as they may be broadcast.
    powers = counts.groupBy(F.floor(F.log2("seen")).alias("power")).agg(F.count("*").alias("words")).orderBy(F.desc("power")).collect()
    fit = int((np.cumsum([p.words for p in powers]) <= frequent_words).sum())
    least = 2 ** powers[fit - 1].power if fit else None
    known = counts.where(F.col("seen") >= least if fit else F.lit(False)).select("word", "n").toArrow()
    frequent = known.column("word").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, numbers = np.append(frequent[order], np.uint64(2**64 - 1)), np.append(known.column("n").to_numpy()[order], 0)
    schema = (
        "row long, doc_id long, held_out boolean, n_tokens long, bytes long, known long, logs double, model double, word long, n long"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(text_buffers(batch.column(3))[1])
            for first, words, begins in tokens(batch.column(3)):
                texts = len(begins) - 1
                rows, place = contexts(words, begins, mixer.bits)
                own = codes(words)
                model = np.add.reduceat(mixer.log10(rows, own, place) - np.log10(shares[own]), begins[:-1])
                at = np.searchsorted(frequent, words)
                hit = (frequent[at] == words) & (at < len(frequent) - 1)
                n = numbers[at]
                logs = np.add.reduceat(np.where(hit, np.log10(n + SMOOTHING), 0), begins[:-1])
                heads = [c.slice(first, texts) for c in batch.columns[:3]]
                heads += [np.diff(begins), lengths[first : first + texts], np.add.reduceat((hit & (n > 0)).astype(np.int64), begins[:-1]), logs, model]
                yield pa.RecordBatch.from_arrays([*map(pa.array, heads), *[pa.nulls(texts, pa.int64())] * 2], names)
                rare = np.flatnonzero(~hit)
                if len(rare):
                    text = np.searchsorted(begins, rare, "right") - 1
                    pairs, n = np.unique(np.stack([text, words[rare].view(np.int64)]), axis=1, return_counts=True)
                    columns = [batch.column(0).take(pa.array(first + pairs[0]))]
                    types = (pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.float64(), pa.float64())
                    columns += [pa.nulls(len(n), t) for t in types] + [pa.array(pairs[1]), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    found = materialize(rows.mapInArrow(score, schema))
    rare = found.where("word IS NOT NULL").select("row", "word", F.col("n").alias("times")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + SMOOTHING)).alias("rare_logs"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known")
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    every = float(np.log10(size.n + SMOOTHING * (size.words + 1)))
    score_column = F.col("model") + logs
    return found.where("word IS NULL").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * every).alias("base_score"),
        score_column.alias("score"),
        (-score_column / float(np.log10(2)) / F.nullif(F.col("bytes"), F.lit(0))).alias("bits_per_byte"),
    )
