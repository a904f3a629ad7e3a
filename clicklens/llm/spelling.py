"""Spelling variants: words that differ from a much more frequent one by a single letter.

Each word of the vocabulary generates the words that one deleted or replaced letter
would make of it. Nearly all of these do not exist, so they are first looked up in Bloom filters of the
vocabulary, one for each word length, whose blocks are single 64-bit words. Only what
they let pass is shuffled and joined with the vocabulary itself, which removes the
false positives. An inserted letter is a deleted one seen from the other word.

The filters are broadcast. A vocabulary too large for that is looked up in several
rounds, each with the filters of one part of the words, so no round broadcasts more than
`FILTER_WORDS` allows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.tables import map_batches
from clicklens.llm.words import mix

#: Letters that words consist of: A to Z in lower case and Western letters as they are.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

#: Words whose filters are broadcast at a time; 24 bits a word make 96 MB.
FILTER_WORDS = 1 << 25
WORDS_A_BLOCK = 64 / 24
#: Longer words share one filter.
LONGEST = 48

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(doc_id: int | None, text: str, slip_every: int) -> Counter[str]:
    """The words of a text with their numbers. Where `slip_every` divides the crc32 of
    `<doc_id>:<word>`, the word loses one letter; 0 leaves all words as they are."""
    lower: Counter[str] = Counter()
    for run, n in Counter(_RUN.findall(text)).items():
        lower[run.translate(_LOWER)] += n
    if not slip_every:
        return lower
    words: Counter[str] = Counter()
    prefix = f"{'' if doc_id is None else doc_id}:"
    for word, n in lower.items():
        h = zlib.crc32((prefix + word).encode())
        at = h % len(word) if h % slip_every == 0 else len(word)
        words[word[:at] + word[at + 1 :]] += n
    return words


def vocabulary(docs: DataFrame, least_letters: int = 7, least_n: int = 2, slip_every: int = 0) -> DataFrame:
    """(word, n) of all texts; shorter and rarer words are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update(words_of(doc, text.as_py() or "", slip_every))
            own = [(w, n) for w, n in found.items() if len(w) >= least_letters]
            words, numbers = zip(*own) if own else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n)


def places(length: int) -> np.ndarray:
    """The factor of the letter at each place of a word's hash."""
    return np.cumprod(np.full(length, _FACTOR, np.uint64))


def letters_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their code points as rows."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        # Rows of about a million letters at a time, or one word.
        for part in np.array_split(at, -(-len(at) * int(length) // (1 << 20))) if length else []:
            if len(part):
                joined = "".join(words[k] for k in part)
                yield part, np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64).reshape(len(part), -1)


def filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Five of the 64 bits of a block for each hash."""
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return bits


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each length of `words` (word). Spark combines the words' bits
    in each block; the driver receives the finished blocks."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    sizes = {r.length: max(1, int(r.n / WORDS_A_BLOCK)) for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for part, rows in letters_by_length(batch.column(0).to_pylist()):
            hashes = mix((rows * places(rows.shape[1])).sum(1, dtype=np.uint64))
            own = min(rows.shape[1], LONGEST)
            block = (hashes >> np.uint64(32)) % np.uint64(sizes[own])
            found.append((np.full(len(part), own, np.int32), block.astype(np.int64), filter_bits(hashes).view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["length", "block", "bits"])

    blocks = map_batches(words.select("word"), spread, "length int, block long, bits long")
    table = blocks.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(k).to_numpy() for k in ("length", "block", "bits"))
    filters = {}
    for own, size in sizes.items():
        filters[own] = np.zeros(size, np.uint64)
        filters[own][block[length == own]] = bits[length == own].view(np.uint64)
    return filters


def neighbours(words: DataFrame, filters: dict[int, np.ndarray]) -> DataFrame:
    """(word, n, other): what a deleted letter, or one replaced by a later letter, makes of
    each word, as far as the filters let it pass. Every `other` of a word is different."""

    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        own = filters.get(min(length, LONGEST))
        if own is None:
            return np.zeros(hashes.shape, bool)
        bits = filter_bits(hashes.ravel()).reshape(hashes.shape)
        return own[(hashes >> np.uint64(32)) % np.uint64(len(own))] & bits == bits

    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, found, others = batch.column(0).to_pylist(), [], []
        for part, rows in letters_by_length(words):
            length = rows.shape[1]
            factor = places(length)
            whole = (rows * factor).sum(1, dtype=np.uint64)[:, None]
            # What follows a deleted letter moves up by one place.
            before = np.cumsum(rows * factor, 1, dtype=np.uint64) - rows * factor
            moved = rows[:, 1:] * factor[:-1]
            after = np.zeros_like(rows)
            after[:, :-1] = np.cumsum(moved[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
            same = np.zeros(rows.shape, bool)
            same[:, 1:] = rows[:, 1:] == rows[:, :-1]  # deleting either of two equal letters gives one word
            for row, at in zip(*np.nonzero(known(mix(before + after), length - 1) & ~same)):
                word = words[part[row]]
                found.append(part[row])
                others.append(word[:at] + word[at + 1 :])
            for letter in LETTERS:
                hashes = mix(whole + (letter - rows) * factor)
                for row, at in zip(*np.nonzero(known(hashes, length) & (rows < letter))):
                    word = words[part[row]]
                    found.append(part[row])
                    others.append(word[:at] + chr(letter) + word[at + 1 :])
        own = batch.take(pa.array(found, pa.int64()))
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(others, pa.string())], ["word", "n", "other"])

    return map_batches(words.select("word", "n"), probe, "word string, n long, other string")


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """(word, n, other, other_n) for every two of `words` (word, n) that differ by exactly one inserted,
    deleted or replaced letter, in both directions."""
    rounds = max(1, -(-words.count() // filter_words))
    pairs = None
    for k in range(rounds):
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(rounds)) == k)
        exact = part.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
        found = neighbours(words, build_filters(part)).join(exact, "other").select("word", "n", "other", "other_n")
        pairs = materialize(found) if pairs is None else pairs.unionAll(materialize(found))
    return pairs.unionAll(pairs.select("other", "other_n", "word", "n"))


def spelling_forms(words: DataFrame, times: int = 10, filter_words: int = FILTER_WORDS) -> DataFrame:
    """For every row of `words` (word, n), which are distinct: word, form, root, n, n_near, form_n.

    n_near counts the near words. `form` is the most frequent of them (the first in
    code-point order among equals) if it is at least `times` as frequent as the word, else null. `root` is
    where the forms of forms end; a word without form is its own root."""
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(words, filter_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    enough = -F.col("best.n") >= times * F.col("n")
    judged = materialize(
        judged.select("word", "n", "n_near", F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n"))
    )
    # Each round doubles the steps taken. Frequencies rise with every step, so chains are short.
    steps = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            break
    return judged.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
