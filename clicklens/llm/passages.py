"""Removal of passages that occur more than once anywhere in a collection.

A window is a fixed number of consecutive words (35 by default). Every word covered by a window
whose words also start at another place, in the same or another text, goes.

**Method.** Windows repeated at one length are the only ones that are extended to twice
that length, until the full length is reached:

1. Windows of 9 words. Each full window is represented by the one with the smallest hash among those that
   begin in its first half (the first, where several are equal), so copies of a window choose the same one, and only a
   tenth of all places has to be counted.
2. Windows of 18 words that begin where a repeated one of 9 words does.
3. Full windows. Those that one shorter window represents lie side by side and form a stretch. If a
   stretch occurs twice, all its windows do. Where stretches around the same 18 words differ, at the ends of copied
   passages, their windows are compared one by one. No longer windows are needed, since these decide about every word.

Comparisons use 64-bit hashes of the words: among n windows, one that is unique is
taken for a repeated one with a chance of n / 2^64.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.tables import map_batches, unused
from clicklens.llm.words import blocks, double, hash_words, text_buffers

WINDOW_WORDS = 35
#: Hashes that tell windows apart, from short ones to full ones.
LEVELS = ("short", "middle", "stretch")

_WORD = re.compile(rb"[^ \t-\r]+")


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of `size` words, made by doubling: two windows of
    half the length, which overlap by a word where the length is odd."""
    if size == 1:
        return words
    half = (size + 1) // 2
    return double(window_hashes(words, half), size - half)


def first_lowest(values: np.ndarray, size: int) -> np.ndarray:
    """For each run of `size` values the position of the first smallest one."""
    best, covered = np.arange(len(values)), 1
    while covered < size:
        step = min(covered, size - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        covered += step
    return best


def stretches(words: np.ndarray, counts: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """The stretches of a block of texts, whose words begin at `counts`: text,
    first window, number of windows, and the hashes of the short window, of the one twice as long
    that begins with it, and of the whole stretch."""
    short = (size + 3) // 4
    middle = min(size, 2 * short)
    owner = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    if len(words) < size:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "windows", *LEVELS)}
    full, grams = window_hashes(words, size), window_hashes(words, short)
    chosen = first_lowest(grams, size - middle + 1)[: len(full)]
    valid = owner[: len(full)] == owner[size - 1 :]
    begins = valid.copy()
    begins[1:] &= (chosen[1:] != chosen[:-1]) | ~valid[:-1] | (owner[1 : len(full)] != owner[: len(full) - 1])
    ends = valid.copy()
    ends[:-1] &= begins[1:] | ~valid[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    text = owner[first]
    # Two full windows cover a stretch, since it is shorter than both together.
    whole = full[first] * np.uint64(0xA24BAED4963EE407) + full[last] + (last - first).astype(np.uint64)
    return {
        "text": text, "first": first - counts[text], "windows": last - first + 1,
        "short": grams[chosen[first]].view(np.int64), "middle": window_hashes(words, middle)[chosen[first]].view(np.int64),
        "stretch": whole.view(np.int64),
    }


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The values of `key` that occur more than once. They are written, so that Spark
    can split a frequent one when rows are joined with them."""
    return materialize(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key))


def find_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Adds a last column, `repeats` where that name is free, to those of docs: null, or an array of
    (first, windows), the word positions at which repeated windows start.

    Texts are told apart by a hash of id and text, so repeated ids and rows do
    no harm; a repeated row makes all its windows repeated ones."""
    key, repeats = unused(docs, "_key"), unused(docs, "repeats")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col(key).alias("_key"), "text")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, ends = text_buffers(batch.column(1))
        keys, found = batch.column(0).to_numpy(), []
        for a, b in blocks(ends):
            rows = stretches(*hash_words(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a]), size)
            found.append([keys[a + rows["text"]], *(rows[k] for k in ("first", "windows", *LEVELS))])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 6
        names = ["_key", "first", "windows", *LEVELS]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    schema = "_key long, first long, windows long, short long, middle long, stretch long"
    cuts = materialize(map_batches(texts, cut, schema).withColumns({c: F.col(c).cast("int") for c in ("first", "windows")}))
    longer = materialize(cuts.join(repeated(cuts, "short"), "short").drop("short"))
    middles = longer.groupBy("middle").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
    live = materialize(longer.join(materialize(middles.where("n > 1").drop("n")), "middle").drop("middle"))
    # Where stretches differ, windows are compared one by one: those of every stretch that
    # occurs once, against each other and against one copy of every repeated stretch.
    place = F.struct("_key", "first")
    mixed = live.where("mixed")
    copies = materialize(mixed.groupBy("stretch").agg(F.count("*").alias("n"), F.min(place).alias("place")))
    judged = mixed.join(copies, "stretch").select(
        "_key", "first", "windows", (F.col("n") > 1).alias("settled"), (F.col("place") == place).alias("open")
    )
    same = live.where("NOT mixed").select("_key", "first", "windows", F.lit(True).alias("settled"), F.lit(False).alias("open"))
    spot = F.struct("first", "windows")
    marked = materialize(
        judged.unionAll(same)
        .groupBy("_key")
        .agg(*(F.collect_list(F.when(F.col(c), spot)).alias(c) for c in ("settled", "open")))
    )

    def single(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, firsts, hashes = [], [], []
        raw, ends = text_buffers(batch.column(1))
        for k, spots in enumerate(batch.column(2)):
            words, _ = hash_words(raw[ends[k] : ends[k + 1]], np.array([0, ends[k + 1] - ends[k]]))
            full = window_hashes(words, size)
            own = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["windows"]) for s in spots.as_py()]))
            keys.append(np.full(len(own), batch.column(0)[k].as_py()))
            firsts.append(own)
            hashes.append(full[own].view(np.int64))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (keys, firsts, hashes)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_key", "first", "window"])

    unsettled = texts.join(marked.where(F.size("open") > 0).select("_key", "open"), "_key").select("_key", "text", "open")
    windows = materialize(map_batches(unsettled, single, "_key long, first long, window long"))
    found = (
        windows.join(repeated(windows, "window"), "window", "left_semi")
        .groupBy("_key")
        .agg(F.collect_list(F.struct(F.col("first").cast("int").alias("first"), F.lit(1).alias("windows"))).alias("found"))
    )
    spots = marked.join(found, "_key", "left").select(
        "_key", F.concat("settled", F.coalesce("found", F.array().cast("array<struct<first:int,windows:int>>"))).alias("repeats")
    )
    found = spots.where(F.size("repeats") > 0).select(F.col("_key").alias(key), F.col("repeats").alias(repeats))
    return keyed.join(found, key, "left").select(*docs.columns, repeats)


def removed_words(repeats: list | None, words: int, size: int) -> np.ndarray:
    """A flag for each word of a text, set where a repeated window covers it."""
    if not repeats:
        return np.zeros(words, bool)
    first = np.array([r["first"] for r in repeats])
    last = first + np.array([r["windows"] for r in repeats]) + size - 1
    return np.cumsum(np.bincount(first, minlength=words + 1) - np.bincount(last, minlength=words + 1))[:words] > 0


def passage_digests(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For every row of docs (doc_id, text): doc_id, n_words, n_removed and
    kept_sha256, the hash of the kept words joined by one space. Null and empty texts have
    no words. Other columns are not read."""

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, repeats in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            gone = removed_words(repeats.as_py(), len(words), size)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if repeats.is_valid else words
            rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
        columns = columns or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = find_passages(docs.select(F.col("doc_id").cast("long"), "text"), size)
    return map_batches(found, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def cut_words(text: str, gone: np.ndarray) -> str:
    """The text without the flagged words and the white space after each."""
    raw = text.encode()
    begins = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    return b"".join([raw[: begins[0]], *(raw[begins[a] : begins[b]] for a, b in zip(edges[::2], edges[1::2]))]).decode()


def without_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """docs with the repeated passages cut out of `text`; every row stays, with all its
    columns, and n_chars, if there is one, follows the text."""
    where = docs.columns.index("text")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(where).to_pylist()
        for k, repeats in enumerate(batch.column(batch.num_columns - 1)):
            if repeats.is_valid:
                texts[k] = cut_words(texts[k], removed_words(repeats.as_py(), len(texts[k].encode().split()), size))
        columns = batch.columns[:-1]
        columns[where] = pa.array(texts, batch.schema.field(where).type)
        return pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(batch.schema)[:-1]))

    kept = docs.select(docs.columns)
    done = find_passages(kept, size).mapInArrow(lambda batches: map(cut, batches), kept.schema)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
