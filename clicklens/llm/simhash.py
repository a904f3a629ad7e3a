"""Near copies by SimHash fingerprints, found with the binary Golay code.

A fingerprint has one bit for each bit of the hashes of a text's word
shingles, set where more than half of the hashes set it. Texts whose
fingerprints differ in few bits are near copies.

**Search.** Two fingerprints with at most three different bits agree on one of
four 16-bit blocks. The other 48 bits form two segments, one of which
then differs in at most one bit. The Golay code decodes a segment's 23 bits: each 23-bit word
within distance 2 of a codeword gets that codeword as its only key, any other
gets the six codewords within distance 4. Words that differ in one bit always
share a key. So equal (block, segment key) finds every such pair; the bit
distance is then checked.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.buckets import compare_tiles, pairs, tiles
from clicklens.llm.components import connected_components, stars
from clicklens.llm.tables import map_batches, unused

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GENERATOR = 0b101011100011
BLOCK_BITS = 16
SEGMENT_BITS = 23
MAX_BITS = 3

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's shingles of lower-cased (A-Z) words;
    a text with fewer words is one shingle, one without words gives 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in shingles), np.uint64)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, also: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint) of every row, and the columns `also` of type long; the 64 bits are held in a long."""

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]], ["doc_id", "fingerprint", *also])

    schema = ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *also))
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", *also), one_batch, schema)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    words = words.astype(np.int64)
    for bit in range(SEGMENT_BITS - 1, 10, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << bit - 11, words)
    return words


@cache
def error_patterns() -> np.ndarray:
    """For each syndrome the bit patterns that lead from a word to its keys:
    1 pattern of up to 2 bits, or 1 of 3 and 5 of 4 bits; -1 fills the rest."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), weight)])
        for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
            if weight < 4 or found[syndrome][0].bit_count() == 3:
                found[syndrome].append(pattern)
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key of every fingerprint, as (position, key)."""
    places, keys = [], []
    for block in range(64 // BLOCK_BITS):
        shift = np.uint64(block * BLOCK_BITS)
        turned = prints >> shift | prints << (np.uint64(64) - shift) % np.uint64(64) if block else prints
        exact = (turned & np.uint64(0xFFFF)).astype(np.int64)
        for segment in range(2):
            word = (turned >> np.uint64(BLOCK_BITS + 24 * segment)).astype(np.int64) & (1 << SEGMENT_BITS) - 1
            errors = error_patterns()[syndromes(word)]
            row, column = np.nonzero(errors >= 0)
            codeword = (word[row] ^ errors[row, column]) >> 11
            places.append(row)
            keys.append(((block * 2 + segment) << BLOCK_BITS | exact[row]) << 12 | codeword)
    return np.concatenate(places), np.concatenate(keys)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, part_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect exactly those fingerprints that are connected by
    steps of at most `max_bits` (up to 3) bits. `prints` holds distinct fingerprints."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column(0).to_numpy()
        places, keys = search_keys(own.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[places])], ["bucket", "id"])

    def linked(table: pa.Table, run: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
        own = table.column("id").to_numpy()
        found = [(own[:0], own[:0])]
        for a, b in pairs(run, apart):
            near = np.bitwise_count(own[a].view(np.uint64) ^ own[b].view(np.uint64)) <= max_bits
            if near.any():
                found = [stars(*map(np.concatenate, zip(*found, (own[a[near]], own[b[near]]))))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found[0]], ["a", "b"])

    members = map_batches(prints.select("fingerprint"), keyed, "bucket long, id long")
    return compare_tiles(tiles(members, part_rows), linked, "a long, b long")


def grouped(prints: DataFrame, least: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with `root`, which names its group, and `low`, the smallest `least` of its rows."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(least).alias("low")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("id", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents (doc_id, text) whose fingerprints are connected.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group, for every row. Null and empty texts have fingerprint
    zero and form a group like any other. A row without doc_id takes part; a
    group that has no id at all gets a null component_id. Other columns are
    not read."""
    prints = materialize(fingerprints(docs, shingle_words))
    groups = grouped(prints, F.col("doc_id"), max_bits)
    # Written, so that Spark can split a very large group in the join.
    lowest = materialize(groups.groupBy("root").agg(F.min("low").alias("component_id")))
    members = groups.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Keeps one document of every group of near copies, with all its columns: that with the
    smallest id, or one without an id where no other is left. Different texts
    that share an id are different documents."""
    name, text = unused(docs, "_id"), unused(docs, "_hash")
    own = docs.withColumns({name: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), text: F.xxhash64("doc_id", "text")})
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), name, text)
    groups = grouped(fingerprints(own, shingle_words, (name, text)), least, max_bits)
    kept = groups.groupBy("root").agg(F.min("low").alias("low")).select(f"low.{name}", f"low.{text}")
    return own.join(kept, [name, text], "left_semi").dropDuplicates([name, text]).select(docs.columns)
