"""Packing of tokenized documents into sequences of fixed length.

Texts longer than a sequence are cut into full pieces and a rest. All pieces are then
packed by the linear grouping scheme for bin packing:

1. Large pieces, ordered by length, form groups of equal size; each length is
   rounded up to the longest of its group, which leaves a few sizes.
2. A configuration says how many pieces of each size share a sequence. For the
   largest size that is left, the fullest one with it is used as often as the remaining pieces allow, until half
   of the large pieces are placed.
3. The actual pieces take the places of the rounded ones, longest first.
4. All other pieces go, longest first, to the sequence in which they leave the least room. Among them are the
   large ones without a partner and the middle sizes, where rounding would keep apart what just fits together.

The plan is made from the number of pieces of each length, so its size depends on the sequence
length and not on the number of documents. It names ranges of pieces and
of sequences; Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.llm.tables import map_batches
from clicklens.llm.tokens import WordTokenizer

SEQUENCE = 4096
END_ID = 1
#: Groups of large pieces, and the share of these that is placed by groups.
GROUPS = 60
GROUPED = 0.5


@dataclass
class Plan:
    """Rows of `moves`: length, first and last + 1 piece of that length, sequence of the
    first (the others follow, one to each sequence), offset in the sequence."""

    moves: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0


def fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many pieces of each size (at most those left) fill `room` best."""
    # For each total that can be reached, the last size taken for it and how often.
    best, used = np.full(room + 1, -1), np.zeros(room + 1, np.int64)
    best[0] = 0
    for k, (size, most) in enumerate(zip(sizes, left)):
        before = best >= 0
        for n in range(1, min(most, room // size) + 1):
            new = np.flatnonzero(before[: room + 1 - n * size] & (best[n * size :] < 0)) + n * size
            best[new], used[new] = k + 1, n
        if best[room] >= 0:
            break
    total = int(np.flatnonzero(best >= 0)[-1])
    taken = [0] * len(sizes)
    while total:
        k = int(best[total]) - 1
        taken[k] = int(used[total])
        total -= taken[k] * sizes[k]
    return taken


def make_plan(counts: dict[int, int], room: int = SEQUENCE, groups: int = GROUPS, small: int = 3) -> Plan:
    """Places for counts[length] pieces of each length. Pieces over room / small are large and are
    rounded to at most `groups` sizes."""
    plan = Plan()
    runs = [[length, 0, counts[length]] for length in sorted(counts, reverse=True) if counts[length]]
    if runs and runs[0][0] == room:
        plan.moves.append((room, 0, runs[0][2], 0, 0))
        plan.sequences = runs.pop(0)[2]
    large = [r for r in runs if r[0] * small > room]
    # Groups of equal size; a length can lie in two of them.
    share, queues, sizes = -(-sum(r[2] for r in large) // groups), [], []
    for length, first, last in large:
        while first < last:
            if not queues or sum(b - a for _, a, b in queues[-1]) == share:
                queues.append([])
                sizes.append(length)
            taken = min(last - first, share - sum(b - a for _, a, b in queues[-1]))
            queues[-1].append([length, first, first + taken])
            first += taken
    open_ranges: dict[int, list[tuple[int, int]]] = {}
    left = [sum(b - a for _, a, b in q) for q in queues]
    enough = (1 - GROUPED) * sum(left)
    while sum(left) > enough:
        top = next(k for k, n in enumerate(left) if n)
        left[top] -= 1
        config = fullest(sizes, left, room - sizes[top])
        left[top] += 1
        config[top] += 1
        if sum(config) == 1:  # nothing large fits beside it
            left[top] = 0
            continue
        times = min(n // c for n, c in zip(left, config) if c)
        ranges = [(plan.sequences, plan.sequences + times, 0)]
        plan.sequences += times
        for k, count in enumerate(config):
            left[k] -= times * count
            for _ in range(count):
                ranges = substitute(plan, ranges, queues[k])
        for first, last, used in ranges:
            open_ranges.setdefault(room - used, []).append((first, last))
    best_fit(plan, open_ranges, [run for queue in queues for run in queue] + runs[len(large) :], room)
    return plan


def substitute(plan: Plan, ranges: list[tuple[int, int, int]], queue: list[list[int]]) -> list[tuple[int, int, int]]:
    """Puts the queue's next piece into every sequence of `ranges` (first, last + 1, used)."""
    after = []
    for first, last, used in ranges:
        while first < last:
            length, a, b = queue[0]
            n = min(last - first, b - a)
            plan.moves.append((length, a, a + n, first, used))
            after.append((first, first + n, used + length))
            first += n
            queue[0][1] += n
            if a + n == b:
                queue.pop(0)
    return after


def best_fit(plan: Plan, ranges: dict[int, list[tuple[int, int]]], runs: list[list[int]], room: int) -> None:
    """Places runs of equal pieces, longest first; `ranges` holds the sequences with each free room."""
    rooms = sorted(ranges)
    for length, piece, last in runs:
        while piece < last:
            at = bisect_left(rooms, length)
            free = rooms[at] if at < len(rooms) else room
            each = free // length
            if at == len(rooms):
                wanted = max(1, (last - piece) // each)
                ranges[free] = [(plan.sequences, plan.sequences + wanted)]
                rooms.append(free)
                plan.sequences += wanted
            first, end = ranges[free].pop()
            each = min(each, last - piece)
            n = min(end - first, (last - piece) // each)
            for k in range(each):
                plan.moves.append((length, piece, piece + n, first, room - free + k * length))
                piece += n
            if first + n < end:
                ranges[free].append((first + n, end))
            if not ranges[free]:
                del ranges[free]
                rooms.remove(free)
            if rest := free - each * length:
                if rest not in ranges:
                    insort(rooms, rest)
                ranges.setdefault(rest, []).append((first, first + n))


def pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenizes whole texts (null: empty), adds the end id and cuts what is longer than a
    sequence: doc_id, piece, start, length and ids_crc32 for each piece. `tokenizer` is the
    JSON definition of the tokenizer."""

    def cut(batches):
        words = WordTokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.ids(text.as_py() or "") + np.array([END_ID], "<u4").tobytes()
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    own = ids[start : start + 4 * sequence]
                    rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, spread: int = 256) -> DataFrame:
    """The pieces of all documents (doc_id, text) with sequence_id and offset.

    Every row of docs is packed, repeated ones and those without an id too. Pieces of one length are numbered
    in `spread` parts, so that a frequent length does not burden one task. Other
    columns are not read."""
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(spread)).alias("part")
    cut = materialize(pieces(docs, tokenizer, sequence).select("*", part))
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    columns = "move_length long, first long, last long, sequence long, offset long"
    moves = spark.createDataFrame(make_plan(counts, sequence).moves or [(0,) * 5], columns)
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(own) - 1).join(sizes, ["length", "part"])
    number = F.col("number") + F.col("before")
    place = (F.col("length") == F.col("move_length")) & (number >= F.col("first")) & (number < F.col("last"))
    return numbered.join(F.broadcast(moves), place).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset",
    )
