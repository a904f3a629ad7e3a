"""Exact search, tokens and packing against brute force and the libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import packing, pieces, search
from clicklens.llm.tokens import tokenizer_file

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(0)
    rows = [(k, np.round(rng.normal(size=8), 1).tolist()) for k in range(130)]
    rows += [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [0.0] * 8), (204, [1.0, 2.0]), (None, [1.0] * 8), rows[50]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    own = {}
    for k, v, _ in frame.collect():
        if k is not None and v and None not in v and np.isfinite(v).all():
            own[k] = np.append(np.floor(256 * np.array(v, float)), np.zeros(8 - len(v))).astype(int)
    wanted = []
    for q in (k for k in own if k % 50 == 0):
        best = sorted((-int(own[q] @ v), k) for k, v in own.items() if k != q)[:5]
        wanted += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    for blocks in ({}, {"query_block": 2, "row_block": 30}):
        found = search.top_k(frame, F.col("vec_id") % 50 == 0, **blocks).collect()
        assert sorted(map(tuple, found)) == sorted(wanted)
    assert search.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_different_vectors_of_one_id_are_all_searched(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [3.0, 0.0]), (1, [0.0, 2.0])]
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2 * 256**2), (0, 1, 1, 3 * 256**2)]


@pytest.mark.parametrize("room", [7, 40, 4096])
def test_plans_are_gapless_and_tight(room):
    rng = np.random.default_rng(room)
    for n in (0, 1, 50, 4000):
        lengths, sizes = np.unique(np.minimum(rng.geometric(4 / room, n), room), return_counts=True)
        counts = dict(zip(lengths.tolist(), sizes.tolist()))
        plan = packing.make_plan(counts, room)
        used, placed = defaultdict(list), defaultdict(list)
        for length, first, last, sequence, offset in plan.moves:
            placed[length] += range(first, last)
            for k in range(last - first):
                used[sequence + k].append((offset, length))
        assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(v)) for k, v in counts.items()}
        for own in used.values():
            end = 0
            for offset, length in sorted(own):
                assert offset == end
                end += length
            assert end <= room
        assert len(used) == plan.sequences <= 1.02 * sum(k * v for k, v in counts.items()) / room + 2


@pytest.mark.parametrize("shortest, longest", [(1, 4096), (1400, 4000)])
def test_plans_of_large_pieces_need_no_more_sequences_than_best_fit(shortest, longest):
    drawn = np.random.default_rng(0).integers(shortest, longest + 1, 12000)
    rooms = []
    for length in sorted(drawn.tolist(), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 4096) - length)
    lengths, sizes = np.unique(drawn, return_counts=True)
    plan = packing.make_plan(dict(zip(lengths.tolist(), sizes.tolist())), 4096)
    used = np.zeros(plan.sequences, int)
    for length, first, last, sequence, offset in plan.moves:
        assert (used[sequence : sequence + last - first] == offset).all()
        used[sequence : sequence + last - first] += length
    assert used.sum() == drawn.sum() and used.max() <= 4096
    assert plan.sequences <= len(rooms)


@needs_vocabulary
def test_packed_documents_hold_the_library_ids(spark, made_up_docs):
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8")
    library = Tokenizer.from_str(definition)
    docs = made_up_docs.withColumn("length", F.lit(1))
    rows = packing.pack(docs, definition, 512).collect()
    wanted = []
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        parts = [ids[k : k + 512] for k in range(0, len(ids), 512)]
        wanted += [(r.doc_id or -1, k, 512 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
    assert sorted((r.doc_id or -1, *r[1:5]) for r in rows) == sorted(wanted)
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for own in used.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(own[-1]) <= 512
    assert packing.pack(docs.limit(0), definition).count() == 0


@needs_vocabulary
def test_pieces_equal_the_library(spark, made_up_docs):
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = [" ", "  ", " a", "a ", "▁a▁ b", "▁ ", " ▁", "▁", "a▁▁ b▁", "a\x00b", "<s> </s>", "x y", "a\n\n b"]
    extra = spark.createDataFrame([(1000 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    docs = made_up_docs.select("doc_id", "text").unionAll(extra).withColumn("ids", F.lit(1))
    wanted = []
    for r in docs.collect():
        ids = library.encode(r.text or "")
        wanted.append((r.doc_id or -1, len(ids), ",".join(map(str, ids)), library.decode(ids)))
    assert sorted((r.doc_id or -1, *r[1:]) for r in pieces.coded(docs, model).collect()) == sorted(wanted)
    digest = [hashlib.sha256(x.encode()).hexdigest() for x in min(wanted)[2:]]
    assert list(min((r.doc_id or -1, *r[1:]) for r in pieces.digests(docs, model).collect())[2:]) == digest
    assert pieces.digests(docs.limit(0), model).count() == 0
