"""Near copies, repeated passages and vector links against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicklens.llm import passages, simhash, vectors
from clicklens.llm.components import connected_components


def groups(n: int, linked) -> dict[int, int]:
    """The smallest member of each component, by plain search."""
    root = {}
    for k in range(n):
        if k not in root:
            todo = [k]
            while todo:
                at = todo.pop()
                if at not in root:
                    root[at] = k
                    todo += linked(at)
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(0)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    links += [tuple(map(int, rng.integers(200, 400, 2))) for _ in range(120)]
    near = defaultdict(list)
    for a, b in links:
        if a is not None:
            near[a].append(b)
            near[b].append(a)
    root = groups(400, lambda k: near[k])
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: r for k, r in root.items() if k != r}


def test_golay_keys_meet_for_all_pairs_within_three_bits():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 5000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    a, b = (set(zip(*map(np.ndarray.tolist, simhash.search_keys(p)))) for p in (prints, other))
    assert len({place for place, _ in a & b}) == len(prints)


@pytest.mark.parametrize("part_rows", [4096, 3])
def test_near_links_connect_what_all_pairs_connect(spark, part_rows):
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 2**64, dtype=np.uint64)
    cluster = [centre ^ np.uint64(1) << np.uint64(a) ^ np.uint64(1) << np.uint64(b) for a, b in rng.integers(0, 64, (40, 2))]
    prints = np.unique(np.array([*cluster, 0, 7, *rng.integers(0, 2**64, 50, dtype=np.uint64)], np.uint64).view(np.int64))
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    found = {r.id: r.root for r in connected_components(simhash.near_links(rows, part_rows=part_rows)).collect()}
    own = prints.view(np.uint64)
    root = groups(len(prints), lambda k: np.flatnonzero(np.bitwise_count(own[k] ^ own) <= 3).tolist())
    assert found == {int(prints[k]): int(prints[r]) for k, r in root.items() if k != r}


def test_near_copies_of_odd_rows(spark, made_up_docs):
    rows = made_up_docs.select("doc_id", "text").collect()
    own = np.array([simhash.fingerprint(r.text) for r in rows], np.uint64)
    root = groups(len(rows), lambda k: np.flatnonzero(np.bitwise_count(own[k] ^ own) <= 3).tolist())
    lowest = defaultdict(list)
    for k, r in root.items():
        lowest[r] += [rows[k].doc_id] if rows[k].doc_id is not None else []
    wanted = Counter((r.doc_id, f"{int(own[k]):016x}", min(lowest[root[k]], default=None)) for k, r in enumerate(rows))
    docs = made_up_docs.selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS root")
    assert Counter(map(tuple, simhash.near_copies(docs).collect())) == wanted
    kept = simhash.one_of_each_group(made_up_docs)
    assert kept.columns == made_up_docs.columns
    named = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(named) == sorted({c for d, _, c in wanted if c is not None and d is not None})
    assert simhash.near_copies(made_up_docs.limit(0)).count() == 0


def test_different_texts_with_one_id_or_none_are_kept_once(spark):
    texts = [" ".join(f"{w}{k}" for k in range(30)) for w in ("alpha", "beta", "gamma")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2])]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2])])


def test_fingerprint_counts_repeated_shingles_and_short_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") == simhash.fingerprint("one\ttwo ")
    assert simhash.fingerprint("É one two") != simhash.fingerprint("é one two")


def test_repeated_passages_equal_a_direct_count(spark, made_up_docs):
    rows = made_up_docs.collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows]
    seen = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    wanted = Counter()
    for r, w in zip(rows, words):
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        wanted[r.doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    docs = made_up_docs.selectExpr("*", "1 AS repeats", "2 AS first")
    assert Counter(map(tuple, passages.passage_digests(docs).collect())) == wanted
    assert sum(n * c for (_, _, n, _), c in wanted.items()) > 12 * 60
    cut = passages.without_passages(made_up_docs)
    assert cut.columns == made_up_docs.columns
    left = Counter((r.doc_id, len((r.text or "").split())) for r in cut.collect())
    assert left == Counter((d, n - g) for (d, n, g, _), c in wanted.items() for _ in range(c))
    assert passages.passage_digests(made_up_docs.limit(0)).count() == 0


def test_cut_words_keeps_the_white_space_of_what_stays():
    text = " a\nb  c d\n"
    assert passages.cut_words(text, np.array([False, True, False, False])) == " a\nc d\n"
    assert passages.cut_words(text, np.ones(4, bool)) == " "


@pytest.mark.parametrize("part_rows", [2048, 5])
def test_near_vectors_equal_all_pairs(spark, part_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(k, (centres[k % 6] + rng.normal(0, 0.05, 16)).tolist(), k % 2) for k in range(60)]
    rows += [(100 + k, rng.normal(size=16).tolist(), 1) for k in range(40)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), (202, rows[0][1], 1), (203, rows[0][1], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0], [2.0], [3e38] * 16, [1e-38] * 16]
    rows += [(300 + k, v, 1) for k, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    units = {}
    for r in frame.collect():
        v = np.array(r.embedding or [], float)
        if r.label is not None and len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            units[r.vec_id] = (r.label, len(v), v / np.linalg.norm(v))
    near = {a: [b for b, y in units.items() if a != b and x[:2] == y[:2] and x[2] @ y[2] >= 0.93] for a, x in units.items()}
    root = groups(400, lambda k: near.get(k, []))
    wanted = {r[0]: (len(near.get(r[0], [])), root[r[0]], root[r[0]] == r[0]) for r in rows}
    found = vectors.near_vectors(frame.selectExpr("*", "1 AS key", "2 AS root"), part_rows=part_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == wanted
    assert len(found) == len(rows)


def test_columns_with_the_names_of_helpers_are_kept(spark, made_up_docs):
    docs = made_up_docs.selectExpr("*", "1 AS repeats", "2 AS _key", "3 AS _hash", "4 AS _ID", "5 AS root")
    for keep in (passages.without_passages, simhash.one_of_each_group):
        kept = keep(docs)
        assert kept.columns == docs.columns
        assert kept.select("repeats", "_key", "_hash", "_ID", "root").distinct().collect() == [(1, 2, 3, 4, 5)]
