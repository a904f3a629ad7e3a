"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from clicklens.llm import spelling


def near(a: str, b: str) -> bool:
    """True if one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def forms(words: dict[str, int]) -> set[tuple]:
    found = {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        form = others[0] if others and -others[0][0] >= 10 * n else None
        found[w] = (form and form[1], n, len(others), form and -form[0])
    rows = set()
    for w, (form, n, count, form_n) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n, count, form_n))
    return rows


@pytest.fixture(scope="module")
def made_up_words() -> dict[str, int]:
    rng = random.Random(4)
    words = {"a" * 60: 900, "a" * 59: 30, "a" * 58 + "é": 3, "aaaaaaa": 7, "aaaaaaaa": 70, "éßàçïöü": 2, "eßàçïöü": 20, "e÷àçïöü": 200}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(7, 9)))
        for n in (5000, 400, 30, 2, 2):
            words.setdefault(word, n)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "z", "ÿ" + word[at]]) + word[at + 1 :]
    return words


@pytest.mark.parametrize("filter_words", [1 << 20, 90])
def test_forms_equal_a_comparison_of_all_words(spark, made_up_words, filter_words):
    frame = spark.createDataFrame(list(made_up_words.items()), "word string, n long")
    found = spelling.spelling_forms(frame, filter_words=filter_words).collect()
    wanted = forms(made_up_words)
    assert len(found) == len(made_up_words) and {tuple(r) for r in found} == wanted
    assert any(form and root != form for _, form, root, *_ in wanted)
    assert spelling.spelling_forms(frame.limit(0)).count() == 0


def test_vocabulary_counts_runs_and_slips(spark, made_up_docs):
    docs = made_up_docs.selectExpr("*", "1 AS word", "2 AS n")
    for every in (0, 3):
        wanted = Counter()
        for r in made_up_docs.collect():
            for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
                run = "".join(c.lower() if c.isascii() else c for c in run)
                h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{run}".encode())
                if every and h % every == 0:
                    run = run[: h % len(run)] + run[h % len(run) + 1 :]
                wanted[run] += 1
        wanted = {(w, n) for w, n in wanted.items() if len(w) >= 5 and n >= 2}
        assert {tuple(r) for r in spelling.vocabulary(docs, 5, slip_every=every).collect()} == wanted
