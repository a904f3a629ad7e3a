"""Page importance, frequent paths and keyword corrections against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from compare import normalize

from clicklens.operators.keywords import keyword_corrections
from clicklens.operators.shoppers import keyword_searches
from clicklens.plans import queries
from clicklens.plans.inputs import ShopData


def _walks(actions) -> list[list[int]]:
    sessions = defaultdict(list)
    for a in actions.collect():
        if a.page_id is not None:
            sessions[a.session_id].append((a.action_time, a.page_id))
    return [[p for _, p in sorted(own)] for own in sessions.values()]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _corrections(words: dict[str, int]) -> set[tuple]:
    rows = set()
    for w, n in words.items():
        most = min(2, len(w) // 4)
        near = [(_distance(w, c), -m, c.encode()) for c, m in words.items() if m > n and abs(len(c) - len(w)) <= most]
        near = [x for x in near if x[0] <= most]
        if near:
            d, m, c = min(near)
            rows.add((w, n, c.decode(), -m, d))
    return rows


def test_corrections_equal_a_comparison_of_all_keywords(spark):
    rng = random.Random(8)
    words = {"": 3, "abc": 5, "abcd": 9, "abce": 9, "é🎉bcd": 1, "éxbcd": 2}
    for length in [3, 4, 5, 7, 8, 9, 12, 17, 18, 19, 20, 21, 22, 23, 24, 40, 400] * 4:
        word = "".join(rng.choices("ab é🎉茶", k=length))
        for n in (90, 30, 30, 8, 8, 1):
            words.setdefault(word, n)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "x", "y"]) + word[at + rng.randint(0, 1) :]
    found = keyword_corrections(spark.createDataFrame(list(words.items()), "keyword string, searches bigint")).collect()
    wanted = _corrections(words)
    assert normalize(found) == normalize(wanted) and len(wanted) > 100


def test_keywords_are_those_of_the_report(spark, small_dir):
    report = queries.search_keyword_report(spark, small_dir).select("keyword", "searches").collect()
    actions = ShopData(spark, small_dir).actions()
    assert normalize(keyword_searches(actions).collect()) == normalize(report)
    found = queries.keyword_corrections(spark, small_dir).collect()
    assert normalize(found) == normalize(_corrections({r.keyword: r.searches for r in report}))


def test_parts_of_keywords_are_not_broadcast(spark):
    # Made-up keywords of hundreds of letters, each misspelled once.
    rows = [(f"{k} " + "lamp shade " * 60 + end, n) for k in range(20) for end, n in (("red", 5), ("rad", 1))]
    found = keyword_corrections(spark.createDataFrame(rows, "keyword string, searches bigint"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [shared" in plan and "BroadcastHashJoin [shared" not in plan
    assert {(r.keyword[-3:], r.correction[-3:], r.distance) for r in found.collect()} == {("rad", "red", 1)}
