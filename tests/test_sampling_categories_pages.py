"""Sampling, category ranking and page conversion, checked against brute-force
Python versions on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import builders as b
import pytest
from pyspark.sql import functions as F


def _sessions(spark, hours: dict[tuple[str, int], int]):
    rows = []
    for (day, hour), n in hours.items():
        for i in range(n):
            start = dt.datetime.fromisoformat(f"{day} {hour:02d}:{i % 60:02d}:00")
            rows.append((f"{day}-{hour}-{i}", start, [], []))
    return spark.createDataFrame(
        rows, "session_id string, start_time timestamp, search_keywords array<string>, click_category_ids array<bigint>"
    )


def _brute_force_conversion(rows, flow):
    by_session: dict = {}
    for sid, t, page in rows:
        if page is not None:
            by_session.setdefault(sid, []).append((t, page))
    pairs: dict = {}
    for seq in by_session.values():
        seq.sort()
        for (_, a), (_, c) in zip(seq, seq[1:]):
            pairs[(a, c)] = pairs.get((a, c), 0) + 1
    visits: dict = {}
    for _, _, page in rows:
        if page is not None:
            visits[page] = visits.get(page, 0) + 1
    out = []
    for i in range(len(flow) - 1):
        t, v = pairs.get((flow[i], flow[i + 1]), 0), visits.get(flow[i], 0)
        rate = None if v == 0 else ((200 * t + v) // (2 * v)) / 100
        out.append((i + 1, flow[i], flow[i + 1], t, v, rate))
    return out


def test_distributed_rank_is_consecutive_and_follows_the_order(spark):
    import random

    from clicklens.functions.ranking import ranked

    rng = random.Random(3)
    rows = [(i, rng.randrange(0, 5), rng.randrange(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    order = [F.col("a").desc(), F.col("b").desc(), F.col("id").asc()]
    got = sorted((r["rank"], r.id) for r in ranked(df, order, partitions=7).collect())
    expected = [(i + 1, row[0]) for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], -r[2], r[0])))]
    assert got == expected
