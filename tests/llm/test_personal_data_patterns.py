"""The span finder against its patterns as they are written, and on extreme texts."""

from __future__ import annotations

import random
import re
import time

import pytest

from clicklens.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _right(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_spans_equal_the_plain_patterns():
    # Made-up texts from parts that personal data consists of.
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "4", "12", "255", "256", "007", "(", ")", "é", "\n", "4111 1111 1111 1111", "%", "_", "10.0.0.1"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        wanted = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _right(k, m[0])]
        assert pd.strict_spans(text) == wanted, text


@pytest.fixture(scope="module")
def model() -> pd.SpanModel:
    rng = random.Random(0)
    names = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    return pd.train([f"Write to {n}@{m}.com or call +1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}, not {rng.randrange(10**9)}." for n, m in zip(names, names[1:])])


def test_long_numbers_and_many_addresses_take_time_in_proportion(model):
    texts = ["0" * 5000 + "1.2.3.4", "7" * 300_000, "1." * 100_000, "+1" + "(" * 100_000, "a" * 200_000 + "@", "x@y.zz " * 20_000, "x (at) y.zz " * 20_000]
    begin = time.perf_counter()
    found = [model.spans(t) for t in texts]
    assert time.perf_counter() - begin < 60
    assert found[0][0] == [("ip", 0, 5007)] and len(found[5][0]) == 20_000


def test_a_loosely_written_address_is_found_from_its_first_letter(model):
    name = "n" * 80
    text = f"Write to {name} (at) abcdef.com today"
    assert pd.redact(text, model.spans(text)[1]) == "Write to <email> today"
