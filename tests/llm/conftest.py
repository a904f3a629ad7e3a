"""Rows that the tests make up, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def made_up_texts() -> list[str | None]:
    """Random prose with exact copies, near copies, a shared passage and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    texts: list[str | None] = [prose(rng.randint(5, 400)) for _ in range(60)]
    shared, long = prose(60), prose(3000)
    texts += [f"{prose(30)}\n{shared} {prose(40)}" for _ in range(12)]
    texts += [long, *(long.replace(w, w + "x", 1) for w in rng.sample(words, 6)), texts[0], texts[0], texts[3]]
    return [*texts, None, "", " ", "\n\t ", "one", "two words", "same " * 80, "é ß 日本 🎉", "a" * 5000, "a  b   c "]


@pytest.fixture(scope="session")
def made_up_docs(spark, made_up_texts):
    rows = [(k, t, "en" if k % 3 else None, None, None) for k, t in enumerate(made_up_texts)]
    return spark.createDataFrame([*rows, rows[1], (None, "no id here", None, None, None)], SCHEMA)
