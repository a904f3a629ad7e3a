"""Whitening and its eigenpairs against a dense decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from clicklens.llm.eigen import leading_eigenpairs
from clicklens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("size, kind", [(1, "falling"), (10, "falling"), (64, "flat"), (64, "low rank"), (64, "equal"), (200, "falling")])
def test_eigenpairs_equal_a_dense_decomposition(size, kind):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(900, size)) * (np.linspace(1, 4, size) if kind == "falling" else 1)
    if kind == "low rank":
        rows = rows[:, :3] @ rng.normal(size=(3, size))
    matrix = np.eye(size) * 2 if kind == "equal" else rows.T @ rows / 900
    values, axes = leading_eigenpairs(lambda v: matrix @ v, size, 16)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.abs(values - wanted).max() < 1e-13 * wanted[0]
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * wanted[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def test_whitened_rows_equal_a_dense_computation(spark):
    rng = np.random.default_rng(3)
    rows = [(k, (rng.normal(size=20) * np.linspace(0.1, 1, 20)).tolist()) for k in range(300)]
    rows += [rows[5], (900, rows[5][1]), (None, rows[6][1]), (901, rows[7][1][:9])] + [(1000 + k, rows[8][1]) for k in range(200)]
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("inf")] * 20)]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    own = [(r[0], r[1]) for r in frame.collect() if (r[0] or 0) < 2000]
    x = np.array([np.floor(64 * np.array(v + [0.0] * (20 - len(v)))).astype(int) + 1_000_000 for _, v in own])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = whiten(frame.selectExpr("*", "1 AS n", "2 AS x", "3 AS component")).toPandas()
    assert len(found) == 16 * len(own) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-10
    for component, part in found.groupby("component"):
        wanted = (x - sums / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        assert any(np.allclose(np.sort(part["whitened"] * sign), np.sort(wanted), atol=1e-8) for sign in (1, -1))
        assert np.allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-10)
    exact = sorted((k is None, k or 0, int(d)) for (k, _), d in zip(own, ((n * x - sums) ** 2).sum(1)))
    first = found[found["component"] == 1]
    assert sorted((k != k, 0 if k != k else int(k), int(d)) for k, d in zip(first["vec_id"], first["deviation"])) == exact


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in one) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
    huge = whiten(spark.createDataFrame([(1, [3e38, 2.0]), (2, [-3e38, 2.0]), (3, [0.0, 1.0])], SCHEMA)).collect()
    assert {r.vec_id for r in huge} == {1, 2, 3} and any(r.deviation is None for r in huge)
