"""Leading eigenpairs of a symmetric matrix that is only known by its products with vectors.

The Jacobi-Davidson method keeps an orthonormal basis. In every round the best
approximations within the basis (Ritz pairs) are found, those whose residuals are down to rounding errors
are locked, and for all others a correction equation is solved roughly. The corrections extend the basis.
All open pairs go through each product together, so one pass over the data serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what `vectors` add to the orthonormal columns of `against`."""
    kept = np.zeros((len(vectors), 0))
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(2):  # the second time removes what rounding left of the first
            for basis in (against, kept):
                v = v - basis @ (basis.T @ v)
        if np.linalg.norm(v) > 1e-10 * size:
            kept = np.column_stack([kept, v / np.linalg.norm(v)])
    return kept


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of product(x) = right for each column on its own, by
    `steps` rounds of the minimal residual method; `product` is symmetric for each column."""
    x = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / np.where(beta > 0, beta, 1)
    d_old, d_older = np.zeros_like(right), np.zeros_like(right)
    rest, low = beta, np.zeros_like(beta)
    cos, sin = (np.ones_like(beta), np.ones_like(beta)), (np.zeros_like(beta), np.zeros_like(beta))
    for _ in range(steps):
        w = product(v)
        alpha = (v * w).sum(0)
        w = w - alpha * v - low * v_old
        high = np.linalg.norm(w, axis=0)
        # The last two rotations act on the new column of the tridiagonal matrix, a third clears its end.
        third, middle = sin[1] * low, cos[1] * low
        second, diagonal = cos[0] * middle + sin[0] * alpha, cos[0] * alpha - sin[0] * middle
        size = np.hypot(diagonal, high)
        safe = np.where(size > 0, size, 1)
        cos, sin = (np.where(size > 0, diagonal / safe, 1), cos[0]), (high / safe, sin[0])
        d = np.where(size > 0, (v - second * d_old - third * d_older) / safe, 0)
        x = x + cos[0] * rest * d
        rest = -sin[0] * rest
        d_older, d_old = d_old, d
        v_old, v, low = v, w / np.where(high > 0, high, 1), high
    return x


def leading_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 4, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a positive semidefinite matrix of `size` rows, falling, and
    their unit eigenvectors as columns. `product` multiplies the matrix by a block of columns."""
    count = min(count, size)
    wanted = min(size, count + 4)  # a few more, so that none of the wanted ones hides behind others
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(0).normal(size=(size, wanted)), locked)
    image = product(basis)
    scale = 0.0
    for _ in range(rounds):
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, float(ritz[0]), *values.tolist())
        open_pairs = wanted - len(values)
        residual = image[:, :open_pairs] - basis[:, :open_pairs] * ritz[:open_pairs]
        # Locked vectors have rounding errors of their own; what lies in their space is settled.
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= 16 * np.finfo(float).eps * scale * np.sqrt(size)
        ready = int(np.argmin(np.append(done, False)))
        locked, values = np.column_stack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        basis, image, ritz, residual = basis[:, ready:], image[:, ready:], ritz[ready:], residual[:, ready:]
        if len(values) >= count:
            order = np.argsort(-values, kind="stable")[:count]
            return values[order], locked[:, order]
        near = basis[:, : residual.shape[1]]
        shift = ritz[: residual.shape[1]]

        def projected(x: np.ndarray) -> np.ndarray:
            # Each column is kept apart from the locked vectors and from its own approximation.
            def apart(y: np.ndarray) -> np.ndarray:
                y = y - locked @ (locked.T @ y)
                return y - near * (near * y).sum(0)

            x = apart(x)
            return apart(product(x) - shift * x)

        if basis.shape[1] > 4 * wanted:  # restart from the best approximations
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        more = orthonormal(minres(projected, -residual, inner_steps), np.column_stack([locked, basis]))
        if not more.shape[1]:
            more = orthonormal(residual, np.column_stack([locked, basis]))
        if more.shape[1]:
            basis, image = np.column_stack([basis, more]), np.column_stack([image, product(more)])
        elif len(values) + basis.shape[1] == size:  # nothing is left to add: the pairs are exact but for rounding
            locked, values = np.column_stack([locked, basis]), np.append(values, ritz)
            order = np.argsort(-values, kind="stable")[:count]
            return values[order], locked[:, order]
    raise ArithmeticError(f"{len(values)} of {count} eigenpairs converged in {rounds} rounds")
