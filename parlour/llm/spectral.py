"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix is its matrix sign: it tells
the eigenvalues above the shift from those below. The two projectors that
follow from it split the space into invariant subspaces, which are split again
until single directions are left. Polar factors come from the dynamically
weighted Halley iteration in its QR form, which needs no inverse.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo("f8").eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / n  # no singular value that matters is below it
    for _ in range(40):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        if low > 1 - 1e-15:
            low = 1 - 1e-15
        if moved < 100 * n * EPS:
            break
    return x


def _halves(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift."""
    n = len(a)
    diagonal = np.sort(np.diag(a))
    middle = (diagonal[(n - 1) // 2] + diagonal[n // 2]) / 2
    for attempt in range(30):
        # A shift that is an eigenvalue splits nothing; then others are tried.
        part = rng.random()
        shift = middle if not attempt else part * diagonal[0] + (1 - part) * diagonal[-1]
        sign = polar_factor(a - shift * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-8 * n:
            projector = (sign + np.eye(n)) / 2
            q = rng.normal(size=(n, above))
            for _ in range(3):
                q, _ = np.linalg.qr(projector @ q)
            q, _ = np.linalg.qr(q, mode="complete")
            return q[:, :above], q[:, above:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as
    columns."""
    scale, rng = np.linalg.norm(a), np.random.default_rng(1)

    def split(part: np.ndarray) -> np.ndarray:
        n = len(part)
        rest = part - np.diag(np.diag(part))
        if n == 1 or np.linalg.norm(rest) <= EPS * scale:
            return np.eye(n)
        halves = _halves(part, rng)
        if halves is None:  # all eigenvalues are equal, to rounding
            return np.eye(n)
        return np.hstack([h @ split((m + m.T) / 2) for h in halves for m in [h.T @ part @ h]])

    vectors = np.eye(len(a))
    for _ in range(2):  # the second time removes what rounding has left
        turned = vectors.T @ a @ vectors
        vectors, _ = np.linalg.qr(vectors @ split((turned + turned.T) / 2))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
