"""Eigenvalues and eigenvectors of a small symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of the matrix minus a shift has the eigenvalues 1 and -1: it tells the invariant subspace
above the shift from the one below. Each subspace gives a smaller matrix, which is split in turn. Polar factors come
from the dynamically weighted Halley iteration, whose steps are QR decompositions
(Nakatsukasa, Bai and Gygi 2010; Nakatsukasa and Higham 2013).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Where the mean eigenvalue is itself an eigenvalue, shifts this many spreads beside it are tried.
_SHIFTS = (0.0, 0.07, -0.07, 0.23, -0.23, 0.41, -0.41, 0.67, -0.67)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without the eigenvalue 0."""
    x = a / np.linalg.norm(a)
    low, one = EPS, np.eye(len(a))  # `low` bounds the smallest singular value from below
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        halves = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * halves[: len(a)] @ halves[len(a) :].T
        step, low = (step + step.T) / 2, min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if np.linalg.norm(step - x) < 10 * EPS * len(a):
            return step
        x = step
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift near the mean eigenvalue."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(size).normal(size=(size, size))
    for shift in _SHIFTS:
        upper = (polar_factor(a - (mean + shift * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if np.linalg.norm(upper @ upper - upper) > 1e-10 * size or not 0 < rank < size:
            continue
        basis = np.hstack([upper @ start[:, :rank], start[:, rank:] - upper @ start[:, rank:]])
        for _ in range(2):  # the second pass removes what the projection of random vectors left behind
            basis = np.linalg.qr(np.hstack([upper @ basis[:, :rank], basis[:, rank:] - upper @ basis[:, rank:]]))[0]
        return basis[:, :rank], basis[:, rank:]
    return None


def principal_axes(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix."""
    floor = EPS * max(np.linalg.norm(a), np.finfo(float).tiny)

    def split(part: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        alike = np.linalg.norm(part - np.diag(np.diag(part))) <= floor
        halves = None if alike or len(part) == 1 else _halves(part)
        if halves is None:  # no direction stands out from the others
            return [basis]
        return [x for half in halves for x in split(half.T @ part @ half, basis @ half)]

    vectors = np.hstack(split((a + a.T) / 2, np.eye(len(a))))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
