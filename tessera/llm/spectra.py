"""Eigenvalues and eigenvectors of a scatter matrix that grows by one direction at a time.

Adding v v' to Q diag(d) Q' leaves an eigenproblem of a diagonal plus a rank-one matrix.  Its eigenvalues
are the roots of the secular equation 1 + sum z_i^2 / (d_i - x) = 0 with z = Q'v, one between each two
neighbours in d and one above; components of z that are nearly zero, or share a value in d, leave their
eigenvectors as they are (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HALVINGS = 64
EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Spectrum:
    """Rising eigenvalues ``values`` with eigenvectors in the columns of ``vectors``."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(np.zeros(width), np.eye(width))

    def add(self, direction: np.ndarray) -> Spectrum:
        """The spectrum after adding the outer product of ``direction`` with itself."""
        d, q = self.values, self.vectors.copy()
        z = q.T @ direction
        size = max(d[-1], z @ z) if len(d) else 0.0
        if size == 0:
            return self
        # Equal eigenvalues: turn their eigenvectors until only the last of them meets the direction.
        for i in range(len(d) - 1):
            if z[i] and d[i + 1] - d[i] <= 8 * EPSILON * size:
                r = np.hypot(z[i], z[i + 1])
                c, s = z[i + 1] / r, z[i] / r
                q[:, i], q[:, i + 1] = c * q[:, i] - s * q[:, i + 1], s * q[:, i] + c * q[:, i + 1]
                z[i], z[i + 1] = 0.0, r
        live = np.flatnonzero(np.abs(z) > 8 * EPSILON * np.sqrt(size))
        if not len(live):
            return self
        values = d.copy()
        values[live], turn = secular(d[live], z[live])
        q[:, live] = q[:, live] @ turn
        order = np.argsort(values, kind="stable")
        return Spectrum(values[order], q[:, order])

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of the sum of both matrices."""
        total = self
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                total = total.add(np.sqrt(value) * vector)
        return total


def secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z z' for rising, distinct ``d`` and ``z`` without zeros."""
    n, squares = len(d), z * z
    upper = np.append(d[1:], d[-1] + squares.sum())
    middle = (d + upper) / 2
    # Each root is held as its distance from the nearer end of its interval, so that small distances stay exact.
    left = 1 + (squares / (d - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    origin = np.where(left, d, upper)
    poles = d - origin[:, None]
    low, high = np.where(left, 0.0, (d - upper) / 2), np.where(left, upper - d, 0.0)
    high[:-1] = np.where(left[:-1], high[:-1] / 2, 0.0)
    for _ in range(HALVINGS):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (squares / (poles - at[:, None])).sum(axis=1) >= 0
        low, high = np.where(above, low, at), np.where(above, at, high)
    gaps = poles - ((low + high) / 2)[:, None]  # gaps[i, j] = d_j - root_i
    gaps[gaps == 0] = np.finfo(float).tiny
    # The vector for which these roots are exact keeps the eigenvectors orthogonal.
    apart = np.abs(d[:, None] - d)
    np.fill_diagonal(apart, 1.0)
    exact = np.sqrt(np.prod(np.abs(gaps) / apart, axis=0))
    turn = (np.copysign(exact, z) / gaps).T
    return origin + (low + high) / 2, turn / np.linalg.norm(turn, axis=0)
