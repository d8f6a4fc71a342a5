"""The largest eigenvalues of a symmetric matrix by contour integration.

The integral of (z - V)^-1 along a closed path projects onto the eigenvectors whose eigenvalues the path encloses. A
few points on the path, each with one solve, give the projection closely enough for a subspace that improves with each
turn.
"""

from __future__ import annotations

import numpy as np

POINTS = 8  # on the upper half of the path; the lower half mirrors it


def count_above(matrix: np.ndarray, edge: float) -> int:
    """How many eigenvalues exceed ``edge``: as many as there are positive pivots (Sylvester's law of inertia)."""
    rest = matrix - edge * np.eye(len(matrix))
    least = np.finfo(float).eps * max(1e-300, np.abs(rest).max(initial=0))
    positive = 0
    for k in range(len(rest)):
        pivot = rest[k, k] if abs(rest[k, k]) > least else -least
        positive += pivot > 0
        rest[k + 1:, k + 1:] -= np.outer(rest[k + 1:, k], rest[k, k + 1:] / pivot)
    return positive


def enclose(matrix: np.ndarray, most: int) -> tuple[float, float, int]:
    """An interval with the ``most`` largest eigenvalues, and how many it holds.

    More are in it only if some are equal to the last one; fewer, if the others are zero up to rounding.
    """
    high = np.abs(matrix).sum(1).max(initial=0) * 1.01
    floor = high * len(matrix) * 1e-14
    held = min(most, count_above(matrix, floor)) if high else 0
    if not held:
        return floor, high, 0

    def edge(wanted: int) -> tuple[float, float]:
        """Two bounds with the wanted number of eigenvalues between the lower one and the top, close to each other."""
        low, up = floor, high
        while up - low > 1e-12 * high:
            middle = (low + up) / 2
            n = count_above(matrix, middle)
            if n == wanted:
                return middle, up
            low, up = (middle, up) if n > wanted else (low, middle)
        return low, up

    low = edge(held)[0]
    for _ in range(8):  # a path close to the largest eigenvalue separates better
        middle = (low + high) / 2
        if count_above(matrix, middle):
            break
        high = middle
    return low, high, count_above(matrix, low)


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors.

    Eigenvalues that are zero up to rounding are left out. The number found is checked against the matrix's inertia.
    """
    size = len(matrix)
    low, high, held = enclose(matrix, most)
    if not held:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 + nodes))
    space = np.random.default_rng(20250106).standard_normal((size, min(size, 2 * held + 8)))
    last = np.inf
    for _ in range(200):
        inside = sum(w / 2 * (t * np.linalg.solve((centre + t) * np.eye(size) - matrix, space)).real
                     for t, w in zip(turns, weights, strict=True))
        basis = np.linalg.qr(inside)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ small
        found = values > low
        error = np.abs(matrix @ space[:, found] - space[:, found] * values[found]).max(initial=0)
        if found.sum() == held and last / 2 <= error <= 1e-12 * high:  # right, and as exact as it gets
            order = np.argsort(-values[found], kind="stable")[:most]
            return values[found][order], space[:, found][:, order]
        last = error
    raise ArithmeticError(f"found {found.sum()} of {held} eigenvalues above {low}")
