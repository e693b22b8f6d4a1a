"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

MIN_DIMENSION = 16


def multiply(
    left: np.ndarray, right: np.ndarray, smallest_side: int = MIN_DIMENSION
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape using seven half-size products.

    Recursion stops when any dimension is at most ``smallest_side``. Strassen's identities hold in
    any ring, so intermediate overflow is safe: every result entry that fits in 64 bits is exact.
    """
    num_rows, num_cols = left.shape[0], right.shape[1]
    if min(num_rows, left.shape[1], num_cols) <= smallest_side:
        return left @ right
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b12, b21, b22 = _split_quadrants(right)
    m1, m2, m3, m4, m5, m6, m7 = (
        multiply(a, b, smallest_side)
        for a, b in (
            (a11 + a22, b11 + b22),
            (a21 + a22, b11),
            (a11, b12 - b22),
            (a22, b21 - b11),
            (a11 + a12, b22),
            (a21 - a11, b11 + b12),
            (a12 - a22, b21 + b22),
        )
    )
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :num_rows, :num_cols
    ]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """Zero-pad odd dimensions and return the four quadrants in row-major order."""
    if any(padding := [dim % 2 for dim in matrix.shape]):
        matrix = np.pad(matrix, [(0, pad_width) for pad_width in padding])
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
