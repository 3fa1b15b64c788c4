"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

Shifted by s and factored as LDL', a matrix has as many positive pivots as eigenvalues above
s.  Such counts split the spectrum until each leading eigenvalue lies in an interval of its
own; Rayleigh quotient iteration then finds it, and the interval proves which one it is.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the greatest count as one repeated eigenvalue.
CLOSE = 1e-13
#: Share of the greatest eigenvalue below which one counts as zero.
ZERO = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``.

    Pivots of one or two rows are chosen by size (Bunch and Parlett), so small ones do no
    harm; one of two rows has a positive and a negative eigenvalue.
    """
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one, two = int(size.diagonal().argmax()), divmod(int(size.argmax()), len(rest))
        if not size[two]:
            break
        rows = [one] if size[one, one] >= 0.64 * size[two] else list(two)
        pivot = rest[np.ix_(rows, rows)]
        found += pivot[0, 0] > 0 if len(rows) == 1 else 1
        others = np.delete(np.arange(len(rest)), rows)
        beside = rest[np.ix_(others, rows)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(pivot, beside.T)
    return int(found)


def slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """``(low, high, how many)`` for intervals that hold one of the greatest eigenvalues each.

    They come in falling order and hold at least ``wanted`` eigenvalues together.  An interval
    holds several only where these can't be told apart.
    """
    bound = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    out, waiting = [], [(-bound, len(matrix), bound, 0)]
    while waiting:
        low, above_low, high, above_high = waiting.pop()
        if above_high >= wanted or above_low == above_high:
            continue
        if above_low - above_high == 1 or high - low <= CLOSE * bound:
            out.append((low, high, above_low - above_high))
            continue
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        waiting += [(low, above_low, middle, above), (middle, above, high, above_high)]
    return out


def solved(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """The unit vector along ``(matrix - shift)^-1 vector``."""
    scale = max(abs(shift), np.abs(matrix).max())
    while True:
        try:
            found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
            if np.isfinite(found).all():
                return found / np.linalg.norm(found)
        except np.linalg.LinAlgError:
            pass
        shift += 1e-15 * scale  # the shift was an eigenvalue exactly


def within(matrix: np.ndarray, low: float, high: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its vector, at right angles to the ``known`` ones.

    The iteration starts from the interval's middle.  Where the quotient leaves the interval,
    a count halves it first.
    """
    apart = lambda v: v - known @ (known.T @ v)
    vector = apart(np.random.default_rng(len(known.T)).standard_normal(len(matrix)))
    value, size, settled = (low + high) / 2, np.abs(matrix).max(), False
    for _ in range(200):
        vector = apart(solved(matrix, value, vector))
        vector /= np.linalg.norm(vector)
        product = matrix @ vector
        quotient = float(vector @ product)
        error = float(np.linalg.norm(product - quotient * vector))
        inside = low - CLOSE * size <= quotient <= high + CLOSE * size
        if inside and error <= 1e-14 * size * len(matrix):
            if settled:
                return quotient, vector
            value, settled = quotient, True  # one more step reaches full precision
        elif inside and low < quotient - error and quotient + error < high:
            value = quotient
        else:
            middle = (low + high) / 2
            if high - low > 4 * CLOSE * size:
                low, high = (middle, high) if count_above(matrix, middle) > count_above(matrix, high) else (low, middle)
            value = (low + high) / 2
    return quotient, vector


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` positive eigenvalues in falling order, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    values, vectors = [], np.zeros((len(matrix), 0))
    if not matrix.any():
        return np.zeros(0), vectors
    for low, high, several in slices(matrix, wanted):
        for _ in range(several):
            value, vector = within(matrix, low, high, vectors)
            values.append(value)
            vectors = np.column_stack([vectors, vector])
    values = np.array(values[:wanted])
    some = values > ZERO * values[0]
    return values[some], vectors[:, :wanted][:, some]
