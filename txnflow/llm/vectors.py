"""Embedding vectors as whole numbers, which every task adds up alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries must stay below this after scaling, so that sums of their products fit a long.
LIMIT = 1 << 28


def whole_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every entry, for the vectors that have only usable ones.

    Returns the places of these vectors in the array, their lengths and a row for each,
    filled up with zeros.  Vectors that are null or hold a null, not finite or too large
    entry are left out.
    """
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    owner = np.repeat(np.arange(len(vectors)), lengths)
    good = np.abs(values) < LIMIT
    usable[owner[~good]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    rows[owner[good], place[good]] = values[good]
    return np.flatnonzero(usable), lengths[usable], rows[usable]
