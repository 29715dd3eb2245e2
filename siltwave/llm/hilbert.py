"""Hilbert curve keys of points on an integer grid, vectorised with numpy."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``.

    ``cells`` has one column per dimension with values below ``2 ** bits``;
    dimensions times bits must not exceed 63.  Neighbours on the curve differ
    by one step in one dimension.
    """
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    if dims * bits > 63:
        raise ValueError("dimensions times bits must not exceed 63")
    # From the coarsest level down, undo the rotation and reflection that the
    # curve applies inside each sub-cube.
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for d in range(dims):
            upper = (axes[d] & level) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[d]) & below)
            axes[0] ^= np.where(upper, below, swap)
            axes[d] ^= swap
        level >>= 1
    # Gray-code the dimensions, then interleave their bits.
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flip = np.zeros(axes.shape[1], dtype=np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((axes[dims - 1] & level) != 0, level - 1, 0)
        level >>= 1
    axes ^= flip
    keys = np.zeros(axes.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            keys = (keys << 1) | ((axes[d] >> bit) & 1)
    return keys
