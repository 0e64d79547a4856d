"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve", 2004."""

from __future__ import annotations

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, with ``bits`` bits per coordinate.

    Cells with consecutive keys share a face, so a key range covers a compact region of space.
    """
    if cells.shape[1] * bits > KEY_BITS:
        raise ValueError(f"A key has at most {KEY_BITS} bits")
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
