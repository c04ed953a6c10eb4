"""Hilbert curve indexing for locality-preserving sort keys."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of coordinates below ``2**bits``.

    Vectorized implementation of Skilling's transform ("Programming the Hilbert curve", 2004).
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    # Undo the reflection or axis swap that each level applies to the levels below it.
    for bit in reversed(range(1, bits)):
        low_mask = np.uint8(2**bit - 1)
        for axis in axes:
            reflect_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | reflect_mask
    # Interleaving the bits now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
