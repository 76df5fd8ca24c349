"""Anchors: short strings, picked by content, that equal windows of text have in common.

The anchor of a window is the least hash among all grams inside it. Equal windows
have equal anchors, wherever they stand, so grouping windows by anchor brings every
repeat together. Neighbouring windows mostly share their anchor and travel as one run.
"""

from __future__ import annotations

import numpy as np

GRAM = 16


def mix(values: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly over their range, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def grams(raw: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each offset on."""
    padded = np.zeros((len(raw) + 15) // 8 * 8 + 8, np.uint8)
    padded[:len(raw)] = raw
    eights = np.empty(len(padded) - 8, np.uint64)
    for offset in range(8):
        part = eights[offset::8]
        part[:] = padded[offset:offset + 8 * len(part)].view(np.uint64)
    n = max(0, len(raw) - GRAM + 1)
    return mix(mix(eights[:n]) + eights[8:8 + n])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the `width` values from each place on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values
