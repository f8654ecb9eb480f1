"""Suffix arrays built by doubling.

Suffixes are first sorted by their first seven bytes. Those that tie are sorted by the
ranks of what follows these bytes, which tells apart twice as many, and so on until no
two tie. Each round sorts only the suffixes that still tie, as one array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of a text of bytes in rising order; a suffix comes after its own prefixes."""
    n, length = len(text), 7
    symbols = np.zeros(n + length, np.int64)  # 0 is the end of the text
    symbols[:n] = np.frombuffer(bytes(text), np.uint8)
    symbols[:n] += 1
    keys = np.zeros(n, np.int64)
    for k in range(length):
        keys = keys << 9 | symbols[k:k + n]
    order = np.argsort(keys)
    keys, tied, rank = keys[order], np.arange(n), np.zeros(n + 1, np.int64)
    while len(tied):
        first = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = 1 + tied[first][np.cumsum(first) - 1]
        tied = tied[~(first & np.append(first[1:], True))]
        held = order[tied]
        keys = rank[held] * (n + 1) + rank[np.minimum(held + length, n)]
        by = np.argsort(keys)
        keys, order[tied], length = keys[by], held[by], 2 * length
    return order.tolist()
