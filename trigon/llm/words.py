"""Words of a text as hashes, shared by the operators that compare texts.

Words are separated by white space: tab, line feed, vertical tab, form feed, carriage
return and space, which is what ``bytes.split`` cuts at.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import xxhash


#: Words whose hashes a worker remembers; it starts anew when there are more.
REMEMBERED = 500_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(a: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and runs of hashes don't cancel out."""
    a = (a ^ (a >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    a = (a ^ (a >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return a ^ (a >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, for every position that has as many."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, done, power, width = None, 0, words, 1
    while True:  # doubles the width, and joins the widths that make up the length
        if length & width:
            tail = power[done : done + len(words) - length + 1]
            out = tail if out is None else mixed(out * np.uint64(0x9E3779B97F4A7C15) + tail)
            done += width
        if done == length:
            return mixed(out + np.uint64(length))
        power = mixed(power[:-width] * np.uint64(0xD6E8FEB86659FD93) + power[width:])
        width *= 2
