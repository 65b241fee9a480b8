"""Hashes of the words and word shingles of many texts at once, in numpy arrays.

A word's hash is a polynomial of its bytes modulo 2^64.  Sums up to each byte
give the polynomial of any span by one subtraction, so no word is ever cut out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_TURNS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2^bits of each."""
    def up_to(base: int) -> np.ndarray:
        row = np.full(1 << bits, base, np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)

    return up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, the number of its text, and whether a line break follows it.

    Words are runs of bytes other than ASCII white space.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap])))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:len(data)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.searchsorted(text_ends, starts, "right"), data[ends] == 10


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    hashes, owner, _ = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    whole = max(len(hashes) - width + 1, 0)
    rolled = np.zeros(whole, np.uint64)
    for i in range(width):
        rolled += hashes[i:whole + i] * _TURNS[i]
    rolled = mix(rolled)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            found.append(np.unique(rolled[start:end - width + 1]))
        else:
            short = hashes[start:end] * _TURNS[:end - start]
            found.append(mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start))[:end - start])
    return found
