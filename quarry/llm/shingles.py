"""Hashes of words and of word windows for whole Arrow batches of texts, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK = 2_000_000

_RANDOM = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64, kept for the next batch."""
    if len(_powers.get(int(base), ())) <= n:
        steps = np.full(max(n, CHUNK) + 1, base, np.uint64)
        steps[0] = 1
        _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return _powers[int(base)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hashed(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start and end among them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    first[inner] = ~blank[inner]
    last[inner - 1] = ~blank[inner - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A polynomial of the word's bytes, as a difference of prefix sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[data] * _power(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[last] - sums[first]) * _power(_INVERSE, len(data))[first]
    return mixed(hashes), np.searchsorted(first, ends)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """For every text the hashes of its words in order. Words are separated by the space
    and the characters tab to CR; with ``lower``, A-Z count as a-z. A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK, "right")) - 1)
        part = data[ends[at] : ends[to]]
        hashes, places = _hashed(_LOWER[part] if lower else part, ends[at : to + 1] - ends[at])
        for a, b in zip(places[:-1], places[1:], strict=True):
            yield hashes[a:b]
        at = to


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` words; of all words together if there are fewer,
    and none without words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : len(words) - size + 1 + i]
    return mixed(total)
