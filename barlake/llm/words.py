"""Words of a text column as 64-bit hashes, a batch at a time.

Counting, shingling and scoring whole corpora needs a number per word, not the
word itself. The functions here read the bytes of an Arrow string column where
they lie and hash every word of the batch with numpy, without a Python object per
word. Equal words, A-Z read as a-z, get equal hashes in every task and session.

Word hashes are polynomials over a table of random numbers, modulo 2**64. Two
different words of a corpus of a billion words collide with a chance of about one
in forty, and then count as one word.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_RATIO = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20
#: Bytes of text that the functions of this package work on at once.
CHUNK_BYTES = 1 << 20


def _separators(pattern_bytes: set[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[sorted(pattern_bytes)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _separators({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS = _separators({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_AS_WRITTEN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
_BYTES = _AS_WRITTEN.copy()
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power_table(length: int, up: bool) -> np.ndarray:
    """The powers 0 to length of the ratio, or of its inverse modulo 2**64."""
    if len(_powers[up]) <= length:
        base = _RATIO if up else pow(_RATIO, -1, 1 << 64)
        table = np.full(max(length, _SEGMENT) + 1, base, np.uint64)
        table[0] = 1
        _powers[up] = np.cumprod(table, dtype=np.uint64)
    return _powers[up]


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker outlives its tasks. What it keeps for later is missing to the JVM beside it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts of about ``most`` bytes: first row, row after the last, bytes, offsets.

    A longer text is a run of its own. Memory that was freed meanwhile is given back after the last.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    release_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word (with one more at the end)."""
    gap = separators[data]
    begins, ends = ~gap, ~gap
    begins[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = ~gap[inner]
    ends[inner - 1] = ~gap[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash for each word that begins and ends at these bytes; A-Z count as a-z if ``fold``."""
    values = _BYTES if fold else _AS_WRITTEN
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        part = data[base : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _power_table(len(part), True)[: len(part)], dtype=np.uint64, out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * _power_table(len(part), False)[a])
        i = j
    return out


def combine(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, one for each word that begins such a run."""
    count = max(0, len(hashes) - length + 1)
    out = hashes[:count].copy()
    for k in range(1, length):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += hashes[k : k + count]
    return mix(out)


def runs_within(first_words: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the words that begin a run of ``length`` words inside their own text."""
    counts = np.maximum(np.diff(first_words) - length + 1, 0)
    total = int(counts.sum())
    shift = np.repeat(first_words[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(total) + shift
