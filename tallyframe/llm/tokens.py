"""Cutting whole batches of texts into hashed words with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes below 0x80 that are neither digits nor letters; UTF-8 uses the others for characters from U+0080 on.
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64, endpoint=False)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The hash base to the powers 0 to n, and its inverse to the same powers, modulo 2 ** 64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash sums before each byte; (sum[b] - sum[a]) * inverse[a] is the hash of the bytes a to b."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of whole texts: first and last row, their bytes, and where each text begins and the last ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and how many words each text has."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]  # a word may end one text and another begin the next
    cut = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hashed_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word in lower case (A-Z only), and how many words each text has."""
    starts, ends, counts = word_bounds(data, offsets, separators)
    sums = prefix_hashes(LOWER[data])
    return mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts]), counts


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words."""
    power, inverse = powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
