"""64-bit hashes of words and word n-grams for many texts at once.

Words are the runs of bytes between ASCII white space (space, \\t, \\n, \\v, \\f, \\r).
A word's hash depends on its bytes alone: the bytes' values times the powers of
an odd constant, summed modulo 2**64 and divided by the power at the word's
start, so one running sum over a buffer yields all its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 17  # bytes hashed at a time: the 8-byte sums stay in the cache


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)
#: One odd factor for each place in an n-gram.
_PLACE = mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = 4 << 20, rows: int = 60_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or one longer text, and at most ``rows`` rows."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            end = min(at + rows, max(at + 1, int(np.searchsorted(sizes, before + size, "right"))))
            yield batch.slice(at, end - at)
            at = end


def word_bounds(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer."""
    gap = np.concatenate(([True], _SPACE[np.frombuffer(buffer, np.uint8)], [True]))
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    return edge[::2], edge[1::2]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and where each text's words begin (one entry more than texts)."""
    buffer = b"\n".join(texts)
    starts, ends = word_bounds(buffer)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    raw = np.frombuffer(buffer, np.uint8)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + _SEGMENT, "right")))
        n = int(ends[j - 1] - lo)
        up, down = (_UP, _DOWN) if n <= _SEGMENT else (_powers(_BASE, n), _DOWN)  # one word longer than a segment
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUE[raw[lo:lo + n]] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(out), np.searchsorted(starts, offsets)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on; the last n - 1 words begin none."""
    m = len(words) - n + 1
    if m <= 0:
        return words[:0]
    total = words[:m] * _PLACE[0]
    for k in range(1, n):
        total += words[k:k + m] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Each text's distinct n-word shingles, sorted; a shorter text is one shingle of all its words."""
    words, at = word_hashes(texts)
    grams, out = ngrams(words, n), []
    for lo, hi in zip(at[:-1], at[1:]):
        if hi - lo >= n:
            out.append(np.unique(grams[lo:hi - n + 1]))
        else:
            out.append(ngrams(words[lo:hi], int(hi - lo)) if hi > lo else words[:0])
    return out


def byte_ngrams(raw: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n bytes from each byte on."""
    up, down = (_UP, _DOWN) if len(raw) <= _SEGMENT else (_powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 1 << 64), len(raw)))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[:max(len(raw) - n + 1, 0)])
