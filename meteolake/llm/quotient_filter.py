"""Exact counters of packed numbers in little room: counting quotient filters.

A number of at most 64 bits is first permuted within its own range, which can be
undone and spreads the numbers evenly. Its high bits, the quotient, then say
where it stands in a sorted filter and cost about two bits each; only the other
bits, the remainder, are written out, all of them, so nothing is lost. Filters
are sorted, so several of them merge into one.
"""

from __future__ import annotations

import numpy as np

_FACTORS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MANY = 255  # counts from here on stand in a list of their own


def _steps(x: np.ndarray, bits: int, factors: list[int]) -> np.ndarray:
    mask = np.uint64((1 << bits) - 1)
    x = (x.astype(np.uint64) * np.uint64(factors[0])) & mask
    x ^= x >> np.uint64((bits + 1) // 2)
    return (x * np.uint64(factors[1])) & mask


def permute(x: np.ndarray, bits: int) -> np.ndarray:
    """Spread numbers below 2**bits over that range, each to a place of its own."""
    return _steps(x, bits, list(_FACTORS))


def restore(x: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that ``permute`` was given."""
    return _steps(x, bits, [pow(f, -1, 1 << 64) for f in reversed(_FACTORS)])


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of growing keys below 2**bits with their counts (1 or more)."""
    n = len(keys)
    low = np.uint64(max(bits - max(n.bit_length() - 1, 0), 0))  # bits of the remainder
    width = -(-int(low) // 8)
    ones = (keys >> low).astype(np.int64) + np.arange(n)
    heads = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    heads[ones] = 1
    rest = (keys & np.uint64((1 << int(low)) - 1)).astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    heads = np.packbits(heads, bitorder="little")
    parts = np.minimum(counts, _MANY).astype(np.uint8), counts[counts >= _MANY].astype(np.uint64)
    return np.array([n, low, len(heads)], np.uint32).tobytes() + heads.tobytes() + rest.tobytes() + b"".join(p.tobytes() for p in parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter."""
    n, low, size = (int(x) for x in np.frombuffer(data, np.uint32, 3))
    width, at = -(-low // 8), 12 + size
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, size, 12), bitorder="little"))
    rest = np.zeros((n, 8), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    keys = (ones - np.arange(n)).astype(np.uint64) << np.uint64(low) | rest.view("<u8").ravel() if n else np.zeros(0, np.uint64)
    counts = np.frombuffer(data, np.uint8, n, at + n * width).astype(np.int64)
    counts[counts == _MANY] = np.frombuffer(data[at + n * width + n:], np.uint64)
    return keys, counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct keys of some filters, their total counts, and for each entry of each filter in turn the place of its key."""
    keys = np.concatenate([k for k, _ in filters])
    order = np.argsort(keys, kind="stable")  # merges the sorted runs
    ranked = keys[order]
    new = np.concatenate((np.ones(min(len(keys), 1), bool), ranked[1:] != ranked[:-1]))
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    counts = np.concatenate([c for _, c in filters])[order]
    return ranked[starts], np.add.reduceat(counts, starts) if len(starts) else counts, places
