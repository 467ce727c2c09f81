"""Vectorised words and word hashes over Arrow columns of text.

Texts stay in Arrow's buffers: words are found and hashed with numpy over whole
slices of a column, never one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters; other scripts count as letters.
NOT_ALNUM = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SLICE_BYTES = 1 << 20

_MULT = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of some texts: a hash and byte range for each, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i]:bounds[i + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str | int = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text; a longer text is a run of its own."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULT), -1, 1 << 64))
    out = []
    for base in (_MULT, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(4)
def _symbols(lower: bool) -> np.ndarray:
    values = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64)
    return values[np.frombuffer(LOWER, np.uint8)] if lower else values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a sequence, given the hash of all but its last element and that of the last."""
    return mix(a * _MULT + b)


def prefix_sums(data: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``down``: bytes a:b hash to ``mix((sums[b] - sums[a]) * down[a])`` wherever they stand."""
    size = max(SLICE_BYTES + (1 << 20), 1 << int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_symbols(lower)[data] * up[: len(data)], out=sums[1:])
    return sums, down


def words(data: np.ndarray, at: np.ndarray, separators: bytes = SPACES, lower: bool = True) -> Words:
    """Words between ``separators``; ASCII letters count as lower case if ``lower``."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64))
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums, down = prefix_sums(data, lower)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, at))


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as byte planes of their steps, which Spark's block compression shrinks well."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as byte planes."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def distinct_counts(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs (or the sums of ``counts``)."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
    if len(values) == 0:
        return values, np.zeros(0, np.int64)
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    total = np.diff(np.append(new, len(values))) if counts is None else np.add.reduceat(counts, new)
    return values[new], total


_PRIMES = [11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many byte ranges; those of 32 bytes and more go through the xxhash package one by one."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in _PRIMES)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    fours = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    size = ends - starts
    out = np.empty(len(starts), np.uint64)
    order = np.argsort(np.minimum(size, 32).astype(np.uint8), kind="stable")
    cuts = np.searchsorted(size[order], np.arange(33)) if len(order) else np.zeros(33, np.int64)
    for n in range(32):
        which = order[cuts[n] : cuts[n + 1]]
        if len(which) == 0:
            continue
        at, left = starts[which], n
        h = np.full(len(which), (seed + _PRIMES[4] + n) % 2**64, np.uint64)
        while left >= 8:
            h = _turn(h ^ _turn(eights[at] * p2, 31) * p1, 27) * p1 + p4
            at, left = at + 8, left - 8
        if left >= 4:
            h = _turn(h ^ fours[at].astype(np.uint64) * p1, 23) * p2 + p3
            at, left = at + 4, left - 4
        for _ in range(left):
            h = _turn(h ^ data[at].astype(np.uint64) * p5, 11) * p1
            at = at + 1
        h ^= h >> np.uint64(33)
        h *= p2
        h ^= h >> np.uint64(29)
        h *= p3
        out[which] = h ^ (h >> np.uint64(32))
    long = order[cuts[32] :]
    raw, digest = data.tobytes() if len(long) else b"", xxhash.xxh64_intdigest
    out[long] = np.fromiter((digest(raw[a:b], seed) for a, b in zip(starts[long].tolist(), ends[long].tolist())), np.uint64, len(long))
    return out
