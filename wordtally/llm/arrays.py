"""Hash words and lines of whole Arrow string columns with numpy.

A text column arrives as one byte buffer with row offsets.  Hashing the buffer
as a whole costs a few array passes, where a Python loop would handle one word
at a time.  Words never run from one row into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.int64).view(U64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Whole rows ``first`` to ``last`` of a column: their bytes and the offset of each row in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes; a NULL row has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield Texts(first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> U64(33))
    h = h * U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> U64(33))
    h = h * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


class PrefixHash:
    """Polynomial hashes of any ranges of one array of bytes or hashes, each in constant time."""

    _powers = np.ones(1, dtype=U64)
    _inverses = np.ones(1, dtype=U64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(PrefixHash._powers) < n:
            size = max(n, 1 << 20)
            PrefixHash._powers = np.cumprod(np.r_[U64(1), np.full(size, BASE, U64)])
            PrefixHash._inverses = np.cumprod(np.r_[U64(1), np.full(size, pow(BASE, -1, 2**64), U64)])
        self.sums = np.zeros(n, dtype=U64)
        np.cumsum((_BYTE[data] if data.dtype == np.uint8 else data) * PrefixHash._powers[: n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * PrefixHash._inverses[start] + (end - start).astype(U64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; row borders cut runs."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    border = np.zeros(len(inside) + 1, dtype=bool)
    border[offsets] = True
    before = np.r_[False, inside[:-1]]
    after = np.r_[inside[1:], False]
    return np.flatnonzero(inside & (~before | border[:-1])), np.flatnonzero(inside & (~after | border[1:])) + 1


def rows_of(start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each row's runs begin in ``start``, with the total at the end."""
    return np.searchsorted(start, offsets, side="left")


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive hashes; shorter than ``h`` by ``width - 1``."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = h[:n].copy()
    for k in range(1, width):
        out *= U64(BASE)
        out ^= out >> U64(29)
        out += h[k : k + n]
    return mix(out)
