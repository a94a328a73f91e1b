"""Words of whole text columns, found and hashed a block of documents at a time.

A block is the UTF-8 bytes of some documents laid end to end. One pass of array
operations finds every word and a 64-bit hash of its lower-cased bytes, so no
Python loop runs per word. A word hash is a polynomial in the word's bytes,
taken as the difference of two prefix sums (modulo 2**64) and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def _byte_classes(is_word: np.ndarray) -> np.ndarray:
    """For each byte 0 if it separates words, else its A-Z-lowered value plus 1."""
    byte = np.arange(256, dtype=np.uint16)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return np.where(is_word[lower], lower + 1, 0).astype(np.uint16)


_b = np.arange(256)
# Words between white space: space and bytes 9 to 13 separate.
SPACED = _byte_classes(~((_b == 32) | ((_b >= 9) & (_b <= 13))))
# Words of letters and digits: 0-9, a-z and everything beyond ASCII.
ALPHANUMERIC = _byte_classes(((_b >= 48) & (_b <= 57)) | ((_b >= 97) & (_b <= 122)) | (_b >= 128))


class Block(NamedTuple):
    """Bytes of consecutive rows: row i of the block is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte starts and ends of a block's words, their hashes, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[Block]:
    """A text column's rows in order, in blocks of up to `limit` bytes or one longer row; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that what is worked out for one of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64; short runs are kept for the next call."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        run = np.full(max(n, 1 << 20), base, np.uint64)
        run[0] = 1
        kept = np.cumprod(run, dtype=np.uint64)
        if n <= 1 << 22:
            _powers[base] = kept
    return kept[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums of value[i] * BASE**i modulo 2**64, from 0 for the empty prefix."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal contents wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def find_words(block: Block, classes: np.ndarray) -> Words:
    """Every word of the block; words never reach over the end of a row."""
    values = classes[block.data]
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = values > 0
    edge = np.zeros(len(values) + 1, bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = span_hashes(prefix_hashes(values), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive word hashes, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i:i + n]
    return mix(total + np.uint64(length))
