"""Text batches stored as flat arrays, so tasks can avoid Python loops over words."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
# An odd multiplier for polynomial hashes modulo 2^64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match `pattern`, for use with `TextBatch.mask`."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
_UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a batch. Spans `bounds[i]:bounds[i + 1]` belong to text `i`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class TextBatch:
    """Texts concatenated as bytes, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(column, b"", b"\n")
        self.offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        raw = terminated.buffers()[2][: self.offsets[-1]].to_pybytes()
        self.raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mask(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def characters_before(self) -> np.ndarray:
        """Return the number of code points before each byte offset in the batch."""
        return sizes_to_offsets(self.mask(_UTF8_START_BYTES))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(edges[::2], edges[1::2], np.searchsorted(edges, self.offsets) // 2)

    def words(self, table: bytes = NOT_SPACE) -> tuple[Spans, pa.Array]:
        """Return the spans and contents of the maximal runs of a byte class."""
        mask = self.mask(table)
        spans = self.runs(mask)
        return spans, binary_array(
            self.data[mask], sizes_to_offsets(spans.ends - spans.starts)
        )


def batch_slices(column: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Split a column into slices of about `batch_bytes`, exceeding it by at most one value."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        change_mask(sizes_to_offsets(sizes)[:-1] // batch_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array, row_ids: np.ndarray, length: int) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_ids, minlength=length)), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
