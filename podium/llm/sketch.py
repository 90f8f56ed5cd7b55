"""A count-min sketch that tells which hashes may occur more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# Two rows of counters. Only "twice or more" is kept of a merged counter, one
# bit, so the whole sketch has 2 * 2**27 bits, 32 MB, however much it has
# counted. Beyond some hundred million hashes it lets more and more through that
# occur once; it never hides one that occurs twice. Where few hashes are
# expected, rows are shorter.
ROWS = 2
ROW_BITS = 27
SLICE_BITS = 19
# Hashes that a task sketches at once, in about 30 MB, and input rows that it hashes at once.
PART_HASHES = 1 << 20
HASHED_ROWS = 1_000


def row_bits(expected: int | None) -> int:
    """Digits of a counter's number, with 32 counters in a row for each of so many hashes, or the most there are."""
    return ROW_BITS if expected is None else min(ROW_BITS, max(SLICE_BITS, (32 * expected).bit_length()))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each hash in a row: another stretch of its bits for each."""
    return (hashes >> np.uint64(64 - bits * (row + 1))).astype(np.uint32) & np.uint32((1 << bits) - 1)


class Repeated:
    """A merged sketch, compressed until a task first asks it."""

    def __init__(self, slices: dict[int, bytes], bits: int = ROW_BITS):
        self.slices, self.row_bits = slices, bits
        self.bits: np.ndarray | None = None

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been counted twice; always true if it was."""
        if self.bits is None:
            decompress = zstandard.ZstdDecompressor().decompress
            self.bits = np.zeros((ROWS << (self.row_bits - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
            for k, data in self.slices.items():
                self.bits[k] = np.frombuffer(decompress(data), np.uint8)
            self.slices = {}
        bits = self.bits.reshape(ROWS, -1)
        found = np.ones(len(hashes), bool)
        for row in range(ROWS):
            cells = _cells(hashes, row, self.row_bits)
            found &= (bits[row][cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _sketched(hashes: np.ndarray, row_size: int) -> Iterator[pa.RecordBatch]:
    """The compressed gaps between the counters that ``hashes`` fill, slice by slice; the first slice has their number."""
    n_slices = 1 << (row_size - SLICE_BITS)
    compress = zstandard.ZstdCompressor(level=1).compress
    for row in range(ROWS):
        cells = np.sort(_cells(hashes, row, row_size))
        if len(cells) > 2:  # a counter is never needed beyond two
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])]
        ends = np.searchsorted(cells, np.arange(n_slices + 1, dtype=np.uint64) << np.uint64(SLICE_BITS))
        parts = [np.diff(cells[a:b] & np.uint32((1 << SLICE_BITS) - 1), prepend=np.uint32(0)) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row * n_slices, (row + 1) * n_slices), pa.int32()), pa.array([compress(p.tobytes()) for p in parts]),
             pa.array([len(hashes) if row == k == 0 else 0 for k in range(n_slices)], pa.int64())],
            ["slice", "cells", "n"])


def sketches(batches: Iterator[pa.RecordBatch], hashes_of, row_size: int) -> Iterator[pa.RecordBatch]:
    """Sketches of the hashes of all ``batches``, a new one whenever ``PART_HASHES`` have come together."""
    kept, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, HASHED_ROWS):
            kept.append(hashes_of(batch.slice(at, HASHED_ROWS)))
            n += len(kept[-1])
            if n >= PART_HASHES:
                yield from _sketched(np.concatenate(kept), row_size)
                kept, n = [], 0
    if n:
        yield from _sketched(np.concatenate(kept), row_size)


def count_hashes(rows: DataFrame, hashes_of, columns: list[str], expected: int | None = None) -> tuple[Repeated, int]:
    """Sketch the hashes that ``hashes_of`` (a function of an Arrow batch) gives for all rows, and count them.

    With about so many ``expected``, the sketch is no larger than they need.

    Each partition sketches its own hashes, a bounded number at once. Such a
    sketch is mostly zeros, so it is sent as the compressed gaps between its
    filled counters, cut into slices that are added up side by side.
    """
    row_size = row_bits(expected)

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, n = np.zeros(1 << SLICE_BITS, np.uint8), 0
        decompress = zstandard.ZstdDecompressor().decompress
        for part in parts:
            for gaps in part["cells"]:
                cells = np.cumsum(np.frombuffer(decompress(gaps), np.uint32))
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[cells[1:][cells[1:] == cells[:-1]]] = 2
            n += part["n"].sum()
        bits = np.packbits(counts > 1, bitorder="little").tobytes()
        yield pd.DataFrame({"slice": part["slice"].iloc[:1], "bits": [zstandard.ZstdCompressor(level=1).compress(bits)], "n": [n]})

    merged = (rows.select(*columns)
              .mapInArrow(lambda batches: sketches(batches, hashes_of, row_size), "slice int, cells binary, n long")
              .groupBy("slice").applyInPandas(merge, "slice int, bits binary, n long").collect())
    return Repeated({r.slice: bytes(r.bits) for r in merged}, row_size), sum(r.n for r in merged)
