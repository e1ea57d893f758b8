"""A count-min sketch that finds which hashes may occur more than once in a corpus.

Two rows of counters stop at two, since only "once" and "more than once" matter. Each task sends its
counters as gaps between the cells it hit (about a byte a hash); ranges of cells are merged apart
from each other and become one bit per cell. Estimates are never too low: every hash that occurs
twice passes, and so do a few that don't, which the caller's exact grouping drops.

The merged sketch has a fixed size, ``2 * 2**width_bits`` bits (128 MB by default), whatever the
corpus. The driver gathers and broadcasts it compressed, range by range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from commitlake.llm.tables import stored
from commitlake.llm.words import mix

WIDTH_BITS = 29
_RANGE_BITS = 22
_FLUSH = 1 << 22


def _cells(hashes: np.ndarray, width_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's cell in either row."""
    other = mix(hashes + np.uint64(0x632BE59BD9B4E019))
    shift = np.uint64(64 - width_bits)
    return (hashes >> shift).astype(np.uint32), (other >> shift).astype(np.uint32)


def pack_gaps(cells: np.ndarray) -> bytes:
    """Sorted cells as bytes: 255 moves on by 255, any other byte moves on and names a cell."""
    gaps = np.diff(cells.astype(np.int64), prepend=0)
    far = gaps // 255
    out = np.full(int(far.sum()) + len(gaps), 255, np.uint8)
    out[np.cumsum(far + 1) - 1] = gaps % 255
    return out.tobytes()


def unpack_gaps(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


class RepeatSketch:
    """The merged sketch, shipped compressed to every worker, which unpacks it once."""

    _unpacked: dict[str, np.ndarray] = {}

    def __init__(self, ranges: Broadcast, width_bits: int, total: int):
        self.ranges, self.width_bits, self.total, self.name = ranges, width_bits, total, uuid.uuid4().hex

    def _bits(self) -> np.ndarray:
        if self.name not in self._unpacked:
            self._unpacked.clear()
            bits = np.zeros((2, max(1, 1 << self.width_bits >> 3)), np.uint8)
            for row, first, packed in self.ranges.value:
                part = np.frombuffer(zlib.decompress(packed), np.uint8)
                bits[row, first * len(part) : (first + 1) * len(part)] = part
            self._unpacked[self.name] = bits
        return self._unpacked[self.name]

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, cells in zip(self._bits(), _cells(hashes, self.width_bits), strict=True):
            found &= (row[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & np.uint8(1) > 0
        return found


def sketch_repeats(texts: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width_bits: int = WIDTH_BITS) -> RepeatSketch:
    """Count the hashes that ``hashes_of`` finds in every batch of ``texts``."""
    range_bits = min(_RANGE_BITS, width_bits)

    def sketch(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(held)
        rows, ranges, packed, counts = [], [], [], []
        for row, cells in enumerate(_cells(hashes, width_bits)):
            cells.sort()
            third = np.zeros(len(cells), bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            cuts = np.searchsorted(cells, np.arange(0, (1 << width_bits) + 1, 1 << range_bits))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                rows.append(row)
                ranges.append(k)
                packed.append(pack_gaps(cells[cuts[k] : cuts[k + 1]] - np.uint32(k << range_bits)))
                counts.append(len(hashes) if not row and len(rows) == 1 else 0)
        return pa.record_batch([pa.array(rows, pa.int32()), pa.array(ranges, pa.int32()), pa.array(packed, pa.binary()), pa.array(counts, pa.int64())], names=["row", "range", "cells", "n"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size >= _FLUSH:
                    yield sketch(held)
                    held, size = [], 0
        if size:
            yield sketch(held)

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, n = np.zeros(1 << range_bits, bool), np.zeros(1 << range_bits, bool), 0
        for part in parts:
            for packed in part.column("cells"):
                cells = unpack_gaps(packed.as_buffer())
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
            n += sum(part.column("n").to_pylist())
        bits = zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([bits], pa.binary()), pa.array([n], pa.int64())], names=["row", "range", "bits", "n"])

    merged = stored(
        texts.mapInArrow(partial, "row int, range int, cells binary, n long").groupBy("row", "range").applyInArrow(merge, "row int, range int, bits binary, n long"), "sketch"
    )
    ranges, total = [], 0
    for row in merged.toLocalIterator():
        ranges.append((row["row"], row["range"], bytes(row["bits"])))
        total += row["n"]
    return RepeatSketch(texts.sparkSession.sparkContext.broadcast(ranges), width_bits, total)
