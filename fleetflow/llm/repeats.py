"""Find which windows of a corpus may repeat, in one bounded-memory pass.

Every window of ``width`` units (words or bytes) holds several shorter grams; the gram
with the least hash is the window's anchor.  Equal windows have equal anchors, so an
anchor's count is never below that of a window it stands for.  Anchors are counted in a
count-min sketch: each task counts its own rows, the partial sketches are added up, and
only one bit per cell ("two or more") goes back to the tasks.  A window whose anchor
falls into a cell with one entry is certainly unique; all others go to an exact pass.

The sketch has a fixed size whatever the corpus.  A corpus that overfills it sends more
windows to the exact pass, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetflow.llm.text import default_partitions, sliding_min, starts_within, window_hashes

CELL_BITS = 26
ROWS = 2
_CHUNK_BITS = 18
_FLUSH = 1 << 21
RUN = 63  # windows in one run at most, so that a run's windows fit the bits of a positive long


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The cell of each anchor in one row of the sketch."""
    return ((anchors >> np.uint64(row * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


@dataclass(frozen=True)
class Windows:
    """What repeats: windows of ``width`` units, anchored by grams of ``gram`` units."""

    width: int
    gram: int

    def anchors(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of every window, and which windows lie inside one document."""
        if len(values) < self.width:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        return (sliding_min(window_hashes(values, self.gram), self.width - self.gram + 1),
                starts_within(offsets, self.width))

    def anchor_grams(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The hash of every gram that anchors a window, once for each place where it stands.

        Two equal windows, even overlapping ones, have their anchors at different places,
        so a repeated window's anchor comes at least twice.
        """
        least, inside = self.anchors(values, offsets)
        if not len(least):
            return least
        grams, reach = window_hashes(values, self.gram), self.width - self.gram + 1
        none = np.full(reach - 1, ~np.uint64(0))
        flipped = np.concatenate([none, np.where(inside, ~least, ~np.uint64(0)), none])
        return grams[~sliding_min(flipped, reach) == grams]  # the greatest anchor of the windows over each gram

    def runs(self, anchors: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each run of neighbouring windows with one anchor, ``RUN`` windows at most."""
        at = np.flatnonzero(inside)
        if not len(at):
            return at, at
        doc = np.searchsorted(offsets, at, side="right")
        new = np.ones(len(at), bool)
        new[1:] = (anchors[at[1:]] != anchors[at[:-1]]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        into = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        first = np.flatnonzero(into % RUN == 0)
        return at[first], np.diff(np.append(first, len(at)))


def repeated_cells(docs: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """The merged sketch, as one packed bit per cell: set if its anchors were seen twice or more.

    ``read`` turns Arrow batches of ``docs`` into arrays of anchor grams.
    """
    chunks = 1 << (CELL_BITS - _CHUNK_BITS)

    def partial(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate(held)
        for row in range(ROWS):
            cell, n = np.unique(cells(anchors, row), return_counts=True)
            n = np.minimum(n, 2).astype(np.uint8)
            cuts = np.searchsorted(cell, np.arange(chunks + 1) << _CHUNK_BITS)
            at = [i for i in range(chunks) if cuts[i] < cuts[i + 1]]
            inner = (cell & ((1 << _CHUNK_BITS) - 1)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array([row * chunks + i for i in at], pa.int32()),
                pa.array([inner[cuts[i]:cuts[i + 1]].tobytes() for i in at], pa.binary()),
                pa.array([n[cuts[i]:cuts[i + 1]].tobytes() for i in at], pa.binary())], ["chunk", "cell", "n"])

    def sketch(batches):
        held, size = [], 0
        for anchors in read(batches):
            held.append(anchors)
            size += len(anchors)
            if size >= _FLUSH:
                yield from partial(held)
                held, size = [], 0
        if size:
            yield from partial(held)

    def merge(batches):
        """Rows come sorted by chunk; only one chunk's counters are in memory."""
        now, total = None, None
        for batch in batches:
            for chunk, cell, n in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk != now:
                    if now is not None:
                        yield bits(now, total)
                    now, total = chunk, np.zeros(1 << _CHUNK_BITS, np.uint8)
                at = np.frombuffer(cell, np.uint32)
                total[at] = np.minimum(total[at] + np.frombuffer(n, np.uint8), 2)
        if now is not None:
            yield bits(now, total)

    def bits(chunk, total):
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["chunk", "bits"])

    n = min(default_partitions(docs.sparkSession), ROWS * chunks)
    merged = (docs.mapInArrow(sketch, "chunk int, cell binary, n binary")
              .repartition(n, "chunk").sortWithinPartitions("chunk").mapInArrow(merge, "chunk int, bits binary"))
    out = np.zeros((ROWS * chunks, (1 << _CHUNK_BITS) // 8), np.uint8)
    for chunk, packed in merged.collect():  # ROWS * 2**CELL_BITS / 8 bytes in all, whatever the corpus
        out[chunk] = np.frombuffer(packed, np.uint8)
    return out.reshape(ROWS, -1)


def may_repeat(anchors: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether each anchor was counted at least twice in every row of the sketch."""
    out = np.ones(len(anchors), bool)
    for row in range(ROWS):
        cell = cells(anchors, row)
        out &= (sketch[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
    return out
