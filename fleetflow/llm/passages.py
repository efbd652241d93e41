"""Remove passages that repeat anywhere in the corpus, word for word.

A passage is a window of ``width`` consecutive words; every word that a repeated window
covers goes, in all of its copies.  Two passes over the texts do it:

1. a count-min sketch of window anchors (:mod:`fleetflow.llm.repeats`) overestimates how
   often each window occurs, so a window it calls unique is unique;
2. the windows that may repeat are counted exactly.  They travel as runs of neighbouring
   windows; equal runs are added up before the shuffle, so a passage that stands in a third
   of all documents costs each task one row.

Null and empty texts have no words and stay as they are.  Equal rows are each other's
copies.  A text of fewer than ``width`` words is never touched.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.llm.repeats import Windows, may_repeat, repeated_cells
from fleetflow.llm.text import Scratch, hash_words, mix, save, signed, slices, split_words, window_hashes

WIDTH = 35
_RUNS = "key long, doc_id long, start int, anchor long, run long, windows array<long>"


def _run_hash(windows: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One hash for a run's words: its first, middle and last windows cover them all."""
    out = size.astype(np.uint64)
    for at in (start, start + size // 2, start + size - 1):
        out = mix(windows[at] + out)
    return out


def _keyed(docs: DataFrame) -> DataFrame:
    """Id and text with a key that also tells rows of one id apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")


def repeated_runs(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where repeated windows start: ``key``, ``doc_id`` and an array of (word, bits) per document.

    Bit i of ``bits`` stands for the window that starts i words after ``word``.
    """
    kind = Windows(width, max(1, width // 4))
    texts = _keyed(docs)

    def words(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                offsets, found = split_words(part.column("text"))
                yield part, offsets, hash_words(found)

    sketch = docs.sparkSession.sparkContext.broadcast(  # a fixed number of bytes
        repeated_cells(docs.select("text"), lambda batches: (kind.anchor_grams(h, o) for _, o, h in words(batches))))

    def runs(batches):
        for part, offsets, hashes in words(batches):
            anchors, inside = kind.anchors(hashes, offsets)
            inside &= may_repeat(anchors, sketch.value)
            start, size = kind.runs(anchors, inside, offsets)
            windows = window_hashes(hashes, width)
            row = np.searchsorted(offsets, start, side="right") - 1
            ends = np.concatenate([[0], np.cumsum(size)])
            at = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
            yield pa.RecordBatch.from_arrays([
                part.column("key").take(pa.array(row)), part.column("doc_id").take(pa.array(row)),
                pa.array((start - offsets[row]).astype(np.int32)), pa.array(signed(anchors[start])),
                pa.array(signed(_run_hash(windows, start, size))),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(signed(windows[at])))],
                ["key", "doc_id", "start", "anchor", "run", "windows"])

    with Scratch(docs.sparkSession) as scratch:
        found = scratch.save(texts.mapInArrow(runs, _RUNS), "runs")
        distinct = scratch.save(found.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows")), "distinct")
        each = distinct.select("anchor", "run", "n", F.posexplode("windows").alias("i", "window"))
        repeated = each.groupBy("anchor", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
        bits = (each.where("n = 1").join(repeated, ["anchor", "window"])
                .groupBy("anchor", "run").agg(F.expr("bit_or(shiftleft(1L, i))").alias("bits"))
                .union(distinct.where("n > 1").select("anchor", "run", F.expr("shiftrightunsigned(-1L, 64 - size(windows))"))))
        return save(found.select("key", "doc_id", "start", "anchor", "run").join(bits, ["anchor", "run"])
                    .groupBy("key", "doc_id").agg(F.collect_set(F.struct("start", "bits")).alias("runs")), "repeats")


def _covered(runs, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words some repeated window covers."""
    edges = np.zeros(n + 1, np.int64)
    for run in runs:
        at = run["start"] + np.flatnonzero([(run["bits"] >> i) & 1 for i in range(run["bits"].bit_length())])
        np.add.at(edges, at, 1)
        np.add.at(edges, at + width, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(text: str, runs, width: int) -> tuple[str, int, int]:
    """The text without covered words, the number of its words and of those removed."""
    raw = text.encode()
    words = raw.split()
    if not runs:
        return text, len(words), 0
    gone = _covered(runs, width, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    starts, at = [], 0
    for word in words:
        at = raw.index(word, at)
        starts.append(at)
        at += len(word)
    starts.append(len(raw))
    kept, last = [], 0
    for a, b in edges.reshape(-1, 2).tolist():
        kept.append(raw[last:starts[a]])
        last = starts[b]
    kept.append(raw[last:])
    return b"".join(kept).decode(), len(words), int(gone.sum())


def cut_repeats(docs: DataFrame, width: int = WIDTH, counts: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns and all rows stay.

    With ``counts``, returns ``doc_id``, ``text``, ``n_words`` and ``n_removed`` instead.
    """
    runs = repeated_runs(docs, width).withColumnRenamed("doc_id", "id")
    columns = ["doc_id", "text"] if counts else docs.columns
    held = docs.select(F.struct(*columns).alias("row"), F.xxhash64("doc_id", "text").alias("at"))
    joined = held.join(runs, (F.col("at") == F.col("key")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")), "left")
    flat = joined.select("row.*", F.col("runs").alias(" runs"))
    schema = T.StructType(flat.schema.fields[:-1])
    if counts:
        schema = schema.add("n_words", "long").add("n_removed", "long")
    place = columns.index("text")

    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                done = [(None, 0, 0) if text is None else _cut(text, runs, width)
                        for text, runs in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist())]
                out = batch.columns[:-1]
                out[place] = pa.array([d[0] for d in done], batch.schema.field(place).type)
                if counts:
                    out += [pa.array([d[i] for d in done], pa.int64()) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return flat.mapInArrow(cut, schema)
