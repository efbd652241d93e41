"""Exact substring deduplication: drop bytes of long strings that also start earlier.

A byte goes if a string of ``width`` bytes covers it that also starts earlier in the corpus,
in a document with a smaller id or before it in the same document.  Strings never cross
documents and are judged on the input, not on what is left of it.

1. A count-min sketch of window anchors (:mod:`fleetflow.llm.repeats`) drops stretches of
   text that surely occur once.
2. The remaining stretches meet by anchor.  A task sends a stretch that it has met before
   without its bytes, so copies cost little and burden no single task.
3. Each task builds suffix arrays over distinct stretches by two-stage sorting: only
   suffixes smaller than their successors are sorted directly, scans over the buckets induce
   the order of the rest.  Neighbours with a common prefix of ``width`` bytes are the same
   string; all but the earliest are marked.

Null and empty texts have no bytes.  Rows that share id and text count as one document.
Rows without an id come first.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.repeats import Windows, may_repeat, repeated_cells
from fleetflow.llm.text import default_partitions, mix, save, signed, slices, window_hashes

WIDTH = 100
_GRAM = 20
_CHUNK = 1 << 20
_SEEN = 400_000
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_RUNS = "key long, doc_id long, start long, size int, anchor long, run long, bytes binary"


def _words(text: np.ndarray, extra: int) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8 + extra, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text) + extra, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(out)]
    return out


def _direct(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the ``depth`` bytes that start there, eight bytes at a time."""
    out = at[np.argsort(words[at], kind="stable")]
    same = words[out[1:]] == words[out[:-1]]
    for done in range(8, depth, 8):
        tied = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        if not len(tied):
            break
        group = np.cumsum(np.concatenate([[True], ~same]))[tied]
        rows = out[tied]
        key = words[rows + done]
        order = np.lexsort((key, group))
        out[tied] = rows[order]
        key = key[order]
        joined = np.zeros(len(out), bool)
        joined[tied[1:]] = (group[1:] == group[:-1]) & (key[1:] == key[:-1])
        same = joined[1:]
    return out


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """All positions of ``text`` (bytes), ordered by at least the first ``depth`` bytes of their suffixes."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    words = _words(text, depth + 8) if words is None else words
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n))
    rises = np.append(text[change] < text[change + 1], False)  # a text's end is smaller than any byte
    smaller = rises[following]  # than the next suffix
    direct = _direct(words, np.flatnonzero(smaller), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        front = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = [front]
        while len(front):  # a run of one byte induces itself, one position at a time
            front = front[front > 0] - 1
            front = front[text[front] == byte]
            bucket.append(front)
        bucket = np.concatenate([*bucket, direct[cuts[byte]:cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            first = text[before]
            for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def later_copies(text: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Which ``valid`` positions start a string of ``width`` bytes that an earlier valid position starts too."""
    words = _words(text, width + 8)
    order = suffix_array(text, width, words)
    order = order[valid[order]]
    out = np.zeros(len(text), bool)
    if len(order) > 1:
        pairs = np.arange(1, len(order))  # neighbours whose common prefix is long enough so far
        for done in [*range(0, width - 8, 8), max(0, width - 8)]:
            pairs = pairs[words[order[pairs] + done] == words[order[pairs - 1] + done]]
        new = np.ones(len(order), bool)
        new[pairs] = False
        starts = np.flatnonzero(new)
        first = np.minimum.reduceat(order, starts)
        out[order] = order != np.repeat(first, np.diff(np.append(starts, len(order))))
    return out


def _mark(batches, width: int):
    """Bits of repeated windows for runs that come sorted by anchor, then by place in the corpus.

    An anchor may go on in the next batch; the strings it had so far are remembered by hash.
    """
    last, known = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, start, size, anchor, run = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        raw = batch.column(6).cast(pa.large_binary()).to_pylist()
        every = (1 << size.astype(np.int64)) - 1
        _, first, which = np.unique(run, return_index=True, return_inverse=True)
        rows = np.flatnonzero(np.isin(np.arange(len(run)), first) & np.array([r is not None for r in raw]))
        bits = np.zeros(len(run), np.int64)
        if len(rows):
            counts = size[rows].astype(np.int64)
            ends = np.cumsum(counts)
            offset = np.arange(ends[-1]) - np.repeat(ends - counts, counts)

            def text_of(chosen):
                """The runs' bytes one after another, and where their windows start."""
                text = np.frombuffer(b"".join([raw[i] for i in rows[chosen].tolist()]), np.uint8)
                lengths = counts[chosen] + width - 1
                return text, np.repeat(np.cumsum(lengths) - lengths, counts[chosen]) + offset[np.repeat(chosen, counts)]

            text, at = text_of(np.ones(len(rows), bool))
            hashes = window_hashes(_BYTE_VALUES[text], width)[at]
            owner = np.repeat(anchor[rows], counts)
            later = np.isin(hashes, known) & (owner == last)
            # only runs that share a string with others, or with themselves, have anything to sort
            ranked = np.argsort(hashes)
            same = hashes[ranked[1:]] == hashes[ranked[:-1]]
            shared = np.zeros(len(hashes), bool)
            shared[ranked[1:][same]] = shared[ranked[:-1][same]] = True
            chosen = np.logical_or.reduceat(shared, ends - counts)
            if chosen.any():
                text, at = text_of(chosen)
                valid = np.zeros(len(text), bool)
                valid[at] = True
                later[np.repeat(chosen, counts)] |= later_copies(text, valid, width)[at]
            bits[rows] = np.bitwise_or.reduceat(later.astype(np.int64) << offset, ends - counts)
            known = np.union1d(known if last == anchor[-1] else hashes[:0], hashes[owner == anchor[-1]])
            last = anchor[-1]
        head = first[which]
        copy = np.array([r is None for r in raw]) | (start != start[head]) | (key != key[head])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2),
                                          pa.array(np.where(copy, every, bits[head]))], ["key", "doc_id", "start", "bits"])


def repeated_runs(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document with any: ``key``, ``doc_id`` and (start, bits) of windows that also start earlier."""
    kind = Windows(width, _GRAM)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"),
                        F.col("text").cast("binary").alias("text"))

    def values(batches):
        for batch in batches:
            for part in slices(batch, "text", _CHUNK):
                raw = [t or b"" for t in part.column("text").to_pylist()]
                text = b"".join(raw)
                yield part, text, np.cumsum([0, *map(len, raw)]), _BYTE_VALUES[np.frombuffer(text, np.uint8)]

    sketch = docs.sparkSession.sparkContext.broadcast(  # a fixed number of bytes
        repeated_cells(texts.select("text"), lambda batches: (kind.anchor_grams(v, o) for _, _, o, v in values(batches))))

    def runs(batches):
        seen: dict[int, tuple] = {}  # the earliest place of each run that this task has met
        for part, text, offsets, value in values(batches):
            anchors, inside = kind.anchors(value, offsets)
            inside &= may_repeat(anchors, sketch.value)
            start, size = kind.runs(anchors, inside, offsets)
            windows = window_hashes(value, width)
            row = np.searchsorted(offsets, start, side="right") - 1
            run = size.astype(np.uint64)
            for at in (start, start + size - 1):  # these two windows cover the run
                run = mix(windows[at] + run)
            keys, ids = part.column("key").take(pa.array(row)), part.column("doc_id").take(pa.array(row))
            begin, own = (start - offsets[row]).tolist(), []
            if len(seen) > _SEEN:
                seen = {}
            for place, h, a, b in zip(zip(pc.fill_null(ids, -(1 << 63)).to_pylist(), keys.to_pylist(), begin),
                                      run.tolist(), start.tolist(), (start + size + width - 1).tolist()):
                before = seen.get(h)
                if before is not None and before < place:
                    own.append(None)  # a later copy: all of its strings also start earlier
                else:
                    seen[h] = place
                    own.append(text[a:b])
            yield pa.RecordBatch.from_arrays([keys, ids, pa.array(begin, pa.int64()), pa.array(size.astype(np.int32)),
                                              pa.array(signed(anchors[start])), pa.array(signed(run)), pa.array(own, pa.binary())],
                                             ["key", "doc_id", "start", "size", "anchor", "run", "bytes"])

    found = texts.mapInArrow(runs, _RUNS)
    # copies that are settled already need not meet the others, so a very common passage burdens no single task
    meet = F.when(F.col("bytes").isNull(), F.col("key")).otherwise(F.col("anchor"))
    marked = (found.repartition(default_partitions(docs.sparkSession), meet).sortWithinPartitions("anchor", "doc_id", "key", "start")
              .mapInArrow(lambda b: _mark(b, width), "key long, doc_id long, start long, bits long"))
    return save(marked.where("bits != 0").groupBy("key", "doc_id").agg(F.collect_set(F.struct("start", "bits")).alias("runs")), "repeats")


def _kept(text: bytes, runs, width: int) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and the number of removed stretches."""
    if not runs:
        return text, 0, 0
    starts = np.concatenate([r["start"] + np.flatnonzero([(r["bits"] >> i) & 1 for i in range(r["bits"].bit_length())]) for r in runs])
    starts.sort()
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > starts[:-1] + width]))
    begin, end = starts[new], starts[np.append(new[1:], len(starts)) - 1] + width
    cuts = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), int((end - begin).sum()), len(new)


def cut_later_copies(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans`` for every row of ``docs``."""
    runs = repeated_runs(docs, width).withColumnRenamed("doc_id", "id")
    held = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("at"))
    joined = held.join(runs, (F.col("at") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "runs")

    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                done = [_kept(t, r, width) for t, r in zip(texts, batch.column("runs").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([d[0] for d in done], pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                     *(pa.array([d[i] for d in done], pa.int64()) for i in (1, 2))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
