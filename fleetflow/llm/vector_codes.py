"""Compact codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Components are scaled to integers, so every distance is exact and results never depend on the
order in which rows are read.  The codebooks are trained by k-means in which every entry is a
ball around the parts assigned to it:

* an entry competes for a ball's parts only if it lies within twice the ball's radius;
* a part that is nearer to its entry than half the way to the next one is in the stable core and
  keeps its entry without a comparison;
* the others lie in rings, and a part is compared with just those entries that are within
  twice its own distance.

Each round keeps the rows with their entries in Spark's cache, which is rebuilt from the input if an
executor is lost.  Only sums per entry reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import save

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
_LARGEST = 1 << 27  # up to here, sums of squares fit 64 bits
_ROWS = 1 << 13
_STATE = "vec_id long, label long, parts binary, code binary"


def _integers(flat: np.ndarray, rows: int, parts: int) -> np.ndarray:
    """Rows of parts of scaled integers; zeros fill up a last part that is too short."""
    values = np.clip(np.floor(flat.astype(np.float64) * SCALE), -_LARGEST, _LARGEST).astype(np.int32).reshape(rows, -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % parts))).reshape(rows, parts, -1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, row by row."""
    step = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", step, step)


def reassign(rows: np.ndarray, entry: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for every row, and its squared distance; ties go to the lower index.

    ``entry`` is any entry per row to start from; the nearer it is, the less has to be compared.
    """
    between = np.sqrt(np.array([_apart(book, np.broadcast_to(e, book.shape)) for e in book], np.float64))
    order = np.argsort(between, axis=1, kind="stable")
    best, found = _apart(rows, book[entry]), entry.copy()
    reach = 2 * np.sqrt(best.astype(np.float64)) * (1 + 1e-9) + 1e-6  # a little more, so that rounding loses no tie
    open_rows = np.arange(len(rows))
    for ring in range(len(book)):
        rival = order[entry[open_rows], ring]
        inside = between[entry[open_rows], rival] <= reach[open_rows]
        open_rows, rival = open_rows[inside], rival[inside]
        if not len(open_rows):
            break
        apart = _apart(rows[open_rows], book[rival])
        nearer = (apart < best[open_rows]) | ((apart == best[open_rows]) & (rival < found[open_rows]))
        best[open_rows[nearer]], found[open_rows[nearer]] = apart[nearer], rival[nearer]
    return found, best


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _pieces(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _assigned(piece: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts, _, width = books.shape
    rows, code = _matrix(piece.column("parts"), np.int32, parts, width), _matrix(piece.column("code"), np.uint8, parts)
    found = [reassign(rows[:, p], code[:, p].astype(np.int64), books[p]) for p in range(parts)]
    return rows, np.stack([f[0] for f in found], axis=1).astype(np.uint8), sum(f[1] for f in found)


def _start(vectors: DataFrame, parts: int) -> DataFrame:
    def run(batches):
        for piece in _pieces(batches):
            if piece.num_rows:
                flat = piece.column("embedding").flatten().to_numpy(zero_copy_only=False)
                rows = _integers(flat, piece.num_rows, parts)
                yield pa.RecordBatch.from_arrays([piece.column("vec_id"), piece.column("label"), _binary(rows),
                                                  _binary(np.zeros((len(rows), parts), np.uint8))], ["vec_id", "label", "parts", "code"])

    return vectors.mapInArrow(run, _STATE)


def _improve(state: DataFrame, books: np.ndarray) -> DataFrame:
    """Every row with its parts moved to their nearest entries."""
    def run(batches):
        for piece in _pieces(batches):
            if piece.num_rows:
                code = _assigned(piece, books)[1]
                yield pa.RecordBatch.from_arrays([*piece.columns[:3], _binary(code)], piece.schema.names)

    return state.mapInArrow(run, _STATE)


def _centres(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with every used entry replaced by the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def run(batches):
        total, size = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for piece in _pieces(batches):
            if piece.num_rows:
                rows, code = _matrix(piece.column("parts"), np.int32, parts, width), _matrix(piece.column("code"), np.uint8, parts)
                for p in range(parts):
                    np.add.at(total[p], code[:, p], rows[:, p])
                    size[p] += np.bincount(code[:, p], minlength=entries)
        slot = np.repeat(np.arange(parts * entries), width)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.tile(np.arange(width), parts * entries)),
                                          pa.array(total.ravel()), pa.array(size.ravel()[slot])], ["slot", "at", "total", "size"])

    sums = (state.mapInArrow(run, "slot long, at long, total long, size long")
            .groupBy("slot", "at").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).where("size > 0"))
    out = books.copy()
    for r in sums.collect():
        out[r["slot"] // entries, r["slot"] % entries, r["at"]] = r["total"] // r["size"]
    return out


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``) and the codebooks they refer to.

    Returns rows of ``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` (the squared
    distance to what the code stands for), and an array of integers: part, entry, position.  Codebooks
    start as the vectors with the least ids; a table of fewer vectors has fewer entries.

    Left out are vectors that are null or empty, hold a null or non-finite component, or differ in length
    from the vector with the least id.  Components beyond 32,768 count as 32,768.  Rows with equal ids
    are coded one by one; null ids come last when codebooks start.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .where(sound & (F.size("embedding") > 0)))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, label long, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0]["embedding"])
    seeds = [r["embedding"] for r in first if len(r["embedding"]) == size]
    books = _integers(np.array(seeds).ravel(), len(seeds), parts).transpose(1, 0, 2).astype(np.int64)
    state = _start(rows.where(F.size("embedding") == size), parts).persist()
    for _ in range(rounds):
        before, state = state, _improve(state, books).persist()
        books = _centres(state, books)
        before.unpersist()

    def last(batches):
        for piece in _pieces(batches):
            if piece.num_rows:
                _, code, error = _assigned(piece, books)
                yield pa.RecordBatch.from_arrays([*piece.columns[:2], _binary(code), pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = save(state.mapInArrow(last, "vec_id long, label long, code binary, error long"), "vector-codes")
    state.unpersist()
    return coded, books
