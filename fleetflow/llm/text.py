"""Shared pieces of the text operators: slicing Arrow batches, hashing words, rolling windows.

Words are maximal runs of bytes other than ASCII white space.  A word's hash depends on
its bytes alone, so it is the same in every task and every run.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetflow.runtime import fresh_dir

SLICE_BYTES = 4 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_libc = ctypes.CDLL(None)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps never recompute it."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one computation, written below the shared folder and removed once their reader is written.

    ``with Scratch(spark) as scratch: return save(... scratch.save(step, name) ..., name)``
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, fresh_dir(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def save(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, **options)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def give_back() -> None:
    """Return freed memory to the system.  Python workers outlive their tasks and would keep the most that any task took."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # glibc only
        _libc.malloc_trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``column`` each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
    give_back()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every text's words: offsets (one more than texts; a null text has none) and all words in order."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if empty.any():  # an empty text splits into one empty word
        words = words.filter(pc.greater(pc.binary_length(words), 0))
        counts[empty] = 0
    return np.concatenate([[0], np.cumsum(counts)]), words


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint64)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy(zero_copy_only=False)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive 64-bit values, in constant time each."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_ODD, len(values)), dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * _power(_INVERSE, n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def starts_within(offsets: np.ndarray, width: int) -> np.ndarray:
    """For windows over concatenated sequences: which windows lie inside a single one."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(n) + width <= ends[:n]


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
