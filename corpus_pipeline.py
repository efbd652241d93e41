"""Turn raw documents into packed training sequences.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder.  Each stage takes
the documents that the one before it kept, is written as Parquet and read again, so a lost
executor never costs more than the stage it worked on.  All stages but the last return the
columns of ``documents``:

1. toxicity: documents that the trained classifier rejects go;
2. near copies: one document of each group of near copies stays;
3. repeated passages: text that still stands in several places is cut out;
4. benchmark leaks: documents that hold a benchmark item go;
5. packing: what is left becomes sequences of token ids, described piece by piece.

Null and empty texts pass the first four stages unchanged unless they are copies of each
other; an empty table stays empty.  Further columns are kept up to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetflow.llm import decontamination, packing, passages, simhash, toxicity
from fleetflow.llm.jobs import read
from fleetflow.llm.text import save


# One Python worker serves all stages in turn and keeps some memory of each, so the last two read texts in smaller slices.
LEAK_SLICE, PACKING_SLICE = 1 << 20, 2 << 20


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return passages.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"), LEAK_SLICE)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, slice_bytes=PACKING_SLICE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
