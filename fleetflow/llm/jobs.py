"""Every operator of this package as a job over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fleetflow
from fleetflow.llm import (
    decontamination,
    lattice,
    packing,
    pages,
    passages,
    ranked_search,
    reputation,
    simhash,
    sketches,
    suffix_tree,
    suffixes,
    toxicity,
    vector_codes,
)

SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder.  Python workers are told where this package was imported from, so a local session needs no set-up."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(fleetflow.__file__).parents[1]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stand in passages that repeat in the corpus, and a digest of the rest."""
    cut = passages.cut_repeats(read(spark, tables_dir, "documents"), counts=True)
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the least id among the documents it is linked to."""
    groups = simhash.near_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes and stretches that repeat earlier text, and a digest of what is left."""
    return (suffixes.cut_later_copies(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, learned from labels outside a held-out third."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.score(docs, read(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its token span, a checksum of its ids and its place in a training sequence."""
    return packing.pack(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units in it."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike it is to the copy and to the next document."""
    return sketches.compare_edits(read(spark, tables_dir, "documents"))


# which addresses are settled before any reputation counts
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits, and whether its address is allowed or blocked.

    A label's quality counts as the outcome of the page with the same id.
    """
    outcomes = read(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return reputation.judge(read(spark, tables_dir, "pages"), outcomes, ADDRESS_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its article without navigation, adverts, forms, comments or markup, and the length of that text."""
    return pages.extract(read(spark, tables_dir, "pages"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log probability under a model learned from the four fifths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return suffix_tree.score(read(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item: the 20 documents that share its rarest words most densely, best first."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code, how far the code is off, the same summed over its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.hex("code"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many near duplicates it has within its label, and the one of its group that is kept."""
    links = lattice.link(read(spark, tables_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
