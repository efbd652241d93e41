"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from labelled rows: a word counts by its first letters, so inflected
forms share an entry, and enters if it is far more common in toxic texts.  Each text is then
read once, whole, and reduced to a few rates: lexicon words, lexicon words that only show
once disguises like ``1`` for ``i`` are undone, lexicon words near a second-person pronoun,
capitals, punctuation runs and disguised spellings.  Boosted trees rank the texts by these
rates, and an isotonic fit on rows that the trees have not seen turns ranks into
probabilities.

Fitting takes about ``SAMPLE`` labelled rows, chosen by a hash of the id, so its cost is
bounded; every row is scored.  Null and empty texts have zero rates and get a score like any
other.  Without labelled rows of both kinds, every text gets the share of toxic labels
(one half if there are none).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import save, slices, split_words

SAMPLE = 20_000
STEM = 5
LIFT = 8.0
SUPPORT = 4
LEXICON = 2_000
THRESHOLD = 0.7
NEAR = 5  # words between a lexicon word and a second-person pronoun
# second-person pronouns in English, German, French and Spanish
SECOND_PERSON = {"you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "te", "toi",
                 "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"}
# digits and signs that stand for letters in disguised words
DISGUISES = str.maketrans("01345789@$!|", "oieastbgasil")
_LETTERS = re.compile(r"[^\W\d_]+")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _stem(word: Column) -> Column:
    return F.substring(F.regexp_replace(F.lower(word), r"[^\p{L}]", ""), 1, STEM)


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings at least ``LIFT`` times as common in toxic texts, the most telling first; ``LEXICON`` at most."""
    stems = (labelled.select("toxic", F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("word"))
             .select("toxic", _stem(F.col("word")).alias("stem")).where("length(stem) > 2"))
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (F.col("t") + 0.5) / (totals[0] + 1), (F.col("c") + 0.5) / (totals[1] + 1)
    found = (stems.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
             .where((F.col("t") >= SUPPORT) & (toxic / clean >= LIFT))
             .orderBy(F.desc(F.col("t") * F.log(toxic / clean)), "stem").limit(LEXICON))
    return [r["stem"] for r in found.collect()]


def _kinds(words: list[str], lexicon: frozenset[str]) -> np.ndarray:
    """For each word: in the lexicon, in it once undisguised, second person, capitals, punctuation run, disguised."""
    out = np.zeros((len(words), 6), np.int8)
    for i, word in enumerate(words):
        small = word.lower()
        inner = _EDGES.sub("", small)
        letters = "".join(_LETTERS.findall(inner))
        out[i, 0] = letters[:STEM] in lexicon
        out[i, 2] = inner in SECOND_PERSON
        out[i, 3] = len(letters) > 1 and word.isupper()
        out[i, 4] = len(small) - len(inner) > 1
        if len(letters) < len(inner) and letters:
            out[i, 5] = 1
            out[i, 1] = not out[i, 0] and "".join(_LETTERS.findall(inner.translate(DISGUISES)))[:STEM] in lexicon
    return out


def features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``doc_id`` and ``rates``, an array of doubles, for every row; whole texts."""
    known = frozenset(lexicon)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                offsets, words = split_words(part.column("text"))
                coded = words.dictionary_encode()
                kinds = _kinds(coded.dictionary.to_pylist(), known)[coded.indices.to_numpy(zero_copy_only=False)]
                counts = np.zeros((len(kinds) + 1, 6), np.int32)
                np.cumsum(kinds, axis=0, out=counts[1:])
                at = np.arange(len(kinds))
                doc = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                low, high = np.maximum(at - NEAR, offsets[doc]), np.minimum(at + NEAR + 1, offsets[doc + 1])
                bad = (kinds[:, 0] | kinds[:, 1]) > 0
                near = np.concatenate([[0], np.cumsum(bad & (counts[high, 2] > counts[low, 2]))])
                total = np.maximum(np.diff(offsets), 1)
                sums = np.column_stack([np.diff(counts[offsets], axis=0), np.diff(near[offsets])])
                rates = np.column_stack([sums / total[:, None], np.log1p(sums[:, 0] + sums[:, 1]), np.log1p(np.diff(offsets))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(
                        np.arange(0, rates.size + 1, rates.shape[1], dtype=np.int32), rates.ravel())], ["doc_id", "rates"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, rates array<double>")


def _sample(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labels, chosen by a hash of their ids."""
    share = min(1.0, rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the probability of a toxic label, for every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) holds the rows to learn from; rows with nulls are left out.
    """
    chosen = _sample(labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna(), sample)
    labelled = save(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").where("text is not null"), "labelled")
    rows, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic or toxic == rows:
        return docs.select(F.col("doc_id").cast("long"), F.lit(toxic / rows if rows else 0.5).alias("score"))
    rates = save(features(docs, learn_lexicon(labelled)), "rates").withColumn("features", array_to_vector("rates"))
    known = rates.join(chosen, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))).cache()
    fit, rest = known.where("fold > 0"), known.where("fold = 0")
    if fit.select("toxic").distinct().count() < 2 or rest.isEmpty():
        fit = rest = known
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(fit)
    likely = lambda df: trees.transform(df).withColumn("likely", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="likely", labelCol="toxic", predictionCol="score").fit(likely(rest).select("likely", "toxic"))
    known.unpersist()
    return curve.transform(likely(rates).select("doc_id", "likely")).select("doc_id", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``; rows without an id stay."""
    toxic = save(score(docs, labels).where(F.col("score") >= threshold).select(F.col("doc_id").alias(" toxic")).distinct(), "toxic")
    return docs.join(toxic, docs["doc_id"].cast("long") == toxic[" toxic"], "left_anti")
