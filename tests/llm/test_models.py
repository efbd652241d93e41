"""Toxicity, likelihood and reputation: held-out accuracy and exact counts on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetflow.llm import reputation, suffix_tree, toxicity
from tests.llm.support import ODD, SYLLABLES, documents, prose


def test_toxic_texts_rank_above_clean_ones_out_of_sample(spark):
    """Made-up insults, some disguised, in made-up texts; a twentieth of the labels is wrong."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(900):
        words = prose(i, rng.randint(20, 80)).split()
        toxic = i % 4 == 0
        for _ in range(rng.randint(2, 5) * toxic):
            words[rng.randrange(len(words))] = rng.choice(["gronk", "GRONKER", "blarfing", "bl4rf", "you gronk!!"])
        texts.append(" ".join(words))
        labels.append((i, int(toxic != (rng.random() < 0.05))))
    texts += ODD
    known = spark.createDataFrame([*labels[:600], (10_000, 1), (601, None)], "doc_id long, toxic int")
    docs = documents(spark, texts, score="x", features="y")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, known).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    bad, good = ([scores[i] for i in range(600, 900) if (i % 4 == 0) == t] for t in (True, False))
    assert sum(b > g for b in bad for g in good) / len(bad) / len(good) > 0.95
    kept = toxicity.drop_toxic(docs, known)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids == {i for i, s in scores.items() if s < 0.7} and len(ids & set(range(1, 900, 4))) > 220


def test_labels_of_one_kind_give_their_share(spark):
    docs = documents(spark, ["a", None])
    assert [r["score"] for r in toxicity.score(docs, spark.createDataFrame([(0, 0)], "doc_id long, toxic int")).collect()] == [0, 0]
    assert toxicity.score(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_likelihoods_count_exactly_and_beat_single_words(spark):
    """Two made-up languages that do not mix: what came before tells which words can follow."""
    rng = random.Random(5)
    languages = [["".join(rng.choices(SYLLABLES[k::2], k=rng.randint(1, 3))) + "ae"[k] for _ in range(60)] for k in (0, 1)]
    texts = [" ".join(rng.choices(languages[i % 2], k=80)) for i in range(300)] + ["New Words", *ODD]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    out = {r["doc_id"]: r for r in suffix_tree.score(docs).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 for w in ws)
    n, v = counts.total(), len(counts)
    for i, ws in enumerate(tokens):
        r = out[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), rel_tol=1e-9)
    held = [out[i] for i in range(0, 300, 5)]
    assert sum(r["score"] for r in held) > 0.92 * sum(r["base_score"] for r in held)
    assert suffix_tree.score(docs.limit(0)).count() == 0
    unseen = suffix_tree.score(docs.limit(3).withColumn("held_out", F.lit(True))).collect()
    assert all(r["train_tokens"] == r["n_known"] == 0 and math.isfinite(r["score"]) for r in unseen)


def test_rare_words_tell_what_follows_them(spark):
    """Made-up words, all rare and alike in their endings, of which every second one follows from the one before."""
    rng = random.Random(6)
    texts = [" ".join(f"a{i}xxxx b{i}xxxx" for i in rng.choices(range(400), k=40)) for _ in range(300)]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    held = [r for r in suffix_tree.score(docs).collect() if r["held_out"]]
    assert len(held) == 60 and sum(r["score"] for r in held) > 0.72 * sum(r["base_score"] for r in held)


def test_next_classes_have_probability_one(spark):
    docs = documents(spark, [prose(i % 7, 60) for i in range(60)]).withColumn("held_out", F.lit(False))
    blocks = suffix_tree._encode(docs)
    vocabulary = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("c"))
    classes = suffix_tree._classes(vocabulary, 60 * 61)
    counts = np.zeros(classes.size)
    for r in vocabulary.collect():
        counts[classes.of(pa.array([r["word"]]))[0]] += r["c"]
    tree = suffix_tree._grow(blocks, classes, counts)
    assert len(tree.next) > 1 and np.allclose(tree.next.sum(axis=1), 1)


def test_rules_then_reputation(spark):
    urls = [("HTTP://A.Bad.example.net/x?y", 0), ("http://a.bad.example.net/x", 0), ("http://b.bad.example.net", None), (None, None), ("no scheme", 1),
            ("https://good.org/fr/1", 1), ("https://good.org#f", 1), ("https://good.org.uk/fr/1", None), ("http://x.y.co.uk/p", 1)]
    many = [(f"http://a.bad.example.net/{i}", 0) for i in range(40)] + [(f"http://ok.example.net/{i}", 1) for i in range(40)]
    rows = [(i, u, good) for i, (u, good) in enumerate(urls + many)]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, g) for i, _, g in rows], "page_id long, good int")
    out = {r["page_id"]: r for r in reputation.judge(pages, outcomes, {"org/": "block", "good.org/fr/": "allow"}).collect()}
    assert len(out) == len(rows)
    assert [(out[i]["host"], out[i]["path"]) for i in (0, 2, 3, 4, 6)] == [
        ("a.bad.example.net", "/x"), ("b.bad.example.net", ""), ("", ""), ("", ""), ("good.org", "")]
    assert [out[i]["rule"] for i in (5, 6, 7)] == ["good.org/fr/", None, None]
    assert out[0]["verdict"] == "block" and out[60]["verdict"] == "allow" and out[5]["verdict"] == "allow"
    assert out[0]["share"] < out[2]["share"] < out[60]["share"]  # an unlabelled host leans on its domain
    hosts = spark.createDataFrame([("x.y.co.uk",), ("a.b.com",), ("com",), ("",)], "h string")
    domain = reputation.domain_of(F.col("h"))
    assert [tuple(r) for r in hosts.select(domain, reputation.suffix_of(domain)).collect()] == [("y.co.uk", "co.uk"), ("b.com", "com"), ("com", "com"), ("", "")]
    assert reputation.judge(pages.limit(0), outcomes, {}).count() == 0
