"""Repeated passages and strings against brute force, odd rows included."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetflow.llm import passages, suffixes
from tests.llm.support import ODD, documents, prose


def corpus(seed):
    """Made-up texts that share stretches of many lengths, overlap themselves and copy each other whole."""
    rng = random.Random(seed)
    shared = [prose(100 + i, rng.randint(5, 60)) for i in range(12)]
    texts = [" \n".join(rng.choice([rng.choice(shared), prose(rng.random(), rng.randint(1, 30))]) for _ in range(rng.randint(1, 6)))
             for _ in range(60)]
    return texts + texts[:5] + ["a b " * 60, "z " * 130] + ODD


def covered(n, starts, width):
    gone = [False] * n
    for s in starts:
        gone[s:s + width] = [True] * width
    return gone


@pytest.mark.parametrize("width", [35, 8])
def test_passages_go_in_all_their_places(spark, width):
    texts = corpus(width)
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = {r["doc_id"]: r for r in passages.cut_repeats(documents(spark, texts), width, counts=True).collect()}
    for i, w in enumerate(words):
        gone = covered(len(w), [k for k in range(len(w) - width + 1) if windows[tuple(w[k:k + width])] > 1], width)
        assert (out[i]["n_words"], out[i]["n_removed"]) == (len(w), sum(gone)), i
        assert (out[i]["text"] or "").encode().split() == [x for x, g in zip(w, gone) if not g], i
        if not any(gone):
            assert out[i]["text"] == texts[i]  # untouched texts keep their white space


def test_repeated_ids_null_ids_and_further_columns(spark):
    passage = prose(5, 50)
    docs = documents(spark, [f"{prose(6, 5)} {passage}", f"{passage} {prose(7, 5)}", "short", "short"], ids=[1, 1, None, None],
                     runs="a", key="b", n_words="c")
    out = passages.cut_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((r["text"].split(), r["runs"], r["key"], r["n_words"]) for r in out.collect()) == sorted(
        (t.split(), "a", "b", "c") for t in (prose(6, 5), prose(7, 5), "short", "short"))
    assert passages.cut_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_suffix_array_orders_suffixes(seed):
    rng = random.Random(seed)
    for _ in range(150):
        text = bytes(rng.choice(b"ab\x00\xff"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 60)))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text


def test_strings_that_start_earlier_go(spark):
    texts, width, seen = corpus(9), 100, set()
    out = {r["doc_id"]: r for r in suffixes.cut_later_copies(documents(spark, texts), width).collect()}
    for i, text in enumerate((t or "").encode() for t in texts):
        later = []
        for k in range(len(text) - width + 1):
            string = text[k:k + width]
            if string in seen:
                later.append(k)
            seen.add(string)
        gone = covered(len(text), later, width)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        assert tuple(out[i])[2:] == (len(text), sum(gone), spans), i
        assert bytes(out[i]["kept"]) == bytes(b for b, g in zip(text, gone) if not g), i
    assert suffixes.cut_later_copies(documents(spark, [])).count() == 0


def test_an_anchor_that_fills_several_batches_is_remembered(spark):
    """The same made-up line after ever new beginnings: one anchor, many distinct stretches."""
    line = prose(3, 40)[:130]
    texts = [f"{i * 7919 % 99991:05d}{line}" for i in range(300)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        out = suffixes.cut_later_copies(documents(spark, texts)).orderBy("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert out[0]["n_removed"] == 0 and all(r["n_removed"] >= len(line) for r in out[1:])
