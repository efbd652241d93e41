"""Word search, vector links and vector codes against plain versions of each, on made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetflow.llm import jobs, lattice, ranked_search, vector_codes

from .support import ODD, documents, prose

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def ranking(docs, items, k):
    """Score every document for every item."""
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in words(text) if c[w]), i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [1, 5, 20])
def test_search_finds_the_best_documents(spark, k):
    texts = [*ODD, "One, two; ONE-two!", *[prose(i % 40, 5 + i) + " the of" * (i % 9) for i in range(150)]]
    docs = documents(spark, texts, source="web", score="clash")
    items = [(1, texts[20]), (2, "the the of"), (3, None), (4, ""), (5, "nowhere"), (6, "one TWO é 漢字"), (7, "the of " + prose(3, 12))]
    found = ranked_search.search(docs, spark.createDataFrame([(*i, 0) for i in items + items[:1]], "item_id long, text string, rank int"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(list(enumerate(texts)), items, k))


def test_search_answers_many_queries_in_turns(spark, monkeypatch):
    texts = [prose(i, 30) for i in range(30)]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")
    whole = ranked_search.search(documents(spark, texts), items, 3).collect()
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    assert sorted(ranked_search.search(documents(spark, texts), items, 3).collect()) == sorted(whole)


def test_search_without_documents_or_queries(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_tighter():
    rng = np.random.default_rng(1)
    doc, term = np.nonzero(rng.random((300, 6)) < 0.4)
    block = ranked_search.Block(np.arange(300), doc, term, rng.integers(1, 1000, len(doc)), {(a, b) for b in range(6) for a in range(b)})
    assert len(block.joint) == 15
    assert all(max(block.top[a], block.top[b]) <= j <= block.top[a] + block.top[b] for (a, b), j in block.joint.items())
    assert any(j < block.top[a] + block.top[b] for (a, b), j in block.joint.items())


def near(rng, vector, cosine):
    """A unit vector with the given cosine to ``vector``."""
    other = rng.normal(size=len(vector))
    other -= other @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def unit(rng, size=32):
    v = rng.normal(size=size)
    return v / np.linalg.norm(v)


def plain_links(rows, cosine):
    """Links and least reachable id of every row, by comparing all rows of a label."""
    ids = [r[0] for r in rows]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}
    sound = [r for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    vectors = np.array([r[1] for r in sound], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    pairs = [(sound[i][0], sound[j][0]) for i, j in zip(*np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))) if sound[i][2] == sound[j][2]]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    while True:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return {i: (links[i], root[i]) for i in ids}


ODD_VECTORS = [(900, None, 1), (901, [0.0] * 32, 1), (902, [math.nan] * 32, 1), (903, [None] * 32, 1), (904, [], 1), (905, [math.inf] + [1.0] * 31, 2)]


def test_links_of_crowds_and_single_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, unit(rng).tolist(), i % 3) for i in range(200)]
    for start, size, cosine in ((200, 150, 0.99), (350, 60, 0.965), (410, 40, 0.95)):  # crowds, the last ones too wide for one ball
        centre = unit(rng)
        rows += [(start + i, near(rng, centre, cosine).tolist(), 1) for i in range(size)]
    twin = unit(rng).tolist()
    rows += [(500, twin, 0), (501, twin, 0), (502, twin, 2), (503, twin, None), (504, twin, None), *ODD_VECTORS]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(4)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice.link(vectors).collect()}
    wanted = plain_links(rows, lattice.COSINE)
    assert found.keys() == wanted.keys()
    missed = sum(w[0] - found[i][0] for i, w in wanted.items())
    assert all(found[i][0] <= w[0] for i, w in wanted.items()) and missed <= 0.01 * sum(w[0] for w in wanted.values())
    assert all(found[i] == wanted[i] for i in [*range(200, 350), *range(500, 505), *range(900, 906)])


def test_links_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(0, 1200, 2):
        v = unit(rng, 64)
        rows += [(i, v.tolist(), 0), (i + 1, near(rng, v, 0.931 + 0.06 * i / 1200).tolist(), 0)]
    found = lattice.link(spark.createDataFrame([(*r, "") for r in rows], VECTORS))
    assert found.where("n_links > 0").count() >= 0.98 * len(rows)


def test_links_of_no_vectors_and_of_null_or_repeated_ids(spark):
    v = [1.0] * 8
    rows = [(None, v, 1, ""), (3, v, 1, ""), (3, v, 1, ""), (4, v, 1, "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    assert lattice.link(vectors.limit(0)).count() == 0
    found = sorted(map(tuple, lattice.link(vectors).collect()), key=str)
    assert len(found) == 4 and (None, 0, None) in found and {r[2] for r in found} == {3, None}


def test_nearest_lattice_point_beats_its_neighbours():
    x = np.random.default_rng(2).normal(size=(500, 8)) * 3
    home = lattice.nearest_point(x)
    apart = ((x - home) ** 2).sum(axis=1)
    around = ((x[:, None] - home[:, None] - lattice._neighbours()) ** 2).sum(axis=2)
    assert len(lattice._neighbours()) == 240 and (apart <= around.min(axis=1) + 1e-9).all()


def plain_codes(rows, parts, entries, rounds):
    """K-means that compares every part with every entry."""
    values = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(int).reshape(len(rows), parts, -1)
    codes, errors = [], 0
    for part in values.transpose(1, 0, 2):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            if turn < rounds:
                for e in set(code):
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + apart.min(axis=1)
    return {r[0]: (bytes(c), e) for r, c, e in zip(rows, np.array(codes).T.tolist(), errors)}


@pytest.mark.parametrize("size", [3, 16, 400])
def test_codes_equal_plain_k_means(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(7, 32))
    rows = [(i, (centres[i % 7] + rng.normal(size=32) * 0.1 * (i % 4)).round(2).tolist(), i % 2) for i in range(size)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + [r for r in ODD_VECTORS if r[0] != 901]], VECTORS).repartition(3)
    coded, books = vector_codes.compress(vectors)
    assert books.shape == (8, min(size, 16), 4)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == plain_codes(rows, 8, 16, 6)


def test_codes_of_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame(ODD_VECTORS[:1], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0


def test_jobs_over_a_folder(spark, small_dir):
    assert jobs.best_documents(spark, small_dir).groupBy("item_id").count().agg({"count": "max"}).first()[0] == 20
    codes = jobs.embedding_codes(spark, small_dir).collect()
    assert {len(r["code"]) for r in codes} == {16} and len({r["codebooks_sha256"] for r in codes}) == 1
    for label in {r["label_error"] for r in codes}:
        assert sum(r["error"] for r in codes if r["label_error"] == label) % label == 0
    assert jobs.embedding_links(spark, small_dir).where("kept != (vec_id = component_id)").count() == 0
