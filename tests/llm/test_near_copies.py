"""Fingerprints, covering code and sketches against brute force."""

import hashlib
import random

import numpy as np
import xxhash

from fleetflow.llm import simhash, sketches
from fleetflow.llm.components import components
from tests.llm.support import ODD, documents, prose


def fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """The least index that each fingerprint reaches, by comparing all pairs."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a] ^ prints[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for i in range(12):
        words = prose(i, 300).split()
        for _ in range(5):  # a chain of small edits
            words[rng.randrange(300)] = "edit"
            texts.append(" ".join(words))
    out = {r["doc_id"]: r for r in simhash.near_groups(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [out[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [out[i]["component_id"] for i in range(len(texts))] == groups(prints, 4)


def test_no_link_is_missed_at_any_distance(spark):
    """Made-up fingerprints with exactly so many differing bits."""
    rng = random.Random(2)
    for distance in (0, 1, 3, 4):
        prints = []
        for _ in range(60):
            own = rng.getrandbits(64)
            prints += [own, own ^ sum(1 << b for b in rng.sample(range(64), distance)), own ^ sum(1 << b for b in rng.sample(range(64), distance + 1))]
        frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
        roots = {r["node"]: r["root"] for r in components(simhash.near_links(frame, distance)).collect()}
        root = [roots.get(v, v) for v in (int(np.uint64(p).view(np.int64)) for p in prints)]
        expect = groups(prints, distance)
        assert all((root[a] == root[b]) == (expect[a] == expect[b]) for a in range(180) for b in range(180))


def test_one_of_each_group_stays(spark):
    text = prose(1, 200)
    docs = documents(spark, [text, text + " more", text, "other words entirely here", None], ids=[7, 3, 9, 4, None], fingerprint="x", component_id="y")
    out = simhash.drop_near_copies(docs)
    assert out.columns == docs.columns and {r["doc_id"] for r in out.collect()} == {3, 4, None}
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (200, 200)], "u long, v long")
    out = {r["node"]: r["root"] for r in components(edges).collect()}
    assert out == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_and_merge():
    a, b = prose(1, 4000), " ".join([prose(1, 4000)[:9000], prose(2, 2000)])
    one, two, both = sketches.sketch([a, b, a + " | " + b])
    share = lambda x, y: len(x & y) / len(x)
    union = shingles(a) | shingles(b)
    assert abs(sketches.resemblance(one, two) - share(union, shingles(a) & shingles(b))) < 0.15
    assert abs(sketches.containment(two, one) - share(shingles(b), shingles(a))) < 0.25
    assert abs(sketches.distinct(one) / len(shingles(a)) - 1) < 0.3
    assert len(np.setdiff1d(sketches.merge(one, two), both)) <= 4  # only shingles across the seam differ
    assert np.array_equal(sketches.decode(sketches.encode(one)), one)


def test_every_text_meets_its_next(spark):
    texts = [*ODD, *(prose(i, i % 50 + 1) for i in range(150))]
    ids = random.Random(3).sample(range(10 ** 6), len(texts))
    order = [t or "" for _, t in sorted(zip(ids, texts))]
    out = sketches.compare_edits(documents(spark, texts, ids)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in out] == sorted(ids)
    for r, text, after in zip(out, order, order[1:] + order[:1]):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        if len(a | b) <= sketches.SIZE and edited.isascii():
            assert abs(r["near_edited"] - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
    assert sketches.compare_edits(documents(spark, [])).count() == 0
    one, = sketches.compare_edits(documents(spark, ["alone in here"])).collect()
    assert one["near_next"] == 1.0


def test_edits_come_with_containment_and_shingle_counts(spark):
    """Short texts, for which both are exact."""
    texts = [prose(i, 40) for i in range(3)]
    for i, r in enumerate(sketches.compare_edits(documents(spark, texts)).orderBy("doc_id").collect()):
        text, after = texts[i], texts[(i + 1) % 3]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        a, b = shingles(text), shingles(edited)
        assert r["n_shingles"] == len(a) and abs(r["kept_in_edited"] - len(a & b) / len(a)) < 1e-9
