"""Page texts, benchmark leaks, packing and the pipeline on made-up rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from fleetflow.llm import decontamination, packing, pages
from tests.llm.support import ODD, documents, prose

SITE = """<!doctype html><html><head><title>{t}</title><style>p{{}}</style><script>var x = "</p><p>no";</script></head><body class="with-sidebar">
<header class="top"><a href="/">Site</a></header><nav><ul><li>Home</ul></nav>{body}<aside>Aside</aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_the_rest():
    body = """<article><header><h1>Title &amp;  more</h1><p>By someone</p></header><p>One<br>two <b>th</b>ree.<p>Four <!-- no > -->
      &#233;</p><ul><li>a</li><li>b</li></ul><div class="ad-slot">Buy</div><form>Mail <input></form><section id="comments"><p>First!</p></section></article>"""
    assert pages.main_text(SITE.format(t="T", body=body)) == "Title & more\nOne two three.\nFour é\na\nb"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<script>open") == ""
    assert pages.main_text("no markup < at all") == "no markup < at all"


def test_template_found_from_pages_of_one_host(spark):
    """Pages that name no article: what all of them repeat goes, what differs stays."""
    body = '<div class="c"><div class="greeting">Welcome back</div><div class="story"><p>{a}</p><p>{b}</p></div></div>'
    rows = [(i, f"http://h.example/{i}", SITE.format(t=i, body=body.format(a=prose(i, 30), b=prose(-i, 20)))) for i in range(12)]
    rows += [(20, None, None), (21, "http://lone.example/", "<p>Only page</p>"), (22, "http://h.example/0", rows[0][2])]
    out = {r["page_id"]: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(out) == 15
    assert all(out[i]["text"] == f"{prose(i, 30)}\n{prose(-i, 20)}" for i in range(12))
    assert (out[20]["text"], out[20]["n_chars"], out[21]["text"], out[22]["text"]) == ("", 0, "Only page", out[0]["text"])


def test_named_articles_keep_what_they_share(spark):
    """Near copies on one host: the paragraphs and headings that all of them have are part of each article."""
    shared = [prose(500, 30), prose(501, 30)]
    body = "<article><h2>Summary</h2><p>{0}</p><p>{2}</p><p>{1}</p></article>"
    rows = [(i, f"http://copies.example/{i}", SITE.format(t=i, body=body.format(*shared, prose(i, 25)))) for i in range(12)]
    out = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Summary\n{shared[0]}\n{prose(i, 25)}\n{shared[1]}" for i in range(12)}


def test_leaks_with_other_numbers_and_names(spark):
    item = "Yesterday morning Alice bought 12 apples and 7 pears for 30 dollars and then Alice gave 12 apples to the children next door."
    other = item.replace("Alice", "Bob").replace("12", "45").replace("dollars", "euros")
    mixed = other.replace("then Bob", "then Carol")
    plain = prose(77, 30)
    benchmark = spark.createDataFrame([(1, item), (2, plain), (3, None), (4, ""), (5, plain)], "item_id long, text string")
    texts = [f"{prose(8, 40)}. {item}", f"{prose(9, 40)}. {other} {prose(3, 9)}", f"So. {mixed}", plain.upper(), prose(2, 60), " ".join(plain.split()[:9]), *ODD]
    docs = documents(spark, texts, found="x", item_id="y")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True, (3, 2): False}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {0, 1, 3}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_and_number_heavy_items_are_found(spark):
    """Items below a window's length match whole, wherever they stand; those full of numbers match with other numbers too."""
    items = ["What is the capital of France?", "How many minutes are in 3 hours and 20 minutes?", "Add 4 km 5 m", "17 18 19"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = [f"{prose(i, 20)} {item} {prose(-i, 20)}" for i, item in enumerate(items)]
    texts += [prose(5, 9) + ". How many minutes are in 4 hours and 35 minutes?", "Add 6 km 7 m", "17 18 20", "What is the capital of", "12 in the capital of France"]
    found = {(r["doc_id"], r["item_id"]): (r["n_words"], r["changed"]) for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): (6, False), (1, 1): (10, False), (2, 2): (5, False), (3, 3): (3, False), (4, 1): (10, True)}


def test_items_that_differ_in_values_only_are_all_compared(spark):
    items = ["A box holds 4 red balls and 4 blue balls", "A box holds 4 red balls and 6 blue balls", "A box holds 4 red balls and 6 blue balls"]
    benchmark = spark.createDataFrame([*enumerate(items, 1)], "item_id long, text string")
    texts = [f"{prose(1, 20)}. {items[1]}.", f"{prose(2, 20)}. {items[0]}.", f"{prose(3, 20)}. {items[0].replace('4', '9')}."]
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 2): False, (1, 1): False, (2, 1): True}


def test_packing_keeps_every_id_and_fills_sequences(spark):
    texts = [prose(i, 3 + i * 13 % 400) for i in range(120)] + ODD + ["A.B, don't <|endoftext|> 3.14 ÉCOLE"]
    vocabulary = packing.vocabulary(None)
    whole = packing.Encoder(vocabulary).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids = [np.array([*e.ids, packing.END], "<u4") for e in whole]
    rows = packing.pack(documents(spark, texts, row="x", piece="y"), length=512).collect()
    places, starts = {}, {}
    for r in rows:
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(own.tobytes()) and r["start"] == 512 * r["piece"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        starts.setdefault(r["doc_id"], []).append(r["length"])
    assert {d: sum(n) for d, n in starts.items()} == {i: len(x) for i, x in enumerate(ids)}
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= -(-sum(map(len, ids)) // 512) + 1
    assert packing.pack(documents(spark, [])).count() == 0


class Counting:
    """A tokenizer that notes which texts went through all its rules."""

    def __init__(self, tokenizer):
        self.tokenizer, self.seen = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.seen += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_of_letters_skip_the_rules_for_other_text():
    encoder = packing.Encoder(packing.vocabulary())
    plain = encoder.tokenizer
    encoder.tokenizer = Counting(plain)
    texts = [f"{prose(2, 300)} Garçon, ÉTÉ!! straße... 4x4 a.b İ, don't e\u0301te\u0301 <|endoftext|>.", "İ.İ, \u0130\u0307!", None]
    whole = plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in whole]
    assert not any(part.isalpha() and "İ" not in part for part in encoder.tokenizer.seen)


def test_vocabularies_may_tell_upper_case_from_lower():
    tokenizer = Tokenizer(models.BPE({"a": 0, "A": 1, ",": 2, "aA": 3}, [("a", "A")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation("contiguous")])
    ids, = packing.Encoder(tokenizer.to_str()).encode(pa.array(["aA AA, a,"]))
    assert np.frombuffer(ids, "<u4").tolist() == [3, 1, 1, 2, 0, 2]


@pytest.mark.parametrize("sizes", [[300] * 50, [51, 49] * 40, [1]])
def test_evolved_packings_are_complete(sizes):
    length = 300 if 300 in sizes else 100
    best = packing.evolve(sizes, [], length, seed=1)
    assert sorted(i for b in best for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= length for b in best) and len(best) == -(-sum(sizes) // length)


def test_evolution_beats_best_fit_where_sizes_mislead_it():
    """Three of 34, 33 and 33 fill a sequence, but best fit starts with two of 34."""
    sizes = [34, 33, 33] * 30
    best = packing.evolve(sizes, [], 100, seed=1)
    assert sorted(i for b in best for i in b) == list(range(90)) and all(sum(sizes[i] for i in b) <= 100 for b in best)
    assert len(best) < len(packing._best_fit([], sorted(range(90), key=lambda i: -sizes[i]), sizes, 100))


def test_crossover_keeps_whole_sequences():
    rng = random.Random(1)
    sizes = [rng.randint(10, 70) for _ in range(60)]
    a, b = (packing._best_fit([], rng.sample(range(60), 60), sizes, 100) for _ in range(2))
    child = packing._child(a, b, sizes, 100, rng)
    assert sorted(i for x in child for i in x) == list(range(60)) and all(sum(sizes[i] for i in x) <= 100 for x in child)


def test_pipeline_runs_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == columns, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert 0 < kept.count() < docs.count()
