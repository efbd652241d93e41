"""Ranked word search: the best documents for each of a set of queries.

The texts are read twice.  The first pass counts words, documents and lengths.  The second takes
documents in blocks, and each block precomputes, for the words that the queries use, its lists of
documents with the weight that the word has there, and, for pairs of frequent words that share a query,
the greatest joint weight in any one document.

A query visits the frequent words of a block only in documents that can still make its result.  Words are
set aside, the least weighty first, as long as all of them together cannot reach the weakest
result held so far.  What they can reach is bounded by pairs: two frequent words rarely have their greatest
weights in the same document, so the bound is tighter than the sum of single maxima.  Documents without one of the other
words are never scored, and a block where all words are set aside is skipped.  The bounds leave no result out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.text import slices, split_words

BEST = 20
QUERIES = 2_000  # answered in one pass over the texts
_FREQUENT = 1 / 16  # share of a block's documents that hold a word of a pair
_SCORES = "query long, doc_id long, score long"
# every ASCII character but digits and letters parts words; capital letters count as small ones
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _plain(texts: pa.Array) -> pa.Array:
    """The texts in small ASCII letters, with a space for whatever parts words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(own.translate(_PLAIN)))


def words_of(text: str | None) -> list[str]:
    """The words of one text in order."""
    return [w for w in (text or "").encode().translate(_PLAIN).decode().split(" ") if w]


class Block:
    """Documents with the lists of the words that queries use, and the joint bounds of frequent pairs."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, weight: np.ndarray, pairs: set[tuple[int, int]]):
        order = np.lexsort((doc, term))
        doc, term, weight = doc[order], term[order], weight[order]
        terms, starts = np.unique(term, return_index=True)
        ends = np.append(starts[1:], len(term))
        self.ids = ids
        self.lists = {int(t): (doc[a:b], weight[a:b]) for t, a, b in zip(terms, starts, ends)}
        self.top = {t: int(w.max()) for t, (_, w) in self.lists.items()}
        frequent = {t for t, (d, _) in self.lists.items() if len(d) >= _FREQUENT * len(ids)}
        self.joint = {p: self._joint(*p) for p in pairs if p[0] in frequent and p[1] in frequent}

    def _joint(self, a: int, b: int) -> int:
        """The most that two words together weigh in any one document."""
        (docs_a, of_a), (docs_b, of_b) = self.lists[a], self.lists[b]
        _, in_a, in_b = np.intersect1d(docs_a, docs_b, assume_unique=True, return_indices=True)
        both = int((of_a[in_a] + of_b[in_b]).max()) if len(in_a) else 0
        return max(both, self.top[a], self.top[b])

    def _partner(self, term: int, free: dict[int, int]) -> tuple[int, int]:
        """The free word that lowers the bound most when paired with ``term``, and by how much per repeat."""
        saved = [(self.top[term] + self.top[o] - self.joint[p], o) for o in free
                 if (p := (min(term, o), max(term, o))) in self.joint]
        return max(saved, default=(0, -1))[::-1]

    def best(self, query: dict[int, int], weakest: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` documents for ``query`` (word: repeats); none below ``weakest``."""
        here = sorted((t for t in query if self.top.get(t)), key=lambda t: (self.top[t] * query[t], t))
        bound, aside, free = 0, 0, {}
        for term in here:
            partner, saved = self._partner(term, free)
            repeats = min(query[term], query[partner]) if saved else 0
            more = bound + self.top[term] * query[term] - saved * repeats
            if more >= weakest:
                break
            bound, aside = more, aside + 1
            if saved:
                del free[partner]
            else:
                free[term] = query[term]
        if aside == len(here):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        score = np.zeros(len(self.ids), np.int64)
        for term in here[aside:]:
            docs, weight = self.lists[term]
            score[docs] += weight * query[term]
        docs = np.flatnonzero((score > 0) & (score + bound >= weakest))
        total = score[docs]
        for term in here[:aside]:
            held, weight = self.lists[term]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            total += np.where(held[at] == docs, weight[at] * query[term], 0)
        return _first(self.ids[docs], total, k)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; of equal ones those with the least ids."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _postings(part: pa.RecordBatch, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of words; and for each of ``terms`` in it: text, term, occurrences."""
    offsets, words = split_words(_plain(part.column("text")))
    found = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.diff(offsets)
    known = np.flatnonzero(found >= 0)
    doc = np.repeat(np.arange(len(lengths)), lengths)[known]
    pair, times = np.unique(doc * max(1, len(terms)) + found[known], return_counts=True)
    return lengths, pair // max(1, len(terms)), pair % max(1, len(terms)), times


def _count(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and how many documents hold each of ``terms``."""
    def run(batches):
        sums, vocabulary = np.zeros(len(terms) + 2, np.int64), pa.array(terms, pa.large_string())
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, _, term, _ = _postings(part, vocabulary)
                sums[:-2] += np.bincount(term, minlength=len(terms))
                sums[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["at", "n"])

    out = np.zeros(len(terms) + 2, np.int64)
    for r in docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[r["at"]] = r["n"]
    return int(out[-2]), int(out[-1]), out[:-2]


def _answer(docs: DataFrame, queries: list[list[str]], k: int) -> DataFrame:
    """The best ``k`` documents that each task finds for each query: ``query`` (its position), ``doc_id``, ``score``."""
    terms = sorted({w for q in queries for w in q})
    at = {w: i for i, w in enumerate(terms)}
    wanted = [dict(Counter(at[w] for w in q)) for q in queries]
    pairs = {p for q in wanted for p in combinations(sorted(q), 2)}
    n_docs, n_words, holders = _count(docs, terms)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    often = {t for t, h in enumerate(holders) if h >= _FREQUENT / 2 * n_docs}
    pairs = {p for p in pairs if p[0] in often and p[1] in often}

    def run(batches):
        vocabulary = pa.array(terms, pa.large_string())
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, doc, term, times = _postings(part, vocabulary)
                length = 75 + 25 * lengths[doc] * n_docs // max(1, n_words)
                weight = rarity[term] * (1_000_000_000 * times // (1000 * times + 12 * length))
                block = Block(part.column("doc_id").to_numpy(zero_copy_only=False), doc, term, weight, pairs)
                for q, query in enumerate(wanted):
                    ids, scores = held[q]
                    more_ids, more = block.best(query, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(more):
                        held[q] = _first(np.append(ids, more_ids), np.append(scores, more), k)
        for q, (ids, scores) in enumerate(held):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)],
                                                 ["query", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(run, _SCORES)


def _groups(rows: Iterator, size: int) -> Iterator[list]:
    while group := list(islice(rows, size)):
        yield group


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ascending id, and
    documents without a word of the query do not appear.  Queries are answered ``QUERIES`` at a time, however many there are.

    Equal rows of ``queries`` are one query; rows that share an id but not the text are ranked each for itself.
    Null and empty texts have no words: such queries have no results.  Documents without an id are
    counted but not returned.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = queries.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator()
    answers = []
    for group in _groups(((r["item_id"], words_of(r["text"])) for r in rows), QUERIES):
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(group)], "query long, item_id long")
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = (_answer(docs, [words for _, words in group], k)
                 .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
        answers.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = answers[0]
    for more in answers[1:]:
        out = out.union(more)
    return out
