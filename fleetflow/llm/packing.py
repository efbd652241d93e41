"""Pack documents into training sequences with a grouping genetic algorithm.

Texts become token ids; only a document longer than a sequence is cut.  The pieces are dealt
at random into groups of a few thousand.  On each group several islands evolve solutions.  A
child takes whole well-filled sequences of one parent, loses the other parent's sequences
that hold any of the same pieces, and puts displaced pieces where they fit best.  Between
epochs each island's best solution moves to the next island.  Pieces in each group's poorly
filled sequences are pooled and packed again, until one group is left; so hardly any space
is lost at the borders between groups.

Null and empty texts are a single end token.  Equal rows are packed separately.  An empty
table gives an empty result.
"""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from array import array
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetflow.llm.text import Scratch, save, slices, split_words

LENGTH = 4096
END = 1  # the id that ends each document
VOCABULARY = "word_bpe_49k.json"
GROUP = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
GENERATIONS = 30
WELL_FILLED = 0.98
_CACHE = 900_000
SLICE_BYTES = 6 << 20
_AFTER = ".,!?;:$%&*#|)"
_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x180) if chr(c).isalpha())
_PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def vocabulary(path: str | None = None) -> str:
    """The text of a ``tokenizers`` file; by default ``VOCABULARY`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Token ids as little-endian bytes, for vocabularies whose tokens never cross white space."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        pieces = {letter: self._pieces(letter) for letter in _LETTERS}
        self.pieces = {ord(letter): own[0] for letter, own in pieces.items() if len(own) == 1}
        self.letters = "".join(map(chr, self.pieces))
        if self._pieces(self.letters + _AFTER) != [self.letters.translate(self.pieces), _AFTER]:
            self.letters = ""  # this vocabulary cuts words in other places
        self.is_plain = re.compile(f"[{self.letters}]+" if self.letters else "(?!)").fullmatch

    def _pieces(self, text: str) -> list[str]:
        """What the vocabulary's own rules make of a text before its tokens are looked for."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _learn(self, parts: list[str]) -> None:
        """A run of letters is one piece whose letters are known, so it skips the rules that all other text needs."""
        known, tokens, rest = self.known, self.model.tokenize, []
        for part in parts:
            if self.is_plain(part):
                known[part] = array("I", [token.id for token in tokens(part.translate(self.pieces))]).tobytes()
            else:
                rest.append(part)
        for at in range(0, len(rest), 10_000):
            some = rest[at:at + 10_000]
            known.update(zip(some, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))

    def _ids(self, parts: pa.Array) -> pa.Array:
        if len(self.known) > _CACHE:
            self.known.clear()
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [part for part, own in zip(distinct, ids) if own is None]
        if new:
            self._learn(new)
            ids = list(map(self.known.__getitem__, distinct))
        return pa.array(ids, pa.large_binary()).take(coded.indices)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text.  Letters and the punctuation after them are separate tokens, so each is encoded once for all its pairs."""
        offsets, words = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        after = pc.utf8_ltrim(distinct, self.letters)
        cut = pc.equal(pc.binary_length(pc.ascii_ltrim(after, _AFTER)), 0)  # letters, then only such punctuation
        letters = pc.if_else(cut, pc.ascii_rtrim(distinct, _AFTER), distinct)
        pairs = pc.binary_join_element_wise(self._ids(letters), self._ids(pc.if_else(cut, after, "")), pa.scalar(b"", pa.large_binary()))
        ids = pairs.take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False))])[offsets]
        data = ids.buffers()[2].to_pybytes() if len(ids) else b""
        return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@cache
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``: every document's ids, cut only if longer than ``length``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file

    def run(batches):
        encoder = _encoder(shared.value)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[at:at + 4 * length]
                        rows.append((doc, i, at // 4, len(own) // 4, zlib.crc32(own)))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES.removeprefix("row long, "))


Solution = list[list[int]]  # the items of each sequence


def _best_fit(bins: Solution, items: list[int], sizes: list[int], length: int) -> Solution:
    """Add ``items`` in their order, each to the sequence that it fills best."""
    free = sorted((length - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in items:
        at = bisect_left(free, (sizes[item], -1))
        if at < len(free):
            room, k = free.pop(at)
            bins[k].append(item)
        else:
            room, k = length, len(bins)
            bins.append([item])
        if room > sizes[item]:
            insort(free, (room - sizes[item], k))
    return bins


def _fitness(bins: Solution, sizes: list[int], length: int) -> float:
    """Mean square fill: higher for fewer sequences, and for full ones beside emptier ones."""
    return sum((sum(sizes[i] for i in b) / length) ** 2 for b in bins) / len(bins)


def _child(a: Solution, b: Solution, sizes: list[int], length: int, rng: random.Random) -> Solution:
    """``a`` with well-filled sequences of ``b`` injected whole; pieces left without a place are fitted in again."""
    ranked = sorted(b, key=lambda x: -sum(sizes[i] for i in x))
    injected = [list(x) for x in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.5] or [list(ranked[0])]
    taken = {i for x in injected for i in x}
    kept, displaced = injected, []
    for x in a:
        if taken.isdisjoint(x):
            kept.append(list(x))
        else:
            displaced += [i for i in x if i not in taken]
    kept.sort(key=lambda x: sum(sizes[i] for i in x))
    loose = min(3, len(kept) - 1)  # the emptiest sequences are dissolved as well
    displaced += [i for x in kept[:loose] for i in x]
    return _best_fit(kept[loose:], sorted(displaced, key=lambda i: -sizes[i]), sizes, length)


def evolve(sizes: list[int], elites: list[Solution], length: int, seed: int) -> Solution:
    """The best packing found from ``elites``, best fit longest first, and best fit in random orders."""
    rng = random.Random(seed)
    least = max(-(-sum(sizes) // length), sum(2 * size > length for size in sizes))
    items = range(len(sizes))
    found = [*elites, _best_fit([], sorted(items, key=lambda i: -sizes[i]), sizes, length)]
    while len(found) < POPULATION and min(map(len, found)) > least:
        found.append(_best_fit([], rng.sample(items, len(items)), sizes, length))
    ranked = sorted(((_fitness(b, sizes, length), k, b) for k, b in enumerate(found)), reverse=True)
    for turn in range(GENERATIONS):
        if len(ranked[0][2]) <= least or len(ranked) < 2:
            break
        (_, _, a), (_, _, b) = rng.sample(ranked, 2)
        child = _child(a, b, sizes, length, rng)
        ranked = sorted([*ranked[:-1], max(ranked[-1], (_fitness(child, sizes, length), len(found) + turn, child))], reverse=True)
    return ranked[0][2]


def _solutions(rows: pd.DataFrame, of: str) -> list[Solution]:
    """The packings in ``rows``, one for each value of ``of``, over items 0, 1, ... in the order of ``row``."""
    out = []
    for _, own in rows[rows["bin"] >= 0].groupby(of):
        own = own.sort_values("row")
        bins: dict[int, list[int]] = {}
        for i, b in enumerate(own["bin"].tolist()):
            bins.setdefault(b, []).append(i)
        out.append(list(bins.values()))
    return out


def _pack(small: DataFrame, groups: int, length: int, level: int, scratch: Scratch) -> DataFrame:
    """``row``, ``length``, ``sequence_id``, ``offset`` and ``fill`` of the best packing of each random group."""
    kind = "group long, island int, origin int, row long, length long, bin int"

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows.drop_duplicates("row").sort_values("row")
        group, own = int(items["group"].iloc[0]), int(items["island"].iloc[0])
        best = evolve(items["length"].tolist(), _solutions(rows, "origin"), length, group * ISLANDS + own)
        place = np.zeros(len(items), np.int32)
        for k, bin_ in enumerate(best):
            place[bin_] = k
        return items.assign(origin=own, bin=place)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows.drop_duplicates("row").sort_values("row")
        sizes = items["length"].tolist()
        best = max(_solutions(rows, "island"), key=lambda b: (-len(b), _fitness(b, sizes, length)))
        order = np.concatenate(best)
        ends = np.concatenate([np.cumsum([sizes[i] for i in b]) for b in best])
        out = items.iloc[order]
        base = (level << 56) | (int(items["group"].iloc[0]) << 16)
        return pd.DataFrame({
            "row": out["row"], "length": out["length"], "sequence_id": base + np.repeat(np.arange(len(best)), [len(b) for b in best]),
            "offset": ends - out["length"].to_numpy(), "fill": np.repeat([sum(sizes[i] for i in b) for b in best], [len(b) for b in best])})

    now = small.select(F.pmod(F.xxhash64("row", F.lit(level)), F.lit(groups)).alias("group"),
                       F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.lit(-1).alias("origin"), "row", "length", F.lit(-1).alias("bin"))
    for _ in range(EPOCHS):
        now = scratch.save(now.groupBy("group", "island").applyInPandas(island, kind), "islands")
        solved = now
        now = now.union(now.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int")))  # the elite moves on
    return solved.groupBy("group").applyInPandas(settle, "row long, length long, sequence_id long, offset long, fill long")


def pack(docs: DataFrame, vocabulary_path: str | None = None, length: int = LENGTH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per piece: where its ids start in the document, and its place in a sequence of ``length`` ids at most.

    The tokens of the vocabulary at ``vocabulary_path`` must not cross white space.  Texts are read
    ``slice_bytes`` at a time; less takes less memory and more time.
    """
    with Scratch(docs.sparkSession) as scratch:
        cut = scratch.save(pieces(docs, vocabulary(vocabulary_path), length, slice_bytes).select(F.monotonically_increasing_id().alias("row"), "*"), "pieces")
        placed = cut.where(F.col("length") == length).select(
            "row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
        rest, level = cut.where(F.col("length") < length).select("row", "length"), 0
        count = rest.count()
        while count:
            groups = -(-count // GROUP)
            packed = scratch.save(_pack(rest, groups, length, level, scratch), "packed")
            poor = packed.where(F.col("fill") < WELL_FILLED * length)
            left = 0 if groups == 1 else poor.count()
            if 2 * left > count:  # sizes that do not fill a sequence anywhere
                left = 0
            done = packed.where(F.col("fill") >= WELL_FILLED * length) if left else packed
            placed = placed.union(done.select("row", "sequence_id", "offset"))
            rest, level, count = poor.select("row", "length"), level + 1, left
        return save(cut.join(placed, "row").drop("row"), "packed")
