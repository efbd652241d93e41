"""Score texts with a probabilistic suffix tree over words, rooted in one over word classes.

A text is a sequence of words and one end.

* Every run of up to ``WORDS`` words in the training texts is counted, however rare.  A word's
  probability after the words before it leans on its probability after fewer of them, the less
  the more often the longer run was seen.
* Below single words lies a tree over classes, for what was never seen together.  Frequent words
  are classes of their own, all others belong to the longest frequent ending they have, which tells
  language, inflection and style.  Its contexts are the last one to ``DEPTH`` classes: a context
  is considered if it makes up at least ``LEAST`` of all positions, and kept if a divergence test
  shows that what follows it differs from what follows the context one class shorter.
* There a word has the probability of its class times its share of the class in training.  Words
  not seen in training share what discounting takes from the others in their class.

Both thresholds bound the classes and their tree whatever the corpus.  The counts of runs grow with
the corpus; they are spread over all tasks, and each block of texts gets only those it asks for.

Null and empty texts consist of the end alone.  Without training texts all counts are zero
and every word is unseen.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import Scratch, give_back, hash_words, mix, save, slices, split_words

DEPTH = 3
LEAST = 1e-3
CLASS_SHARE = 3e-3
ENDING = 4  # letters of the longest ending that makes a class
DIVERGENCE = 0.005  # nats
PRIOR = 20.0  # how many sightings the shorter context's distribution counts for
DISCOUNT = 0.75
WORDS = 3  # words of the longest run that is counted, the predicted one included
SPREAD, GROWTH = 4.0, 0.8  # after n sightings of a run, shorter ones count for SPREAD * n ** GROWTH more
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEPT = ~np.uint64(0xFFFF)  # 48 bits tell runs of several words apart; single words keep all 64
END = "\n"  # never part of a word
_BLOCK = 1_500_000  # tokens that share one list of words
_BLOCKS = "block long, doc_id array<long>, held_out array<boolean>, sizes array<int>, codes binary, spelling binary, words array<string>, counts array<int>"


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), "zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with all their first bytes together, then all their second bytes, and so on."""
    return _squeeze(np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(_expand(packed), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _encode(docs: DataFrame) -> DataFrame:
    """Blocks of documents as codes into the block's own word list, with counts over its training texts."""
    def pack(held, number):
        words = pa.concat_arrays([h[2] for h in held]).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        sizes = np.concatenate([h[1] for h in held])
        held_out = np.concatenate([h[3] for h in held])
        counts = np.bincount(codes[np.repeat(~held_out, sizes)].astype(np.int64), minlength=len(words.dictionary))
        spelled = words.dictionary.to_pylist()
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) | number], pa.int64()),
            one(pa.concat_arrays([h[0] for h in held]), pa.int64()), one(held_out, pa.bool_()), one(sizes, pa.int32()),
            pa.array([_pack(codes)], pa.binary()),
            pa.array([_squeeze("".join(w + END for w in spelled).encode())], pa.binary()), one([*spelled, END], pa.string()),
            one([*counts, (~held_out).sum()], pa.int32())], ["block", "doc_id", "held_out", "sizes", "codes", "spelling", "words", "counts"])

    def run(batches):
        held, size, number = [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, words = split_words(pc.ascii_lower(part.column("text")))
                held.append((part.column("doc_id"), np.diff(offsets), words, part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)))
                size += len(words)
                if size >= _BLOCK:
                    yield pack(held, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield pack(held, number)

    return docs.mapInArrow(run, _BLOCKS)


class Classes:
    """Numbers for word classes: 0 for the end, 1 for words without a frequent ending, then words and endings."""

    def __init__(self, words: list[str], endings: list[str]):
        self.words, self.endings = pa.array(sorted(words), pa.string()), pa.array(sorted(endings), pa.string())
        self.size = 2 + len(words) + len(endings)

    def of(self, words: pa.Array) -> np.ndarray:
        words = words.cast(pa.string())
        out = pc.add(pc.index_in(words, self.words), 2)
        for n in range(ENDING, 0, -1):
            out = pc.coalesce(out, pc.add(pc.index_in(pc.utf8_slice_codeunits(words, -n), self.endings), 2 + len(self.words)))
        out = pc.fill_null(out, 1).to_numpy(zero_copy_only=False).astype(np.int64)
        out[pc.equal(words, END).to_numpy(zero_copy_only=False)] = 0
        return out


def _classes(vocabulary: DataFrame, total: int) -> Classes:
    """Words and endings that make up at least ``CLASS_SHARE`` of all tokens: (ENDING + 1) / CLASS_SHARE at most."""
    forms = F.array(F.struct(F.lit(True).alias("whole"), F.col("word").alias("form")),
                    *(F.struct(F.lit(False).alias("whole"), F.right("word", F.lit(n)).alias("form")) for n in range(1, ENDING + 1)))
    found = (vocabulary.where((F.col("c") > 0) & (F.col("word") != END)).select("c", F.explode(F.array_distinct(forms)).alias("f"))
             .groupBy("f.whole", "f.form").agg(F.sum("c").alias("c")).where(F.col("c") >= CLASS_SHARE * total).collect())
    return Classes([r["form"] for r in found if r["whole"]], [r["form"] for r in found if not r["whole"]])


class Tree:
    """Contexts as nodes; node 0 is the empty context, and ``child`` leads to the one with an older class added."""

    def __init__(self, counts: np.ndarray):
        self.next = ((counts + 1) / (counts.sum() + len(counts)))[None]
        self.child = np.full((1, len(counts)), -1, np.int32)
        self.kept = np.zeros(1, np.int32)  # the longest kept suffix of each node's context

    def states(self, classes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
        """The node for the last ``depth`` classes before each position, or fewer if the tree or the text ends there."""
        node, at = np.zeros(len(classes), np.int32), np.arange(len(classes))
        rows = at
        for back in range(1, depth + 1):
            rows = rows[rows - back >= starts[rows] - 1]  # the end of the text before stands for a text's start
            before = np.where(rows - back >= starts[rows], classes[rows - back], 0)
            below = self.child[node[rows], before]
            rows, below = rows[below >= 0], below[below >= 0]
            node[rows] = below
        return node


def _words(block: pa.RecordBatch | pa.Table, row: int) -> pa.Array:
    """A block's list of words, the end last."""
    return pa.array([*_expand(block.column("spelling")[row].as_py()).decode().split(END)[:-1], END], pa.string())


def _tokens(block: pa.RecordBatch | pa.Table, row: int, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens with each text's end in place: codes, where each token's text starts, and whether it is for training."""
    codes = _unpack(block.column("codes")[row].as_py()).astype(np.int64)
    sizes = block.column("sizes")[row].values.to_numpy().astype(np.int64)
    codes = np.insert(codes, np.cumsum(sizes), len(words) - 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    training = ~block.column("held_out")[row].values.to_numpy(zero_copy_only=False).astype(bool)
    return codes, np.repeat(starts, sizes + 1), np.repeat(training, sizes + 1)


def _grow(blocks: DataFrame, classes: Classes, counts: np.ndarray) -> Tree:
    """Lengthen contexts one class at a time; each round counts what follows the new ones in all training texts."""
    tree, k, total = Tree(counts), classes.size, counts.sum()
    contexts = {0: ()}  # nearest class first
    following = {0: counts}
    for depth in range(1, DEPTH + 1):
        # a context and what follows it is itself a context one class longer, seen from the next word
        frequent = [(int(c), *contexts[node]) for node, n in following.items() for c in np.flatnonzero(n >= max(1, LEAST * total))]
        frequent = sorted(c for c in frequent if 0 not in c[:-1])
        if not frequent:
            break
        number = {c: node for node, c in contexts.items()}
        first = len(tree.next)
        tree.child = np.vstack([tree.child, np.full((len(frequent), k), -1, np.int32)])
        for i, context in enumerate(frequent):
            tree.child[number[context[:-1]], context[-1]] = first + i
        shared = blocks.sparkSession.sparkContext.broadcast(tree)

        def count(batches, depth=depth, first=first, shared=shared):
            for batch in batches:
                for row in range(batch.num_rows):
                    words = _words(batch, row)
                    codes, starts, training = _tokens(batch, row, words)
                    own = classes.of(words)[codes]
                    node = shared.value.states(own, starts, depth)
                    pair, n = np.unique((node.astype(np.int64) * k + own)[training & (node >= first)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

        found = (blocks.select("held_out", "sizes", "codes", "spelling").mapInArrow(count, "pair long, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")).collect())  # one row for each new context and class at most
        seen = np.zeros(len(frequent) * k)
        seen[[r["pair"] - first * k for r in found]] = [r["n"] for r in found]
        seen = seen.reshape(-1, k)
        parents = [number[c[:-1]] for c in frequent]
        above = tree.next[parents]
        own = (seen + PRIOR * above) / (seen.sum(axis=1, keepdims=True) + PRIOR)
        differs = (own * np.log(own / above)).sum(axis=1) >= DIVERGENCE
        tree.next = np.vstack([tree.next, own])
        tree.kept = np.append(tree.kept, np.where(differs, first + np.arange(len(frequent)), tree.kept[parents])).astype(np.int32)
        contexts = {first + i: c for i, c in enumerate(frequent)}
        following = dict(zip(contexts, seen))
    return tree


def _runs(words: pa.Array, codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the one to ``WORDS`` words up to each position; 0 where the text has fewer.

    The last token is an end, so what is rolled to the front stands for a text's start like any other end.
    """
    run = single = hash_words(words)[codes]
    yield run
    for back in range(1, WORDS):
        run = mix(np.roll(run, 1) * _ODD + single) & _KEPT
        run[np.arange(len(run)) - back < starts - 1] = 0
        yield run


def _count_runs(blocks: DataFrame) -> DataFrame:
    """How often every run of words in a block occurs in all training texts: ``block``, ``part``, ``counts``.

    A block asks once for each of its runs, in the order of their hashes, and gets the counts in that order.
    """
    bits = blocks.count().bit_length()  # parts grow in number with the blocks, not in size
    cuts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)

    def ask(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words = _words(batch, row)
                codes, starts, training = _tokens(batch, row, words)
                for number, runs in enumerate(_runs(words, codes, starts)):
                    distinct, at = np.unique(runs, return_inverse=True)
                    n = np.bincount(at, training, len(distinct)).astype(np.int64)
                    ends = [*np.searchsorted(distinct, cuts), len(distinct)]
                    parts = [i for i in range(len(cuts)) if ends[i] < ends[i + 1]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number * len(cuts) + i for i in parts], pa.int64()), pa.array([batch.column("block")[row].as_py()] * len(parts), pa.int64()),
                        pa.array([_pack(np.diff(distinct[ends[i]:ends[i + 1]], prepend=np.uint64(0))) for i in parts], pa.binary()),
                        pa.array([_pack(n[ends[i]:ends[i + 1]]) for i in parts], pa.binary())], ["part", "block", "runs", "n"])
            give_back()

    def answer(asked: pa.Table) -> pa.Table:
        runs = [np.cumsum(_unpack(r), dtype=np.uint64) for r in asked.column("runs").to_pylist()]
        distinct, at = np.unique(np.concatenate(runs), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_unpack(n) for n in asked.column("n").to_pylist()]), len(distinct)).astype(np.int64)[at]
        replies = np.split(counts, np.cumsum([len(r) for r in runs])[:-1])
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "counts": pa.array([_pack(c) for c in replies], pa.binary())})

    return (blocks.select("block", "held_out", "sizes", "codes", "spelling").mapInArrow(ask, "part long, block long, runs binary, n binary")
            .groupBy("part").applyInArrow(answer, "block long, part long, counts binary"))


def score(docs: DataFrame) -> DataFrame:
    """Log probabilities (base 10) of every row of ``docs`` (``doc_id``, ``text``, ``held_out``).

    Learns from rows that are not ``held_out``.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words with half
    a sighting added to each) and ``score`` (this model).
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
        blocks = scratch.save(_encode(texts), "blocks", compression="zstd")
        counts = (blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
                  .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("c")))
        vocabulary = scratch.save(counts, "vocabulary")
        n, v = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
        classes = _classes(vocabulary, n)

        def sizes(batches):
            for batch in batches:
                own, c = classes.of(batch.column("word")), batch.column("c").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes.size)), pa.array(np.bincount(own, c, classes.size).astype(np.int64)),
                                                  pa.array(np.bincount(own, c > 0, classes.size).astype(np.int64))], ["class", "n", "types"])

        tokens, types = np.zeros(classes.size), np.zeros(classes.size)
        for row in vocabulary.mapInArrow(sizes, "class long, n long, types long").groupBy("class").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).collect():
            tokens[row["class"]], types[row["class"]] = row["n"], row["types"]
        tree = docs.sparkSession.sparkContext.broadcast(_grow(blocks, classes, tokens))

        def total(block: pa.Table, replies: pa.Table) -> pa.Table:
            block, replies = block.combine_chunks(), replies.sort_by("part")
            words = _words(block, 0)
            codes, starts, _ = _tokens(block, 0, words)
            counts, asked, seen = np.concatenate([_unpack(c) for c in replies.column("counts").to_pylist()]), 0, []
            for runs in _runs(words, codes, starts):
                distinct, at = np.unique(runs, return_inverse=True)
                seen.append(counts[asked:asked + len(distinct)][at].astype(float))
                asked += len(distinct)
            c = seen[0]
            kind = classes.of(words)[codes]
            share = np.where(c > 0, c - DISCOUNT, DISCOUNT * types[kind] + 1) / (tokens[kind] + 1)
            share[kind == 0] = 1
            grown = tree.value
            likely = grown.next[grown.kept[grown.states(kind, starts, DEPTH)], kind] * share
            for back in range(1, WORDS):
                before = np.roll(seen[back - 1], 1)
                prior = SPREAD * np.maximum(before, 1) ** GROWTH
                longer = (seen[back] + prior * likely) / (before + prior)
                likely = np.where(np.arange(len(codes)) - back >= starts - 1, longer, likely)
            base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
            first = np.unique(starts)
            return pa.table({
                "doc_id": block.column("doc_id")[0].values, "held_out": block.column("held_out")[0].values, "n_tokens": np.diff(np.append(first, len(codes))),
                "n_known": np.add.reduceat((c > 0).astype(np.int64), first), "train_tokens": np.full(len(first), n, np.int64),
                "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(likely), first)})

        return save(blocks.select("block", "doc_id", "held_out", "sizes", "codes", "spelling").groupBy("block").cogroup(_count_runs(blocks).groupBy("block")).applyInArrow(
            total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")
