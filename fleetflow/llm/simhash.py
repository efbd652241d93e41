"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most ``distance``
bits.  The bits are cut into ``distance // 2 + 1`` blocks, so two linked fingerprints differ
in at most one bit of some block.  In each block the code words of a perfect Hamming code
(on 15 bits; the remaining bits stay as they are) serve as anchors: every value is within
one bit of its home anchor, so whatever differs from it in one more bit is within two bits
of that anchor.  Each distinct fingerprint goes to all anchors within those two bits, and
only fingerprints that meet at an anchor are compared.  No linked pair is missed.

Equal fingerprints are one entry, so copies cost nothing.  A group of near copies sends on
the edges of a spanning tree, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.components import components
from fleetflow.llm.text import default_partitions, save, slices

SHINGLE = 4
DISTANCE = 4
_HASH_SEED = 42
_CODE_BITS = 15
_PAIRS = 1 << 21
_ROWS = 1 << 18


def _shingle_hashes(text: str | None, size: int) -> list[int]:
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, _HASH_SEED)]
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], _HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())]


def _majority(hashes: list[list[int]]) -> np.ndarray:
    """Per document, the bits set in more than half of its hashes; zero if there are none."""
    sizes = np.array([len(h) for h in hashes])
    out, some = np.zeros(len(hashes), np.int64), sizes > 0
    if some.any():
        flat = np.array([x for h in hashes for x in h], np.uint64)
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        starts = np.cumsum(sizes[some]) - sizes[some]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[some] = np.packbits(counts * 2 > sizes[some][:, None], axis=1).view(np.int64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row; ASCII capitals count as small letters."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                hashes = [_shingle_hashes(t, shingle) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_majority(hashes))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _code() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value: its home code word, and all code words within two bits (padded with the home)."""
    values = np.arange(1 << _CODE_BITS, dtype=np.int64)
    syndrome = np.zeros_like(values)
    for bit in range(_CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    home = np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)
    near = [home]
    for i in range(_CODE_BITS):  # flipping bits i and j reaches a code word if their numbers cancel the syndrome
        j = (syndrome ^ (i + 1)) - 1
        near.append(np.where(j > i, values ^ (1 << i) ^ (1 << np.maximum(j, 0)), home))
    return home, np.stack(near, axis=1)


def _anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (anchor, index of the fingerprint, whether it is the home anchor) for every anchor in reach."""
    home, near = _code()
    blocks = distance // 2 + 1
    cuts = [64 * b // blocks for b in range(blocks + 1)]
    every = np.arange(len(prints))
    out = []
    for b in range(blocks):
        width = cuts[b + 1] - cuts[b]
        value = ((prints >> np.uint64(cuts[b])) & np.uint64((1 << width) - 1)).astype(np.int64)
        code, rest = value & ((1 << _CODE_BITS) - 1), value >> _CODE_BITS
        at = lambda word, other: (b << 58) | (other << _CODE_BITS) | word
        out.append((at(home[code], rest), every, np.ones(len(prints), bool)))
        for k in range(1, near.shape[1]):
            some = near[code, k] != home[code]
            out.append((at(near[code, k], rest)[some], every[some], np.zeros(some.sum(), bool)))
        for bit in range(width - _CODE_BITS):
            out.append((at(home[code], rest ^ (1 << bit)), every, np.zeros(len(prints), bool)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of linked rows: hang the greater root under the smaller, then flatten."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (flat := root[root]) is not None and not np.array_equal(flat, root):
            root = flat


def _linked(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first row of the tree that it belongs to among rows of its anchor."""
    root = np.arange(len(anchor))
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(starts, len(anchor)))
    group = np.repeat(np.arange(len(starts)), sizes)
    rows = np.flatnonzero(home & (sizes[group] > 1))
    ends = np.cumsum(sizes[group[rows]])
    at = 0
    while at < len(rows):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + _PAIRS, side="right")))
        some = rows[at:stop]
        size = sizes[group[some]]
        a = np.repeat(some, size)
        b = np.arange(len(a)) - np.repeat(np.cumsum(size) - size - starts[group[some]], size)
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        root = _join(root, a[close], b[close])
        at = stop
    return root


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (``u``, ``v``) that connect exactly the fingerprints that links of ``distance`` bits connect."""
    def spread(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 14):
                own = batch.column(0).slice(at, 1 << 14).to_numpy(zero_copy_only=False)
                anchor, row, home = _anchors(own.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[row]), pa.array(home)], ["anchor", "fingerprint", "home"])

    def compare(batches):
        held, enough = [], _ROWS

        def edges(last: bool):
            anchor, own, home = (np.concatenate(c) for c in zip(*held))
            cut = len(anchor) if last else int(np.searchsorted(anchor, anchor[-1]))
            held[:] = [(anchor[cut:], own[cut:], home[cut:])]
            if cut:
                root = _linked(anchor[:cut], own[:cut].view(np.uint64), home[:cut], distance)
                hung = np.flatnonzero(root != np.arange(cut))
                yield pa.RecordBatch.from_arrays([pa.array(own[hung]), pa.array(own[root[hung]])], ["u", "v"])

        for batch in batches:
            if batch.num_rows:
                held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            if sum(len(h[0]) for h in held) >= enough:
                yield from edges(False)
                enough = max(_ROWS, 2 * len(held[0][0]))
        if held:
            yield from edges(True)

    distinct = prints.select("fingerprint").distinct()
    spreads = distinct.mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    n = default_partitions(prints.sparkSession)
    return (spreads.repartition(n, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "u long, v long"))


def near_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``, the least id it is linked to.

    Links chain: A and C share a component if both are near B.  Texts without words have
    fingerprint zero and are linked like any other.  Rows without an id never name a
    component; it is null where no row has one.
    """
    prints = save(fingerprints(docs, shingle), "fingerprints")
    roots = components(near_links(prints, distance))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = save(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id; rows without an id stay."""
    groups = near_groups(docs, shingle, distance)
    later = save(groups.where("doc_id != component_id").select(F.col("doc_id").alias(" later")).distinct(), "near-copies")
    return docs.join(later, docs["doc_id"].cast("long") == later[" later"], "left_anti")
