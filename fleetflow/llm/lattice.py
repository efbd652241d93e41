"""Near-duplicate vectors by lattice hashing.

Two vectors are linked if they share a label and their cosine is at least ``COSINE``.  To find links without comparing all
vectors, each table projects them at random to a few blocks of eight dimensions and rounds every block to
the nearest point of the E8 lattice.  A vector enters its own cell and the neighbouring one whose wall is
nearest.  Vectors that meet in a cell of some table are candidates; a 64-bit sketch of signs sorts
out most chance meetings, and the cosine decides the rest.

Crowds of near copies would meet in pairs without number.  So vectors are first sorted by a
coarse cell, and many vectors around one centre become a ball, small enough that all in it are linked.
From there on a ball is one node.  Where the centres and radii of two nodes leave
no doubt, they settle all links between them at once; only where they do leave doubt are the members compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.components import components
from fleetflow.llm.text import Scratch, mix, save

COSINE = 0.93
TABLES = 10
_BLOCKS = 2
_SCALE = 0.8  # lattice spacing in units of a vector's length
_COARSE = 1.3
_SIGNS = 18  # sketch bits of 64 in which linked vectors may differ; more than four deviations above their mean
_CROWD = 16
_SORTED = 2048
_CHUNK = 32
_ROWS = 256
_SLACK = 1e-6  # radians by which a link must be certain before members are left uncompared


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or all entries a half with an even number of minus signs."""
    unit = np.eye(8)
    whole = [s * unit[i] + t * unit[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.vstack([whole, signs[signs.prod(axis=1) > 0] / 2])


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum: if rounding gives an odd one, the worst entry goes the other way."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    turn = np.where(np.take_along_axis(off, worst, -1) >= 0, 1, -1) * (near.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + turn, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each run of eight numbers."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[..., None], whole, half)


def _random(seed: int, rows: int, columns: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(rows, columns))


def _names(points: np.ndarray) -> np.ndarray:
    """A 64-bit name for each lattice point."""
    odd = np.random.default_rng(8).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
    return mix(((2 * points).astype(np.int64).astype(np.uint64) * odd).sum(axis=-1, dtype=np.uint64))


def cells(units: np.ndarray, labels: np.ndarray, tables: int) -> np.ndarray:
    """For each unit vector the names of its cells: in each table its own and the one behind the nearest wall."""
    around, out = _neighbours(), []
    for table in range(tables):
        x = (units @ _random(table, units.shape[1], 8 * _BLOCKS)).reshape(len(units), _BLOCKS, 8) / (math.sqrt(8) * _SCALE)
        home = nearest_point(x)
        nearest = ((x - home) @ around.T).reshape(len(units), -1).argmax(axis=1)
        other, at = home.copy(), np.arange(len(units))
        other[at, nearest // len(around)] += around[nearest % len(around)]
        for points in (home, other):
            first, second = _names(points).T
            out.append(mix(first * np.uint64(3) + second + mix(labels.astype(np.uint64) * np.uint64(64) + np.uint64(table))))
    return np.stack(out, axis=1).view(np.int64)


def _coarse(units: np.ndarray) -> np.ndarray:
    """A number that is equal in a coarse cell, and close in cells that share the first block."""
    x = (units @ _random(99, units.shape[1], 16)).reshape(len(units), 2, 8) / (math.sqrt(8) * _COARSE)
    first, second = _names(nearest_point(x)).T
    return (first >> np.uint64(32) << np.uint64(32) | second >> np.uint64(32)).view(np.int64)


def _signs(units: np.ndarray) -> np.ndarray:
    return np.packbits(units @ _random(77, units.shape[1], 64) > 0, axis=1).view(np.int64)[:, 0]


def _units(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b, -1, 1))


def _balls(units: np.ndarray, labels: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Disjoint sets of at least ``_CROWD`` rows of one label, each within half a link of its centre: (rows, centre)."""
    single = units.astype(np.float32)
    near = (single @ single.T >= cosine) & (labels[:, None] == labels)
    crowd, free, out = near.sum(axis=1), np.ones(len(units), bool), []
    while len(crowd) and crowd[i := int(crowd.argmax())] >= _CROWD:
        rows = np.flatnonzero(near[i] & free)
        centre = units[rows].mean(axis=0)
        centre /= np.linalg.norm(centre)
        rows = np.flatnonzero(free & (labels == labels[i]))
        rows = rows[_angle(units[rows], centre) <= math.acos(cosine) / 2 - _SLACK]
        crowd[i] = 0
        if len(rows) >= _CROWD:
            free[rows] = False
            crowd -= near[:, rows].sum(axis=1)
            crowd[rows] = 0
            out.append((rows, centre))
    return out


def _nodes(vectors: DataFrame, cosine: float) -> DataFrame:
    """Every vector with its node (a ball's least id, or its own), its cells and signs; a ball's first row has its centre, size and radius."""
    def sort_key(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_coarse(_units(batch.column("vector"))))],
                                                 ["vec_id", "label", "vector", "cell"])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _SORTED):
                part = batch.slice(at, _SORTED)
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                units = _units(part.column("vector"))
                node, size, radius, centres = ids.copy(), np.ones(len(ids), np.int64), np.zeros(len(ids)), [None] * len(ids)
                for rows, centre in _balls(units, labels, cosine):
                    node[rows] = ids[rows].min()
                    head = rows[ids[rows].argmin()]
                    size[head], radius[head], centres[head] = len(rows), _angle(units[rows], centre).max(), centre
                alone = np.isin(node, node[[c is not None for c in centres]], invert=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(node), _lists(cells(units, labels, TABLES)), pa.array(_signs(units), mask=~alone),
                     pa.array(size), pa.array(radius), pa.array(centres, pa.list_(pa.float64()))],
                    ["vec_id", "node", "cells", "signs", "size", "radius", "centre"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return (vectors.mapInArrow(sort_key, f"vec_id long, label long, vector {kind}, cell long")
            .repartitionByRange("label", "cell", "vec_id").sortWithinPartitions("label", "cell", "vec_id").drop("cell")
            .mapInArrow(run, "vec_id long, node long, cells array<long>, signs long, size long, radius double, centre array<double>"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes, ``a`` < ``b``, that meet in a cell and do not differ in too many signs."""
    met = nodes.select(F.explode(F.array_distinct("cells")).alias("cell"), "node", "signs").distinct()
    other = met.select("cell", F.col("node").alias("b"), F.col("signs").alias("signs_b"))
    alike = F.coalesce(F.bit_count(F.col("signs").bitwiseXOR(F.col("signs_b"))) <= _SIGNS, F.lit(True))
    return met.join(other, "cell").where((F.col("node") < F.col("b")) & alike).select(F.col("node").alias("a"), "b").distinct()


def _judge(pairs: DataFrame, cosine: float) -> DataFrame:
    """Whether all members of two nodes are linked (``sure``) or some may be; pairs without links go."""
    def run(batches):
        reach = math.acos(cosine)
        for batch in batches:
            if batch.num_rows:
                a, b = _units(batch.column("at_a")), _units(batch.column("at_b"))
                spread = batch.column("radius_a").to_numpy() + batch.column("radius_b").to_numpy()
                cos = np.einsum("ij,ij->i", a, b)
                apart = np.arccos(np.clip(cos, -1, 1))
                sure = np.where(spread == 0, cos >= cosine, apart + spread <= reach - _SLACK)
                some = sure | ((spread > 0) & (apart - spread <= reach + _SLACK))
                out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "size_a", "size_b")), pa.array(sure)],
                                                 ["a", "b", "size_a", "size_b", "sure"])
                yield out.filter(pa.array(some))

    return pairs.mapInArrow(run, "a long, b long, size_a long, size_b long, sure boolean")


def _compare(pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """Exact links between the members of nodes in doubt: ``vec_id``, its links ``n``, and the nodes that they connect."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                found = []
                for pair in batch.slice(at, _ROWS).to_pylist():
                    left, right = (_units(pa.array([m["vector"] for m in pair[side]])) for side in ("of_a", "of_b"))
                    linked = left @ right.T >= cosine
                    for side, counts in (("of_a", linked.sum(axis=1)), ("of_b", linked.sum(axis=0))):
                        found += [(m["vec_id"], int(n), pair["a"], pair["b"]) for m, n in zip(pair[side], counts) if n]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec_id", "n", "a", "b"])

    doubtful = pairs.select("a").union(pairs.select("b")).distinct()
    chunks = (members.join(doubtful, F.col("node") == F.col("a"), "left_semi")
              .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / _CHUNK)))
              .groupBy("node", "chunk").agg(F.collect_list(F.struct("vec_id", "vector")).alias("of")))
    of = lambda side: chunks.select(F.col("node").alias(side), F.col("of").alias(f"of_{side}"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(run, "vec_id long, n long, a long, b long")


def link(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links`` and ``component_id``.

    ``n_links`` counts the other vectors of its label with a cosine of at least ``cosine``, and ``component_id`` is the
    least id that links lead to, its own included.  No link below ``cosine`` is made; about one in a hundred
    right at it is missed, hardly any above 0.95.

    Vectors without a label link with nothing, nor do those that are null, zero or of another length than the one with
    the least id, or that hold null or non-finite components.  Rows that share an id get one result; rows without
    an id have no component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col("vec_id").cast("long"))
    sound = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector")).dropna()
             .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    first = sound.orderBy("vec_id").select(F.size("vector")).first()
    sound = sound.where(F.size("vector") == (first[0] if first else 0))
    with Scratch(spark) as scratch:
        nodes = scratch.save(_nodes(sound, cosine), "nodes")
        balls = nodes.where("centre is not null").select("node", "size", "radius", "centre")
        pairs = _candidates(nodes)
        for side in ("a", "b"):
            ball = balls.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "radius", "centre")])
            own = sound.select(F.col("vec_id").alias(side), F.col("vector").alias(f"own_{side}"))
            pairs = pairs.join(own, side).join(ball, side, "left").select(
                *[c for c in pairs.columns if c != side], side, F.coalesce(f"size_{side}", F.lit(1)).alias(f"size_{side}"),
                F.coalesce(f"radius_{side}", F.lit(0.0)).alias(f"radius_{side}"),
                F.coalesce(f"centre_{side}", F.col(f"own_{side}").cast("array<double>")).alias(f"at_{side}"))
        judged = scratch.save(_judge(pairs, cosine), "judged")
        sizes = balls.select("node", F.col("size").alias("ball"))
        placed = (nodes.groupBy("vec_id").agg(F.min("node").alias("node")).join(sizes, "node", "left")
                  .select("vec_id", "node", F.coalesce("ball", F.lit(1)).alias("size")))
        exact = scratch.save(_compare(judged.where("not sure"), placed.join(sound, "vec_id"), cosine), "compared")
        sure = judged.where("sure")
        edges = sure.select("a", "b").union(exact.select("a", "b")).select(F.col("a").alias("u"), F.col("b").alias("v"))
        roots = components(edges, scratch.save)
        whole = (sure.select(F.col("a").alias("node"), F.col("size_b").alias("n"))
                 .union(sure.select("b", "size_a")).groupBy("node").agg(F.sum("n").alias("whole")))
        single = exact.groupBy("vec_id").agg(F.sum("n").alias("single"))
        n_links = F.coalesce(F.col("size") - 1, F.lit(0)) + F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0))
        return save(every.join(placed, "vec_id", "left").join(whole, "node", "left").join(roots, "node", "left").join(single, "vec_id", "left")
                    .select("vec_id", n_links.alias("n_links"), F.coalesce("root", "node", "vec_id").alias("component_id")), "links")
