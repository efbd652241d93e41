"""Bottom-k sketches: short fingerprints of a text's word shingles that can be merged and compared.

A sketch holds the ``SIZE`` least hashes of the distinct shingles of ``SHINGLE`` words (ASCII
capitals count as small letters).  The sketch of a text cut into parts is the merged sketch of the parts' shingles.  From
two sketches follow the resemblance and the containment of their shingle sets, from one the
number of distinct shingles; all are exact for texts with at most ``SIZE`` shingles.

A text with fewer words than a shingle has one, the whole text; a text without words has an
empty sketch, which resembles only another empty one.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import default_partitions, hash_words, mix, split_words, window_hashes

SHINGLE = 5
SIZE = 128
_BITS = 48
_HELD = 2 << 20  # characters worked on at once


def sketch(texts: list[str], shingle: int = SHINGLE, size: int = SIZE) -> list[np.ndarray]:
    """The ``size`` least shingle hashes of each text, in order."""
    offsets, words = split_words(pc.ascii_lower(pa.array(texts, pa.large_string())))
    hashes = hash_words(words)
    windows = window_hashes(hashes, shingle) >> np.uint64(64 - _BITS)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= shingle:
            own = windows[a:b - shingle + 1]
            least = np.unique(np.partition(own, 4 * size)[:4 * size]) if len(own) > 8 * size else own
            out.append((least if len(own) > 8 * size and len(least) >= size else np.unique(own))[:size])
        elif b > a:
            out.append(mix(window_hashes(hashes[a:b], b - a)) >> np.uint64(64 - _BITS))
        else:
            out.append(hashes[:0])
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both shingle sets together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of common shingles among all shingles of both."""
    both = merge(a, b, size)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """The number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0 ** _BITS / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of the first set's shingles that the second has too."""
    return min(1.0, resemblance(a, b, size) * distinct(merge(a, b, size), size) / distinct(a, size)) if len(a) else 1.0


def encode(a: np.ndarray) -> str:
    """A sketch as text: six bytes for each hash, in base64."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.hstack([np.zeros((len(raw), 2), np.uint8), raw]).view(">u8")[:, 0].astype(np.uint64)


def with_next(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` dealt into ranges of ids, each followed by a copy of the document after its last.

    Columns: ``range``, ``guest`` (true for such copies), ``place``, ``doc_id``, ``text``.  The last
    range is followed by the first document of all.  Rows without an id come first; rows with
    equal ids are in the order of their texts' hashes.
    """
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"), F.col("doc_id").cast("long"), "text")
    n = 4 * default_partitions(docs.sparkSession)
    # ids that exist, about evenly spaced: one number for each range
    cuts = ordered.agg(F.percentile_approx("place", [i / n for i in range(n)], 20 * n), F.min("place")).first()
    heads = np.unique(np.array([*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])], np.int64))

    @F.pandas_udf("long")
    def find(place: pd.Series) -> pd.Series:
        at = np.searchsorted(heads, place.to_numpy(), side="right") - 1
        return pd.Series(2 * at + (heads[at] == place.to_numpy()))

    found = ordered.withColumn("found", find("place"))
    own, last = F.floor(F.col("found") / 2), F.lit(max(0, len(heads) - 1))
    before = F.when(own == 0, last).otherwise(own - 1)
    home, guest = F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest"))
    dealt = found.withColumn("to", F.explode(F.when(F.col("found") % 2 == 1, F.array(home, guest)).otherwise(F.array(home))))
    return dealt.select("to.range", "to.guest", "place", "doc_id", "text"), n


def compare_edits(docs: DataFrame) -> DataFrame:
    """Sketch every text and an edited form of it, whose last quarter is the start of the next document.

    ``near_edited`` and ``near_next`` are resemblances, ``n_shingles`` is the text's number of distinct
    shingles, and ``kept_in_edited`` the share of them that the edited form has too.
    """
    dealt, n = with_next(docs)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "n_shingles", "kept_in_edited"]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        texts = [t for _, t in held]
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        both = sketch(texts + edited)
        own, changed = both[:len(texts)], both[len(texts):]
        return pa.RecordBatch.from_arrays([
            pa.array([d for d, _ in held[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([encode(s) for s in own[:-1]], pa.string()), pa.array([encode(s) for s in changed], pa.string()),
            pa.array([resemblance(a, b) for a, b in zip(own, changed)], pa.float64()),
            pa.array([resemblance(a, b) for a, b in zip(own, own[1:])], pa.float64()),
            pa.array([distinct(a) for a in own[:-1]], pa.float64()),
            pa.array([containment(a, b) for a, b in zip(own, changed)], pa.float64())], names)

    def run(batches):
        held, size, closed = [], 0, None
        for batch in batches:
            for at, guest, doc, text in zip(*(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))):
                if at == closed:
                    continue  # a further row with the id that opens the next range
                held.append((doc, text or ""))
                size += len(held[-1][1])
                if guest or size > _HELD and len(held) > 1:
                    yield rows(held)
                    held = [] if guest else held[-1:]
                    size = sum(len(t) for _, t in held)
                closed = at if guest else None
        assert not held

    return (dealt.repartition(n, "range").sortWithinPartitions("range", "guest", "place", F.xxhash64("text"))
            .select("range", "guest", "doc_id", "text")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                             "near_edited double, near_next double, n_shingles double, kept_in_edited double"))
