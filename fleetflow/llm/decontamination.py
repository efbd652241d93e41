"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: words lose case and surrounding punctuation; numbers, units and
names (capitalised words inside a sentence) become typed placeholders.  Windows of ``WINDOW``
template words are joined by hash with those of the benchmark; a shorter item is one window.
Matches on one diagonal form an aligned stretch; a document is contaminated if a stretch covers
``ENOUGH`` words of an item (all of it if it is shorter) and the slots agree: each value of the
item stands for a single value in the document, and the other way round.  Where more than half
of a stretch is slots, too little is left to know an item by, so all values have to be the item's.

Null and empty texts match nothing, and neither do items without words.  Items that are the
same in words and values count as one item, named by the least id.  Equal documents are all reported.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import SLICE_BYTES, mix, save, signed, slices, split_words, starts_within, window_hashes

WINDOW = 8
ENOUGH = 13
_FILTER_BITS = 1 << 23
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps
UNITS = frozenset("""mm cm m km inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce
ounces lb lbs pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years dollar dollars cent cents euro euros usd eur mph kmh degree degrees celsius fahrenheit
percent""".split())
_NUMBER = re.compile(r"[$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?")
_EDGES = string.punctuation.replace("$", "").replace("%", "") + "“”‘’«»¿¡…–—"
_SIGNS = string.punctuation + "€£“”‘’«»¿¡…–—"


def _hash(forms: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(forms, object), categorize=False) if forms else np.zeros(0, np.uint64)


_NAME, _NUMBER_FORM, _UNIT, _IN = _hash(["<name>", "<number>", "<unit>", "in"])


def _classify(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of its template word (0: only punctuation), whether it is a slot, capitalised, a sentence's end, and its own hash."""
    forms, values, slot, title, ends = [], [], np.zeros(len(words), bool), np.zeros(len(words), bool), np.zeros(len(words), bool)
    for i, word in enumerate(words):
        inner = word.strip(_SIGNS)
        small = inner.lower()
        value = small
        if small in UNITS:
            small, slot[i] = "<unit>", True
        elif inner and (inner[0].isdigit() or inner[-1].isdigit()) and _NUMBER.fullmatch(word.strip(_EDGES)):
            small, slot[i] = "<number>", True
        title[i] = inner[:1].isupper() and not inner[1:2].isupper()
        ends[i] = word[len(word.rstrip(_SIGNS)):].strip("\"')”’»*#$%&")[-1:] in (".", "!", "?", ":") or not inner
        forms.append(small)
        if slot[i]:
            values.append(value)
    hashes = _hash(forms)
    hashes[[not f for f in forms]] = 0
    own = hashes.copy()
    own[slot] = _hash(values)
    return hashes, slot, title, ends, own


def _templates(batches, slice_bytes: int):
    """Per slice: rows, offsets of template words, their hashes, those without regard to the words before, the words' own, slot flags, and the words."""
    for batch in batches:
        for part in slices(batch, "text", slice_bytes):
            offsets, words = split_words(part.column("text"))
            coded = words.dictionary_encode()
            at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            alone, slot, title, ends, own = (x[at] for x in _classify(coded.dictionary.to_pylist()))
            starts = offsets[:-1][offsets[:-1] < len(at)]
            opens = np.concatenate([[True], ends[:-1]])[:len(at)]
            opens[starts] = True
            name = title & ~opens & ~slot & (alone != 0)
            inch = (alone == _IN) & ~title & ~opens & np.concatenate([[False], alone[:-1] == _NUMBER_FORM])[:len(at)]
            hashes = np.where(inch, _UNIT, np.where(name, _NAME, alone))
            kept = np.flatnonzero(hashes)
            yield part, np.searchsorted(kept, offsets), hashes[kept], alone[kept], own[kept], (slot | name | inch)[kept], (coded, kept)


def _hashes_at(values: np.ndarray, at: np.ndarray, width: int, first: np.ndarray | None = None) -> np.ndarray:
    """The hashes of single windows, with other first values if given."""
    rows = values[at[:, None] + np.arange(width)]
    if first is not None:
        rows[:, 0] = first[at]
    return window_hashes(rows.ravel(), width)[::width]


def _windows(texts: DataFrame, window: int, short: list[int], bits: np.ndarray | None = None,
             slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Template windows of ``texts`` (``id``, ``text``), with the values in their slots.

    Without a filter, texts are items: those shorter than a window give one window each.  With
    one, windows of ``window`` and of ``short`` words are returned if they are in the filter.
    """
    shared = None if bits is None else texts.sparkSession.sparkContext.broadcast(bits)  # a fixed number of bytes

    def known(found):
        cell = (found & np.uint64(_FILTER_BITS - 1)).astype(np.int64)
        return (shared.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0

    def places(offsets, hashes, alone, own, slot, width):
        """Where windows start, their hashes, and whether the first word is taken as an item's first word."""
        found, inside = window_hashes(hashes, width), starts_within(offsets, width)
        if not len(found):
            return
        if shared is None and width < window:
            inside &= np.repeat(np.diff(offsets), np.diff(offsets))[:len(inside)] == width
        slots = np.concatenate([[0], np.cumsum(slot)])
        bare = np.flatnonzero(inside & (slots[width:] - slots[:-width] == width))
        found[bare] = ~_hashes_at(own, bare, width)  # without any other word, the values have to be the same
        at = np.flatnonzero(inside if shared is None else inside & known(found))
        yield at, found[at], False
        if shared is not None:  # what stands before an item in a document may make its first word look like a name or a unit
            at = np.flatnonzero(inside & (hashes != alone)[:len(inside)])
            opened = _hashes_at(hashes, at, width, alone)
            hit = known(opened)
            yield at[hit], opened[hit], True

    def run(batches):
        for part, offsets, hashes, alone, own, slot, (coded, kept) in _templates(batches, slice_bytes):
            for width in (window, *short):
                for at, found, opened in places(offsets, hashes, alone, own, slot, width):
                    row = np.searchsorted(offsets, at, side="right") - 1
                    whole = [int(mix(np.bitwise_xor.reduce(mix(own[a:b] + mix(hashes[a:b]) + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0] >> np.uint64(1))
                             for a, b in zip(offsets[row], offsets[row + 1])] if shared is None else [0] * len(at)
                    where = [opened + np.flatnonzero(slot[i + opened:i + width]) for i in at.tolist()]
                    values = [[coded[int(kept[j])].as_py().strip(_SIGNS).lower() for j in i + w] for i, w in zip(at.tolist(), where)]
                    yield pa.RecordBatch.from_arrays([
                        part.column("key").take(pa.array(row)), part.column("id").take(pa.array(row)), pa.array(at - offsets[row]),
                        pa.array((offsets[row + 1] - offsets[row])), pa.array(whole, pa.int64()), pa.array(signed(found)),
                        pa.array(values, pa.list_(pa.string())), pa.array([w.tolist() for w in where], pa.list_(pa.int32()))],
                        ["key", "id", "at", "words", "same", "window", "slots", "places"])

    return (texts.select(F.xxhash64("id", "text").alias("key"), F.col("id").cast("long"), "text")
            .mapInArrow(run, "key long, id long, at long, words long, same long, window long, slots array<string>, places array<int>"))


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each window hash; ``_FILTER_BITS`` bits whatever the benchmark's size."""
    cell = F.pmod("window", F.lit(_FILTER_BITS)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros((_FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, bits in parts.collect():
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, enough: int = ENOUGH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (``item_id``, ``text``).

    One row per document and item: ``doc_id``, ``item_id``, ``n_words`` of the longest aligned
    stretch, and ``changed``: whether any slot has another value than in the item.
    Texts are read ``slice_bytes`` at a time; less takes less memory and more time.
    """
    items = save(_windows(benchmark.select(F.col("item_id").alias("id"), "text"), window, [*range(1, window)]), "items")
    first = items.groupBy("same").agg(F.min("id").alias("item_id"))
    known = save(items.join(first, "same").where(F.col("id") == F.col("item_id")).dropDuplicates(["same", "at"])
                 .select("item_id", "window", F.col("at").alias("item_at"), F.col("words").alias("item_words"), F.col("slots").alias("item_slots")), "windows")
    short = [r[0] for r in known.where(F.col("item_words") < window).select("item_words").distinct().collect()]
    found = _windows(docs.select(F.col("doc_id").alias("id"), "text"), window, short, _filter(known), slice_bytes)
    matched = found.join(known, "window").withColumn("diagonal", F.col("at") - F.col("item_at"))
    pair = F.explode(F.arrays_zip(F.col("places"), F.col("item_slots"), F.col("slots")))
    group = ["key", "id", "item_id", "diagonal"]
    stretches = matched.groupBy(*group).agg(
        (F.count_distinct("item_at") + F.least(F.lit(window), F.first("item_words")) - 1).alias("n_words"), F.first("item_words").alias("item_words"))
    values = (matched.select(*group, "item_at", pair.alias("p"))
              .groupBy(*group).agg(F.count_distinct("p.item_slots").alias("theirs"), F.count_distinct("p.slots").alias("ours"),
                                   F.count_distinct("p.item_slots", "p.slots").alias("pairs"),
                                   F.count_distinct(F.col("item_at") + F.col("p.places")).alias("n_slots"),
                                   F.max(F.col("p.item_slots") != F.col("p.slots")).alias("changed")))
    agreed = (stretches.where(F.col("n_words") >= F.least(F.lit(enough), F.col("item_words"))).join(values, group, "left")
              .where("pairs is null or not changed or (pairs = theirs and pairs = ours and 2 * n_slots <= n_words)"))
    return (agreed.groupBy(F.col("id").alias("doc_id"), "item_id")
            .agg(F.max("n_words").alias("n_words"), F.min(F.coalesce("changed", F.lit(False))).alias("changed")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` without documents that hold a benchmark item; rows without an id stay."""
    found = save(contaminated(docs, benchmark, slice_bytes=slice_bytes).select(F.col("doc_id").alias(" found")).where("` found` is not null").distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].cast("long") == found[" found"], "left_anti")
