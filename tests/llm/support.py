"""Small made-up corpora with the odd rows that real ones have."""

import random

from pyspark.sql import types as T

SYLLABLES = "ka lo mi ner ost pra quel rin sut tor ulm ves".split()


def prose(seed, words):
    """Made-up words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, ids=None, **columns):
    """A frame of ``doc_id``, ``text`` and further constant columns, over several partitions."""
    ids = list(range(len(texts))) if ids is None else ids
    schema = T.StructType().add("doc_id", "long").add("text", "string")
    for name in columns:
        schema = schema.add(name, "string")
    return spark.createDataFrame([(i, t, *columns.values()) for i, t in zip(ids, texts)], schema).repartition(3)


ODD = [None, "", " \n\t ", "one", "one", "x" * 40_000, "é ö ñ 漢字   end", prose(1, 9000)]
