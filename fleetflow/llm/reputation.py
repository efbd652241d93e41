"""Judge page addresses by fixed rules first, then by how labelled pages of their host turned out.

A host with few labelled pages says little by itself, so its share of good pages is shrunk
towards that of its registered domain, the domain's towards its suffix's, and the suffix's
towards the share of all pages.  At each level the strength of the pull comes from the data:
a beta-binomial model is fitted by moments, and the less the units differ beyond chance, the
more they share.  A host is blocked if even the upper bound of its posterior share of good
pages stays below ``LEAST_GOOD``.

Everything is column expressions, aggregates and joins.  Null addresses and those without
``://`` have an empty host and path; they share one reputation.  Hosts without labels get
their domain's, suffix's or the overall share.  An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.text import save

LEAST_GOOD = 0.5
BOUND = 1.645  # standard deviations of a one-sided 95 % bound
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# second-level labels that belong to the suffix below a two-letter country code, as in co.uk
_SHARED = r"^(ac|co|com|edu|gov|net|org)$"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one more label."""
    labels = F.split(host, r"\.")
    wide = (F.length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2) & F.try_element_at(labels, F.lit(-2)).rlike(_SHARED)
    return F.when(wide, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # later ones are asked first
        name, slash, rest = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _strength(units: DataFrame, share: float) -> float:
    """How many labelled pages the prior of a level is worth, from the spread of its units (``n``, ``good``)."""
    spread, k, n, squares = units.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)), F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    free = (n - squares / n - (k - 1)) if k else 0
    alike = (spread / (share * (1 - share)) - (k - 1)) / free if free > 0 else 0
    return 1 / min(max(alike, 1e-4), 0.99) - 1


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host of ``pages`` (``page_id``, ``host``): the posterior ``share`` of good pages and its ``upper`` bound.

    ``outcomes`` has ``page_id`` and ``good`` (0 or 1) for labelled pages; nulls are left out.
    """
    labelled = pages.join(outcomes.dropna(), "page_id", "left")
    domain = domain_of(F.col("host"))
    hosts = save(labelled.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                 .withColumn("domain", domain).withColumn("suffix", suffix_of(F.col("domain"))), "hosts")
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    share = ((good or 0) + 1) / ((n or 0) + 2)
    above = hosts.select("host", "domain", "suffix", "n", "good").withColumn("share", F.lit(share))
    for level in ("suffix", "domain", "host"):
        units = above.groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first("share").alias("prior"))
        weight = _strength(units.where("n > 0"), share)
        own = units.select(level, ((F.col("prior") * weight + F.col("good")) / (weight + F.col("n"))).alias("share"))
        above = above.drop("share").join(own, level)
    size = F.col("n") + weight + 1
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / size)
    return save(above.select("host", "share", F.least(F.lit(1.0), F.col("share") + BOUND * spread).alias("upper")), "reputation")


def judge(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the host's ``share`` for every page."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = host_reputation(parts.select("page_id", "host"), outcomes)
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")
    return (parts.join(known, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "share"))
