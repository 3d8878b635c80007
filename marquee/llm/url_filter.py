"""Allow and block lists of URLs, tested through a blocked Bloom filter.

A rule is a canonical URL without its scheme: a host, which stands for all
its subdomains too, and a path prefix. A URL fits a rule if one of its own
host suffixes joined to one of its path prefixes is listed. Those candidates
are tested against a Bloom filter where they arise; only possible hits go to
an exact hash join with the list, which removes false positives.

Defined results: a URL that is null or has no ``://`` has an empty host and
path; URLs without a rule get the default verdict; of several fitting rules
the longest wins. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import bitfilter

FILTER_BLOCKS = 1 << 16
"""Length of the filter in 64-bit blocks (512 KB, enough for a million rules)."""

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(length: Column) -> Column:
    """Every host suffix joined to the path prefix of the given length."""
    labels = F.split("host", r"\.", -1)
    prefix = F.substring(F.col("path"), F.lit(1), length)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat(F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."), prefix),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. The result's rule is host and path
    of the rule that decided, null if none fits.
    """
    listed = rules.where("host is not null").select(
        F.concat(F.translate("host", ASCII_UPPER, ASCII_LOWER), F.coalesce("path", F.lit(""))).alias("rule"),
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"),
        "verdict",
    )
    lengths = listed.agg(F.collect_set("path_length")).scalar()
    words = bitfilter.build(listed, "rule", blocks)
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    prefixed = located.select("host", "path", F.posexplode(lengths).alias("_", "n")).where(F.col("n") <= F.length("path"))
    candidates = prefixed.select("host", "path", F.explode(_candidates(F.col("n"))).alias("rule"))
    decided = (
        candidates.where(bitfilter.may_contain(words, F.col("rule"), blocks))
        .distinct()
        .join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return located.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
