"""URL allow and block rules, matched by one sorted sweep over canonical keys.

A rule names a host and a path prefix. It fits its host and all subdomains, for
paths that start with its own; the rule with the longest host wins, then the one
with the longest path.

Keys put the host first, its labels reversed, then the path, so that a rule's
matches form one interval of the sorted keys. Rule intervals nest or are apart:
along the sorted keys they form a stack. Where an interval opens its rule goes on
top; where it closes the rule below it, known beforehand, is on top again. The
rule of a URL is the one on top at its key. Keys are sorted by range into parts
of equal size; each part hands the top of its stack to the next.

NULL URLs and those without ``://`` have an empty host and path and match no
rule. Rules with a NULL part are left out, and of two rules for the same host and
path the blocking one holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwise.config import write_once

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes; a host has no slash, so the first one ends it."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def match_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``, ``verdict``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule
    that holds, or NULL) and ``verdict`` (``default`` where no rule fits).
    """
    rules = (
        rules.dropna().groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
        .select(F.reverse(F.split("host", r"\.", -1)).alias("labels"), "path", F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("top"))
        .withColumn("key", _key(F.col("labels"), F.col("path")))
    )
    # The rule below each rule on the stack: the longest rule for a shorter prefix of its path.
    shorter = F.explode(F.sequence(F.lit(0), F.length("path") - 1))
    below = (
        rules.filter(F.length("path") > 0).select("key", "labels", "path", shorter.alias("n"))
        .select("key", "n", _key(F.col("labels"), F.substring("path", F.lit(1), F.col("n"))).alias("prefix"))
        .join(rules.select(F.col("key").alias("prefix"), "top"), "prefix")
        .groupBy("key").agg(F.max_by("top", "n").alias("under"))
    )
    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    closing = rules.join(below, "key", "left").select(
        F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.coalesce("under", nothing).alias("top")
    )
    edges = rules.select("key", "top").union(closing)

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    # No rule has a host of more labels, so longer suffixes need no look-up.
    longest = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    labels = F.reverse(F.split("host", r"\.", -1))
    wanted = (
        parsed.select("host", "path").distinct().withColumn("labels", labels)
        .filter(F.lit(longest > 0))
        .select("host", "path", "labels", F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(longest)))).alias("depth"))
        .select("host", "path", "depth", _key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key"))
    )
    events = wanted.withColumn("top", F.lit(None).cast(edges.schema["top"].dataType)).unionByName(edges, allowMissingColumns=True)
    parts = write_once(events.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "sweep")
    # Edges come before URLs with the same key.
    upto = Window.partitionBy("part").orderBy("key", F.col("depth").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.groupBy("part").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("key"))).alias("end"))
        .select("part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    )
    held = (
        parts.withColumn("own", F.last("top", ignorenulls=True).over(upto)).filter("depth IS NOT NULL")
        .join(carried, "part")
        .withColumn("top", F.coalesce("own", "carried")).filter("top.rule IS NOT NULL")
        .groupBy("host", "path").agg(F.max_by("top", "depth").alias("top"))
    )
    return parsed.join(held, ["host", "path"], "left").select(
        "page_id", "host", "path", "top.rule", F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
