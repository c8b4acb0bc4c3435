"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the beginning of a path, and holds for the host's
subdomains too. With its labels reversed, a host and its path form one key whose
prefixes are intervals of the sorted keys: `org.example/es/` opens at itself and closes
after the last key that begins with it. Intervals nest or lie apart, so at any point
of the sweep the rule opened last, with the rules around it, are all that may be active.

Each URL is swept once for each of its host's parent domains that has rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.sources.tables import read_table

SLICE_ROWS = 200_000
"""URLs of one domain in a sweep; a larger domain is cut in slices that each get its rules."""

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment; both are empty
    for null and for text without `://`."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(text, parts, 2)


def domain_key(host: Column) -> Column:
    """Labels from the top-level domain down."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def nested_rules(rules: DataFrame) -> DataFrame:
    """(domain, path, active): each rule with the rules that enclose it, innermost first.
    Of two verdicts for one prefix, block wins."""
    rules = rules.groupBy(domain_key(F.col("host")).alias("domain"), "path").agg(
        F.max("verdict").alias("verdict"), F.max("host").alias("host"))
    starts = rules.select("domain", F.col("path").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n")) \
        .select("domain", "inner", F.expr("left(inner, n)").alias("path"))
    return starts.join(rules, ["domain", "path"]).groupBy("domain", F.col("inner").alias("path")).agg(
        F.sort_array(F.collect_list(F.struct(F.length("path").alias("n"), "path", "host", "verdict")), asc=False).alias("active"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` (page_id, url) with host, path, the longest rule that fits (null if none) and
    its verdict, else `default`."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = nested_rules(rules)
    labels = F.reverse(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    places = pages.select("host", "path").distinct()
    keys = places.select("host", "path", F.explode(parents).alias("domain")).join(rules.select("domain").distinct(), "domain", "left_semi")
    slices = keys.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"))
    opened = rules.join(slices, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "path",
        F.lit(None).cast("string").alias("host"), "active")
    passed = keys.join(slices, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("slices")).cast("int").alias("slice"), "path", "host",
        F.lit(None).cast(rules.schema["active"].dataType).alias("active"))
    sweep = Window.partitionBy("domain", "slice").orderBy("path", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    found = (opened.unionAll(passed).withColumn("active", F.last("active", ignorenulls=True).over(sweep))
             .where(F.col("host").isNotNull()).select("host", "path", F.get(fits, F.lit(0)).alias("rule"))
             .where(F.col("rule").isNotNull()).groupBy("host", "path")
             .agg(F.max(F.struct(F.length("rule.host") + F.col("rule.n"), "rule")).alias("best")))
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.concat("best.rule.host", "best.rule.path").alias("rule"),
        F.coalesce("best.rule.verdict", F.lit(default)).alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of RULES on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
