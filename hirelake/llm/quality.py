"""Quality rules: word counts, repetition, and distance from ordinary language.

Each text gets two histograms: its characters by class, and its words by the
common words of one language (all others share a bin). Its distance from a
language is the larger Jensen-Shannon distance of the two from the averages of
that language's documents. A text too far from every language is rejected. Short
texts scatter more, so the limit rises as they get shorter.

Everything runs as column expressions, one row at a time: the only shuffle sums
the histograms of each language.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import written
from hirelake.operators.evaluation import evaluate_once
from hirelake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DISTANCE = 0.17
"""Largest Jensen-Shannon distance (0 to 1) of a long text from the nearest language."""
SHORT_TEXT_ALLOWANCE = 1.0
"""Added to MAX_DISTANCE after division by the square root of the number of words."""

# The most frequent words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}

SPACES = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
# Everything outside these classes, mostly lower-case letters, is the last class.
CHARACTER_CLASSES = [r"[\x20\x09-\x0D]", r"\p{Lu}", r"[0-9]", r"[.,;:'()-]", r"[^\p{L}\p{M}0-9.,;:'()\x20\x09-\x0D-]"]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _shares(counts: Column) -> Column:
    return F.transform(counts, lambda x: x / F.greatest(_total(counts), F.lit(1.0)))


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""
    part = F.zip_with(a, b, lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
                      + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0))
    return F.sqrt(F.greatest(_total(part) / 2, F.lit(0.0)))


def _pairs(values: Column, combine) -> Column:
    """`combine` of each element and the next; the last has a null next."""
    return F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), combine)


def with_repeated_words(rows: DataFrame, windows: str, into: str) -> DataFrame:
    """Replace the array `windows` (hash of the 3 words from each position) by the number
    of words in windows that occur twice or more.

    Equal windows meet by sorting, so long and repetitive texts cost n log n."""
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rest = [c for c in rows.columns if c != windows]
    rows = evaluate_once(rows.select(*rest, F.when(repeats, F.array_sort(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted")))
    twice = _pairs(F.col("_sorted"), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    rows = evaluate_once(rows.select(*rest, F.sort_array(F.array_distinct(F.flatten(
        F.filter(twice, lambda x: x.isNotNull())))).alias("_places")))
    covered = _pairs(F.col("_places"), lambda x, y: F.coalesce(F.least(y - x, F.lit(3)), F.lit(3)))
    return rows.select(*rest, F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint").alias(into))


def measure(documents: DataFrame, keep: Column) -> DataFrame:
    """Per row: `keep`, the counts of the rules, and the histograms `characters` and, for
    each language, `words_<language>`. A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    rows = evaluate_once(documents.select(keep.alias("kept_row"), lang.alias("language"), text.alias("body"),
                                          F.array_remove(F.split(text, WORD_GAP), "").alias("words")))
    n_chars = F.char_length("body")
    classes = [F.regexp_count("body", F.lit(c)) for c in CHARACTER_CLASSES]
    bare = functools.reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.col("body"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.length(F.trim(F.translate(line, SPACES[1:], " " * 5))) > 0)
    every = sorted(set().union(*COMMON_WORDS.values()))
    rows = evaluate_once(rows.select(
        "kept_row", "language", F.size("words").cast("bigint").alias("n_words"), n_chars.alias("n_chars"),
        F.char_length(bare).cast("bigint").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.array(*classes).alias("classes"), lines.alias("lines"),
        F.filter(F.transform("words", F.lower), lambda w: F.array_contains(F.array(*map(F.lit, every)), w)).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))
    counted = {f"words_{k}": F.array(*[(F.size("common") - F.size(F.array_remove("common", w))).cast("double") for w in words])
               for k, words in COMMON_WORDS.items()}
    pairs = F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    rows = evaluate_once(rows.select(
        "kept_row", "language", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.concat("classes", F.array(F.col("n_chars") - functools.reduce(operator.add, [F.col("classes")[i] for i in range(len(classes))]))).cast("array<double>").alias("characters"),
        *[v.alias(k) for k, v in counted.items()],
        F.transform(pairs, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))).alias("windows")))
    rows = with_repeated_words(rows, "windows", "n_repeat_words")
    others = {f"words_{k}": F.concat(f"words_{k}", F.array(F.col("n_words") - _total(F.col(f"words_{k}")))) for k in COMMON_WORDS}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return evaluate_once(rows.withColumns(others)).withColumns(
        {k: _shares(F.col(k)) for k in ["characters", *others]} | {"base_failed": failed})


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Average character and word histograms of each language's documents that pass the
    counting rules; no entry for a language without any."""
    bins = {"characters": len(CHARACTER_CLASSES) + 1}
    sums = measured.where(~F.col("base_failed") & F.col("language").isin(*COMMON_WORDS)).groupBy("language").agg(
        *[F.avg(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(bins["characters"])],
        *[F.avg(F.get(f"words_{k}", F.lit(i))).alias(f"{k}{i}") for k, w in COMMON_WORDS.items() for i in range(len(w) + 1)])
    return {r.language: ([r[f"c{i}"] for i in range(bins["characters"])],
                         [r[f"{r.language}{i}"] for i in range(len(COMMON_WORDS[r.language]) + 1)]) for r in sums.collect()}


def judge(documents: DataFrame, keep: Column) -> DataFrame:
    """`keep`, the counts, `base_failed`, `distance` from the nearest language (null
    if no document passes the counting rules) and the verdict `kept`."""
    measured = written(measure(documents, keep), "quality")
    array = lambda values: F.array(*map(F.lit, values))
    distances = [F.greatest(js_distance(F.col("characters"), array(c)), js_distance(F.col(f"words_{k}"), array(w)))
                 for k, (c, w) in sorted(language_references(measured).items())]
    distance = F.least(*distances, F.lit(1.0)) if distances else F.lit(None).cast("double")
    limit = MAX_DISTANCE + SHORT_TEXT_ALLOWANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    return evaluate_once(measured.select(
        "kept_row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"), limit.alias("limit"))).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True)))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of `documents`, all columns, that pass the rules."""
    return judge(documents, F.struct("*")).where("kept").select("kept_row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of `documents`."""
    judged = judge(read_table(spark, folder, "documents"), F.col("doc_id")).withColumnRenamed("kept_row", "doc_id")
    return judged.select(*[c for c in judged.columns if c not in ("distance", "limit")], "distance")
