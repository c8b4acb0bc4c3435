"""Secrets in text: known formats, and strings that look random.

Three patterns find assignments, access keys and runs of hexadecimal digits. Beyond
them, long unbroken strings are scored by two character Markov models, one of random
strings and one of ordinary words, identifiers, paths and numbers. The log-likelihood ratio
of a string's character pairs tells which of the two it resembles: its sum must be
high enough to be sure, and its mean high enough for the whole string to look random.

Scanning is done by column expressions on each row, without shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.evaluation import evaluate_once
from hirelake.sources.tables import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

TRAINING_DOCUMENTS = 2000
"""Documents whose words and digests train the two models: those with the smallest hashed ids."""
MIN_SCORE = 12.0
"""Least log-likelihood ratio, in nats, of a string that counts as random."""
MIN_MEAN_SCORE = 1.5
"""Least log-likelihood ratio per pair of characters."""
SCAN_BLOCK = 256
"""Matches whose places are added up together, so that time grows with the matches of a text, not their square."""

# Characters of candidates lie between "+" and "z".
_FIRST, _SPAN = ord("+"), ord("z") - ord("+") + 1


def training_samples(documents: DataFrame) -> DataFrame:
    """(sample, secret): random strings made from digests of texts, and the words of the texts as
    people join them: identifiers in several styles, constants, paths, and dates and numbers.

    Texts are chosen by their ids alone, so that only chosen ones move. Rows without a doc_id teach nothing."""
    ids = documents.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).distinct()
    some = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    digest = F.sha2("text", 256)
    random = F.array(F.base64(F.unhex(digest)), F.upper(F.md5("text")), digest)
    # As a column of its own: each word looks up the next ones.
    words = evaluate_once(some.select(F.regexp_extract_all("text", F.lit(r"[A-Za-z]{2,}"), F.lit(0)).alias("words")))

    def joined(word: Column, i: Column) -> Column:
        following = [F.coalesce(F.get("words", i + k), F.lit("")) for k in (1, 2)]
        parts, lower = [word, *following], [F.lower(x) for x in (word, *following)]
        number = F.pmod(F.xxhash64(word, i), F.lit(10_000_000))
        day = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), (number % 16_000).cast("int")), "yyyy-MM-dd")
        styles = [F.concat_ws("_", *lower), F.concat_ws("-", *lower), F.initcap(F.concat_ws(" ", *parts)), F.upper(F.concat_ws("_", *parts)),
                  F.concat(F.lit("/"), F.concat_ws("/", *lower)), F.concat_ws("-", day, F.lpad(number.cast("string"), 8, "0")), F.concat_ws("_", lower[0], number.cast("string")), word]
        chosen = F.get(F.array(*styles), F.pmod(i, F.lit(len(styles))))
        return F.replace(chosen, F.lit(" "), F.lit(""))

    return (some.select(F.explode(random).alias("sample"), F.lit(True).alias("secret"))
            .unionAll(words.select(F.explode(F.transform("words", joined)).alias("sample"), F.lit(False).alias("secret"))))


def _pair_codes(sample: Column) -> Column:
    """A number for each two neighbouring characters."""
    code = lambda i: F.ascii(F.substring(sample, i, F.lit(1))) - _FIRST
    return F.transform(F.sequence(F.lit(1), F.length(sample) - 1), lambda i: code(i) * _SPAN + code(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, given the first;
    zeros if either kind of sample is missing."""
    pairs = (samples.where(F.col("sample").rlike(r"\A[A-Za-z0-9+/_=-]{2,}\z")).select("secret", F.explode(_pair_codes(F.col("sample"))).alias("pair"))
             .groupBy("secret", "pair").count())
    counts = {True: [1.0] * _SPAN**2, False: [1.0] * _SPAN**2}
    seen = set()
    for row in pairs.collect():  # two rows for each pair of characters at most
        counts[row.secret][row.pair] += row["count"]
        seen.add(row.secret)
    if len(seen) < 2:
        return [0.0] * _SPAN**2
    totals = {k: [sum(v[i * _SPAN : (i + 1) * _SPAN]) for i in range(_SPAN)] for k, v in counts.items()}
    return [math.log(a / totals[True][i // _SPAN] * totals[False][i // _SPAN] / b)
            for i, (a, b) in enumerate(zip(counts[True], counts[False]))]


def randomness(sample: Column, model: list[float]) -> Column:
    """Sum of the log-likelihood ratios of a string's pairs."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_pair_codes(sample), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def looks_random(sample: Column, model: list[float]) -> Column:
    """Whether a string resembles random ones, as a whole and beyond doubt."""
    pairs = F.greatest(F.char_length(sample) - 1, F.lit(1))
    return randomness(sample, model) >= F.greatest(F.lit(MIN_SCORE), MIN_MEAN_SCORE * pairs)


SPANS = "array<struct<start:int,rank:int,end:int,found:string>>"


def _pieces(text: Column, pattern: str, group: int) -> Column:
    """The text before each match, the match and its given group; last, the text after all matches."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("match"), inner.alias("found"))


def _matches(text: Column, pattern: str, rank: int, group: int = 0, size: int = 0) -> Column:
    """(start, rank, end, found) of the matches of a pattern, `found` being the given group."""
    def step(acc, piece):
        start = acc["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.char_length(piece["found"]) >= size, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    def add_block(acc, block):
        start = F.struct(acc["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(block, start, step, lambda done: F.struct(done["at"].alias("at"), F.concat(acc["blocks"], F.array(done["spans"])).alias("blocks")))

    def in_blocks(pieces):
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(SCAN_BLOCK))
        blocks = F.transform(starts, lambda i: F.slice(pieces, i, SCAN_BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda acc: F.flatten(acc["blocks"]))

    # Within `transform`, the pieces are cut once and then named.
    spans = F.get(F.transform(F.array(_pieces(text, pattern, group)), in_blocks), F.lit(0))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans)


def _blanked(text: Column, pattern: str, group: int = 0, size: int = 0) -> Column:
    """The text with spaces in place of the matches of a pattern."""
    def blank(piece):
        match = F.coalesce(piece["match"], F.lit(""))
        return F.concat(piece["gap"], F.when(F.char_length(piece["found"]) >= size, F.repeat(F.lit(" "), F.char_length(match))).otherwise(match))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.array_join(F.transform(_pieces(text, pattern, group), blank), "")).otherwise(text)


def find_secrets(documents: DataFrame, keep: Column, model: list[float]) -> DataFrame:
    """`keep` with `body`, the text (null: empty), and its `base` and `all_spans`: arrays of
    (start, rank, end) in code points, end exclusive, by start and then by kind."""
    empty = F.array().cast(SPANS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = evaluate_once(documents.select(keep.alias("kept_row"), text.alias("body")))
    patterns = [(ASSIGNMENT, 2, MIN_ASSIGNED), (ACCESS_KEY,), (HEX_RUN,)]
    known = [F.coalesce(_matches(F.col("body"), p, rank, *more), empty) for rank, (p, *more) in enumerate(patterns)]
    rows = evaluate_once(rows.select("kept_row", "body", F.concat(*known).alias("base")))
    # Only what the known formats leave is scored.
    rows = rows.withColumn("rest", F.col("body"))
    for pattern, *more in patterns:
        rows = evaluate_once(rows.withColumn("rest", F.when(F.size("base") > 0, _blanked(F.col("rest"), pattern, *more)).otherwise(F.col("rest"))))
    long = F.coalesce(_matches(F.col("rest"), CANDIDATE, len(patterns)), empty)
    rows = evaluate_once(rows.select("kept_row", "body", "base", long.alias("long")))
    fresh = F.filter("long", lambda x: looks_random(x["found"], model))
    bare = lambda spans: F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"))))
    return evaluate_once(rows.select("kept_row", "body", bare(F.col("base")).alias("base"), bare(F.concat("base", fresh)).alias("all_spans")))


def describe(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def redact(documents: DataFrame, model: list[float], mask: str = "[secret]") -> DataFrame:
    """`documents`, all columns, with each secret in `text` replaced by `mask`; overlapping
    ones by a single mask. Other texts stay as they are, null included."""
    found = find_secrets(documents, F.struct("*"), model)
    body = F.col("body")

    def step(acc, span):
        gap = F.substring(body, acc["at"] + 1, span["start"] - acc["at"])
        new = F.concat(acc["text"], gap, F.lit(mask))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.when(span["start"] < acc["at"], acc["text"]).otherwise(new).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("all_spans", start, step, lambda acc: F.concat(acc["text"], F.substring(body, acc["at"] + 1, F.char_length(body))))
    clean = F.when(F.size("all_spans") > 0, clean).otherwise(F.col("kept_row.text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("kept_row")[c].alias(c) for c in documents.columns])


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of `documents`, with models trained on its own words."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, F.col("doc_id"), train(training_samples(documents)))
    count = lambda rank: F.size(F.filter("base", lambda x: x["rank"] == rank)).cast("bigint")
    return found.select(F.col("kept_row").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
                        F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("all_spans")).alias("spans"))
