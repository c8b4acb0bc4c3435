"""Spelling variants of words: which words are one edit apart, and which frequent word each
rare one is a form of.

The join is asymmetric. The shorter word of a pair is cut into two disjoint chunks; one edit
touches only one of them, and the other chunk stands in the longer word at the same place or
one further. Common beginnings and endings are shared by many words, so the chunk that the
edit touches is cut once more by the same rule: three quarters of the shorter word must stand
in the longer one, within one place of where they were. The longer word offers its grams at
those places. What meets on a key is then verified by edit distance inside the join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import written

LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
"""Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, once ASCII letters are lower-case."""

HELD_WORDS = 500_000
"""Distinct words a task counts before it passes its counts on."""


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in the column `text`, A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array(held.keys(), pa.binary()).cast(pa.string()),
                                   "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                if text.is_valid:
                    held.update(LETTERS.findall(text.as_py().lower()))
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _kept_quarters(word: Column, length: Column, shift: int) -> Column:
    """For each quarter of a word of `length`, what stays when an edit touches that quarter
    and moves all that follows it by `shift`."""
    def without(i: int) -> Column:
        start, end = (F.floor(length * k / 4).cast("int") for k in (i, i + 1))
        rest = F.substring(word, end + 1 + shift, length)
        return F.concat(F.lit(str(i)), F.substring(word, F.lit(1), start), rest)
    return F.array(*map(without, range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of `words` (word, n; distinct) that one inserted,
    deleted or replaced character turns into each other, once from either side."""
    length = F.char_length("word")
    chunks = words.select("word", "n", length.alias("size"), F.explode(_kept_quarters(F.col("word"), length, 0)).alias("kept"))
    longer = words.select("word", "n", (length - 1).alias("size"),
                          F.explode(_kept_quarters(F.col("word"), length - 1, 1)).alias("kept"))
    grams = (chunks.select("size", "kept", F.lit(True).alias("same_size"), F.col("word").alias("near"), F.col("n").alias("near_n"))
             .unionAll(longer.select("size", "kept", F.lit(False), "word", "n")))
    one_way = (~F.col("same_size") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    pairs = chunks.join(grams, ["size", "kept"]).where(one_way).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for `forms` (word, form). Each round doubles the steps taken; a form is several
    times as frequent as its word, so chains are short."""
    state = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        state = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return state


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least `min_length` characters
    that occurs `min_count` times or more in the texts of `documents`.

    `n_near` counts the words one edit away. `form` is the most frequent of them (the first in
    code-point order among equals) if it occurs at least `ratio` times as often as the word, else
    null; `root` follows forms to the last. Null and empty texts have no words; without words the
    result is empty. Repeated rows count each time; columns other than `text` are not read."""
    counted = word_counts(documents).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length))
    words = written(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    joined = words.join(near, "word", "left")
    frequent = F.col("best.form_n") >= ratio * F.col("n")
    forms = written(joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                                  F.when(frequent, F.col("best.form")).alias("form"),
                                  F.when(frequent, F.col("best.form_n")).alias("form_n")), "forms")
    roots = _with_roots(forms.where("form is not null"))
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
