"""Text scores from n-gram counts in a log-frequency Bloom filter.

Counts of word pairs are quantised to steps of about a third of a doubling. A pair q steps up is in
the filter q times, as (pair, 1) to (pair, q), so membership probes find its step again. From these
counts each word gets a probability given the one before it, with Dirichlet smoothing towards its
overall frequency.

The filter holds every word pair of the training texts. It is made of segments, whose number grows
with the texts; a task holds a run of them, of MAX_FILTER_BYTES at most. Texts are dealt into blocks.
Each block sends its distinct word pairs to the filter once and gets their steps back, so however
large the filter is, the texts are read equally often.

Counts of single words are exact. The most frequent words are looked up in a broadcast table of
TABLE_WORDS entries at most, the others by a join. They also give each text its log-probability
under single-word counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.shingles import batched_bytes, hash_words, mix
from hirelake.session import written
from hirelake.sources.tables import read_table

ALPHA = 0.1
"""Added to each count of the single-word model."""
SMOOTHING = 200.0
"""Weight of a word's overall frequency, in occurrences of the word before it."""
STEPS = 3
"""Steps for each doubling of a count."""
PROBES = 4
BITS_PER_ENTRY = 16
MAX_FILTER_BYTES = 1 << 21
"""Most of the filter that a task holds."""
EMPTY_BYTES = 64
TABLE_WORDS = 1 << 20
FLUSH_TOKENS = 1 << 22
SEGMENT_TOKENS = 1 << 16
"""Words of training text for each segment of the filter, which so fits the CPU cache."""
BLOCK_TEXT_BYTES = 1 << 23
"""Bytes of text in a block, about."""

END = np.uint64(0x454E44)
"""Stands for the end of a text, and so for what is before the first word."""
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return mix(np.concatenate([[END], tokens[:-1]]) * _PAIR + tokens)


def token_batches(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Several texts at a time: the row of the first, their words' hashes with END after each
    text, and where each text starts (one more entry at the end)."""
    for row, data, ends in batched_bytes(column):
        words, starts, _ = hash_words(data)
        cuts = np.searchsorted(starts, ends)
        yield row, np.insert(words, cuts[1:], END), cuts + np.arange(len(cuts))


def block_tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes of all texts of a block, with END after each text, and each text's number of them."""
    parts = [(tokens, np.diff(cuts)) for batch in texts.to_batches() for _, tokens, cuts in token_batches(batch["text"])]
    return tuple(np.concatenate(x) for x in zip(*parts))


COUNTS = np.unique([0, *np.ceil(np.exp2(np.arange(STEPS * 50) / STEPS) - 1e-9).astype(np.int64)])
"""Least count at each step; step 0 stands for none."""


def step_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(COUNTS, counts, side="right") - 1


class CountFilter:
    """A run of segments of a Bloom filter, from number `first` of `segments` on, with the bytes of
    each. A word pair's hash picks the segment."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, first: int, segments: int):
        self.bits, self.first, self.segments = bits, first, segments
        self.sizes = sizes.astype(np.uint64) * np.uint64(8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def place(self, keys: np.ndarray, steps: np.ndarray, probe: int) -> np.ndarray:
        part = segment_of(keys, self.segments) - self.first
        x = mix(keys + steps.astype(np.uint64) * _PAIR)
        start, stride = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32) | np.uint64(1)
        return ((start + np.uint64(probe) * stride) % self.sizes[part] + self.starts[part]).astype(np.int64)

    def add(self, keys: np.ndarray, steps: np.ndarray) -> None:
        for probe in range(PROBES):
            at = self.place(keys, steps, probe)
            np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def has(self, keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
        found = np.arange(len(keys))
        for probe in range(PROBES):
            at = self.place(keys[found], steps[found], probe)
            found = found[self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
        out = np.zeros(len(keys), bool)
        out[found] = True
        return out

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """Step of each word pair. As all lower steps are in the filter, halving the range finds
        the highest."""
        low, missed = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        active = np.flatnonzero(self.has(keys, np.ones(len(keys), np.int64)))
        low[active] = 1
        jump = 1
        frontier = active
        while len(frontier) and jump < len(COUNTS):  # double the step while it is there
            there = self.has(keys[frontier], low[frontier] + jump)
            missed[frontier[~there]] = jump
            frontier = frontier[there]
            low[frontier] += jump
            jump *= 2
        while jump > 1:
            jump //= 2
            between = active[missed[active] > jump]  # a pair's step doesn't depend on the others asked for
            up = between[self.has(keys[between], low[between] + jump)]
            low[up] += jump
        return np.minimum(low, len(COUNTS) - 1)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """Number of the segment, or of the run of segments, for a power of two of them."""
    return (keys >> np.uint64(65 - segments.bit_length())).astype(np.int64) if segments > 1 else np.zeros(len(keys), np.int64)


# -------------------------------------------------------------------- training

def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    for batch in batches:
        for _, tokens, _ in token_batches(batch["text"]):
            held.append(tokens)
            size += len(tokens)
            if size >= FLUSH_TOKENS:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _pair_counter(runs: int):
    def count(texts: pa.Table) -> pa.Table:
        """The distinct word pairs of a block, in order, by run of segments, and how often each is in training texts."""
        tokens, sizes = block_tokens(texts)
        keys, place = np.unique(_pairs(tokens), return_inverse=True)
        training = np.repeat(~texts["held_out"].fill_null(True).to_numpy(), sizes)
        n = np.bincount(place[training], minlength=len(keys)).astype(np.uint32)
        cuts = np.searchsorted(segment_of(keys, runs), np.arange(runs + 1))
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
        return pa.table({"run": pa.array([i for i, _, _ in parts], pa.int32()),
                         "block": pa.array([texts["block"][0].as_py()] * len(parts), pa.int32()),
                         "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                         "n": pa.array([n[a:b].tobytes() for _, a, b in parts], pa.binary())})

    return count


def _blobs(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])


def _filter_maker(runs: int, segments: int):
    def fill(pairs: pa.Table) -> pa.Table:
        """A run of filter segments with all its word pairs that are in training texts."""
        run = pairs["run"][0].as_py()
        keys, n = _blobs(pairs, "keys", np.uint64), _blobs(pairs, "n", np.uint32).astype(np.int64)
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, steps = keys[starts], step_of(np.add.reduceat(n, starts))
        width = segments // runs
        entries = np.bincount(segment_of(keys, segments) - run * width, steps, width).astype(np.int64)
        sizes = np.maximum(EMPTY_BYTES, entries * BITS_PER_ENTRY // 8)
        own = CountFilter(np.zeros(sizes.sum(), np.uint8), sizes, run * width, segments)
        for step in range(1, int(steps.max()) + 1):
            keys, steps = keys[steps >= step], steps[steps >= step]
            own.add(keys, np.full(len(keys), step))
        return pa.table({"run": pairs["run"][:1], "sizes": pa.array([sizes.tobytes()], pa.binary()), "bits": pa.array([own.bits.tobytes()], pa.binary())})

    return fill


def _finder(runs: int, segments: int):
    def find(pairs: pa.Table, stored: pa.Table) -> pa.Table:
        """The steps of each block's word pairs in a run of filter segments."""
        model = CountFilter(_blobs(stored, "bits", np.uint8), _blobs(stored, "sizes", np.int64), stored["run"][0].as_py() * (segments // runs), segments)
        steps = model.steps(_blobs(pairs, "keys", np.uint64)).astype(np.uint8)
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in pairs["keys"]])
        return pa.table({"block": pairs["block"], "run": pairs["run"], "steps": pa.array([x.tobytes() for x in np.split(steps, ends[:-1])], pa.binary())})

    return find


def pair_steps(texts: DataFrame, tokens: int) -> DataFrame:
    """(block, run, steps) of the distinct word pairs of each block of `texts`, in the order of their
    hashes, from a filter of the texts not held out, which have `tokens` words in all."""
    segments = 1 << max(4, (tokens // SEGMENT_TOKENS).bit_length())
    # A pair has no more steps than occurrences.
    runs = min(segments, 1 << (tokens * BITS_PER_ENTRY // 8 // MAX_FILTER_BYTES).bit_length())
    pairs = texts.groupBy("block").applyInArrow(_pair_counter(runs), "run int, block int, keys binary, n binary")
    stored = pairs.groupBy("run").applyInArrow(_filter_maker(runs, segments), "run int, sizes binary, bits binary")
    return pairs.groupBy("run").cogroup(stored.groupBy("run")).applyInArrow(_finder(runs, segments), "block int, run int, steps binary")


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words of the highest counts, TABLE_WORDS at most, sorted, and their counts."""
    level = F.floor(F.log2("n"))
    sizes = {r.level: r.n for r in words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, least = 0, max(sizes, default=0) + 1
    while least - 1 in range(0, 64) and total + sizes.get(least - 1, 0) <= TABLE_WORDS:
        least -= 1
        total += sizes.get(least, 0)
    table = words.where(F.col("n") >= (1 << least)).toArrow()
    keys, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _scorer(frequent, norm: float):
    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Adds up, for each text of a block, what its frequent words contribute, and lists the others."""
        known, known_n = frequent.value
        tokens, sizes = block_tokens(texts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        _, place = np.unique(_pairs(tokens), return_inverse=True)
        both = COUNTS[_blobs(found.sort_by("run"), "steps", np.uint8)][place]
        own, place = np.unique(tokens, return_inverse=True)
        n, is_known = np.zeros(len(own)), np.zeros(len(own), bool)
        if len(known):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            is_known = known[at] == own
            n[is_known] = known_n[at[is_known]]
        exact = np.where(is_known, np.log10(n + ALPHA), 0.0)[place]
        n, is_known = n[place], is_known[place]
        # Each word of a text, its end included, comes before another one once: its count divides there.
        chance = np.where(is_known, np.log10((np.minimum(both, n) + SMOOTHING * (n + ALPHA) / norm) / (n + SMOOTHING)), 0.0)
        n_frequent, exact, chance = (np.bincount(text, x, len(sizes)) for x in (is_known, exact, chance))
        offsets = pa.array(np.cumsum([0, *np.bincount(text[~is_known], minlength=len(sizes))]).astype(np.int32))
        word, rare_both = (pa.ListArray.from_arrays(offsets, pa.array(x[~is_known])) for x in (tokens.view(np.int64), both))
        row = (texts["block"][0].as_py() << 32) + np.arange(len(sizes))
        return pa.table({"row": row, "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": sizes, "n_frequent": n_frequent.astype(np.int64),
                         "exact": exact, "chance": chance, "word": word, "both": rare_both})

    return score


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Per row of `documents`: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, learnt from the rows that are not `held_out`. A null text is empty: its end alone."""
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    words = written(training.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = total + ALPHA * (distinct + 1)
    frequent = spark.sparkContext.broadcast(frequent_words(words))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_TEXT_BYTES))
    texts = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = written(texts.groupBy("block").cogroup(pair_steps(texts, total).groupBy("block")).applyInArrow(
        _scorer(frequent, norm), f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_frequent bigint, "
                                 "exact double, chance double, word array<bigint>, both array<bigint>"), "text-scores")

    n = F.coalesce("n", F.lit(0))
    chance = F.log10((F.least("both", n) + SMOOTHING * (n + ALPHA) / norm) / (n + SMOOTHING))
    rare = (scored.select("row", F.inline(F.arrays_zip("word", "both"))).join(words, "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(n + ALPHA)).alias("rest"), F.sum(chance).alias("rare_chance")))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("exact") + F.coalesce("rest", zero) - F.col("n_tokens") * math.log10(norm)).alias("base_score"),
        (F.col("chance") + F.coalesce("rare_chance", zero)).alias("score"))


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all `documents`; a tenth of them, chosen by their id's CRC-32, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)
