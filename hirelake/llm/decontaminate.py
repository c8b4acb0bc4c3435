"""Benchmark passages in documents, also with other numbers, names and units.

Text becomes a template: numbers, capitalised names inside sentences, and units after a
number turn into typed placeholders, each number and each name into one, however many words it
has. Windows of WINDOW template words are joined with the benchmark's by hash. Where both fill
the same placeholders, the fillings must map one to one along the whole passage: a question
asked again with new values does, a chance meeting of similar phrases seldom.

A window with few other words matches by its actual words only. A benchmark text shorter than
a window is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.shingles import batched_bytes, hash_windows, hash_words, mix, plain_bytes
from hirelake.session import written
from hirelake.sources.tables import read_table

WINDOW = 8
MIN_LITERAL = 5
"""Least words, placeholders aside, of a window that matches with other fillings."""
MIN_COVERED = 0.5
"""Least share of an item's windows that a document must repeat."""
MIN_WHOLE = 0.2
"""Least share of all of an item's windows, those included that can't match with other values: one phrase is no leak."""
MAX_INSERTED = 4
"""Most words by which parts of one passage may be moved against each other."""
FILTER_BITS = 24

# Units of measure and currency, as written after a number.
UNITS = ("mm cm m km in ft yd mi mile miles inch inches foot feet yard yards meter meters metre metres kilometer kilometers g kg mg lb lbs oz "
         "gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon gallons s sec second seconds "
         "min minute minutes h hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents degree degrees")

_PLACE = np.uint64(0x9E3779B97F4A7C15)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_UNIT_WORDS = np.sort(hash_words(np.frombuffer(UNITS.encode(), np.uint8))[0])
_IS_DIGIT, _IS_UPPER, _IS_LOWER, _ENDS = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in
                                          (b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b".!?:\n\""))


def templates(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template words of UTF-8 text, hashes of what stands there, and their starts."""
    words, starts, ends = hash_words(plain_bytes(data))
    if not len(words):
        return words, words, starts
    template = words.copy()
    number = _IS_DIGIT[data[starts]]
    template[number] = _NUMBER
    after = np.flatnonzero(number[:-1]) + 1
    unit = after[_UNIT_WORDS[np.minimum(np.searchsorted(_UNIT_WORDS, words[after]), len(_UNIT_WORDS) - 1)] == words[after]]
    template[unit] = _UNIT
    capital = np.flatnonzero(_IS_UPPER[data[starts]] & _IS_LOWER[data[np.minimum(starts + 1, len(data) - 1)]] & (ends - starts > 1))
    stops = np.cumsum(_ENDS[data])
    before = np.where(capital > 0, ends[capital - 1], 0)
    inside = (capital > 0) & (stops[starts[capital]] == stops[np.maximum(before - 1, 0)])
    template[capital[inside]] = _NAME
    # 7.5 and 1,200 are one number each, New York is one name.
    between = data[ends[:-1]]
    joined = (starts[1:] == ends[:-1] + 1) & (template[1:] == template[:-1]) & (
        (template[1:] == _NUMBER) & np.isin(between, (44, 46)) | (template[1:] == _NAME) & np.isin(between, (32, 45)))
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    place = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(words)))
    return template[first], np.add.reduceat(mix(words + place.astype(np.uint64) * _PLACE), first), starts[first]


def _windows(column: pa.Array, bits: np.ndarray | None, sizes: Sequence[int]) -> Iterator[tuple]:
    """(row, place, number of windows, number of open ones, size, open, hash, placeholder places,
    fillings) of each window of each text that passes the bit filter. An open window matches with
    other fillings too. Without a filter, a text shorter than WINDOW is one window; with one, texts
    also have windows of the given smaller sizes, repeated ones once."""
    for row, data, cuts in batched_bytes(column):
        template, words, starts = templates(data)
        firsts = np.searchsorted(starts, cuts)
        lengths = np.diff(firsts)
        slots_before = np.concatenate([[0], np.cumsum(template <= _UNIT)])
        for size in range(1, WINDOW + 1) if bits is None else [*sizes, WINDOW]:
            fits = lengths >= size if size == WINDOW or bits is not None else lengths == size
            if not fits.any():
                continue
            keys = hash_windows(template, size)
            is_open = size - (slots_before[size:] - slots_before[:-size]) >= MIN_LITERAL
            closed = np.flatnonzero(~is_open)
            keys[closed] = ~_hash_at(words, closed, size)
            found = np.arange(len(keys)) if bits is None else np.flatnonzero(_passes(bits, keys))
            text = np.searchsorted(firsts, found, side="right") - 1
            inside = (found + size <= firsts[text + 1]) & fits[text]
            found, text = found[inside], text[inside]
            if size < WINDOW:
                filled = _hash_at(words, found, size)
                _, once = np.unique(filled + text.astype(np.uint64) * _PLACE, return_index=True)
                found, text = found[np.sort(once)], text[np.sort(once)]
            opened = np.concatenate([[0], np.cumsum(is_open)])
            for at, i in zip(found.tolist(), text.tolist()):
                n = int(lengths[i]) - size + 1
                slots = np.flatnonzero(template[at : at + size] <= _UNIT) if is_open[at] else np.empty(0, np.int64)
                yield (row + i, at - int(firsts[i]), n, int(opened[firsts[i] + n] - opened[firsts[i]]), size, bool(is_open[at]),
                       keys[at].view(np.int64), slots.tolist(), words[at + slots].view(np.int64).tolist())


def _hash_at(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each of some places on."""
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = mix(out * _PLACE + words[at + k])
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return bits[at >> 5] >> (at & 31) & 1 == 1


def template_windows(texts: DataFrame, key: str, bits=None, sizes: Sequence[int] = ()) -> DataFrame:
    """(`key`, row, place, windows, open_windows, size, open, hash, slots, fillings) of the template windows of each `text`."""
    kinds = {"place": "bigint", "windows": "bigint", "open_windows": "bigint", "size": "bigint", "open": "boolean", "hash": "bigint",
             "slots": "array<bigint>", "fillings": "array<bigint>"}
    arrow = {"bigint": pa.int64(), "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64())}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_windows(batch["text"], bits.value if bits else None, sizes))
            rows, *columns = zip(*found) if found else [[]] * (len(kinds) + 1)
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch([batch[key].take(rows), batch["row"].take(rows), *(pa.array(c, arrow[k]) for c, k in zip(columns, kinds.values()))],
                                  [key, "row", *kinds])

    return (texts.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
            .mapInArrow(cut, f"{key} bigint, row bigint, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items())))


def _bit_filter(windows: DataFrame) -> np.ndarray:
    """Bits of the windows' hashes: 2**FILTER_BITS, whatever the number of windows."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = windows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, reworded) for each document row and benchmark item of which
    it repeats at least MIN_COVERED of the windows in one passage: the best passage's
    share, and whether its numbers, names or units differ.

    Null, empty and blank texts match nothing; so do passages of placeholders only."""
    items = written(template_windows(benchmark, "item_id"), "benchmark-windows")
    bits = documents.sparkSession.sparkContext.broadcast(_bit_filter(items))
    sizes = sorted(r.size for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    own = template_windows(documents, "doc_id", bits, sizes).select("doc_id", "row", "place", "size", "open", "hash", "slots", "fillings")
    theirs = items.select("item_id", F.col("row").alias("item_row"), F.col("place").alias("item_place"), "windows", "open_windows",
                          "size", "open", "hash", "slots", F.col("fillings").alias("item_fillings"))
    pair = F.transform(F.arrays_zip("item_fillings", "fillings"), lambda x: F.struct(x["item_fillings"].alias("a"), x["fillings"].alias("b")))
    parts = own.join(theirs, ["hash", "size", "open", "slots"]).groupBy("row", "item_row", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        *[F.first(c).alias(c) for c in ("doc_id", "item_id", "windows", "open_windows")],
        F.collect_set(F.struct("item_place", "open")).alias("places"), F.array_distinct(F.flatten(F.collect_set(pair))).alias("pairs"))  # no longer than the item
    near = Window.partitionBy("row", "item_row").orderBy("shift").rangeBetween(0, MAX_INSERTED)
    together = [F.array_distinct(F.flatten(F.collect_list(c).over(near))).alias(c) for c in ("places", "pairs")]
    # Each part also counts alone: the next one may be another copy with other fillings.
    passages = (parts.select("row", "item_row", "doc_id", "item_id", "windows", "open_windows", F.struct("places", "pairs").alias("alone"), *together)
                .select("*", F.explode(F.array("alone", F.struct("places", "pairs"))).alias("passage"))
                .select("row", "item_row", "doc_id", "item_id", "windows", "open_windows", "passage.*"))
    distinct = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda x: x[side])))
    one_to_one = (distinct("a") == F.size("pairs")) & (distinct("b") == F.size("pairs"))
    # With other fillings, only open windows can match.
    n_open = F.size(F.filter("places", lambda x: x["open"]))
    covered = F.greatest(F.size("places") / F.col("windows"), F.when(F.col("open_windows") > 0, n_open / F.col("open_windows")))
    refilled = (n_open == F.col("open_windows")) & (F.size("places") < F.col("windows"))
    return (passages.withColumn("covered", covered).where(one_to_one & (F.col("covered") >= MIN_COVERED) & (F.size("places") >= MIN_WHOLE * F.col("windows")))
            .withColumn("reworded", refilled | F.exists("pairs", lambda x: x["a"] != x["b"]))
            .groupBy("row", "item_row").agg(F.max(F.struct("covered", ~F.col("reworded"), "doc_id", "item_id", "reworded")).alias("best"))
            .select("best.doc_id", "best.item_id", "best.covered", "best.reworded"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents`, all columns, without those that repeat an item. A leak lies in
    the text alone, so texts are matched by hash, whatever their doc_id."""
    digest = F.xxhash64(F.col("text").cast("string"))
    leaks = find_leaks(documents.select(digest.alias("doc_id"), "text"), benchmark)
    rows = documents.select(F.struct("*").alias("kept_row"), digest.alias("digest"))
    return rows.join(leaks.select(F.col("doc_id").alias("digest")).distinct(), "digest", "left_anti").select("kept_row.*")


def run_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of `benchmark` found in `documents`."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
