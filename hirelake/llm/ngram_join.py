"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches 0.75. The join is
size-aware. Ordered from rare to common, a set must share one of its first
n - ceil(0.75 n) + 1 shingles with any partner, or two of its first
n - ceil(0.75 n) + 2:

- small sets list every pair of the latter, which few other sets share;
- large sets list the former one by one, in inverted lists;
- sets that can have partners on both sides of the boundary do both. The boundary
  minimises the cost over the corpus's set sizes.

Sets that meet are first compared by sketches: a few bits per shingle that bound from
below how much two sets differ, so that they never part linked sets, but nearly all
chance meetings. Sets from short lists are compared in pairs. Long lists and very common
shingles do not list pairs: their members are gathered into clusters, a cluster is cut
into blocks, and the sets of two blocks are compared together. What stays connected is a
family of near copies. Only the shingles of families move, to be counted exactly.

Equal sets are one node throughout. No step drops or caps anything: the frequencies
only decide the order of shingles, on which the result does not depend.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.shingles import batched_shingles, mix
from hirelake.session import written
from hirelake.operators.components import linked_groups
from hirelake.sources.tables import read_table

SHINGLE_WORDS = 5
PART_BITS = 12
"""Shingles are counted in 2**32 cells, in this many parts (as a power of two)."""
HELD_CELLS = 1 << 23
TABLE_BITS = 24
COMMON_PLACES = 1 / 4
"""Largest share of the table of frequencies that may be common."""
SMALL_SIZES = 64
SCAN_COST = 2
"""Cost of meeting others in an inverted list, relative to writing one entry."""
LONG_LIST = 16
BLOCK_SETS = 1024
FILTER_BITS = 24

_LEVEL_SHIFT = np.uint64(58)


def linked(overlap, size_a, size_b):
    """overlap / union >= 3/4, in whole numbers."""
    return 7 * overlap >= 3 * (size_a + size_b)


def prefix_size(n, shared=1):
    """Shingles of a set of n, rarest first, of which any partner has at least `shared`."""
    return n - (3 * n + 3) // 4 + shared


# ---------------------------------------------------------------- frequencies

def _packed(cells: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The cells of each part, sorted, as steps from one to the next. All first bytes of the steps
    stand together, then all second ones and so on: mostly zeros, which compress well."""
    cells.sort()
    starts = np.arange(1 << PART_BITS, dtype=np.uint32) << np.uint32(32 - PART_BITS)
    cuts = np.append(np.searchsorted(cells, starts), len(cells)).tolist()
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            steps = np.diff(cells[a:b], prepend=starts[part : part + 1])
            yield part, steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, data): the cells of all shingles in parts of the range of cells. Part -1
    holds the number of small sets by size."""
    sizes, held, waiting = np.zeros(SMALL_SIZES + 1, np.int64), [], 0

    def emit(rows) -> pa.RecordBatch:
        parts, data = zip(*rows)
        return pa.record_batch({"part": pa.array(parts, pa.int32()), "data": pa.array(data, pa.binary())})

    for batch in batches:
        for windows in batched_shingles(batch["text"], SHINGLE_WORDS):
            if not len(windows):
                continue
            if len(windows) <= SMALL_SIZES:
                sizes[len(windows)] += 1
            held.append((windows >> np.uint64(32)).astype(np.uint32))
            waiting += len(windows)
            if waiting > HELD_CELLS:
                yield emit(_packed(np.concatenate(held)))
                held, waiting = [], 0
    if held:
        yield emit(_packed(np.concatenate(held)))
    yield emit([(-1, sizes.tobytes())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of `_gather` sorted by part, one row per part: the levels of its places in the
    table, each that of the most frequent of its cells."""
    part, counts = None, None

    def settled() -> pa.RecordBatch:
        data = counts
        if part >= 0:
            most = counts.reshape(1 << (TABLE_BITS - PART_BITS), -1).max(axis=1)
            data = np.where(most > LONG_LIST, np.frexp(most)[1], 0).astype(np.uint8)
        return pa.record_batch({"part": pa.array([part], pa.int32()), "data": pa.array([data.tobytes()], pa.binary())})

    for batch in batches:
        for own, data in zip(batch["part"].to_pylist(), batch["data"].to_pylist()):
            if own != part:
                if part is not None:
                    yield settled()
                part = own
                counts = np.zeros(1 << (32 - PART_BITS), np.int32) if part >= 0 else np.zeros(SMALL_SIZES + 1, np.int64)
            if part < 0:
                counts += np.frombuffer(data, np.int64)
            else:
                steps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                np.add.at(counts, np.cumsum(steps, dtype=np.int64), 1)
    if part is not None:
        yield settled()


def best_boundary(sizes: np.ndarray) -> int:
    """Sets of fewer shingles than this list pairs; `sizes[n]` is the number of sets of n."""
    n = np.arange(len(sizes))
    pairs = sizes * prefix_size(n, 2) * (prefix_size(n, 2) - 1) // 2
    singles = sizes * prefix_size(n) * (1 + SCAN_COST)
    costs = [pairs[3:x].sum() + singles[(3 * x + 3) // 4 :].sum() for x in range(3, len(sizes))]
    return 3 + int(np.argmin(costs))


def frequency_levels(documents: DataFrame) -> tuple[np.ndarray, int]:
    """How common shingles are, by the first TABLE_BITS bits of their hash (0: not common), and the
    size boundary. The table has one size for any corpus; where too many places would be common,
    the least common ones count as rare."""
    shape = "part int, data binary"
    counted = (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_gather, shape)
               .repartition("part").sortWithinPartitions("part").mapInArrow(_count, shape)).toArrow()
    parts = dict(zip(counted["part"].to_pylist(), counted["data"].to_pylist()))
    sizes = np.frombuffer(parts.pop(-1, bytes(8 * (SMALL_SIZES + 1))), np.int64)
    levels = np.zeros((1 << PART_BITS, 1 << (TABLE_BITS - PART_BITS)), np.uint8)
    for part, data in parts.items():
        levels[part] = np.frombuffer(data, np.uint8)
    places = np.bincount(levels.ravel(), minlength=64)
    common = np.cumsum(places[::-1])[::-1]
    levels[levels < np.argmax(common <= levels.size * COMMON_PLACES)] = 0
    return levels.ravel(), best_boundary(sizes)


# --------------------------------------------------------------------- sets

def shingle_set(windows: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Distinct shingles, rarest first: the level, then 58 bits of the hash."""
    level = levels[(windows >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.uint64)
    keys = level << _LEVEL_SHIFT | windows & np.uint64((1 << 58) - 1)
    keys.sort()
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def digest(keys: np.ndarray) -> bytes:
    return np.array([len(keys), mix(keys).sum(), mix(~keys).sum()], np.uint64).tobytes() if len(keys) else b""


def mark(keys: np.ndarray) -> int:
    """A short number that equal sets share."""
    return int(mix(keys).sum() & np.uint64(0x7FFFFFFF))


def sketch_bits(n: int) -> int:
    """Length of the sketch of a set of n: a power of two, n to 2n bits."""
    return max(64, 1 << int(n - 1).bit_length())


def sketch(keys: np.ndarray) -> bytes:
    """For each cell of a row, whether the set has an odd number of shingles there. Two sets differ in
    at least as many shingles as their sketches differ in cells."""
    bits = sketch_bits(len(keys))
    cells = np.bincount((mix(keys) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(cells & 1, bitorder="little").tobytes()


def list_keys(keys: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists a set belongs to, and which of them are made of common shingles only."""
    n, out, common = len(keys), [], []
    if n >= (3 * boundary + 3) // 4:
        first = keys[: prefix_size(n)]
        out.append(mix(first))
        common.append(first >> _LEVEL_SHIFT != 0)
    if 3 <= n < boundary:
        first = keys[: prefix_size(n, 2)]
        a, b = np.triu_indices(len(first), 1)
        out.append(mix(first[a] * np.uint64(3) + mix(first[b])))
        common.append(first[a] >> _LEVEL_SHIFT != 0)  # the rarer one
    if not out:
        return np.empty(0, np.int64), np.empty(0, bool)
    return np.concatenate(out).view(np.int64), np.concatenate(common)


def _long_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)))


def describe_sets(documents: DataFrame, keep: Column, levels, boundary: int) -> DataFrame:
    """Per row: `kept_row`, the size and digest of its set, and its lists, apart for lists
    of common shingles (`hubs`)."""
    rows = documents.select(keep.alias("kept_row"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w, levels.value) for w in batched_shingles(batch["text"], SHINGLE_WORDS)]
            lists = [list_keys(x, boundary) for x in sets]
            yield pa.record_batch({
                "kept_row": batch["kept_row"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(digest, sets), pa.binary()), "mark": pa.array(map(mark, sets), pa.int64()),
                "sketch": pa.array([sketch(x) if len(x) else None for x in sets], pa.binary()),
                "lists": _long_lists([k[~c] for k, c in lists]), "hubs": _long_lists([k[c] for k, c in lists])})

    kind = rows.schema["kept_row"].dataType.simpleString()
    return rows.mapInArrow(describe, f"kept_row {kind}, n_shingles bigint, digest binary, mark bigint, sketch binary, lists array<bigint>, hubs array<bigint>")


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (list, node, n) sorted by list: pairs (a, b, false) of nodes in short lists whose
    sizes allow a link, and (a, first of the list, true) for each node of a long one."""
    held = [np.empty(0, np.int64)] * 3
    long_key, long_first = None, None

    def emit(a, b, far) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b), "far": pa.array(np.full(len(a), far))})

    def settle(key, node, n) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        length = np.diff(np.append(starts, len(key)))
        first, size = np.repeat(starts, length), np.repeat(length, length)
        far = size > LONG_LIST
        if far.any():
            yield emit(node[far], node[first[far]], True)
        at = np.flatnonzero(~far & (size > 1))
        for step in range(1, LONG_LIST):
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            if not len(at):
                break
            x, y = n[at], n[at + step]
            fits = at[4 * np.minimum(x, y) >= 3 * np.maximum(x, y)]
            if len(fits):
                yield emit(node[fits], node[fits + step], False)

    for batch in batches:
        key, node, n = (np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("list", "node", "n")))
        if long_key is not None and len(key):
            more = int(np.searchsorted(key != long_key, True)) if key[-1] != long_key else len(key)
            if more:
                yield emit(node[:more], np.full(more, long_first), True)
            key, node, n = key[more:], node[more:], n[more:]
            if len(key):
                long_key = None
        if not len(key):
            held = [key, node, n]
            continue
        last = int(np.flatnonzero(np.diff(key, prepend=~key[:1]))[-1])
        if len(key) - last > LONG_LIST:
            long_key, long_first, last = key[-1], node[last], len(key)
        yield from settle(key[:last], node[:last], n[:last])
        held = [key[last:], node[last:], n[last:]]
    yield from settle(*held)


# ------------------------------------------------------------------ comparing

def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of each two sets. Shingles of few sets count pair by pair,
    those of many as products of incidence matrices."""
    m = len(sets)
    keys, rows = np.concatenate(sets), np.repeat(np.arange(m), [len(x) for x in sets])
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    length = np.diff(np.append(starts, len(keys)))
    size = np.repeat(length, length)
    total = np.zeros(m * m, np.int32)
    light = np.flatnonzero((size > 1) & (size <= LONG_LIST))
    for step in range(1, LONG_LIST):
        light = light[light + step < len(keys)]
        light = light[keys[light] == keys[light + step]]
        if not len(light):
            break
        total += np.bincount(rows[light] * m + rows[light + step], minlength=m * m).astype(np.int32)
    total = total.reshape(m, m)
    total += total.T
    heavy = np.flatnonzero(length > LONG_LIST)
    for at in range(0, len(heavy), 1024):
        some = heavy[at : at + 1024]
        incidence = np.zeros((len(some), m), np.float32)
        for row, k in zip(incidence, some.tolist()):
            row[rows[starts[k] : starts[k] + length[k]]] = 1
        total += (incidence.T @ incidence).astype(np.int32)
    return total


def _forest(nodes: np.ndarray, near: np.ndarray) -> pa.Table:
    """A spanning forest of the links among `nodes` that the matrix `near` holds."""
    np.fill_diagonal(near, True)
    label = np.arange(len(nodes))
    while True:
        lower = np.where(near, label[None, :], len(nodes)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(nodes))
    return pa.table({"a": pa.array(nodes[moved]), "b": pa.array(nodes[label[moved]])})


def _block_links(table: pa.Table) -> pa.Table:
    """A spanning forest of the links among the sets (`keys`) of two blocks."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    sizes = np.array([len(x) for x in sets])
    return _forest(table["node"].to_numpy(), linked(overlaps(sets), sizes[:, None], sizes[None, :]))


def fold(cells: int, bits: int, to: int) -> int:
    """A sketch of `bits` cells as one of `to` cells."""
    while bits > to:
        bits //= 2
        cells = (cells >> bits) ^ (cells & ((1 << bits) - 1))
    return cells


def may_link(differing, size_a, size_b):
    """Whether sets can be linked whose sketches differ in so many cells."""
    return 7 * differing <= size_a + size_b


def _possible_links(table: pa.Table) -> pa.Table:
    """As `_block_links`, but of all links that the sketches (`keys`) of the sets allow."""
    sizes = table["n"].to_numpy()
    bits = sketch_bits(int(sizes.min()))
    folded = [fold(int.from_bytes(x.as_py(), "little"), sketch_bits(n), bits).to_bytes(bits // 8, "little")
              for x, n in zip(table["keys"], sizes.tolist())]
    cells = np.unpackbits(np.frombuffer(b"".join(folded), np.uint8).reshape(len(sizes), -1), axis=1).astype(np.float32)
    ones = cells.sum(axis=1)
    differing = ones[:, None] + ones[None, :] - 2 * (cells @ cells.T)
    return _forest(table["node"].to_numpy(), may_link(differing, sizes[:, None], sizes[None, :]))


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (a, b, n, other_n, keys, other_keys), the pairs that their sketches allow."""
    for batch in batches:
        good = np.zeros(batch.num_rows, bool)
        for i, (n, m, x, y) in enumerate(zip(*(batch[c].to_pylist() for c in ("n", "other_n", "keys", "other_keys")))):
            bits = sketch_bits(min(n, m))
            x, y = (fold(int.from_bytes(v, "little"), sketch_bits(k), bits) for v, k in ((x, n), (y, m)))
            good[i] = may_link((x ^ y).bit_count(), n, m)
        yield pa.record_batch([batch[c].filter(pa.array(good)) for c in ("a", "b")], ["a", "b"])


def _sets_of(documents: DataFrame, nodes: DataFrame, levels) -> DataFrame:
    """`nodes` with their `keys`, from the texts, in place of digest and mark. A bit filter of fixed
    size on the marks passes over most other documents before any row moves."""
    bit = F.col("mark") % F.lit(1 << FILTER_BITS)
    words = nodes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for windows in batched_shingles(batch["text"], SHINGLE_WORDS):
                keys = shingle_set(windows, levels.value)
                at = mark(keys) % (1 << FILTER_BITS)
                if len(keys) and shared.value[at >> 5] >> (at & 31) & 1:
                    found.setdefault(digest(keys), keys.tobytes())
            yield pa.record_batch({"digest": pa.array(list(found), pa.binary()), "keys": pa.array(list(found.values()), pa.binary())})

    sets = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(rebuild, "digest binary, keys binary")
    return nodes.join(sets.dropDuplicates(["digest"]), "digest").drop("digest", "mark")


def _within_bands(clusters: DataFrame, sets: DataFrame, compare) -> DataFrame:
    """Links that `compare` finds among the `sets` (node, n, keys) of each label in `clusters` (node, label).
    Partners' sizes differ by a third at most, so a set meets only its own and the neighbouring band of
    sizes, in blocks of which two are compared at a time. Places are dealt before keys move."""
    band = F.floor(F.log("n") / math.log(4 / 3)).cast("int")
    banded = (clusters.join(sets.select("node", band.alias("band")), "node")
              .select("label", F.explode(F.array(F.col("band") - 1, "band")).alias("band"), "node"))
    sizes = banded.groupBy("label", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    places = (banded.join(sizes, ["label", "band"])
              .select("label", "band", block.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), "node")
              .withColumns({"i": F.least("i", "j"), "j": F.greatest("i", "j")}))
    return places.join(sets, "node").groupBy("label", "band", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _with_members(groups: DataFrame) -> DataFrame:
    """(node, label) with the number of nodes of the label."""
    return groups.join(groups.groupBy("label").agg(F.count(F.lit(1)).alias("members")), "label")


def _links(documents: DataFrame, lists: DataFrame, nodes: DataFrame, levels) -> DataFrame:
    """Links (a, b) between nodes that connect all sets connected by similarity."""
    own = F.col("row_id").alias("node")
    met = written(lists.select(F.explode("lists").alias("list"), own, F.col("n_shingles").alias("n"))
                  .repartition("list").sortWithinPartitions("list", "node")
                  .mapInArrow(_partners, "a bigint, b bigint, far boolean").distinct(), "partners")
    # A common shingle is a negative node, so no task ever holds its documents. Each set
    # links to the first of its own; near copies then repeat the links from there to the others.
    hub = lambda key: key.bitwiseOR(F.lit(-(1 << 63)))
    common = lists.where(F.size("hubs") > 0).select("row_id", F.transform("hubs", hub).alias("hubs"))
    hubs = (common.select(F.col("row_id").alias("a"), F.array_min("hubs").alias("b"))
            .unionAll(common.select(F.array_min("hubs").alias("a"), F.explode("hubs").alias("b")).distinct()))
    clusters = linked_groups(met.where("far").select("a", "b").unionAll(hubs)).where("node >= 0")

    sketches = nodes.select("node", "n", F.col("sketch").alias("keys"))
    others = sketches.toDF("b", "other_n", "other_keys")
    pairs = (met.where("not far").join(sketches.withColumnRenamed("node", "a"), "a").join(others, "b")
             .select("a", "b", "n", "other_n", "keys", "other_keys").mapInArrow(_possible_pairs, "a bigint, b bigint"))
    possible = pairs.unionAll(_within_bands(clusters, sketches, _possible_links))
    families = _with_members(linked_groups(possible))
    needed = written(nodes.drop("sketch").join(families, "node"), "needed-sets")
    sets = written(_sets_of(documents, needed, levels), "shingle-sets")

    # A family that fits one block is compared there, each set read once.
    links = sets.where(F.col("members") <= BLOCK_SETS).select("label", "node", "keys").groupBy("label").applyInArrow(_block_links, "a bigint, b bigint")
    large = needed.where(F.col("members") > BLOCK_SETS).select("node", "label")
    return links if large.isEmpty() else links.unionAll(_within_bands(large, sets.select("node", "n", "keys"), _block_links))


def _grouped(documents: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """All rows with `kept_row`, `row_id` and `digest`, and (digest, node, label, first): the node
    of each distinct set, the smallest node it is connected with, and its smallest kept value."""
    spark = documents.sparkSession
    levels, boundary = frequency_levels(documents)
    levels = spark.sparkContext.broadcast(levels)
    rows = written(describe_sets(documents, keep, levels, boundary).withColumn("row_id", F.monotonically_increasing_id()), "described-sets")
    nodes = written(rows.where("n_shingles > 0").groupBy("digest", "mark", F.col("n_shingles").alias("n"))
                    .agg(F.min("row_id").alias("node"), F.min("kept_row").alias("first"), F.first("sketch").alias("sketch")), "distinct-sets")
    lists = rows.select("row_id", "n_shingles", "lists", "hubs").join(nodes.select(F.col("node").alias("row_id")), "row_id", "left_semi")
    labels = linked_groups(_links(documents, lists, nodes.select("node", "digest", "mark", "n", "sketch"), levels))
    return rows, nodes.drop("mark", "n", "sketch").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def document_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of `documents`: the size of its set, and the
    smallest doc_id that links lead to from it, its own included.

    A null, empty or blank text has no shingles and stands alone; rows with a null doc_id
    take part, and a group of only such rows has a null component_id."""
    rows, classes = _grouped(documents, F.col("doc_id"))
    first = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    return (rows.select("kept_row", "n_shingles", "digest")
            .join(classes.join(first, "label").select("digest", "component_id"), "digest", "left")
            .select(F.col("kept_row").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("kept_row")).alias("component_id")))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of `documents`, all columns, without all but one of each group of near copies.
    Texts without words all stay. Rows are told apart by doc_id and text, so that texts
    are stored and moved only once they are chosen."""
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                   F.xxhash64(F.col("text").cast("string")).alias("hash"))
    rows, classes = _grouped(documents, key)
    chosen = classes.groupBy("label").agg(F.min("first").alias("key")).select("key")
    wordless = rows.where("n_shingles = 0").select(F.col("kept_row").alias("key")).distinct()
    keyed = documents.select(F.struct("*").alias("row"), key.alias("key"))
    return (keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
            .unionAll(keyed.join(wordless, "key", "left_semi").select("row.*")))


def run_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all `documents`."""
    return document_groups(read_table(spark, folder, "documents"))
