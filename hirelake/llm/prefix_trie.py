"""The trie of conversation beginnings: which conversations share their first turns, and what
computing each shared beginning once would save.

A conversation's turns lead from the root down the trie. Depths are cut in the van Emde Boas
way: at half of the deepest, then each half at its half, and so on. Two recursions follow the cuts:

- Naming, from the widest cut down. The conversations that come from the same node above a cut
  and have equal turns from there to the cut meet in one node, named after the smallest of them.
  All parts of one width are named together, so a trie of depth d takes log d passes.
- Totals, from the narrowest part up. Each node at a cut adds up the trees that hang below it,
  and grafts the sum onto the nodes above it in its part.

A turn moves as two 64-bit hashes of its role, text and place; texts never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import written

WORD = r"[^\x20\x09-\x0D]+"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text) of each turn, depth from 1 by `turn`, nulls first; equal turn numbers go by
    role and text. Null roles and texts become empty; turns without a conv_id are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text")


def _named(turns: DataFrame, passes: int) -> DataFrame:
    """(conv_id, depth, name) for each turn: `name` is the smallest conversation with the same turns up to there."""
    names = None
    for half in (1 << p for p in reversed(range(passes))):
        # Turns from a cut to the next one of this width; every second stretch starts at a wider cut.
        stretch = F.floor((F.col("depth") - 1) / half).cast("int")
        parts = (turns.withColumn("stretch", stretch).where("stretch % 2 = 0").groupBy("conv_id", "stretch")
                 .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
                 .where(F.col("n") == half).select("conv_id", (F.col("stretch") * half).alias("top"), "a", "b"))
        if names is not None:
            above = names.select("conv_id", F.col("depth").alias("top"), F.col("name").alias("from"))
            parts = parts.join(above, ["conv_id", "top"], "left")
        else:
            parts = parts.withColumn("from", F.lit(None).cast("bigint"))
        # From the root (top = 0) there is no name above.
        parts = parts.withColumn("from", F.coalesce("from", F.lit(0).cast("bigint")))
        met = ["top", "from", "a", "b"]
        first = parts.groupBy(*met).agg(F.min("conv_id").alias("name"))
        found = parts.join(first, met).select("conv_id", (F.col("top") + half).alias("depth"), "name")
        names = written(found if names is None else names.unionAll(found), "trie-names")
    return names


def _summed(nodes: DataFrame, names: DataFrame, passes: int) -> DataFrame:
    """(depth, conv_id, n_leaves, saved_tokens) over the subtree of each of `nodes` (depth, conv_id, parent, and
    the same two columns for the node alone)."""
    sums = ["n_leaves", "saved_tokens"]
    add = [F.sum(c).alias(c) for c in sums]
    parents = nodes.select("depth", "conv_id", "parent")
    totals = nodes.select("depth", "conv_id", *sums)
    for half in (1 << p for p in range(passes)):
        # Cuts of this width are the odd multiples of `half`; what hangs below one starts a depth further.
        under_cut = F.col("depth") % (2 * half) == (half + 1) % (2 * half)
        below = (totals.where(under_cut & (F.col("depth") > 1)).join(parents, ["depth", "conv_id"])
                 .select((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv_id"), *sums)) if half > 1 else None
        at_cut = F.col("depth") % (2 * half) == half
        cut = totals.where(at_cut)
        if below is not None:
            cut = cut.unionAll(below).groupBy("depth", "conv_id").agg(*add)
        path = names.select("conv_id", F.col("depth").alias("over"), "name")
        grafts = (cut.join(path, "conv_id")
                  .where((F.col("over") < F.col("depth")) & (F.col("over") > F.col("depth") - half))
                  .select(F.col("over").alias("depth"), F.col("name").alias("conv_id"), *sums))
        rest = totals.where(~at_cut).unionAll(grafts).groupBy("depth", "conv_id").agg(*add)
        totals = written(rest.unionAll(cut), "trie-totals")
    return totals


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (depth, name, conv_id), sorted: SHA-256 of each node's conv_ids, comma-joined. A node keeps
    only the state of its hash, however many conversations end there."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (depth, name) == node:
                digest.update(b",%d" % conv_id)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, name), hashlib.sha256(b"%d" % conv_id)
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.string()))],
                           ["depth", "conv_id", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, depth, role, text; see `ordered_turns`).

    `conversations` (conv_id) lists every conversation once; those without turns end at the root. A node is named by
    the smallest of its conversations (`conv_id`) and its `depth`, the root's being 0. `parent_conv_id` names the node
    above (null for the root), `n_convs` counts the conversations that begin with its turns, `n_children` the nodes just
    below. Over the node and all below it, `n_leaves` counts nodes without children, and `saved_tokens` sums the words
    of each node's last turn for every conversation but the first. `ends_sha256` hashes the conv_ids that end at the node.

    Without conversations the result is empty. One conversation's turns are put in order in one task; a beginning that
    many conversations share is aggregated before it moves."""
    word_count = F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    place = F.col("depth")
    hashed = written(turns.select("conv_id", "depth", F.xxhash64(place, "role", "text").alias("a"),
                                  F.xxhash64("text", F.lit("|"), "role", place).alias("b"), word_count.alias("words")), "turn-hashes")
    deepest = hashed.agg(F.max("depth")).first()[0] or 0
    passes = deepest.bit_length()
    every = conversations.select("conv_id").distinct()
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    root_name, empty = F.lit(root.conv_id).cast("bigint"), F.lit(root.n_convs == 0)
    if not passes:
        names = hashed.select("conv_id", "depth", F.col("conv_id").alias("name"))
    else:
        names = _named(hashed, passes)

    counted = names.groupBy("depth", F.col("name").alias("conv_id")).agg(F.count(F.lit(1)).alias("n_convs"))
    above = names.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    # A node's own path is that of the conversation it is named after.
    nodes = (counted.join(above, ["conv_id", "depth"], "left").join(hashed.select("conv_id", "depth", "words"), ["conv_id", "depth"])
             .select("depth", "conv_id", "n_convs", F.coalesce("parent", root_name).alias("parent"), "words"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv_id")).agg(F.count(F.lit(1)).alias("n_children"))
    zero = F.lit(0).cast("bigint")
    nodes = written(nodes.join(children, ["depth", "conv_id"], "left")
                    .select("depth", "conv_id", "parent", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                            F.col("n_children").isNull().cast("bigint").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")
    totals = _summed(nodes, names, passes)

    top = totals.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                        F.coalesce(F.sum("saved_tokens"), zero).alias("saved_tokens"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    tree = (nodes.drop("n_leaves", "saved_tokens").withColumnRenamed("parent", "parent_conv_id").join(totals, ["depth", "conv_id"]).select(*columns)
            .unionAll(top.where(~empty).select(
                root_name.alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"), F.lit(root.n_convs).alias("n_convs"),
                "n_children", F.coalesce("n_leaves", F.lit(1).cast("bigint")).alias("n_leaves"), "saved_tokens")))

    lengths = hashed.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = (every.join(lengths, "conv_id", "left").join(names, ["conv_id", "depth"], "left")
            .select(F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("name", root_name).alias("name"), "conv_id"))
    digests = (ends.repartition("depth", "name").sortWithinPartitions("depth", "name", "conv_id")
               .mapInArrow(_digest_members, "depth int, conv_id bigint, ends_sha256 string"))
    return (tree.join(digests, ["depth", "conv_id"], "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), *columns[2:],
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
