"""Best-fit packing of documents into training sequences of a fixed length.

Only a histogram of piece lengths reaches the driver. Best-fit decreasing runs on
its counts: pieces of one length are placed as a group, so the plan has a few
thousand rows whatever the corpus. Every piece then finds its slot by its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.shingles import text_bytes
from hirelake.session import written
from hirelake.llm.tokens import broadcast_tokenizer, ids_crc32, word_encoder
from hirelake.sources.tables import read_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(documents: DataFrame, size: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most `size` ids of each whole text followed by `end_id`; only longer
    documents are cut. A null or empty text has the end id alone."""
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
                ids = np.append(encoder.encode(text.tobytes()), np.array(end_id, encoder.dtype))
                for number, start in enumerate(range(0, len(ids), size)):
                    piece = ids[start : start + size]
                    rows.append((doc_id, number, start, len(piece), ids_crc32(piece)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_slots(histogram: dict[int, int], size: int) -> np.ndarray:
    """Slots for `histogram[length]` pieces of each length in sequences of `size`.

    One row for each group of pieces placed alike: length, first rank, first
    sequence, pieces to a sequence, offset of the first of them. Longest pieces go
    first, each into the fullest sequence with room for it, or a new one.
    """
    free: dict[int, list[tuple[int, int]]] = {size: []}  # room left: runs of (first sequence, number)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        for room in sorted(r for r in free if r >= length):
            each = room // length
            while left and free[room]:
                first, number = free[room].pop()
                whole, rest = min(number, left // each), 0
                if whole < number and left > whole * each:
                    rest = left - whole * each
                plan.append((length, rank, first, each, size - room))
                if whole:
                    free.setdefault(room - each * length, []).append((first, whole))
                if rest:
                    free.setdefault(room - rest * length, []).append((first + whole, 1))
                used = whole + (rest > 0)
                if used < number:
                    free[room].append((first + used, number - used))
                left, rank = left - whole * each - rest, rank + whole * each + rest
        if left:
            each = size // length
            whole, rest = divmod(left, each)
            plan.append((length, rank, opened, each, 0))
            if whole:
                free.setdefault(size - each * length, []).append((opened, whole))
            if rest:
                free.setdefault(size - rest * length, []).append((opened + whole, 1))
            opened += whole + (rest > 0)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """`pieces` with their `sequence_id` and `offset`. Sequences hold at most `size`
    ids, without gaps."""
    spark = pieces.sparkSession
    order = ["length", "doc_id", "piece", "ids_crc32"]
    # After a range partition by length, each length lies in a run of whole
    # partitions and parts of two, and a row's place tells its rank.
    # The pieces are stored first, as the range partition reads them twice.
    placed = written(written(pieces, "cut-pieces").repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "pieces")
    part = F.shiftright("place", 33)
    runs = placed.groupBy("length", part.alias("part")).agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"))
    # At most one row for each partition and each length.
    found = sorted((r.length, r.part, r.place, r.n) for r in runs.collect())
    histogram: dict[int, int] = {}
    ranks = []
    for length, number, place, n in found:
        ranks.append((length, number, place, histogram.get(length, 0)))
        histogram[length] = histogram.get(length, 0) + n
    shared = spark.sparkContext.broadcast((np.array(ranks, np.int64).reshape(-1, 4), plan_slots(histogram, size)))

    def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, plan = shared.value
        run_keys = ranks[:, 0] << 40 | ranks[:, 1]
        slot_keys = np.rec.fromarrays([plan[:, 0], plan[:, 1]], names="length,rank")
        by_length = {x: slice(*np.searchsorted(plan[:, 0], [x, x + 1])) for x in np.unique(plan[:, 0]).tolist()}
        for batch in batches:
            length, place = (batch[x].to_numpy() for x in ("length", "place"))
            run = ranks[np.searchsorted(run_keys, length << 40 | place >> 33)]
            rank = run[:, 3] + place - run[:, 2]
            slot = np.empty(len(rank), np.int64)
            for x in np.unique(length).tolist():
                own, rows = by_length[x], length == x
                slot[rows] = own.start + np.searchsorted(slot_keys.rank[own], rank[rows], side="right") - 1
            _, first_rank, sequence, each, offset = plan[slot].T
            turn = rank - first_rank
            yield pa.record_batch([*(batch[x] for x in names), pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                                  [*names, "sequence_id", "offset"])

    names = pieces.columns
    return placed.mapInArrow(place_all, f"{PIECES}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    return pack(cut_documents(documents, size, end_id, tokenizer), size)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table packed into sequences of 2048 ids."""
    return pack_documents(read_table(spark, folder, "documents"))
