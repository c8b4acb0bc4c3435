"""Token ids of a corpus as Huffman-coded blocks on disk.

A store is a folder with two Parquet tables:

- `codebook`: one row with the code length of every id; the canonical codes
  follow from the lengths.
- `blocks`: whole documents in ascending doc_id order (null first; equal ids by
  content), some 2**18 ids to a block. Each block decodes on its own: it holds the
  documents' ids and lengths, the bit stream, and the bit offset of every 256th
  id, from which decoding can start.

`part` numbers the sorted parts the store was written in, and `part_start` counts
the ids before the block in its part, so positions in the whole corpus need only
one sum per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.huffman import Codebook, code_lengths
from hirelake.llm.shingles import text_bytes
from hirelake.session import written
from hirelake.llm.tokens import broadcast_tokenizer, id_type, ids_crc32, word_encoder
from hirelake.session import new_work_dir
from hirelake.sources.tables import read_table

BLOCK_IDS = 1 << 18
MAX_CODE_BITS = 16
"""Longest code, if that many bits can tell all used ids apart."""

TOKENS = "doc_id bigint, n_tokens bigint, ids binary, ids_crc32 bigint"
BLOCKS = ("part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "bits binary, offsets binary")


def encode_documents(documents: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, ids_crc32) per row of `documents`: the ids of the whole
    text, then `end_id`, as integers of `id_type`. A null or empty text has the end id alone."""
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            texts = [np.append(encoder.encode(text.tobytes()), np.array(end_id, encoder.dtype))
                     for text in text_bytes(batch["text"])]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, texts), pa.int64()),
                "ids": pa.array([x.tobytes() for x in texts], pa.binary()),
                "ids_crc32": pa.array(map(ids_crc32, texts), pa.int64())})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, TOKENS)


def _counter(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in batch["ids"]] or [np.empty(0, kind)])
            counts = np.bincount(ids, minlength=len(total))
            counts[: len(total)] += total
            total = counts
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    return count


def write_store(documents: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every text of `documents` and write them as a store at `path`."""
    spark = documents.sparkSession
    kind = id_type(tokenizer)
    tokens = written(encode_documents(documents, end_id, tokenizer), "token-ids")
    # One row for each id in use: as many as the vocabulary has, whatever the corpus.
    counted = tokens.select("ids").mapInArrow(_counter(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    for row in counted:
        counts[row.id] = row.n
    limit = max(MAX_CODE_BITS, (len(counted) - 1).bit_length() + 1)
    book = Codebook.of(code_lengths(counts, limit))
    spark.createDataFrame([(bytearray(book.lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    lengths = spark.sparkContext.broadcast(book.lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = Codebook.of(lengths.value), TaskContext.get().partitionId(), 0
        waiting: list[tuple[int | None, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in waiting])
            bits, offsets = own.encode(ids)
            row = {"part": part, "part_start": start, "n_ids": len(ids), "doc_ids": [x for x, _ in waiting],
                   "lengths": [len(x) for _, x in waiting], "bits": bits, "offsets": offsets.tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("bits", pa.binary()), ("offsets", pa.binary())]))

        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                waiting.append((doc_id, np.frombuffer(ids.as_buffer(), kind)))
                held += len(waiting[-1][1])
                if held >= BLOCK_IDS:
                    yield block()
                    start, held, waiting = start + held, 0, []
        if waiting:
            yield block()

    order = ["doc_id", "n_tokens", "ids_crc32"]
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
     .mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids, ids_crc32) per stored document, decoded from the
    blocks; `start` counts the ids of all documents before it."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first().lengths, np.uint8)
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook.of(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in batch.schema.names}
                ids = book.decode(block["bits"].as_py(), np.frombuffer(block["offsets"].as_buffer(), np.uint32),
                                  block["n_ids"].as_py())
                sizes = np.array(block["lengths"].as_py(), np.int64)
                ends = np.cumsum(sizes)
                texts = np.split(ids, ends[:-1])
                yield pa.record_batch({
                    "doc_id": block["doc_ids"].values, "start": pa.array(before[block["part"].as_py()] + block["part_start"].as_py() + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes), "ids": pa.array([x.astype("<u4").tobytes() for x in texts], pa.binary()),
                    "ids_crc32": pa.array(map(ids_crc32, texts), pa.int64())})

    return blocks.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary, ids_crc32 bigint")


def run_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from a new
    store of the whole `documents` table; id 2 ends each document."""
    path = new_work_dir(spark, "token-store")
    write_store(read_table(spark, folder, "documents"), path, end_id=2)
    return read_store(spark, path).drop("ids")
