"""Token ids of a corpus in compact files, in document order.

Documents are sorted by id over the files. Each row of a file holds one coded block
of ids with the documents it covers; blocks can be read and checked on their own.
The files are a Parquet folder, so any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.llm.id_coder import decode_block, encode_block
from stepwise.session import ship_package

BLOCK_IDS = 1 << 19
# Texts are encoded in parts of about this size, each distinct chunk of a part once.
PART_BYTES = 1 << 25
LINE_CHUNKS, LINES = 300, 100


class ChunkEncoder:
    """Ids of texts by a tokenizer that drops white space, so that what stands between spaces is encoded once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null has none."""
        cut = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        chunks = cut.flatten().dictionary_encode()
        ids, n = self._encode_chunks(chunks.dictionary)
        coded = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(ids)).take(chunks.indices)
        end = coded.offsets.to_numpy()[np.cumsum(pc.list_value_length(cut).to_numpy())]
        return np.split(coded.values.to_numpy(), end[:-1])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks, and how many each has. Lines of many chunks are encoded faster than single ones."""
        all_ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for start in range(0, len(chunks), LINE_CHUNKS * LINES):
            lines = [chunks.slice(i, LINE_CHUNKS) for i in range(start, min(start + LINE_CHUNKS * LINES, len(chunks)), LINE_CHUNKS)]
            found = self.library.encode_batch([" ".join(line.to_pylist()) for line in lines], add_special_tokens=False)
            for line, encoding in zip(lines, found, strict=True):
                end = np.cumsum(pc.utf8_length(line).to_numpy() + 1)
                at = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                all_ids.append(np.array(encoding.ids, np.uint32))
                counts.append(np.bincount(np.searchsorted(end, at, "right"), minlength=len(line)))
        return np.concatenate(all_ids), np.concatenate(counts)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in parts of about `PART_BYTES` of text, at least one row each."""
    end = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = end[start - 1] if start else 0
        after = max(start + 1, int(np.searchsorted(end, done + PART_BYTES, "right")))
        yield batch.slice(start, after - start)
        start = after


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append `end_id`, and write the ids in ascending order of `id_col` to a new folder.

    `tokenizer` is the content of a tokenizers file whose tokens never span white
    space. Null and empty texts have the end id alone. Ids of documents are integers
    and unique; other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value)
        owners: list[int] = []
        waiting: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            row = [[list(owners)], [[len(i) for i in waiting]], [encode_block(np.concatenate(waiting))]]
            owners.clear()
            waiting.clear()
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds, strict=True)], ["doc_ids", "lengths", "block"])

        held = 0
        for batch in batches:
            for part in _parts(batch):
                for owner, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text")), strict=True):
                    owners.append(owner)
                    waiting.append(np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if held >= BLOCK_IDS:
                        yield block()
                        held = 0
        if owners:
            yield block()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    coded = ordered.mapInArrow(encode, "doc_ids array<long>, lengths array<long>, block binary")
    coded.withColumn("file", F.spark_partition_id()).write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The folder's blocks, each with the number of ids ahead of it as `start`."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    sizes = blocks.select("file", F.element_at("doc_ids", 1).alias("first"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    files = sizes.groupBy("file").agg(F.sum("n").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("file").orderBy("first")) - F.col("n")
    starts = sizes.select("file", "first", within.alias("within")).join(before, "file").select("first", (F.col("within") + F.col("before")).alias("start"))
    return blocks.withColumn("first", F.element_at("doc_ids", 1)).join(starts, "first").select("doc_ids", "lengths", "block", "start")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Per block: each document's id, start and number of ids; where its ids end; and all ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            n = batch.column("lengths")[row].values.to_numpy()
            end = np.cumsum(n)
            start = pa.array(end - n + batch.column("start")[row].as_py())
            yield [batch.column("doc_ids")[row].values, start, pa.array(n)], end, decode_block(batch.column("block")[row].as_py()).astype("<u4")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids` of every document in the folder.

    A damaged block stops the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rest, end, ids in _decoded(batches):
            lists = pa.ListArray.from_arrays(np.concatenate([[0], end]).astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*rest, lists], ["doc_id", "start", "n_tokens", "ids"])

    return _placed_blocks(spark, path).mapInArrow(read, "doc_id long, start long, n_tokens long, ids array<int>")


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As `read_ids`, with `ids_crc32` in place of `ids`: the checksum of the ids as little-endian 32-bit numbers.

    The ids are read and digested in one step and never leave it.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rest, end, ids in _decoded(batches):
            sums = [crc32(own.tobytes()) for own in np.split(ids, end[:-1])]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed_blocks(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
