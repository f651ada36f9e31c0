"""Passages that repeat across documents, down to the byte.

Texts are cut into chunks where a gear hash that rolls over the bytes says so, so an
insertion moves no cut but those beside it. A chunk reaches past its cut far enough that
every string of `min_bytes` lies whole in one. Chunks are deduplicated by their digest,
which settles equal ones at once. Only chunks that differ but begin with the same bytes
after their cut, mostly at the ends of passages, are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.marks import marked, sized_mark
from stepwise.llm.repeated_strings import Piece, pieces
from stepwise.llm.words import mix
from stepwise.session import checkpoint_dir, scratch_path, settled, ship_package

_GEAR = mix(np.arange(1001, 1257, dtype=np.uint64))


class GearPiece(Piece):
    """Texts whose cuts are set by a gear hash: shifted by a byte and increased by the next byte's value at each step."""

    def rolling(self) -> np.ndarray:
        hashes = _GEAR[self.data]
        for step in (1, 2, 4):  # a value has left the 64 bits after 8 shifts, so three doublings roll over all bytes at once
            hashes = (hashes[:-step] << np.uint64(8 * step)) + hashes[step:]
        return hashes


def repeated_passages(
    docs: DataFrame, min_bytes: int = 180, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The parts of each document that others have too: `id_col`, `start`, `end` and `first_id`.

    `start` and `end` are places in the text's UTF-8 bytes, which may lie inside a
    character. A byte is in a row, and in one only, if it is part of `min_bytes` (32 or
    more) bytes in a row that another document holds. `first_id` is the smallest document
    that has them. When all rows but those of `first_id` itself are cut, any repeated text
    of `min_bytes` still stands whole in the smallest document that had it. A passage
    whose parts have different first documents has a row for each, which may be short.
    Null texts are empty, and other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    reach = 1 << (min_bytes // 3).bit_length()
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("mark"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    share = spark.sparkContext.broadcast

    def list_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, piece in pieces(batch.column("text"), min_bytes, GearPiece):
                core, n = np.unique(piece.cores(piece.phrases(reach, piece.searched(reach))[2], reach), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(n)], ["core", "n"])

    seen = docs.select("text").mapInArrow(list_cores, "core long, n long").groupBy("core").agg(F.sum("n").alias("n"))
    recurring = share(sized_mark(settled(seen.where("n > 1").select("core"), "cores")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Chunks of all strings that may repeat: ids, places there, codes of both, first and last strings; the piece and the cores."""
        for batch in batches:
            for row, place, offsets, piece in pieces(batch.column("text"), min_bytes, GearPiece):
                starts, lasts, cuts = piece.phrases(reach, piece.repeatable(recurring.value, reach))
                if len(starts):
                    text = np.searchsorted(offsets, starts, "right") - 1
                    at = starts - offsets[text] + place
                    code = mix(batch.column("mark").to_numpy()[text + row].view(np.uint64) + at.astype(np.uint64))
                    yield batch.column("id").take(pa.array(text + row)), at, code, starts, lasts, piece, piece.cores(cuts, reach)

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at, code, starts, lasts, piece, core in cut(batches):
            digest = piece.digests(starts, lasts + min_bytes)
            columns = [ids, pa.array(at), pa.array(lasts - starts + 1), *(pa.array(c.view(np.int64)) for c in (code, core, digest))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "strings", "code", "core", "digest"])

    path = scratch_path(spark, "chunks")
    docs.mapInArrow(list_chunks, f"id {kind}, start long, strings long, code long, core long, digest long").write.parquet(path)
    chunks = spark.read.parquet(path)
    distinct = settled(
        chunks.groupBy("core", "digest").agg(
            F.min("id").alias("low"), F.max("id").alias("high"), F.min("code").alias("code"), F.first("strings").alias("strings")
        ),
        "distinct-chunks",
    )
    differing = settled(distinct.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "differing-cores")
    unsettled = settled(distinct.join(differing, "core").select("code", "digest", "low", "high"), "differing-chunks")
    to_compare = share(sized_mark(unsettled.select("code")))

    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, code, starts, lasts, piece, _ in cut(batches):
            own = np.flatnonzero(marked(to_compare.value, code))
            n = (lasts - starts + 1)[own]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            string = np.repeat(starts[own], n) + nth
            key = piece.digests(string, string + min_bytes)
            columns = [pa.array(np.repeat(code[own], n).view(np.int64)), pa.array(nth), pa.array(key.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["code", "nth", "key"])

    several = F.col("first_id") < F.col("last_id")
    strings = settled(docs.mapInArrow(list_strings, "code long, nth long, key long").join(unsettled, "code").drop("code"), "strings")
    firsts = settled(strings.groupBy("key").agg(F.min("low").alias("first_id"), F.max("high").alias("last_id")).where(several), "first-strings")
    run = F.col("nth") - F.row_number().over(Window.partitionBy("digest", "first_id").orderBy("nth"))
    compared = (
        strings.select("digest", "nth", "key").join(firsts, "key").withColumn("run", run).groupBy("digest", "first_id", "run")
        .agg(F.min("nth").alias("from"), F.max("nth").alias("to")).drop("run")
    )
    equal = distinct.where("low < high").join(differing, "core", "left_anti").select(
        "digest", F.col("low").alias("first_id"), F.lit(0).cast("long").alias("from"), (F.col("strings") - 1).alias("to")
    )
    held = chunks.select("id", "start", "digest").join(settled(compared.union(equal), "shared-chunks"), "digest").select(
        "id", "first_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + min_bytes).alias("end")
    )
    return _apart(held).select(F.col("id").alias(id_col), "start", "end", "first_id")


def _apart(held: DataFrame) -> DataFrame:
    """Joins neighbours of one `first_id` and shares out overlaps: what is first in its own document goes before the rest."""
    order = Window.partitionBy("id").orderBy("start")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    own = F.col("first_id") == F.col("id")
    start = F.when(own, F.greatest("start", F.max(F.when(own, F.col("end"))).over(before))).otherwise(F.greatest("start", F.lag("end").over(order)))
    end = F.when(own, F.col("end")).otherwise(F.least("end", F.min(F.when(own, F.col("start"))).over(after)))
    apart = held.select("id", "first_id", start.alias("start"), end.alias("end")).where("start < end")
    begins = F.coalesce((F.col("start") != F.lag("end").over(order)) | (F.col("first_id") != F.lag("first_id").over(order)), F.lit(True))
    return (
        apart.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
        .groupBy("id", "run", "first_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
