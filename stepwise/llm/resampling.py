"""Drawing documents that read like a target collection.

A document's features are its words and its runs of two and three words, hashed into
buckets. How much commoner a bucket is in the target than among all documents is its
gain, and a document's weight is the sum of its features' gains. Adding Gumbel noise to
the weights and keeping the highest sums draws documents without replacement, likelier
ones more often.

Texts are joined batch by batch with separators between them, so one regular
expression pass cuts a whole batch into words. Where each document's words begin is
looked up among the places of all words, and runs that would cross from one document
into the next are masked before anything is counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.operators.positions import with_position
from stepwise.session import checkpoint_dir, ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
BATCH_BYTES = 1 << 18
_WORD = re.compile(b"[^ ]+")
_TABLED = 64


def _folded(byte: int) -> int:
    """A-Z as a-z, and a space for every other ASCII character but a-z and digits."""
    char = chr(byte).lower()
    return byte if byte >= 128 else ord(char) if char.isalnum() else ord(" ")


_FOLD = bytes(map(_folded, range(256)))


@dataclass(frozen=True)
class JoinedWords:
    """The words of a batch of texts; its i-th text has the words `first[i]` to `first[i + 1]`.

    `row` is the first text's row. The first `known` words were counted in the batch
    before, which ended inside the same text; they only lead up to the others.
    """

    row: int
    words: list[bytes]
    lengths: np.ndarray
    first: np.ndarray
    known: int = 0


def joined_words(column: pa.Array, size: int = BATCH_BYTES) -> Iterator[JoinedWords]:
    """The column's words in lower case (A-Z only), in batches of about `size` bytes. Nulls have none.

    A longer text is cut between words and comes in several batches.
    """
    column = column.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
        texts = column.slice(row, after - row).to_pylist()
        if len(texts) > 1 or len(texts[0]) <= size:
            yield _cut(row, b" ".join(texts).translate(_FOLD), np.cumsum([0, *(len(t) + 1 for t in texts)]))
        else:
            yield from _cut_long(row, texts[0].translate(_FOLD), size)
        row = after


def _cut(row: int, data: bytes, places: np.ndarray, known: int = 0) -> JoinedWords:
    inside = np.frombuffer(b" " + data + b" ", np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2]
    return JoinedWords(row, _WORD.findall(data), edges[1::2] - starts, np.searchsorted(starts, places), known)


def _cut_long(row: int, text: bytes, size: int) -> Iterator[JoinedWords]:
    start, before = 0, []
    while start < len(text):
        gap = text.find(b" ", start + size)
        end = gap if gap >= 0 else len(text)
        data = b" ".join([*before, text[start:end]])
        found = _cut(row, data, np.array([0, len(data) + 1]), len(before))
        yield found
        before, start = found.words[1 - LONGEST_RUN :], end


@lru_cache(maxsize=1)
def _zeros() -> np.ndarray:
    """What appending 0 to `_TABLED` zero bytes does to each byte of a CRC-32."""
    rows = [[crc32(bytes(n), byte << 8 * k) ^ crc32(bytes(n)) for k in range(4) for byte in range(256)] for n in range(_TABLED + 1)]
    return np.array(rows, np.uint32).reshape(-1)


def _shifted(crc: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    table, at = _zeros(), np.asarray(length, np.int64) * 1024
    out = table[at + (crc & 255)]
    for k in (1, 2, 3):
        out ^= table[at + 256 * k + (crc >> np.uint32(8 * k) & 255)]
    return out


def run_buckets(found: JoinedWords, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the last word of each run, and the run's bucket.

    The bucket is the CRC-32 of the words joined by spaces, modulo `buckets`. It follows
    from the CRC-32 of the run without its last word and that of the last word alone.
    """
    n = len(found.words)
    own = np.fromiter(map(crc32, found.words), np.uint32, n)
    long = np.flatnonzero(found.lengths > _TABLED)
    place = np.arange(n) - np.repeat(found.first[:-1], np.diff(found.first))
    run = own
    for size in range(LONGEST_RUN):
        if size:
            lead = np.zeros(n, np.uint32)
            lead[1:] = _shifted(run[:-1], 1) ^ np.uint32(crc32(b" "))
            run = _shifted(lead, np.minimum(found.lengths, _TABLED)) ^ own
            for i in long:
                run[i] = crc32(found.words[i], int(lead[i]))
        last = np.flatnonzero(place >= size)
        last = last[np.searchsorted(last, found.known) :]
        yield last, (run[last] % np.uint32(buckets)).astype(np.int64)


def _bucket_counts(docs: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in joined_words(batch.column(0)):
                for _, bucket in run_buckets(found, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket: 1,000 times the logarithm of its share in `target` over its share in `docs`, rounded down.

    Every count is raised by one, so buckets that one side lacks have a gain too. All
    texts of both tables count; without any, all gains are 0.
    """
    ship_package(docs.sparkSession)
    ours, theirs = (_bucket_counts(t, text_col, buckets).tolist() for t in (docs, target))
    s_all, t_all = sum(ours) + buckets, sum(theirs) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(ours, theirs, strict=True)], np.int64)


def draw_similar(
    docs: DataFrame, gains: np.ndarray, percent: int = 5, min_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """`id_col`, `n_features`, `weight`, `score` and `rank` of every document, `rank` null where it is not drawn.

    `percent` of the documents with at least `min_words` words are drawn, highest scores
    first and ties by the smaller id. The noise in a score depends on `seed` and the id
    alone, so every run draws the same. Texts that are null or have no word weigh 0. Ids
    are unique; other columns of `docs` are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for found in joined_words(batch.column(1)):
                texts = slice(found.row, found.row + len(found.first) - 1)
                words[texts] += np.diff(found.first)
                words[found.row] -= found.known
                for last, bucket in run_buckets(found, len(shared.value)):
                    cut = np.searchsorted(last, found.first)
                    features[texts] += np.diff(cut)
                    weight[texts] += np.diff(np.concatenate([[0], np.cumsum(shared.value[bucket])])[cut])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))], ["id", "words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = (
        docs.select(id_col, text_col).mapInArrow(weigh, f"id {kind}, words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()
    )
    able = scored.where(F.col("words") >= min_words).select("id", "score")
    drawn = able.count() * percent // 100
    ranked = with_position(able, [F.desc("score"), F.asc("id")], "rank").where(F.col("rank") <= drawn).select("id", "rank")
    return scored.join(ranked, "id", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
