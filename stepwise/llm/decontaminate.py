"""Benchmark decontamination by winnowing.

Documents and benchmark items are fingerprinted alike: of each run of neighbouring
short word sequences the smallest hash is kept, which leaves about a fifth of them.
Any window of `window` words that both hold yields a common fingerprint. Each
common fingerprint carries the words around it, and the match is extended word by
word: only spans of a whole window count, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.marks import mark, marked
from stepwise.llm.words import LETTERS_AND_DIGITS, Words, mix, texts, words
from stepwise.session import checkpoint_dir, ship_package

GRAM = 5


def fingerprints(found: Words, gram: int, window: int) -> np.ndarray:
    """Where the kept sequences of `gram` words begin, for windows of `window` words that lie in one text.

    Of equal hashes the last in a window is kept, so equal windows keep the same place.
    """
    keys, span = found.keys, window - gram + 1
    if len(keys) < window:
        return np.empty(0, np.int64)
    hashes = np.zeros(len(keys) - gram + 1, np.uint64)
    for i in range(gram):
        hashes = mix(hashes + keys[i : len(keys) - gram + 1 + i])
    least = np.lib.stride_tricks.sliding_window_view(hashes[::-1], span).argmin(axis=1)[::-1]
    place = np.arange(len(keys) - window + 1) + span - 1 - least
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    return np.unique(place[text[: len(place)] == text[window - 1 :]])


def _around(found: Words, place: np.ndarray, before: int, width: int, outside: int) -> np.ndarray:
    """The keys of `width` words from `before` words ahead of each place on; `outside` where the text has none."""
    text = np.searchsorted(found.first, place, "right") - 1
    at = place[:, None] - before + np.arange(width)
    inside = (at >= found.first[text][:, None]) & (at < found.first[text + 1][:, None])
    return np.where(inside, found.keys[np.clip(at, 0, max(len(found.keys) - 1, 0))], np.uint64(outside))


def _prints(found: Words, lengths: list[int], window: int, gram: int, outside: int) -> Iterator[tuple]:
    """Word place, key, length and surrounding words of every fingerprint.

    `lengths` are window sizes below `window`, for items that short; such a window is its own fingerprint.
    """
    before, width = window - gram, 2 * window - gram
    place = fingerprints(found, gram, window)
    around = _around(found, place, before, width, outside)
    key = np.full(len(place), np.uint64(window))
    for i in range(gram):
        key = mix(key + around[:, before + i])
    yield place, key, window, around
    text_end = np.repeat(found.first[1:], np.diff(found.first))
    for n in lengths:
        place = np.flatnonzero(np.arange(len(found.keys)) + n <= text_end)
        key = np.full(len(place), np.uint64(n))
        for i in range(n):
            key = mix(key + found.keys[place + i])
        yield place, key, n, None


_SCHEMA = "id {}, at long, key long, size int, around array<long>"


def _columns(place: np.ndarray, key: np.ndarray, size: int, around: np.ndarray | None) -> list[pa.Array]:
    if around is None:
        lists = pa.nulls(len(place), pa.list_(pa.int64()))
    else:
        offsets = np.arange(len(place) + 1, dtype=np.int32) * around.shape[1]
        lists = pa.ListArray.from_arrays(offsets, around.reshape(-1).view(np.int64))
    return [pa.array(place), pa.array(key.view(np.int64)), pa.array(np.full(len(place), size, np.int32)), lists]


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 13, gram: int = GRAM, share: int = 20,
    id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Of every document: `n_words`, `n_hit`, `n_items`, `items_sha256` and `contaminated`.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A window
    is `window` words in a row of an item, or all words of a shorter item. A document
    word is hit when it lies in an occurrence of a window; `n_items` counts the items
    with occurring windows and `items_sha256` digests their ids, sorted as text and
    joined by commas. A document is contaminated when words are hit and they are at
    least one in `share`. Null texts have no words; document ids are unique, items
    without an id are left out, and other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    before = window - gram
    item_kind, kind = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()

    def item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts(batch.column(1)):
                found = words(data, offsets, LETTERS_AND_DIGITS)
                n = np.diff(found.first)
                short = sorted({int(x) for x in n if 0 < x < window})
                for place, key, size, around in _prints(found, short, window, gram, outside=1):
                    text = np.searchsorted(found.first, place, "right") - 1
                    own = np.flatnonzero((size == window) | (n[text] == size))
                    ids = batch.column(0).take(pa.array(text[own] + row))
                    around = around if around is None else around[own]
                    yield pa.RecordBatch.from_arrays(
                        [ids, *_columns(place[own], key[own], size, around)], ["id", "at", "key", "size", "around"]
                    )

    tested = (
        items.where(F.col(item_col).isNotNull()).select(item_col, text_col)
        .mapInArrow(item_prints, _SCHEMA.format(item_kind))
        .select(F.col("id").alias("item"), "key", "size", F.col("around").alias("item_around")).distinct().checkpoint()
    )
    lengths = sorted(r[0] for r in tested.where(F.col("size") < window).select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(mark(tested.select("key")))

    def document_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the number of words per document, and one per fingerprint that an item may have."""
        for batch in batches:
            for row, data, offsets in texts(batch.column(1)):
                found = words(data, offsets, LETTERS_AND_DIGITS)
                names = ["id", "at", "key", "size", "around"]
                n = np.diff(found.first)
                counts = _columns(n, np.zeros(len(n), np.uint64), 0, None)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), *counts], names)
                for place, key, size, around in _prints(found, lengths, window, gram, outside=0):
                    own = np.flatnonzero(marked(shared.value, key))
                    text = np.searchsorted(found.first, place[own], "right") - 1
                    around = around if around is None else around[own]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(text + row)),
                            *_columns(place[own] - found.first[text], key[own], size, around),
                        ],
                        names,
                    )

    printed = docs.select(id_col, text_col).mapInArrow(document_prints, _SCHEMA.format(kind)).checkpoint()
    pairs = printed.where("size > 0").join(tested, ["key", "size"]).select("id", "at", "size", "item", "around", "item_around")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The span of words that document and item share around each common fingerprint, where a window fits in."""
        for batch in batches:
            at, size = batch.column("at").to_numpy(), batch.column("size").to_numpy()
            start, end = at.copy(), at + size
            long = np.flatnonzero(size == window)
            if len(long):
                ours, theirs = (
                    batch.column(c).take(pa.array(long)).flatten().to_numpy().reshape(len(long), -1) for c in ("around", "item_around")
                )
                same = ours == theirs
                left = np.cumprod(same[:, before - 1 :: -1], axis=1).sum(axis=1) if before else 0
                right = np.cumprod(same[:, before:], axis=1).sum(axis=1)
                start[long], end[long] = at[long] - left, at[long] + np.where(right >= gram, right, -window)
            hit = np.flatnonzero(end - start >= size)
            rest = [batch.column(c).take(pa.array(hit)) for c in ("id", "item")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(start[hit]), pa.array(end[hit])], ["id", "item", "start", "end"])

    spans = pairs.mapInArrow(extend, f"id {kind}, item {item_kind}, start long, end long").distinct().checkpoint()
    hit = (
        spans.select("id", "start", "end").distinct()
        .select("id", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct()
        .groupBy("id").agg(F.count("*").alias("n_hit"))
    )
    named = (
        spans.select("id", F.col("item").cast("string").alias("item")).distinct()
        .groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    n_hit, listed = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (
        printed.where("size = 0").select("id", F.col("at").alias("n_words"))
        .join(hit.join(named, "id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            n_hit.cast("long").alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )
