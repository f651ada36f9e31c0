"""Ranked lexical search over an index stratified by document length.

The index is a Parquet folder with one row per shard of documents. In a shard,
documents are sorted by their number of words, and each term lists its documents in that
order with how often they hold it. A score depends on a document's length only through
one whole number. Documents for which it is equal, a stratum, therefore lie side by
side, and what an occurrence count is worth is computed once per stratum and count.

A search visits the strata of a shard by the highest score that any of their documents
could reach, and stops where no stratum can change the result any more. The index holds
plain counts; what depends on the whole corpus is worked out when it is searched, so
shards can be added later.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.llm.words import LETTERS_AND_DIGITS, text_parts, texts, words
from stepwise.session import ship_package

SHARD_WORDS = 1 << 21
SHARD_DOCS = 1 << 16
ITEMS_AT_ONCE = 4096
_SHARD = {"terms": np.uint64, "begins": np.int64, "docs": np.uint16, "counts": np.uint32}


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every document in a new folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z. Texts
    that are null or have no term are left out, as no search finds them. Ids are integers
    and unique; other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, keys, n_docs, n_words = [], [], 0, 0
        for batch in batches:
            ids, before = batch.column(0).to_numpy(), -1
            for row, data, offsets in text_parts(batch.column(1), LETTERS_AND_DIGITS):
                n = len(offsets) - 1
                if row != before and n_words and (n_words >= SHARD_WORDS or n_docs + n > SHARD_DOCS):
                    yield _shard(np.concatenate(owners), np.concatenate(keys))
                    owners, keys, n_docs, n_words = [], [], 0, 0
                found = words(data, offsets, LETTERS_AND_DIGITS)
                owners.append(np.repeat(ids[row : row + n], np.diff(found.first)))
                keys.append(found.keys)
                n_docs, n_words, before = n_docs + n, n_words + len(found.keys), row
        if n_words:
            yield _shard(np.concatenate(owners), np.concatenate(keys))

    schema = ", ".join(["ids array<long>", "lengths array<long>", *(f"{name} binary" for name in _SHARD)])
    docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(index, schema).write.parquet(path)


def _shard(owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """The index row of some documents, given the owner and key of every word."""
    ids, owner, lengths = np.unique(owners, return_inverse=True, return_counts=True)
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    terms, term = np.unique(keys, return_inverse=True)
    pairs, counts = np.unique(term * len(ids) + place[owner], return_counts=True)
    begins = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(ids))
    blobs = {"terms": terms, "begins": begins, "docs": pairs % len(ids), "counts": counts}
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[order]]), pa.array([lengths[order]]), *(pa.array([blobs[name].astype(kind).tobytes()], pa.binary()) for name, kind in _SHARD.items())],
        ["ids", "lengths", *_SHARD],
    )


@dataclass(frozen=True)
class Queries:
    """Search items. `terms` are the sorted keys of all their words; item i has `terms[of[i]]`, each `times[i]` times."""

    items: pa.Array
    terms: np.ndarray
    of: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def collect(cls, items: DataFrame) -> Queries:
        rows = items.toArrow().combine_chunks()
        keys = []
        for batch in rows.to_batches():
            for _, data, offsets in texts(batch.column(1)):
                found = words(data, offsets, LETTERS_AND_DIGITS)
                keys += np.split(found.keys, found.first[1:-1])
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]))
        counted = [np.unique(np.searchsorted(terms, k), return_counts=True) for k in keys]
        return cls(rows.column(0).combine_chunks(), terms, [c[0] for c in counted], [c[1] for c in counted])


class Shard:
    """What a search needs of an index row: the postings of the searched terms, by term and stratum."""

    def __init__(self, row: dict, searched: np.ndarray, per_word: tuple[int, int]):
        n_docs, n_words = per_word
        terms, begins, docs, counts = (np.frombuffer(row[name], kind) for name, kind in _SHARD.items())
        self.ids = np.asarray(row["ids"])
        normaliser = 100 - 25 + 25 * np.asarray(row["lengths"]) * n_docs // n_words
        self.begin = np.flatnonzero(np.diff(normaliser, prepend=-1))
        strata = len(self.begin)
        at = np.minimum(np.searchsorted(terms, searched), len(terms) - 1)
        n = np.where(terms[at] == searched, begins[at + 1] - begins[at], 0)
        posting = np.repeat(begins[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        self.docs, count = docs[posting].astype(np.int64), counts[posting].astype(np.int64)
        stratum = np.repeat(np.arange(strata), np.diff(self.begin, append=len(self.ids)))[self.docs]
        kinds, kind = np.unique(count, return_inverse=True)
        worth = 1_000_000_000 * kinds // (1000 * kinds + 12 * normaliser[self.begin][:, None])
        self.worth = worth[stratum, kind]
        cell = np.repeat(np.arange(len(searched)), n) * strata + stratum
        self.cells = np.searchsorted(cell, np.arange(len(searched) * strata + 1))
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.largest = np.zeros(len(searched) * strata, np.int64)
        if len(first):
            self.largest[cell[first]] = np.maximum.reduceat(self.worth, first)
        self.largest = self.largest.reshape(-1, strata)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores of this shard and those already found, ties by the smaller id."""
        ids, scores = best
        bound = weights @ self.largest[terms]
        for s in np.argsort(-bound, kind="stable"):
            if not bound[s] or len(scores) == k and bound[s] < scores[-1]:
                break
            cell = terms * len(self.begin) + s
            n = self.cells[cell + 1] - self.cells[cell]
            posting = np.repeat(self.cells[cell] - np.cumsum(n) + n, n) + np.arange(n.sum())
            docs, doc = np.unique(self.docs[posting], return_inverse=True)
            found = np.zeros(len(docs), np.int64)
            np.add.at(found, doc, np.repeat(weights, n) * self.worth[posting])
            ids, scores = np.concatenate([ids, self.ids[docs]]), np.concatenate([scores, found])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        above = scores > 0
        return ids[above], scores[above]


def search_index(spark: SparkSession, path: str, items: DataFrame, k: int = 20, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """`item_col`, `rank`, `doc_id` and `score` of the k best documents for each item, or of all that share a term with it.

    A document scores, for each term of the item and as often as the item repeats it, the
    term's weight (the rarer the higher) times a value that grows with the term's count in
    the document and falls with the document's length. All scores are whole numbers; equal
    ones rank by the smaller id. Item ids are unique. Items without terms have no rows.

    Items are searched `ITEMS_AT_ONCE` or so at a time, each time over the whole index.
    """
    ship_package(spark)
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    of_block = F.pmod(F.xxhash64(item_col), F.lit(blocks))
    found = [_search(spark, path, Queries.collect(items.where(of_block == b).select(item_col, text_col)), k) for b in range(blocks)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    kind = items.schema[item_col].dataType
    return ranked.select(F.col("item").cast(kind).alias(item_col), "rank", "doc_id", "score")


def _search(spark: SparkSession, path: str, queries: Queries, k: int) -> DataFrame:
    index = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(queries)
    n_terms = len(queries.terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each searched term; then the number of documents, and of their words."""
        searched, total = shared.value.terms, np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, begins = (np.frombuffer(row[name], _SHARD[name]) for name in ("terms", "begins"))
                at = np.minimum(np.searchsorted(terms, searched), len(terms) - 1)
                total[:n_terms] += np.where(terms[at] == searched, begins[at + 1] - begins[at], 0)
                total[n_terms:] += len(row["lengths"]), sum(row["lengths"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = np.zeros(n_terms + 2, np.int64)
    rows = index.select("lengths", "terms", "begins").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["term"].to_numpy(np.int64)] = rows["n"]
    n_docs, n_words = counts[n_terms:].tolist()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[:n_terms].tolist()], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(known.of)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, known.terms, (n_docs, n_words))
                found = [shard.search(of, weight[of] * times, b, k) for of, times, b in zip(known.of, known.times, found, strict=True)]
        item = known.items.take(pa.array(np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])))
        ids, scores = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([item.cast(pa.string()), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return index.mapInArrow(best, "item string, doc_id long, score long")
