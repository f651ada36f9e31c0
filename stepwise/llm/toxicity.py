"""Toxicity by the votes of the most similar labelled documents.

Documents are compared by exact TF-IDF cosine over the words and word beginnings
(a stem with any ending) that mark the toxic ones in a labelled sample. The labelled documents stand in an inverted index cut
into blocks; each block keeps the largest weight of every word, which bounds any
cosine inside it, so a search reads only the blocks that can still matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import LETTERS_AND_DIGITS, beginnings, mix, texts, words
from stepwise.session import checkpoint_dir, ship_package

EXAMPLES = 12_000
VOCABULARY = 4096
CLEAR_SIGN = 5.0


@dataclass(frozen=True)
class ToxicityIndex:
    """Postings sorted by block and word. `start[b, w]` is where block b's postings of word w begin."""

    vocabulary: np.ndarray
    weight: np.ndarray
    labels: np.ndarray
    examples: np.ndarray
    block: int
    start: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    largest: np.ndarray
    base: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k labelled rows with the highest cosine above 0, and the cosines."""
        bound = self.largest[:, terms] @ weights
        best_rows, best = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) == k and bound[b] <= best[-1]:
                break
            a, z = self.start[b, terms], self.start[b, terms + 1]
            n = z - a
            at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            cosine = np.bincount(self.rows[at], np.repeat(weights, n) * self.values[at], minlength=self.block)
            found = np.flatnonzero(cosine)
            best_rows = np.concatenate([best_rows, b * self.block + found])
            best = np.concatenate([best, cosine[found]])
            order = np.argsort(-best, kind="stable")[:k]
            best_rows, best = best_rows[order], best[order]
        return best_rows, best


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of every word and of its first four to six bytes."""
    found = words(data, offsets, LETTERS_AND_DIGITS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    keys = [found.keys, *beginnings(data, found, LETTERS_AND_DIGITS, 4, 6)] if len(text) else [found.keys]
    every, of = np.concatenate(keys), np.tile(text, len(keys))
    return of[every != 0], every[every != 0]


def term_counts(
    data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, vocabulary index and count of each text's known terms; of each text, how many others there are.

    `vocabulary` holds sorted keys.
    """
    text, keys = terms(data, offsets)
    at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
    known = vocabulary[at] == keys
    pair, counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
    others = np.bincount(text[~known], minlength=len(offsets) - 1)
    return pair // len(vocabulary), pair % len(vocabulary), counts, others


def fit_toxicity(examples: DataFrame, vocabulary: int = VOCABULARY, block: int = 64) -> ToxicityIndex:
    """Learn from `text` and `label` (1: toxic) of a bounded number of documents.

    The vocabulary is the terms whose presence tells most about the label: those
    commoner in toxic documents by at least `CLEAR_SIGN` standard deviations. Without
    any toxic document, no term marks one and every text has the score 0.
    """
    spark = examples.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    examples = examples.select("text", F.col("label").cast("double"), F.xxhash64("text").alias("id")).dropDuplicates(["id"]).checkpoint()

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts(batch.column("text")):
                text, keys = terms(data, offsets)
                cut = np.searchsorted(np.sort(text), np.arange(len(offsets)))
                keys = keys[np.argsort(text, kind="stable")]
                distinct = [np.unique(keys[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                labels = np.repeat(batch.column("label").to_numpy()[row : row + len(distinct)], [len(d) for d in distinct])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(distinct).view(np.int64)), pa.array(labels)], ["word", "label"])

    totals = examples.agg(F.sum("label"), F.count("*")).first()
    toxic, n = totals[0] or 0.0, max(totals[1], 1)
    seen = examples.select("text", "label").mapInArrow(list_words, "word long, label double").groupBy("word").agg(
        F.sum("label").alias("a"), F.count("*").alias("c")
    )
    spread = F.sqrt(F.col("c") * (n + 1 - F.col("c")) * toxic * (n + 1 - toxic) / n)
    gain = F.try_divide(F.col("a") * n - F.col("c") * toxic, spread)
    chosen = seen.where(gain > CLEAR_SIGN).orderBy(F.desc(gain), "word").limit(vocabulary).toPandas()
    keys = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    known = keys[order] if len(keys) else mix(np.zeros(1, np.uint64))
    weight = np.log((1 + n) / chosen["c"].to_numpy(float)[order]) if len(keys) else np.ones(1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts(batch.column("text")):
                text, term, counts, others = term_counts(data, offsets, known)
                cut = np.searchsorted(text, np.arange(len(offsets)))
                lists = [pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(x.astype(np.int64))) for x in (term, counts)]
                rest = [batch.column(c).slice(row, len(cut) - 1) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array(others), *rest], ["term", "n", "others", "id", "label"])

    rows = examples.mapInArrow(count, "term array<long>, n array<long>, others long, id long, label double").toPandas()
    empty = rows["term"].map(len) == 0
    base = (rows["label"][empty].sum() + toxic / n) / (empty.sum() + 1)
    rows = rows[~empty]
    vectors = [weighted(t, c, o, weight) for t, c, o in zip(rows["term"], rows["n"], rows["others"], strict=True)]
    main = np.array([t[np.argmax(v)] for t, v in zip(rows["term"], vectors, strict=True)], np.int64)
    place = np.argsort(main, kind="stable")  # like documents share a block, which keeps its bounds tight
    blocks = max(1, -(-len(place) // block))
    size = np.array([len(vectors[i]) for i in place], np.int64)
    row = np.repeat(np.arange(len(place)), size)
    term = np.concatenate([rows["term"].iloc[i] for i in place]) if len(place) else np.empty(0, np.int64)
    value = np.concatenate([vectors[i] for i in place]) if len(place) else np.empty(0)
    by = np.lexsort((row, term, row // block))
    row, term, value = row[by], term[by], value[by]
    cell = row // block * (len(known) + 1) + term
    largest = np.zeros((blocks, len(known)), np.float64)
    np.maximum.at(largest, (row // block, term), value)
    start = np.searchsorted(cell, np.arange(blocks * (len(known) + 1))).reshape(blocks, -1)
    return ToxicityIndex(
        known, weight, rows["label"].to_numpy()[place], rows["id"].to_numpy()[place], block, start, row % block, value, largest, base
    )


def weighted(terms: np.ndarray, counts: np.ndarray, others: int, weight: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text's known terms, where the whole text has length 1; each other term weighs 1."""
    out = (1 + np.log(counts)) * weight[terms]
    return out / np.sqrt(out @ out + others)


def score_toxicity(
    docs: DataFrame, index: ToxicityIndex, neighbours: int = 15, threshold: float = 0.3, doubt: float = 1.0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """`id_col`, `score` (0 to 1, higher: toxic likelier), `predicted` (1 from `threshold` on) and `nearest`.

    The score is the neighbours' labels weighted by squared cosine; `doubt` is the weight of
    the rate among documents without any marking word, which is also the score of
    null and empty texts. `nearest` is the hash of the closest labelled text, as
    evidence. Other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, data, offsets in texts(batch.column(1)):
                text, term, counts, others = term_counts(data, offsets, known.vocabulary)
                cut = np.searchsorted(text, np.arange(len(offsets)))
                scores, evidence = np.full(len(offsets) - 1, known.base), [None] * (len(offsets) - 1)
                for i in np.flatnonzero(np.diff(cut)):
                    own = slice(cut[i], cut[i + 1])
                    rows, cosine = known.nearest(term[own], weighted(term[own], counts[own], others[i], known.weight), neighbours)
                    if len(rows):
                        vote = cosine**2
                        scores[i] = (vote @ known.labels[rows] + doubt * known.base) / (vote.sum() + doubt)
                        evidence[i] = int(known.examples[rows[0]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(scores)), pa.array(np.clip(scores, 0, 1)), pa.array(evidence, pa.int64())],
                    ["id", "score", "nearest"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {kind}, score double, nearest long").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "nearest"
    )
