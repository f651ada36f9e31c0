"""Document quality by the votes of similar labelled documents.

A text is described by how it is written, not by what it is about: short patterns
of letters, capitals, digits and marks, and phrases that recur. Latent-semantic
analysis (TF-IDF, then a truncated singular value decomposition) of a labelled
sample gives a space in which every document is compared with every labelled one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import mix, texts, words
from stepwise.session import ship_package

TERMS = 2048
EXAMPLES = 6000
_RECURRING, _FRESH = 0, 1
_AT_ONCE = 2000  # examples weighted together, so that the driver holds few copies of their counts


def _classes() -> np.ndarray:
    """Letters are one class, capitals another, digits a third; other ASCII characters count as themselves."""
    of = np.arange(256, dtype=np.uint64)
    of[[*range(97, 123), *range(128, 256)]] = 1
    of[65:91] = 2
    of[48:58] = 3
    return of


_CLASS = _classes()


def style_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: how often each pattern of three characters occurs, and how many phrases recur or do not."""
    n = len(offsets) - 1
    out = np.zeros((n, TERMS), np.float32)
    if len(data) > 2:
        kind = _CLASS[data]
        term = (mix(kind[:-2] << np.uint64(16) | kind[1:-1] << np.uint64(8) | kind[2:]) % np.uint64(TERMS - 2)).astype(np.int64) + 2
        text = np.repeat(np.arange(n), np.diff(offsets))
        whole = text[:-2] == text[2:]
        out += np.bincount((text[:-2] * TERMS + term)[whole], minlength=n * TERMS).reshape(n, TERMS)
    shingles, first, _, _ = words(data, offsets).shingles(3)
    total = np.diff(first)
    fresh = np.array([len(np.unique(shingles[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    out[:, _RECURRING], out[:, _FRESH] = 3 * (total - fresh), 3 * fresh
    return out


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors of unit length, and what maps counts to their space."""

    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        out = _tfidf(counts, self.weight) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, block: int = 256) -> np.ndarray:
        """The share of label 1 among the nearest labelled vectors, weighted by cosine; all of them for an empty text."""
        out = np.empty(len(counts))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(counts), block):
            part = counts[start : start + block]
            cosine = self.project(part) @ self.vectors.T
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 4 + 1e-9
            out[start : start + block] = (vote * self.labels[nearest]).sum(axis=1) / vote.sum(axis=1)
            out[start : start + block][part.sum(axis=1) == 0] = self.labels.mean()
        return np.clip(out, 0, 1)


def _tfidf(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    rows = np.log1p(1000 * share) * weight
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(examples: DataFrame, dimensions: int = 64, neighbours: int = 15) -> QualityModel:
    """Learn from `text` and `label` (0 or 1) of a bounded number of documents; the driver holds their counts.

    Without any labelled document, the model gives every text the score 0.5.
    """
    ship_package(examples.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts(batch.column("text")):
                counts = style_counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.tobytes() for c in counts]), batch.column("label").slice(row, len(counts))], ["counts", "label"]
                )

    rows = examples.select("text", F.col("label").cast("double")).mapInArrow(count, "counts binary, label double").toArrow()
    if not rows.num_rows:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]), neighbours)
    parts = [np.frombuffer(b"".join(p["counts"].to_pylist()), np.float32).reshape(-1, TERMS) for p in rows.combine_chunks().to_batches(max_chunksize=_AT_ONCE)]
    seen = sum((p > 0).sum(axis=0) for p in parts)
    weight = np.log((1 + rows.num_rows) / (1 + seen)).astype(np.float32) + 1
    products = sum(w.T @ w for w in (_tfidf(p, weight) for p in parts))
    _, axes = np.linalg.eigh(products)
    model = QualityModel(weight, axes[:, ::-1][:, :dimensions].astype(np.float32), np.empty(0), np.asarray(rows["label"]), neighbours)
    return QualityModel(weight, model.axes, np.concatenate([model.project(p) for p in parts]), model.labels, neighbours)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `score` (0 to 1, higher: label 1 likelier) and `predicted` (1 from `threshold` on) of every document.

    Null texts count as empty. Other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts(batch.column(1)):
                scores = shared.value.score(style_counts(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
