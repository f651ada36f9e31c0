"""Language identification with a convolutional network over bytes.

Every text is cut into windows of fixed length. Filters of several widths slide
over a window's embedded bytes, each keeps its highest response, and a softmax
turns those into probabilities. A text's language has the highest mean
log-probability over all its windows. The network is trained with numpy on a
bounded number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import texts
from stepwise.session import ship_package

WINDOW = 64
EXAMPLES = 4000


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled with zeros, and how many each text has."""
    n = -(-np.diff(offsets) // WINDOW)
    at = np.repeat(offsets[:-1] - WINDOW * (np.cumsum(n) - n), n) + WINDOW * np.arange(n.sum())
    end = np.repeat(offsets[1:], n)
    place = at[:, None] + np.arange(WINDOW)
    return np.where(place < end[:, None], data[np.minimum(place, max(len(data) - 1, 0))], 0).astype(np.uint8), n


@dataclass
class ByteNetwork:
    """`layers[w]` holds the filters of width w; `out` maps their responses to `languages`."""

    languages: list[str]
    embedding: np.ndarray
    layers: dict[int, np.ndarray] = field(default_factory=dict)
    out: np.ndarray | None = None

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator, widths=(2, 3, 4), filters: int = 16, size: int = 8) -> ByteNetwork:
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        layers = {w: draw(w * size, filters) for w in widths}
        return cls(languages, 3 * draw(256, size), layers, draw(len(widths) * filters + 1, len(languages)))

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray]:
        """Highest response of every filter (and a constant 1), where it is, and the embedded bytes."""
        embedded = self.embedding[rows]
        found, where = [], {}
        for width, filters in self.layers.items():
            n = WINDOW - width + 1
            spans = np.concatenate([embedded[:, i : i + n] for i in range(width)], axis=2)
            response = (spans.reshape(-1, spans.shape[2]) @ filters).reshape(len(rows), n, -1)
            where[width] = response
            found.append(response.max(axis=1))
        return np.concatenate([np.maximum(np.concatenate(found, axis=1), 0), np.ones((len(rows), 1), np.float32)], axis=1), where, embedded

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _log_softmax(self.responses(rows)[0] @ self.out)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, for the embedding, each width's filters and the output."""
        top, where, embedded = self.responses(rows)
        error = np.exp(_log_softmax(top @ self.out))
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.out.T) * (top > 0)
        of_embedding, of_layers, start = np.zeros_like(self.embedding), [], 0
        each = np.arange(len(rows))[:, None]
        for width, filters in self.layers.items():
            own = back[:, start : start + filters.shape[1]]
            start += filters.shape[1]
            at = where[width].argmax(axis=1)[:, :, None] + np.arange(width)
            spans = embedded[each[:, :, None], at].reshape(len(rows), filters.shape[1], -1)
            of_layers.append(np.einsum("nf,nfk->kf", own, spans))
            flow = (own[:, :, None] * filters.T).reshape(*at.shape, -1)
            np.add.at(of_embedding, rows[each[:, :, None], at], flow)
        return [of_embedding, *of_layers, top.T @ error]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_language(examples: DataFrame, per_text: int = 12, epochs: int = 6, batch: int = 128, rate: float = 0.005, seed: int = 1) -> ByteNetwork:
    """Learn from `text` and `label` (a language) of a bounded number of documents, at most `per_text` windows of each.

    Without any labelled text, the network knows no language and every text is `und`.
    """
    ship_package(examples.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for row, data, offsets in texts(part.column("text")):
                rows, n = windows(data, offsets)
                text = np.repeat(np.arange(len(n)), n)
                nth = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
                own = np.flatnonzero(nth % -(-n[text] // per_text) == 0) if len(rows) else text
                labels = part.column("label").take(pa.array(text[own] + row))
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows[own]], pa.binary()), labels], ["window", "label"])

    found = examples.mapInArrow(cut, "window binary, label string").toPandas().sort_values(["window", "label"])
    if not len(found):
        return ByteNetwork.new([], np.random.default_rng(seed))
    rows = np.stack([np.frombuffer(w, np.uint8) for w in found["window"]])
    languages = sorted(set(found["label"]))
    labels = np.searchsorted(languages, found["label"].to_numpy(str))
    rng = np.random.default_rng(seed)
    network = ByteNetwork.new(languages, rng)
    weights = [network.embedding, *network.layers.values(), network.out]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            own = order[start : start + batch]
            step += 1
            for w, g, m, s in zip(weights, network.gradients(rows[own], labels[own]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `lang_pred` and `score` (0 to 1) of every document, from all its windows.

    Null texts and texts without a letter are `und`, with score 0. Other columns of
    `docs` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            if not known.languages:
                nothing = [pa.nulls(len(batch), pa.string()), pa.array(np.zeros(len(batch)))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *nothing], ["id", "lang", "score"])
                continue
            for row, data, offsets in texts(batch.column(1)):
                rows, n = windows(data, offsets)
                each = [known.log_probabilities(rows[i : i + 512]) for i in range(0, len(rows), 512)]
                total = np.concatenate([np.zeros((1, len(known.languages))), *each]).cumsum(axis=0)
                end = np.cumsum(n)
                mean = (total[end] - total[end - n]) / np.maximum(n, 1)[:, None]
                best = mean.argmax(axis=1)
                score = np.where(n > 0, np.exp(_log_softmax(mean))[np.arange(len(n)), best], 0.0)
                names = pa.array(known.languages).take(pa.array(best, mask=n == 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(n)), names, pa.array(score)], ["id", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text")
    found = docs.select(id_col, letters).mapInArrow(identify, f"id {kind}, lang string, score double")
    return found.select(F.col("id").alias(id_col), F.coalesce("lang", F.lit("und")).alias("lang_pred"), "score")
