"""Encoding and decoding with a SentencePiece BPE model, with seeded merge-dropout.

The library cuts the texts and skips each merge with the same chance. What it skips
follows from a seed for each document, so every occurrence of a word is cut anew, and
the same way in every run. Any segmentation decodes to the exact text.

The library cannot tell `▁` from a space. Texts that hold one are cut here, word by word:
merges are taken from an agenda, best first, and a hash of the document and the word's
place in it says which are skipped. A word's pieces depend on the numbers of the skipped
merges alone, so they are remembered by those.
"""

from __future__ import annotations

import re
import threading
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import mix
from stepwise.session import ship_package

_UNIT = re.compile(" +[^ ]*")
CACHED_UNITS = 200_000
SHORT_UNIT = 64


class PieceCodec:
    """Pieces of a BPE model with byte fallback whose texts begin with an added space.

    `dropout` is the share of merges skipped; `seed` keys the choice. No piece may
    hold a space after another character, so that words can be cut one by one.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        import sentencepiece

        self.reseed = sentencepiece.set_random_generator_seed
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i).replace("▁", " ")
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                if " " in piece.lstrip(" "):
                    raise ValueError(f"piece {i} spans words")
                self.bytes_of.append(piece.encode())
                self.ids[piece] = i
                self.rank[piece] = -library.get_score(i)
        self.dropout = dropout
        self.seed = seed
        self.known: dict[str, tuple[bytes, int]] = {}
        self.varied: dict[tuple[str, int], tuple[bytes, int]] = {}

    def encode(self, text: str, key: int = 0) -> list[int]:
        """The text's ids. The merges to skip are drawn anew for each `key`."""
        if "▁" in text:
            return self._encode_words(text, key)
        return self._encode_seeded(text, key) if self.dropout and text else self.library.encode(text)

    def _encode_seeded(self, text: str, key: int) -> list[int]:
        """Encodes in a thread of its own, as the library seeds its generator once in each thread."""
        found: list[list[int]] = []
        self.reseed(int(self._start(key)[0] >> np.uint64(33)))
        thread = threading.Thread(
            target=lambda: found.append(self.library.encode(text, enable_sampling=True, alpha=self.dropout, nbest_size=-1))
        )
        thread.start()
        thread.join()
        return found[0]

    def _encode_words(self, text: str, key: int) -> list[int]:
        units = _UNIT.findall(" " + text)
        found = list(map(self.known.get, units))
        for i, cut in enumerate(found):
            if cut is None:
                unit = units[i]
                if len(self.known) >= CACHED_UNITS:
                    self.known.clear()
                found[i] = self.known[unit] = (b"", -1) if self.dropout and len(unit) > SHORT_UNIT else self._cut(unit, 0)
        out, tried = map(list, zip(*found, strict=True))
        if self.dropout:
            self._vary(units, out, np.array(tried), key)
        return np.frombuffer(b"".join(out), np.int32).tolist()

    def _vary(self, units: list[str], out: list[bytes], tried: np.ndarray, key: int) -> None:
        """Puts the ids of words with skipped merges in `out`. `tried` has the merges of each word, -1 for long ones."""
        for i in np.flatnonzero(tried < 0).tolist():
            most = 3 * len(units[i])
            skips = np.cumsum(self._gaps(key, np.array([i]), np.arange(most)) + 1) - 1
            flags = np.zeros(most, np.uint8)
            flags[skips[skips < most]] = 1
            out[i] = self._cut(units[i], int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little"))[0]
        at, drawn, skipped = np.arange(len(units)), 0, [0] * len(units)
        skip = self._gaps(key, at, np.array([0]))
        while (more := skip < tried).any():
            at, skip, counts = at[more], skip[more], []
            for i, n in zip(at.tolist(), skip.tolist(), strict=True):
                skipped[i] |= 1 << n
                word = units[i], skipped[i]
                cut = self.varied.get(word)
                if cut is None:
                    if len(self.varied) >= CACHED_UNITS:
                        self.varied.clear()
                    cut = self.varied[word] = self._cut(*word)
                out[i] = cut[0]
                counts.append(cut[1])
            drawn += 1
            tried = np.array(counts)
            skip = skip + 1 + self._gaps(key, at, np.array([drawn]))

    def _start(self, key: int) -> np.ndarray:
        return mix(np.array([key & 0xFFFFFFFFFFFFFFFF], np.uint64) + mix(np.array([self.seed + 1], np.uint64)))

    def _gaps(self, key: int, places: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """How many merges are taken before the next skipped one."""
        drawn = mix(mix(self._start(key) + places.astype(np.uint64)) + draws.astype(np.uint64))
        with np.errstate(divide="ignore"):
            return (np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / np.log1p(-self.dropout)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]

    def _cut(self, unit: str, skips: int) -> tuple[bytes, int]:
        """The unit's ids and how many merges were tried; merge n is skipped if bit n of `skips` is set."""
        out = array("i")
        parts, tried = self._merge_short(unit, skips) if len(unit) <= SHORT_UNIT else self._merge_long(unit, skips)
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            else:
                out.extend([self.byte_ids[b] for b in part.encode()])
        return out.tobytes(), tried

    def _merge_short(self, unit: str, skips: int) -> tuple[list[str], int]:
        """The unit's pieces and the merges tried. The agenda holds the rank of each pair of neighbours, in text order."""
        parts, rank, tried = list(unit), self.rank.get, 0
        agenda = [rank(pair, inf) for pair in map(add, unit, unit[1:])]
        while agenda and (best := min(agenda)) < inf:
            i = agenda.index(best)
            tried += 1
            if skips >> tried - 1 & 1:
                agenda[i] = inf
                continue
            merged = parts[i] + parts[i + 1]
            parts[i] = merged
            del parts[i + 1], agenda[i]
            if i < len(agenda):
                agenda[i] = rank(merged + parts[i + 1], inf)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + merged, inf)
        return parts, tried

    def _merge_long(self, unit: str, skips: int) -> tuple[list[str], int]:
        """As `_merge_short`, with a heap as the agenda, whose cost hardly grows with the unit's length."""
        parts: list[str | None] = list(unit)
        n, rank = len(parts), self.rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[pair], left, pair) for left, pair in enumerate(map(add, unit, unit[1:])) if pair in rank]
        heapify(agenda)
        flags, tried, last = skips.to_bytes(3 * n // 8 + 1, "little"), 0, None
        while agenda:
            entry = heappop(agenda)
            _, left, merged = entry
            part, right = parts[left], after[left]
            if part is None or right >= n or part + parts[right] != merged:
                continue
            if entry == last:  # the pair just skipped, listed twice
                continue
            tried += 1
            if flags[tried - 1 >> 3] >> (tried - 1 & 7) & 1:
                last = entry
                continue
            last = None
            parts[left], parts[right] = merged, None
            right = after[left] = after[right]
            if right < n:
                before[right] = left
                longer = merged + parts[right]
                if longer in rank:
                    heappush(agenda, (rank[longer], left, longer))
            left = before[left]
            if left >= 0:
                longer = parts[left] + merged
                if longer in rank:
                    heappush(agenda, (rank[longer], left, longer))
        return [part for part in parts if part is not None], tried


def encode_pieces(
    docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """`id_col`, `ids`, `n_ids` and `lossless` (the ids decode to the text) of every document.

    `model` is the content of a SentencePiece model file. The merges to
    skip are drawn for each document, from a hash of its id. Null and empty texts have no ids.
    Other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value, dropout, seed)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [codec.encode(t, key) for t, key in zip(texts, part.column(2).to_pylist(), strict=True)]
                n = np.array([len(i) for i in ids], np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, n.sum())
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), flat)
                lossless = pa.array([codec.decode(i) == t for i, t in zip(ids, texts, strict=True)])
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(n), lossless], ["id", "ids", "n_ids", "lossless"])

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(id_col, text_col, F.xxhash64(id_col).alias("key")).mapInArrow(encode, f"id {kind}, ids array<int>, n_ids int, lossless boolean")
    return encoded.withColumnRenamed("id", id_col)
