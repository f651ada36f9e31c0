"""A bitmap of fixed size that tells which keys of a large table can be left out early.

It is set for every given key and, by chance, for some others. Filtering by it
before a join saves most of the shuffle and never loses a match, however many keys
there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
_BLOCK = 1 << 15


def mark(keys: DataFrame, bits: int = BITS) -> np.ndarray:
    """The bitmap of a one-column table of evenly spread 64-bit keys; `bits` is a power of two.

    It is put together by Spark in blocks of bytes, so that the driver holds little more than the bitmap.
    """
    key = F.col(keys.columns[0]).bitwiseAND(bits - 1)
    words = keys.groupBy(F.shiftright(key, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{keys.columns[0]}` & 63 as int))")).alias("bits")
    )

    def together(words: pa.Table) -> pa.Table:
        word = words["word"].to_numpy()
        block = np.zeros(_BLOCK, np.int64)
        block[word % _BLOCK] = words["bits"].to_numpy()
        return pa.table({"first": [int(word[0]) // _BLOCK * _BLOCK], "bits": [block.tobytes()]})

    out = np.zeros(bits // 64, np.int64)
    for first, block in words.groupBy(F.floor(F.col("word") / _BLOCK)).applyInArrow(together, "first long, bits binary").collect():
        part = out[first : first + _BLOCK]
        part[:] = np.frombuffer(block, np.int64)[: len(part)]
    return out


def sized_mark(keys: DataFrame, most_bits: int = 1 << 28) -> np.ndarray:
    """As `mark`, with some 16 bits for each key, up to `most_bits` (32 MB unless given)."""
    return mark(keys, min(most_bits, max(1 << 16, 1 << (16 * keys.count()).bit_length())))


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be among those that were marked."""
    at = keys.view(np.int64) & (64 * len(bitmap) - 1)
    return (bitmap[at >> 6] >> (at & 63) & 1).astype(bool)
