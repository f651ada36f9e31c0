"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Texts are UTF-8, so a rule on ASCII characters is a rule on bytes: every byte of
a non-ASCII character is 0x80 or more. A word's key is a 64-bit polynomial hash
of its bytes; equal words have equal keys in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass(frozen=True)
class Alphabet:
    """`values[b]` is the hash value of byte b after case folding, 0 where b is no part of a word."""

    values: np.ndarray

    @classmethod
    def without(cls, separators: bytes) -> Alphabet:
        """Words are runs of all bytes but `separators`; A-Z count as a-z."""
        values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        values[65:91] = values[97:123]
        values[list(separators)] = 0
        return cls(values)


SPACES = bytes([0x20, *range(0x09, 0x0E)])
BETWEEN_SPACES = Alphabet.without(SPACES)
LETTERS_AND_DIGITS = Alphabet.without(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@dataclass(frozen=True)
class Words:
    """Keys of all words of some texts; text i has the words `first[i]` to `first[i + 1]`."""

    keys: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of `size` consecutive words; as in `first`, where each text's begin; first word and length of each.

        A text of fewer words has one shingle of them all; one without words has none.
        """
        n = np.diff(self.first)
        counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        length = np.repeat(np.minimum(n, size), counts)
        out = mix(length.astype(np.uint64))
        for i in range(size):
            longer = length > i
            if longer.all():
                out = mix(out + self.keys[at + i])
            else:
                out[longer] = mix(out[longer] + self.keys[at[longer] + i])
        return out, first, at, length


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of polynomial hashes, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(size, np.uint64(base)) for base in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def texts(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's bytes in pieces of whole texts: first row, bytes, and each text's offset in them.

    A piece holds about `piece_bytes`, or one longer text. Nulls are empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_parts(column: pa.Array, alphabet: Alphabet, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As `texts`, but a text above `piece_bytes` comes in several pieces, cut between words.

    So memory is bounded by the piece and the longest word, not by the longest text.
    """
    for row, data, offsets in texts(column, piece_bytes):
        if len(data) <= piece_bytes:
            yield row, data, offsets
            continue
        gaps = np.flatnonzero((alphabet.values == 0)[data])
        start = 0
        while start < len(data):
            after = np.searchsorted(gaps, start + piece_bytes)
            end = int(gaps[after]) if after < len(gaps) else len(data)
            yield row, data[start:end], np.array([0, end - start])
            start = end


def words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = BETWEEN_SPACES) -> Words:
    """The words of the texts that `texts` yields."""
    value = alphabet.values[data]
    inside = value != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[begins] = inside[begins]
    starts = np.flatnonzero(start)
    if len(starts):
        up, down = powers(1 << max(20, int(len(data) - 1).bit_length()))
        value *= up[: len(data)]
        keys = mix(np.add.reduceat(value, starts) * down[starts])
    else:
        keys = np.empty(0, np.uint64)
    return Words(keys, np.searchsorted(starts, offsets), starts)


def beginnings(data: np.ndarray, found: Words, alphabet: Alphabet, shortest: int, longest: int) -> list[np.ndarray]:
    """Keys of the first `shortest` to `longest` bytes of every word, 0 where a word is no longer than that."""
    after = np.append(found.starts[1:], len(data))
    key = np.zeros(len(found.starts), np.uint64)
    inside = np.ones(len(found.starts), bool)
    out = []
    for i in range(longest + 1):
        at = found.starts + i
        inside &= at < after
        value = alphabet.values[data[np.minimum(at, len(data) - 1)]]
        inside &= value != 0
        if i >= shortest:
            out.append(np.where(inside, key, np.uint64(0)))
        key = mix(key + value)
    return out
