"""Cutting every long string that stands earlier in the corpus too, by suffix order.

Sorting all suffixes of a corpus brings equal strings together, but needs a row for each
byte. Prefix-free parsing sorts far fewer. Where a rolling hash is least among its
neighbours it sets a trigger, and each trigger gives a phrase: the strings of `size`
bytes for which it is the first least one near their beginning. Phrases overlap, so each
string lies whole in exactly one, and equal strings have equal triggers wherever they
stand. The corpus becomes a dictionary of distinct phrases and a parse that says where
each of them occurs:

- A phrase that occurs again is repeated as a whole, which the parse alone tells.
- Other strings can repeat only between phrases that differ but have the bytes around
  their triggers, their core, in common. Only the suffixes of such phrases are sorted,
  once for the whole dictionary, and the parse says which of the equal ones is first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.marks import marked, sized_mark
from stepwise.llm.words import PIECE_BYTES, mix, powers, texts
from stepwise.session import checkpoint_dir, scratch_path, ship_package

HASHED = 8
# Phrases whose suffixes one task sorts together, and how many may share a core before their strings are dealt out singly.
PHRASES_AT_ONCE, COMMON = 4_000, 1_000
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = np.uint64(24)


class Piece:
    """Some texts' bytes with their rolling hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.data, self.offsets, self.size = data, offsets, size
        up, self.down = powers(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def fitting(self, length: int) -> np.ndarray:
        """The places where a string of `length` bytes lies in one text."""
        long = np.diff(self.offsets) >= length
        return self._covered(self.offsets[:-1][long], self.offsets[1:][long] - length)

    def _covered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(self.sums) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, last + 1, -1)
        return np.cumsum(edges)[: len(self.sums) - 1] > 0

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def rolling(self) -> np.ndarray:
        """Hashes of the `HASHED` bytes from each place on."""
        place = np.arange(max(0, len(self.data) - HASHED + 1))
        return self.digests(place, place + HASHED)

    def phrases(self, reach: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last string and trigger of each phrase, for the strings `among` the places.

        Triggers are sought in the first `reach` (a power of two) places of a string.
        """
        least = self.rolling()
        least = least >> _PLACE << _PLACE | np.arange(len(least), dtype=np.uint64)
        step = 1
        while step < reach:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        among = among[: len(least)]
        edges = np.flatnonzero((least[1:] != least[:-1]) | (among[1:] != among[:-1]))
        starts, lasts = np.append(0, edges + 1), np.append(edges, len(least) - 1)
        own = among[starts] if len(least) else np.zeros(len(starts), bool)
        starts, lasts = starts[own], lasts[own]
        return starts, lasts, (least[starts] & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)

    def cores(self, triggers: np.ndarray, reach: int) -> np.ndarray:
        """Digests of what all strings of a phrase hold: the `size - reach + 1` bytes from its trigger on."""
        return self.digests(triggers, np.minimum(triggers + self.size - reach + 1, len(self.data)))

    def searched(self, reach: int) -> np.ndarray:
        """The places with all that decides on their trigger ahead, in the same text."""
        return self.fitting(reach + HASHED - 1)

    def repeatable(self, recurring: np.ndarray, reach: int) -> np.ndarray:
        """The places of strings that may repeat, given the marks of all cores that recur.

        A string cannot repeat if it holds a core that occurs once, together with all that
        made its trigger one. (Otherwise the trigger may be none where the string repeats.)
        """
        starts, lasts, triggers = self.phrases(reach, self.searched(reach))
        once = ~marked(recurring, self.cores(triggers, reach))
        first = np.maximum(triggers - reach + 1, starts - self.size + reach + HASHED - 1)
        return self.fitting(self.size) & ~self._covered(np.maximum(first, 0)[once], lasts[once])


def pieces(column: pa.Array, size: int, kind: type[Piece] = Piece) -> Iterator[tuple[int, int, np.ndarray, Piece]]:
    """The column's texts in pieces that hold every string once: first row, place in its text, text offsets, piece."""
    for row, data, offsets in texts(column):
        if len(data) <= PIECE_BYTES:
            yield row, 0, offsets, kind(data, offsets, size)
        else:
            for start in range(0, len(data) - size + 1, PIECE_BYTES):
                part = data[start : start + PIECE_BYTES + size - 1]
                yield row, start, np.array([0, len(part)]), kind(part, np.array([0, len(part)]), size)


def repeated_strings(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `start` and `end` of parts that consist of strings standing earlier in the corpus.

    Texts count as UTF-8 bytes, in ascending order of their ids. A byte is in a part if any
    string of `size` bytes that covers it also starts earlier, in a document with a smaller
    id or further ahead in the same one; strings never cross documents. Parts of a document
    may overlap. Ids are unique integers; null texts are empty; other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    reach = 1 << (size // 3).bit_length()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    told = docs.select("id", F.unhex(F.sha2("text", 256)).alias("sha"), F.octet_length("text").cast("long").alias("end"))
    same = told.groupBy("sha").agg(F.min("id").alias("first")).checkpoint()
    copies = told.where(F.col("end") >= size).join(same, "sha").where("id > first").select("id", F.lit(0).cast("long").alias("start"), "end")
    docs = docs.select("id", F.xxhash64("id").alias("mark"), "text")
    share = spark.sparkContext.broadcast
    fresh = share(sized_mark(same.select(F.xxhash64("first"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            new = marked(fresh.value, batch.column("mark").to_numpy())  # a copy of an earlier text need not be parsed
            batch = batch.filter(pa.array(new))
            for row, place, offsets, piece in pieces(batch.column("text"), size):
                yield batch, row, place, offsets, piece

    def list_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, piece in read(batches):
            core, n = np.unique(piece.cores(piece.phrases(reach, piece.searched(reach))[2], reach), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(n)], ["core", "n"])

    seen = docs.mapInArrow(list_cores, "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1").select("core").checkpoint()
    recurring = share(sized_mark(seen))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Phrases of all strings that may repeat: documents' ids, places there, codes of both, first and last strings, cores; the piece."""
        for batch, row, place, offsets, piece in read(batches):
            starts, lasts, triggers = piece.phrases(reach, piece.repeatable(recurring.value, reach))
            if len(starts):
                text = np.searchsorted(offsets, starts, "right") - 1
                at = starts - offsets[text] + place
                code = mix(batch.column("mark").to_numpy()[text + row].view(np.uint64) + at.astype(np.uint64))
                yield batch.column("id").take(pa.array(text + row)), at, code, starts, lasts, piece.cores(triggers, reach), piece

    def list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, at, code, starts, lasts, core, piece in parse(batches):
            digest = piece.digests(starts, lasts + size)
            columns = [ids, pa.array(at), pa.array(at + lasts - starts + size), *(pa.array(c.view(np.int64)) for c in (code, core, digest))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "code", "core", "digest"])

    path = scratch_path(spark, "phrases")
    docs.mapInArrow(list_phrases, "id long, start long, end long, code long, core long, digest long").write.parquet(path)
    phrases = spark.read.parquet(path)
    dictionary = phrases.groupBy("core", "digest").agg(F.min(F.struct("id", "start", "code")).alias("first"), F.count("*").alias("n")).checkpoint()
    place = F.struct("id", "start")
    whole = (
        phrases.join(dictionary.where("n > 1").select("core", "digest", F.struct("first.id", "first.start").alias("first")), ["core", "digest"])
        .where(place > F.col("first")).select("id", "start", "end")
    )

    sharing = dictionary.groupBy("core").agg(F.count("*").alias("phrases")).where("phrases > 1").checkpoint()
    unsettled = dictionary.join(sharing, "core").select("first.code").checkpoint()
    to_sort, common = share(sized_mark(unsettled)), share(sized_mark(sharing.where(F.col("phrases") > COMMON).select("core")))

    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases that differ but share their core, with their bytes; a string a row, with its digest, where very many do."""
        names = ["id", "start", "key", "phrase"]
        for ids, at, code, starts, lasts, core, piece in parse(batches):
            own = marked(to_sort.value, code)
            many = marked(common.value, core)
            few = np.flatnonzero(own & ~many)
            bytes_of = [piece.data[a:z].tobytes() for a, z in zip(starts[few], lasts[few] + size, strict=True)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(few)), pa.array(at[few]), pa.array(core[few].view(np.int64)), pa.array(bytes_of, pa.binary())], names)
            many = np.flatnonzero(own & many)
            n = (lasts - starts + 1)[many]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            string = np.repeat(starts[many], n) + nth
            digest = piece.digests(string, string + size).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(many, n))), pa.array(np.repeat(at[many], n) + nth), pa.array(digest), pa.nulls(len(nth), pa.binary())], names)

    path = scratch_path(spark, "suffixes")
    docs.mapInArrow(list_suffixes, "id long, start long, key long, phrase binary").write.parquet(path)
    suffixes = spark.read.parquet(path)
    for bitmap in (fresh, recurring, to_sort, common):
        bitmap.destroy()  # all texts are read, and the joins to come need the driver's memory
    few, many = suffixes.where("phrase is not null"), suffixes.where("phrase is null")
    groups = 1 + few.count() // PHRASES_AT_ONCE
    ordered = few.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(lambda t: _later_strings(t, size), "id long, start long, end long")
    firsts = many.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    single = many.join(firsts, "key").where(place > F.col("first")).select("id", "start", (F.col("start") + size).alias("end"))
    return copies.union(whole).union(ordered).union(single).select(F.col("id").alias(id_col), "start", "end")


def _later_strings(phrases: pa.Table, size: int) -> pa.Table:
    """Sorts all strings of `size` bytes in the phrases and returns those that equal one that stands earlier."""
    phrases = phrases.combine_chunks()
    owner, at = (phrases[c].to_numpy() for c in ("id", "start"))
    texts = phrases["phrase"].to_pylist()
    length = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    n = length - size + 1
    phrase = np.repeat(np.arange(len(n)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    string = np.repeat(np.cumsum(length) - length, n) + nth
    eight = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | data[i : i + len(eight)]
    parts = [eight[string + i] for i in (*range(0, size - 8, 8), size - 8)]
    owner, at = owner[phrase], at[phrase] + nth
    order = np.lexsort((at, owner, *parts[::-1]))
    same = np.ones(max(0, len(order) - 1), bool)
    for part in parts:
        same &= part[order[1:]] == part[order[:-1]]
    later = order[1:][same]
    return pa.table({"id": owner[later], "start": at[later], "end": at[later] + size})


def cut_parts(docs: DataFrame, parts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `n_bytes`, `n_removed`, `n_spans` and `kept` of every document, without the bytes in its `parts`.

    `n_spans` counts the runs of removed bytes and `kept` is what is left, which may begin or
    end inside a character. Null texts are empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    listed = parts.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("parts"))
    listed = listed.select(id_col, F.col("parts.start").alias("starts"), F.col("parts.end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                data = (text.as_py() or "").encode()
                if not starts.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                first, last = starts.values.to_numpy(), np.maximum.accumulate(ends.values.to_numpy())
                new = np.append(True, first[1:] > last[:-1])
                first, last = first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]
                kept = b"".join(data[a:z] for a, z in zip(np.append(0, last), np.append(first, len(data)), strict=True))
                rows.append((len(data), len(data) - len(kept), len(first), kept))
            if not rows:
                continue
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select(id_col, text_col).join(listed, id_col, "left").mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
