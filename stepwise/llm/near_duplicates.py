"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact. Shingles have one global order, rare ones first. How frequent a
shingle is follows from two tables of fixed size that count the words and the
shingles of all documents: it is at least what its words suggest, and more where
its own counter stands out, as that of a passage in many documents does.

1. Documents with equal sets are one class from the start.
2. Two linked sets share a shingle among the first few of each (how many follows
   from the similarity). The smallest document of each such shingle is its hub,
   and a set goes once to each of its hubs, to the places of its own size and the
   next. So linked sets meet at a hub, without a row for each pair.
3. Sets at a hub whose short parity bitmaps rule out every partner leave.
4. The others stand in a prefix tree, common shingles first. Each set walks
   the tree once, counts shared shingles along shared paths, and leaves subtrees
   whose sizes or remaining lengths rule a link out. Large hubs are dealt out as
   pairs of blocks.
5. Links that join two parts of a hub's sets are enough to find all classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.marks import mark, marked
from stepwise.llm.words import mix, texts, words
from stepwise.operators.graph import connected_components
from stepwise.session import checkpoint_dir, ship_package

COUNTERS = 1 << 18
BLOCK_SETS = 2_000
BLOCK_SHINGLES = 400_000


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int, percent: int, id_col: str = "doc_id", text_col: str = "text",
    counters: int = COUNTERS, block_sets: int = BLOCK_SETS, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """`id_col`, `n_shingles` and `component_id` (smallest id reachable by links) of every document.

    Words are what white space separates, A-Z as a-z. Documents link when
    100 * intersection >= percent * union of their shingle sets. Null texts, empty
    ones and those without words have no shingles and link with nothing. Ids are
    unique integers; other columns of `docs` are not read. `counters` sets the size
    of the frequency table; `block_sets` and `block_shingles` set how much of a large
    hub a task compares with as much again. None of these changes the result.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = frequencies(docs, shingle_words, counters)
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    signed = docs.mapInArrow(
        _signatures(shingle_words, percent, shared),
        "id long, n long, set_a long, set_b long, head array<long>, parity binary",
    )
    key = ["set_a", "set_b", "n"]
    sets = (
        signed.where("n > 0").groupBy(*key)
        .agg(F.min("id").alias("first_id"), F.first("head").alias("head"), F.first("parity").alias("parity"))
        .checkpoint()
    )
    hubs = (
        sets.select("first_id", F.explode("head").alias("shingle"))
        .groupBy("shingle").agg(F.min("first_id").alias("hub"), F.count("*").alias("c")).where("c > 1").drop("c").checkpoint()
    )
    common = docs.sparkSession.sparkContext.broadcast(mark(hubs.select("shingle")))
    heads = sets.select("first_id", "n", "head").mapInArrow(_marked_heads(common), "first_id long, n long, shingle long")
    met = heads.join(hubs, "shingle").select("hub", "first_id", "n").distinct()
    band = F.floor(F.log("n") / (math.log(100 / percent) * (1 + 1e-9)))
    met = met.select("hub", "first_id", "n", F.posexplode(F.array(band, band + 1)).alias("next", "band")).checkpoint()
    place = ["hub", "band"]
    blocks = (
        met.groupBy(*place)
        .agg(
            F.ceil(F.greatest(F.count("*") / block_sets, F.sum("n") / block_shingles)).cast("int").alias("blocks"),
            F.count("*").alias("c"),
            F.min("next").alias("next"),
        )
        .where("c > 1 and next = 0").drop("c", "next").checkpoint()  # so that the sets of a large hub can be dealt out in the join
    )
    own, other = F.pmod(F.xxhash64("first_id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    part = [*place, "i", "j"]
    dealt = (
        met.drop("next").join(blocks, place).select(*place, "first_id", "n", own.alias("own"), other.alias("other"))
        .select(*place, "first_id", "n", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets.select("first_id", "parity"), "first_id")
    )
    possible = dealt.groupBy(*part).applyInPandas(
        lambda rows: _possible(rows, percent), "hub long, band long, i long, j long, first_id long"
    ).checkpoint()
    id_key = F.xxhash64("id").alias("key")
    wanted = docs.sparkSession.sparkContext.broadcast(mark(possible.select(F.xxhash64("first_id"))))
    full = docs.select("id", "text", id_key).mapInArrow(
        _ordered_sets(shingle_words, shared, wanted), "first_id long, shingles array<long>"
    )
    links = (
        possible.join(full, "first_id").groupBy(*part)
        .applyInPandas(lambda rows: _tree_links(rows, percent), "a long, b long")
    )
    found = connected_components(links)
    classes = sets.join(found, F.col("first_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.select("id", *key).join(classes, key, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


@dataclass(frozen=True)
class Frequencies:
    """Counts of words and of shingles by counter; a counter is shared by all keys that end in the same bits."""

    words: np.ndarray
    shingles: np.ndarray

    def order(self, words: np.ndarray, shingles: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """An estimate of how often each shingle occurs; equal for equal shingles."""
        share = self.words / max(1, self.words.sum())
        of_word = share[_counter(words, len(share))]
        expected = np.full(len(at), float(self.shingles.sum()))
        for i in range(int(length.max(initial=0))):
            expected *= np.where(length > i, of_word[np.minimum(at + i, len(words) - 1)], 1.0)
        usual = self.shingles.mean()
        surplus = self.shingles[_counter(shingles, len(share))] - usual - 4 * np.sqrt(usual)
        return np.maximum(expected, surplus)


def frequencies(docs: DataFrame, size: int, counters: int = COUNTERS) -> Frequencies:
    """Counts over all documents, in `counters` counters each (a power of two)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * counters, np.int64)
        for batch in batches:
            for _, data, offsets in texts(batch.column("text")):
                found = words(data, offsets)
                total[:counters] += np.bincount(_counter(found.keys, counters), minlength=counters)
                total[counters:] += np.bincount(_counter(found.shingles(size)[0], counters), minlength=counters)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    summed = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    rows = summed.toArrow()  # not a Python object for each counter, which would take the driver hundreds of MB
    counts = np.zeros(2 * counters, np.int64)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return Frequencies(counts[:counters], counts[counters:])


def _counter(keys: np.ndarray, counters: int) -> np.ndarray:
    return (keys & np.uint64(counters - 1)).astype(np.int64)


def _sets(column: pa.Array, size: int, counts: Frequencies) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of the column's texts in pieces, each set in the global order."""
    for row, data, offsets in texts(column):
        found = words(data, offsets)
        shingles, first, at, length = found.shingles(size)
        order = counts.order(found.keys, shingles, at, length)
        sets = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            distinct, where = np.unique(shingles[a:b], return_index=True)
            sets.append(distinct[np.argsort(order[a:b][where], kind="stable")])
        yield row, sets


def _signatures(size: int, percent: int, shared) -> Callable:
    """Of each document: its set's size, two sums that identify the set, and the shingles by which it finds others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for row, sets in _sets(batch.column("text"), size, shared.value):
                heads = [s[: len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
                sums = [[int(mix(s ^ np.uint64(salt)).sum()) if len(s) else 0 for s in sets] for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums),
                        _lists(heads),
                        pa.array([_parity(s) for s in sets]),
                    ],
                    ["id", "n", "set_a", "set_b", "head", "parity"],
                )

    return run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _marked_heads(common) -> Callable:
    """A row for each shingle of a head that another head may have as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, owner = batch.column("head").flatten(), pc.list_parent_indices(batch.column("head"))
            keep = pa.array(marked(common.value, shingles.to_numpy()))
            owner = owner.filter(keep)
            rest = [batch.column(c).take(owner) for c in ("first_id", "n")]
            yield pa.RecordBatch.from_arrays([*rest, shingles.filter(keep)], ["first_id", "n", "shingle"])

    return run


def _parity(shingles: np.ndarray) -> bytes:
    """For each of about twice as many buckets as there are shingles, whether it holds an odd number of them."""
    buckets = max(512, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(np.bincount(_counter(shingles, buckets), minlength=buckets) & 1).tobytes()


def _folded(parity: bytes, size: int) -> np.ndarray:
    """The parity for a smaller number of buckets."""
    out = np.frombuffer(parity, np.uint64)
    while out.nbytes > size:
        out = out[: len(out) // 2] ^ out[len(out) // 2 :]
    return out


def _possible(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a hub that may link with another one there.

    Where the parities of two sets differ, some shingle is in one set only, so their
    number bounds the intersection from above.
    """
    size = min(map(len, rows["parity"]))
    parity = np.stack([_folded(p, size) for p in rows["parity"]])
    n = rows["n"].to_numpy()
    keep = np.zeros(len(rows), bool)
    for i in range(len(rows)):
        if not keep[i]:
            differ = np.bitwise_count(parity ^ parity[i]).sum(axis=1, dtype=np.int64)
            both = n + n[i]
            fits = (100 + percent) * (both - differ) >= 2 * percent * both
            fits[i] = False
            keep[i] = fits.any()
            keep |= fits
    return rows.loc[keep, ["hub", "band", "i", "j", "first_id"]]


def _ordered_sets(size: int, shared, wanted) -> Callable:
    """The whole sets, common shingles first, of the documents that may have a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked(wanted.value, batch.column("key").to_numpy())))
            for row, sets in _sets(batch.column("text"), size, shared.value):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(sets)), _lists([s[::-1] for s in sets])], ["first_id", "shingles"]
                )

    return run


class _Node:
    """A run of shingles that all sets below share; `ends` has the documents whose set ends here."""

    __slots__ = ("run", "depth", "children", "ends", "least", "most", "joined")


def _tree(ids: list[int], sets: list[list[int]]) -> tuple[_Node, list[_Node]]:
    """The prefix tree of sorted `sets`: its root, and all nodes with parents before children."""
    root, nodes = _Node(), []
    todo = [(root, 0, len(sets), 0)]
    while todo:
        node, start, end, depth = todo.pop()
        nodes.append(node)
        shared = len(commonprefix([sets[start], sets[end - 1]]))
        node.run, node.depth = frozenset(sets[start][depth:shared]), shared
        node.least, node.most = min(map(len, sets[start:end])), max(map(len, sets[start:end]))
        done = start
        while done < end and len(sets[done]) == shared:
            done += 1
        node.ends, node.children = ids[start:done], []
        while done < end:
            after = done
            while after < end and sets[after][shared] == sets[done][shared]:
                after += 1
            node.children.append(_Node())
            todo.append((node.children[-1], done, after, shared))
            done = after
        node.joined = node.ends[0] if len(node.ends) == 1 and not node.children else None
    return root, nodes


def _tree_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets of one hub, left out where both documents are joined already."""
    pairs = sorted(zip(rows["shingles"].map(lambda s: s.tolist()), rows["first_id"], strict=True))
    sets, ids = [p[0] for p in pairs], [int(p[1]) for p in pairs]
    root, nodes = _tree(ids, sets)
    parent = {i: i for i in ids}

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def note_joined() -> None:
        """`joined` is a document of the subtree if all its documents are joined, else None."""
        for node in reversed(nodes):
            below = [*node.ends, *(child.joined for child in node.children)]
            node.joined = below[0] if None not in below and len({top(i) for i in below}) == 1 else None

    links: list[tuple[int, int]] = []
    noted = 0
    for done, (own, shingles) in enumerate(zip(ids, sets, strict=True)):
        if done % 32 == 0 and len(links) > noted:
            note_joined()
            noted = len(links)
        mine, size = set(shingles), len(shingles)
        stack = [(root, 0)]
        while stack:
            node, shared = stack.pop()
            if node.joined is not None and top(node.joined) == top(own):
                continue
            if 100 * node.most < percent * size or percent * node.least > 100 * size:
                continue
            shared += len(mine & node.run)
            most = shared + min(size - shared, node.most - node.depth)
            if (100 + percent) * most < percent * (size + node.least):
                continue
            for other in node.ends:
                if (100 + percent) * shared >= percent * (size + node.depth) and top(own) != top(other):
                    parent[top(own)] = top(other)
                    links.append((own, other))
            stack += [(child, shared) for child in node.children]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
