"""Running totals and previous-row values that stay parallel when one group is huge.

A plain running window puts each group (a student, a session) in one task, so a
student with a third of all rows would be processed by one task. Here each
group's ordered rows are cut into chunks that follow the order (for attempts:
the date and hour, which lead the ordering), and

    running total of a row = (total of the group's earlier chunks)
                             + (running total inside its chunk)
    previous value of a row = previous row inside its chunk, or, for a chunk's
                              first row, the last value of the chunk before it.

The earlier-chunk totals and last values come from one chunk table with a row per
level, group and chunk, so a window over it holds one student's or one session's
chunks and never all sessions of a student. They enter the data as extra head rows
at the start of each chunk, so every per-chunk window runs on a single exchange of
the rows on (student, chunk) and no join is needed.
The grouping levels (student; student and session) and the previous-row
sequence (session id, students in order) all cluster on keys that include
(student, chunk), so they share that exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KIND, LEVEL = "__kind", "__level"
# Head rows sort before the rows of their chunk.
HEAD, ROW = 0, 1


def chunked_sequence(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    values: Mapping[str, Column],
    chunk: Sequence[str],
    order: Sequence[Column],
    last_key: Column,
    previous: tuple[str, Column, Sequence[str]] | None = None,
) -> DataFrame:
    """Add running sums `<level>_<value>` and, optionally, a previous-row value.

    `levels` maps a prefix to group keys, coarsest first; each level's keys
    extend the previous level's. `chunk` names columns that cut a group into
    consecutive runs of `order`, and `last_key` is a sortable struct that is
    largest for a chunk's last row in `order`. Sums include the current row;
    nulls add nothing.

    `previous=(name, value, group)` adds `name`: `value` on the previous row of
    the sequence that partitions by `group` and orders by the first level's keys
    (ascending, nulls last), then `chunk`, then `order`; null on a sequence's first
    row. `group` must be among the finest level's keys; rows whose last group key is
    null are in no sequence.
    """
    names = list(levels)
    common = list(levels[names[0]])
    finest = list(levels[names[-1]])
    before: list[str] = []
    for keys in levels.values():
        if list(keys[: len(before)]) != before:
            raise ValueError("each level's keys must extend the previous level's keys")
        before = list(keys)
    chunk_order = [F.col(c).asc_nulls_last() for c in chunk]

    tagged = df.withColumns({f"__v_{v}": e for v, e in values.items()})
    aggs = [F.sum(f"__v_{v}").alias(f"__t_{v}") for v in values]
    if previous is not None:
        name, value, group = previous
        if not set(group) <= set(finest):
            raise ValueError("the previous-row group must be among the finest level's keys")
        tagged = tagged.withColumns({"__pv": value, "__pk": last_key})
        aggs.append(F.max_by(F.col("__pv"), F.col("__pk")).alias("__last"))
    # Each chunk total counts for every level; a level's rows have nulls for the keys it lacks.
    depth = {k: min(i for i, keys in enumerate(levels.values()) if k in keys) for k in finest}
    finest_level = F.col(LEVEL) == len(levels) - 1
    chunks = (
        tagged.groupBy(*finest, *chunk).agg(*aggs)
        .withColumn(LEVEL, F.explode(F.array(*[F.lit(i) for i in range(len(levels))])))
        .withColumns({k: F.when(F.col(LEVEL) >= depth[k], F.col(k)) for k in finest})
        .groupBy(LEVEL, *finest, *chunk)
        .agg(*[F.sum(f"__t_{v}").alias(f"__t_{v}") for v in values], *[F.first("__last").alias("__last")] * (previous is not None))
    )
    earlier = Window.partitionBy(LEVEL, *finest).orderBy(*chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns({f"__t_{v}": F.sum(f"__t_{v}").over(earlier) for v in values})
    heads = {f"__{lvl}_{v}": F.when(F.col(LEVEL) == i, F.col(f"__t_{v}")) for i, lvl in enumerate(names) for v in values}
    if previous is not None:
        name, value, group = previous
        grouped = F.col(group[-1]).isNotNull()
        sequence = [*[F.col(k).asc_nulls_last() for k in common], *chunk_order]
        # Chunks without a group have no sequence; the student keeps them apart.
        apart = [F.when(~grouped, F.col(k)) for k in common]
        prior_chunk = F.lag("__last").over(Window.partitionBy(LEVEL, *group, *apart).orderBy(*sequence))
        chunks = chunks.withColumn("__pv", F.when(finest_level & grouped, prior_chunk))
        heads["__pv"] = F.col("__pv")

    real = tagged.withColumns(
        {KIND: F.lit(ROW), **{f"__{lvl}_{v}": F.col(f"__v_{v}") for lvl in levels for v in values}}
    )
    head_rows = chunks.select(*finest, *chunk, F.lit(HEAD).alias(KIND), *[e.alias(n) for n, e in heads.items()])
    rows = real.unionByName(head_rows, allowMissingColumns=True).repartition(*common, *chunk)
    within = [F.col(KIND).asc(), *order]
    features = {
        f"{lvl}_{v}": F.sum(f"__{lvl}_{v}").over(
            Window.partitionBy(*keys, *chunk).orderBy(*within).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for lvl, keys in levels.items()
        for v in values
    }
    if previous is not None:
        name, value, group = previous
        features[name] = F.lag("__pv").over(Window.partitionBy(*group, *common, *chunk).orderBy(*within))
    out = rows.withColumns(features).where(F.col(KIND) == ROW)
    temp = [KIND, "__pv", "__pk", *[f"__v_{v}" for v in values], *[f"__{lvl}_{v}" for lvl in levels for v in values]]
    return out.drop(*[t for t in temp if t in out.columns])
