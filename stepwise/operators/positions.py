"""Global 1-based positions in a sort order, computed without a single-task window.

The rows are range-partitioned on the sort key and sorted inside each
partition; each row's index inside its partition comes from
`monotonically_increasing_id` (partition index in the upper bits, row index in
the lower 33). After a reliable checkpoint fixes that layout, per-partition row
counts (one small row per partition) give each partition's offset, which is
broadcast back. The broadcast side has exactly one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import checkpoint_dir

_LOW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name`: the row's 1-based position after sorting by `order`.

    Rows tied on every order column take consecutive positions in an arbitrary
    order, so `order` should end with a unique key where that matters.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    local = F.col("__mid") - F.shiftleft(part, _LOW_BITS)
    counts = laid_out.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    return (
        laid_out.join(F.broadcast(offsets), part == F.col("__part"))
        .withColumn(name, (F.col("__offset") + local + 1).cast("bigint"))
        .drop("__mid", "__part", "__offset")
    )
