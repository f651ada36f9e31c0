"""Ordered, per-group features: running sums, counts and shares, and the previous step.

Every frame is an explicit ROWS frame ending at the current row (or the row
before it), so rows tied on the order columns are never merged, and every
ordering ends with unique row identifiers so results do not depend on how the
data was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig


TIEBREAK = "__seq"


def with_tiebreak(df: DataFrame) -> DataFrame:
    """Add a unique row id that orders rows tied on every order column.

    Tied rows are exact repeats (a row exported twice, joined to a repeated
    answer), so any order between them is right, but every window must use the
    same one so that the features of one copy stay together. The id is computed
    once, before the first exchange, and carried through all windows.
    """
    return df.withColumn(TIEBREAK, F.monotonically_increasing_id())


def event_order(cfg: PrepConfig = DEFAULT_CONFIG) -> list[Column]:
    """Chronological order of attempts: date, minute, export row, the age answer's row, then the tiebreak."""
    c = cfg.cols
    return [
        F.col("new_date").asc_nulls_last(),
        F.col("new_time").asc_nulls_last(),
        F.col(c.src_row).asc_nulls_last(),
        F.col("age_src_row").asc_nulls_last(),
        F.col(TIEBREAK).asc(),
    ]



def running_window(keys: Sequence[str], order: Sequence[Column], include_current: bool = True) -> Window:
    end = Window.currentRow if include_current else -1
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: str | Column, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """Sum of `value` over the group's rows up to and including this one (nulls add nothing)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(running_window(keys, order))




def previous_value(value: str | Column, keys: Sequence[str], order: Sequence[Column]) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.lag(v, 1).over(Window.partitionBy(*keys).orderBy(*order))


def keys_present(*keys: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
