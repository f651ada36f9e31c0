"""Row filters of the cleaning step.

Text comparisons are exact (case- and space-sensitive). Where a filter removes
rows *equal* to a value, rows with a missing value are kept, as the cleaning
rules require; Spark's plain `!=` would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import NULL_TOKENS
from stepwise.functions import not_equal_keep_null, not_in_keep_null, present, starts_with_digit


def exclude_ids(df: DataFrame, key: str, ids: DataFrame, id_col: str | None = None) -> DataFrame:
    """Remove rows whose `key` equals any id of `ids` (an anti join).

    Ids listed twice or matching nothing have no other effect, and rows with a
    null key are kept. The id list is shuffled with the log unless adaptive
    execution finds it small enough at run time to broadcast.
    """
    id_col = id_col or key
    right = ids.select(F.col(id_col).alias("__excluded_id")).where(F.col("__excluded_id").isNotNull())
    return df.join(right, F.col(key) == F.col("__excluded_id"), "left_anti")


def drop_unlabelled(df: DataFrame, label: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Keep rows whose label is present (not null and not a null token)."""
    return df.where(present(label, tokens))


def route_rows(df: DataFrame, column: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those equal to `value` and the rest; nulls go to the rest."""
    hit = F.col(column).eqNullSafe(F.lit(value))
    return df.where(hit), df.where(~hit)


def drop_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Remove rows equal to `value`, keeping nulls."""
    return df.where(not_equal_keep_null(column, value))


def drop_values(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Remove rows equal to any of `values`, keeping nulls."""
    return df.where(not_in_keep_null(column, values))


def drop_hint_requests(df: DataFrame, column: str = "student_response_type", value: str = "HINT_REQUEST") -> DataFrame:
    return drop_value(df, column, value)


def drop_control_events(
    df: DataFrame, column: str = "selection", values: tuple[str, ...] = ("dorminButton1", "done")
) -> DataFrame:
    return drop_values(df, column, values)


def keep_value(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.where(F.col(column) == value)


def keep_leading_digit(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value starts with a decimal digit of any script."""
    return df.where(starts_with_digit(column))


def keep_members(df: DataFrame, key: str, members: DataFrame, member_col: str | None = None) -> DataFrame:
    """Keep rows whose `key` is listed in `members` (a semi join; repeats add nothing)."""
    member_col = member_col or key
    right = members.select(F.col(member_col).alias("__member"))
    return df.join(right, F.col(key) == F.col("__member"), "left_semi")
