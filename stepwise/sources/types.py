"""Column types of a text export, inferred from all of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"^\s*[+-]?[0-9]+\s*$"
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TRUTH = r"(?i)^\s*(true|false)\s*$"


def infer_types(log: DataFrame) -> DataFrame:
    """`column_name`, `data_type`, `present` and `not_numeric` of each column of texts.

    The type is the first of boolean, bigint, double and string that every present
    value fits, so one odd value anywhere makes a column text. Null is missing. One
    pass over the rows gives a single row of counts, which is then turned into rows.
    """

    def kind(name: str) -> Column:
        """0 for true or false, 1 for a whole number, 2 for another number, 3 for other texts."""
        value = F.col(f"`{name}`")
        whole = value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()
        other = F.when(value.rlike(TRUTH), 0).when(value.isNotNull(), 3)
        return F.when(whole, 1).when(value.rlike(NUMBER), 2).otherwise(other)

    columns = range(len(log.columns))
    kinds = log.select(*[kind(name).alias(f"k{i}") for i, name in enumerate(log.columns)])
    counts = kinds.agg(*[
        e for i in columns for e in (
            F.count(f"k{i}").alias(f"present{i}"), F.min(f"k{i}").alias(f"least{i}"), F.max(f"k{i}").alias(f"most{i}"),
            F.count_if(F.col(f"k{i}").isin(0, 3)).alias(f"texts{i}"),
        )
    ])
    found = [
        F.struct(
            F.lit(log.columns[i]).alias("column_name"),
            F.when(F.col(f"most{i}") == 0, "boolean")
            .when((F.col(f"least{i}") > 0) & (F.col(f"most{i}") == 1), "bigint")
            .when((F.col(f"least{i}") > 0) & (F.col(f"most{i}") == 2), "double")
            .otherwise("string").alias("data_type"),
            F.col(f"present{i}").alias("present"), F.col(f"texts{i}").alias("not_numeric"),
        )
        for i in columns
    ]
    return counts.select(F.inline(F.array(*found)))


def with_types(log: DataFrame, types: dict[str, str]) -> DataFrame:
    """The log with each text column read as the type that `types` names for it."""
    return log.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if types[c] != "string" else F.col(f"`{c}`") for c in log.columns])
