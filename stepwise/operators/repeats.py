"""Counting rows that were exported several times once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import settled


def once_each(df: DataFrame, key: str) -> DataFrame:
    """Each `key` with one row: of several, the least by its columns in their order. Missing keys count as one.

    Only keys that repeat need their rows brought together. They are found by a digest, which
    at worst names a few others too, so the rest of a wide table is neither sorted nor moved.
    """
    digest = F.xxhash64(key)
    several = df.groupBy(digest.alias("__digest")).agg(F.count("*").alias("n")).where("n > 1").select("__digest")
    several = settled(several, "repeated-keys")
    marked = df.withColumn("__digest", digest)
    alone = marked.join(several, "__digest", "left_anti").select(*df.columns)
    repeated = marked.join(several, "__digest", "left_semi").select(F.struct(*df.columns).alias("row"))
    return alone.union(repeated.groupBy(F.col("row")[key]).agg(F.min("row").alias("row")).select("row.*"))
