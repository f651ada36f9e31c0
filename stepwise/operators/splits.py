"""Dataset splits by student: assignment, validation and membership.

Rows are split by student, never by row, so no student's history leaks from the
training data into the validation or test data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.functions import hash_bucket
from stepwise.session import settled

SPLITS: tuple[str, ...] = ("dev", "cv", "test")
LISTED = "__splits"


def assign_groups(
    keys: DataFrame,
    key: str,
    seed: str = "2025",
    weights: tuple[tuple[str, int], ...] = (("dev", 20), ("cv", 70), ("test", 10)),
    source: str | None = None,
) -> DataFrame:
    """Add `bucket` (0-99, from an md5 of '<seed>:<source key>') and `split` by cumulative weights.

    `source` names the column hashed (default `key`); hashing a group id instead of
    the student id keeps whole groups together. The weights must add up to 100.
    """
    if sum(w for _, w in weights) != 100:
        raise ValueError("split weights must add up to 100")
    source = source or key
    bucket = hash_bucket(source, seed, 100)
    split = None
    upper = 0
    for name, w in weights:
        upper += w
        split = F.when(F.col("bucket") < upper, F.lit(name)) if split is None else split.when(
            F.col("bucket") < upper, F.lit(name)
        )
    return keys.withColumn("bucket", bucket).withColumn("split", split)


def roster_issues(roster: DataFrame, log_students: DataFrame, cleaned_students: DataFrame, key: str) -> DataFrame:
    """Problems of a split roster, one row per (student, issue).

    'multiple_splits': listed under two or more splits; 'repeated': a (student,
    split) pair listed more than once; 'not_in_log': no log row has the id;
    'unlisted': the student has cleaned rows but no roster row. `splits` lists the
    student's distinct splits, sorted and joined with ','.
    """
    per_student = roster.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set("split")), ",").alias("splits"),
        F.count_distinct("split").alias("__n_splits"),
    )
    repeated = (
        roster.groupBy(key, "split").count().where(F.col("count") > 1).select(key).distinct()
        .withColumn("issue", F.lit("repeated"))
    )
    multiple = per_student.where(F.col("__n_splits") >= 2).select(key, F.lit("multiple_splits").alias("issue"))
    known = log_students.select(key).where(F.col(key).isNotNull()).distinct()
    not_in_log = per_student.join(known, key, "left_anti").select(key, F.lit("not_in_log").alias("issue"))
    listed = roster.select(key).distinct()
    unlisted = (
        cleaned_students.select(key).where(F.col(key).isNotNull()).distinct()
        .join(listed, key, "left_anti")
        .select(key, F.lit("unlisted").alias("issue"))
    )
    issues = multiple.unionByName(repeated).unionByName(not_in_log)
    with_splits = issues.join(per_student.select(key, "splits"), key, "left")
    return with_splits.unionByName(unlisted.withColumn("splits", F.lit(""))).select(key, "issue", "splits")


def split_membership(df: DataFrame, roster: DataFrame, key: str) -> DataFrame:
    """Rows joined to every distinct split their student is listed under (column `split`).

    A student listed twice in one split gets one copy; a student listed under two
    splits is in both; unlisted or missing students are in none.
    """
    listed = roster.select(F.col(key), F.col("split")).where(F.col(key).isNotNull()).distinct()
    return df.join(listed, key, "inner")


def rows_of_split(df: DataFrame, roster: DataFrame, key: str, split: str) -> DataFrame:
    """Rows whose student the roster lists under `split` (a semi join; repeats add nothing)."""
    members = roster.where(F.col("split") == split).select(F.col(key).alias("__member"))
    return df.join(members, F.col(key) == F.col("__member"), "left_semi")


def with_splits(df: DataFrame, roster: DataFrame, key: str) -> DataFrame:
    """Add `__splits`, in which bit n says that the roster lists the row's student under `SPLITS[n]`.

    The roster is joined once, so a table can be stored with it and each split taken by a filter.
    """
    bit = F.coalesce(*[F.when(F.col("split") == name, F.lit(1 << n)) for n, name in enumerate(SPLITS)])
    students = roster.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__member")).agg(F.bit_or(bit).alias(LISTED))
    joined = df.join(settled(students, "roster"), F.col(key) == F.col("__member"), "left")
    return joined.select(*df.columns, F.coalesce(LISTED, F.lit(0)).alias(LISTED))


def take_split(df: DataFrame, split: str) -> DataFrame:
    """The rows of one split of a table from `with_splits`."""
    return df.where(F.col(LISTED).bitwiseAND(1 << SPLITS.index(split)) != 0).drop(LISTED)


def write_partitioned_by_split(df: DataFrame, roster: DataFrame, key: str, path: str) -> None:
    """Write `df` joined to the roster as parquet partitioned by `split`.

    A row is written once under each split its student is listed in. Only the
    split partitions present in this write are replaced (dynamic partition
    overwrite); other partitions of the table stay. Each task writes its own
    files per split, so a large split never funnels through one task.
    """
    (
        split_membership(df, roster, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("split")
        .parquet(path)
    )
