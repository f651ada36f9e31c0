"""Summaries over the cleaned and engineered tables.

All are grouped aggregates with map-side partial aggregation; approximate
versions use mergeable sketches so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import duration_seconds, parse_date, parse_time, split_timestamp, truncate_time


def session_summary(engineered: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (student, session): attempts, summed duration, share correct and first date."""
    c = cfg.cols
    return engineered.groupBy(c.student, c.session).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.sum(F.col(c.step_duration).cast(f"decimal(38,{cfg.duration_scale})")).cast("double").alias("duration"),
        F.avg(F.when(F.col(c.outcome) == cfg.values.correct, 1.0).otherwise(0.0)).alias("accuracy"),
        F.min("new_date").alias("first_date"),
    )


def step_order_counts(engineered: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (problem, step order): rows and distinct present students."""
    c = cfg.cols
    return engineered.groupBy(c.problem, "step_order").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(c.student).cast("bigint").alias("students"),
    )


def demographic_accuracy(engineered: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per reported (sex, age): attempts, correct attempts, share correct and students."""
    c = cfg.cols
    correct = F.when(F.col(c.outcome) == cfg.values.correct, 1).otherwise(0)
    return (
        engineered.groupBy("sex", "age")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.sum(correct).cast("bigint").alias("correct"),
            F.count_distinct(c.student).cast("bigint").alias("students"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("attempts"))
        .select("sex", "age", "attempts", "correct", "accuracy", "students")
    )


def approx_duration_quantiles(
    cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, accuracy: int = 10000
) -> DataFrame:
    """Per problem: exact count of readable durations and approximate p50, p90, p99.

    `percentile_approx` returns actual values of the group with rank error at most
    rows / `accuracy`, from a mergeable sketch built per partition.
    """
    c = cfg.cols
    dur = duration_seconds(c.step_duration)
    rows = cleaned.select(c.problem, dur.alias("__d")).where(F.col("__d").isNotNull())
    q = F.percentile_approx("__d", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(c.problem).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("__q")).select(
        c.problem,
        "rows",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_students_per_problem(cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """Per problem: exact row count and a HyperLogLog++ estimate of distinct students."""
    c = cfg.cols
    return cleaned.groupBy(c.problem).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(c.student, rsd).cast("bigint").alias("students"),
    )


def age_fanout_report(cleaned: DataFrame, ages: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students with two or more accepted age answers, and how many engineered copies they cause."""
    c = cfg.cols
    answers = (
        ages.where(F.col(c.student).isNotNull())
        .groupBy(c.student)
        .agg(F.count(F.lit(1)).alias("accepted_answers"))
        .where(F.col("accepted_answers") >= 2)
    )
    attempts = cleaned.where(F.col(c.student).isNotNull()).groupBy(c.student).agg(F.count(F.lit(1)).alias("attempts"))
    out = answers.join(attempts, c.student, "left").fillna(0, ["attempts"])
    return out.select(
        c.student,
        F.col("accepted_answers").cast("bigint"),
        F.col("attempts").cast("bigint"),
        (F.col("attempts") * F.col("accepted_answers")).cast("bigint").alias("engineered_copies"),
    )


def split_summary(cleaned: DataFrame, engineered: DataFrame, roster: DataFrame, key: str, splits=("dev", "cv", "test")) -> DataFrame:
    """Per split: students with cleaned rows, cleaned rows and engineered rows of those students."""
    listed = roster.select(key, "split").where(F.col("split").isin(list(splits))).distinct()
    cleaned_per_student = cleaned.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
    engineered_per_student = engineered.groupBy(key).agg(F.count(F.lit(1)).alias("__e"))
    per = (
        listed.join(cleaned_per_student, key, "inner")
        .join(engineered_per_student, key, "left")
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("students"),
            F.sum("__c").cast("bigint").alias("cleaned_rows"),
            F.coalesce(F.sum("__e"), F.lit(0)).cast("bigint").alias("engineered_rows"),
        )
    )
    all_splits = cleaned.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return F.broadcast(all_splits).join(per, "split", "left").select(
        "split",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("cleaned_rows", F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.coalesce("engineered_rows", F.lit(0)).cast("bigint").alias("engineered_rows"),
    )


def chunk_sizes(cleaned: DataFrame, ages: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Engineered rows, age copies included, of each student, date and hour.

    Dates and hours that cannot be read are null and form groups like any other.
    Attempts are counted before the ages are joined, so no attempt is copied.
    """
    c = cfg.cols
    date_token, time_token = split_timestamp(c.time)
    hour = F.substr(parse_time(truncate_time(time_token)), F.lit(1), F.lit(2)).cast("int")
    attempts = cleaned.groupBy(c.student, parse_date(date_token).alias("new_date"), hour.alias("hour")).agg(F.count("*").alias("n"))
    copies = ages.where(F.col(c.student).isNotNull()).groupBy(c.student).agg(F.count("*").alias("copies"))
    rows = F.col("n") * F.coalesce("copies", F.lit(1))
    return attempts.join(copies, c.student, "left").select(c.student, "new_date", "hour", rows.alias("rows"))
