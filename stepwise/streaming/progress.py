"""Live per-student totals over cleaned attempts.

A streaming aggregation keeps one state row per student (attempts, correct
answers, exact duration sum, latest event time). In update mode each micro-batch
emits only the students it changed; they are appended to a parquet table tagged
with the batch id, and the current totals are each student's row from the
latest batch. A replayed batch rewrites identical rows, so readers see the same
totals. The state lives in the checkpoint, so a restart resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import duration_decimal


def student_totals(cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per present student: attempts, correct, total_duration (exact sum), accuracy, last_event."""
    c = cfg.cols
    dur = duration_decimal(c.step_duration, cfg.duration_scale)
    return (
        cleaned.where(F.col(c.student).isNotNull())
        .groupBy(c.student)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(F.when(F.col(c.outcome) == cfg.values.correct, 1).otherwise(0)).alias("correct"),
            F.sum(dur).alias("__duration"),
            F.max(c.time).alias("last_event"),
        )
        .select(
            c.student,
            F.col("attempts").cast("bigint"),
            F.col("correct").cast("bigint"),
            F.col("__duration").cast("double").alias("total_duration"),
            (F.col("correct") / F.col("attempts")).alias("accuracy"),
            "last_event",
        )
    )


def start_student_progress(
    cleaned_stream: DataFrame,
    path: str,
    checkpoint: str,
    cfg: PrepConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    name: str = "student_progress",
) -> StreamingQuery:
    """Maintain per-student totals of a stream of cleaned attempts under `path`."""
    totals = student_totals(cleaned_stream, cfg)

    def append(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_student_progress(spark: SparkSession, path: str, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current totals: each student's row from the latest batch that changed it."""
    c = cfg.cols
    cols = ["attempts", "correct", "total_duration", "accuracy", "last_event"]
    latest = spark.read.parquet(path).groupBy(c.student).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("s")
    )
    return latest.select(c.student, *[F.col(f"s.{x}").alias(x) for x in cols])
