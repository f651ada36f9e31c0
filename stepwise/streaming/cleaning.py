"""Cleaning a log that keeps growing, with Structured Streaming.

Cleaning is row-local apart from the anti join with the exclusion list, which is
a stream-static join, so the batch cleaning plan runs unchanged on a stream.
Each output is an append-only parquet sink with its own checkpoint, which gives
exactly-once output across stops and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stepwise.config import DEFAULT_CONFIG, ColumnPolicy, PrepConfig
from stepwise.plans.cleaning import clean_log


@dataclass(frozen=True)
class CleaningStreams:
    cleaned: StreamingQuery
    survey: StreamingQuery


def start_clean_log(
    stream: DataFrame,
    excluded: DataFrame,
    cleaned_path: str,
    survey_path: str,
    checkpoint_root: str,
    policy: ColumnPolicy | None = None,
    cfg: PrepConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    name: str = "clean_log",
) -> CleaningStreams:
    """Start two streams: cleaned attempts appended to `cleaned_path`, survey answers to `survey_path`.

    Progress is kept under `checkpoint_root`; restarting with the same paths
    resumes where the last run stopped. `available_now` processes what has
    arrived and stops; otherwise the streams keep running.
    """
    log = clean_log(stream, excluded, policy, cfg)

    def start(df: DataFrame, path: str, tag: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{tag}")
            .queryName(f"{name}_{tag}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return CleaningStreams(cleaned=start(log.cleaned, cleaned_path, "cleaned"), survey=start(log.survey, survey_path, "survey"))
