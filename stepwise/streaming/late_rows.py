"""Flagging late rows as the log arrives.

A row is late when its event time is earlier than the latest event time among
the same student's rows with a smaller export row. Rows arrive in export-row
order, so each student needs only a small state: the largest export row seen,
the latest time among rows before it, and the latest time on that row itself
(repeated rows share an export row and must not count for each other, even when
the copies arrive in different batches). `applyInPandasWithState` keeps that
state per student in the checkpointed state store; each batch's rows of one
student are handled together in one pandas call.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import present
from stepwise.operators.quality import event_timestamp

OUTPUT_SCHEMA = (
    "export_row bigint, transaction_id string, anon_student_id string, event_time string, latest_before timestamp_ntz"
)
STATE_SCHEMA = "last_row bigint, before_last timestamp_ntz, at_last timestamp_ntz"


def _latest(a, b):
    """The later of two times; a missing time is ignored."""
    if a is None or pd.isna(a):
        return b
    if b is None or pd.isna(b):
        return a
    return max(a, b)


def _flag(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    last_row, before_last, at_last = state.get if state.exists else (None, None, None)
    per_row = rows.groupby("export_row", sort=True)["ts"].max()
    prior: dict[int, object] = {}
    rest = per_row
    if last_row is not None and int(per_row.index[0]) == last_row:
        # More copies of the row seen last: judged against rows before it only.
        prior[last_row] = before_last
        at_last = _latest(at_last, per_row.iloc[0])
        rest = per_row.iloc[1:]
    if len(rest):
        carry = _latest(before_last, at_last)
        running = rest.cummax().shift(1)
        for r, run in zip(rest.index, running):
            prior[int(r)] = _latest(carry, run)
        before_last = prior[int(rest.index[-1])]
        at_last = rest.iloc[-1]
        last_row = int(rest.index[-1])
    rows["latest_before"] = pd.to_datetime(rows["export_row"].map(prior))
    flagged = rows[rows["latest_before"].notna() & (rows["ts"] < rows["latest_before"])]
    state.update(
        (
            last_row,
            None if before_last is None or pd.isna(before_last) else pd.Timestamp(before_last).to_pydatetime(),
            None if at_last is None or pd.isna(at_last) else pd.Timestamp(at_last).to_pydatetime(),
        )
    )
    yield flagged[["export_row", "transaction_id", "anon_student_id", "event_time", "latest_before"]]


def late_rows(stream: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """The streaming DataFrame of flagged rows (each flagged once, never unflagged)."""
    c = cfg.cols
    t = F.col(c.event_time)
    ts = event_timestamp(t)
    rows = stream.where(present(c.student, cfg.null_tokens) & ts.isNotNull()).select(
        F.col(c.export_row).alias("export_row"),
        F.col(c.transaction).alias("transaction_id"),
        F.col(c.student).alias("anon_student_id"),
        t.alias("event_time"),
        ts.alias("ts"),
    )
    # Ship the per-student function by value, so Python workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy("anon_student_id").applyInPandasWithState(
        _flag, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_late_rows(
    stream: DataFrame, path: str, checkpoint: str, cfg: PrepConfig = DEFAULT_CONFIG, available_now: bool = True,
    name: str = "late_rows",
) -> StreamingQuery:
    writer = (
        late_rows(stream, cfg)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
