"""Cleaning: from the raw transaction log to labelled, gradable attempts.

The order of the steps is part of their meaning: survey answers are set aside
after the exclusion and label filters but before the hint and button filters, so
a survey answer without a label is lost while hint requests in the survey stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, DROP_CATEGORIES, HINT_DETAIL, KEEP_CATEGORIES, ColumnPolicy, PrepConfig
from stepwise.functions import recode_values
from stepwise.operators.columns import drop_columns, nullify_tokens, rename_columns, require_columns
from stepwise.operators.filters import (
    drop_control_events,
    drop_hint_requests,
    drop_unlabelled,
    exclude_ids,
    route_rows,
)


@dataclass(frozen=True)
class CleanedLog:
    """The cleaned attempts and the survey answers set aside while cleaning."""

    cleaned: DataFrame
    survey: DataFrame


def load_policy(spark: SparkSession, path: str | None) -> ColumnPolicy:
    """Read a column policy table (column_name, category, position); one row per column.

    The policy is metadata with one row per export column, so it is collected to
    plan the projection. Without a path the built-in policy is used.
    """
    if path is None:
        return ColumnPolicy.default()
    rows = spark.read.parquet(path).select("column_name", "category", "position").distinct().collect()
    return ColumnPolicy.from_rows([(r[0], r[1], int(r[2])) for r in rows])


def cleaned_columns(policy: ColumnPolicy, cfg: PrepConfig = DEFAULT_CONFIG) -> list[str]:
    """Column order of the cleaned table: src_row, kept columns (renamed), outcome last."""
    c = cfg.cols
    renames = {c.duration: c.step_duration, c.event_time: c.time}
    kept = [renames.get(n, n) for n in policy.of(*KEEP_CATEGORIES) if n != c.outcome]
    return [c.src_row, *kept, c.outcome]


def survey_columns(policy: ColumnPolicy, cfg: PrepConfig = DEFAULT_CONFIG) -> list[str]:
    """The cleaned columns plus the hint-detail columns the survey keeps."""
    return [*cleaned_columns(policy, cfg), *policy.of(HINT_DETAIL)]


def clean_log(
    raw: DataFrame,
    excluded: DataFrame,
    policy: ColumnPolicy | None = None,
    cfg: PrepConfig = DEFAULT_CONFIG,
    excluded_id: str = "transaction_id",
    keep_hints: bool = False,
) -> CleanedLog:
    """Clean a raw log and set its labelled survey answers aside.

    Steps, in order: drop the policy's empty, constant, uninformative, sparse and
    leakage columns (after copying the export row number to `src_row`); remove
    excluded transactions; rename the duration and tutor event time; keep labelled
    rows; route survey rows aside; drop hint requests and then the hint columns;
    drop button presses; merge old problem names; put the label last. Filters
    compare the export text, where a null token never equals a compared value,
    so no filter drops a row for a missing value; tokens are nulled afterwards.
    With `keep_hints`, hint requests stay among the attempts, with the hint columns.
    """
    c, v = cfg.cols, cfg.values
    policy = policy or ColumnPolicy.default()
    require_columns(raw, policy.columns)
    df = raw.withColumn(c.src_row, F.col(c.export_row).cast("bigint"))
    df = drop_columns(df, policy.of(*DROP_CATEGORIES))
    # Row filters compare the export text (null tokens are never equal to the
    # compared values), so they reach the parquet scan; tokens become nulls after.
    df = exclude_ids(df, c.transaction, excluded, excluded_id)
    df = rename_columns(df, {c.duration: c.step_duration, c.event_time: c.time})
    df = drop_unlabelled(df, c.outcome, cfg.null_tokens)
    survey, rest = route_rows(df, c.problem, v.survey_problem)
    if not keep_hints:
        rest = drop_columns(drop_hint_requests(rest, c.response_type, v.hint_request), policy.of(HINT_DETAIL))
    rest = drop_control_events(rest, c.selection, v.control_selections)
    rest = nullify_tokens(rest, [n for n in rest.columns if n != c.src_row], cfg.null_tokens)
    rest = rest.withColumn(c.problem, recode_values(c.problem, v.problem_recodes))
    survey = nullify_tokens(survey, [n for n in survey.columns if n != c.src_row], cfg.null_tokens)
    cleaned = rest.select(*(survey_columns if keep_hints else cleaned_columns)(policy, cfg))
    return CleanedLog(cleaned=cleaned, survey=survey.select(*survey_columns(policy, cfg)))
