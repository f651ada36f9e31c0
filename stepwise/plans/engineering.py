"""Feature engineering: time, demographics, running features and step order.

Input is the cleaned table and the survey answers set aside by cleaning. The
result has one row per cleaned attempt and accepted age answer of its student
(or one row with a null age), minus attempts without a session.

Plan shape: the survey gives a per-student sex lookup (one aggregate) and the
accepted age answers, joined to the attempts as one table; the running features and
the step order then run on a single exchange of the attempts on (student, date,
hour) through the chunked sequence operator (`stepwise.operators.running`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import (
    checked,
    classify_step,
    duration_decimal,
    encode_label,
    parse_date,
    parse_time,
    split_timestamp,
    step_number,
    truncate_time,
)
from stepwise.operators.attributes import age_answers, attach_answers, attach_attribute, sex_lookup
from stepwise.operators.repeats import once_each
from stepwise.operators.running import chunked_sequence
from stepwise.operators.sequences import (
    TIEBREAK,
    event_order,
    keys_present,
    with_tiebreak,
)

LABEL = "__label"
DURATION = "__duration"


def with_event_time(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, on_invalid: str | None = None) -> DataFrame:
    """Add `new_date` (date token as a date) and `new_time` ('HH:MM:00' of the time token)."""
    on_invalid = on_invalid or cfg.on_invalid
    t = cfg.cols.time
    date_token, time_token = split_timestamp(t)
    parsed = df.withColumns({"__date": parse_date(date_token), "__time": parse_time(truncate_time(time_token))})
    valid = F.col("__date").isNotNull() & F.col("__time").isNotNull()
    return parsed.withColumns(
        {
            "new_date": checked(F.col("__date"), valid, "unreadable event time", F.col(t), on_invalid),
            "new_time": checked(F.col("__time"), valid, "unreadable event time", F.col(t), on_invalid),
        }
    ).drop("__date", "__time")


def with_numbers(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, on_invalid: str | None = None) -> DataFrame:
    """Add the exact decimal duration and the 0/1 label, stopping on unreadable values."""
    on_invalid = on_invalid or cfg.on_invalid
    c, v = cfg.cols, cfg.values
    parsed = df.withColumns(
        {
            "__dur": duration_decimal(c.step_duration, cfg.duration_scale),
            "__lab": encode_label(c.outcome, v.correct, v.incorrect),
        }
    )
    dur_ok = F.col(c.step_duration).isNull() | F.col("__dur").isNotNull()
    return parsed.withColumns(
        {
            DURATION: checked(F.col("__dur"), dur_ok, "unreadable duration", F.col(c.step_duration), on_invalid),
            LABEL: checked(F.col("__lab"), F.col("__lab").isNotNull(), "unknown outcome", F.col(c.outcome), on_invalid),
        }
    ).drop("__dur", "__lab")


def add_demographics(
    attempts: DataFrame, survey: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, duplicates: str = "keep"
) -> DataFrame:
    """Attach `sex` (last answer) and `age` (one copy per accepted answer, or the last one).

    Adds `age_src_row`, the export row of the age answer, which orders the copies.
    Sex is one aggregate over the survey (one row per student); ages are the
    accepted answer rows themselves, joined one-to-many, so no student's answers
    are ever gathered into one list. The two are joined to each other first: that
    lookup is small next to the attempts, which move once, or not at all when
    adaptive execution can broadcast it.
    """
    c = cfg.cols
    sexes = sex_lookup(survey, cfg).where(F.col(c.student).isNotNull())
    df = attach_answers(attempts, _ages(survey, cfg), c.student, duplicates, sexes)
    return with_tiebreak(df.select(*attempts.columns, "sex", "age_src_row", "age"))


def attach_sex(attempts: DataFrame, survey: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    c = cfg.cols
    return attach_attribute(attempts, sex_lookup(survey, cfg).where(F.col(c.student).isNotNull()), c.student)


def add_ages(
    attempts: DataFrame, survey: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, duplicates: str = "keep"
) -> DataFrame:
    """The attempts with `age_src_row`, `age` and the tiebreak that the ordered features need."""
    df = attach_answers(attempts, _ages(survey, cfg), cfg.cols.student, duplicates)
    return with_tiebreak(df.select(*attempts.columns, "age_src_row", "age"))


def _ages(survey: DataFrame, cfg: PrepConfig) -> DataFrame:
    c = cfg.cols
    return (
        age_answers(survey, cfg)
        .where(F.col(c.student).isNotNull())
        .select(c.student, F.col(c.src_row).alias("age_src_row"), "age")
    )


def _sequence(df: DataFrame, cfg: PrepConfig, step_group: list[str] | None = None) -> DataFrame:
    """Chunked running sums of duration, label, labelled rows and rows per student and
    per student-session, and the previous step number in `step_group` if one is given."""
    c = cfg.cols
    values = {
        "dur": F.col(DURATION),
        "lab": F.col(LABEL),
        "nlab": F.when(F.col(LABEL).isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "n": F.lit(1),
    }
    last = F.struct(
        F.col("new_time").isNull(), F.col("new_time"), F.col(c.src_row),
        F.col("age_src_row").isNull(), F.col("age_src_row"), F.col(TIEBREAK),
    )
    previous = ("previous_step", F.col("step_number"), step_group) if step_group else None
    df = df.withColumn("__hour", F.substr(F.col("new_time"), F.lit(1), F.lit(2)))
    out = chunked_sequence(
        df,
        {"s": [c.student], "p": [c.student, c.session]},
        values,
        ["new_date", "__hour"],
        event_order(cfg),
        last,
        previous,
    )
    return out.drop("__hour")


def _running_columns(include_current: bool, cfg: PrepConfig) -> dict[str, Column]:
    c = cfg.cols
    has_student = keys_present(c.student)
    has_session = keys_present(c.student, c.session)
    dur = F.col(DURATION)
    own_lab = F.coalesce(F.col(LABEL), F.lit(0))
    own_n = F.when(F.col(LABEL).isNotNull(), F.lit(1)).otherwise(F.lit(0))

    def share(prefix: str) -> Column:
        lab, n = F.col(f"{prefix}_lab"), F.col(f"{prefix}_nlab")
        if not include_current:
            lab, n = lab - own_lab, n - own_n
        return F.when(n > 0, lab / n)

    return {
        "problem_duration": F.when(has_session & dur.isNotNull(), F.col("p_dur").cast("double")),
        "total_duration": F.when(has_student & dur.isNotNull(), F.col("s_dur").cast("double")),
        "problem_pc": F.when(has_session, share("p")),
        "total_pc": F.when(has_student, share("s")),
    }


_SUMS = [f"{lvl}_{v}" for lvl in ("s", "p") for v in ("dur", "lab", "nlab", "n")]


def add_running_features(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, include_current: bool = True) -> DataFrame:
    """Running duration and share correct per student and per student-session.

    Durations sum as exact decimals and are null on rows whose own duration is
    missing. With `include_current=True` the shares include the row itself (so
    they reveal its label); `False` uses only earlier rows and is null on a
    group's first row. A missing student gets nulls; a missing session gets null
    session features. The sums are chunked running totals, so one very active
    student is still spread over many tasks.
    """
    return _sequence(df, cfg).withColumns(_running_columns(include_current, cfg)).drop(*_SUMS)


def earlier_shares(cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """`problem_pc` and `total_pc` of each log row from earlier log rows only.

    A row counts once, however often it was exported and whatever ages its student
    gave, so no copy of an attempt reveals the label of another.
    """
    c = cfg.cols
    rows = once_each(cleaned.select(c.src_row, c.student, c.session, c.time, c.step_duration, c.outcome), c.src_row)
    rows = prepare_attempts(rows, cfg)
    rows = with_tiebreak(rows.withColumn("age_src_row", F.lit(None).cast("bigint")))
    return add_running_features(rows, cfg, include_current=False).select(c.src_row, "problem_pc", "total_pc")


def running_counts(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running count of correct attempts and 1-based attempt number, per session and student."""
    c = cfg.cols
    has_student = keys_present(c.student)
    has_session = keys_present(c.student, c.session)
    out = _sequence(df, cfg).withColumns(
        {
            "problem_correct": F.when(has_session, F.col("p_lab").cast("bigint")),
            "total_correct": F.when(has_student, F.col("s_lab").cast("bigint")),
            "problem_count": F.when(has_session, F.col("p_n").cast("bigint")),
            "total_count": F.when(has_student, F.col("s_n").cast("bigint")),
        }
    )
    return out.drop(*_SUMS)


def with_step_number(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, on_invalid: str | None = None) -> DataFrame:
    """Add `step_number`, the integer after the first marker of the selection.

    Only rows with a session need one (the others leave the engineered table), so
    only those stop the job when the selection has no step number.
    """
    on_invalid = on_invalid or cfg.on_invalid
    c = cfg.cols
    value, valid = step_number(c.selection, cfg.values.step_marker)
    valid = valid | F.col(c.session).isNull()
    return df.withColumn(
        "step_number",
        F.when(
            F.col(c.session).isNotNull(),
            checked(value, valid, "no step number in selection", F.col(c.selection), on_invalid),
        ),
    )


def add_step_order(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, on_invalid: str | None = None) -> DataFrame:
    """Drop attempts without a session and label the rest First/Same/Next/Skip Ahead/Skip Back.

    Each row is compared with the previous row of the same session id, ordered by
    student (missing last) and time, so students sharing a session id share one
    sequence. The previous step comes from the chunked sequence operator, so it
    runs on the student exchange and a very long session is not one task.
    """
    df = with_step_number(df, cfg, on_invalid)
    df = _sequence(df, cfg, [cfg.cols.session]).drop(*_SUMS)
    return _classify(df, cfg)


def _classify(df: DataFrame, cfg: PrepConfig) -> DataFrame:
    c = cfg.cols
    df = df.where(F.col(c.session).isNotNull())
    df = df.withColumn("step_delta", (F.col("step_number") - F.col("previous_step")).cast("int"))
    return df.withColumn("step_order", classify_step("step_delta"))


def engineered_columns(cleaned_cols: list[str], cfg: PrepConfig = DEFAULT_CONFIG) -> list[str]:
    c = cfg.cols
    base = [x for x in cleaned_cols if x not in (c.time, c.outcome)]
    derived = [
        "new_date", "new_time", "sex", "age", "problem_duration", "total_duration",
        "problem_pc", "total_pc", "step_order",
    ]
    return [*base, *derived, c.outcome]


def prepare_attempts(cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG, on_invalid: str | None = None) -> DataFrame:
    """Cleaned attempts with event time, exact duration and 0/1 label added."""
    return with_numbers(with_event_time(cleaned, cfg, on_invalid), cfg, on_invalid)


def engineer_features(
    cleaned: DataFrame,
    survey: DataFrame,
    cfg: PrepConfig = DEFAULT_CONFIG,
    duplicates: str = "keep",
    include_current: bool = True,
    keep_internal: bool = False,
    on_invalid: str | None = None,
    steps_per_student: bool = False,
) -> DataFrame:
    """The engineered table (see the module docstring), unsorted.

    `duplicates='last'` takes age from the student's last accepted answer so no
    attempt is repeated; `include_current=False` gives leak-free shares. With
    `keep_internal` the result also carries `age_src_row` and the step columns.
    With `steps_per_student`, students who share a session id are not compared.
    """
    c = cfg.cols
    cleaned_cols = cleaned.columns
    df = prepare_attempts(cleaned, cfg, on_invalid)
    df = add_demographics(df, survey, cfg, duplicates)
    df = with_step_number(df, cfg, on_invalid)
    df = _sequence(df, cfg, [c.student, c.session] if steps_per_student else [c.session])
    df = _classify(df.withColumns(_running_columns(include_current, cfg)).drop(*_SUMS), cfg)
    df = df.withColumn(c.step_duration, F.col(DURATION).cast("double"))
    cols = engineered_columns(cleaned_cols, cfg)
    if keep_internal:
        cols = [*cols[:-1], "age_src_row", "step_number", "previous_step", "step_delta", LABEL, TIEBREAK, cols[-1]]
    return df.select(*cols)


def sort_engineered(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sort for writing: student (byte order, missing last), date, time, export row, age answer row."""
    c = cfg.cols
    order = [F.col(c.student).asc_nulls_last(), *event_order(cfg)]
    return df.orderBy(*order)
