"""Tables for learning analyses: attempts per step, and the wrong answers given there."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import duration_seconds
from stepwise.operators.repeats import once_each
from stepwise.plans.engineering import with_event_time


def _step_rows(log: DataFrame, columns: list[str], cfg: PrepConfig) -> tuple[DataFrame, list[str]]:
    """Each transaction on a student's step once, with `columns`, and the names of the columns that order them."""
    c = cfg.cols
    rows = log.where(F.col(c.student).isNotNull() & F.col(c.session).isNotNull() & F.col(c.selection).isNotNull())
    rows = with_event_time(rows, cfg, on_invalid="null").withColumn("untimed", F.col("new_date").isNull())
    place = ["untimed", "new_date", "new_time", c.src_row, c.transaction]
    return once_each(rows.select(*place, c.student, c.session, c.problem, c.selection, *columns), c.transaction), place


def step_rollup(log: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per student, session and step of a cleaned log that kept its hint requests.

    Rows exported twice count once. A step's first row is the earliest by time; rows
    with unreadable times follow the others in export order. `opportunity` numbers
    the sessions in which the student met the step.
    """
    c, v = cfg.cols, cfg.values
    keys = [c.student, c.session, c.problem, c.selection]
    once, place = _step_rows(log, [c.outcome, c.time, c.step_duration], cfg)
    outcome = F.col(c.outcome)
    steps = once.groupBy(*keys).agg(
        F.min(F.struct(*place, c.outcome, c.time)).alias("first"),
        F.count_if(outcome == v.correct).alias("corrects"),
        F.count_if(outcome == v.incorrect).alias("incorrects"),
        F.count_if(outcome == v.hint).alias("hints"),
        F.sum(duration_seconds(c.step_duration)).alias(c.step_duration),
    )
    met = Window.partitionBy(c.student, c.problem, c.selection).orderBy("first")
    return steps.select(
        *keys, F.col("first")[c.outcome].alias("first_attempt"), F.col("first")[c.time].alias("first_time"),
        "corrects", "incorrects", "hints", c.step_duration, F.row_number().over(met).cast("bigint").alias("opportunity"),
    )


def hint_report(log: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per step and hint level: how often a hint was requested, and what the student did next on that step in that session.

    `log` is a cleaned log that kept its hint requests. Rows exported twice count once, in the
    order of `step_rollup`. Next comes another hint, a correct attempt, any other row or nothing.
    """
    c, v = cfg.cols, cfg.values
    rows, place = _step_rows(log, [c.outcome, c.response_type, "help_level"], cfg)
    hint = F.coalesce(F.col(c.response_type) == v.hint_request, F.lit(False))
    then = F.when(hint, "hint").when(F.col(c.outcome) == v.correct, "correct").otherwise("incorrect")
    on_step = Window.partitionBy(c.student, c.session, c.problem, c.selection).orderBy(*place)
    requests = rows.withColumn("then", F.lead(then).over(on_step)).where(hint)
    return requests.groupBy(c.problem, c.selection, "help_level").agg(
        F.count("*").alias("requests"), *(F.count_if(F.col("then") == t).alias(f"then_{t}") for t in ("hint", "correct", "incorrect")),
        F.count_if(F.col("then").isNull()).alias("then_nothing"),
    )


def plain_answer(answer: Column) -> Column:
    """The answer in one character width and lower case, without outer white space.

    Spark has no Unicode normalisation, so this runs over Arrow batches in Python.
    """

    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: normalize("NFKC", t).lower().strip(), na_action="ignore")

    return F.pandas_udf(plain, "string")(answer)


def error_report(cleaned: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wrong answers per step: how often each was given, by how many students, and its share of the step's errors.

    Rows exported twice count once. Answers are compared as `plain_answer` gives them.
    """
    c = cfg.cols
    step = [c.problem, c.selection]
    wrong = cleaned.where((F.col(c.outcome) == cfg.values.incorrect) & F.col(c.selection).isNotNull() & F.col(c.input).isNotNull())
    wrong = wrong.select(c.transaction, c.student, *step, c.input).dropDuplicates([c.transaction])
    given = wrong.groupBy(*step, c.student, c.input).agg(F.count("*").alias("n")).withColumn("answer", plain_answer(F.col(c.input)))
    per_student = given.groupBy(*step, "answer", c.student).agg(F.sum("n").alias("n"))
    answers = per_student.groupBy(*step, "answer").agg(F.sum("n").alias("errors"), F.count(c.student).alias("students"))
    of_step = F.sum("errors").over(Window.partitionBy(*step))
    return answers.select(*step, "answer", "errors", "students", (F.col("errors") / of_step).alias("share"))
