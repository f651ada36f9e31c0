"""Per-student attributes taken from survey answers and attached to attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import decimal_value, null_tokens, starts_with_digit
from stepwise.session import settled


def survey_answers(survey: DataFrame, question: str, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survey rows answering one question (exact selection match)."""
    return survey.where(F.col(cfg.cols.selection) == question)


def last_answer(df: DataFrame, key: str, value: str, order: str, name: str) -> DataFrame:
    """Each key's value on the row with the greatest `order`, even when that value is null.

    A single aggregate with map-side partial aggregation, so a student with many
    answers never gathers them in one place.
    """
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(name))


def sex_lookup(survey: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per student of the sex question: the answer with the greatest src_row."""
    c = cfg.cols
    answers = survey_answers(survey, cfg.values.sex_question, cfg)
    answers = answers.select(c.student, c.src_row, null_tokens(c.input, cfg.null_tokens).alias(c.input))
    return last_answer(answers, c.student, c.input, c.src_row, "sex")


def age_answers(survey: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every accepted age answer: its first character is a decimal digit of any script.

    `age` is the whole answer read as a decimal number (digits of any script count
    by their value, so '015' and '１５' are 15); it is null when the rest of the
    answer is not a number, as in '16 years'. Repeated answers all stay.
    """
    c = cfg.cols
    answers = survey_answers(survey, cfg.values.age_question, cfg)
    answers = answers.where(starts_with_digit(c.input))
    return answers.select(
        c.src_row,
        c.student,
        F.col(c.input).alias("age_text"),
        decimal_value(c.input).alias("age"),
    )


def attach_attribute(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Many-to-one left join; rows without a match (or with a null key) get nulls.

    The lookup has one row per key and is computed at once, so that a key with very many
    rows can be split (see `settled`). Adaptive execution broadcasts a small lookup.
    """
    return df.join(settled(lookup), on=key, how="left")


def attach_answers(
    df: DataFrame, answers: DataFrame, key: str, duplicates: str = "keep", attributes: DataFrame | None = None
) -> DataFrame:
    """Left join that adds every answer of the key: `duplicates='keep'` repeats rows per answer.

    `duplicates='last'` keeps only the answer with the greatest `age_src_row`, so no
    row is repeated. `answers` must hold `key`, `age_src_row` and the answer columns. They are
    computed at once, so that their size is known and the wide rows stay where they are if it is small.
    `attributes`, with one row per key, are joined to the answers first, so that the wide rows move once for both.
    """
    if duplicates == "last":
        value_cols = [x for x in answers.columns if x not in (key, "age_src_row")]
        answers = answers.groupBy(key).agg(
            F.max("age_src_row").alias("age_src_row"),
            *[F.max_by(F.col(x), F.col("age_src_row")).alias(x) for x in value_cols],
        )
    elif duplicates != "keep":
        raise ValueError("duplicates must be 'keep' or 'last'")
    if attributes is not None:
        answers = answers.join(attributes, on=key, how="full")
    return df.join(settled(answers), on=key, how="left")
