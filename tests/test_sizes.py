"""Tables are stored small, and only what is asked for is worked out."""

import pytest
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators.attributes import attach_answers
from stepwise.operators.repeats import once_each
from stepwise.plans import engineering
from stepwise.session import settled
from stepwise.sources.export import read_csv, write_csv


def test_written_texts_take_less_room_than_they_are_long(spark, tmp_path):
    df = spark.range(5000).select("id", F.lit(' a "quoted", spaced\nanswer ').alias("answer"))
    write_csv(df, str(tmp_path / "out"))
    assert sum(f.stat().st_size for f in (tmp_path / "out").glob("part-*")) < 5000 * 27 / 3
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_repeated_keys_count_once(spark):
    df = spark.createDataFrame([(3, "a", "x"), (1, "a", None), (2, "b", "y"), (5, None, "z"), (4, None, "z"), (2, "b", "y")], "n int, k string, v string")
    assert sorted(map(tuple, once_each(df, "k").collect())) == [(1, "a", None), (2, "b", "y"), (4, None, "z")]


def test_attempts_are_joined_once_for_sex_and_ages(spark, sf001):
    log = jobs._log(spark, sf001)
    attempts = settled(log.cleaned, "attempts")
    plan = engineering.add_demographics(attempts, log.survey)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_attributes_and_answers_need_not_have_the_same_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5), ("a", 6)], "k string, n int")
    ages = spark.createDataFrame([("a", 10, 15), ("a", 10, 15), ("b", 11, 16), ("e", 12, 17)], "k string, age_src_row int, age int")
    sexes = spark.createDataFrame([("a", "F"), ("c", "M"), ("b", None)], "k string, sex string")
    got = attach_answers(rows, ages, "k", attributes=sexes).select("n", "age", "sex")
    want = rows.join(ages, "k", "left").join(sexes, "k", "left").select("n", "age", "sex")
    assert got.count() == 8
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
