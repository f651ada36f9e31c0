"""Column expressions on small made-up values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from stepwise.functions import (
    classify_step,
    decimal_value,
    decode_label,
    encode_label,
    hash_bucket,
    parse_date,
    parse_time,
    split_timestamp,
    starts_with_digit,
    step_number,
    truncate_time,
)
from stepwise.sources.export import repair_header_names


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()[0]


@pytest.mark.parametrize(
    "text,want",
    [("10:05:59.123", "10:05"), ("10:05:59:123", "10:05:59"), ("1005", "1005"), ("10:05", "10")],
)
def test_truncate_time(spark, text, want):
    assert one(spark, text, truncate_time) == want


@pytest.mark.parametrize(
    "text,want",
    [("9:5", "09:05:00"), ("10:05", "10:05:00"), ("10:05:07", "10:05:07"), ("25:00", None), ("ab", None), (None, None)],
)
def test_parse_time(spark, text, want):
    assert one(spark, text, parse_time) == want


@pytest.mark.parametrize("text,ok", [("2025-09-01", True), ("2025-9-1", False), ("2025-02-30", False), ("x", False)])
def test_parse_date(spark, text, ok):
    assert (one(spark, text, parse_date) is not None) == ok


def test_split_timestamp_ignores_later_tokens(spark):
    df = spark.createDataFrame([("2020-03-01 09:00:09 UTC",), ("2020-03-01T09:00",), (None,)], "v string")
    d, t = split_timestamp("v")
    assert [tuple(r) for r in df.select(d, t).collect()] == [("2020-03-01", "09:00:09"), (None, None), (None, None)]


@pytest.mark.parametrize(
    "sel,value,valid",
    [
        ("dorminComboBox12", 12, True),
        ("aBox1Box2", None, False),
        ("dorminComboBox", None, False),
        ("radio1", None, False),
        (None, None, True),
        ("dorminComboBox１２", 12, True),
    ],
)
def test_step_number(spark, sel, value, valid):
    df = spark.createDataFrame([(sel,)], "v string")
    v, ok = step_number("v")
    assert tuple(df.select(v, ok).first()) == (value, valid)


@pytest.mark.parametrize(
    "answer,accepted,value",
    [
        ("15", True, 15.0),
        ("14.5", True, 14.5),
        ("015", True, 15.0),
        ("１５", True, 15.0),
        (" 16", False, None),
        ("fifteen", False, None),
        ("-5", False, None),
        ("16 years", True, None),
    ],
)
def test_age_answers(spark, answer, accepted, value):
    assert one(spark, answer, starts_with_digit) == accepted
    if accepted:
        assert one(spark, answer, decimal_value) == value


@pytest.mark.parametrize("delta,kind", [(None, "First"), (0, "Same"), (1, "Next"), (3, "Skip Ahead"), (-2, "Skip Back")])
def test_classify_step(spark, delta, kind):
    assert one(spark, delta, classify_step, "v int") == kind


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("CORRECT",), ("INCORRECT",), ("HINT",)], "v string")
    out = df.select(encode_label("v").alias("l")).select("l", decode_label("l").alias("back")).collect()
    assert [tuple(r) for r in out] == [(1, "CORRECT"), (0, "INCORRECT"), (None, None)]


def test_hash_bucket_matches_python_md5(spark):
    import hashlib

    ids = ["Stu_1", "Test_abc", "Stu_é"]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = [r[0] for r in df.select(hash_bucket("v", "2025")).collect()]
    want = [int(hashlib.md5(f"2025:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_repair_header_names():
    assert repair_header_names(["A", "Action", "Action", "", "B", "Action"]) == [
        "A", "Action", "Action.1", "Unnamed: 3", "B", "Action.2",
    ]


def test_engineered_durations_keep_every_digit(spark):
    from stepwise.plans.engineering import DURATION, with_numbers

    rows = spark.createDataFrame([("0.1234567", "CORRECT"), ("12345678901.5", "CORRECT"), (None, "INCORRECT")], "step_duration string, outcome string")
    numbers = with_numbers(rows).select(F.col(DURATION).cast("double")).collect()
    assert [r[0] for r in numbers] == [0.1234567, 12345678901.5, None]
    total = with_numbers(rows).agg(F.sum(DURATION).cast("double")).first()[0]
    assert total == 12345678901.6234567
