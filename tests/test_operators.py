"""Operators on small made-up tables: null handling, fan-out, grouping and positions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stepwise.operators import attributes, columns, filters, graph
from stepwise.operators.columns import MissingColumnsError
from stepwise.operators.positions import with_position
from stepwise.plans.cleaning import clean_log
from stepwise.plans.engineering import engineer_features
from tests import golden


def test_filters_keep_missing_values(spark):
    df = spark.createDataFrame(
        [(None, None, None), ("t1", "survey", "done"), ("t2", "x", "dorminComboBox1")],
        "transaction_id string, problem_name string, selection string",
    )
    ids = spark.createDataFrame([("t2",), ("t2",), ("zz",)], "transaction_id string")
    kept = filters.exclude_ids(df, "transaction_id", ids)
    assert kept.count() == 2
    survey, rest = filters.route_rows(df, "problem_name", "survey")
    assert survey.count() + rest.count() == df.count() and rest.where(F.col("problem_name").isNull()).count() == 1
    assert filters.drop_control_events(df).count() == 2


def test_drop_unknown_column_fails(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError):
        columns.drop_columns(df, ["a", "b"])


def test_last_answer_may_be_null(spark):
    survey = spark.createDataFrame(
        [(1, "S", "dorminComboBox1", "Male"), (2, "S", "dorminComboBox1", None)],
        "src_row bigint, anon_student_id string, selection string, input string",
    )
    assert attributes.sex_lookup(survey).first()["sex"] is None


def test_shared_session_compares_across_students(spark):
    extra = [
        "23,t23,A,shared,2020-03-03 10:00:00,1,articleTutor-B,ATTEMPT,dorminComboBox5,a,CORRECT",
        "24,t24,D,shared,2020-03-01 08:00:00,1,articleTutor-B,ATTEMPT,dorminComboBox6,a,CORRECT",
    ]
    log = clean_log(golden.golden_log(spark, extra), golden.excluded(spark))
    eng = engineer_features(log.cleaned, log.survey)
    got = {(r[0], r[1]) for r in eng.where(F.col("session_id") == "shared").select("transaction_id", "step_order").collect()}
    assert got == {("t23", "First"), ("t24", "Next")}


def test_unreadable_kept_values_stop_or_give_null(spark):
    extra = ["30,t30,D,d1,2020-03-01 13:05:00,.,articleTutor-B,ATTEMPT,dorminComboBox2,a,CORRECT"]
    log = clean_log(golden.golden_log(spark, extra), golden.excluded(spark))
    with pytest.raises(Exception):
        engineer_features(log.cleaned, log.survey).collect()
    eng = engineer_features(log.cleaned, log.survey, on_invalid="null")
    assert eng.where(F.col("transaction_id") == "t30").first()["step_duration"] is None


def test_positions_match_a_global_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    got = with_position(df, [F.col("k"), F.col("id")], "pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(map(tuple, got.select("k", "id", "pos").collect())) == sorted(map(tuple, want.collect()))


def test_connected_groups_match_brute_force(spark):
    edges = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"), ("e", None), ("f", "s4"), ("g", "s5"),
             ("g", "s4"), (None, "s1")]
    df = spark.createDataFrame(edges, "student string, session string")
    got = {r[0]: (r[1], r[2]) for r in graph.connected_groups(df, "student", "session").collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 2), "g": ("f", 2),
    }


def test_chunked_sequence_equals_plain_windows(spark):
    """A hot student, shared sessions, null keys and ties: chunked results equal plain windows."""
    import random

    from stepwise.operators.running import chunked_sequence
    from stepwise.operators.sequences import previous_value, running_sum

    rng = random.Random(7)
    rows = []
    for i in range(6000):
        student = "hot" if i % 3 else rng.choice(["s1", "s2", "s3", None])
        session = rng.choice(["x", "y", "z", None]) if student != "hot" else rng.choice(["x", "h1", "h2", "h3"])
        day = rng.randrange(0, 5)
        hour = rng.randrange(0, 3)
        src = rng.randrange(0, 1500)
        value = rng.choice([None, 1, 2, 3])
        step = rng.choice([None, 1, 2, 5])
        rows.append((i, student, session, day, hour, src, value, step))
    df = spark.createDataFrame(rows, "id long, student string, session string, day int, hour int, src long, v int, step int")
    order = [F.col("day").asc_nulls_last(), F.col("hour").asc_nulls_last(), F.col("src").asc_nulls_last(), F.col("id")]
    last = F.struct(F.col("hour"), F.col("src"), F.col("id"))
    got = chunked_sequence(
        df, {"s": ["student"], "p": ["student", "session"]}, {"v": F.col("v"), "n": F.lit(1)},
        ["day", "hour"], order, last, ("prev", F.col("step"), ["session"]),
    ).select("id", "s_v", "s_n", "p_v", "p_n", "prev")
    want = df.select(
        "id",
        running_sum("v", ["student"], order).alias("s_v"),
        running_sum(F.lit(1), ["student"], order).alias("s_n"),
        running_sum("v", ["student", "session"], order).alias("p_v"),
        running_sum(F.lit(1), ["student", "session"], order).alias("p_n"),
        F.when(F.col("session").isNotNull(), previous_value("step", ["session"], [F.col("student").asc_nulls_last(), *order])).alias("prev"),
    )
    got_rows = {r["id"]: tuple(r) for r in got.collect()}
    want_rows = {r["id"]: tuple(r) for r in want.collect()}
    for i, w in want_rows.items():
        g = got_rows[i]
        session_known = rows[i][2] is not None
        assert g[:5] == w[:5], (i, g, w)
        if session_known:
            assert g[5] == w[5], (i, g, w)


def test_small_projection_and_membership_operators(spark, tmp_path):
    from stepwise.sources.export import read_table

    df = spark.createDataFrame(
        [("S1", "15", "a"), ("S2", "x1", "b"), ("S3", None, "c"), ("S1", "２", "d")], "student string, answer string, other string"
    )
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    back = read_table(spark, path)
    assert columns.select_columns(back, ["answer", "student"]).columns == ["answer", "student"]
    assert sorted(r[0] for r in filters.keep_leading_digit(back, "answer").select("other").collect()) == ["a", "d"]
    members = spark.createDataFrame([("S1",), ("S1",), ("S3",)], "student string")
    assert filters.keep_members(back, "student", members).count() == 3
    assert filters.keep_value(back, "student", "S2").count() == 1
    with pytest.raises(MissingColumnsError):
        columns.select_columns(back, ["nope"])
