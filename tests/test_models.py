"""The learning model and the comparison of feature sets, on the sample and on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators.attributes import attach_attribute
from stepwise.plans.feature_sets import hashed_features, log_loss
from stepwise.plans.practice import learning_curves


def test_fitted_curves_meet_the_conditions_of_the_best_fit(spark, tmp_path):
    rng = random.Random(1)  # made-up attempts: student 0 has most rows, one skill has no problem name
    rows = []
    for student in range(12):
        for problem, selection in (("p", "s1"), ("p", "s2"), (None, "s1")):
            for n in range(1, 40 if student == 0 else 1 + rng.randrange(7)):
                right = rng.random() < 0.3 + 0.05 * n + 0.02 * student
                rows.append((f"u{student}", problem, selection, rng.choice(["CORRECT"] * 9 + [None]) if right else "HINT", n))
    steps = spark.createDataFrame(rows, "anon_student_id string, problem_name string, selection string, first_attempt string, opportunity long")
    path = str(tmp_path / "model")
    curves = {(r.problem_name, r.selection, r.opportunity): r for r in learning_curves(steps, path).collect()}
    ability = {r[0]: r[1] for r in spark.read.parquet(f"{path}/students").collect()}
    skills = {(r[0], r[1]): r[2:] for r in spark.read.parquet(f"{path}/skills").collect()}
    rest_of_student, rest_of_skill, slope_of_skill, cells = {}, {}, {}, {}
    for student, *skill, first, n in rows:
        skill = tuple(skill)
        ease, learning = skills[skill]
        p = 1 / (1 + math.exp(-(ability[student] + ease + learning * math.log(n))))
        rest = (first == "CORRECT") - p
        rest_of_student[student] = rest_of_student.get(student, 0) + rest
        rest_of_skill[skill] = rest_of_skill.get(skill, 0) + rest
        slope_of_skill[skill] = slope_of_skill.get(skill, 0) + rest * math.log(n)
        cells.setdefault((*skill, n), []).append((first != "CORRECT", 1 - p))
    assert rest_of_student == pytest.approx(ability, abs=1e-7)
    assert rest_of_skill == pytest.approx({k: v[0] for k, v in skills.items()}, abs=1e-7)
    assert slope_of_skill == pytest.approx({k: v[1] for k, v in skills.items()}, abs=1e-7)
    assert curves.keys() == cells.keys()
    for key, found in cells.items():
        errors, fitted = (sum(c) / len(found) for c in zip(*found, strict=True))
        assert (curves[key].students, curves[key].error_rate, curves[key].fitted_error) == pytest.approx((len(found), errors, fitted))


def test_no_steps_give_no_curves(spark, tmp_path):
    schema = "anon_student_id string, problem_name string, selection string, first_attempt string, opportunity long"
    assert learning_curves(spark.createDataFrame([], schema), str(tmp_path / "model")).count() == 0


def test_engineered_features_predict_better(spark, sf001, tmp_path):
    scored = jobs.compare_feature_sets(spark, sf001, str(tmp_path / "report"))
    labels = jobs.clean_log(spark, sf001).select("src_row", (F.col("outcome") == "CORRECT").cast("double").alias("label"))
    both = scored.join(labels, "src_row").withColumn("share", F.lit(labels.agg(F.avg("label")).first()[0]))
    n, baseline, engineered, share = both.agg(F.count("*"), *(F.avg(log_loss(c)) for c in ("p_baseline", "p_engineered", "share"))).first()
    assert n == scored.count() > 0 and engineered < min(baseline, share)
    assert spark.read.parquet(str(tmp_path / "report")).count() == 5


def test_no_feature_tells_a_row_s_own_label(spark, sf001):
    log = jobs._log(spark, sf001)
    cleaned = log.cleaned.where(F.col("anon_student_id").isNotNull())
    once = cleaned.groupBy("transaction_id").count().where("count = 1")
    last = cleaned.join(once, "transaction_id").agg(F.max_by("transaction_id", F.struct("time", "src_row"))).first()[0]
    flipped = F.when(F.col("outcome") == "CORRECT", "INCORRECT").otherwise("CORRECT")
    turned = cleaned.withColumn("outcome", F.when(F.col("transaction_id") == last, flipped).otherwise(F.col("outcome")))
    roster = cleaned.select("anon_student_id", F.lit("cv").alias("split"))
    before, after = (hashed_features(t, log.survey, roster, "cv").where(F.col("transaction_id") == last).first() for t in (cleaned, turned))
    assert before.label != after.label and before.all_features == after.all_features


def test_a_frequent_key_is_split_when_its_attribute_is_attached(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        attempts = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 > 0, F.col("id") % 500).otherwise(7).alias("student"), F.md5(F.col("id").cast("string")).alias("row"))
        answers = spark.range(900).select((F.col("id") % 600).alias("student"), "id")
        joined = attach_attribute(attempts, answers.groupBy("student").agg(F.max("id").alias("last")), "student")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
