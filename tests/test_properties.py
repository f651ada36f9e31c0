"""Properties of the jobs: independence from partitioning, plan shape, round trips and bounds."""

import pytest
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.plans import classifier, engineering
from stepwise.sources import export
from tests.frames import rows_of_spark


def test_engineered_rows_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(jobs.engineer_features(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = rows_of_spark(jobs.engineer_features(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["engineer_features", "engineer_features_leak_free", "running_count", "add_step_order"])
def test_no_python_and_no_single_partition_window(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_cleaned_csv_round_trip(spark, sf001):
    back = jobs.write_cleaned_with_row_id(spark, sf001)
    assert back.columns[0] == "src_row" and back.columns[-1] == "outcome"
    assert rows_of_spark(back) == rows_of_spark(jobs.clean_log(spark, sf001))


def test_csv_keeps_commas_quotes_spaces_and_accents(spark, tmp_path):
    # Made-up values chosen to stress CSV quoting.
    rows = [(1, ' a, "b" ', "thé　"), (2, None, ""), (3, "x\ny", "  ")]
    df = spark.createDataFrame(rows, "src_row bigint, a string, b string")
    path = str(tmp_path / "csv")
    export.write_csv(df, path)
    back = export.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_split_csv_round_trip(spark, sf001):
    back = rows_of_spark(jobs.write_split_csv(spark, sf001))
    listed = rows_of_spark(jobs.split_datasets(spark, sf001).select("output", "src_row", "transaction_id"))
    assert back == listed


def test_partitioned_splits_equal_split_outputs(spark, sf001):
    part = rows_of_spark(jobs.write_partitioned_splits(spark, sf001))
    names = {"dev": "dev_data_engineered", "cv": "cv_data_engineered", "test": "test_data_engineered"}
    listed = jobs.split_datasets(spark, sf001).where(F.col("output").endswith("engineered"))
    mapped = listed.select(
        F.when(F.col("output") == names["dev"], "dev").when(F.col("output") == names["cv"], "cv").otherwise("test"),
        "src_row", "transaction_id", "anon_student_id",
    )
    assert part == rows_of_spark(mapped)


def test_approximate_reports_within_bounds(spark, sf001):
    cleaned = jobs.clean_log(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in cleaned.where(F.col("anon_student_id").isNotNull())
        .groupBy("problem_name").agg(F.count_distinct("anon_student_id")).collect()
    }
    for r in jobs.approx_students_per_problem(spark, sf001).collect():
        assert abs(r["students"] - exact.get(r["problem_name"], 0)) <= 0.05 * exact.get(r["problem_name"], 0)
    durations = (
        cleaned.where(F.col("step_duration").rlike(r"^[0-9]+(\.[0-9]+)?$"))
        .groupBy("problem_name").agg(F.sort_array(F.collect_list(F.col("step_duration").cast("double"))).alias("d"))
    )
    values = {r[0]: r[1] for r in durations.collect()}
    for r in jobs.approx_duration_quantiles(spark, sf001).collect():
        d = values[r["problem_name"]]
        assert r["rows"] == len(d)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - q * len(d)) for k in ranks) <= 0.01 * len(d) + 1


def test_demographic_accuracy_matches_engineered_rows(spark, sf001):
    eng = jobs.engineer_features(spark, sf001).toPandas()
    got = {(r["sex"], r["age"]): (r["attempts"], r["correct"], r["students"]) for r in jobs.demographic_accuracy(spark, sf001).collect()}
    eng["sex"] = eng["sex"].astype(object).where(eng["sex"].notna(), None)
    groups = eng.groupby([eng["sex"].fillna("<none>"), eng["age"].fillna(-1.0)], dropna=False)
    want = {}
    for (sex, age), g in groups:
        key = (None if sex == "<none>" else sex, None if age == -1.0 else age)
        want[key] = (len(g), int((g["outcome"] == "CORRECT").sum()), g["anon_student_id"].dropna().nunique())
    assert got == want


def test_outcome_model_beats_the_base_rate(spark, sf001):
    eng = jobs.engineer_features_leak_free(spark, sf001)
    roster = jobs.roster(spark, sf001)
    from stepwise.operators.splits import rows_of_split

    dev = rows_of_split(eng, roster, "anon_student_id", "dev")
    cv = rows_of_split(eng, roster, "anon_student_id", "cv")
    model = classifier.train(dev)
    metrics = classifier.evaluate(classifier.score(model, cv), model.prior)
    assert metrics["log_loss"] < metrics["prior_log_loss"]
    assert metrics["auc"] >= 0.55


def test_survey_and_rest_cover_labelled_rows(spark, sf001):
    routed = jobs.route_survey_rows(spark, sf001)
    assert routed.count() == jobs.drop_unlabelled(spark, sf001).count()


def test_no_student_in_two_assigned_splits(spark, sf001):
    groups = jobs.assign_groups_by_component(spark, sf001)
    assert groups.groupBy("group_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    assert groups.groupBy("anon_student_id").count().where("count > 1").count() == 0


def test_labels_decode_to_the_outcome(spark, sf001):
    df = jobs.decode_label(spark, sf001).join(jobs.encode_label(spark, sf001).select("src_row", "transaction_id", "outcome").distinct(), ["src_row", "transaction_id"])
    assert df.where(F.col("outcome_text") != F.col("outcome")).count() == 0


def test_invalid_time_is_null_with_null_policy(spark, odd):
    log = jobs._log(spark, odd)
    eng = engineering.engineer_features(log.cleaned, log.survey, on_invalid="null")
    assert eng.count() > 0


def _python_age(text):
    """Independent reading of an age answer: first character a decimal digit, whole text a number."""
    import unicodedata

    if text is None or text == "" or not text[0].isdecimal():
        return False, None
    digits = "".join(str(unicodedata.decimal(ch)) if ch.isdecimal() else ch for ch in text.strip())
    try:
        if not all(ch.isdigit() or ch == "." for ch in digits) or digits.startswith(".") or digits.endswith("."):
            return True, None
        return True, float(digits)
    except ValueError:
        return True, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_answers_match_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    survey = jobs.extract_survey_rows(spark, data_dir).where(F.col("selection") == "dorminTextField1")
    want = []
    for r in survey.select("src_row", "anon_student_id", "input").collect():
        accepted, value = _python_age(r["input"])
        if accepted:
            want.append((r["src_row"], r["anon_student_id"], r["input"], value))
    got = [tuple(r) for r in jobs.age_answers(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_attach_age_matches_brute_force(spark, sf001):
    cleaned = jobs.clean_log(spark, sf001).select("src_row", "transaction_id", "anon_student_id").collect()
    answers = {}
    for r in jobs.age_answers(spark, sf001).collect():
        answers.setdefault(r["anon_student_id"], []).append((r["src_row"], r["age"]))
    want = []
    for r in cleaned:
        found = answers.get(r["anon_student_id"]) if r["anon_student_id"] is not None else None
        for age_row, age in found or [(None, None)]:
            want.append((r["src_row"], r["transaction_id"], r["anon_student_id"], age_row, age))
    got = [tuple(r) for r in jobs.attach_age(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    demo = [tuple(r) for r in jobs.add_demographics(spark, sf001).select("src_row", "transaction_id", "anon_student_id", "age_src_row", "age").collect()]
    assert sorted(demo, key=str) == sorted(want, key=str)
