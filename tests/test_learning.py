"""Step roll-ups, wrong answers, step order per student and inferred types. The log rows are made up for these tests."""

from stepwise import jobs
from stepwise.config import DEFAULT_CONFIG
from stepwise.plans.learning import error_report, step_rollup
from stepwise.sources.types import infer_types, with_types
from tests.frames import diff, rows_of_duckdb, rows_of_spark

C = DEFAULT_CONFIG.cols
LOG = f"{C.src_row} long, {C.transaction} string, {C.student} string, {C.session} string, {C.problem} string, {C.selection} string, {C.input} string, {C.time} string, {C.step_duration} string, {C.outcome} string"

ROLLUP_SQL = r"""
-- The same rows by plain window functions, for logs whose times are all readable.
WITH log AS (
  SELECT min(export_row) AS src_row, transaction_id, anon_student_id, session_id,
         CASE WHEN problem_name = 'articleTutorA' THEN 'articleTutor-A' WHEN problem_name NOT IN ('', 'NA', 'nan', 'NULL') THEN problem_name END AS problem_name,
         selection, outcome, cf_tutor_event_time AS t, try_cast(duration_sec AS DOUBLE) AS d
  FROM tutor_log
  WHERE transaction_id NOT IN (SELECT transaction_id FROM excluded_transactions)
    AND outcome NOT IN ('', 'NA', 'nan', 'NULL') AND problem_name IS DISTINCT FROM 'survey'
    AND selection NOT IN ('dorminButton1', 'done', '', 'NA', 'nan', 'NULL')
    AND anon_student_id NOT IN ('', 'NA', 'nan', 'NULL') AND session_id NOT IN ('', 'NA', 'nan', 'NULL')
  GROUP BY ALL
), steps AS (
  SELECT anon_student_id, session_id, problem_name, selection,
         min((t[:16], src_row, transaction_id, outcome, t)) AS f,
         count(*) FILTER (outcome = 'CORRECT') AS corrects, count(*) FILTER (outcome = 'INCORRECT') AS incorrects,
         count(*) FILTER (outcome = 'HINT') AS hints, sum(d) AS step_duration
  FROM log GROUP BY ALL
)
SELECT anon_student_id, session_id, problem_name, selection, f[4], f[5], corrects, incorrects, hints, step_duration,
       row_number() OVER (PARTITION BY anon_student_id, problem_name, selection ORDER BY f)
FROM steps
"""


def test_rollup_equals_plain_windows(spark, data_root):
    got = rows_of_spark(jobs.student_step_rollup(spark, f"{data_root}/sf0.001"))
    want = rows_of_duckdb(ROLLUP_SQL, f"{data_root}/sf0.001")
    assert got == want, diff(got, want)


def test_rollup_orders_by_time_and_counts_exported_copies_once(spark):
    rows = [
        (5, "a", "s", "x", None, "Box1", "the", "2025-09-01 09:00:01", "1.5", "HINT"),
        (9, "a", "s", "x", None, "Box1", "the", "2025-09-01 09:00:01", "1.5", "HINT"),
        (1, "b", "s", "x", None, "Box1", "a", "2025-09-01 09:05:00", ".", "CORRECT"),
        (2, "c", "s", "y", None, "Box1", "a", "2025-08-01 09:05:00", None, "INCORRECT"),
        (0, "d", "s", "z", None, "Box1", "a", "soon", None, "CORRECT"),
        (3, "e", None, "z", None, "Box1", "a", "2025-08-01 09:05:00", None, "CORRECT"),
    ]
    found = step_rollup(spark.createDataFrame(rows, LOG)).orderBy("opportunity").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("y", None, "Box1", "INCORRECT", "2025-08-01 09:05:00", 0, 1, 0, None, 1),
        ("x", None, "Box1", "HINT", "2025-09-01 09:00:01", 1, 0, 1, 1.5, 2),
        ("z", None, "Box1", "CORRECT", "soon", 1, 0, 0, None, 3),
    ]


def test_answers_that_differ_in_case_or_width_are_one(spark):
    given = [("1", "s", "The"), ("2", "s", " the"), ("3", None, "ｔｈｅ"), ("3", None, "ｔｈｅ"), ("4", "t", "thé"), ("5", "t", "  "), ("6", "t", None)]
    rows = [(i, t, who, "x", None, "Box1", text, None, None, "INCORRECT") for i, (t, who, text) in enumerate(given)]
    rows.append((99, "7", "s", "x", None, "Box1", "the", None, None, "CORRECT"))
    found = error_report(spark.createDataFrame(rows, LOG)).collect()
    assert {tuple(r)[2:] for r in found} == {("the", 3, 1, 0.6), ("thé", 1, 1, 0.2), ("", 1, 1, 0.2)}
    assert error_report(spark.createDataFrame([], LOG)).collect() == []


def test_steps_are_compared_within_a_student_only(spark, sf001):
    shared, own = jobs.engineer_features(spark, sf001), jobs.engineer_features_by_session_only(spark, sf001)
    changed = own.exceptAll(shared)
    assert changed.count() == shared.exceptAll(own).count() > 0
    assert {r.step_order for r in changed.select("step_order").distinct().collect()} == {"First"}


def test_chunk_sizes_add_up_to_the_engineered_attempts(spark, sf001):
    total = jobs.chunk_size_report(spark, sf001).groupBy().sum("rows").first()[0]
    assert total == jobs.add_demographics(spark, sf001).count()


def test_one_odd_value_changes_a_columns_type(spark):
    rows = [("1", " 1.5", "TRUE", "9223372036854775808", "1", None, "true"), ("-2 ", ".5e3", "false", "1", ".", None, "1")]
    log = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in "abcdefg"))
    found = infer_types(log).collect()
    assert [tuple(r)[1:] for r in found] == [
        ("bigint", 2, 0), ("double", 2, 0), ("boolean", 2, 2), ("double", 2, 0), ("string", 2, 1), ("string", 0, 0), ("string", 2, 1),
    ]
    assert with_types(log, {r.column_name: r.data_type for r in found}).first()[:3] == (1, 1.5, True)
    assert {r.data_type for r in infer_types(log.limit(0)).collect()} == {"string"}


def test_written_tables_read_back_and_targets_hold_seven_outputs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    written = jobs.engineer_features(spark, data_dir, str(tmp_path / "engineered"))
    table = jobs.engineer_features(spark, data_dir)
    assert rows_of_spark(written) == rows_of_spark(table)
    target = tmp_path / "datasets"
    first = rows_of_spark(jobs.prepare_datasets(spark, data_dir, str(target)))
    stamp = (target / "cv_data" / "_SUCCESS").stat().st_mtime_ns
    assert rows_of_spark(jobs.prepare_datasets(spark, data_dir, str(target), resume=True)) == first
    assert (target / "cv_data" / "_SUCCESS").stat().st_mtime_ns == stamp
    assert rows_of_spark(jobs.prepare_datasets(spark, data_dir, str(target))) == first
    assert len(list(target.iterdir())) == 7
    files = sorted((target / "data_engineered").glob("part-*.csv.gz"))
    assert files
    order = [tuple(r) for f in files for r in spark.read.option("header", True).csv(str(f)).select(C.student, "new_date", "new_time").collect()]
    assert order == sorted(order, key=lambda r: (r[0] is None, r[0] or "", r[1:]))
