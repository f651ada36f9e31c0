"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from stepwise import jobs
from stepwise.oracles import reference_sql
from tests.frames import diff, rows_of_duckdb, rows_of_spark

SQL = reference_sql()

# Jobs that order attempts by event time or read durations, labels and step
# numbers. The odd sample holds kept attempts with unreadable times and unknown
# labels, so these jobs must stop there rather than guess.
STOP_ON_ODD = {
    "running_count",
    "running_correct",
    "session_running_duration",
    "student_running_duration",
    "prior_running_accuracy",
    "add_step_order",
    "step_delta",
    "sort_engineered_output",
    "session_summary",
    "step_order_counts",
    "split_summary",
    "distinct_sessions",
    "encode_label",
    "decode_label",
    "step_number",
    "previous_step",
    "classify_step",
    "session_running_accuracy",
    "student_running_accuracy",
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if folder == "odd" and name in STOP_ON_ODD:
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, data_dir).collect()
        return
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_duckdb(SQL[name], data_dir)
    assert got == want, diff(got, want)
