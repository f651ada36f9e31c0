"""Results stay whole and exact: no caps on reports, rounds or digits."""

from stepwise.config import DEFAULT_CONFIG
from stepwise.functions import duration_seconds
from stepwise.operators.graph import connected_groups
from stepwise.plans.engineering import earlier_shares


def test_a_chain_of_300_students_is_one_group(spark):
    edges = [(f"s{i:03}", f"x{j}") for i in range(300) for j in (i, i + 1)] + [("t1", None), ("t2", "only")]
    groups = connected_groups(spark.createDataFrame(edges, "student string, session string"), "student", "session").collect()
    assert {(r.group_id, r.group_size) for r in groups} == {("s000", 300), ("t1", 1), ("t2", 1)}
    assert len(groups) == 302


def test_durations_keep_all_their_digits(spark):
    df = spark.createDataFrame([("0.1234567",), ("123456789012345678901234",), (".",), (None,)], "d string")
    assert [r[0] for r in df.select(duration_seconds("d")).collect()] == [0.1234567, 123456789012345678901234.0, None, None]


def test_copies_of_an_attempt_do_not_see_its_label(spark):
    c = DEFAULT_CONFIG.cols
    log = [(1, "09:00:00", "CORRECT"), (1, "09:00:00", "CORRECT"), (2, "09:05:00", "INCORRECT"), (3, "11:00:00", "CORRECT")]
    rows = [(n, "s", "x", f"2025-09-01 {time}", "1.5", outcome) for n, time, outcome in log]
    names = [c.src_row, c.student, c.session, c.time, c.step_duration, c.outcome]
    found = earlier_shares(spark.createDataFrame(rows, names)).collect()
    assert {tuple(r) for r in found} == {(1, None, None), (2, 1.0, 1.0), (3, 0.5, 0.5)}
    assert len(found) == 3
