"""The cleaning, engineering and splitting jobs on a hand-checked log."""

import pytest
from pyspark.sql import functions as F

from stepwise.plans.cleaning import clean_log
from stepwise.plans.engineering import engineer_features
from tests import golden


@pytest.fixture(scope="module")
def log(spark):
    return clean_log(golden.golden_log(spark), golden.excluded(spark))


def ids(df):
    return sorted(r[0] for r in df.select("transaction_id").collect())


def test_survey_rows(log):
    assert ids(log.survey) == ["t01", "t02", "t03", "t13", "t14", "t18"]


def test_cleaned_rows(log):
    assert ids(log.cleaned) == ["t05", "t06", "t08", "t09", "t10", "t12", "t15", "t19", "t20", "t22"]
    names = {r[0] for r in log.cleaned.select("problem_name").distinct().collect()}
    assert "articleTutorA" not in names
    assert log.cleaned.columns[0] == "src_row" and log.cleaned.columns[-1] == "outcome"


def test_engineered_values(log):
    eng = engineer_features(log.cleaned, log.survey)
    cols = ["transaction_id", "sex", "age", "problem_duration", "total_duration", "problem_pc", "total_pc", "step_order"]
    got = sorted(
        (tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in eng.select(*cols).collect()),
        key=lambda r: (r[0], r[2] or 0),
    )
    want = sorted(
        (tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in golden.ENGINEERED),
        key=lambda r: (r[0], r[2] or 0),
    )
    assert got == want


def test_last_age_keeps_one_copy(log):
    eng = engineer_features(log.cleaned, log.survey, duplicates="last")
    t15 = eng.where(F.col("transaction_id") == "t15").select("age").collect()
    assert [r[0] for r in t15] == [31.0]


def test_leak_free_shares(log):
    eng = engineer_features(log.cleaned, log.survey, include_current=False)
    a1 = eng.where(F.col("session_id") == "a1").orderBy("src_row").select("problem_pc").collect()
    assert [r[0] for r in a1] == [None, 1.0, 0.5, 2 / 3, 3 / 4]
