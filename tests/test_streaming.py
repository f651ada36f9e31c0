"""The incrementally kept engineered table when batches hold rows of one kind only."""

from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.streaming.features import read_running_features, update_features


def test_survey_answers_may_arrive_before_any_attempt(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", str(tmp_path / "state")
    log, excluded, policy = jobs.raw_log(spark, folder), jobs.excluded(spark, folder), jobs.policy(spark, folder)
    survey = F.col("problem_name").eqNullSafe("survey")
    update_features(log.where(survey), 0, excluded, root, policy)
    assert read_running_features(spark, root).count() == 0
    update_features(log.where(~survey), 1, excluded, root, policy)
    batch = jobs.engineer_features(spark, folder)
    kept = read_running_features(spark, root)
    assert kept.columns == batch.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, batch.collect()))
