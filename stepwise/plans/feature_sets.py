"""Whether the engineered features predict correct attempts better than the cleaned columns alone.

Both feature sets are compared by cross-validation over students: each row is scored by
models that were fitted without any row of its fold, and all rows of a student are in one
fold. Features are hashed, which needs no pass over the data and no list of categories
taken from the rows to be scored.
"""

from __future__ import annotations

import logging
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import hash_bucket
from stepwise.operators.repeats import once_each
from stepwise.operators.splits import rows_of_split
from stepwise.plans.engineering import engineer_features
from stepwise.session import checkpoint_dir

log = logging.getLogger(__name__)

FOLDS = 5
HASHED_FEATURES = 1 << 12
CLEANED_TEXTS, CLEANED_NUMBERS = ("problem_name", "selection", "condition_name", "level_unit"), ("attempt_at_step", "problem_view", "step_duration")
ADDED_TEXTS, ADDED_SHARES = ("sex", "step_order"), ("problem_pc", "total_pc")
ADDED_NUMBERS = ("age", "problem_duration", "total_duration")
SETS = {"baseline": "cleaned_features", "engineered": "all_features"}


def _columns(texts: tuple[str, ...], numbers: tuple[str, ...], shares: tuple[str, ...] = ()) -> dict[str, Column]:
    """Texts as they are; numbers on a logarithmic scale; both and shares with a mark where they are missing."""
    out = {f"t_{name}": F.coalesce(F.col(name).cast("string"), F.lit("missing")) for name in texts}
    for name in (*numbers, *shares):
        value = F.col(name).try_cast("double")
        out[f"n_{name}"] = F.coalesce(value if name in shares else F.log1p(F.greatest(value, F.lit(0.0))), F.lit(0.0))
        out[f"t_{name}"] = value.isNull().cast("string")
    return out


def hashed_features(cleaned: DataFrame, survey: DataFrame, roster: DataFrame, split: str, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned rows of the split's students: `fold`, `label` and the two feature vectors.

    The engineered features are worked out with every transaction counted once and with
    shares correct of earlier attempts only, so no row's features tell its label or that
    of a copy exported again.
    """
    c = cfg.cols
    once = once_each(cleaned.select(c.src_row, c.transaction, c.student, c.session, c.time, c.step_duration, c.selection, c.outcome), c.transaction)
    added = engineer_features(once, survey, cfg, duplicates="last", include_current=False, on_invalid="null").select(c.transaction, *ADDED_TEXTS, *ADDED_NUMBERS, *ADDED_SHARES)
    ours, theirs = _columns(CLEANED_TEXTS, CLEANED_NUMBERS), _columns(ADDED_TEXTS, ADDED_NUMBERS, ADDED_SHARES)
    rows = rows_of_split(cleaned, roster, c.student, split).join(added, c.transaction, "left").select(
        c.src_row, c.transaction, (hash_bucket(c.student, "2025", 100) % FOLDS).cast("int").alias("fold"),
        (F.col(c.outcome) == cfg.values.correct).cast("double").alias("label"), *[e.alias(name) for name, e in {**ours, **theirs}.items()],
    )
    for output, names in zip(SETS.values(), (ours, {**ours, **theirs}), strict=True):
        rows = FeatureHasher(inputCols=list(names), outputCol=output, numFeatures=HASHED_FEATURES).transform(rows)
    return rows.select(c.src_row, c.transaction, "fold", "label", *SETS.values())


def _fit(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, maxIter=40, regParam=0.003).fit(rows.select("label", features))


def compare_feature_sets(
    cleaned: DataFrame, survey: DataFrame, roster: DataFrame, report_path: str, split: str = "cv", cfg: PrepConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each row's `fold` and its chance of being correct by either feature set: `p_baseline` and `p_engineered`.

    The mean log loss of both in every fold is logged and written to `report_path`, a new folder.
    """
    c = cfg.cols
    checkpoint_dir(cleaned.sparkSession)
    rows = hashed_features(cleaned, survey, roster, split, cfg).checkpoint()
    folds = [r[0] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    if len(folds) < 2:
        raise ValueError(f"the students of {split} are all in one fold")
    jobs = [(fold, name) for fold in folds for name in SETS]
    with ThreadPool(5) as pool:
        models = dict(zip(jobs, pool.map(lambda job: _fit(rows.where(F.col("fold") != job[0]), SETS[job[1]]), jobs), strict=True))
    scored = None
    for fold in folds:
        part = rows.where(F.col("fold") == fold)
        for name in SETS:
            model = models[fold, name].setProbabilityCol("chances").setRawPredictionCol("").setPredictionCol("")
            part = model.transform(part).withColumn(f"p_{name}", vector_to_array("chances")[1]).drop("chances")
        scored = part if scored is None else scored.union(part)
    scored = scored.drop(*SETS.values()).checkpoint()
    report = scored.groupBy("fold").agg(*[F.avg(log_loss(f"p_{name}")).alias(name) for name in SETS]).orderBy("fold")
    report.write.parquet(report_path)
    for r in report.sparkSession.read.parquet(report_path).collect():
        log.warning("fold %d: log loss %.4f with the cleaned columns, %.4f with the engineered features", *r)
    return scored.select(c.src_row, c.transaction, "fold", *(f"p_{name}" for name in SETS))


def log_loss(chance: str, label: str = "label") -> Column:
    """A row's log loss, with chances kept off 0 and 1."""
    p = F.least(F.greatest(F.col(chance), F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.log(F.when(F.col(label) == 1, p).otherwise(1 - p))
