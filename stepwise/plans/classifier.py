"""Predicting whether an attempt is correct from the leak-free engineered features.

Training rows are the development students' engineered rows whose shares
correct use only earlier attempts, so no feature reveals the label being
predicted. The model is a Spark ML pipeline (categorical indexing and one-hot
encoding, then logistic regression) trained and applied in parallel; it is
saved so that scoring can be repeated without retraining.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig

log = logging.getLogger(__name__)

CATEGORICAL = ("sex", "step_order", "problem_name", "level_unit", "condition_name")
NUMERIC = (
    "problem_pc", "total_pc", "problem_duration", "total_duration", "step_duration", "age",
    "attempt_at_step", "problem_view",
)


@dataclass(frozen=True)
class OutcomeModel:
    model: PipelineModel
    prior: float


def _features(df: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Numeric features with missing values set to 0 plus a missing flag; categories as text."""
    cols = {}
    for name in NUMERIC:
        value = F.col(name).try_cast("double")
        cols[f"f_{name}"] = F.coalesce(value, F.lit(0.0))
        cols[f"m_{name}"] = value.isNull().cast("double")
    for name in CATEGORICAL:
        cols[f"c_{name}"] = F.coalesce(F.col(name).cast("string"), F.lit("<missing>"))
    cols["label"] = F.when(F.col(cfg.cols.outcome) == cfg.values.correct, 1.0).otherwise(0.0)
    return df.withColumns(cols)


def train(rows: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> OutcomeModel:
    """Fit the pipeline on engineered rows with CORRECT / INCORRECT labels."""
    data = _features(rows, cfg)
    indexers = [
        StringIndexer(inputCol=f"c_{n}", outputCol=f"i_{n}", handleInvalid="keep", stringOrderType="alphabetAsc")
        for n in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"i_{n}" for n in CATEGORICAL], outputCols=[f"o_{n}" for n in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"f_{n}" for n in NUMERIC] + [f"m_{n}" for n in NUMERIC] + [f"o_{n}" for n in CATEGORICAL],
        outputCol="features",
    )
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, standardization=True)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, lr])
    model = pipeline.fit(data)
    prior = data.agg(F.avg("label")).first()[0]
    return OutcomeModel(model=model, prior=float(prior if prior is not None else 0.5))


def score(model: OutcomeModel, rows: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with `p_correct`, the predicted probability of a correct attempt, and `label`."""
    scored = model.model.transform(_features(rows, cfg))
    return scored.withColumn("p_correct", vector_to_array("probability")[1])


def evaluate(scored: DataFrame, prior: float) -> dict[str, float]:
    """Mean log loss of the model and of always predicting `prior`, and the ROC AUC.

    The AUC comes from Spark's distributed evaluator (a sorted pass over the scores).
    """
    eps = 1e-15
    p = F.least(F.greatest(F.col("p_correct"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    q = min(max(prior, eps), 1 - eps)
    losses = scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(-(y * F.log(F.lit(q)) + (1 - y) * F.log(F.lit(1 - q)))).alias("prior_log_loss"),
    ).first()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    return {"log_loss": float(losses["log_loss"]), "prior_log_loss": float(losses["prior_log_loss"]), "auc": float(auc)}


def outcome_classifier(
    train_rows: DataFrame, score_rows: DataFrame, model_path: str, cfg: PrepConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, dict[str, float]]:
    """Train on `train_rows`, save the model to `model_path`, score `score_rows` and report metrics.

    The metrics (log loss, the share-correct baseline's log loss, ROC AUC) are
    logged and written as JSON next to the model (`<model_path>_metrics`).
    """
    model = train(train_rows, cfg)
    model.model.write().overwrite().save(model_path)
    scored = score(model, score_rows, cfg)
    metrics = evaluate(scored, model.prior)
    spark = train_rows.sparkSession
    spark.createDataFrame([tuple(metrics.values())], ", ".join(f"{k} double" for k in metrics)).coalesce(1).write.mode(
        "overwrite"
    ).json(f"{model_path.rstrip('/')}_metrics")
    log.warning(
        "outcome model: cv log loss %.4f (share-correct baseline %.4f), AUC %.4f",
        metrics["log_loss"], metrics["prior_log_loss"], metrics["auc"],
    )
    return scored.select(cfg.cols.src_row, cfg.cols.transaction, "p_correct"), metrics
