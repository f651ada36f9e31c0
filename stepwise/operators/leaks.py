"""How much each column of a log gives away about the outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.functions import hash_bucket, null_tokens, present
from stepwise.operators.repeats import once_each
from stepwise.session import settled

FOLDS = 5
_LONG = 32


def column_leaks(attempts: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """`column_name`, `log_loss` and `base_loss` of predicting each attempt's outcome from one column at a time.

    Students are dealt to folds by a hash of their id. An attempt's chance to be correct is
    the share among attempts of the other folds with the same text in the column, pulled by
    one attempt's weight towards their overall share, which alone gives `base_loss`. A
    column whose loss is far lower tells the outcome. Missing values are one value, rows
    exported twice count once, and rows without a student take no part.
    """
    c = cfg.cols
    names = [n for n in attempts.columns if n != c.outcome]

    def value(name: str) -> Column:
        text = null_tokens(F.col(f"`{name}`").cast("string"), cfg.null_tokens)
        return F.when(F.octet_length(text) > _LONG, F.md5(text)).otherwise(text).alias(name)  # long texts need not be moved

    rows = once_each(attempts.where(present(c.student, cfg.null_tokens)).select(
        (hash_bucket(c.student, "2025") % FOLDS).alias("__fold"), (F.col(c.outcome) == cfg.values.correct).alias("__right"), *map(value, names)
    ), c.transaction)
    long = rows.unpivot(["__fold", "__right"], names, "column_name", "value")
    counts = [f"{what}{fold}" for what in "nk" for fold in range(FOLDS)]
    own = [F.col("__fold") == fold for fold in range(FOLDS)]
    cells = settled(
        long.groupBy("column_name", "value").agg(
            *(F.count_if(f).alias(f"n{i}") for i, f in enumerate(own)), *(F.count_if(f & F.col("__right")).alias(f"k{i}") for i, f in enumerate(own))
        ),
        "value-counts",
    )
    total = cells.where(F.col("column_name") == c.student).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts)).first()
    all_n, all_k = (sum(total[f"{what}{i}"] for i in range(FOLDS)) for what in "nk")
    same_n, same_k = (sum((F.col(f"{what}{i}") for i in range(FOLDS)), F.lit(0)) for what in "nk")

    def loss(fold: int, share: Column) -> Column:
        n, k = F.col(f"n{fold}"), F.col(f"k{fold}")
        return -(k * F.log(share) + (n - k) * F.log(1 - share))

    shares = [(all_k - total[f"k{i}"] + 1) / (all_n - total[f"n{i}"] + 2) for i in range(FOLDS)]
    told = [(same_k - F.col(f"k{i}") + s) / (same_n - F.col(f"n{i}") + 1) for i, s in enumerate(shares)]
    return cells.groupBy("column_name").agg(
        (F.sum(sum((loss(i, p) for i, p in enumerate(told)), F.lit(0.0))) / all_n).alias("log_loss"),
        (F.sum(sum((loss(i, F.lit(s)) for i, s in enumerate(shares)), F.lit(0.0))) / all_n).alias("base_loss"),
    )
