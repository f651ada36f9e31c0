"""Labelled documents to learn from: a sample of bounded size, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int, which: int) -> Column:
    """Whether a document is in one fold of `folds`, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == which


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int, id_col: str = "doc_id") -> DataFrame:
    """`text` and `label` of at most `limit` labelled documents that are not held out.

    Which ones is decided by a hash of the id. The sample's ids are few enough to
    broadcast whatever the size of the tables. Rows without a label or text are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out)
        .select(F.col(id_col).alias("id"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(limit)
    )
    texts = docs.select(F.col(id_col).alias("id"), "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
