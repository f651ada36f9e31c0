"""From raw documents to training ids, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns a DataFrame; `run` writes it as Parquet to the shared
checkpoint folder and gives it to the next. All stages but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import quality
from stepwise.llm.decontaminate import contamination
from stepwise.llm.exact_duplicates import exact_duplicates
from stepwise.llm.jobs import piece_model
from stepwise.llm.labelled import labelled_texts
from stepwise.llm.near_duplicates import near_duplicate_classes
from stepwise.llm.pieces import encode_pieces
from stepwise.session import scratch_path


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit_quality(labelled_texts(docs, labels, "quality", F.lit(False), quality.EXAMPLES))
    return _keep(docs, quality.score_quality(docs, model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _keep(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    return _keep(docs, near_duplicate_classes(docs, shingle_words=5, percent=80).where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which passages of benchmark items make up less than a twentieth."""
    return _keep(docs, contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
