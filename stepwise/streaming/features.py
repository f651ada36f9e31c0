"""Keeping the engineered table current while the log grows.

A new attempt can change every later running feature of its student (late rows
insert themselves into the order), a new survey answer changes the student's
sex and age copies, and a new row of a session can change the step order of
other students' rows in that session. Each micro-batch therefore:

1. cleans its rows and appends them to the accumulated cleaned and survey tables
   (one partition per batch id, so a replayed batch rewrites its own partition);
2. finds the affected entities: students with new rows or answers, students
   and student-less rows of every session the batch touched;
3. recomputes the engineered rows of those entities with the batch engineering
   plan, over their rows plus every row of their sessions;
4. appends the recomputed rows and the list of entities they replace, tagged
   with the batch id.

The current engineered table holds, for each entity, the rows of the latest
batch that recomputed it (`read_running_features`). An entity is a student, or a
session for rows without a student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from stepwise.config import DEFAULT_CONFIG, ColumnPolicy, PrepConfig
from stepwise.plans.cleaning import clean_log
from stepwise.plans.engineering import engineer_features
from stepwise.session import settled

ENTITY = "__entity"


def entity(cfg: PrepConfig = DEFAULT_CONFIG):
    c = cfg.cols
    return F.coalesce(F.col(c.student), F.concat(F.lit("\u0000"), F.col(c.session)))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _digests(keys: DataFrame, name: str) -> DataFrame:
    return settled(keys.select(F.xxhash64(keys.columns[0]).alias(name)).distinct(), "digests")


def update_features(
    batch: DataFrame,
    batch_id: int,
    excluded: DataFrame,
    state_root: str,
    policy: ColumnPolicy | None = None,
    cfg: PrepConfig = DEFAULT_CONFIG,
) -> None:
    """Fold one micro-batch of raw log rows into the engineered table under `state_root`."""
    c = cfg.cols
    spark = batch.sparkSession
    root = state_root.rstrip("/")
    if batch.isEmpty():
        return
    log = clean_log(batch, excluded, policy, cfg)
    _write_batch(log.cleaned, f"{root}/cleaned", batch_id)
    _write_batch(log.survey, f"{root}/survey", batch_id)
    # A batch without attempts or survey answers leaves no file to take the columns from.
    all_cleaned, all_survey = (
        spark.read.schema(StructType([*df.schema.fields, StructField("batch_id", LongType())])).parquet(f"{root}/{name}")
        for name, df in (("cleaned", log.cleaned), ("survey", log.survey))
    )
    new_cleaned = all_cleaned.where(F.col("batch_id") == batch_id)
    new_survey = all_survey.where(F.col("batch_id") == batch_id)
    cleaned_cols = [x for x in all_cleaned.columns if x != "batch_id"]
    cleaned = all_cleaned.select(*cleaned_cols)
    survey = all_survey.drop("batch_id")
    # The lists are computed once each; the whole history then stays where it is if they are small enough to broadcast.
    touched_sessions = settled(new_cleaned.where(F.col(c.session).isNotNull()).select(c.session).distinct(), "touched-sessions")
    students = settled(
        new_cleaned.select(c.student)
        .unionByName(new_survey.select(c.student))
        .unionByName(cleaned.join(touched_sessions, c.session, "left_semi").select(c.student))
        .where(F.col(c.student).isNotNull())
        .distinct(),
        "touched-students",
    )
    entities = students.select(F.col(c.student).alias(ENTITY)).unionByName(
        touched_sessions.select(F.concat(F.lit("\u0000"), F.col(c.session)).alias(ENTITY))
    ).distinct()
    their_sessions = (
        cleaned.join(students, c.student, "left_semi").where(F.col(c.session).isNotNull()).select(c.session)
        .unionByName(touched_sessions)
        .distinct()
    )
    # Rows of the affected students and every row of their sessions; joins with
    # distinct keys add flags without repeating rows, so repeated log rows stay.
    # Digests keep the lists short. Rows that one adds by chance change no affected row.
    context = (
        cleaned.withColumns({"__student": F.xxhash64(c.student), "__session": F.xxhash64(c.session)})
        .join(_digests(students, "__student").withColumn("__by_student", F.lit(True)), "__student", "left")
        .join(_digests(their_sessions, "__session").withColumn("__by_session", F.lit(True)), "__session", "left")
        .where(F.coalesce(F.col("__by_student"), F.lit(False)) | F.coalesce(F.col("__by_session"), F.lit(False)))
        .select(*cleaned_cols)
    )
    context_survey = survey.join(students, c.student, "left_semi")
    engineered = engineer_features(context, context_survey, cfg, keep_internal=True).withColumn(ENTITY, entity(cfg))
    rows = engineered.join(entities, ENTITY, "left_semi")
    rows.limit(0).write.mode("overwrite").parquet(f"{root}/columns")
    _write_batch(rows, f"{root}/rows", batch_id)
    _write_batch(entities, f"{root}/entities", batch_id)


def start_running_features(
    stream: DataFrame,
    excluded: DataFrame,
    state_root: str,
    checkpoint: str,
    policy: ColumnPolicy | None = None,
    cfg: PrepConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    name: str = "running_features",
) -> StreamingQuery:
    """Maintain the engineered table of a stream of raw log rows under `state_root`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        update_features(batch, batch_id, excluded, state_root, policy, cfg)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_running_features(spark: SparkSession, state_root: str, columns: list[str] | None = None) -> DataFrame:
    """The current engineered table: each entity's rows from the latest batch that recomputed it."""
    root = state_root.rstrip("/")
    latest = spark.read.parquet(f"{root}/entities").groupBy(ENTITY).agg(F.max("batch_id").alias("batch_id"))
    # While only survey answers have arrived, no file of rows tells their columns.
    schema = StructType([*spark.read.parquet(f"{root}/columns").schema.fields, StructField("batch_id", LongType())])
    rows = spark.read.schema(schema).parquet(f"{root}/rows").join(latest, [ENTITY, "batch_id"], "inner")
    internal = {ENTITY, "batch_id", "age_src_row", "step_number", "previous_step", "step_delta", "__label", "__seq"}
    columns = columns or [x for x in rows.columns if x not in internal]
    return rows.select(*columns)
