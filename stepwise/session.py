"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# join sides after measuring them, partition coalescing, skew-join splitting),
# naive UTC times, and no web UI. The cleaning projection over the export's many
# text columns generates methods above the JVM's default JIT size limit; letting
# the JIT compile them roughly halves the time of that stage.
JIT_HUGE_METHODS = "-XX:-DontCompileHugeMethods"
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.extraJavaOptions": JIT_HUGE_METHODS,
    "spark.executor.extraJavaOptions": JIT_HUGE_METHODS,
}


def build_session(master: str | None = None, app_name: str = "stepwise", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local session without one gets a fresh temporary folder; a cluster must name a
    shared folder, since a machine-local path is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="stepwise-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared work folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str = "lookup") -> DataFrame:
    """The rows of `df`, computed once and kept in the shared work folder.

    A lookup that is aggregated in the stage that joins it ties all rows of a key to one
    task. Joined after this, it is an input of its own, and adaptive execution can deal
    the rows of a frequent key on the other side out to several tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package, also where it is not installed.

    Sent once per Spark application, as `--py-files` would.
    """
    sc = spark.sparkContext
    if "stepwise.zip" in sc._python_includes:
        return
    folder = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="stepwise-package-")) / "stepwise.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in folder.rglob("*.py"):
            out.write(path, path.relative_to(folder.parent))
    sc.addPyFile(str(archive))
