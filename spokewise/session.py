"""Session-level helpers: where to put checkpoints and job scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads `spark.checkpoint.dir` (or a directory already set on the context).
    Only a local session without one gets a fresh folder of its own; a cluster
    without a shared checkpoint folder is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="spokewise-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for what later sessions read: models and stored scores.

    It is the folder that `spark.checkpoint.dir` names, without the part that
    Spark adds for each application. A local session without the setting keeps
    such files only for itself.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/spokewise/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    What follows can read it any number of times without computing it again,
    also after the loss of an executor, and nothing stays cached. Spark then
    knows its size in bytes, so a join broadcasts it only up to
    `spark.sql.autoBroadcastJoinThreshold` and shuffles both sides beyond.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
