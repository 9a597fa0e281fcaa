"""Session helpers: table paths and the shared folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on its context). A local session without one gets a fresh folder of its
    own; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if folder:
        return folder
    try:
        context = spark.sparkContext
    except Exception as missing:  # a remote session has no local context to ask
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder") from missing
    checkpoint = context._jsc.sc().getCheckpointDir()
    if checkpoint.isDefined():
        return checkpoint.get()
    if not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running jobs that keep state")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    context.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_folder(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared folder
    and read it back. Columns in ``partition_by`` get a folder for each value.

    Steps that read their input more than once (the two-level ordering
    passes) then scan the stored columns instead of recomputing the rows, and
    a lost executor recomputes from the table rather than from the raw input.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system and holds something."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target) and len(fs.listStatus(target)) > 0)
