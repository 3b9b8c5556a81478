"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.parquet import write_and_read


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a single-machine session gets a temporary folder. A cluster gets an error,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cuadre-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no output path."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet to enable column pruning."""
    return write_and_read(df, scratch_folder(df.sparkSession, "columns"))


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality column, for partition pruning."""
    path = scratch_folder(df.sparkSession, "parts")
    return write_and_read(df, path, [partition_col], gather=False)
