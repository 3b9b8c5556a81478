"""Parquet writers. Every write targets a new directory, so it cannot corrupt existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

COMPRESSION = "zstd"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> None:
    """Write compressed Parquet to a path that does not exist yet.

    With ``gather``, a rebalance shuffle merges each small partition into one file and splits large
    ones across tasks. Without it, each task writes one file per partition value it holds, which is
    cheaper when there are only a few.
    """
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back with the same schema."""
    write_parquet(df, path, partition_by, gather)
    return df.sparkSession.read.schema(df.schema).parquet(path)
