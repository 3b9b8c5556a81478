"""Publish a mart at a fixed path as plain partitioned Parquet that any engine can read.

Changed partitions are staged in a sibling directory, then swapped by renaming the old one out and
the new one in. Replaced rows are archived in ``<path>.history/<refresh>/before``. An interrupted
refresh leaves each partition old, new or missing. Every refresh compares against the stored data,
so the next one completes the update.

Unlike with a ``Table``, readers may see a mix of old and new partitions during the swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.frames import join_snapshots
from cuadre.sources.files import make_folder, move
from cuadre.sources.parquet import write_parquet
from cuadre.sources.scratch import materialize

ADDED = "added"
REMOVED = "removed"
REWRITTEN = "rewritten"
KEPT = "kept"

# Placeholder for null values in Hive-style partition paths.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def refresh_open_table(
    mart_df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Sync ``path`` to match ``mart_df`` exactly, skipping unchanged partitions.

    Returns each partition with its ``action`` and ``old_rows``. Partition columns must be dates or
    integer date parts, which bounds the partition count. ``mart_df`` is read twice.
    """
    if {dtype for _, dtype in mart_df.select(*partition_by).dtypes} - {"int", "date"}:
        raise ValueError("an open table is partitioned by dates or their parts")
    spark = mart_df.sparkSession
    path = path.rstrip("/")
    make_folder(spark, path)
    existing_df = read_open_table(mart_df, path)
    action = (
        F.when(F.isnull("before"), ADDED)
        .when(F.isnull("after"), REMOVED)
        .when(F.col("before") == F.col("after"), KEPT)
        .otherwise(REWRITTEN)
    )
    checksums = (
        _compute_partition_checksums(df, partition_by) for df in (existing_df, mart_df)
    )
    report_df = materialize(
        join_snapshots(*checksums, partition_by).select(
            *partition_by,
            action.alias("action"),
            F.coalesce("before.rows", F.lit(0)).alias("old_rows"),
        )
    )

    partition_path = _partition_path(partition_by)
    changes = dict(
        report_df.filter(F.col("action") != KEPT)
        .select(partition_path, "action")
        .collect()
    )
    refresh_dir = f"{path}.history/{uuid.uuid4().hex}"
    if changes:
        write_parquet(
            mart_df.filter(partition_path.isin(*changes)),
            f"{refresh_dir}/after",
            partition_by,
        )
    for partition, change in changes.items():
        if change != ADDED:
            move(spark, f"{path}/{partition}", f"{refresh_dir}/before/{partition}")
        if change != REMOVED:
            move(spark, f"{refresh_dir}/after/{partition}", f"{path}/{partition}")
    return report_df


def read_open_table(template_df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema of ``template_df``, even if the directory is empty."""
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(path)
        .select(template_df.columns)
    )


def _compute_partition_checksums(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return each partition's row count and row hash sum, counting duplicates and ignoring order."""
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(28)")
    aggregates = F.count("*").alias("rows"), F.sum(row_hash).alias("digest")
    return df.groupBy(*partition_by).agg(*aggregates)


def _partition_path(partition_by: Sequence[str]) -> Column:
    parts = (
        f"'{name}=' || coalesce(string({name}), '{_NULL_FOLDER}')"
        for name in partition_by
    )
    return F.concat_ws("/", *map(F.expr, parts))
