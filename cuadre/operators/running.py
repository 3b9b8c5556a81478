"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.sources.scratch import materialize


def running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` and ``total_<measure>`` per group, treating nulls as 0.

    A running total includes the current row and any rows tied with it in ``order``.

    A plain window would sort an entire group in one task. Instead, range partitioning splits large
    groups across evenly sized partitions. Each partition is summed independently, then offset by
    the group's total in preceding partitions. Range boundaries are sampled, so the partitioned
    rows are checkpointed: both passes, and any retry, must see the same partitions.
    """
    partitioned = frame.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    checkpointed = materialize(partitioned).withColumn("_group", F.struct(*keys))

    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    zero = F.lit(0)
    total_cols = []
    for name in measures:
        running_total = F.coalesce(f"_before_{name}", zero) + F.coalesce(
            F.sum(name).over(running_window), zero
        )
        group_total = F.coalesce(
            f"_overall_{name}", F.sum(name).over(full_window), zero
        )
        total_cols += [
            running_total.alias(f"running_{name}"),
            group_total.alias(f"total_{name}"),
        ]

    # Safe to broadcast: at most two rows per partition, as only its first and last groups can be split.
    offsets = F.broadcast(_compute_slice_offsets(checkpointed, measures))
    return checkpointed.join(offsets, ["_group", "_slice"], "left").select(
        *frame.columns, *total_cols
    )


def _compute_slice_offsets(
    partitioned: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute preceding-partition sums and overall totals for groups that span partitions."""
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_group",
            "_slice",
            F.count("*").over(full_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"_overall_{name}")
                for name in measures
            ),
        )
        .filter("_slices > 1")
        .drop("_slices")
    )
