"""Common DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def broadcast_if_small(frame: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``max_rows`` rows, to avoid a shuffle join.

    This triggers a count and is intended for materialized data with narrow, fixed-width rows.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame


def prevent_filter_pushdown(frame: DataFrame, name: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the column's expression.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    an expensive parse for every reference to the column. A generator blocks the pushdown.
    """
    return frame.withColumn(name, F.explode(F.array(name)))


def top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_records(
    frame: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record in each group, ordered by ``order_cols``."""
    return top_n_per_group(
        frame, keys, [F.desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


def join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots of a table, returning ``keys``, ``before`` and ``after``.

    ``before`` and ``after`` are structs of the non-key columns, null where the key is absent.
    The join is null-safe.
    """
    value_cols = [name for name in after.columns if name not in keys]

    def to_structs(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(
            F.struct(*keys).alias("_key"), F.struct(*value_cols).alias(name)
        )

    joined = to_structs(before, "before").join(
        to_structs(after, "after"), "_key", "full"
    )
    return joined.select("_key.*", "before", "after")
