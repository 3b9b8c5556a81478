"""Change data capture (CDC) between daily snapshots of a sheet.

Entries have no id and shift when rows are inserted, so they are compared by content: their cells
in the raw table's column order. Failed fetches and days without a run are skipped.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS
from cuadre.ingest.deliveries import Arrivals, arrivals, fetch_sizes
from cuadre.ingest.grids import (
    FETCH_KEY,
    LANE_ROWS,
    WORKSHEET_KEY,
    PartitionStrategy,
    destination_table,
    good_fetches,
    get_latest_run_date,
    extract_raw_rows,
)
from cuadre.operators.skew import salted_join
from cuadre.sources.files import NotWrittenError
from cuadre.sources.releases import Release, current_release, new_release
from cuadre.sources.scratch import materialize

_CONTENT_KEY = ("workbook_id", "table_name", "cells")

# One task processes a month of snapshots of each row bucket (``lane``), so size the buckets to keep
# that total within one regular bucket.
_REREAD_LANE_ROWS = LANE_ROWS // 31


def build_change_feed(grid: DataFrame) -> DataFrame:
    """Return the change in each distinct row's count since the sheet's previous valid fetch.

    Each row contributes +1 to its own fetch and -1 to the next, so an aggregation replaces an outer
    join between consecutive fetches. An update appears as a delete and an insert.
    """
    fetches = _with_adjacent_run_dates(good_fetches(grid, lane_rows=_REREAD_LANE_ROWS))
    comparable_fetches = fetches.filter(
        "coalesce(previous_run_date, next_run_date) IS NOT NULL"
    )
    deltas = _read_colocated_rows(grid, comparable_fetches).selectExpr(
        "task",
        *_CONTENT_KEY,
        "stack(2, previous_run_date, run_date, 1, run_date, next_run_date, -1)"
        " AS (previous_run_date, run_date, delta)",
    )
    bounded_deltas = deltas.filter(
        "previous_run_date IS NOT NULL AND run_date IS NOT NULL"
    )
    change_key = ("workbook_id", "table_name", "run_date", "cells", "previous_run_date")
    return _sum_deltas(_sum_deltas(bounded_deltas, "task", *change_key), *change_key)


def update_history(grid: DataFrame, root: str) -> DataFrame:
    """Merge the grid's fetches into the SCD Type 2 history at ``root`` and return the full table.

    The table has one row per content key and interval with a constant ``copies`` count.
    ``valid_to`` is the date of the first fetch after the interval, or null while it is open.
    Late-arriving fetches and fetches that have gained rows are merged in date order with the
    recorded ones, which no longer need to be present in the grid.
    """
    spark, previous_release = grid.sparkSession, None
    with suppress(NotWrittenError):
        previous_release = current_release(spark, root)
    if previous_release:
        tables = _merge_history(
            previous_release, arrivals(grid, previous_release.read("fetch_sizes"))
        )
    else:
        fetches = materialize(
            _with_adjacent_run_dates(good_fetches(grid, lane_rows=_REREAD_LANE_ROWS))
        )
        tables = {
            "history": _deltas_to_intervals(_compute_fetch_deltas(grid, fetches)),
            "good_fetches": fetches.select(*FETCH_KEY),
            "fetch_sizes": fetch_sizes(grid),
        }
    with new_release(
        spark, root, get_latest_run_date(tables["good_fetches"])
    ) as release:
        release.write(tables)
    return release.read("history")


def _merge_history(
    previous_release: Release, incoming: Arrivals
) -> dict[str, DataFrame]:
    """Split existing intervals at each new fetch, apply its deltas and merge adjacent intervals."""
    valid_fetches = good_fetches(incoming.grid, lane_rows=_REREAD_LANE_ROWS)
    new_fetches = valid_fetches.join(incoming.fetches, list(FETCH_KEY), "left_semi")
    existing_fetches = previous_release.read("good_fetches").join(
        incoming.fetches, list(FETCH_KEY), "left_anti"
    )
    fetches = materialize(
        _with_adjacent_run_dates(
            new_fetches.unionByName(existing_fetches, allowMissingColumns=True)
        )
    )
    unchanged_ranges = (
        fetches.withColumn("cuts", F.count("header").over(_run_date_window()))
        .filter("header IS NULL")
        .groupBy("workbook_id", destination_table(SHEETS).alias("table_name"), "cuts")
        .agg(
            F.min("run_date").alias("since"),
            F.max_by("next_run_date", "run_date").alias("until"),
        )
    )

    history = previous_release.read("history")
    is_unaffected = F.coalesce(
        F.col("valid_to") < min(incoming.days, default=date.max), F.lit(False)
    )
    clipped_intervals = (
        salted_join(
            history.filter(~is_unaffected),
            unchanged_ranges,
            _CONTENT_KEY[:2],
            ["cells"],
        )
        .selectExpr(
            *_CONTENT_KEY,
            "greatest(valid_from, since) AS run_date",
            "least(valid_to, until) AS next_run_date",
            "copies",
        )
        .filter("next_run_date IS NULL OR run_date < next_run_date")
    )
    deltas = _compute_fetch_deltas(
        incoming.grid, fetches.filter("header IS NOT NULL")
    ).unionByName(_counts_to_deltas(clipped_intervals))
    return {
        "history": _deltas_to_intervals(deltas).unionByName(
            history.filter(is_unaffected)
        ),
        "good_fetches": fetches.select(*FETCH_KEY),
        "fetch_sizes": incoming.sizes,
    }


def _compute_fetch_deltas(grid: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute count deltas for the rows in ``fetches``, pre-aggregated within each task."""
    deltas = _counts_to_deltas(
        _read_colocated_rows(grid, fetches).withColumn("copies", F.lit(1)), "task"
    )
    return _sum_deltas(deltas, "task", *_CONTENT_KEY, "run_date").drop("task")


def _counts_to_deltas(counts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Emit a ``delta`` of ``+copies`` on ``run_date`` and ``-copies`` on any ``next_run_date``."""
    stack_expr = (
        "stack(2, run_date, copies, next_run_date, -copies) AS (run_date, delta)"
    )
    return counts.selectExpr(*passthrough_columns, *_CONTENT_KEY, stack_expr).filter(
        "run_date IS NOT NULL"
    )


def _deltas_to_intervals(deltas: DataFrame) -> DataFrame:
    """Build validity intervals per content key, splitting where the running delta sum changes."""
    content_window = Window.partitionBy(*_CONTENT_KEY).orderBy("run_date")
    cumulative_window = content_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        deltas.withColumn("copies", F.sum("delta").over(cumulative_window))
        .withColumn("copies_before", F.lag("copies", default=0).over(content_window))
        .filter("copies <> copies_before")
        .withColumn("valid_to", F.lead("run_date").over(content_window))
        .filter("copies > 0")
        .selectExpr(*_CONTENT_KEY, "run_date AS valid_from", "valid_to", "copies")
    )


def _read_colocated_rows(grid: DataFrame, fetches: DataFrame) -> DataFrame:
    """Extract raw rows, colocating a month's snapshots of each row bucket in the same ``task``.

    Deltas for unchanged rows cancel out within the task and are not shuffled again. Deltas for rows
    that cross a bucket or month boundary cancel out in the final aggregation across tasks.
    """

    def partition_by_month(buckets: DataFrame, num_tasks: int) -> DataFrame:
        partition_hash = F.hash(*WORKSHEET_KEY, "lane", F.trunc("run_date", "month"))
        return buckets.withColumn("task", F.pmod(partition_hash, F.lit(num_tasks)))

    return extract_raw_rows(
        grid,
        fetches,
        placement=PartitionStrategy(partition_by_month, _REREAD_LANE_ROWS),
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    return deltas.groupBy(*keys).agg(F.sum("delta").alias("delta")).filter("delta <> 0")


def _with_adjacent_run_dates(fetches: DataFrame) -> DataFrame:
    """Add the run dates of the previous and next fetch of the same sheet."""
    return fetches.withColumns(
        {
            "previous_run_date": F.lag("run_date").over(_run_date_window()),
            "next_run_date": F.lead("run_date").over(_run_date_window()),
        }
    )


def _run_date_window() -> WindowSpec:
    return Window.partitionBy(*WORKSHEET_KEY).orderBy("run_date")
