"""Streaming jobs for fetched grid rows and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.ingest.exports import (
    RECENCY_COLUMNS,
    get_invalid_exports,
    get_valid_exports,
    parse_exports,
)
from cuadre.ingest.grids import FETCH_KEY, WORKSHEET_KEY, get_run_dates
from cuadre.operators.frames import get_latest_records
from cuadre.operators.skew import salted_join
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import BUCKETS, BucketedTable, DailyTable, Table
from cuadre.streaming.jobs import AggregateJob, StreamJob


class GridLanding(StreamJob):
    """Ingests each grid row exactly once, even if it arrives late or is redelivered.

    Each batch is deduplicated against the stored keys of its own fetches only. Deduplicating in
    streaming state would require a key for every row ever ingested.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root, DailyTable(spark, f"{root}/table"))

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        new_rows_df = batch_df.distinct()
        if self.table.exists():
            fetch_keys_df = materialize(batch_df.select(*FETCH_KEY).distinct())
            same_dates_df = self.table.read_days(get_run_dates(fetch_keys_df))
            existing_df = salted_join(
                same_dates_df, fetch_keys_df, FETCH_KEY, ["row_num"], "left_semi"
            )
            new_rows_df = new_rows_df.join(
                existing_df, [*FETCH_KEY, "row_num"], "left_anti"
            )
        self.table.append(new_rows_df, batch_id)


class CurrentWorksheets(StreamJob):
    """Upserts each worksheet's latest valid export and appends invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(
            root, BucketedTable(spark, f"{root}/table", WORKSHEET_KEY, buckets)
        )
        self.quarantine = Table(spark, f"{root}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_exports(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        parsed_df = materialize(batch_df)
        latest_df = get_latest_records(
            get_valid_exports(parsed_df), WORKSHEET_KEY, RECENCY_COLUMNS
        )
        if self.table.exists():
            existing_df = self.table.read(matching=latest_df)
            existing_versions_df = existing_df.select(
                *WORKSHEET_KEY, F.struct(*RECENCY_COLUMNS).alias("held")
            )
            is_newer = F.isnull("held") | (F.struct(*RECENCY_COLUMNS) > F.col("held"))
            joined_df = latest_df.join(
                existing_versions_df, list(WORKSHEET_KEY), "left"
            )
            latest_df = joined_df.filter(is_newer).select(latest_df.columns)
        self.quarantine.append(get_invalid_exports(parsed_df), batch_id)
        self.table.upsert(latest_df, batch_id)


class ExportHealth(AggregateJob):
    """Counts exports in six-hour windows that slide hourly, and alerts if over 10% are invalid."""

    keys = ("window_start",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_exports(stream_df)
            .groupBy(F.window("exported_at", "6 hours", "1 hour"))
            .agg(F.count("*").alias("exports"), F.count("fault").alias("bad_exports"))
            .selectExpr(
                "window.start AS window_start",
                "exports",
                "bad_exports",
                "10 * bad_exports > exports AS alert",
            )
        )
