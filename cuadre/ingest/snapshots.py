"""Write one snapshot per daily run and read those within the retention window."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.policy import RETENTION_DAYS
from cuadre.sources.tables import DailyTable


def write_snapshot(table: DailyTable, df: DataFrame, run_date: date) -> None:
    """Write ``df`` as the snapshot for ``run_date``, overwriting any existing one for that date."""
    table.replace_days(df.withColumn("run_date", F.lit(run_date)), [run_date])


def read_snapshots(
    table: DailyTable, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Read the snapshots for the last ``retention_days`` calendar days, including ``as_of``."""
    return table.read_days(
        {as_of - timedelta(days=offset) for offset in range(retention_days)}
    )
