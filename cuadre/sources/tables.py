"""Parquet tables that support overwrite, append and upsert with concurrent readers.

Each write stores its files in a new ``write_id=...`` directory, then commits it to the table's
``_manifest.json``. Readers scan only what the manifest lists, so an interrupted write has no
effect. Directories removed from the manifest are not deleted; ``superseded_paths`` lists them.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.operators.frames import join_snapshots
from cuadre.sources.files import NotWrittenError, list_names, read_text, write_text
from cuadre.sources.parquet import write_parquet

DELETED = "is_deleted"
BUCKETS = 16

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1


class Table:
    """A table that supports full overwrites and appends.

    Streaming writers pass a ``batch_id``, which is committed together with the data. This makes
    appends idempotent: a batch replayed after a restart is detected and skipped.
    """

    _gather_partitions = True
    _lists_partitions = False

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a batch is already committed. Spark only replays the latest batch."""
        if batch_id is None:
            return False
        last_batch = self._manifest().last_batch
        if batch_id < last_batch:
            raise ValueError(
                f"{self.root} is at batch {last_batch} but got batch {batch_id}:"
                " the stream's checkpoint is not the one that this table was built with"
            )
        return batch_id == last_batch

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders).drop(_WRITE_ID)

    def current_paths(self) -> list[str]:
        """Return the current snapshot's data directories, for engines that read plain Parquet."""
        return [f"{self.root}/{folder}" for folder in self._manifest().folders]

    def superseded_paths(self) -> list[str]:
        """Return unreferenced write directories that no in-progress write can still commit."""
        manifest = self._manifest()
        referenced = {folder.partition("/")[0] for folder in manifest.folders}
        next_prefix = f"{_WRITE_ID}={manifest.version + 1:09d}"
        writes = (
            name
            for name in list_names(self.spark, self.root)
            if name.startswith(_WRITE_ID)
        )
        return [
            f"{self.root}/{name}"
            for name in writes
            if name < next_prefix and name not in referenced
        ]

    def overwrite(self, df: DataFrame) -> None:
        self._commit(df, self.write_files(df))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self.has_batch(batch_id):
            self._commit(df, self._manifest().folders + self.write_files(df), batch_id)

    def compact(self) -> None:
        """Merge many small writes into one to shrink the manifest and speed up reads."""
        self.overwrite(self.read())

    def write_files(self, df: DataFrame) -> list[str]:
        """Write data files without committing them, and return their directories."""
        folder = (
            f"{_WRITE_ID}={self._manifest().version + 1:09d}-{uuid.uuid4().hex[:8]}"
        )
        write_parquet(
            df, f"{self.root}/{folder}", self.partition_by, self._gather_partitions
        )
        if not self._lists_partitions:
            return [folder]
        names = list_names(self.spark, f"{self.root}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by[0]}=")
        ]

    def _commit(
        self, df: DataFrame, folders: list[str], batch_id: int | None = None
    ) -> None:
        previous = self._manifest()
        last_batch = previous.last_batch if batch_id is None else batch_id
        manifest = _Manifest(
            previous.version + 1, df.schema.jsonValue(), folders, last_batch
        )
        write_text(
            self.spark, f"{self.root}/_manifest.json", json.dumps(asdict(manifest))
        )

    def _manifest(self) -> _Manifest:
        text = read_text(self.spark, f"{self.root}/_manifest.json")
        return _Manifest() if text is None else _Manifest(**json.loads(text))

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise NotWrittenError(f"no table has been written at {self.root}")
        schema = StructType.fromJson(manifest.schema).add(_WRITE_ID, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{name}" for name in folders)).select(
            schema.names
        )


class DailyTable(Table):
    """A table partitioned by ``run_date``, whose partitions can be read and replaced individually.

    ``then_by`` adds subpartition columns, which triggers a rebalance shuffle on write. Disable
    ``gather`` to skip the shuffle when each task already holds only a few subpartitions.
    """

    _lists_partitions = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        then_by: Sequence[str] = (),
        gather: bool = True,
    ):
        super().__init__(spark, root, ("run_date", *then_by))
        self._gather_partitions = gather and bool(then_by)

    def days(self) -> set[date]:
        """Return the partition dates that contain data."""
        return {self._day(folder) for folder in self._manifest().folders}

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing or scanning any others."""
        manifest = self._manifest()
        folders = [folder for folder in manifest.folders if self._day(folder) in days]
        return self._scan(manifest, folders).drop(_WRITE_ID)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and drop any others listed in ``days``."""
        new_folders = self.write_files(df)
        replaced_days = {*days, *map(self._day, new_folders)}
        retained = [
            folder
            for folder in self._manifest().folders
            if self._day(folder) not in replaced_days
        ]
        self._commit(df, retained + new_folders)

    def forget_days(self, since: date) -> None:
        """Drop partitions dated on or after ``since`` from the manifest."""
        folders = self._manifest().folders
        retained = [folder for folder in folders if self._day(folder) < since]
        if retained != folders:
            self._commit(self.read_days([]), retained)

    @staticmethod
    def _day(folder: str) -> date:
        return date.fromisoformat(folder.rpartition("=")[2])


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and reads return the latest row for each key. The table
    is compacted once it has more than ``compact_after`` writes, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, root)
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on shared key columns."""
        manifest = self._manifest()
        return self._current(manifest, manifest.folders, matching)

    def _current(
        self,
        manifest: _Manifest,
        folders: Sequence[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = self._scan(manifest, folders)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            df = df.join(matching, join_keys, "left_semi")
        if len({folder.partition("/")[0] for folder in folders}) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_WRITE_ID))
            df = df.withColumn("_age", F.row_number().over(latest_first)).filter(
                "_age = 1"
            )
        return df.filter(~F.col(DELETED)).drop(DELETED, _WRITE_ID, "_age")

    def overwrite(self, df: DataFrame) -> None:
        super().overwrite(df.withColumn(DELETED, F.lit(False)))

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply one change per key, deleting keys whose optional ``is_deleted`` column is true."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        self.append(changes_df, batch_id)
        self._compact_if_due()

    def replace_rows(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the table rows in ``old_df`` with ``new_df``, writing only the differences."""
        changes_df = (
            join_snapshots(old_df, new_df, self.keys)
            .filter("before IS DISTINCT FROM after")
            .select(*self.keys, "after.*", F.isnull("after").alias(DELETED))
        )
        self.upsert(changes_df, batch_id)

    def _compact_if_due(self) -> None:
        if len(self._manifest().folders) > self.compact_after:
            self.compact()


class BucketedTable(KeyedTable):
    """A keyed table hash-partitioned into ``buckets`` by ``bucket_by``, some or all of its keys.

    Lookups scan only the matching buckets, and only buckets with many writes are compacted, so a
    small batch touches only part of the table. The number of buckets cannot change.
    """

    _lists_partitions = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        buckets: int = BUCKETS,
        bucket_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, root, keys, compact_after)
        self.partition_by = (f"bucket_of_{buckets}",)
        self._bucket = F.pmod(F.xxhash64(*(bucket_by or keys)), F.lit(buckets))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        if matching is None:
            return super().read()
        bucket_ids = {
            bucket for (bucket,) in matching.select(self._bucket).distinct().collect()
        }
        manifest = self._manifest()
        folders = [
            folder
            for folder in manifest.folders
            if self._bucket_of(folder) in bucket_ids
        ]
        return self._current(manifest, folders, matching)

    def write_files(self, df: DataFrame) -> list[str]:
        return super().write_files(df.withColumn(self.partition_by[0], self._bucket))

    def _compact_if_due(self) -> None:
        manifest = self._manifest()
        write_counts = Counter(map(self._bucket_of, manifest.folders))
        buckets_to_compact = {
            bucket
            for bucket, count in write_counts.items()
            if count > self.compact_after
        }
        if folders_to_compact := [
            folder
            for folder in manifest.folders
            if self._bucket_of(folder) in buckets_to_compact
        ]:
            retained = [
                folder
                for folder in manifest.folders
                if self._bucket_of(folder) not in buckets_to_compact
            ]
            compacted_df = self._current(manifest, folders_to_compact).withColumn(
                DELETED, F.lit(False)
            )
            self._commit(compacted_df, retained + self.write_files(compacted_df))

    def _bucket_of(self, folder: str) -> int:
        column, _, bucket = folder.partition("/")[2].partition("=")
        if column != self.partition_by[0]:
            raise ValueError(f"{self.root} was not written by {self.partition_by[0]}")
        return int(bucket)
