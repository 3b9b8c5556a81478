"""Input table readers. Each table is a single file or a directory at ``<root>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cuadre.catalog import ROW_KEY, SHEETS, Sheet
from cuadre.sources.concurrency import run_concurrently
from cuadre.sources.files import NotWrittenError, exists

SCHEMAS = {
    "sheet_rows": (
        "workbook_id bigint, run_date date, sheet_name string, row_num bigint, "
        "cells array<string>, fetched_at timestamp_ntz"
    ),
    "sheet_exports": (
        "export_id bigint, workbook_id bigint, exported_at timestamp_ntz, payload string"
    ),
    "campaigns": (
        "campaign_id bigint, workbook_id bigint, channel string, start_date date, end_date date, "
        "spend_clp double"
    ),
    "business_map": "business string, business_line string",
    "receipt_photos": "receipt_id bigint, workbook_id bigint, image binary",
    "receipt_glyphs": "glyph_id bigint, typeface string, symbol string, pixels array<int>",
    **{
        sheet.table: ", ".join(
            [f"{name} bigint" for name in ROW_KEY]
            + [f"{name} string" for name in sheet.columns]
        )
        for sheet in SHEETS
    },
}

_BATCH_LIMIT = ("maxBytesPerTrigger", 256 << 30)

# By default, Spark skips files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = ("maxFileAge", "365000d")

# A SQL literal per data type for a sentinel that never occurs as a row key or cell value.
_MISSING_COLUMN_SENTINELS = {
    "bigint": f"{2**63 - 1}L",
    "int": f"{2**31 - 1}",
    "string": "'\U0010ffff absent'",
}


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns required for staging."""


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_input(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    return stream_files(spark, table_path(root, name), SCHEMAS[name], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream.

    All files are read regardless of age. A backlog is processed in bounded micro-batches, so an
    interruption loses little work.
    """
    if not exists(spark, path):
        raise NotWrittenError(f"there is no {path} to stream from")
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else _BATCH_LIMIT
    reader = spark.readStream.schema(schema).option(*limit).option(*_MAX_FILE_AGE)
    # The file stream source rejects a plain path to a single file but accepts a glob matching it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_raw(
    spark: SparkSession, root: str, sheet: Sheet, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a sheet's raw table, resolving raw names or headers as in ``select_raw_columns``.

    The stream fails if a file is missing a column that the job uses.
    """
    dtypes = dict.fromkeys(ROW_KEY, "bigint") | dict.fromkeys(sheet.columns, "string")
    headers = {
        field.raw: field.header
        for field in sheet.fields
        if field.header.lower() != field.raw
    }
    schema = _schema_with_sentinel_defaults(
        dtypes | dict.fromkeys(headers.values(), "string")
    )

    def resolve_column(name: str) -> Column:
        value = F.raise_error(f"a file of raw table {sheet.table} lacks {name}")
        for source in filter(None, (headers.get(name), name)):
            value = F.when(_is_column_missing(source, dtypes[name]), value).otherwise(
                F.col(f"`{source}`")
            )
        return value.alias(name)

    stream_df = stream_files(
        spark, table_path(root, sheet.table), schema, files_per_batch
    )
    return stream_df.select(*map(resolve_column, dtypes))


def read_raw(spark: SparkSession, root: str, sheet: Sheet) -> DataFrame:
    """Read a sheet's raw table, checking that all files have the first file's required columns.

    The schema is inferred because an explicit schema would silently read missing columns as null.
    """
    path = table_path(root, sheet.table)
    raw_df = spark.read.parquet(path)
    selected_df = select_raw_columns(raw_df, sheet)
    if len(raw_df.inputFiles()) > 1:
        required = {*ROW_KEY, *sheet.columns, *sheet.headers}
        dtypes = {
            name: dtype
            for name, dtype in raw_df.dtypes
            if name in required and dtype in _MISSING_COLUMN_SENTINELS
        }
        _require_columns_in_all_files(spark, path, dtypes)
    return selected_df


def read_raw_tables(
    spark: SparkSession, root: str, sheets: Sequence[Sheet] = SHEETS
) -> dict[Sheet, DataFrame]:
    """Read the raw tables for several sheets, inferring their schemas concurrently."""
    read_actions = (partial(read_raw, spark, root, sheet) for sheet in sheets)
    return dict(zip(sheets, run_concurrently(spark, read_actions)))


def read_single_workbook(
    spark: SparkSession, root: str, workbook_id: int, sheets: Sequence[Sheet] = SHEETS
) -> dict[Sheet, DataFrame]:
    """Read a workbook's raw tables from one Parquet file per sheet containing only cell values.

    Rows are numbered in file order, starting after the header row.
    """
    tables = {}
    for sheet in sheets:
        cells_df = spark.read.parquet(table_path(root, sheet.table))
        key_columns = {
            "workbook_id": F.lit(workbook_id).cast("bigint"),
            "row_num": F.col("_metadata.row_index") + sheet.header_row + 1,
        }
        tables[sheet] = select_raw_columns(cells_df.withColumns(key_columns), sheet)
    return tables


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``sheet_exports``, one worksheet and its ``workbook_id`` per line.

    ``exported_at`` is the file's modification time, and ``export_id`` is a hash of the file path
    and line content. Lines without a workbook get ``workbook_id`` -1, so they are not silently lost.
    """
    exports_df = spark.read.text(path).selectExpr(
        "xxhash64(_metadata.file_path, value) AS export_id",
        "coalesce(try_cast(get_json_object(value, '$.workbook_id') AS bigint), -1) AS workbook_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS exported_at",
        "value AS payload",
    )
    return exports_df.distinct()


def select_raw_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Select a sheet's columns by name, ignoring input order and extra columns.

    A column may be stored under its raw name (``precio``) or its header (``Precio ($)``).
    """
    available = set(df.columns)
    column_mapping = {name: name for name in ROW_KEY}
    for field in sheet.fields:
        column_mapping[field.raw] = (
            field.raw if field.raw in available else field.header
        )
    missing = [
        name for name, source in column_mapping.items() if source not in available
    ]
    if missing:
        raise MissingColumnsError(f"raw table {sheet.table} lacks {', '.join(missing)}")
    if df.columns == list(column_mapping):
        return df
    return df.selectExpr(
        *(f"`{source}` AS {name}" for name, source in column_mapping.items())
    )


def _require_columns_in_all_files(
    spark: SparkSession, path: str, dtypes: Mapping[str, str]
) -> None:
    """Raise ``MissingColumnsError`` if any file is missing a required column.

    Parquet statistics prune the files that have every column, so only their footers are read.
    """
    missing_checks = {
        name: _is_column_missing(name, dtype) for name, dtype in dtypes.items()
    }
    missing_names = F.concat_ws(
        ", ", *(F.when(is_missing, name) for name, is_missing in missing_checks.items())
    )
    df = spark.read.schema(_schema_with_sentinel_defaults(dtypes)).parquet(path)
    invalid_row = (
        df.filter(reduce(or_, missing_checks.values()))
        .select("_metadata.file_path", missing_names)
        .first()
    )
    if invalid_row:
        raise MissingColumnsError(f"raw file {invalid_row[0]} lacks {invalid_row[1]}")


def _schema_with_sentinel_defaults(dtypes: Mapping[str, str]) -> StructType:
    """Build a schema that reads missing columns as ``_MISSING_COLUMN_SENTINELS``, not null."""
    schema = StructType()
    for name, dtype in dtypes.items():
        schema.add(
            name,
            DataType.fromDDL(dtype),
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
        )
    return schema


def _is_column_missing(name: str, dtype: str) -> Column:
    return F.expr(f"`{name}` = {_MISSING_COLUMN_SENTINELS[dtype]}")
