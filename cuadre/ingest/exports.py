"""Ingestion of JSON worksheet exports: ``{"sheet_name": "...", "values": [[cell, ...], ...]}``.

Each export contains a whole worksheet, so validation and header mapping require no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS
from cuadre.functions.text import has_words
from cuadre.ingest import grids
from cuadre.operators.frames import prevent_filter_pushdown, get_latest_records
from cuadre.sources.releases import Release, new_release
from cuadre.sources.scratch import materialize
from cuadre.staging.ledger import ledger_from_cells

EXPORT_METADATA_COLUMNS = ("export_id", "workbook_id", "exported_at")

# Ordering columns for a sheet's exports; the latest export has the greatest values.
RECENCY_COLUMNS = ("exported_at", "export_id")

# Spark's parser stops after the first JSON value and ignores trailing text. To detect that, the
# payload is wrapped in an envelope and followed by its own checksum, a sentinel it cannot forge.
# ``items`` parses as one value followed by the checksum only if the payload is a single value.
# ``sheet_name`` is a variant because a string field would also accept a number.
_ENVELOPE_SCHEMA = "items array<struct<sheet_name: variant, values: array<array<string>>>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Matches a numeric array element and all text since the previous match. Quoting these numbers
# preserves their formatting; otherwise the parser would render 12345678.50 as 1.23456785E7.
_NUMERIC_CELL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|:\s*+[-\d][-+.\deE]*+|[^"\d-])*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]])"
)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse exports into ``sheet_name`` and ``grid``, or ``fault`` and ``payload`` if invalid."""
    payload = F.col("payload")
    envelope = F.col("envelope")
    quoted_payload = F.regexp_replace(payload, _NUMERIC_CELL_PATTERN, '$1"$2"')
    checksum = F.sha1(payload)
    envelope_json = F.concat(
        F.lit('{"items":['),
        quoted_payload,
        F.lit(',{"values":[["'),
        checksum,
        F.lit('"]]}]}'),
    )
    parsed_exports = exports.withColumn(
        "envelope", F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    sheet = F.get(envelope["items"], 0)
    checksum_matches = F.get(envelope["items"], 1)["values"] == F.array(
        F.array(checksum)
    )
    is_single_object = envelope["damaged"].isNull() & checksum_matches
    has_name = F.schema_of_variant(sheet["sheet_name"]) == "STRING"
    has_rows = F.forall(sheet["values"], F.isnotnull)
    error_reason = (
        F.when(is_single_object & has_name & has_rows, None)
        .when(is_single_object & has_name, "no_values")
        .when(is_single_object, "no_sheet_name")
        .when(has_words(payload), "malformed")
        .otherwise("empty")
    )
    is_valid = F.isnull("fault")
    return (
        prevent_filter_pushdown(parsed_exports, "envelope")
        .withColumn("fault", error_reason)
        .select(
            *EXPORT_METADATA_COLUMNS,
            F.when(is_valid, sheet["sheet_name"].cast("string")).alias("sheet_name"),
            F.when(is_valid, F.transform(sheet["values"], _nulls_as_blanks)).alias(
                "grid"
            ),
            "fault",
            F.when(~is_valid, payload).alias("payload"),
        )
    )


def get_valid_exports(parsed_exports: DataFrame) -> DataFrame:
    """Return the successfully parsed exports, each with its ``grid``."""
    return parsed_exports.filter("fault IS NULL").select(
        *EXPORT_METADATA_COLUMNS, "sheet_name", "grid"
    )


def get_invalid_exports(parsed_exports: DataFrame) -> DataFrame:
    """Return the invalid exports, each with its error reason and original payload."""
    return parsed_exports.filter("fault IS NOT NULL").select(
        *EXPORT_METADATA_COLUMNS, "fault", "payload"
    )


def build_export_grid(parsed_exports: DataFrame) -> DataFrame:
    """Explode valid exports into rows numbered from 1, including empty and blank rows."""
    return _explode_numbered_rows(
        get_valid_exports(parsed_exports), "export_id", "workbook_id", "sheet_name"
    ).select("export_id", "row_num", "workbook_id", "sheet_name", "cells")


def validate_export_headers(parsed_exports: DataFrame) -> DataFrame:
    """Return valid exports of configured sheets with ``header`` and ``status``, as for fetches."""
    return (
        get_valid_exports(parsed_exports)
        .filter(grids.is_configured(SHEETS))
        .withColumn("header", F.get("grid", grids.header_row(SHEETS) - 1))
        .withColumn("status", grids.header_status("header"))
    )


def build_export_ledger(validated_exports: DataFrame) -> DataFrame:
    """Build the ledger, with ``export_id``, from each sheet's latest export with a valid header."""
    latest_exports = get_latest_records(
        validated_exports.filter(F.col("status") == grids.OK),
        grids.WORKSHEET_KEY,
        RECENCY_COLUMNS,
    )
    mapped_exports = latest_exports.withColumns(
        {
            "table_name": grids.destination_table(SHEETS),
            "positions": grids.stored_positions("header", SHEETS),
        }
    )
    data_rows = (
        _explode_numbered_rows(
            mapped_exports,
            "export_id",
            "workbook_id",
            "sheet_name",
            "table_name",
            "positions",
        )
        .filter(grids.is_data_row(SHEETS))
        .withColumn("cells", grids.cells_at("cells", "positions"))
    )
    return ledger_from_cells(data_rows, carry=["export_id"])


def ingest_exports(exports: DataFrame, root: str) -> Release:
    """Ingest exports into a new release with ``ledger``, ``bad_exports`` and ``failed_sheets``."""
    parsed_exports = materialize(parse_exports(exports))
    validated_exports = validate_export_headers(parsed_exports)
    failed_sheets = validated_exports.filter(F.col("status") != grids.OK).select(
        *EXPORT_METADATA_COLUMNS, "sheet_name", "status"
    )
    with new_release(exports.sparkSession, root) as release:
        release.write(
            {
                "ledger": build_export_ledger(validated_exports),
                "bad_exports": get_invalid_exports(parsed_exports),
                "failed_sheets": failed_sheets,
            }
        )
    return release


def _nulls_as_blanks(row: Column) -> Column:
    return F.transform(row, lambda cell: F.coalesce(cell, F.lit("")))


def _explode_numbered_rows(sheets: DataFrame, *passthrough_columns: str) -> DataFrame:
    rows = sheets.select(
        *passthrough_columns, F.posexplode("grid").alias("position", "cells")
    )
    return rows.select(
        *passthrough_columns,
        (F.col("position") + 1).cast("bigint").alias("row_num"),
        "cells",
    )
