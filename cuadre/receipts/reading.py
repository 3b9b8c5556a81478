"""Extract the vendor, number, date and total from receipt photos.

Only the OCR step runs in Python. It runs in the same stage as the photo scan, so images are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.cells import parse_date
from cuadre.functions.text import normalize_text
from cuadre.receipts.till_print import TillPrintRecogniser

RECEIPT_KEY = ("workbook_id", "receipt_id")

MAX_GLYPH_TEMPLATES = 10_000

Recogniser = Callable[[bytes | None], str | None]


def read_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``<folder>/workbook_id=<id>/``, using each path as the ``receipt_id``."""
    photos_df = spark.read.format("binaryFile").load(folder)
    return photos_df.selectExpr(
        "bigint(workbook_id)", "path AS receipt_id", "content AS image"
    )


def till_print_recogniser(glyphs_df: DataFrame) -> Recogniser:
    """Build a recogniser for greyscale PNGs from glyph templates (``symbol`` and ``pixels``)."""
    templates = (
        glyphs_df.select("symbol", "pixels")
        .orderBy("symbol")
        .take(MAX_GLYPH_TEMPLATES + 1)
    )
    if len(templates) > MAX_GLYPH_TEMPLATES:
        raise ValueError(f"there are more than {MAX_GLYPH_TEMPLATES} type specimens")
    return TillPrintRecogniser(
        [row.symbol for row in templates], [row.pixels for row in templates]
    )


def read_receipts(photos_df: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Extract ``vendor``, ``number``, ``receipt_date`` and ``amount_clp`` from each photo.

    Illegible fields are null. ``recogniser`` converts image bytes to lines of text and may call an
    external OCR engine.
    """

    @F.pandas_udf("string")
    def extract_text(images: pd.Series) -> pd.Series:
        return pd.Series(map(recogniser, images), dtype=object)

    date_text = F.translate(_extract_field(r"\b(\d\d?[/-]\d\d?[/-]\d{4})\b"), "-", "/")
    total_text = _extract_field(r"\bTOTAL\W*(\d[\d.]*)")
    return photos_df.select(*RECEIPT_KEY, extract_text("image").alias("text")).select(
        *RECEIPT_KEY,
        vendor_key(_extract_field(r"\A\s*+(?!BOLETA|FECHA|TOTAL)(.+)")).alias("vendor"),
        extract_receipt_number(F.col("text")).alias("number"),
        parse_date(date_text).alias("receipt_date"),
        # Unlike the worksheets, receipts use "." as the thousands separator.
        F.replace(total_text, F.lit(".")).try_cast("double").alias("amount_clp"),
    )


def vendor_key(name: Column) -> Column:
    """Normalise a vendor name and strip its accents, which receipt printers omit."""
    return F.translate(normalize_text(name), "áéíóúüñ", "aeiouun")


def extract_receipt_number(text: Column) -> Column:
    """Extract the number that follows the word ``boleta`` on the same line."""
    return F.regexp_extract(text, r"(?i)\bboleta[^\d\n-]{0,16}(\d+)", 1).try_cast(
        "bigint"
    )


def _extract_field(pattern: str) -> Column:
    return F.regexp_extract("text", f"(?i){pattern}", 1)
