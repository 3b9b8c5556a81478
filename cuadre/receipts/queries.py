"""Entry points for processing the receipt photos in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.catalog import EXPENSES
from cuadre.receipts.matching import match_receipts
from cuadre.receipts.reading import read_receipts, till_print_recogniser
from cuadre.sources.inputs import read_input
from cuadre.staging.sheets import read_staged


def receipt_photo_matching(spark: SparkSession, root: str) -> DataFrame:
    """Extract the date, vendor and total from each receipt photo and match it to an expense."""
    recogniser = till_print_recogniser(read_input(spark, root, "receipt_glyphs"))
    receipts = read_receipts(read_input(spark, root, "receipt_photos"), recogniser)
    return match_receipts(receipts, read_staged(spark, root, EXPENSES))
