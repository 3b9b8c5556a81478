"""One-to-one matching of receipts to booked expenses.

Rules are applied from strictest to loosest, each to the remaining unmatched records. Records with
the same match keys are sorted by date and paired like balanced parentheses (LIFO): a receipt opens
a pair, and an expense closes the most recent open one. This matches each purchase to its nearest
expense and avoids a many-to-many join: n identical purchases produce n pairs, not n^2 candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.frames import prevent_filter_pushdown, union_all
from cuadre.operators.running import running_totals
from cuadre.operators.skew import hot_key_join
from cuadre.receipts.reading import RECEIPT_KEY, extract_receipt_number, vendor_key
from cuadre.sources.scratch import materialize

# Match keys for each rule. The receipt and expense must also belong to the same workbook.
_RULES = {
    "number": ("number",),
    "amount_and_vendor": ("pesos", "vendor"),
    "amount": ("pesos",),
}

_RECEIPT_FIELDS = ("vendor", "number", "receipt_date", "amount_clp")


def match_receipts(
    receipts: DataFrame, expenses: DataFrame, max_days_late: int = 45
) -> DataFrame:
    """Return each receipt with the ``row_num`` and ``booked_clp`` of its matched expense, if any.

    An expense must be dated 0 to ``max_days_late`` days after the purchase, unless it references
    the receipt number. Duplicate photos of a numbered receipt match the same expense and point to
    the first photo in ``duplicate_of``. ``status`` is ``booked``, ``amount_differs``,
    ``not_booked`` or, if the total is missing, ``illegible``.
    """
    fallback_id = F.when(F.isnull("number"), F.col("receipt_id"))
    purchase_key = F.to_json(
        F.struct("workbook_id", *_RECEIPT_FIELDS, fallback_id)
    ).alias("purchase")
    photos = materialize(receipts.select(*RECEIPT_KEY, *_RECEIPT_FIELDS, purchase_key))

    unmatched = _union_receipts_and_expenses(photos, expenses)
    results = []
    for rule, keys in _RULES.items():
        rule_result = _with_matches(
            unmatched, keys, None if rule == "number" else max_days_late
        )
        results.append(
            rule_result.filter("partner IS NOT NULL").withColumn(
                "matched_by", F.lit(rule)
            )
        )
        unmatched = rule_result.filter("partner IS NULL").drop("partner")
    results.append(
        unmatched.withColumns({"partner": F.lit(None), "matched_by": F.lit(None)})
    )
    purchases = union_all(results).filter("opens = 1")

    status = (
        F.when(F.isnull("amount_clp"), "illegible")
        .when(F.isnull("partner"), "not_booked")
        .when(F.col("amount_clp") == F.rint("partner.amount_clp"), "booked")
        .otherwise("amount_differs")
    )
    matches = purchases.select("purchase", "first_photo", "partner", "matched_by")
    return hot_key_join(photos, matches, ["purchase"], ["receipt_id"], "left").select(
        *RECEIPT_KEY,
        "receipt_date",
        "vendor",
        "amount_clp",
        "partner.row_num",
        F.col("partner.amount_clp").alias("booked_clp"),
        "matched_by",
        F.nullif("first_photo", "receipt_id").alias("duplicate_of"),
        status.alias("status"),
    )


def _union_receipts_and_expenses(photos: DataFrame, expenses: DataFrame) -> DataFrame:
    """Union deduplicated receipts and candidate expenses into a common schema.

    Expense descriptions follow the format ``item - vendor (boleta number)``.
    """
    description = F.col("description")
    parsed_expenses = expenses.select(
        "workbook_id",
        "row_num",
        vendor_key(F.regexp_extract(description, r" - ([^(]+)", 1)).alias("vendor"),
        extract_receipt_number(description).alias("number"),
        F.col("expense_date").alias("day"),
        "amount_clp",
        F.lit(-1).alias("opens"),
    )
    unique_receipts = (
        photos.filter("amount_clp IS NOT NULL")
        .groupBy("purchase", "workbook_id", *_RECEIPT_FIELDS)
        .agg(F.min("receipt_id").alias("first_photo"), F.lit(1).alias("opens"))
        .withColumnRenamed("receipt_date", "day")
    )
    records = unique_receipts.unionByName(
        _filter_candidate_expenses(parsed_expenses, photos), allowMissingColumns=True
    )
    return records.withColumn("pesos", F.rint("amount_clp"))


def _filter_candidate_expenses(expenses: DataFrame, photos: DataFrame) -> DataFrame:
    """Keep expenses whose amount or number appears on a receipt in the same workbook.

    No rule can match other expenses. Neither side is aggregated, so adaptive query execution can
    split partitions skewed by a very frequent amount.
    """
    receipt_keys = photos.selectExpr(
        "workbook_id AS buyer", "number AS issued", "amount_clp AS paid"
    )
    same_workbook = F.col("workbook_id").eqNullSafe(F.col("buyer"))
    same_amount = same_workbook & (F.rint("amount_clp") == F.rint("paid"))
    same_number = same_workbook & (F.col("number") == F.col("issued"))
    by_amount = prevent_filter_pushdown(expenses, "amount_clp").join(
        receipt_keys, same_amount, "left_semi"
    )
    by_number = expenses.join(receipt_keys, same_number, "left_semi")
    return by_amount.unionByName(by_number.join(receipt_keys, same_amount, "left_anti"))


def _with_matches(
    records: DataFrame, keys: Sequence[str], max_days_late: int | None
) -> DataFrame:
    """Match records on ``keys`` and add the expense as ``partner`` to both rows of each pair.

    Matching records are adjacent at their nesting depth. Receipts sort before same-day expenses, so
    each depth has at most two records per day. Dates are ignored if ``max_days_late`` is None.
    """
    group_keys = ["workbook_id", *keys]
    day = F.lit(0) if max_days_late is None else F.unix_date("day")
    sort_order = ["moment", F.desc("opens"), "row_num", F.desc("first_photo")]
    with_totals = running_totals(
        records.withColumn("moment", day), group_keys, sort_order, ["opens"]
    )
    depth = F.col("running_opens") + (F.col("opens") < 0).cast("int")
    depth_window = Window.partitionBy(*group_keys, depth).orderBy(*sort_order)

    current = F.struct("moment", "row_num", "amount_clp")
    receipt = F.when(F.col("opens") > 0, current).otherwise(
        F.lag(current).over(depth_window)
    )
    expense = F.when(F.col("opens") < 0, current).otherwise(
        F.lead(current).over(depth_window)
    )
    has_all_keys = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    is_match = has_all_keys & (expense.moment - receipt.moment <= (max_days_late or 0))
    return with_totals.select(
        *records.columns, F.when(is_match, expense).alias("partner")
    )
