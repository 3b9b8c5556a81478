"""Aggregates for analyzing a business's sales by dimension and benchmarking against the market."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY
from cuadre.functions.money import total
from cuadre.functions.text import normalize_text, normalize_label
from cuadre.marts.facts import filter_dated_entries, filter_sales_with_client
from cuadre.operators.frames import prevent_filter_pushdown
from cuadre.operators.periods import truncate_to_month
from cuadre.operators.quantiles import exact_quantiles
from cuadre.operators.skew import salted_join

ALL_LINES = "all"

# 2^14 HyperLogLog registers: at most about 8 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a per-workbook cube of sales, revenue and clients by year, line and payment method.

    ``rolled_up`` is a grouping ID that distinguishes rolled-up dimensions from null values: 4 for
    year, 2 for business line and 1 for payment method. ``cube`` with a distinct count would store
    and shuffle eight copies of every client, so each client is instead counted on their first row
    in each cube cell. Range partitioning by client splits large workbooks and keeps small ones
    together, so each task holds only the cells for its own workbooks.
    """
    dimension_bits = {"year": 4, "business_line": 2, "payment_method": 1}
    client_aggregates = (
        sales.withColumn("payment_method", normalize_text("payment_method"))
        .groupBy(*CLIENT_KEY, *dimension_bits)
        .agg(
            F.count("*").alias("sales"),
            F.count("price_clp").alias("priced"),
            F.sum("price_clp").alias("spent"),
        )
        .repartitionByRange(*CLIENT_KEY)
    )
    is_first = F.getbit("first_in", "rolled_up") == 1
    return (
        _with_first_occurrence_mask(client_aggregates, dimension_bits)
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(
            {
                name: F.expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy("workbook_id", "rolled_up", *dimension_bits)
        .agg(
            F.sum("sales").alias("sale_rows"),
            total("spent").alias("revenue"),
            F.try_divide(F.sum("spent"), F.sum("priced")).alias("mean_price"),
            F.count(F.when(is_first, F.col("client_key"))).alias("client_count"),
        )
    )


def _with_first_occurrence_mask(
    client_aggregates: DataFrame, dimension_bits: Mapping[str, int]
) -> DataFrame:
    """Add a ``first_in`` bitmask that flags each client's first row in every cube cell.

    Bit positions are ``rolled_up`` grouping IDs. With three dimensions, every subset is a prefix
    of some rotation, and sorting by that rotation makes a client's rows in each cell adjacent.
    """
    dimensions = list(dimension_bits)
    grand_total_id = sum(dimension_bits.values())
    flagged = client_aggregates.withColumn("first_in", F.lit(1))
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        client_window = Window.partitionBy(*CLIENT_KEY).orderBy(*sort_cols)
        is_first = F.row_number().over(client_window) == 1
        grouping_id = grand_total_id
        first_row_flags = {} if rotation else {grand_total_id: is_first}
        for name in sort_cols[:-1]:
            is_first |= ~F.lag(name).over(client_window).eqNullSafe(F.col(name))
            grouping_id -= dimension_bits[name]
            first_row_flags[grouping_id] = is_first
        mask_bits = (
            flag.cast("int") * (1 << bit) for bit, flag in first_row_flags.items()
        )
        flagged = flagged.withColumn("first_in", sum(mask_bits, F.col("first_in")))
    return flagged


def compute_price_benchmarks(sales: DataFrame) -> DataFrame:
    """Compare each workbook's median price per line and style with the exact market quartiles."""
    product_cols = ("business_line", "style")
    # Emit each price twice: once for its workbook and once with a null workbook ID for the market.
    prices = (
        prevent_filter_pushdown(sales, "price_clp")
        .filter("price_clp > 0")
        .withColumn("style", normalize_label("style"))
        .withColumn("workbook_id", F.explode(F.array("workbook_id", F.lit(None))))
    )
    quartiles = exact_quantiles(
        prices,
        ["workbook_id", *product_cols],
        "price_clp",
        {"p25": 0.25, "median": 0.5, "p75": 0.75},
    )
    workbook_stats = quartiles.filter("workbook_id IS NOT NULL").selectExpr(
        "workbook_id",
        *product_cols,
        "group_size AS sale_rows",
        "median AS median_price",
    )
    market_stats = quartiles.filter("workbook_id IS NULL").selectExpr(
        *product_cols,
        "p25 AS market_p25",
        "median AS market_median",
        "p75 AS market_p75",
    )
    return salted_join(
        workbook_stats, market_stats, product_cols, ["workbook_id"]
    ).select(
        *workbook_stats.columns,
        "market_p25",
        "market_median",
        "market_p75",
        F.try_divide("median_price", "market_median").alias("price_index"),
    )


def estimate_amount_distribution(
    ledger: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate amount quantiles and exact min/max across workbooks, by type and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount_clp", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        prevent_filter_pushdown(ledger, "amount_clp")
        .filter("amount_clp IS NOT NULL")
        .groupBy("entry_type", F.year("transaction_date").alias("year"))
        .agg(
            F.count("*").alias("entries"),
            F.min("amount_clp").alias("min_clp"),
            F.max("amount_clp").alias("max_clp"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def build_client_sketches(sales: DataFrame) -> DataFrame:
    """Build a sale count and a mergeable HyperLogLog client sketch per business line and month."""
    return (
        filter_dated_entries(filter_sales_with_client(sales))
        .groupBy(
            "business_line", truncate_to_month("transaction_date").alias("month_start")
        )
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg(F.xxhash64(*CLIENT_KEY), _SKETCH_BITS).alias("clients"),
        )
    )


def estimate_active_clients(
    sketches: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Estimate monthly and trailing distinct clients from sketches, per line and for ``all``."""
    is_current_month = F.col("months_on") == 0
    return (
        sketches.withColumn(
            "business_line", F.explode(F.array("business_line", F.lit(ALL_LINES)))
        )
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
        )
        .withColumn("month_start", F.add_months("month_start", F.col("months_on")))
        .groupBy("business_line", "month_start")
        .agg(
            F.sum(F.when(is_current_month, F.col("sale_rows"))).alias("sale_rows"),
            F.hll_union_agg(F.when(is_current_month, F.col("clients"))).alias(
                "month_clients"
            ),
            F.hll_union_agg("clients").alias("trailing_clients"),
        )
        .filter("sale_rows IS NOT NULL")
        .withColumns(
            {
                name: F.hll_sketch_estimate(name)
                for name in ("month_clients", "trailing_clients")
            }
        )
    )
