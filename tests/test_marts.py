"""Test marts against hand-computed cases, and approximate aggregates against exact results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cuadre.catalog import ARTWORKS, EXPENSES, MAKEUP, TATTOOS, WITHDRAWALS
from cuadre.definitions import definition
from cuadre.marts import market, queries
from cuadre.policy import CLOSING_DATE
from cuadre.staging.ledger import read_ledger
from tests.support import assert_same_rows, run_reference_sql, collect_sorted

MARCH = date(2025, 3, 1)


def march(day):
    return MARCH.replace(day=day)


def days_ago(days):
    return CLOSING_DATE - timedelta(days)


@pytest.fixture
def one_month(books, tmp_path):
    books.entry(TATTOOS, client="Ana", day=march(2), amount="75,000")
    books.entry(ARTWORKS, client="Ana", day=march(2), amount="25,000")
    books.entry(EXPENSES, day=march(1), business=" ARTE", amount="10,000")
    books.entry(EXPENSES, day=march(2), business="General", amount="20,000")
    books.entry(WITHDRAWALS, day="marzo", amount="5,000")
    books.tables["business_map"].append(("arte", "art"))
    return books.write(tmp_path)


def test_identity_resolution_links_shared_contacts_transitively(spark, books, tmp_path):
    # The contact details are synthetic.
    books.entry(TATTOOS, client="c", client_phone="011112222")
    books.entry(
        TATTOOS, client="b", client_phone="+56 0 1111 2222", client_email="x@y.example"
    )
    books.entry(
        TATTOOS, client="a", client_email="X@Y.example", client_phone="no tiene"
    )
    books.entry(TATTOOS, client="d", client_phone="no tiene")
    books.entry(TATTOOS, workbook=2, client="e", client_phone="011112222")
    for sheet in (ARTWORKS, MAKEUP):
        books.entry(sheet, client="c")
    resolved_df = queries.client_identity_resolution(spark, books.write(tmp_path))
    assert collect_sorted(resolved_df.drop("workbook_id")) == [
        *((name, "a", 3, 5, True) for name in "abc"),
        *((name, name, 1, 1, False) for name in "de"),
    ]


def test_month_filter_prunes_other_partitions(spark, one_month, books, tmp_path):
    books.entry(ARTWORKS, client="Ana", day="1/4/2025")
    output = tmp_path / "facts"
    queries.mart_partitioned_sink(spark, books.write(tmp_path), str(output))
    (april_file,) = output.glob("year=2025/month=4/*.zstd.parquet")
    april_file.write_text("damaged on purpose")
    facts_df = spark.read.parquet(str(output))
    assert len(facts_df.filter("year = 2025 AND month = 3").collect()) == 2


@pytest.fixture(params=["sample", "messy"])
def any_root(request, data_dir, messy_root):
    return messy_root if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_active_clients_error_is_within_five_percent(spark, any_root):
    dtypes, exact_rows = run_reference_sql(any_root, definition("exact_active_clients"))
    result_df = queries.approx_active_clients(spark, any_root)
    estimates = {row[:3]: row[3:] for row in collect_sorted(result_df)}
    assert result_df.dtypes == dtypes
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_rows
    }


def test_approx_quantiles_rank_error_is_within_one_percent(spark, any_root):
    amounts = defaultdict(list)
    entries_df = read_ledger(spark, any_root).filter("amount_clp IS NOT NULL")
    for entry_type, day, amount in collect_sorted(
        entries_df, "entry_type", "transaction_date", "amount_clp"
    ):
        amounts[entry_type, day and day.year].append(amount)
    estimates = queries.approx_amount_quantiles(spark, any_root).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        values = amounts[row.entry_type, row.year]
        assert (row.entries, row.min_clp, row.max_clp) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in {
            0.1: row.p10,
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_sales_cube_matches_builtin_and_shuffles_about_one_row_per_cell(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sales_df = spark.range(6000).selectExpr(
        "if(id < 2000, 0, id % 100) AS workbook_id",
        "string(nullif(pmod(hash(id, 1), 15), 0)) AS client_key",
        "nullif(pmod(hash(id, 2), 3), 0) + 2020 AS year",
        "string(nullif(pmod(hash(id, 3), 3), 0)) AS business_line",
        "string(nullif(pmod(hash(id, 4), 3), 0)) AS payment_method",
        "double(nullif(id % 7, 0)) AS price_clp",
    )
    dimensions = ("year", "business_line", "payment_method")
    expected_df = sales_df.cube("workbook_id", *dimensions).agg(
        F.grouping_id().alias("rolled_up"),
        F.count("*").alias("sale_rows"),
        F.coalesce(F.sum("price_clp"), F.lit(0.0)).alias("revenue"),
        F.avg("price_clp").alias("mean_price"),
        F.count_distinct("client_key").alias("client_count"),
    )
    cube_df = market.build_sales_cube(sales_df)
    cube_rows = cube_df.collect()
    assert_same_rows(
        cube_rows, collect_sorted(expected_df.filter("rolled_up < 8"), *cube_df.columns)
    )

    plan_node = cube_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() < 1.2 * len(
        cube_rows
    )
