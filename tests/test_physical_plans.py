"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from cuadre.marts.facts import read_sales
from cuadre.operators.skew import salted_join
from cuadre.registry import QUERIES
from tests.support import get_physical_plan


def count_plan_operators(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.fixture
def plan(spark, messy_root, as_if_large):
    return lambda name: get_physical_plan(QUERIES[name](spark, messy_root))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("int_sales_unioned", 3, 0),
        ("int_cashflow_unioned", 2, 0),
        ("fct_revenue", 3, 0),
        ("client_contacts", 1, 0),
        ("sales_cube", 3, 3),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (
        count_plan_operators("Scan parquet", plan_text),
        count_plan_operators("Exchange", plan_text),
    ) == (scans, shuffles)


def test_header_promotion_shuffles_data_rows_once(plan):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan("sheet_header_promote")
    )
    assert len([columns for columns in exchange_inputs if "cells#" in columns]) == 1


@pytest.mark.parametrize("name", ["cohort_retention", "visit_rhythm"])
def test_dates_are_parsed_and_names_normalised_once_per_table(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("lpad("), plan_text.count("lower(")) == (3, 3)


def test_salted_join_does_not_recompute_name_normalisation(spark, messy_root):
    workbooks_df = spark.range(3).toDF("workbook_id")
    joined_df = salted_join(
        read_sales(spark, messy_root), workbooks_df, ["workbook_id"], ["client_key"]
    )
    assert get_physical_plan(joined_df).count("lower(") == 3
