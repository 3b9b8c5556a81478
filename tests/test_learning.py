"""Tests for model accuracy on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from cuadre.catalog import ARTWORKS, EXPENSES, ROW_KEY, TATTOOS
from cuadre.definitions import definition
from cuadre.learning import categories, prices, queries
from cuadre.learning.returns import ReturnModel
from cuadre.marts.facts import read_sales
from cuadre.sources.tables import Table
from cuadre.staging.sheets import read_staged
from tests.books import make_messy_books
from tests.support import assert_same_rows, run_reference_sql, collect_sorted


def select(root, columns, name, clauses=""):
    return run_reference_sql(
        root, f"SELECT {columns} FROM ({definition(name)}) {clauses}"
    )[1]


def assert_balanced(fitted_rows):
    residuals, factors = Counter(), {}
    for row in fitted_rows:
        assert row.season_factor >= 0 and row.expected_rows >= 0
        assert (
            factors.setdefault(row.month_start.month, row.season_factor)
            == row.season_factor
        )
        for margin in (row.month_start.month, (row.workbook_id, row.month_start.year)):
            residuals[margin] += row.expected_rows - row.sale_rows
    assert max(map(abs, residuals.values())) < 1e-7
    assert np.mean(list(factors.values())) == pytest.approx(1)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_root):
    rows = queries.revenue_forecast(spark, sample_root).collect()
    monthly_sales = select(
        sample_root, "workbook_id, month_start, revenue", "monthly_sales"
    )
    revenue = defaultdict(float, {row[:2]: row[2] for row in monthly_sales})
    expected = [
        (
            workbook,
            month,
            revenue[workbook, month],
            revenue[workbook, month.replace(year=2024)],
        )
        for workbook in {
            workbook for workbook, month in revenue if month <= queries.CUTOFF
        }
        for month in (date(2025, month_num, 1) for month_num in range(7, 13))
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast_clp < math.inf for row in rows)
    forecast_error = sum(abs(row.forecast_clp - row.actual_clp) for row in rows)
    assert forecast_error < 0.9 * sum(
        abs(row.baseline_clp - row.actual_clp) for row in rows
    )


def test_return_model_meets_auc_and_brier_score_thresholds(
    spark, sample_root, tmp_path
):
    rows = queries.return_probability_model(spark, sample_root, str(tmp_path)).collect()
    outcomes = select(
        sample_root,
        "workbook_id, client_key, count(*) FILTER (transaction_date <= '2025-06-30') AS visits,"
        " bool_or(transaction_date BETWEEN '2025-07-01' AND '2025-12-27')",
        "past_sales",
        "WHERE client_key IS NOT NULL GROUP BY ALL HAVING visits > 0",
    )
    assert_same_rows([row[:4] for row in rows], outcomes)
    returned = np.array([row.returned for row in rows])
    probabilities = np.array([row.return_probability for row in rows])
    assert np.mean(probabilities[returned][:, None] > probabilities[~returned]) > 0.85
    assert np.mean((probabilities - returned) ** 2) < 0.85 * returned.var()

    loaded_model = ReturnModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.score(read_sales(spark, sample_root), queries.CUTOFF).collect(),
        rows,
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.revenue_forecast, ["workbook_id", "month_start", "forecast_clp"]),
        (
            queries.return_probability_model,
            ["workbook_id", "client_key", "return_probability"],
        ),
    ],
)
def test_no_leakage_from_post_cutoff_or_undated_sales(
    spark, messy_root, tmp_path, query, columns
):
    books = make_messy_books(seed=1)
    for i in range(40):
        for day in (queries.CUTOFF + timedelta(1 + i), ""):
            books.entry(TATTOOS, client=f"Cliente {i}", day=day, amount=900_000)
    before_df = query(spark, messy_root)
    after_df = query(spark, books.write(tmp_path))
    assert_same_rows(
        collect_sorted(after_df, *columns), collect_sorted(before_df, *columns)
    )


def test_category_model_is_accurate_on_held_out_expenses(spark, sample_root, tmp_path):
    rows = queries.expense_category_model(spark, sample_root, str(tmp_path)).collect()
    labels = select(
        sample_root,
        "workbook_id, row_num, CASE WHEN folded_category IS NULL THEN 'unlabelled'"
        " WHEN row_num % 5 = 0 THEN 'test' ELSE 'train' END, folded_category",
        "folded_entries",
        "WHERE entry_type = 'expense'",
    )
    assert_same_rows([row[:4] for row in rows], labels)
    train_labels = {row.label for row in rows if row.split == "train"}
    assert {row.predicted_category for row in rows} <= train_labels
    test_rows = [row for row in rows if row.split == "test"]
    assert np.mean([row.label == row.predicted_category for row in test_rows]) > 0.85

    expenses_df = read_staged(spark, sample_root, EXPENSES)
    rules_df = Table(spark, str(tmp_path)).read()
    rescored = categories.predict_categories(expenses_df, rules_df).collect()
    assert_same_rows(rescored, [(*row[:2], row.predicted_category) for row in rows])


def test_price_model_is_accurate_on_held_out_sessions(spark, sample_root, tmp_path):
    rows = queries.price_model(spark, sample_root, str(tmp_path)).collect()
    splits = select(
        sample_root,
        "workbook_id, row_num, CASE WHEN coalesce(price_clp, 0) <= 0 THEN 'unpriced'"
        " WHEN row_num % 5 = 0 THEN 'test' ELSE 'train' END, price_clp",
        "stg_tatuajes",
    )
    assert_same_rows([row[:4] for row in rows], splits)
    assert all(0 < row.predicted_clp < math.inf for row in rows)
    errors = [
        abs(row.predicted_clp / row.price_clp - 1)
        for row in rows
        if row.split == "test"
    ]
    assert np.median(errors) < 0.25

    sessions_df = read_staged(spark, sample_root, TATTOOS)
    effects_df = Table(spark, str(tmp_path)).read()
    rescored = collect_sorted(
        prices.predict_prices(sessions_df, effects_df), *ROW_KEY, "predicted_clp"
    )
    assert_same_rows(rescored, [(*row[:2], row.predicted_clp) for row in rows])


@pytest.mark.parametrize(
    ("query", "sheet", "target"),
    [
        (queries.price_model, TATTOOS, "precio"),
        (queries.expense_category_model, EXPENSES, "categoria"),
    ],
)
def test_no_leakage_from_held_out_targets(
    spark, messy_root, tmp_path, query, sheet, target
):
    books = make_messy_books(seed=1)
    target_idx = len(ROW_KEY) + sheet.columns.index(target)
    rows = books.tables[sheet.table]
    rows[:] = [
        row if row[1] % 5 else (*row[:target_idx], "777", *row[target_idx + 1 :])
        for row in rows
    ]
    before_df = query(spark, messy_root)
    after_df = query(spark, books.write(tmp_path))
    columns = (*ROW_KEY, before_df.columns[-1])
    predictions = collect_sorted(before_df, *columns)
    assert all(row[-1] for row in predictions)
    assert_same_rows(collect_sorted(after_df, *columns), predictions)


def test_models_return_defaults_without_training_data(spark, books, tmp_path):
    books.entry(TATTOOS, client="Ana", day=queries.CUTOFF)
    books.entry(EXPENSES, day=queries.CUTOFF, description=None)
    root = books.write(tmp_path)
    assert collect_sorted(queries.price_model(spark, root), "predicted_clp") == [
        (None,)
    ]
    assert collect_sorted(
        queries.expense_category_model(spark, root), "predicted_category"
    ) == [(None,)]
    assert collect_sorted(
        queries.return_probability_model(spark, root), "return_probability"
    ) == [(0.5,)]
    assert (
        collect_sorted(queries.revenue_forecast(spark, root), "forecast_clp")
        == [(0.0,)] * 6
    )


@pytest.mark.parametrize(
    "months", [[1], [1, 4, 7, 10]], ids=["none returned", "all returned"]
)
def test_return_model_handles_single_class_training_data(
    spark, books, tmp_path, months
):
    for year in (2024, 2025) if len(months) > 1 else (2023,):
        for month in months:
            books.entry(ARTWORKS, client="Ana", day=date(year, month, 1))
    (client,) = queries.return_probability_model(spark, books.write(tmp_path)).collect()
    assert 0 <= client.return_probability <= 1
    assert (client.return_probability > 0.5) == client.returned


def test_segments_are_compact_and_centroids_are_saved(spark, sample_root, tmp_path):
    rows = queries.client_segments(spark, sample_root, str(tmp_path)).collect()
    rfm_columns = "workbook_id, client_key, recency_days, frequency, monetary"
    assert_same_rows(
        [row[:5] for row in rows], select(sample_root, rfm_columns, "rfm_scores")
    )

    features = np.log1p(np.array([row[2:5] for row in rows]).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) > 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.3 * (features**2).sum()
    assert_same_rows(
        [row[:5] for row in Table(spark, str(tmp_path)).read().collect()],
        [(n, int(np.sum(labels == n)), *centroids[n].tolist()) for n in range(5)],
    )


@pytest.mark.parametrize(
    "amounts", [[7, 7, 7], [1, 2, 3, 3], [1000, 1001, 1002, 1003, 1003, 1e12]]
)
def test_small_input_gets_one_segment_per_distinct_point(
    spark, books, tmp_path, amounts
):
    for client, amount in enumerate(amounts):
        books.entry(ARTWORKS, client=client, day="1/3/2025", amount=amount)
    segments_df = queries.client_segments(spark, books.write(tmp_path))
    pairs = set(collect_sorted(segments_df, "monetary", "segment"))
    assert sorted(segment for _, segment in pairs) == list(range(len(set(amounts))))


def test_lift_controls_for_seasonality(spark, books, tmp_path):
    def add_session(day):
        books.entry(
            TATTOOS, client="Ana", day=day, amount=1000, acquisition_channel="Google"
        )

    for day in (date(2025, 1, 1) + timedelta(offset) for offset in range(365)):
        for _ in range(3 if day.month == 12 else 1):
            add_session(day)
            for _ in range(9):
                books.entry(ARTWORKS, client="Ana", day=day)
    for day in range(11, 21):
        add_session(date(2025, 5, day))
    books.campaign("Google", date(2025, 5, 11), date(2025, 5, 20), 1.0)
    books.campaign("Google", date(2025, 12, 11), date(2025, 12, 20), 1.0)
    books.campaign("Google", None, None, 1.0)
    lift_df = queries.campaign_incremental_lift(spark, books.write(tmp_path))
    assert collect_sorted(
        lift_df, "campaign_id", "credited_days", "revenue", "incremental_clp"
    ) == [
        (1, 10, 10_000 + 10_000, pytest.approx(10_000, abs=500)),
        (2, 10, 30_000, pytest.approx(0, abs=500)),
        (3, 0, 0, 0),
    ]
    assert collect_sorted(lift_df.filter("z_score > 2"), "campaign_id") == [(1,)]


def test_lift_controls_for_trend(spark, books, tmp_path):
    """Workbooks 1 and 3 trend up and 2 trends down; 3 gains 100 sessions in its second campaign."""
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(365)]
    uptrend = np.linspace(1, 5, len(days))
    injected_lift = np.array([4 * (day.month == 11 and day.day <= 25) for day in days])
    rates = {1: uptrend, 2: uptrend[::-1], 3: uptrend + injected_lift}
    for workbook in range(1, 30):
        counts = np.diff(
            np.cumsum(rates.get(workbook, [2] * len(days))).astype(int), prepend=0
        )
        for day in np.repeat(days, counts):
            books.entry(
                TATTOOS,
                workbook,
                client="A",
                day=day,
                amount=1,
                acquisition_channel="Ads",
            )
    for workbook in rates:
        books.campaign("Ads", date(2025, 2, 1), date(2025, 2, 28), 1.0, workbook)
        books.campaign("Ads", date(2025, 11, 1), date(2025, 11, 30), 1.0, workbook)
    lift_df = queries.campaign_incremental_lift(spark, books.write(tmp_path))
    *ineffective, effective = sorted(lift_df.collect())
    assert all(abs(row.z_score) < 1 for row in ineffective)
    assert effective.z_score > 2 and effective.incremental_clp == pytest.approx(
        100, abs=15
    )


def test_lift_attributes_each_session_in_date_range_once(spark, messy_root):
    lift_df = queries.campaign_incremental_lift(spark, messy_root)
    expected = select(
        messy_root,
        "campaign_id, count(*), coalesce(sum(price_clp), 0)",
        "credited_sessions",
        "WHERE year(transaction_date) BETWEEN 2000 AND 2025 GROUP BY ALL",
    )
    attributed_df = lift_df.filter("sessions > 0")
    assert_same_rows(
        collect_sorted(attributed_df, "campaign_id", "sessions", "revenue"), expected
    )
    assert lift_df.count() == len(make_messy_books(seed=1).tables["campaigns"])
