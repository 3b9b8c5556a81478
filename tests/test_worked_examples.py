"""Boundary tests for each business rule, using small datasets with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from cuadre.catalog import ARTWORKS, EXPENSES, MAKEUP, TATTOOS, WITHDRAWALS
from cuadre.registry import QUERIES
from tests.books import january
from tests.support import assert_same_rows


@pytest.fixture
def expect(spark, books, tmp_path):
    """Return a helper that checks a query's rows, optionally filtered, ignoring workbook_id."""

    def assert_query_rows(query_name, *expected_rows, where="true"):
        result_df = QUERIES[query_name](spark, books.write(tmp_path)).filter(where)
        assert_same_rows(result_df.drop("workbook_id").collect(), expected_rows)

    return assert_query_rows


def day(month, day_of_month=1):
    return date(2025, month, day_of_month)


def days_ago(days):
    return day(12, 31) - timedelta(days)


def add_visits(books, client, *visit_dates, sheet=ARTWORKS, **fields):
    for visit_date in visit_dates:
        books.entry(sheet, client=client, day=visit_date, **fields)


def test_sales_cube_distinguishes_null_year_from_grand_total(books, expect):
    add_visits(books, "Ana", day(1), amount=10)
    add_visits(books, " ana", "", sheet=MAKEUP)
    expect(
        "sales_cube",
        (3, 2025, None, None, 1, 10.0, 10.0, 1),
        (3, None, None, None, 1, 0.0, None, 1),
        (7, None, None, None, 2, 10.0, 10.0, 1),
        where="rolled_up IN (3, 7)",
    )


def test_market_quartiles_are_interpolated(books, expect):
    for workbook_id, amount in ((1, 10), (1, 20), (1, 0), (2, 30), (2, 70), (2, -5)):
        books.entry(ARTWORKS, workbook_id, client="Ana", amount=amount)
    market_quartiles = (17.5, 25.0, 40.0)
    expect(
        "price_benchmark",
        ("art", "unknown", 2, 15.0, *market_quartiles, 0.6),
        ("art", "unknown", 2, 50.0, *market_quartiles, 2.0),
    )


def test_cohort_retention_uses_calendar_months(books, expect):
    add_visits(books, "Ana", day(1, 31), day(2, 1), day(2, 28), amount=10)
    add_visits(books, "Eva", day(1, 1), "1/1/24", january(1), amount=1)
    expect(
        "cohort_retention", (day(1), 0, 2, 2, 1.0, 11.0), (day(1), 1, 2, 1, 0.5, 20.0)
    )


def test_client_can_reactivate_on_churn_date(books, expect):
    add_visits(books, "Stays", day(6), day(6) + timedelta(180))
    add_visits(books, "Returns", day(6), day(6) + timedelta(181))
    add_visits(books, "Leaves", day(6, 3))
    unchanged_months = [(day(month), 0, 0, 0, 3) for month in range(7, 11)]
    churn_months = (day(11), 0, 1, 1, 3), (day(12), 0, 1, 0, 2)
    expect(
        "client_base_movement", (day(6), 3, 0, 0, 3), *unchanged_months, *churn_months
    )


def test_client_is_overdue_after_more_than_twice_the_median_gap(books, expect):
    add_visits(books, "Due", days_ago(25), days_ago(25), days_ago(35), days_ago(50))
    add_visits(books, "Overdue", days_ago(26), days_ago(36), days_ago(51))
    add_visits(books, "Once", days_ago(9), days_ago(9))
    expect(
        "visit_rhythm",
        ("due", 3, 12.5, 15, 25, False),
        ("overdue", 3, 12.5, 15, 26, True),
    )


def test_tied_clients_get_the_same_score(books, expect):
    add_visits(books, "A", days_ago(0), amount=10)
    add_visits(books, "B", days_ago(0), days_ago(5), amount=5.001)
    add_visits(books, "C", days_ago(7), amount=30)
    scores = (
        ("a", 0, 1, 10.0, 2, 1, 1),
        ("b", 0, 2, 10.002, 2, 4, 1),
        ("c", 7, 1, 30.0, 1, 1, 4),
    )
    expect("rfm_scores", *scores)


def test_cross_line_conversion_requires_later_first_visit(books, expect):
    for client, makeup_date in (
        ("Later", day(1, 11)),
        ("Same day", day(1)),
        ("Undated", ""),
    ):
        add_visits(books, client, day(1))
        add_visits(books, client, makeup_date, sheet=MAKEUP)
    add_visits(books, "Only art", day(1))
    expect(
        "cross_line_clients",
        ("art", "makeup", 4, 3, 1, 10.0),
        ("art", "tattoo", 4, 0, 0, None),
        ("makeup", "art", 3, 3, 0, None),
        ("makeup", "tattoo", 3, 0, 0, None),
    )


def test_censored_client_stays_in_risk_set_through_last_observed_day(books, expect):
    add_visits(books, "Ten", days_ago(50), days_ago(40))
    add_visits(books, "Twenty", days_ago(50), days_ago(30))
    for days_observed in (9, 10, 30):
        add_visits(books, days_observed, days_ago(days_observed))
    expect(
        "return_survival_curve",
        ("unknown", 10, 4, 1, 0.75),
        ("unknown", 20, 2, 1, 0.375),
    )


def test_reverting_to_previous_contact_creates_new_version(books, expect):
    # The email addresses are synthetic.
    first, second = "a@b.example", "c@d.example"
    emails = (
        (1, first),
        (2, " A@B.EXAMPLE"),
        (3, "no tiene"),
        (4, first),
        (4, second),
        (5, first),
    )
    for month, email in emails:
        add_visits(books, "Ana", day(month), sheet=TATTOOS, client_email=email)
    expect(
        "client_contact_history",
        ("ana", "email", 1, first, day(1), day(4)),
        ("ana", "email", 2, second, day(4), day(5)),
        ("ana", "email", 3, first, day(5), None),
    )


def test_export_error_rate_of_exactly_ten_percent_does_not_alert(books, expect):
    for hour in (5.99, *[6] * 8):
        books.export({"sheet_name": "Arte", "values": []}, hour=hour)
    books.export(None, hour=6)
    windows = [(1, 0, False), *[(10, 1, False)] * 5, (9, 1, True)]
    expect(
        "stream_export_health",
        *((datetime(2026, 1, 1, n), *w) for n, w in enumerate(windows))
    )
