"""Tests for cell parsing and normalisation. All IDs, phone numbers and emails are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from cuadre.catalog import Sheet
from cuadre.functions import cells, contacts, money, text

DATES = {
    "05/03/2024": "2024-03-05",
    "5/3/2024": "2024-03-05",
    " 5/3/2024 ": "2024-03-05",
    "\t5/3/2024\n": "2024-03-05",
    "\x0b5/3/24\x0c\r": "0024-03-05",
    "29/02/2024": "2024-02-29",
    "5/3/202": "0202-03-05",
    "5/3/0000": "0000-03-05",
    "10/10/1582": "1582-10-10",
    "30/12/2011": "2011-12-30",
    "31/12/9999": "9999-12-31",
}
UNREADABLE_DATES = [
    *["31/02/2024", "29/02/2023", "29/02/1500", "03/25/2024", "0/3/2024", "5/0/2024"],
    *[
        "2024-03-05",
        "5-3-2024",
        "5/3/2024 10:00",
        "5/ 3/2024",
        "5/3",
        "5/3/2024/1",
        "TOTAL",
    ],
    *[
        "005/3/2024",
        "5/3/02024",
        "5/3/20245",
        "5/3/-2024",
        " ",
        "5/3/2024\xa0",
        "5/3/2024\x85",
    ],
    "٥/٣/٢٠٢٤",
]

AMOUNTS = {
    "45,000": 45000.0,
    "4,5,000": 45000.0,
    "45.000": 45.0,
    " 45 ": 45.0,
    ",\t45\x0b\n,": 45.0,
    "-500": -500.0,
    "+5": 5.0,
    ".5": 0.5,
    "5.": 5.0,
    "1e3": 1000.0,
    "4.5E+04": 45000.0,
    "1_000.2_5e-0_1": 100.025,
    "1e300": 1e300,
    "0" * 50_000 + "7": 7.0,
    "0_" * 50_000 + "7": 7.0,
}
UNREADABLE_AMOUNTS = [
    *[
        " ",
        "$45,000",
        "1.234.567",
        "(500)",
        "#REF!",
        "45 mil",
        "4 5",
        "45\xa0",
        "45\x1c",
        "-",
        ".",
    ],
    *["10d", "10f", "0x10", "NaN", "inf", "Infinity", "1e999", "1e", "e3", "--5", "٤٥"],
    *["_1", "1_", "1__0", "1_.5", "1._5"],
]

SESSION_CONFIGS = [
    {},
    {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    },
]


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize("settings", SESSION_CONFIGS)
def test_dates_are_parsed_day_first(apply, configure, settings):
    configure(settings)
    assert apply(lambda cell: cells.parse_date(cell).cast("string"), DATES) == list(
        DATES.values()
    )
    assert set(apply(cells.date_status, DATES)) == {"ok"}
    assert set(apply(cells.date_status, UNREADABLE_DATES)) == {"unreadable"}
    assert set(apply(cells.date_status, ["", None])) == {"blank"}


@pytest.mark.parametrize("settings", SESSION_CONFIGS)
def test_parse_amount_accepts_only_finite_decimals(apply, configure, settings):
    configure(settings)
    assert apply(cells.parse_amount, AMOUNTS) == list(AMOUNTS.values())
    assert set(apply(cells.amount_status, UNREADABLE_AMOUNTS)) == {"unreadable"}
    assert set(apply(cells.amount_status, ["", ",", ",,", None])) == {"blank"}


def test_normalises_case_and_whitespace_but_preserves_accents(apply):
    cases = {
        " ANA\xa0\t Paz\n": "ana paz",
        "\N{IDEOGRAPHIC SPACE}JOSÉ": "josé",
        "Jose\N{COMBINING ACUTE ACCENT}": "jose\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        "\x1c": "\x1c",
        "~ ": "~",
        " \t\x85": None,
        "": None,
        None: None,
    }
    assert apply(text.normalize_text, cases) == list(cases.values())


def test_whitespace_only_row_is_blank(apply):
    blank = [[], [""], [None], [" ", "\t", "\xa0", None], ["\x1c\x1f"]]
    non_blank = [["x"], ["", None, " x"], ["\N{ZERO WIDTH SPACE}"], ["ñ"], ["\x00"]]
    assert (
        apply(text.has_content, blank + non_blank, "array<string>")
        == [False] * 5 + [True] * 5
    )


def test_table_names_match_between_spark_and_sheet_config(apply):
    tables = {
        "💸 Gastos": "gastos",
        "🖋️ Tatuajes": "tatuajes",
        "Año  2024 / Q-1": "año_2024_q1",
        "Precios\xa0Nº2\x1f½": "precios_nº2_½",
        "a_b": "ab",
        "💸": "",
    }
    assert apply(text.table_name, tables) == list(tables.values())
    assert [Sheet(title, 1).table for title in tables] == list(tables.values())


def normalise_if_valid(contact_kind):
    normalise, is_valid = contacts.CONTACT_KINDS[contact_kind]
    return lambda raw_col: F.when(is_valid(normalise(raw_col)), normalise(raw_col))


def test_national_id_has_exactly_one_valid_check_digit(apply):
    def compute_check_digit(digits):
        weighted_sum = sum(
            int(digit) * (2 + i % 6) for i, digit in enumerate(digits[::-1])
        )
        return {11: "0", 10: "K"}.get(
            11 - weighted_sum % 11, str(11 - weighted_sum % 11)
        )

    bodies = [str(number) for number in range(1_000_005, 999_999_999, 7_777_771)]
    raw_ruts = [
        f"{int(body):_}-{check}".replace("_", ".")
        for body in bodies
        for check in "0123456789k"
    ]
    valid_ruts = [rut for rut in apply(normalise_if_valid("rut"), raw_ruts) if rut]
    assert valid_ruts == [body + compute_check_digit(body) for body in bodies]
    assert set(
        apply(normalise_if_valid("rut"), ["1-9", "k2345678-5", "0" * 11, "", None])
    ) == {None}


def test_normalises_and_validates_phones_and_emails(apply):
    phones = {
        "+56 0 1111 2222": "011112222",
        "011112222": "011112222",
        "1111 2222": None,
    }
    assert apply(normalise_if_valid("phone"), phones) == list(phones.values())
    emails = {" Ana@B.Example": "ana@b.example", "a@.": "a@."}
    emails |= dict.fromkeys(["a.b@c", "@b.c", "a b@c.d", "a@b@c.d", "-", None])
    assert apply(normalise_if_valid("email"), emails) == list(emails.values())


def test_sales_and_refunds_sum_to_exactly_zero(apply):
    assert apply(money.total, [45.1, 12.2, -45.1, -12.2], "double") == [0.0]
    assert apply(money.total, [None], "double") == [0.0]


def test_round_float_noise_preserves_large_and_exact_amounts(apply):
    amounts = [1e308, -1e308, 2.0**53 - 1, 24000.5, -0.25, math.inf, None]
    assert apply(money.round_float_noise, amounts, "double") == amounts
