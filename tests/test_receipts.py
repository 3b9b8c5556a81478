"""Tests for receipt OCR and expense matching. Receipts and vendors created here are synthetic."""

import struct
import zlib
from datetime import date
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from cuadre.catalog import EXPENSES
from cuadre.receipts import matching, till_print
from cuadre.receipts.matching import match_receipts
from cuadre.receipts.queries import receipt_photo_matching
from cuadre.receipts.reading import read_photos, read_receipts, till_print_recogniser
from cuadre.receipts.till_print import (
    GLYPH_SHAPE,
    TillPrintRecogniser,
    decode_greyscale_png,
)
from cuadre.sources.inputs import read_input
from cuadre.staging.sheets import read_staged
from tests.support import collect_sorted


def encode_png(rows, filters=0):
    def pack_chunk(body):
        return (
            struct.pack(">I", len(body) - 4)
            + body
            + struct.pack(">I", zlib.crc32(body))
        )

    header = struct.pack(">IIBBBBB", len(rows[0]), len(rows), 8, 0, 0, 0, 0)
    pixels = zlib.compress(
        np.insert(rows, 0, filters, axis=1).astype(np.uint8).tobytes()
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR" + header)
        + pack_chunk(b"IDAT" + pixels)
        + pack_chunk(b"IEND")
    )


@pytest.fixture(scope="module")
def photograph(sample_root):
    """Return a function that renders text in a receipt typeface with skew and uneven lighting."""
    glyph_rows = pq.read_table(f"{sample_root}/receipt_glyphs.parquet").to_pylist()
    glyphs = {
        (row["typeface"], row["symbol"]): np.reshape(row["pixels"], GLYPH_SHAPE)
        for row in glyph_rows
    }

    def render(lines, typeface):
        bitmap = np.block(
            [[glyphs[typeface, char] for char in line.ljust(22)] for line in lines]
        )
        columns = np.pad(bitmap, ((9, 16), (23, 11))).T
        ink = np.transpose(
            [np.roll(column, x // 60) for x, column in enumerate(columns)]
        )
        return np.linspace(240, 150, len(ink))[:, None] * (1 - 0.4 * ink)

    return render


def test_decodes_all_png_filter_types():
    scanlines = [[10, 20, 30], [5, 1, 255], [1, 2, 3], [1, 1, 1], [1, 1, 1]]
    pixels = decode_greyscale_png(encode_png(scanlines, filters=range(5)))
    assert pixels.tolist() == [[10, 20, 30], [5, 6, 5], [6, 8, 8], [4, 7, 8], [5, 8, 9]]


@pytest.fixture
def blots():
    """Return a recogniser for a synthetic typeface with three random glyphs and a full stop."""
    glyphs = np.zeros((4, *GLYPH_SHAPE), int)
    glyphs[:3, 3:17, 2:12] = np.random.default_rng(1).random((3, 14, 10)) < 0.3
    glyphs[3, 15:17, 6:8] = 1
    return TillPrintRecogniser("ABC.", glyphs.reshape(4, -1))


def make_blotted_page(recogniser, margins):
    lines = [
        [recogniser.glyphs[i].reshape(GLYPH_SHAPE) for i in line]
        for line in ([1, 2, 3], [3, 0, 4])
    ]
    return np.pad(np.block(lines), margins)


def test_cells_are_not_extracted_for_every_candidate_grid(blots):
    photo = encode_png(220 - 150 * make_blotted_page(blots, ((9, 16), (23, 11))))
    with patch.object(till_print, "_cells", wraps=till_print._cells) as cells_spy:
        assert blots(photo) == "ABC\nC ."
    assert cells_spy.call_count <= 5


@pytest.mark.parametrize("seed", range(5))
def test_grid_search_skipping_blank_cells_matches_brute_force(blots, seed):
    rng = np.random.default_rng(seed)
    page = make_blotted_page(blots, rng.integers(0, 60, (2, 2)))
    ink = np.maximum(
        page * (rng.random(page.shape) < 0.9), rng.random(page.shape) < 0.002
    )
    scores = {
        origin: ((till_print._cells(ink, *origin) - 0.35) @ blots.glyphs.T)
        .max(axis=2)
        .sum()
        for origin in product(*map(range, GLYPH_SHAPE))
    }
    score, *origin = blots._best_grid(ink)
    assert tuple(np.mod(origin, GLYPH_SHAPE)) == max(scores, key=scores.get)
    assert score == pytest.approx(max(scores.values()), rel=1e-5)


@pytest.mark.parametrize("width", [20, 341, 2000])
def test_deskew_by_strips_matches_brute_force_column_shear(width):
    x_coords = np.arange(width)
    lines = (np.arange(90)[:, None] + x_coords // 41) % 20 < 9
    ink = (lines * np.random.default_rng(width).random(lines.shape)).astype(np.float32)
    columns = np.pad(ink, ((GLYPH_SHAPE[0], GLYPH_SHAPE[0]), (0, 0))).T
    sheared = [
        np.transpose(
            [np.roll(column, -shift) for column, shift in zip(columns, shifts)]
        )
        for shifts in np.rint(
            np.outer(till_print._DESKEW_SLOPES, x_coords - x_coords.mean())
        ).astype(int)
    ]
    expected = max(sheared, key=lambda image: (image.sum(axis=1) ** 2).sum())
    assert np.array_equal(till_print._deskew(ink), expected)


def test_read_receipts_parses_photos_and_tolerates_corrupt_files(
    spark, sample_root, photograph, tmp_path
):
    lines = [
        "TINTAS SUR",
        "BOLETA NO. 0042",
        "FECHA 05-03-2025",
        "SUBTOTAL $9",
        "TOTAL $45.990",
    ]
    files = {
        "whole": encode_png(photograph(lines, "slanted")),
        "upside down": encode_png(photograph(lines, "bold")[::-1, ::-1]),
        "torn": encode_png(photograph(lines[:-1], "plain")),
        "blank": encode_png(np.full((90, 90), 200)),
        "cut off": encode_png(photograph(lines, "plain"))[:200],
        "damaged": b"not an image",
    }
    (tmp_path / "workbook_id=7").mkdir()
    for name, content in files.items():
        (tmp_path / "workbook_id=7" / f"{name}.png").write_bytes(content)
    photos_df = read_photos(spark, str(tmp_path))
    recogniser = till_print_recogniser(read_input(spark, sample_root, "receipt_glyphs"))
    assert collect_sorted(read_receipts(photos_df, recogniser).drop("receipt_id")) == [
        *[
            (7, "tintas sur", 42, date(2025, 3, 5), total)
            for total in (45990, 45990, None)
        ],
        *[(7, None, None, None, None)] * 3,
    ]
    custom_ocr_df = read_receipts(photos_df, lambda image: "Café Ñandú\nTotal: 1.500")
    assert set(collect_sorted(custom_ocr_df, "vendor", "amount_clp")) == {
        ("cafe nandu", 1500)
    }


def test_each_expense_is_matched_to_its_nearest_receipt(
    spark, books, tmp_path, as_if_large
):
    def march(day):
        return date(2025, 3, day)

    books.entry(EXPENSES, day="ayer", amount="45.000", description="Tinta (boleta 42)")
    books.entry(EXPENSES, day=march(2), amount=900)
    books.entry(EXPENSES, day=march(2), amount=900)
    books.entry(
        EXPENSES, day=date(2025, 4, 2), amount=70, description="Té - Café Ñandú"
    )
    books.entry(EXPENSES, day=march(31), amount=70)
    books.entry(EXPENSES, day=march(1), amount=80)
    books.entry(EXPENSES, day=march(28), amount=80)
    books.entry(EXPENSES, day=date(2025, 4, 16), amount=60)
    books.entry(EXPENSES, workbook=2, day=march(2), amount=900)
    books.entry(EXPENSES, day="marzo")
    cases = {
        (1, "a", None, 42, march(1), 45000.0): (9, "number", None, "amount_differs"),
        (1, "b", None, None, march(2), 900.0): (10, "amount", None, "booked"),
        (1, "c", None, None, march(2), 900.0): (11, "amount", None, "booked"),
        (1, "d", None, None, march(2), 900.0): (None, None, None, "not_booked"),
        (1, "e", "cafe nandu", None, march(31), 70.0): (
            12,
            "amount_and_vendor",
            None,
            "booked",
        ),
        (1, "f", None, 4, march(7), 80.0): (None, None, None, "not_booked"),
        (1, "g", None, 5, march(27), 80.0): (15, "amount", None, "booked"),
        (1, "h", None, 5, march(27), 80.0): (15, "amount", "g", "booked"),
        (1, "i", None, None, march(1), 60.0): (None, None, None, "not_booked"),
        (1, "j", None, None, None, None): (None, None, None, "illegible"),
    }
    schema = (
        "workbook_id long, receipt_id string, vendor string, number long, receipt_date date,"
        " amount_clp double"
    )
    expenses_df = read_staged(spark, books.write(tmp_path), EXPENSES)
    matched_df = match_receipts(spark.createDataFrame(list(cases), schema), expenses_df)
    rows = collect_sorted(
        matched_df, "receipt_id", "row_num", "matched_by", "duplicate_of", "status"
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_expenses_are_filtered_to_candidates_before_sorting(
    spark, books, tmp_path, as_if_large
):
    day = date(2025, 3, 1)
    books.entry(EXPENSES, day=day, amount=10, description="Tinta (boleta 1)")
    books.entry(EXPENSES, day=day, amount="", description="Tinta (boleta 2)")
    books.entry(EXPENSES, day=day, amount="29.6", description="Tinta (boleta 9)")
    for amount in range(100, 150):
        books.entry(
            EXPENSES, day=day, amount=amount, description=f"Tinta (boleta {amount})"
        )
    books.entry(
        EXPENSES, workbook=2, day=day, amount=10, description="Tinta (boleta 1)"
    )
    receipts_df = spark.range(1, 4).selectExpr(
        "1L AS workbook_id",
        "id AS receipt_id",
        "'tintas sur' AS vendor",
        "id AS number",
        f"DATE '{day}' AS receipt_date",
        "id * 10D AS amount_clp",
    )
    with patch.object(
        matching, "running_totals", wraps=matching.running_totals
    ) as totals_spy:
        matched_df = match_receipts(
            receipts_df, read_staged(spark, books.write(tmp_path), EXPENSES)
        )
    assert collect_sorted(matched_df, "receipt_id", "matched_by", "status") == [
        (1, "number", "booked"),
        (2, "number", "amount_differs"),
        (3, "amount", "booked"),
    ]
    assert totals_spy.call_args_list[0].args[0].count() == 6


def test_most_sample_receipts_are_parsed_and_matched_one_to_one(spark, sample_root):
    rows = receipt_photo_matching(spark, sample_root).collect()
    assert len(rows) == read_input(spark, sample_root, "receipt_photos").count()
    assert sum(row.status == "illegible" for row in rows) < 0.1 * len(rows)
    assert sum(row.status == "booked" for row in rows) > 0.75 * len(rows)
    matches = {
        (row.row_num, row[0], row.duplicate_of or row[1]) for row in rows if row.row_num
    }
    assert len({match[:2] for match in matches}) == len(matches)
