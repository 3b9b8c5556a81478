"""Builders for small bookkeeping datasets. All names, IDs, contacts and payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cuadre.catalog import SHEETS
from cuadre.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "binary": pa.binary(),
}


def january(day):
    return date(2026, 1, day)


def format_sheet_date(day):
    """Format a date as d/M/yyyy, the way an owner would type it."""
    return f"{day.day}/{day.month}/{day.year}"


def make_row_cells(sheet, **values):
    """Build a sheet row from values keyed by ledger name, or ``client``, ``day`` and ``amount``."""
    aliases = {
        "client": "client_name",
        "day": "transaction_date",
        "amount": "amount_clp",
    }
    ledger_values = {aliases.get(name, name): value for name, value in values.items()}
    assert set(ledger_values) <= {field.ledger for field in sheet.fields}

    def format_cell(value):
        return (
            format_sheet_date(value)
            if isinstance(value, date)
            else None if value is None else str(value)
        )

    return [format_cell(ledger_values.get(field.ledger, "")) for field in sheet.fields]


class Books:
    """Builds input tables row by row and writes them to a directory as Parquet."""

    def __init__(self):
        self.tables = {name: [] for name in SCHEMAS}

    def entry(self, sheet, workbook=1, **values):
        rows = self.tables[sheet.table]
        rows.append(
            (
                workbook,
                sheet.header_row + 1 + len(rows),
                *make_row_cells(sheet, **values),
            )
        )

    def fetch(self, sheet, run_date, rows, workbook=1, header=None, title=None):
        """Add a fetched worksheet: a title, blank rows, the header, and then ``rows``."""
        fetched_at = datetime.combine(run_date, datetime.min.time()) + timedelta(
            hours=6
        )
        for row_num, cells in enumerate(make_worksheet(sheet, rows, header), start=1):
            row = (workbook, run_date, title or sheet.name, row_num, cells, fetched_at)
            self.tables["sheet_rows"].append(row)

    def export(self, payload, workbook=1, hour=0.0):
        rows = self.tables["sheet_exports"]
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        rows.append(
            (
                len(rows) + 1,
                workbook,
                datetime(2026, 1, 1) + timedelta(hours=hour),
                text,
            )
        )

    def campaign(self, channel, start, end, spend, workbook=1):
        rows = self.tables["campaigns"]
        rows.append((len(rows) + 1, workbook, channel, start, end, spend))

    def write(self, folder, part=0, num_parts=1):
        """Write the tables to ``folder`` and return its path.

        Incrementally loaded tables are split round-robin into ``num_parts``, and only ``part``
        is written.
        """
        for name, rows in self.tables.items():
            start, step = (
                (0, 1) if name in ("campaigns", "business_map") else (part, num_parts)
            )
            columns = [column.split() for column in SCHEMAS[name].split(", ")]
            schema = pa.schema(
                [(column, _ARROW_TYPES[dtype]) for column, dtype in columns]
            )
            records = [dict(zip(schema.names, row)) for row in rows[start::step]]
            table_dir = Path(folder) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                table_dir / f"part-{start}.parquet",
            )
        return str(folder)


def make_worksheet(sheet, rows, header=None):
    preamble = [["Taller de prueba"]] + [[]] * (sheet.header_row - 2)
    return [
        *preamble[: sheet.header_row - 1],
        sheet.headers if header is None else header,
        *rows,
    ]


_BLANKS = [None, "", " ", "\t", "\xa0", "\u200b", "\x1c", "NULL"]

_CHOICES = {
    "client_name": [
        *[
            "Ana Paz",
            " ANA\xa0 PAZ\t",
            "Ana Pas",
            "Ana Pza",
            "Anna Paz",
            "na Paz",
            "Ana  Paz ",
        ],
        *[
            "José",
            "Jose",
            "Jose\u0301",
            "a",
            "b",
            "ab",
            "ba",
            "aa",
            "🙂",
            "🙂a",
            "ｚ",
            "~",
            "!",
        ],
        *["Cliente de paso"] * 8,
        *[f"Cliente {number}" for number in range(30)],
    ],
    "client_rut": [
        "12.345.678-5",
        "123456785",
        "12.345.678-4",
        "1.000.005-k",
        "k2345678-5",
        "1-9",
    ],
    "client_phone": [
        *[f"+56 0 1111 22{n:02d}" for n in range(60)],
        "011112200",
        "123",
        "no tiene",
    ],
    "client_email": [
        "a@b.example",
        " A@B.EXAMPLE",
        "a@b",
        "@b.c",
        "a b@c.d",
        "a@@b.c",
        "a@.",
        "-",
    ],
    "acquisition_channel": ["Meta Ads", " meta  ADS", "Google", "Unknown", "Feria"],
    "payment_method": ["Efectivo", "efectivo", "Débito", "De\u0301bito", "Crédito "],
    "business": ["Tatuajes", " ARTE", "maquillaje\xa0", "General", "otro"],
    "category": ["Publicidad", " publicidad", "Insumos", "Arriendo", "unknown"],
    "amount_clp": [
        *["45,000", "45000", "30,000", "80,000", "12,500.50", "4,5,000"] * 4,
        *[
            "0",
            "-45,000",
            "-30000",
            "45.000",
            ".5",
            "5.",
            "+5",
            "1e3",
            "1_000",
            " 7 ",
            "9,000,000",
        ],
    ],
}
_UNREADABLE_AMOUNTS = [
    "$45,000",
    "#REF!",
    "10d",
    "NaN",
    "inf",
    "1e999",
    "1__0",
    "1.2.3",
    " ",
]
_ODD_DATES = [
    "5/3/24",
    "5/3/202",
    "1/1/2224",
    "31/02/2024",
    "2024-03-05",
    "TOTAL",
    "\t5/3/2025\n",
]
_BAD_PAYLOADS = [
    None,
    "",
    "<html>",
    "[]",
    '{"sheet_name":"Arte","values":[["a"],["b"',
    '{"sheet_name":"Arte","values":"none"}',
    '{"sheet_name":"Arte","values":[["a"],null]}',
    '{"sheet_name":7,"values":[]}',
    '{"sheet_name":"Arte","values":[]} and more',
]


def make_messy_books(seed):
    """Generate a dataset in which nearly every row has an edge case or data quality issue."""
    rng, books = random.Random(seed), Books()

    def random_date():
        return date(2025, 12, 31) - timedelta(
            rng.choice([180, 181, *range(-20, 800, 9)])
        )

    def random_value(column, workbook):
        if column == "amount_clp" and rng.random() < 0.15:
            return rng.choice(
                [None, "", ",", *(_UNREADABLE_AMOUNTS if workbook == 1 else [])]
            )
        is_sparse = column in ("client_rut", "client_email")
        if column != "amount_clp" and rng.random() < (0.85 if is_sparse else 0.15):
            return rng.choice(_BLANKS)
        if column == "transaction_date":
            return rng.choice(_ODD_DATES) if rng.random() < 0.1 else random_date()
        return rng.choice(_CHOICES.get(column, ["uno", "Dos ", "tres\ncuatro"]))

    def random_entry(sheet, workbook):
        return {
            field.ledger: random_value(field.ledger, workbook) for field in sheet.fields
        }

    def random_layout(sheet, row_pool):
        column_order = rng.sample(range(len(sheet.fields)), len(sheet.fields))
        header = [sheet.headers[i] for i in column_order]
        rows = [
            [row[i] for i in column_order]
            for row in rng.choices(row_pool, k=rng.randrange(9))
        ]
        rows += rng.choices(
            [[], [" ", None], ["\u200b"], ["corta"], [""] * 20 + ["x"]], k=2
        )
        malformed_headers = [
            header + [None, "", "Extra"],
            header[:-1],
            header + header[:1],
            ["", None],
            [],
        ]
        return rng.choice([header] * 12 + malformed_headers), rows

    for workbook, num_entries in {1: 120, 2: 30, 3: 30, 4: 1, 5: 4}.items():
        for sheet in SHEETS:
            for _ in range(num_entries):
                entry = random_entry(sheet, workbook)
                for _ in range(rng.choice([1] * 9 + [2, 3])):
                    books.entry(sheet, workbook, **entry)
        for _ in range(num_entries // 3 + 1):
            start = random_date()
            end = rng.choice(
                [None, *(start + timedelta(n) for n in (-1, 0, 9, 64, 300))]
            )
            spend = rng.choice(
                [None, 0.0, -5.0, float("nan"), float("inf"), 45000.0, 2e5, 9e4]
            )
            channel = random_value("acquisition_channel", workbook)
            books.campaign(
                channel, rng.choice([start] * 9 + [None]), end, spend, workbook
            )

    for workbook in (1, 2, 5, 6, 7):
        for sheet in SHEETS:
            row_pool = [
                make_row_cells(sheet, **random_entry(sheet, workbook)) for _ in range(5)
            ]
            for day in rng.sample([1, 2, 3, 5, 6], rng.randrange(5)):
                header, rows = random_layout(sheet, row_pool)
                title = rng.choice(
                    [sheet.name] * 8 + [sheet.name.upper(), "💡", "Año  1/2"]
                )
                if title == sheet.name or sheet is SHEETS[day % 5]:
                    books.fetch(sheet, january(day), rows, workbook, header, title)
            for _ in range(rng.randrange(3)):
                header, rows = random_layout(sheet, row_pool)
                grid = make_worksheet(sheet, [*rows, [7, True, -1.5]], header)
                payload = {"values": grid, "sheet_name": sheet.name}
                books.export(payload, workbook, hour=rng.randrange(3))
    books.fetch(SHEETS[0], january(4), [["x"]], workbook=8, title="Hoja 7")
    books.export({"sheet_name": "", "values": [], "locale": "es"}, hour=30)
    for payload in _BAD_PAYLOADS:
        books.export(payload, hour=rng.randrange(40) / 4)

    grid = books.tables["sheet_rows"]
    grid[:] = [row for row in grid if rng.random() > 0.03]
    grid += rng.sample(grid, len(grid) // 5)
    books.tables["business_map"] = [
        ("tatuajes", "tattoo"),
        ("arte", "art"),
        ("maquillaje", "makeup"),
        ("General", "art"),
    ]
    for rows in books.tables.values():
        rng.shuffle(rows)
    return books
