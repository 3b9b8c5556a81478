"""Declarative schemas for the worksheets of a bookkeeping workbook.

Extraction, staging and the quality checks are all driven by these schemas, so renaming a header
or moving a header row only requires changing this file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

ROW_KEY = ("workbook_id", "row_num")
CLIENT_KEY = ("workbook_id", "client_key")


@dataclass(frozen=True)
class Field:
    """Mapping from a worksheet header to its column name in each layer."""

    header: str
    raw: str
    staged: str
    shared: str | None = None

    @property
    def ledger(self) -> str:
        """The column name in the unified ledger, shared by equivalent columns across sheets."""
        return self.shared or self.staged


@dataclass(frozen=True)
class Sheet:
    """Worksheet configuration: exact title, 1-based header row, entry type and schema.

    Extraction needs only ``name`` and ``header_row``. Staging also needs the ``fields`` and
    ``required``, the raw column that must be non-empty for a row to count as an entry.
    """

    name: str
    header_row: int
    entry_type: str = ""
    required: str = ""
    fields: tuple[Field, ...] = ()

    @property
    def table(self) -> str:
        """The raw table name: the title in snake_case, without symbols or emoji."""
        return "_".join(re.sub(r"[^\w\s]|_", "", self.name).lower().split())

    @property
    def model(self) -> str:
        return f"stg_{self.table}"

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def date(self) -> Field:
        return next(
            field for field in self.fields if field.ledger == "transaction_date"
        )

    @property
    def amount(self) -> Field:
        return next(field for field in self.fields if field.ledger == "amount_clp")


def validate_sheets(sheets: Sequence[Sheet]) -> None:
    """Reject an empty configuration, invalid header rows, and empty or duplicate table names."""
    if not sheets:
        raise ValueError("no sheet is configured")
    titles_by_table: dict[str, str] = {}
    for sheet in sheets:
        if sheet.header_row < 1:
            raise ValueError(
                f"{sheet.name!r}: header rows count from 1, got {sheet.header_row}"
            )
        if not sheet.table:
            raise ValueError(f"{sheet.name!r} gives an empty table name")
        if sheet.table in titles_by_table:
            raise ValueError(
                f"{titles_by_table[sheet.table]!r} and {sheet.name!r} collide in table {sheet.table!r}"
            )
        titles_by_table[sheet.table] = sheet.name


# Titles, header rows and headers match the source workbooks exactly. Fields are in column order.
TATTOOS = Sheet(
    name="Tatuajes",
    header_row=6,
    entry_type="tattoo",
    required="nombre",
    fields=(
        Field("Nombre", "nombre", "client_name"),
        Field("RUT", "rut", "client_rut"),
        Field("Comuna", "comuna", "client_comuna"),
        Field("Teléfono", "telefono", "client_phone"),
        Field("IG", "ig", "client_instagram"),
        Field("Mail", "mail", "client_email"),
        Field("Tatuaje", "tatuaje", "tattoo_description", "description"),
        Field("Zona", "zona", "body_zone"),
        Field("Fecha tattoo", "fecha_tattoo", "tattoo_date", "transaction_date"),
        Field("Precio ($)", "precio", "price_clp", "amount_clp"),
        Field("Método de Pago", "metodo_de_pago", "payment_method"),
        Field("Lugar / Modalidad", "lugar_modalidad", "location_type", "location"),
        Field("Estilo", "estilo", "style"),
        Field("Tipo Cliente", "tipo_cliente", "client_type"),
        Field("Canal Adquisición", "canal_adquisicion", "acquisition_channel"),
        Field("Notas", "notas", "notes"),
    ),
)

ARTWORKS = Sheet(
    name="Arte",
    header_row=6,
    entry_type="art",
    required="nombre",
    fields=(
        Field("Nombre", "nombre", "client_name"),
        Field("Fecha", "fecha", "sale_date", "transaction_date"),
        Field("Cuadro", "cuadro", "artwork_description", "description"),
        Field("Precio ($)", "precio", "price_clp", "amount_clp"),
        Field("Estilo", "estilo", "style"),
        Field("Notas", "notas", "notes"),
    ),
)

MAKEUP = Sheet(
    name="Maquillaje",
    header_row=6,
    entry_type="makeup",
    required="nombre",
    fields=(
        Field("Nombre", "nombre", "client_name"),
        Field("Fecha", "fecha", "booking_date", "transaction_date"),
        Field("Precio ($)", "precio", "price_clp", "amount_clp"),
        Field("Lugar", "lugar", "location"),
        Field("Estilo", "estilo", "style"),
        Field("Notas", "notas", "notes"),
    ),
)

EXPENSES = Sheet(
    name="💸 Gastos",
    header_row=8,
    entry_type="expense",
    required="fecha",
    fields=(
        Field("Fecha", "fecha", "expense_date", "transaction_date"),
        Field("Negocio", "negocio", "business"),
        Field("Descripción", "descripcion", "description"),
        Field("Categoría", "categoria", "category"),
        Field("Monto ($)", "monto", "amount_clp"),
        Field("Método de Pago", "metodo_de_pago", "payment_method"),
        Field("Notas", "notas", "notes"),
    ),
)

WITHDRAWALS = Sheet(
    name="💸 Retiros",
    header_row=8,
    entry_type="withdrawal",
    required="fecha",
    fields=(
        Field("Fecha", "fecha", "withdrawal_date", "transaction_date"),
        Field("Negocio", "negocio", "business"),
        Field("Concepto", "concepto", "concept", "description"),
        Field("Monto ($)", "monto", "amount_clp"),
        Field("Motivo", "motivo", "reason", "category"),
        Field("Método", "metodo", "payment_method"),
        Field("Notas", "notas", "notes"),
    ),
)

SALE_SHEETS = (TATTOOS, ARTWORKS, MAKEUP)
OUTFLOW_SHEETS = (EXPENSES, WITHDRAWALS)
SHEETS = SALE_SHEETS + OUTFLOW_SHEETS

BUSINESS_LINES = tuple(sheet.entry_type for sheet in SALE_SHEETS)
CASHFLOW_TYPES = tuple(sheet.entry_type for sheet in OUTFLOW_SHEETS)
