"""Load user settings from YAML files."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from cuadre.catalog import SHEETS, Sheet, validate_sheets


class SettingsError(ValueError):
    """Raised when a settings file is unreadable or invalid."""


def read_entries(path: str | Path, section: str) -> list[dict]:
    """Read the list of mappings under a top-level key of a local YAML file."""
    try:
        import yaml
    except ImportError as error:
        raise SettingsError(f"reading {path} needs the package PyYAML") from error
    try:
        document = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    entries = document.get(section) if isinstance(document, dict) else None
    if not (
        entries
        and isinstance(entries, list)
        and all(isinstance(e, dict) for e in entries)
    ):
        raise SettingsError(f"{path} must list some mappings under '{section}'")
    return entries


def read_sheets(path: str | Path) -> list[Sheet]:
    """Read the worksheet definitions under ``sheets``, each with a ``name`` and a ``header_row``.

    A sheet whose name maps to a known table is staged like that table, regardless of header row.
    """
    known_sheets = {sheet.table: sheet for sheet in SHEETS}
    sheets = []
    for entry in read_entries(path, "sheets"):
        if {key: type(value) for key, value in entry.items()} != {
            "name": str,
            "header_row": int,
        }:
            raise SettingsError(
                f"a sheet needs just a name and a header_row, got {entry}"
            )
        sheet = Sheet(**entry)
        sheets.append(replace(known_sheets.get(sheet.table, sheet), **entry))
    try:
        validate_sheets(sheets)
    except ValueError as error:
        raise SettingsError(f"{path}: {error}") from error
    return sheets
