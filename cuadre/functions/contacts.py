"""Normalization and validation of contact details."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.text import normalize_text

# Modulo-11 checksum for the Chilean national id (RUT): digit weights from right to left, and the
# check character for each remainder of the weighted sum from 0 to 10.
_RUT_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)
_RUT_CHECK_CHARACTERS = "0K987654321"

_PHONE_DIGITS = 9


class ContactKind(NamedTuple):
    normalise: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def normalize_rut(text: Column) -> Column:
    """Strip formatting from a RUT, keeping its digits and uppercased check character."""
    return F.upper(F.regexp_replace(text, "[^0-9kK]+", ""))


def is_valid_rut(rut: Column) -> Column:
    """Check that a RUT has seven to nine digits followed by the correct check character."""
    digits = F.left(rut, F.length(rut) - 1).try_cast("bigint")
    weighted_sum = sum(
        F.floor(digits / 10**position) % 10 * weight
        for position, weight in enumerate(_RUT_WEIGHTS)
    )
    check_char = F.substring(
        F.lit(_RUT_CHECK_CHARACTERS), (weighted_sum % 11 + 1).cast("int"), 1
    )
    return rut.endswith(check_char) & rut.rlike(r"\A\d{7,9}[\dK]\z")


def normalize_phone(text: Column) -> Column:
    """Return the last nine digits of a phone number, dropping any country code."""
    return F.substring(
        F.regexp_replace(text, "[^0-9]+", ""), -_PHONE_DIGITS, _PHONE_DIGITS
    )


def is_valid_phone(phone: Column) -> Column:
    return F.length(phone) == _PHONE_DIGITS


def is_valid_email(address: Column) -> Column:
    """Check for a single ``@``, a non-empty local part, a dot in the domain and no spaces."""
    return address.rlike(r"\A[^ @]++@[^ @.]*+\.[^ @]*+\z")


CONTACT_KINDS = {
    "rut": ContactKind(normalize_rut, is_valid_rut),
    "phone": ContactKind(normalize_phone, is_valid_phone),
    "email": ContactKind(normalize_text, is_valid_email),
}
