"""Cleaning and strict parsing of manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercheck.functions.money import AMOUNT

_SPACE_CHARS = " \N{NO-BREAK SPACE}"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"\A(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def normal_code(code: Column | str) -> Column:
    """Normalize a code like a case-insensitive database: uppercase it and trim trailing spaces."""
    return ascii_upper(F.rtrim(code))


def trim_spaces(text: Column | str) -> Column:
    """Remove spaces and no-break spaces from both ends."""
    return F.btrim(text, F.lit(_SPACE_CHARS))


def parse_amount(text: Column) -> Column:
    """Parse a plain number with at most two decimal places as an amount; otherwise return null."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT))


def parse_time(text: Column) -> Column:
    """Parse a valid year-first date (1900-2099) with an optional time; otherwise return null."""
    hyphenated = F.translate(text, "/", "-")
    return F.when(
        hyphenated.rlike(_TIMESTAMP_PATTERN), hyphenated.try_cast("timestamp_ntz")
    )
