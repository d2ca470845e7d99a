"""Strict parsers for numbers and dates exported as strings. Malformed values become null.

A plain cast is too permissive: it accepts ``1e3``, ``+5``, ``2024-1-5`` and padded values.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, replace, substring, when

# Up to 15 integer digits with optional thousands separators, and up to two decimal places.
AMOUNT_PATTERN = r"-?(?:[0-9]{1,15}|[0-9]{1,3}(?:,[0-9]{3}){1,4})(?:\.[0-9]{1,2})?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, max_digits: int = 18) -> Column:
    """Parse an optional minus sign and up to ``max_digits`` ASCII digits as a bigint."""
    return when(
        is_full_match(text, f"-?[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def parse_cents(text: Column) -> Column:
    """Parse an amount such as ``45,542.5`` into integer cents, avoiding floating-point arithmetic."""
    amount = replace(text, lit(",")).try_cast("decimal(17,2)")
    return when(is_full_match(text, AMOUNT_PATTERN), (amount * 100).cast("bigint"))


def parse_date(
    text: Column, layouts: Sequence[str], earliest: date = date.min
) -> Column:
    """Parse a date using the first matching fixed-width format in ``layouts``, such as ``dd/MM/yyyy``.

    Invalid dates and dates before ``earliest`` become null.
    """

    def to_iso_string(date_format: str) -> Column:
        parts = [
            substring(text, date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        return when(
            is_full_match(text, re.sub("[yMd]", "[0-9]", re.escape(date_format))),
            concat_ws("-", *parts),
        )

    parsed_date = coalesce(*map(to_iso_string, layouts)).try_cast("date")
    return when(parsed_date >= lit(earliest.isoformat()).cast("date"), parsed_date)
