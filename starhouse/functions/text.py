"""Locale-independent string cleaning. Case conversion is ASCII-only, and only U+0020 counts as a space."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)


def first_token(text: Column | str, separator: str) -> Column:
    """Return the (possibly empty) substring before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return trim_to_null(text).isNull()


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving accented letters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalise_name(name: Column | str) -> Column:
    """Normalise a name for comparison: lowercase, collapse repeated spaces and trim. Empty names become null."""
    return trim_to_null(
        regexp_replace(translate(name, ascii_uppercase, ascii_lowercase), " {2,}", " ")
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, in order, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
