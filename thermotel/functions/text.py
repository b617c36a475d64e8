"""Expressions for fuzzy matching of strings that differ by one typo. Lengths are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the string, collapse repeated spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), " {2,}", " "))


def normalize_without_spaces(text: ColumnOrName) -> Column:
    """Lowercase the string and remove all spaces."""
    return F.replace(F.lower(text), F.lit(" "))


def remove_char_at(text: ColumnOrName, position: ColumnOrName) -> Column:
    """Remove the character at the 1-based ``position``. A position past the end leaves the string unchanged."""
    return F.overlay(as_column(text), F.lit(""), as_column(position), 1)


def explode_char_positions(text: ColumnOrName) -> Column:
    """Generate one row per 1-based character position, plus one for the position past the end."""
    return F.explode(F.sequence(F.lit(1), F.length(text) + 1))
