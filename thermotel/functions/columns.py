"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def first_matching_label(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (condition, label), *rest = cases
    return reduce(
        lambda acc, case: acc.when(*case), rest, F.when(condition, label)
    ).otherwise(otherwise)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to 6 decimals so that threshold comparisons don't depend on floating-point summation order."""
    return F.round(as_column(value), 6)


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key that orders rows by the given columns, with nulls last."""
    return F.struct(
        *(key for name in columns for key in (F.col(name).isNull(), F.col(name)))
    )
