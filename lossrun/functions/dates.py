"""Date expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs take an as-of date instead of reading the system clock, so reruns are deterministic.
DEFAULT_AS_OF = date(2026, 1, 1)


def date_literal(value: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, this handles None and mistyped years such as 0202."""
    return F.lit(value and value.isoformat()).cast("date")


def date_key(date_expr: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def date_from_key(key: str) -> Column:
    """Convert a ``date_key`` back to a date."""
    return F.expr(f"make_date(int({key} / 10000), int({key} / 100) % 100, {key} % 100)")


def month_number(date_expr: str) -> Column:
    """Return calendar months since year 0, for month differences that ignore the day."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_label(month: str) -> Column:
    """Format a ``month_number`` as yyyy-MM."""
    return F.expr(
        f"date_format(make_date(int({month} / 12), {month} % 12 + 1, 1), 'yyyy-MM')"
    )
