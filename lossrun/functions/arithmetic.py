"""Safe arithmetic that is defined for every input, even in Spark's ANSI mode.

Operands can be ``Column`` objects, column names or SQL expression strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.schema import MONEY_TOTAL


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a ``Column``; return a ``Column`` unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if it is undefined."""
    return F.zeroifnull(ratio(numerator, denominator))


def decimal_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a decimal. Use before rounding, as doubles can misround exact ties."""
    return F.try_divide(as_column(numerator).cast(MONEY_TOTAL), as_column(denominator))


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))
