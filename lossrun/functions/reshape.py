"""Reshaping helpers for computing multiple groupings in a single pass over the claims."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.schema import ALL


def melt(label_col: str, value_col: str, columns: Mapping[str, Column | str]) -> Column:
    """Unpivot ``columns`` into rows, with names in ``label_col`` and values in ``value_col``."""
    stack_args = (
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def explode_with_all(column: Column | str) -> Column:
    """Explode each row into two: one with the column's value and one with ``ALL``."""
    return F.explode(F.array(column, F.lit(ALL)))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    columns = {name: name for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {name}" for name, sql in columns.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
