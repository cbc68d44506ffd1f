"""Aggregate expressions shared across the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def summed(*col_names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling totals up to a coarser grain."""
    return [F.expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))
