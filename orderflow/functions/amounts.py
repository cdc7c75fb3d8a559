"""Exact decimal arithmetic for monetary amounts. Overflow returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderflow.schemas import LINE_AMOUNT, TOTAL_AMOUNT


def line_amount() -> Column:
    return (col("quantity") * col("unit_price")).try_cast(LINE_AMOUNT)


def as_total(amount: Column) -> Column:
    return amount.try_cast(TOTAL_AMOUNT)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return as_total(F.sum(amount))


def sum_amounts_or_zero(amount: Column | str) -> Column:
    return as_total(sum_or_zero(amount))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
