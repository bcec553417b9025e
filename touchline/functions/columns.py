"""Helpers for building expressions over multiple columns."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in columns])
