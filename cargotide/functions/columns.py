"""Helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def first_failure(**failure_conditions: Column) -> Column:
    """Return the name of the first true condition, or ``'ok'`` if there is none."""
    (name, condition), *remaining = failure_conditions.items()
    status = F.when(condition, name)
    for name, condition in remaining:
        status = status.when(condition, name)
    return status.otherwise(OK)


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def total(value: Column | str) -> Column:
    """Sum ``value`` across rows, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` across rows matching ``condition``, returning 0 if none match."""
    return total(F.when(condition, as_column(value)))


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap ``columns`` in a generator to block predicate pushdown from downstream filters and joins.

    Catalyst pushes a predicate below a projection by inlining the projected expressions, which re-evaluates a
    parsing expression for every reference. It does not push down predicates on a generator's output.
    """
    return F.inline(F.array(F.struct(*columns)))
