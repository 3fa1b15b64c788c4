"""Exact money totals.

Summing doubles makes the last digits depend on row order, which differs from
run to run on a cluster.  Finite amounts are summed as decimals, which is exact
and order-independent, and only the total is turned back into a double.
Infinite amounts and those of 1e18 or more don't fit the decimal; they are summed
separately as doubles so that they still show in the total and stop no job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for amounts: 18 integer digits and 10 fractional digits, so that
# two-decimal amounts are exact and finer ones keep their precision.
AMOUNT_DECIMAL = "decimal(28,10)"


def _finite(c: Column) -> Column:
    return F.abs(c) < F.lit(1e18)  # NaN counts as larger than any number


def amount_parts(c: Column) -> tuple[Column, Column]:
    """An amount as a decimal, or else, where it fits none, as a double."""
    return F.when(_finite(c), c.cast(AMOUNT_DECIMAL)), F.when(c.isNotNull() & ~_finite(c), c)


def exact_sum_parts(c: Column):
    """Aggregate expressions (decimal part, non-finite part) of a sum."""
    finite, nonfinite = amount_parts(c)
    return F.sum(finite), F.sum(nonfinite)


def combine_parts(dec: Column, nonfinite: Column) -> Column:
    """Double total from the two parts of ``exact_sum_parts``; 0 when empty."""
    total = F.coalesce(dec, F.lit(0).cast(AMOUNT_DECIMAL)).cast("double")
    return F.when(nonfinite.isNotNull(), total + nonfinite).otherwise(total)


def exact_sum(c: Column) -> Column:
    """Aggregate: exact sum of a double column, returned as a double (0 when empty)."""
    return combine_parts(*exact_sum_parts(c))
