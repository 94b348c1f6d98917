"""Exact decimal arithmetic for monetary amounts, which are rounded only at currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
RATE_TYPE = "decimal(18,6)"


def convert_amount(amount: Column, rate: Column) -> Column:
    """Multiply ``amount`` by ``rate``, rounding half away from zero; return null on overflow."""
    return (amount * rate).try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null amounts.

    Amounts are widened first, since Spark's default sum precision only fits 10^10 large values.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(MONEY_TOTAL_TYPE))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null total with zero, for cases where null means nothing was paid."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TOTAL_TYPE))


def subtract_totals(left: Column, right: Column) -> Column:
    """Return ``left - right``. At precision 38, Spark would drop a decimal place for the carry."""
    return (left.cast("decimal(37,4)") - right.cast("decimal(37,4)")).cast(
        MONEY_TOTAL_TYPE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero.

    Decimal division would round the quotient to six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
