"""Exact money arithmetic. Monetary amounts are computed without floating-point conversion."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY = "decimal(20,2)"
PRICE = "decimal(10,2)"
PERCENT = "decimal(5,2)"

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def _from_hundredths(hundredths: Column, data_type: str) -> Column:
    return (hundredths * lit(Decimal("0.01"))).cast(data_type)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``MONEY`` type used in reports, replacing null with 0."""
    return coalesce(_to_column(amount), lit(0)).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts that have two decimal places, returning 0 if there are none.

    Summing cents as 64-bit integers is still exact, and much cheaper than summing high-precision
    decimals.
    """
    cents = F.sum((_to_column(amount) * 100).cast("bigint"))
    return _from_hundredths(coalesce(cents, lit(0)), MONEY)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, data_type: str = PRICE
) -> Column:
    """Divide non-negative values, rounding half-up once to two decimal places.

    Returns null if the divisor is 0. Uses integer division to avoid double rounding: decimal
    division and ``avg`` first round to a higher scale, which can cause a value just below the
    midpoint to round up.
    """
    divisor = when(_to_column(divisor) != 0, _to_column(divisor))
    hundredths = call_function("div", _to_column(dividend) * 200 + divisor, divisor * 2)
    return _from_hundredths(hundredths, data_type)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return rounded_quotient(
        _to_column(part).cast(MONEY) * 100, _to_column(total).cast(MONEY), PERCENT
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
