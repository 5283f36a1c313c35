"""Money columns: exact decimals, rounded half away from zero to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Warehouse type of stored money.
MONEY = DecimalType(12, 2)
# Wide type for sums of money.
MONEY_SUM = DecimalType(18, 2)
# Money rounded to cents before the warehouse cast.
WIDE_MONEY = DecimalType(38, 2)
# Exact working type for parsed amounts and prices before rounding.
WORK = DecimalType(38, 6)

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.  Decimal commas and currency signs do not match.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def to_cents(c: Column, dtype: DecimalType = MONEY) -> Column:
    """Round to cents, half away from zero; NULL when it does not fit ``dtype``.

    Spark rounds decimals HALF_UP, which is half away from zero.
    """
    return F.round(c.try_cast("decimal(38,6)"), 2).try_cast(dtype)


def plain_decimal_to_cents(
    text: Column, default: float | None = 0.0, dtype: DecimalType = MONEY
) -> Column:
    """Parse text that is a plain decimal number to cents, else ``default``."""
    parsed = to_cents(text.try_cast("decimal(38,10)"), dtype)
    value = F.when(text.rlike(PLAIN_DECIMAL), parsed)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(dtype))
