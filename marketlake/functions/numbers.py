"""Column expressions for ratios, unit conversion and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    nanvl,
    replace,
    translate,
    try_divide,
    when,
)

from marketlake.functions.literals import ColumnOrName, as_column
from marketlake.parameters import require_one_of

UNIT_DIVISORS = {"raw": 1.0, "million": 1e6, "billion": 1e9}

# Market caps above this threshold are assumed to be in VND, and all others already in billions.
MAX_VALUE_IN_BILLIONS = 1e6


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_double_or_default(value: ColumnOrName, default: float) -> Column:
    """Cast to double, falling back to ``default`` for null, NaN or non-numeric values."""
    return nanvl(
        coalesce(as_column(value).try_cast("double"), lit(default)), lit(default)
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, factor: int = 1
) -> Column:
    """Return ``numerator / denominator * factor``, or null if the denominator is 0.

    Rounds to 2 decimals, with ties away from zero.
    """
    return F.round(try_divide(numerator, denominator) * factor, 2)


def count_percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to 2 decimals.

    Multiplies before dividing so that floating-point error does not affect how ties are rounded.
    """
    return F.round(try_divide(as_column(count) * 100, total), 2)


def as_percent(ratio: ColumnOrName) -> Column:
    """Normalize a ratio to percent. Providers mix units, so [-1, 1] is treated as a fraction."""
    ratio = as_column(ratio)
    return when(F.abs(ratio) <= 1, ratio * 100).otherwise(ratio)


def to_billions(market_cap: ColumnOrName) -> Column:
    """Normalize a market cap given in either VND or billions of VND to billions."""
    value = as_column(market_cap)
    return when(
        value > MAX_VALUE_IN_BILLIONS, convert_to_unit(value, "billion")
    ).otherwise(value)


def convert_to_unit(amount: ColumnOrName, unit: str) -> Column:
    """Scale an amount to the given unit: ``raw`` (unscaled), ``million`` or ``billion``."""
    require_one_of("unit", UNIT_DIVISORS, unit)
    return as_column(amount) / UNIT_DIVISORS[unit]


def two_decimals_text(value: ColumnOrName) -> Column:
    """Format ``1234.5`` as ``1234.50``, rounding the exact binary value with ties to even."""
    return translate(format_number(value, 2), ",", "")


def vietnamese_number_text(value: ColumnOrName) -> Column:
    """Format ``1234.5`` as ``1.234,50``, ``3.0`` as ``3`` and null as an empty string."""
    formatted = translate(format_number(value, 2), ",.", ".,")
    return coalesce(replace(formatted, lit(",00")), lit(""))
