"""Price arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, rint, try_divide, when

# Quotes are in thousands of currency units; messages use single units with up to ten decimals.
UNITS_PER_QUOTE = 1000
MESSAGE_DECIMALS = 10


def to_currency_units(quoted_price: Column) -> Column:
    """Convert a price quoted in thousands to currency units."""
    return quoted_price * UNITS_PER_QUOTE


def round_price(price: Column, decimals: int = MESSAGE_DECIMALS) -> Column:
    """Round off floating-point noise. Whole numbers skip the slow decimal conversion."""
    return when(price == rint(price), price).otherwise(F.round(price, decimals))


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from `start` to `end`, or null if `start` is 0."""
    return try_divide(end - start, start) * 100


def quoted_percent_change(start: Column, end: Column) -> Column:
    """Round `percent_change` to two decimals (half away from zero) for display and ranking."""
    return F.round(percent_change(start, end), 2)


def price_change_or_zero(previous_price: Column, price: Column) -> Column:
    """Return the change from the previous price, or 0 if either price is null."""
    return coalesce(price - previous_price, lit(0.0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for an even length."""
    size = F.size(sorted_values)
    lower, upper = (
        get(sorted_values, (n / 2).cast("int")).cast("double") for n in (size - 1, size)
    )
    return (lower + upper) / 2
