"""Rounded means and percentages for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, try_divide, when


def rounded_ratio(
    numerator: Column, denominator: Column, factor: int = 1, scale: int = 2
) -> Column:
    """Round `factor * numerator / denominator` to `scale` decimal places, half away from zero.

    Returns null if `denominator` is 0. Both columns must hold integers. Rounding uses integer
    arithmetic because a quotient such as 201 / 200 has no exact double and could round either way.
    """
    multiplier = 10**scale
    scaled_numerator = numerator.cast("decimal(20,0)") * (2 * factor * multiplier)
    offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        call_function(
            "div", scaled_numerator + offset, when(denominator != 0, denominator * 2)
        )
        / multiplier
    )


def percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """Return `part` as a rounded percentage of `total`."""
    return rounded_ratio(part, total, factor=100, scale=scale)


def bar_length(value: Column, max_value: Column) -> Column:
    """Return the length of a chart bar as an integer percentage of the longest bar.

    The result is truncated after floating-point division, so 29 out of 100 gives 28.
    """
    return (try_divide(value, max_value) * 100).cast("int")
