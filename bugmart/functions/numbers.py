"""Safe division and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a null or zero denominator. Otherwise a null numerator gives null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format with fixed decimal places, rounding half up and omitting thousands separators."""
    return value.cast(f"decimal(30, {decimals})").cast("string")


def format_percent(fraction: Column, decimals: int = 2) -> Column:
    """Format a fraction as a percentage like ``7.50%``. Rounds before scaling to keep ties exact."""
    rounded = fraction.cast(f"decimal(30, {decimals + 2})")
    return concat(format_decimal(rounded * 100, decimals), lit("%"))
