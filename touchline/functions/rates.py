"""Ratios and percentages with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide two integers, rounding half away from zero to ``places`` decimals; return null for a zero divisor.

    Uses integer arithmetic because doubles cannot represent most midpoints (41/40 is stored just below 1.025).
    """
    scale = 10**places
    dividend = numerator.cast("bigint")
    divisor = F.nullif(denominator.cast("bigint"), F.lit(0))
    scaled_quotient = F.call_function(
        "div", F.abs(dividend) * (2 * scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    return (
        F.when((dividend < 0) != (divisor < 0), -scaled_quotient).otherwise(
            scaled_quotient
        )
        / scale
    )


def exact_percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return exact_ratio(part.cast("bigint") * 100, total, places=1)
