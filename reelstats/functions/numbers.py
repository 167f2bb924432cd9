"""Exact decimal sums and half-up rendering of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for exact rating sums.
EXACT_SUM_TYPE = "decimal(18,6)"


def exact_sum(col: Column) -> Column:
    """The exact sum of a rating column, or null if a rating has more than six decimals or is too large."""
    held = col.try_cast(EXACT_SUM_TYPE)
    held = F.when(held.cast("double") == col, held)
    return F.when(F.count(held) == F.count(col), F.sum(held))


def sum_of_sums(sum_col: str) -> Column:
    """The sum of exact sums, or null if one of them is missing."""
    return F.when(F.count(sum_col) == F.count(F.lit(1)), F.sum(sum_col))


def exact_mean(sum_exact: str, sum_double: str, n_col: str) -> Column:
    """sum / n as a double that is the same for equal means, whatever the order of the ratings.

    Both sides are scaled to whole numbers first. Without an exact sum, the sum
    of doubles is used.
    """
    whole = (F.col(sum_exact) * 1_000_000).cast("double")
    return F.coalesce(whole / (F.col(n_col) * 1_000_000).cast("double"), F.col(sum_double) / F.col(n_col))


def mean_half_up(sum_col: str, n_col: str, mean_col: str, empty: str = "0.00") -> Column:
    """Render sum / n with two decimals, rounding half away from zero.

    ``sum_col`` names an exact decimal sum and ``n_col`` a count. The rounding
    is done on the exact rational mean with integer division, so a mean of
    exactly 3.775 prints 3.78 whatever the nearest double is. Where the count
    is 0 or null the text is ``empty``. Without an exact sum, the double mean in
    ``mean_col`` is rendered.
    """
    s, n = f"`{sum_col}`", f"`{n_col}`"
    cents = f"((abs({s}) * 200 + {n}) div (2 * {n}))"
    sign = F.when(F.expr(f"{s} < 0 and {cents} > 0"), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(
        sign,
        F.expr(f"{cents} div 100").cast("string"),
        F.lit("."),
        F.lpad(F.expr(f"{cents} % 100").cast("string"), 2, "0"),
    )
    return F.when(F.coalesce(F.col(n_col), F.lit(0)) == 0, F.lit(empty)).otherwise(
        F.coalesce(text, F.format_string("%.2f", F.col(mean_col)))
    )
