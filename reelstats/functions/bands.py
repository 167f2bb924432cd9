"""Age bands of raters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the second and later bands: under 18, [18, 35), [35, 50), 50 and up.
DEFAULT_AGE_BOUNDS = (18, 35, 50)


def band_labels(bounds=DEFAULT_AGE_BOUNDS) -> list[str]:
    """Labels ``0-18``, ``18-35``, ``35-50``, ``50+`` for the default bounds."""
    lows = (0, *bounds)
    return [f"{lo}-{hi}" for lo, hi in zip(lows, bounds)] + [f"{bounds[-1]}+"]


def band_column(label: str) -> str:
    """Result column of a band's mean: ``avg_0_18`` … ``avg_50_plus``."""
    return "avg_" + label.replace("-", "_").replace("+", "_plus")


def band_columns(bounds=DEFAULT_AGE_BOUNDS) -> dict[str, str]:
    return {label: band_column(label) for label in band_labels(bounds)}


AGE_BAND_COLUMNS = band_columns()


def age_group(age: Column, bounds=DEFAULT_AGE_BOUNDS) -> Column:
    """Band label of an age; null stays null and negative ages fall in the first band.

    The chain ends in an explicit not-null test, so a null age never lands in
    a band.
    """
    labels = band_labels(bounds)
    expr = F.when(age >= bounds[-1], F.lit(labels[-1]))
    for bound, label in zip(reversed(bounds[:-1]), reversed(labels[1:-1])):
        expr = expr.when(age >= bound, F.lit(label))
    return expr.when(age.isNotNull(), F.lit(labels[0]))
