"""Helpers for label sets of metric samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_labels(labels: Column) -> Column:
    """Labels sorted by key in binary order, as key="value" joined by ','.

    The rendered text identifies a series: two samples belong to one series
    when metric and this text are equal.  Unlike a map it can be grouped,
    joined and compared.
    """
    entries = F.array_sort(F.map_entries(labels))
    return F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'),
                                                F.coalesce(e["value"], F.lit("")), F.lit('"'))),
        ",")


def label(labels: Column, key: str) -> Column:
    """A label's value; a missing label reads as the empty string."""
    return F.coalesce(F.try_element_at(labels, F.lit(key)), F.lit(""))


def round_half_up(x: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves going up: floor(x * 10^d + 0.5) / 10^d."""
    scale = 10.0 ** digits
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
