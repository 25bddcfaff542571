"""Label-set expressions for metric series and scrape targets.

Labels are `array<struct<name, value>>`. A label whose value is '' is the same as an
absent one, and label order carries no meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(labels: Column, name: str) -> Column:
    """The value of label `name`, '' when absent."""
    found = F.filter(labels, lambda entry: entry["name"] == F.lit(name))
    return F.coalesce(F.get(found, 0)["value"], F.lit(""))


def series_labels(labels: Column) -> Column:
    """The canonical label set of a series: '' labels dropped, sorted by name."""
    kept = F.filter(labels, lambda entry: F.coalesce(entry["value"], F.lit("")) != F.lit(""))
    return F.array_sort(kept)


def sorted_labels(labels: Column) -> Column:
    return F.array_sort(labels)
