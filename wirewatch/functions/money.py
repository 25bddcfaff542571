"""Money amounts."""

from __future__ import annotations

from pyspark.sql import Column

from wirewatch.schemas import MONEY


def to_money(amount: Column) -> Column:
    """A double as decimal(18,2): its shortest decimal form rounded half away from zero.

    100000.004 becomes 100000.00 and 150000.675 becomes 150000.68. A value that does not
    fit (or NaN) becomes null instead of failing the batch.
    """
    return amount.try_cast(MONEY)


def money_text(amount: Column) -> Column:
    """A decimal amount as plain text with two decimals, '.' as separator, no grouping."""
    return amount.cast(MONEY).cast("string")
