"""Country-code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_country(code: Column) -> Column:
    """Upper-case under full Unicode case mapping; null becomes ''; nothing is trimmed.

    ' KY' stays ' KY' on purpose: screening compares codes exactly as sent.
    """
    return F.upper(F.coalesce(code, F.lit("")))
