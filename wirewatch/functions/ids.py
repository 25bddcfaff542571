"""Generated identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_id(id_col: Column) -> Column:
    """True when an id can key an alert: neither null nor ''."""
    return id_col.isNotNull() & (id_col != F.lit(""))


def fresh_alert_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from `parts` (which must identify the row).

    The digest is printed as a version-8 UUID (the custom-layout version), so it never
    equals a random version-4 id sent by a producer. Being a pure function of its inputs,
    a rerun over the same rows reproduces the same ids.
    """
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-8"),
        F.substring(digest, 14, 3), F.lit("-a"),
        F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12))
