"""Event-time normalisation.

An event time is accepted in three layouts, tried in order, and printed as
`yyyy-MM-dd HH:mm:ss` (UTC):

1. year-month-day hour:minute:second
2. day/month/year hour:minute (seconds 00)
3. year month day T hour minute second Z, without separators, T and Z in either case

The year has four digits and the other fields one or two; where (3) reads several ways, earlier
fields take two digits. One space may stand before a one-digit day, and the space before the
hour matches any run of white space. Nothing else may be added. The fields must form a real
date and time in year 1 or later. Anything else falls back to the processing clock.

A pattern per layout rewrites the text into one form, which is then parsed strictly; all of it
are JVM expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as Python's str.isspace() defines it (ASCII plus Unicode spaces).
WHITESPACE_RUN = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                  r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")

YEAR = "([0-9]{4})"
MONTH = "(1[0-2]|0[1-9]|[1-9])"
DAY = "(?: (?=[1-9][^0-9]))?(3[01]|[12][0-9]|0[1-9]|[1-9])"
HOUR = "(2[0-3]|[01][0-9]|[0-9])"
MINUTE = SECOND = "([0-5][0-9]|[0-9])"

# Each layout with the order of its fields in the common form.
LAYOUTS = [
    (f"{YEAR}-{MONTH}-{DAY}{WHITESPACE_RUN}{HOUR}:{MINUTE}:{SECOND}", "$1-$2-$3 $4:$5:$6"),
    (f"{DAY}/{MONTH}/{YEAR}{WHITESPACE_RUN}{HOUR}:{MINUTE}", "$3-$2-$1 $4:$5:0"),
    (f"{YEAR}{MONTH}{DAY}[Tt]{HOUR}{MINUTE}{SECOND}[Zz]", "$1-$2-$3 $4:$5:$6"),
]
# Year 0 is none of ours.
COMMON_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

OUTPUT_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(raw: Column) -> Column:
    """The event time as a timestamp, or null when no layout reads it.

    Each step takes the text once: Spark would match all layouts again for every further mention.
    """
    common = raw
    for layout, fields in LAYOUTS:
        common = F.regexp_replace(common, rf"^{layout}\z", fields)
    return F.regexp_extract(common, COMMON_SHAPE, 0).try_cast("timestamp")


def clock_text(clock: Column) -> Column:
    """The processing clock, truncated to the second and printed like a parsed time."""
    return F.date_format(F.date_trunc("second", clock), OUTPUT_PATTERN)


def normalize_event_time(raw: Column, clock: Column) -> tuple[Column, Column]:
    """(datetime_norm, is_fallback) for a raw event time and the row's clock."""
    parsed = parse_event_time(raw)
    is_fallback = parsed.isNull()
    norm = F.coalesce(F.date_format(parsed, OUTPUT_PATTERN), clock_text(clock))
    return norm, is_fallback
