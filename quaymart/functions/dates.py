"""Date and timestamp expressions."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    date_format,
    datediff,
    instr,
    lit,
    octet_length,
    substring,
    timestamp_add,
    trunc,
    try_to_date,
    unix_micros,
    when,
)

_DATE_PATTERN = r"\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]\d.*)?)?)?\s*\z"


def parse_day(text: Column) -> Column:
    """Parse a `yyyy[-M[-d]]` date, ignoring surrounding whitespace and a trailing time. Return null if invalid.

    Spark's parser also accepts signs, long years and trailing garbage, which the regex rejects. The regex is more
    expensive than parsing, so strings shaped like `yyyy-MM-dd` (nearly all input) take a fast path that skips it.
    """
    looks_like_iso_date = (
        (octet_length(text) == 10)
        & (text >= "1")
        & (instr(text, "-") == 5)
        & contains(lit(digits), substring(text, 10, 1))
    )
    return when(looks_like_iso_date | text.rlike(_DATE_PATTERN), try_to_date(text))


def to_utc_time(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC `timestamp_ntz`, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, which is a cheaper grouping key than the month label."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as the `yyyy-MM` month label used in reports."""
    return date_format(date_col, "yyyy-MM")


def year_of_label(label: Column | str) -> Column:
    """Extract the `yyyy` part of a month label."""
    return substring(label, 1, 4)


def month_number(label: Column | str) -> Column:
    """Convert a month label to an integer index in which consecutive months differ by one."""
    return (
        year_of_label(label).cast("int") * 12 + substring(label, 6, 2).cast("int") - 1
    )


def delivery_days() -> Column:
    """Return the days from an order line's ship date to its receipt date; negative if the receipt date is earlier."""
    return datediff("l_receiptdate", "l_shipdate")
