"""Column expressions for raw comma-separated trip lines.

Every helper maps Columns to a Column built from Spark's built-in expressions,
so the work stays inside whole-stage code generation.  Nothing here depends on
the session time zone: wall-clock times are parsed into TIMESTAMP_NTZ and
differences are taken between those, which is plain clock arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions (0-based) of the fields the rollups read from a trip line.
PICKUP_FIELD = 1
DROPOFF_FIELD = 2
DISTANCE_FIELD = 4
PICKUP_ZONE_FIELD = 7
DROPOFF_ZONE_FIELD = 8
FARE_FIELD = 10
# A data line needs at least this many fields to hold every field above.
MIN_FIELDS = 11

SECONDS_PER_DAY = 86400

# 'Y-M-D h:m:s': four-digit year, one or two digits for the other parts,
# exactly one space and whole seconds.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"
WALL_CLOCK_FORMAT = "yyyy-M-d H:m:s"
# A decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return (files landed with CRLF)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split on every comma; quotes carry no meaning and empty fields are kept."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.get(fields, position)


def wall_clock_instant(text: Column) -> Column:
    """Read 'Y-M-D h:m:s' as that wall-clock time in UTC; NULL unless it is a real time.

    Zero padding is optional ('2023-1-5 7:04:03' parses).  Impossible dates
    (February 30th), hour 24, minute or second 60, year 0, an ISO 'T'
    separator and fractional seconds all give NULL.  Reading the text with an
    explicit '+0000' offset keeps the session time zone out: UTC has no
    daylight-saving gaps, so every real wall-clock time maps to exactly one
    instant and differences between two of them are plain clock arithmetic.
    """
    shaped = text.rlike(WALL_CLOCK_PATTERN) & (text.substr(1, 4) != "0000")
    return F.when(
        shaped, F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(WALL_CLOCK_FORMAT + " Z"))
    )


def wall_clock_from(text: Column, instant: Column) -> Column:
    """The TIMESTAMP_NTZ of a text already read by :func:`wall_clock_instant`."""
    return F.when(instant.isNotNull(), F.to_timestamp_ntz(text, F.lit(WALL_CLOCK_FORMAT)))


def wall_clock(text: Column) -> Column:
    """Parse 'Y-M-D h:m:s' into TIMESTAMP_NTZ; NULL unless it is a real time."""
    return wall_clock_from(text, wall_clock_instant(text))


def decimal_number(text: Column) -> Column:
    """Text trimmed of spaces as a finite DOUBLE; NULL when it is not one."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def day_key(pickup_text: Column) -> Column:
    """The pickup day: the pickup text before its first space, kept as text."""
    return F.substring_index(pickup_text, " ", 1)


def month_token(day: Column) -> Column:
    """Second '-'-separated token of the day text ('01' for '2023-01-05')."""
    return F.get(F.split(day, "-", -1), 1)


def month_key(day: Column) -> Column:
    """The day text up to its second '-' ('2023-01' for '2023-01-05')."""
    return F.substring_index(day, "-", 2)


def elapsed_seconds(pickup_instant: Column, dropoff_instant: Column) -> Column:
    """Wall-clock seconds from pickup to dropoff (negative when dropoff is earlier),
    from the instants of :func:`wall_clock_instant`."""
    return F.unix_seconds(dropoff_instant) - F.unix_seconds(pickup_instant)


def wrapped_seconds(elapsed: Column) -> Column:
    """Elapsed seconds taken modulo one day into 0..86399.

    A 25-hour trip counts 3600 and a dropoff 60 s before pickup counts 86340,
    as a clock difference that ignores whole days does.
    """
    return F.pmod(elapsed, F.lit(SECONDS_PER_DAY))
