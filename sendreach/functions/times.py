"""Access-log time stamps as Spark column expressions.

Both logs write times as ``dd/MMM/yyyy:HH:mm:ss``, sometimes followed by a
zone offset such as `` +0800``.  The offset is ignored and the wall-clock time
is read as UTC.  Parsing is strict: anything that is not a real calendar date
and time of day gives null instead of rolling over.

The expressions work on epoch seconds, which keeps all later arithmetic
(send windows, days, delays) in plain integer math.  The text is first
checked against one regular expression for its exact layout, then parsed by
Spark's own strict, case-insensitive datetime parser with an explicit
``+0000`` zone appended, so the result does not depend on the session time
zone and nothing can raise an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit day, three-letter month in any case, four-digit year,
# then two-digit hour, minute and second.
LOG_TIME_PATTERN = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Datetime pattern of the same layout, with a zone offset appended by us.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# The longest text the layout allows; the pattern's end anchor also matches
# before a final line break, which this bound rules out.
LOG_TIME_MAX_LENGTH = 20

SECONDS_PER_DAY = 86400


def log_time_seconds(text: Column) -> Column:
    """Epoch seconds of a log time text taken as UTC wall clock, else null.

    The text is cut at its first space, so a trailing zone is ignored.
    """
    head = F.substring_index(text, " ", 1)
    parsed = F.try_to_timestamp(F.concat(head, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT))
    valid = head.rlike(LOG_TIME_PATTERN) & (F.length(head) <= LOG_TIME_MAX_LENGTH)
    return F.when(valid, F.unix_seconds(parsed))


def seconds_to_ts(seconds: Column) -> Column:
    """Timestamp (an instant) of epoch seconds."""
    return F.timestamp_seconds(seconds)


def ts_to_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp column."""
    return F.unix_seconds(ts)


def seconds_to_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def day_number(seconds: Column) -> Column:
    """Whole UTC days since the epoch, as an integer chunk id."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("long")
