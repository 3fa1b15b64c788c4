"""Reading and writing event times.

Event and landing times travel as ISO 8601 text.  A text is readable only when it
is a date, ``T``, ``hh:mm:ss``, an optional fraction and a zone (``Z`` or
``+hh:mm``/``-hh:mm``), and names a real calendar instant.  Anything else reads
as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time with a mandatory zone.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z")

# Text form of a UTC instant, e.g. 2026-03-01T08:41:28.889748+00:00.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to a timestamp (UTC instant); unreadable text gives null."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ISO 8601 UTC text (requires the UTC session time zone)."""
    return F.date_format(ts, UTC_TEXT_FORMAT)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def run_time(now=None) -> Column:
    """The job's run time: ``now`` when given (for reproducible output)."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")
