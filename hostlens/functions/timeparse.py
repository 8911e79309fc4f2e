"""Sample time parsing.

Accepted forms: ISO-8601 date-time ``YYYY-MM-DDTHH:MM:SS`` with an optional
fraction and an optional ``Z`` or ``+00:00`` suffix (no suffix means UTC), and
all-digit text, read as epoch seconds. Anything else, including impossible
dates, parses to null. The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|\+00:00)?$"
EPOCH_PATTERN = r"^\d+$"
MAX_EPOCH_SECONDS = (2 ** 63 - 1) // 10 ** 6  # a timestamp holds 64-bit microseconds


def epoch_time(seconds: Column) -> Column:
    """Timestamp of epoch seconds, null beyond what a timestamp can hold."""
    return F.when(F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_sample_time(text: Column) -> Column:
    """Timestamp from sample time text, null when the text is not an accepted form.

    One pattern check selects the form; ISO text without a suffix gets ``Z`` so the
    cast reads it as UTC, and impossible dates cast to null.
    """
    utc_text = (F.when(text.endswith("Z") | text.endswith("+00:00"), text)
                .otherwise(F.concat(text, F.lit("Z"))))
    return (F.when(text.rlike(ISO_PATTERN), utc_text.try_cast("timestamp"))
            .when(text.rlike(EPOCH_PATTERN), epoch_time(text.try_cast("bigint"))))


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = secs - F.floor(secs / F.lit(86400)) * F.lit(86400)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", F.date_format(day, "yyyy-MM-dd"),
        F.floor(sod / 3600).cast("int"), F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"), frac.cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC (0..23)."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(86400)) + 3, F.lit(7)).cast("int")


def utc_time_format(ts: Column, pattern: str) -> Column:
    """date_format evaluated in UTC regardless of the session time zone."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                            ts.cast("timestamp_ntz")), pattern)
