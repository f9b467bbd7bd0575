"""Parsing and formatting of collection times, and UTC calendar buckets of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then optionally a space or 'T' and HH:MM with optional :SS and a fraction of up to 6 digits.
WIRE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"

WIRE_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_FORMAT = "yyyy-MM-dd HH:mm"
MISSING_TIME = "N/A"


def parse_wire_time(raw: Column) -> Column:
    """A local timestamp from a collection time string; anything else, or an impossible date, is null."""
    trimmed = F.btrim(raw, F.lit(" "))
    canonical = F.regexp_replace(trimmed, "T", " ")
    return F.when(trimmed.rlike(WIRE_TIME), canonical.try_cast("timestamp_ntz"))


def wire_time(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with fractions dropped, as machines write it."""
    return F.date_format(ts, WIRE_FORMAT)


def report_time(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM' with seconds dropped, or 'N/A' when there is no time."""
    return F.coalesce(F.date_format(ts, REPORT_FORMAT), F.lit(MISSING_TIME))


def utc_hour(instant: Column) -> Column:
    """The instant truncated to its hour in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def utc_micros(local: Column) -> Column:
    """Microseconds since 1970 of a local time read as UTC, whatever the session time zone."""
    since = local - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
