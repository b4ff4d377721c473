"""Listing-date parsing: one text column to a zone-less UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a date; a date and time with an optional fraction; ISO 8601
# with 'T', an optional fraction and an optional 'Z' or +HH:MM / -HH:MM offset.
_PLAIN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_timestamp(text: Column) -> Column:
    """Parse each value on its own; anything else, impossible dates and NULL give NULL.

    A fraction is kept to microseconds.  An offset shifts the wall-clock time
    to UTC, after which the zone is dropped.  The result does not depend on the
    session time zone.
    """
    s = text.cast("string")
    ok = s.rlike(_PLAIN) | s.rlike(_ISO)
    offset = F.regexp_extract(s, _OFFSET, 1)
    local_ts = F.regexp_replace(s, _OFFSET, "").try_cast("timestamp_ntz")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, "[^0-9]", "")
    hours = F.substring(digits, 1, 2).cast("int")
    minutes = F.substring(digits, 3, 2).cast("int")
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    shifted = F.when((offset == "") | (offset == "Z"), local_ts).otherwise(local_ts - shift)
    return F.when(ok, shifted).otherwise(F.lit(None).cast("timestamp_ntz"))


def ntz_to_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.unix_micros(F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp"))


def ntz_literal(micros: int | None) -> Column:
    """A TIMESTAMP_NTZ literal for a count of microseconds since 1970-01-01."""
    if micros is None:
        return F.lit(None).cast("timestamp_ntz")
    import datetime as _dt

    value = _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=int(micros))
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
