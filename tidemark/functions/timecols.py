"""Zone-independent time arithmetic on ``TIMESTAMP_NTZ`` columns.

Recorder times carry no zone. Spark's ``date_trunc`` returns a zoned timestamp,
``unix_micros`` only takes zoned ones and ``timestampdiff`` on NTZ values goes
through the session zone (a wall-clock time inside a daylight-saving gap moves by
an hour). Everything here measures time as a whole number of seconds or
microseconds since ``1970-01-01 00:00:00``, read off the value's own fields (days
since the epoch, hour, minute, second), and turns numbers back into NTZ values by
adding them to the NTZ epoch. Neither direction consults the session zone, and both
stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
MICROS = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400


def _epoch() -> Column:
    # A typed NTZ literal: building it from a Python datetime would go through the session zone.
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def seconds_of(value: dt.datetime) -> int:
    """Whole epoch seconds of a naive ``datetime`` (it must fall on a whole second)."""
    return int((value - EPOCH).total_seconds())


def ntz(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive ``datetime``, whatever the session zone."""
    micros = (value - EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_add("MICROSECOND", F.lit(micros), _epoch())


def from_number(name: str, unit: Column) -> Column:
    """NTZ timestamp of a column of whole nano-, micro- or milliseconds (``ns``, ``us``, ``ms``) since the epoch.

    Nanoseconds are floored to microseconds, also before 1970.
    """
    micros = F.when(unit == "ns", F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000")).when(unit == "ms", F.col(name) * 1000)
    return F.timestamp_add("MICROSECOND", micros.otherwise(F.col(name)), _epoch())


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an NTZ timestamp (negative before 1970), from its fields."""
    days = F.unix_date(ts.cast("date")).cast("long")
    clock = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    return days * F.lit(86_400 * MICROS) + clock * F.lit(MICROS) + (F.extract(F.lit("SECOND"), ts) * MICROS).cast("long")


def floor_seconds(ts: Column) -> Column:
    """Floor an NTZ timestamp to the whole second, as a ``long`` epoch second.

    Summing the whole-second fields floors by construction (also before 1970) and
    avoids the decimal fraction that microseconds need, which makes it the cheaper
    form on hot paths.
    """
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * F.lit(86_400) + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 + F.second(ts).cast("long")


def from_seconds(sec: Column) -> Column:
    """NTZ timestamp of a whole epoch second."""
    return F.timestamp_add("SECOND", sec, _epoch())


def floor_to(sec: Column, unit_seconds: int) -> Column:
    """Floor an epoch second to a multiple of ``unit_seconds`` (60 for minutes, 3600 for hours)."""
    return (F.floor(sec / F.lit(unit_seconds)) * F.lit(unit_seconds)).cast("long")


def bucket_of(sec: Column, unit_seconds: int) -> Column:
    """Index of the ``unit_seconds``-long bucket holding an epoch second."""
    return F.floor(sec / F.lit(unit_seconds)).cast("long")


def day_key(ts: Column) -> Column:
    """``yyyyMMdd`` text of an NTZ timestamp; formatting NTZ never shifts zones."""
    return F.date_format(ts, "yyyyMMdd")


def hour_key(ts: Column) -> Column:
    """Two-digit hour ``00``-``23`` of an NTZ timestamp."""
    return F.date_format(ts, "HH")


def render(ts: Column) -> Column:
    """Text form of a gap bound, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_bound(text: Column) -> Column:
    """Parse a stored gap bound, ``yyyy-MM-dd HH:mm:ss`` with ``T`` accepted for the space.

    Null or unparsable text gives null rather than an error.
    """
    cleaned = F.regexp_replace(text, "T", " ")
    shaped = F.when(cleaned.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), cleaned)
    return F.try_make_timestamp_ntz(
        F.substring(shaped, 1, 4).cast("int"),
        F.substring(shaped, 6, 2).cast("int"),
        F.substring(shaped, 9, 2).cast("int"),
        F.substring(shaped, 12, 2).cast("int"),
        F.substring(shaped, 15, 2).cast("int"),
        F.substring(shaped, 18, 2).cast("int"),
    )


def parse_day(text: Column) -> Column:
    """Midnight of an exact ``yyyyMMdd`` date; null unless it is eight digits forming a real date."""
    shaped = F.when(text.rlike(r"^[0-9]{8}\z"), text)
    return F.try_make_timestamp_ntz(
        F.substring(shaped, 1, 4).cast("int"),
        F.substring(shaped, 5, 2).cast("int"),
        F.substring(shaped, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )


def folder_day(text: str) -> dt.datetime:
    """Midnight of a ``yyyyMMdd`` string given as a Python argument."""
    return dt.datetime.strptime(text, "%Y%m%d")
