"""Time expressions on wall-clock TIMESTAMP_NTZ columns.

All of them are independent of the session time zone: shifts use interval
arithmetic, buckets are rebuilt from the clock fields and text comes from the
NTZ-to-string cast, never from ``date_format`` (which moves times that fall in
a daylight-saving gap of the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltwave.config import SHIFT_HOURS

LABEL_SEPARATOR = " - "
LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(int(n)))


def shift_timestamp(c, shift_hours: int = SHIFT_HOURS) -> Column:
    """Wall-clock time plus a fixed number of hours; nulls stay null."""
    return _col(c) + hours(shift_hours)


def hour_bucket(c) -> Column:
    """Start of the one-hour bucket [h, h + 1 hour) holding the time."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_bucket(c) -> Column:
    """Midnight of the day holding the time."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0))


def time_bucket(c, width: str) -> Column:
    """Start of the tumbling window of the given width (a Spark interval string)."""
    return F.window(_col(c), width).start


def _text(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' of a time, dropping any fraction."""
    return F.regexp_replace(F.substring(c.cast("string"), 1, 19), " ", "T")


def interval_label(start, width_hours: int = 1) -> Column:
    """Document label of a bucket: its start with date, ' - ', its end as time only."""
    start = _col(start)
    end = start + hours(width_hours)
    return F.concat(_text(start), F.lit(LABEL_SEPARATOR), F.substring(end.cast("string"), 12, 8))


def micros_of_second(c) -> Column:
    c = _col(c)
    return (F.date_part(F.lit("SECOND"), c) * F.lit(1000000)).cast("bigint") % F.lit(1000000)


def iso_timestamp(c) -> Column:
    """ISO 8601 text, with six fraction digits only when the microseconds are not zero."""
    c = _col(c)
    us = micros_of_second(c)
    base = _text(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        us == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(us.cast("string"), 6, "0")))


def parse_label(label) -> Column:
    """Hour start of a label: the text before the first ' - ' read as yyyy-MM-ddTHH:mm:ss.

    Anything that does not match the pattern exactly, or is not a real date and
    time, gives null.
    """
    head = F.substring_index(_col(label), LABEL_SEPARATOR, 1)

    def part(pos, n):
        return F.substring(head, pos, n).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(head.rlike(LABEL_PATTERN), parsed)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 on the same wall clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
