"""Value rules of the click log: blank keys, strict integers, time-string pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer: optional leading '-', ASCII digits, nothing else.
PLAIN_INT_PATTERN = r"\A-?[0-9]+\z"

# Pieces of the compact time string yyyyMMddHH...: (name, 1-based start, length).
TIME_PARTS = (("year", 1, 4), ("month", 5, 2), ("day", 7, 2), ("hour", 9, 2))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Parse a 32-bit integer; NULL for anything but a plain decimal in range.

    Spark's cast trims whitespace and accepts '+', so the text is checked first;
    ``try_cast`` then turns overflow into NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast("int"))


def time_part(ts: Column | str, start: int, length: int) -> Column:
    """Characters ``start..start+length-1`` of ``ts`` as an int; NULL if short or not digits."""
    piece = F.substring(_col(ts), start, length)
    return F.when(piece.rlike(r"\A[0-9]{%d}\z" % length), piece.try_cast("int"))


def time_parts(ts: Column | str = "ts") -> list[Column]:
    """year, month, day and hour columns cut from a compact time string."""
    return [time_part(ts, start, length).alias(name) for name, start, length in TIME_PARTS]


def is_present_key(c: Column | str) -> Column:
    """True unless the value is NULL, '' or exactly one space (the log-cleaning rule)."""
    c = _col(c)
    return c.isNotNull() & (c != "") & (c != " ")


def day_number(ts: Column | str = "ts") -> Column:
    """Days since 1970-01-01 of the date yyyyMMdd that ``ts`` starts with; NULL unless it is a real one."""
    ts = _col(ts)
    date = F.concat_ws("-", F.substring(ts, 1, 4), F.substring(ts, 5, 2), F.substring(ts, 7, 2))
    return F.when(ts.rlike(r"\A[0-9]{8}"), F.unix_date(date.try_cast("date")))


def epoch_seconds(ts: Column | str = "ts") -> Column:
    """UTC seconds since 1970 of a time yyyyMMddHHmmss; NULL unless it is exactly that and real."""
    ts = _col(ts)
    hour, minute, second = (F.substring(ts, start, 2).cast("int") for start in (9, 11, 13))
    time = F.when((hour < 24) & (minute < 60) & (second < 60), (hour * 60 + minute) * 60 + second)
    return F.when(ts.rlike(r"\A[0-9]{14}\z"), day_number(ts).cast("bigint") * 86_400 + time)
