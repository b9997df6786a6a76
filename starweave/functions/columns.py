"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; none of it needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _sas_epoch() -> Column:
    return F.lit("1960-01-01").cast("date")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a zone-less timestamp in whole seconds.

    Milliseconds are floored to the second with exact integer arithmetic, and
    the seconds are added to 1970-01-01 00:00:00 without a time zone, so the
    result does not depend on the session time zone.
    """
    m = _col(ms)
    seconds = ((m - F.pmod(m, F.lit(1000))) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch())


def calendar_parts(ts: ColumnOrName) -> list[Column]:
    """hour, day, week, month, year and weekday of a zone-less timestamp.

    ``week`` is the ISO 8601 week, ``year`` the calendar year (so a date can sit
    in week 1 of the next year) and ``weekday`` counts from Sunday = 0.
    """
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]


def play_id(session_id: ColumnOrName, start_time: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the session id's text followed by the start time.

    The start time is rendered as ``yyyy-MM-dd HH:mm:ss`` (the text form of a
    whole-second zone-less timestamp). NULL if either input is NULL.
    """
    return F.md5(F.concat(_col(session_id).cast("string"), _col(start_time).cast("string")))


def blank_to_null_int(text: ColumnOrName) -> Column:
    """Text id to int: blank or empty text gives NULL; any other text that is
    not an integer fails the job, whatever the session's ANSI setting."""
    t = _col(text)
    parsed = t.try_cast("int")
    return (F.when(F.regexp_like(t, F.lit(r"^\s*$")), F.lit(None).cast("int"))
            .when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not an integer id: "), t)).cast("int"))
            .otherwise(parsed))


def whole_units(x: ColumnOrName) -> Column:
    """Round half away from zero to a whole number held as decimal(18,0).

    NaN, infinities and values beyond 18 digits have no such form and give NULL.
    """
    return _col(x).try_cast(T.DecimalType(18, 0))


def sas_days_to_date(days: ColumnOrName, zero_is_null: bool = True) -> Column:
    """SAS day number (days since 1960-01-01, a double) to a date.

    The day is floored first. NULL and NaN give NULL, and so does 0 unless
    ``zero_is_null`` is false; values beyond the date range give NULL too.
    """
    d = _col(days)
    missing = d.isNull() | F.isnan(d)
    if zero_is_null:
        missing = missing | (d == 0)
    offset = F.floor(d).try_cast("int")
    return F.when(~missing, F.date_add(_sas_epoch(), offset))


def code_text(code: ColumnOrName) -> Column:
    """A numeric code as list text: 7.0 becomes '7'.

    Text codes pass through unchanged. NULL, NaN, fractions and values out of
    the integer range give NULL, so they match no code.
    """
    c = _col(code)
    return F.when(
        ~F.isnan(c) & (c == F.floor(c)), c.try_cast("long").cast("string")
    )


def contains_ignore_case(text: ColumnOrName, part: ColumnOrName) -> Column:
    """True if ``part`` occurs in ``text`` as a literal substring, ignoring case."""
    return F.lower(_col(text)).contains(F.lower(_col(part)))


def is_missing(c: ColumnOrName, data_type: T.DataType) -> Column:
    """NULL, NaN for floating columns, or the text 'NaN' for text columns.

    The test is chosen by type, so text columns never reach ``isnan`` (which
    would fail under ANSI mode).
    """
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    if isinstance(data_type, T.StringType):
        return col.isNull() | (col == F.lit("NaN"))
    return col.isNull()
