"""Time expressions that do not depend on the session time zone.

Zone-less timestamps are converted through ``timestampdiff``/``timestampadd`` against the
1970-01-01 epoch, which Spark evaluates without a zone, so results are the same on every
cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
CALENDAR_SECONDS = -62_135_596_800, 253_402_300_799  # years 1 to 9999 in UTC


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less (TIMESTAMP_NTZ) value, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(col))


def ts_micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(_c(col))


def ntz_from_micros(col: str | Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ for epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _c(col), F.expr(_EPOCH_NTZ))


def utc_date_from_seconds(seconds: str | Column) -> Column:
    """UTC calendar date of whole epoch seconds; NULL outside the calendar's range."""
    return F.date_from_unix_date(F.floor(_c(seconds) / F.lit(86400)).try_cast("int"))


def instant_from_seconds(seconds: str | Column) -> Column:
    """TIMESTAMP of whole epoch seconds; NULL outside the years 1 to 9999."""
    c = _c(seconds)
    return F.when(c.between(*CALENDAR_SECONDS), F.timestamp_seconds(c))


def integer_text(col: str | Column) -> Column:
    """BIGINT value of text holding an optionally signed whole number, else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def iso_year(date: str | Column) -> Column:
    """ISO-8601 week-based year of a DATE."""
    return F.extract(F.lit("YEAROFWEEK"), _c(date)).cast("int")


def iso_week(date: str | Column) -> Column:
    """ISO-8601 week number (1-53) of a DATE."""
    return F.weekofyear(_c(date)).cast("int")


def is_weekday(date: str | Column) -> Column:
    """True for Monday to Friday."""
    return F.weekday(_c(date)) < 5


def month_key(yyyymmdd: str | Column) -> Column:
    """'yyyy-MM' of 'yyyyMMdd' text."""
    c = _c(yyyymmdd)
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2))


def calendar_date(yyyymmdd: str | Column) -> Column:
    """DATE of 'yyyyMMdd' text; NULL where the calendar has no such day."""
    c = _c(yyyymmdd)
    parts = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), parts.try_cast("date"))


def leap_year_day(date: str | Column) -> Column:
    """Place of a date's month and day in a leap year, 1 to 366, so that 1 March is always 61."""
    c = _c(date)
    return F.dayofyear(F.make_date(F.lit(2000), F.month(c), F.dayofmonth(c)))


def round_micros_half_even(micros: str | Column, step_micros: int) -> Column:
    """Round epoch microseconds to the nearest multiple of ``step_micros``, halves to even.

    Integer arithmetic only, so no value is perturbed by floating-point rounding.
    """
    m = _c(micros)
    q = F.floor(m / F.lit(step_micros))
    r = m - q * F.lit(step_micros)
    half = step_micros // 2
    up = (r > half) | ((r == half) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * F.lit(step_micros)


def iso_utc_text(ts: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' text of an instant in UTC, truncated to whole seconds."""
    wall = ntz_from_micros(ts_micros(ts))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_utc_text(text: str | Column) -> Column:
    """Instant of ISO-8601 text with a zone designator ('Z' or an offset), with or without
    fractional seconds; NULL when the text does not parse."""
    c = _c(text)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
