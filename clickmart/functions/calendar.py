"""Event-time and calendar expressions (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.text import col_

#: Shape a shopper's wall-clock text must have: four-digit year, then one- or
#: two-digit month, day, hour, minute and second.
LOCAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


#: Epoch seconds of the years 1 to 9999; others (such as milliseconds taken for seconds) are no times.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _in_calendar(c) -> Column:
    return F.when(col_(c).between(FIRST_SECOND, LAST_SECOND), col_(c))


def epoch_to_timestamp(c) -> Column:
    """Timestamp of epoch seconds; NULL outside the years 1 to 9999."""
    return F.timestamp_seconds(_in_calendar(c))


def epoch_to_date(c) -> Column:
    """UTC date of epoch seconds, whatever the session time zone; NULL outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_in_calendar(c) / 86400).cast("int"))


def parse_local_datetime(c) -> Column:
    """Parse ``yyyy-M-d H:m:s`` wall-clock text to TIMESTAMP_NTZ; invalid values or dates give NULL.

    The fields are taken apart and assembled with ``try_make_timestamp_ntz``,
    so no time zone is involved.
    """
    text = col_(c)
    parts = F.split(text, r"[- :]")
    field = [parts.getItem(i).cast("int") for i in range(6)]
    built = F.try_make_timestamp_ntz(field[0], field[1], field[2], field[3], field[4], field[5])
    return F.when(text.rlike(LOCAL_TIME_SHAPE) & (field[5] < 60), built)


def time_of_day(c) -> Column:
    return F.date_format(col_(c), "HH:mm:ss")


def date_key(c) -> Column:
    """Date as the integer yyyymmdd."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_start(c) -> Column:
    return F.trunc(col_(c), "month")


def calendar_columns(date_col: str = "full_date") -> list[Column]:
    d = F.col(date_col)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year_number"),
        F.quarter(d).cast("bigint").alias("quarter_number"),
        F.month(d).cast("bigint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day_number"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]
