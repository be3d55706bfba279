"""Column expressions that derive transaction features.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and work the same on batch and streaming DataFrames.  Functions that could
fail under ANSI mode use their ``try_`` forms: a bad value becomes null,
never a failed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the amount bands, in ascending order; anything at or above
# the last bound, and null, is 'Very Large'.
AMOUNT_BANDS: list[tuple[float, str]] = [(50.0, "Small"), (500.0, "Medium"), (2000.0, "Large")]
TOP_BAND = "Very Large"

# H:MM:SS or HH:MM:SS with hour 0-23 and minute, second 0-59.
CLOCK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(year="year", month="month", day="day") -> Column:
    """Non-null date parts joined by '-' without padding, e.g. '2024-3-4'."""
    return F.concat_ws("-", _col(year), _col(month), _col(day))


def transaction_datetime(year="year", month="month", day="day", time="time") -> Column:
    """Date text, one space, then the time text; null parts are skipped."""
    return F.concat_ws(" ", date_text(year, month, day), _col(time))


def hour_of_day(time="time") -> Column:
    """Text before the first ':' as an int; null when not an integer.

    No range check: '25:10:00' gives 25.
    """
    return F.substring_index(_col(time), ":", 1).try_cast("int")


def real_date(year="year", month="month", day="day") -> Column:
    """The calendar date of year-month-day, or null when it is not a real date."""
    digits = [F.lpad(_col(part).cast("string"), width, "0") for part, width in ((year, 4), (month, 2), (day, 2))]
    return F.when(_col(year).between(1, 9999) & _col(month).between(1, 12) & _col(day).between(1, 31),
                  F.concat_ws("-", *digits).try_cast("date"))


def is_weekend(year="year", month="month", day="day") -> Column:
    """'Yes' on Saturday or Sunday; 'No' otherwise, also for missing dates."""
    return F.when(F.dayofweek(real_date(year, month, day)).isin(1, 7), F.lit("Yes")).otherwise(
        F.lit("No"))


def amount_category(amount="amount", bands: Sequence[tuple[float, str]] = AMOUNT_BANDS,
                    top: str = TOP_BAND) -> Column:
    """Band of an amount; bounds are exclusive upper edges, null goes to the top band."""
    expr = None
    a = _col(amount)
    for bound, label in bands:
        expr = F.when(a < F.lit(bound), F.lit(label)) if expr is None else expr.when(
            a < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top)) if expr is not None else F.lit(top)


def transaction_time(year="year", month="month", day="day", time="time") -> Column:
    """The instant of the transaction, read as UTC.

    Requires a real date and a clock time H:MM:SS or HH:MM:SS; otherwise null.
    """
    t = _col(time)
    valid = t.rlike(CLOCK_TIME_PATTERN)
    h = F.regexp_extract(t, CLOCK_TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, CLOCK_TIME_PATTERN, 2).cast("int")
    s = F.regexp_extract(t, CLOCK_TIME_PATTERN, 3).cast("int")
    ts = F.try_make_timestamp(_col(year), _col(month), _col(day), h, m, s, F.lit("UTC"))
    return F.when(valid, ts)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def enrich_columns(processing_time: Column | None = None) -> dict[str, Column]:
    """The five derived columns, keyed by name, for ``withColumns``."""
    return {
        "transaction_datetime": transaction_datetime(),
        "hour": hour_of_day(),
        "is_weekend": is_weekend(),
        "amount_category": amount_category(),
        "processing_time": processing_time if processing_time is not None else F.current_timestamp(),
    }
