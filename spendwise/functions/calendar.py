"""Calendar expressions: month texts, month ends, date parts, day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A card month text: characters 1-2 are 01-12, character 3 is any separator,
# characters 4-7 are the year; any tail is ignored.
MONTH_TEXT_PATTERN = r"^(0[1-9]|1[0-2])[\s\S]([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_year(c: Column | str) -> Column:
    """``MM?YYYY...`` text to the first day of that month; NULL when invalid."""
    text = _col(c)
    month = F.regexp_extract(text, MONTH_TEXT_PATTERN, 1)
    year = F.regexp_extract(text, MONTH_TEXT_PATTERN, 2)
    valid = text.rlike(MONTH_TEXT_PATTERN) & (year != "0000")
    return F.when(valid, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def month_end(c: Column | str) -> Column:
    """Last day of the month of a date (``2024-02-10`` gives ``2024-02-29``)."""
    return F.last_day(_col(c))


def month_year_end(c: Column | str) -> Column:
    """``MM?YYYY`` text to the last day of that month; NULL when invalid."""
    return month_end(parse_month_year(c))


def calendar_date(c: Column | str) -> Column:
    """The calendar date of a timestamp without time zone."""
    return _col(c).cast("date")


def year_of(c: Column | str) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(_col(c))


def month_of(c: Column | str) -> Column:
    """Calendar month (1-12) of a date or timestamp."""
    return F.month(_col(c))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: ``12 * year + month - 1``; consecutive months differ by 1."""
    return _col(year) * 12 + _col(month) - 1


def days_since(c: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Whole days from a date to ``as_of`` (today by default); negative for later dates."""
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.datediff(ref, _col(c))


def age_at(year: Column | str, month: Column | str,
           birth_year: Column | str, birth_month: Column | str) -> Column:
    """Age in whole years at a year and month, given a birth year and month.

    One less than the year difference when the month is before the birth
    month; NULL if any part is NULL.
    """
    y, m, by, bm = _col(year), _col(month), _col(birth_year), _col(birth_month)
    return y - by - F.when(m < bm, 1).when(m.isNotNull() & bm.isNotNull(), 0)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Independent of the session time zone, so it serves as an exact numeric
    ordering key for range windows over purchase times.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c).cast("timestamp_ntz"))


# --- the same rules in DuckDB SQL, for oracle queries -----------------------

def month_year_end_sql(col: str) -> str:
    """DuckDB expression equal to ``month_year_end`` for a text column."""
    valid = f"(regexp_matches({col}, '^(0[1-9]|1[0-2])[\\s\\S][0-9]{{4}}') AND substr({col}, 4, 4) <> '0000')"
    first = (f"make_date(CAST(substr({col}, 4, 4) AS INTEGER), "
             f"CAST(substr({col}, 1, 2) AS INTEGER), 1)")
    return f"(CASE WHEN {valid} THEN last_day({first}) END)"


def ntz_as_instant(c: Column | str) -> Column:
    """A wall-clock timestamp as the instant with the same reading in UTC.

    Event-time operators (watermarks, time windows) need ``TIMESTAMP``; this
    conversion does not depend on the session time zone.
    """
    return F.timestamp_micros(epoch_micros(c))


def instant_as_ntz(c: Column | str) -> Column:
    """Inverse of ``ntz_as_instant``: the UTC reading of an instant, without time zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)
