"""Date text parsing for the month/day/year texts of the sales exports.

A valid text is optional leading white space, then month/day/year with a one- or
two-digit month and day and a one- to four-digit year taken literally (``5/4/21``
is the year 21), naming a real day, then nothing or a non-digit (so ``5/4/2021
10:30`` is valid and ``5/4/20211`` is not).  Everything else is NULL.  Parsing is
pure Spark SQL and never throws, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and year groups of a valid month/day/year text.
US_DATE_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{1,4})(?:\D|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(text: Column | str) -> Column:
    """The date named by a month/day/year text, or NULL when the text is not a real day."""
    text = _col(text)
    month = F.regexp_extract(text, US_DATE_PATTERN, 1)
    day = F.regexp_extract(text, US_DATE_PATTERN, 2)
    year = F.regexp_extract(text, US_DATE_PATTERN, 3)
    iso = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    # The calendar has no year 0, so "1/1/0" names no day.
    return F.when(year.rlike("[1-9]"), F.try_to_date(iso, "yyyy-MM-dd"))


def date_key(date: Column | str) -> Column:
    """The date as the integer yyyymmdd."""
    date = _col(date)
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def calendar_parts(date: Column | str) -> list[Column]:
    """Year, quarter, month and day of a date, as four int columns."""
    date = _col(date)
    return [
        F.year(date).cast("int").alias("year"),
        F.quarter(date).cast("int").alias("quarter"),
        F.month(date).cast("int").alias("month"),
        F.dayofmonth(date).cast("int").alias("day"),
    ]


def us_date_sql(column: str) -> str:
    """The same parse as ``parse_us_date`` written as DuckDB SQL, for equivalent queries."""
    pattern = "'^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{1,4})(\\D|$)'"

    def part(i: int) -> str:
        return f"regexp_extract({column}, {pattern}, {i})"

    iso = f"lpad({part(3)}, 4, '0') || '-' || lpad({part(1)}, 2, '0') || '-' || lpad({part(2)}, 2, '0')"
    return (f"CASE WHEN regexp_matches({part(3)}, '[1-9]') "
            f"THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END")
