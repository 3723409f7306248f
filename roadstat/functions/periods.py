"""Period and date parsing.

Source tables key their rows by a ``yyyyMM`` period text.  A period is valid
when, trimmed of blanks, it is exactly six digits with a month from 01 to 12;
it then stands for the first day of that month.  The modelling panel carries
dates as ``yyyy/M/d`` text, sometimes as ISO ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six digits: a four-digit year and a month 01-12.
PERIOD_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
# Panel dates: year/month/day with one- or two-digit month and day, or ISO.
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_period(period) -> Column:
    """True when the period text is a valid ``yyyyMM`` month (never null)."""
    return F.coalesce(F.trim(_col(period)).rlike(PERIOD_PATTERN), F.lit(False))


def period_date(period, validated: bool = False) -> Column:
    """First day of the period's month, or null when the period is invalid.

    With ``validated`` the rows are known to hold valid periods (already
    filtered with :func:`is_valid_period`), and the pattern is not checked again.
    """
    date = F.try_to_date(F.concat(F.trim(_col(period)), F.lit("01")), "yyyyMMdd")
    return date if validated else F.when(is_valid_period(period), date)


def parse_panel_date(text) -> Column:
    """Parse panel date text; other spellings and impossible dates give null."""
    t = F.trim(_col(text))
    return (
        F.when(t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def calendar_parts(date, year: str = "year", month: str = "month") -> list[Column]:
    """Integer calendar year and month of a date column."""
    d = _col(date)
    return [F.year(d).cast("int").alias(year), F.month(d).cast("int").alias(month)]


def month_start(year, month) -> Column:
    """First of the month for integer year and month columns or literals."""
    y = F.lit(year) if isinstance(year, int) else _col(year)
    m = F.lit(month) if isinstance(month, int) else _col(month)
    return F.make_date(y, m, F.lit(1))
