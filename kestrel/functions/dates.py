"""Calendar column functions: strict date parsing, previous day, Monday-based
week numbers and expansion of week, month and hour ranges into rows.

Weeks start on Monday and week 1 of a year starts on that year's first
Monday; days before it belong to the last week of the year before. These
are not ISO weeks, so ``weekofyear`` is not used.

All functions build Column expressions (no Python per row); a value that
does not parse gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(c: Column, fmt: str = "yyyy-M-d", shape: str = r"^\d{4}-\d{1,2}-\d{1,2}$") -> Column:
    """Parse text to a date, padded or not; impossible dates (30 February)
    and text of another shape give null."""
    c = c.cast("string")
    ok = c.rlike(shape) if shape else F.lit(True)
    return F.when(ok, F.try_to_date(c, fmt))


def normalize_date(c: Column, in_fmt: str = "yyyy-M-d", out_fmt: str = "yyyy-MM-dd",
                   shape: str = r"^\d{4}-\d{1,2}-\d{1,2}$") -> Column:
    """Re-format a date string; null when it does not parse."""
    return F.date_format(parse_date(c, in_fmt, shape), out_fmt)


def previous_day(c: Column, fmt: str, shape: str | None = None) -> Column:
    """The preceding calendar day in the same format; null for non-dates."""
    d = parse_date(c, fmt, shape)
    return F.date_format(F.date_sub(d, 1), fmt)


def first_monday(year: Column) -> Column:
    """The first Monday of a year."""
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    return F.next_day(F.date_sub(jan1, 1), "Mon")


def week_of(d: Column) -> tuple[Column, Column]:
    """(week_year, week) of a date under Monday-based weeks."""
    monday = F.date_trunc("week", d).cast("date")
    return F.year(monday), (F.floor((F.dayofyear(monday) - 1) / 7) + 1).cast("int")


def weeks_in_year(year: Column) -> Column:
    """Number of Mondays in a year: 52 or 53."""
    dec31 = F.make_date(year, F.lit(12), F.lit(31))
    return (F.floor(F.datediff(dec31, first_monday(year)) / 7) + 1).cast("int")


def week_label(d: Column) -> Column:
    y, w = week_of(d)
    return F.concat_ws("-", y.cast("string"), w.cast("string"))


def _label_parts(label: Column) -> tuple[Column, Column]:
    ok = label.rlike(r"^\d{1,4}-\d{1,2}$")
    y = F.when(ok, F.split_part(label, F.lit("-"), F.lit(1)).cast("int"))
    n = F.when(ok, F.split_part(label, F.lit("-"), F.lit(2)).cast("int"))
    return y, n


def week_start(label: Column) -> Column:
    """Monday that starts week ``year-week``; null if that week does not exist."""
    y, w = _label_parts(label)
    valid = (w >= 1) & (w <= weeks_in_year(y))
    return F.when(valid, F.date_add(first_monday(y), (w - 1) * 7))


def month_start(label: Column) -> Column:
    """First day of month ``year-month``; null if it does not parse."""
    y, m = _label_parts(label)
    return F.when((m >= 1) & (m <= 12) & (y >= 1), F.make_date(y, m, F.lit(1)))


def expand_weeks(start_label: Column, end_label: Column) -> Column:
    """Array of week labels from start to end inclusive, across years;
    empty when reversed or either label is not a real week."""
    a, b = week_start(start_label), week_start(end_label)
    mondays = F.when(a.isNotNull() & b.isNotNull() & (a <= b),
                     F.sequence(a, b, F.expr("INTERVAL 7 DAYS")))
    return F.transform(F.coalesce(mondays, F.array().cast("array<date>")), week_label)


def expand_months(start_label: Column, end_label: Column) -> Column:
    """Array of month labels (``2017-8``) from start to end inclusive;
    empty when reversed or unparseable."""
    a, b = month_start(start_label), month_start(end_label)
    firsts = F.when(a.isNotNull() & b.isNotNull() & (a <= b),
                    F.sequence(a, b, F.expr("INTERVAL 1 MONTH")))
    return F.transform(F.coalesce(firsts, F.array().cast("array<date>")),
                       lambda d: F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string")))


def expand_hours(first: Column, last: Column) -> Column:
    """Array of two-digit hour labels from first to last inclusive (no wrap)."""
    hours = F.when(first.isNotNull() & last.isNotNull() & (first <= last), F.sequence(first, last))
    return F.transform(F.coalesce(hours, F.array().cast("array<int>")),
                       lambda h: F.format_string("%02d", h))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / 3_600_000_000).cast("int")
