"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that stand for "no value" in text columns of the snapshots.
MISSING_TEXT = ("null",)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a text value is neither SQL NULL nor the string 'null'.

    Category and app rankings drop both before ranking.
    """
    c = col_(c)
    return c.isNotNull() & ~c.isin(*MISSING_TEXT)


def one_of(c: str | Column, values: Sequence[str]) -> Column:
    """Exact membership; NULL is never a member (the result is false)."""
    return F.coalesce(col_(c).isin(list(values)), F.lit(False))


def recode_grade(c: str | Column) -> Column:
    """Handset price grade '1'/'2'/'3' as high/mid/low, anything else unknown."""
    c = col_(c)
    return (F.when(c == "1", "high").when(c == "2", "mid")
            .when(c == "3", "low").otherwise("unknown"))


def local_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a local (zone-less) timestamp.

    Built from the calendar date and the time of day, so no session time
    zone (and no daylight-saving change) enters the arithmetic.
    """
    c = col_(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def span_hours(first: str | Column, last: str | Column) -> Column:
    """Hours from ``first`` to ``last`` (whole seconds / 3600), rounded half
    away from zero, as a double. NULL when either end is NULL."""
    seconds = local_seconds(last) - local_seconds(first)
    return F.round(seconds.cast("double") / F.lit(3600.0), 0)


def carrier_token(c: str | Column) -> Column:
    """A carrier name reduced to its short list spelling.

    Lower-cased, cut before the first '/', and trimmed: 'Nimbus/Tel' gives
    'nimbus'. NULL, empty and 'nan' give NULL.
    """
    token = F.trim(F.substring_index(F.lower(col_(c)), "/", 1))
    return F.when(~token.isin("", "nan"), token)


def list_to_string(c: str | Column) -> Column:
    """Comma-joined list; a NULL list gives '' rather than NULL."""
    return F.concat_ws(",", col_(c))


def yes_no(flag: Column) -> Column:
    """Render a boolean flag as 'Yes'/'No'; NULL counts as 'No'."""
    return F.when(F.coalesce(flag, F.lit(False)), "Yes").otherwise("No")


def array_of(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def month_number(period: str | Column) -> Column:
    """Months since year 0 of a 'yyyyMM' period, so that neighbours differ by one."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 5, 2).cast("int")
