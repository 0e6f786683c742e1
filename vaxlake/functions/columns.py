"""Column expressions used across the analyses. Each returns a ``Column``
built from Spark's own functions, so it stays inside whole-stage codegen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as used by shifts and reports.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
                 "Sunday")

# Age groups: label, lower bound (inclusive), upper bound (exclusive).
AGE_GROUPS = (("0-9", 0, 10), ("10-19", 10, 20), ("20-39", 20, 40), ("40-59", 40, 60),
              ("60+", 60, 200))

# Output column for each age group label.
AGE_GROUP_COLUMNS = {"0-9": "age_0_9", "10-19": "age_10_19", "20-39": "age_20_39",
                     "40-59": "age_40_59", "60+": "age_60_plus"}

# Frequency labels: upper bound (inclusive) and label, for frequencies above 0.
FREQUENCY_LABELS = ((0.05, "rare"), (0.1, "common"), (1.0, "very common"))

# Fixed run date of the age-based reports.
DEFAULT_AS_OF = "2021-06-01"


def col_of(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(c: "str | Column") -> Column:
    """Calendar day of a timestamp without time zone."""
    return col_of(c).cast("date")


def weekday_name(iso_day: str) -> str:
    """English weekday name of a ``yyyy-MM-dd`` day."""
    return WEEKDAY_NAMES[_dt.date.fromisoformat(iso_day).weekday()]


def date_lit(iso_day: str) -> Column:
    return F.lit(_dt.date.fromisoformat(iso_day))


def age_years(birthday: "str | Column", as_of: "str | Column") -> Column:
    """Completed years from ``birthday`` to ``as_of`` (both dates).

    A birthday on 29 February completes a year on 1 March in non-leap years.
    """
    b = col_of(birthday)
    a = date_lit(as_of) if isinstance(as_of, str) else as_of
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - before_birthday.cast("int")).cast("int")


def age_group(age: "str | Column") -> Column:
    """Label ``[lo, hi)`` age ranges; ages outside every range give null."""
    a = col_of(age)
    expr = None
    for label, lo, hi in AGE_GROUPS:
        cond = (a >= lo) & (a < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def ratio_round(num: "str | Column", den: "str | Column", scale: int = 6) -> Column:
    """Exact ratio of two counts, rounded half up to ``scale`` places, as double."""
    n = col_of(num).cast("decimal(20,0)")
    d = col_of(den).cast("decimal(20,0)")
    return F.round(n / d, scale).cast("double")


def frequency_label(freq: "str | Column") -> Column:
    """'-' for absent or zero, then rare / common / very common by upper bound."""
    f = col_of(freq)
    expr = F.when(f.isNull() | (f <= 0), F.lit("-"))
    for bound, label in FREQUENCY_LABELS:
        expr = expr.when(f <= bound, F.lit(label))
    return expr


def format_percent(value: "str | Column") -> Column:
    """Two decimals and '%', correctly rounded from the double; null gives '-'."""
    v = col_of(value)
    return F.coalesce(F.concat(F.format_number(v, 2), F.lit("%")), F.lit("-"))


def count_present(*cols: "str | Column") -> Column:
    """Number of non-null values among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + col_of(c).isNotNull().cast("int")
    return total.cast("int")


def key_text(*parts: "str | Column") -> Column:
    """Join key parts with '|'; dates as yyyy-MM-dd."""
    return F.concat_ws("|", *[col_of(p).cast("string") for p in parts])


def city_of(address: "str | Column") -> Column:
    """Upper-cased text after the last comma, surrounding white space removed;
    no comma gives null."""
    a = col_of(address)
    tail = F.regexp_replace(F.substring_index(a, ",", -1), r"^\s+|\s+$", "")
    return F.when(a.contains(","), F.upper(tail))


def week_start(d: "str | Column") -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(col_of(d), "Mon"), 7)
