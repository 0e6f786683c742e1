"""Column helpers on boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaxlake.functions.columns import (
    age_group,
    age_years,
    city_of,
    format_percent,
    frequency_label,
    ratio_round,
    week_start,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("birthday,as_of,years", [
    ("2000-02-29", "2001-02-28", 0), ("2000-02-29", "2001-03-01", 1),
    ("1961-06-01", "2021-06-01", 60), ("1961-06-02", "2021-06-01", 59),
    ("2021-06-02", "2021-06-01", -1), ("2004-02-29", "2024-02-29", 20)])
def test_age_years(spark, birthday, as_of, years):
    assert one(spark, age_years(F.lit(dt.date.fromisoformat(birthday)), as_of)) == years


@pytest.mark.parametrize("age,label", [(0, "0-9"), (9, "0-9"), (10, "10-19"), (39, "20-39"),
                                       (60, "60+"), (199, "60+"), (200, None), (-1, None)])
def test_age_group(spark, age, label):
    assert one(spark, age_group(F.lit(age))) == label


@pytest.mark.parametrize("value,text", [(3.125, "3.12%"), (100.0, "100.00%"), (0.0, "0.00%"),
                                        (None, "-"), (2.675, "2.67%"), (12.5, "12.50%")])
def test_format_percent(spark, value, text):
    assert one(spark, format_percent(F.lit(value).cast("double"))) == text


@pytest.mark.parametrize("num,den,value", [(41, 640, 0.064063), (2, 3, 0.666667),
                                           (1, 3, 0.333333), (1, 1, 1.0), (1, 8, 0.125)])
def test_ratio_round_half_up(spark, num, den, value):
    assert one(spark, ratio_round(F.lit(num), F.lit(den))) == value


@pytest.mark.parametrize("freq,label", [(0.0, "-"), (None, "-"), (0.05, "rare"),
                                        (0.1, "common"), (0.100001, "very common"),
                                        (1.0, "very common")])
def test_frequency_label(spark, freq, label):
    assert one(spark, frequency_label(F.lit(freq).cast("double"))) == label


@pytest.mark.parametrize("address,city", [("Arena Plaza 1, HELSINKI", "HELSINKI"),
                                          ("Kettle Way 50, Helsinki ", "HELSINKI"),
                                          ("a, b, Espoo", "ESPOO"), ("No comma", None),
                                          ("Pier 2,\tTurku\n", "TURKU")])
def test_city_of(spark, address, city):
    assert one(spark, city_of(F.lit(address))) == city


@pytest.mark.parametrize("day,monday", [("2021-05-10", "2021-05-10"), ("2021-05-16", "2021-05-10"),
                                        ("2021-05-11", "2021-05-10")])
def test_week_start(spark, day, monday):
    got = one(spark, week_start(F.lit(dt.date.fromisoformat(day))))
    assert got == dt.date.fromisoformat(monday)
