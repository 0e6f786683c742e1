"""The analyses on a small hand-made data set, against hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixture import small_tables, ts
from vaxlake.plans import coverage, logistics, models

D = dt.date


def d(text):
    return D.fromisoformat(f"2021-{text}")


@pytest.fixture(scope="module")
def t(spark):
    return small_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_last_arrival_keeps_ties_and_unshipped(spark, t):
    got = [tuple(r) for r in logistics.batch_last_arrival(spark, t).collect()]
    assert sorted(got, key=str) == sorted([
        ("B1", "North", "North"), ("B2", "South", "North"), ("B2", "South", "South"),
        ("B3", "North", None), ("B4", None, "South")], key=str)


def test_misplaced_batches_uses_arrival_phone(spark, t):
    assert rows(logistics.misplaced_batches(spark, t)) == [("B2", "901")]


def test_course_completion_global_and_per_patient(spark, t):
    glob = {r.ssno: r.vaccinationstatus for r in coverage.course_completion(spark, t).collect()}
    assert glob == {"P1": 1, "P2": 0, "P3": 0, "P4": 0, "P5": 0}
    own = {r.ssno: r.vaccinationstatus
           for r in coverage.course_completion_per_patient(spark, t).collect()}
    assert own == {"P1": 1, "P2": 1, "P3": 0, "P4": 0, "P5": 1}


def test_stock_by_site(spark, t):
    got = sorted((tuple(r) for r in logistics.stock_by_site(spark, t).collect()), key=str)
    assert got == sorted([("North", "Alpha", 10, 20), ("North", "Gamma", 10, 20),
                          ("South", "Beta", 20, 20), (None, "Alpha", 5, 5)], key=str)


def test_patient_dose_history(spark, t):
    got = sorted((tuple(r) for r in coverage.patient_dose_history(spark, t).collect()), key=str)
    assert got == sorted([("P1", d("05-03"), "Alpha", d("05-17"), "Beta"),
                          ("P2", d("05-10"), "Gamma", None, None),
                          ("P3", d("05-03"), "Alpha", None, None),
                          ("P4", None, None, None, None),
                          ("P5", d("05-10"), "Gamma", d("05-17"), "Alpha")], key=str)


def test_age_groups_and_dose_counts(spark, t):
    got = {(r.ssno, r.agegroup, r.vaccinationstatus)
           for r in coverage.patient_dose_count(spark, t).collect()}
    assert got == {("P1", "60+", 2), ("P2", "40-59", 1), ("P3", "20-39", 1),
                   ("P4", "0-9", 0), ("P5", "20-39", 2)}


def test_coverage_by_age(spark, t):
    got = {r[0]: tuple(r[1:]) for r in coverage.coverage_by_age(spark, t).collect()}
    assert got == {0: ("100.00%", "-", "0.00%", "0.00%", "0.00%"),
                   1: ("0.00%", "-", "50.00%", "100.00%", "0.00%"),
                   2: ("0.00%", "-", "50.00%", "0.00%", "100.00%")}


def test_reserve_percentage(spark, t):
    value = logistics.reserve_percentage(spark, t).first()[0]
    assert value == pytest.approx(20.245191, abs=1e-6)


def test_cumulative_vaccinations(spark, t):
    assert rows(coverage.cumulative_vaccinations(spark, t)) == [
        (1, d("05-03"), 2), (1, d("05-10"), 4), (2, d("05-17"), 2)]


def test_extra_same_day_doses_multiply_history(spark):
    t = small_tables(spark, {"appointments": [
        ("P1", ts("05-03"), "North"), ("P1", ts("05-17"), "South"),
        ("P2", ts("05-10"), "North"), ("P3", ts("05-03"), "North"),
        ("P5", ts("05-10"), "North"), ("P5", ts("05-17"), "North"),
        ("P3", ts("05-17"), "North"), ("P3", ts("05-17"), "South")]})
    history = coverage.patient_dose_history(spark, t)
    assert history.where(F.col("patientssno") == "P3").count() == 2
    first = {r.date: r.total for r in coverage.cumulative_vaccinations(spark, t)
             .where(F.col("dose") == 1).collect()}
    assert first[d("05-03")] == 3


def _tables(t):
    from vaxlake.schema import RAW_TABLES
    return {n: t[n] for n in RAW_TABLES}


def test_forecast_on_fixture_is_weekday_mean(spark, t):
    daily = models.daily_site_doses(t)
    fc = models.forecast_site_doses(daily, D(2021, 5, 24), horizon_days=7, history_weeks=1)
    got = {(r.vaccinationpoint, r.date): r.forecast_doses for r in fc.collect()}
    assert got[("North", D(2021, 5, 24))] == 1.0
    assert got[("South", D(2021, 5, 24))] == 1.0
    assert got[("North", D(2021, 5, 25))] == 0.0
