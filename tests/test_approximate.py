"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaxlake.functions.columns import age_years, day
from vaxlake.operators import doses as D
from vaxlake.plans import coverage
from vaxlake.sources.raw import RawTables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recipients_within_five_percent_and_exact_when_small(spark, name):
    folder = data_dir(name)
    got = coverage.approx_recipients_by_site_month(spark, folder)
    a = RawTables(spark, folder).appointments
    exact = (a.groupBy("vaccinationpoint", F.date_format(day("date"), "yyyy-MM").alias("month"))
             .agg(F.countDistinct("patient").alias("exact")))
    joined = got.join(exact, ["vaccinationpoint", "month"], "full").collect()
    assert all(r.recipients is not None and r.exact is not None for r in joined)
    for r in joined:
        assert abs(r.recipients - r.exact) <= 0.05 * r.exact
        if r.exact <= 100:
            assert r.recipients == r.exact


@pytest.mark.parametrize("name,lg_entries", [("sf0.01", 17), ("odd", 17), ("sf0.01", 12)])
def test_returning_patients_stay_within_their_error(spark, name, lg_entries):
    folder = data_dir(name)
    seen, months = defaultdict(set), defaultdict(set)
    for r in RawTables(spark, folder).appointments.collect():
        months[r.vaccinationpoint, r.date.strftime("%Y-%m")].add(r.patient)
    rows = coverage.approx_returning_patients_by_site_month(spark, folder, lg_entries).collect()
    got = {(r.vaccinationpoint, r.month): (r.patients, r.returning) for r in rows}
    assert len(rows) == len(got) == len(months)
    for (site, month), now in sorted(months.items()):
        again = len(now & seen[site])
        seen[site] |= now
        patients, returning = got[site, month]
        if len(seen[site]) <= min(100, 2**lg_entries):
            assert (patients, returning) == (len(now), again)
        assert abs(patients - len(now)) <= 0.05 * len(now)
        assert abs(returning - again) <= max(0.003 * len(seen[site]), 0.05 * again)


def test_age_quantiles_rank_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.vaccine: r for r in coverage.approx_age_quantiles_by_vaccine(spark, folder)
           .collect()}
    t = RawTables(spark, folder)
    people = D.patient_rows(t).where(F.col("birthday").isNotNull()).select(
        F.col("ssno").alias("patient"), "birthday")
    ages = (D.dose_records(t).join(people, "patient")
            .select("vaccine", age_years("birthday", F.col("date")).alias("age")).toPandas())
    assert set(got) == set(ages["vaccine"])
    for vaccine, group in ages.groupby("vaccine"):
        values = sorted(group["age"])
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            v = getattr(got[vaccine], field)
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            # Some rank of v lies within 1% of n of the exact rank.
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n
