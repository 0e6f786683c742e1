"""Invariants of the analyses on a mid-sized data set."""

from __future__ import annotations

import glob
import os

import pytest

from tests.conftest import data_dir
from vaxlake.plans import coverage


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_coverage_columns_sum_to_one_hundred(spark, folder):
    rows = coverage.coverage_by_age(spark, folder).collect()
    for col in ("age_0_9", "age_10_19", "age_20_39", "age_40_59", "age_60_plus"):
        cells = [r[col] for r in rows]
        if all(c == "-" for c in cells):
            continue
        total = sum(float(c.rstrip("%")) for c in cells)
        assert abs(total - 100) < 0.05, (col, cells)


def test_cumulative_totals_never_decrease(spark, folder):
    rows = coverage.cumulative_vaccinations(spark, folder).orderBy("dose", "date").collect()
    for dose in (1, 2):
        totals = [r.total for r in rows if r.dose == dose]
        assert totals and totals == sorted(totals)
