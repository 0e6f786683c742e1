"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, and
filters and column pruning reaching the parquet scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vaxlake.operators import doses
from vaxlake.operators.doses import bucket_dose_records
from vaxlake.plans import coverage, logistics, release
from vaxlake.sources.raw import RawTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
           coverage.course_completion,
           coverage.patient_dose_history, coverage.coverage_by_age,
           coverage.doses_by_city_week, logistics.batch_last_arrival,
           logistics.transport_custody_breaks, logistics.reserve_percentage,
           
           ]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_nested_loops(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct"):
        assert bad not in text


def test_bucketed_dose_records_need_no_shuffle(spark):
    t = RawTables(spark, data_dir("sf0.001"))
    bucketed = bucket_dose_records(t, buckets=4)
    for query in (coverage.mixed_vaccine_courses, coverage.patient_dose_history, coverage.course_completion):
        stored, joined = query(spark, bucketed), query(spark, t)
        assert sorted(map(str, stored.collect())) == sorted(map(str, joined.collect()))
    text = plan_text(coverage.mixed_vaccine_courses(spark, bucketed))
    assert "Exchange" not in text and "Bucketed: true" in text
    # What is shuffled for the history are the registered patients, and the doses are not joined again.
    text = plan_text(coverage.first_dose_days(bucketed.derived("dose_records"), 2))
    assert "Exchange" not in text
    assert "appointments.parquet" not in plan_text(coverage.patient_dose_history(spark, bucketed))


def test_doses_and_patients_are_shuffled_once(spark):
    t = RawTables(spark, data_dir("sf0.001"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def shuffles(df) -> int:
            return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

        assert shuffles(doses.patient_rows(t).groupBy("ssno").count()) == 1
        assert shuffles(coverage.doses_taken(t)) == 1
        # Besides those of the events, one on each side of the join.
        assert shuffles(doses.dose_records(t)) == shuffles(doses.event_vaccines(t)) + 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_certificates_shuffle_doses_by_patient_once(spark):
    text = plan_text(release.vaccinated(RawTables(spark, data_dir("sf0.001"))))
    assert text.count("hashpartitioning(patient#") == 1
