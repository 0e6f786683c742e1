"""The numbered reports and the analyses as suites.

The analysis suite returns one row per analysis with its row count, computed in
a single Spark job over all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.doses import bucket_dose_records
from vaxlake.plans import coverage, logistics, safety, staffing
from vaxlake.session import run_dir
from vaxlake.sources.raw import open_tables


def _row_counts(frames: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in frames])


def numbered_reports(spark: SparkSession, source) -> dict[str, DataFrame]:
    """The seven numbered reports: staff on duty, available doctors, batch
    arrivals and misplaced batches, doses of critical patients, course
    completion, stock per site and symptom frequency."""
    t = open_tables(spark, source)
    reports = (staffing.staff_on_duty, staffing.doctors_available, logistics.batch_last_arrival,
               logistics.misplaced_batches, safety.critical_patient_doses,
               coverage.course_completion, logistics.stock_by_site, safety.symptom_frequency)
    return {report.__name__: report(spark, t) for report in reports}


def run_analysis_suite(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """The ten analyses in dependency order.

    The diagnosis table and the dose-history table are stored first (each with
    a 0-based index); the gender subsets and top symptoms read the stored
    diagnoses, and the cumulative series reads the stored history. The doses are
    joined to their events once, for all analyses.
    """
    t = bucket_dose_records(open_tables(spark, source))
    target = target or run_dir(spark, "analyses")
    diagnoses = safety.stored_patient_symptoms(spark, t, f"{target}/patient_symptoms")
    history = coverage.stored_patient_dose_history(spark, t, f"{target}/patient_dose_history")
    female = diagnoses.where(F.col("gender") == "F")
    male = diagnoses.where(F.col("gender") == "M")
    analyses = [
        ("patient_symptoms", diagnoses),
        ("patient_dose_history", history),
        ("symptoms_female", female),
        ("symptoms_male", male),
        ("top_symptoms_by_gender", safety.top_symptoms_from(female.unionByName(male))),
        ("patient_age_groups", coverage.patient_age_groups(spark, t)),
        ("patient_dose_count", coverage.patient_dose_count(spark, t)),
        ("coverage_by_age", coverage.coverage_by_age(spark, t)),
        ("symptom_frequency_matrix", safety.symptom_frequency_matrix(spark, t)),
        ("reserve_percentage", logistics.reserve_percentage(spark, t)),
        ("cumulative_vaccinations", coverage.cumulative_from_history(history)),
        ("contact_trace", staffing.contact_trace(spark, t)),
    ]
    return _row_counts(analyses, "analysis")

