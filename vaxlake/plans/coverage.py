"""Coverage analyses: doses per patient, course completion, age groups and
time series of doses.

Counts of distinct things are taken after an explicit ``distinct`` of the
counted key, which Spark pre-aggregates map-side; hot sites (a mass
vaccination centre) therefore shuffle one row per distinct key and task, not
one per appointment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.columns import (
    AGE_GROUP_COLUMNS,
    AGE_GROUPS,
    DEFAULT_AS_OF,
    age_group,
    age_years,
    city_of,
    count_present,
    date_lit,
    day,
    format_percent,
    week_start,
)
from vaxlake.operators import doses as D
from vaxlake.operators.ranking import nth_distinct_per_key
from vaxlake.operators.sinks import replace_indexed
from vaxlake.operators.storage import replace_table, read_table
from vaxlake.session import run_dir
from vaxlake.sources.raw import RawTables, open_tables


def doses_taken(t: RawTables) -> DataFrame:
    """(patient, taken): distinct (day, site) appointments per patient."""
    return D.doses(t, "patient").groupBy("patient").agg(F.count(F.lit(1)).alias("taken"))


def _flag_patients(t: RawTables, qualifying: DataFrame) -> DataFrame:
    flagged = qualifying.select(F.col("patient").alias("ssno")).distinct().withColumn(
        "_hit", F.lit(1))
    return (D.patient_rows(t).join(flagged, "ssno", "left")
            .select("ssno", "name", "birthday", "gender",
                    F.coalesce("_hit", F.lit(0)).cast("int").alias("vaccinationstatus")))


def course_completion(spark: SparkSession, source) -> DataFrame:
    """Flags patients whose dose count meets the requirement of a vaccine
    given on the earliest appointment day of the whole table.

    The requirement is looked up for that single day, so only patients
    vaccinated on it can be flagged. See :func:`course_completion_per_patient`
    for each patient's own first dose.
    """
    t = open_tables(spark, source)
    first_day = t.appointments.agg(F.min(day("date")).alias("date"))
    starts = t.appointments.join(first_day.withColumnRenamed("date", "_first"),
                                 day("date") == F.col("_first"), "left_semi")
    # Only that day's patients have their doses counted.
    visits = t.appointments.join(starts.select("patient").distinct(), "patient", "left_semi")
    met = (D.dose_records(t.with_tables(appointments=starts))
           .join(doses_taken(t.with_tables(appointments=visits)), "patient")
           .where(F.col("requireddoses") <= F.col("taken")))
    return _flag_patients(t, met)


def course_completion_per_patient(spark: SparkSession, source) -> DataFrame:
    """Flags patients whose dose count meets the requirement of the vaccine of
    their own first dose day."""
    t = open_tables(spark, source)
    recs = D.dose_records(t).select("patient", "date", "requireddoses")
    first = nth_distinct_per_key(recs, ["patient"], "date", 1)
    met = (first.join(doses_taken(t), "patient")
           .where(F.col("requireddoses") <= F.col("taken")))
    return _flag_patients(t, met)


def first_dose_days(recs: DataFrame, days: int) -> DataFrame:
    """Rows on each patient's first ``days`` distinct dose days, numbered in
    ``dose_day`` (1 = first day)."""
    w = Window.partitionBy("patient").orderBy("date")
    return recs.withColumn("dose_day", F.dense_rank().over(w)).where(F.col("dose_day") <= days)


def patient_dose_history(spark: SparkSession, source) -> DataFrame:
    """First and second dose day and vaccine name side by side, per patient.

    First-day rows keep one row per dose record; second-day rows are distinct
    (day, vaccine); the two are joined on the patient, so ties multiply.
    Patients without dose records give one row of nulls; later days are
    ignored.
    """
    t = open_tables(spark, source)
    recs = D.dose_records(t).select("patient", "date", F.col("vaccinename").alias("type"))
    # One ranking feeds both sides, so the dose join and its shuffle run once.
    ranked = first_dose_days(recs, 2)
    first = ranked.where(F.col("dose_day") == 1).select(
        F.col("patient").alias("patientssno"), F.col("date").alias("date1"),
        F.col("type").alias("vaccinetype1"))
    second = ranked.where(F.col("dose_day") == 2).select(
        F.col("patient").alias("patientssno"), F.col("date").alias("date2"),
        F.col("type").alias("vaccinetype2")).distinct()
    # Derived from the distinct patient rows, so queries that also need those
    # rows (age groups) share one aggregation of the patients sheet.
    patients = D.patient_rows(t).select(F.col("ssno").alias("patientssno")).distinct()
    return (patients.join(first, "patientssno", "left")
                    .join(second, "patientssno", "left")
                    .select("patientssno", "date1", "vaccinetype1", "date2", "vaccinetype2"))


def stored_patient_dose_history(spark: SparkSession, source,
                                target: str | None = None) -> DataFrame:
    """Replace the stored dose-history table (with a 0-based index) and return it."""
    target = target or run_dir(spark, "patient_dose_history")
    return replace_indexed(patient_dose_history(spark, source), target)


def patient_age_groups(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct patient row with its age group at ``as_of``."""
    t = open_tables(spark, source)
    return D.patient_rows(t).withColumn("agegroup", age_group(age_years("birthday", as_of)))


def patient_dose_count(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patient age groups joined to dose history; ``vaccinationstatus`` is the
    number of first and second dose days present (0, 1 or 2)."""
    t = open_tables(spark, source)
    history = patient_dose_history(spark, t).select(
        F.col("patientssno").alias("ssno"),
        count_present("date1", "date2").alias("vaccinationstatus"))
    return patient_age_groups(spark, t, as_of).join(history, "ssno").select(
        "ssno", "name", "birthday", "gender", "agegroup", "vaccinationstatus")


def coverage_by_age(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Percentage of each age group at each dose count, as formatted text.

    One row per dose count; one column per age group. Each populated column
    sums to about 100; a count missing from a group shows 0.00% and an empty
    group shows '-'.
    """
    rows = patient_dose_count(spark, source, as_of).where(F.col("agegroup").isNotNull())
    labels = [label for label, _, _ in AGE_GROUPS]
    counts = rows.groupBy("vaccinationstatus").agg(
        *[F.count(F.when(F.col("agegroup") == g, True)).alias(f"_n{i}")
          for i, g in enumerate(labels)])
    # At most three rows (dose counts 0, 1, 2): the totals window is tiny.
    everything = Window.partitionBy()
    cols = []
    for i, g in enumerate(labels):
        total = F.sum(f"_n{i}").over(everything)
        pct = F.when(total > 0, F.col(f"_n{i}") / total * 100)
        cols.append(format_percent(pct).alias(AGE_GROUP_COLUMNS[g]))
    return counts.select(F.col("vaccinationstatus").cast("int"), *cols)


def cumulative_vaccinations(spark: SparkSession, source) -> DataFrame:
    """Running totals of first and second doses by date.

    Reduced to one row per (dose, date) before the running sum, so the
    ordered window sees one row per calendar day.
    """
    return cumulative_from_history(patient_dose_history(spark, source))


def cumulative_from_history(history: DataFrame) -> DataFrame:
    """Running totals of first and second doses from dose-history rows."""
    long = history.select(F.expr("stack(2, 1, date1, 2, date2) AS (dose, date)")).where(
        F.col("date").isNotNull())
    per_day = long.groupBy("dose", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dose").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(F.col("dose").cast("int"), "date", F.sum("n").over(w).alias("total"))


def coverage_by_gender(spark: SparkSession, source) -> DataFrame:
    """Share of registered patients of each gender with an appointment."""
    t = open_tables(spark, source)
    people = t.patients.select("gender", "ssno").distinct()
    visited = t.appointments.select(F.col("patient").alias("ssno")).distinct().withColumn(
        "_v", F.lit(1))
    return (people.join(visited, "ssno", "left").groupBy("gender")
            .agg(F.count(F.lit(1)).alias("patients"), F.count("_v").alias("vaccinated"))
            .withColumn("share", F.col("vaccinated") / F.col("patients")))


def due_further_dose(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients with fewer dose days by ``as_of`` than their first vaccine requires."""
    t = open_tables(spark, source)
    recs = D.dose_records(t).where(F.col("date") <= date_lit(as_of))
    first = (nth_distinct_per_key(recs.select("patient", "date", "requireddoses"),
                                  ["patient"], "date", 1)
             .groupBy("patient").agg(F.max("requireddoses").alias("doses_required")))
    per_patient = recs.groupBy("patient").agg(
        F.countDistinct("date").alias("doses_taken"), F.max("date").alias("last_date"))
    return (per_patient.join(first, "patient")
            .where(F.col("doses_taken") < F.col("doses_required"))
            .select("patient", "doses_taken", "doses_required", "last_date"))


def dose_interval_days(spark: SparkSession, source) -> DataFrame:
    """Days between each patient's consecutive distinct dose days."""
    t = open_tables(spark, source)
    days = t.appointments.select("patient", day("date").alias("date")).distinct()
    w = Window.partitionBy("patient").orderBy("date")
    numbered = days.select("patient", "date",
                           F.row_number().over(w).alias("dose_number"),
                           F.lag("date").over(w).alias("_prev"))
    return (numbered.where(F.col("dose_number") >= 2)
            .select("patient", F.col("dose_number").cast("int"), "date",
                    F.datediff("date", "_prev").alias("days_since_previous")))


def mixed_vaccine_courses(spark: SparkSession, source) -> DataFrame:
    """Patients whose dose records hold two or more distinct vaccine ids."""
    t = open_tables(spark, source)
    return (D.dose_records(t).select("patient", "vaccine").distinct()
            .groupBy("patient").agg(F.count(F.lit(1)).alias("vaccines"))
            .where(F.col("vaccines") >= 2))


def daily_doses_by_vaccine(spark: SparkSession, source) -> DataFrame:
    """Doses per day and vaccine id, with the running total per vaccine."""
    t = open_tables(spark, source)
    # A dose counts once per vaccine, so its site and day stand for all its events.
    events = D.event_vaccines(t).select("vaccine", "date", "vaccinationpoint").distinct()
    per_day = (events.join(D.site_day_doses(t), ["date", "vaccinationpoint"])
               .groupBy("vaccine", "date").agg(F.sum("doses").alias("doses")))
    w = Window.partitionBy("vaccine").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative", F.sum("doses").over(w))


def doses_per_site_day(spark: SparkSession, source) -> DataFrame:
    """Distinct patients per site and day, with or without a recorded event."""
    t = open_tables(spark, source)
    return (D.doses(t).groupBy("vaccinationpoint", "date")
            .agg(F.count(F.lit(1)).alias("doses")))


def doses_by_city_week(spark: SparkSession, source) -> DataFrame:
    """Weekly doses per city (the address text after the last comma, any case)."""
    t = open_tables(spark, source)
    sites = t.sites.select(F.col("name").alias("vaccinationpoint"),
                           city_of("address").alias("city"))
    per_week = (D.site_day_doses(t).groupBy("vaccinationpoint", week_start("date").alias("week"))
                .agg(F.sum("doses").alias("doses")))
    return (per_week.join(sites, "vaccinationpoint").groupBy("city", "week")
            .agg(F.sum("doses").alias("doses")))


def same_day_multi_site_doses(spark: SparkSession, source) -> DataFrame:
    """Patients recorded at two or more distinct sites on one day."""
    t = open_tables(spark, source)
    return (D.doses(t).groupBy("patient", "date").agg(F.count(F.lit(1)).alias("sites"))
            .where(F.col("sites") >= 2))


def approx_recipients_by_site_month(spark: SparkSession, source,
                                    lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct patients per site and month.

    Each group keeps a mergeable HyperLogLog sketch of its patients, so the
    shuffle carries one small sketch per group and task whatever the group's
    size. Sketches start in exact list/set modes, so groups of up to a few
    hundred patients come out exact.
    """
    t = open_tables(spark, source)
    a = t.appointments.select("vaccinationpoint", F.date_format(day("date"), "yyyy-MM")
                              .alias("month"), "patient")
    return (a.groupBy("vaccinationpoint", "month")
            .agg(F.hll_sketch_agg("patient", lg_config_k).alias("_sketch"))
            .select("vaccinationpoint", "month",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("recipients")))


def approx_returning_patients_by_site_month(spark: SparkSession, source,
                                            lg_entries: int = 17) -> DataFrame:
    """Approximate patients per site and month, and how many had been there in an earlier month.

    A theta sketch keeps the least hashes of a group's patients. Sketches can be
    united over a site's earlier months and intersected with the current one, so no
    month's patients are read again. The sketches hold up to 2**lg_entries hashes:
    below that, counts are exact; above it, an intersection stays within 0.3% of
    all the site's patients.
    """
    t = open_tables(spark, source)
    sketches = (t.appointments.select("vaccinationpoint", F.date_format(day("date"), "yyyy-MM").alias("month"), "patient")
                .groupBy("vaccinationpoint", "month").agg(F.theta_sketch_agg("patient", lg_entries).alias("now")))
    # One sketch per site and month: the window holds as many rows as there are months.
    before = Window.partitionBy("vaccinationpoint").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.theta_union_agg("now", lg_entries).over(before)
    again = F.theta_sketch_estimate(F.theta_intersection("now", "seen"))
    return sketches.withColumn("seen", seen).select(
        "vaccinationpoint", "month", F.theta_sketch_estimate("now").cast("double").alias("patients"),
        F.coalesce(again, F.lit(0)).cast("double").alias("returning"))


def approx_age_quantiles_by_vaccine(spark: SparkSession, source,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of age at dose per vaccine id.

    ``percentile_approx`` keeps a bounded quantile summary per group; the rank
    error is at most 1/``accuracy`` of the group's size.
    """
    t = open_tables(spark, source)
    people = D.patient_rows(t).where(F.col("birthday").isNotNull()).select(
        F.col("ssno").alias("patient"), "birthday")
    ages = D.dose_records(t).join(people, "patient").select(
        "vaccine", age_years("birthday", F.col("date")).alias("age"))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (ages.groupBy("vaccine").agg(q.alias("_q"))
            .select("vaccine", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def dose_records(spark: SparkSession, source) -> DataFrame:
    """Every dose with its event, batch and vaccine."""
    t = open_tables(spark, source)
    return D.dose_records(t).drop("requireddoses")


def stored_dose_records(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the dose records as a reusable stored table and return it."""
    target = target or run_dir(spark, "dose_records")
    replace_table(dose_records(spark, source), target)
    return read_table(spark, target)


def course_completion_by_vaccine(spark: SparkSession, source) -> DataFrame:
    """Per vaccine id, patients who started their course with it and how many
    completed it.

    A patient starts with every vaccine among their dose records on their first
    dose day; they complete it when their number of distinct dose days reaches
    that vaccine's required doses. ``share`` = completed / started.
    """
    t = open_tables(spark, source)
    recs = D.dose_records(t).select("patient", "date", "vaccine", "requireddoses")
    started = (first_dose_days(recs, 1).select("patient", "vaccine", "requireddoses")
               .distinct())
    dose_days = (recs.select("patient", "date").distinct().groupBy("patient")
                 .agg(F.count(F.lit(1)).alias("days")))
    joined = started.join(dose_days, "patient")
    return (joined.groupBy("vaccine")
            .agg(F.count(F.lit(1)).alias("started"),
                 F.count(F.when(F.col("days") >= F.col("requireddoses"), True))
                 .alias("completed"))
            .withColumn("share", F.col("completed") / F.col("started")))
