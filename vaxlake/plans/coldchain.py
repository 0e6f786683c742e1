"""Cold-chain, staffing-load and batch-safety reports.

Temperature readings are the largest logistics table. They are reduced to one
row per transport leg before anything is joined to doses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.columns import day
from vaxlake.operators import doses as D
from vaxlake.sources.raw import RawTables, open_tables

SIGNAL_DAYS = 42


def excursions(t: RawTables) -> DataFrame:
    """Transport legs with a reading outside the storage range of their vaccine."""
    ranges = (t.batches.select(F.col("id").alias("batch"), "vaccine")
              .join(t.vaccine_types.select(F.col("id").alias("vaccine"), "tempmin", "tempmax"), "vaccine"))
    legs = t.transports.select("batch", "departuredate").distinct().join(ranges, "batch")
    readings = (t.temperature_readings.where("temperature is not null and not isnan(temperature)")
                .select("batch", "departuredate", "readat", "temperature").distinct())
    outside = ~F.col("temperature").between(F.col("tempmin"), F.col("tempmax"))
    per_leg = readings.join(legs, ["batch", "departuredate"]).groupBy("batch", "departuredate", "vaccine").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(outside, True)).alias("outside"),
        F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"),
        F.min(F.when(outside, F.col("readat"))).alias("first_outside"))
    return per_leg.where("outside > 0")


def cold_chain_excursions(spark: SparkSession, source) -> DataFrame:
    """Transport legs on which a batch left its vaccine's storage range."""
    return excursions(open_tables(spark, source))


def cold_chain_recall_list(spark: SparkSession, source) -> DataFrame:
    """Doses given from a batch on or after the day it first left its storage
    range, and whether the patient has had a sound dose on a later day."""
    t = open_tables(spark, source)
    spoilt = excursions(t).groupBy("batch").agg(F.min(day("first_outside")).alias("spoilt_on"))
    records = (D.dose_records(t).select("patient", "date", "vaccinationpoint", "batch", "vaccine")
               .join(spoilt, "batch", "left")
               .withColumn("affected", F.coalesce(F.col("spoilt_on") <= F.col("date"), F.lit(False))))
    affected = records.where("affected")
    # A later sound dose exists exactly if the patient's last sound dose is later.
    patients = affected.select("patient").distinct()
    last = (records.where("not affected").join(patients, "patient", "left_semi")
            .groupBy("patient").agg(F.max("date").alias("last_sound")))
    return affected.join(last, "patient", "left").select(
        "patient", "date", "vaccinationpoint", "batch", "vaccine", "spoilt_on",
        F.coalesce(F.col("last_sound") > F.col("date"), F.lit(False)).alias("sound_dose_later"))


def staff_load_by_site_day(spark: SparkSession, source) -> DataFrame:
    """Patients vaccinated per staff member on shift, per site and day."""
    t = open_tables(spark, source)
    patients = D.doses(t).groupBy("vaccinationpoint", "date").agg(F.count(F.lit(1)).alias("patients"))
    on_shift = (t.staff.select(F.col("ssno").alias("employee"), "vaccinationpoint").distinct()
                .join(t.shifts.select("employee", "weekday").distinct(), "employee")
                .groupBy("vaccinationpoint", "weekday").agg(F.count_distinct("employee").alias("staff")))
    staff = F.coalesce("staff", F.lit(0))
    return (patients.withColumn("weekday", F.date_format("date", "EEEE"))
            .join(on_shift, ["vaccinationpoint", "weekday"], "left")
            .select("vaccinationpoint", "date", "patients", staff.alias("staff"),
                    F.when(staff > 0, F.col("patients") / staff).alias("patients_per_staff")))


def batch_safety_signals(spark: SparkSession, source, window_days: int = SIGNAL_DAYS) -> DataFrame:
    """Critical diagnoses within ``window_days`` after doses from each batch,
    beside the number expected from all batches of the same vaccine."""
    t = open_tables(spark, source)
    given = D.dose_records(t).select("patient", "date", "batch", "vaccine").distinct()
    critical = D.critical_symptoms(t).select(F.col("name").alias("symptom"))
    diagnosed = (D.diagnosis_days(t).join(critical, "symptom", "left_semi")
                 .select("patient", F.col("date").alias("diagnosed")).distinct())
    days = F.datediff("diagnosed", "date")
    cases = (given.join(diagnosed, "patient").where(days.between(1, window_days))
             .select("batch", "vaccine", "patient").distinct()
             .groupBy("batch", "vaccine").agg(F.count(F.lit(1)).alias("cases")))
    each = (given.select("batch", "vaccine", "patient").distinct()
            .groupBy("batch", "vaccine").agg(F.count(F.lit(1)).alias("recipients"))
            .join(cases, ["batch", "vaccine"], "left").fillna(0, ["cases"]))
    totals = each.groupBy("vaccine").agg((F.sum("cases") / F.sum("recipients")).alias("rate"))
    expected = F.col("recipients") * F.col("rate")
    return each.join(totals, "vaccine").select(
        "batch", "vaccine", "recipients", "cases", expected.alias("expected"),
        F.when(expected > 0, F.col("cases") / expected).alias("ratio"))
