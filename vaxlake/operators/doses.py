"""The dose join and the dose-level building blocks shared by the analyses.

A *dose* is a distinct (patient, calendar day, site) of the appointments
sheet. A *dose record* joins a dose to every distinct vaccination event of
that day and site, the event's batch and the batch's vaccine. Events, batches
and vaccines are joined first: they are far smaller than appointments, so the
large side is shuffled once, on (date, vaccinationpoint), and adaptive
execution broadcasts the event side whenever its runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.columns import day
from vaxlake.operators.storage import new_version_id
from vaxlake.session import run_dir
from vaxlake.sources.raw import RawTables


PART_ROWS = 1_000_000


def even_parts(t: RawTables) -> int:
    """How many parts hold at most about ``PART_ROWS`` appointments each.

    Parts of equal size in bytes can hold many times more rows where these compress
    well, and then need much memory. At least the session's shuffle partitions.
    """
    return max(int(t.spark.conf.get("spark.sql.shuffle.partitions")), t.appointments.count() // PART_ROWS + 1)


def doses(t: RawTables, *by: str | int) -> DataFrame:
    """Distinct (patient, date, vaccinationpoint) of appointments.

    ``by`` names the columns that the next step joins or groups by. Equal rows then
    meet where that step needs them, so the doses are shuffled once for both. A
    number of parts may come first.
    """
    a = t.appointments.select("patient", day("date").alias("date"), "vaccinationpoint")
    return (a.repartition(*by) if by else a).distinct()


def site_day_doses(t: RawTables) -> DataFrame:
    """(date, vaccinationpoint, doses): distinct patients per day and site."""
    return doses(t).groupBy("date", "vaccinationpoint").agg(F.count(F.lit(1)).alias("doses"))


def event_days(t: RawTables) -> DataFrame:
    """Distinct (date, vaccinationpoint, batch) of vaccination events."""
    e = t.vaccination_events
    return e.select(day("date").alias("date"), "vaccinationpoint", "batch").distinct()


def event_batches(t: RawTables) -> DataFrame:
    """Events with their batch's vaccine id; events of unknown batches drop out."""
    b = t.batches.select(F.col("id").alias("batch"), "vaccine")
    return event_days(t).join(b, "batch")


def event_vaccines(t: RawTables) -> DataFrame:
    """Events with batch, vaccine id, vaccine name and required doses."""
    v = t.vaccine_types.select(F.col("id").alias("vaccine"), F.col("name").alias("vaccinename"),
                               "requireddoses")
    return event_batches(t).join(v, "vaccine")


def dose_batches(t: RawTables) -> DataFrame:
    """Doses joined to their events and batches (the batch's vaccine id kept)."""
    return doses(t, "date", "vaccinationpoint").join(event_batches(t), ["date", "vaccinationpoint"])


def dose_records(t: RawTables) -> DataFrame:
    """Doses joined to events, batches and vaccines.

    Columns: patient, date, vaccinationpoint, batch, vaccine, vaccinename,
    requireddoses. One row per dose and matched event row.
    """
    stored = t.derived("dose_records")
    if stored is not None:
        return stored
    return doses(t, "date", "vaccinationpoint").join(event_vaccines(t), ["date", "vaccinationpoint"]).select(
        "patient", "date", "vaccinationpoint", "batch", "vaccine", "vaccinename",
        "requireddoses")


def dose_vaccines(t: RawTables, parts: int) -> DataFrame:
    """Distinct (patient, date, vaccinationpoint, vaccine) of the dose records, joined in ``parts``.

    Both sides are distinct before they meet, so the large result need not be.
    """
    columns = ["patient", "date", "vaccinationpoint", "vaccine"]
    stored = t.derived("dose_records")
    if stored is not None:
        return stored.select(*columns).distinct()
    site_day = ["date", "vaccinationpoint"]
    vaccines = event_vaccines(t).select(*site_day, "vaccine").distinct()
    return doses(t, parts, *site_day).join(vaccines, site_day).select(*columns)


def bucket_dose_records(t: RawTables, table: str | None = None, buckets: int | None = None) -> RawTables:
    """Join the doses once and store them in the catalogue, bucketed by patient.

    Queries over the tables returned read the stored records, and what they group
    or join by patient needs no shuffle of the doses. ``buckets`` defaults to the
    session's shuffle partitions.
    """
    spark = t.spark
    table = table or f"dose_records_{new_version_id().replace('-', '_')}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each task then writes the file of one bucket.
    (dose_records(t).repartition(buckets, "patient").write.bucketBy(buckets, "patient").sortBy("patient", "date")
     .option("path", run_dir(spark, "dose_records")).saveAsTable(table))
    return t.with_tables(dose_records=spark.table(table))


def patient_rows(t: RawTables, *parts: int) -> DataFrame:
    """Distinct patients rows with birthday as its calendar day.

    They are shuffled by ssno, which later steps join and group by, into as many
    ``parts`` as given.
    """
    p = t.patients
    return (p.select("ssno", "name", day("birthday").alias("birthday"), "gender")
            .repartition(*parts, "ssno").distinct())


def diagnosis_days(t: RawTables) -> DataFrame:
    """Distinct (patient, symptom, date) of diagnoses, date as a calendar day."""
    d = t.diagnoses
    return d.select("patient", "symptom", day("date").alias("date")).distinct()


def critical_symptoms(t: RawTables) -> DataFrame:
    """Names of symptoms flagged critical."""
    return t.symptoms.where(F.col("criticality")).select("name").distinct()
