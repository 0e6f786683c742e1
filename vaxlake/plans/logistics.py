"""Batch, stock and transport analyses.

Transport legs are reduced to distinct (batch, day, site) facts before the
latest arrival per batch is found, and that maximum is a grouped aggregation
joined back, so a heavily shipped batch is never gathered into one task.
Event usage counts distinct patients per (day, site) once and joins the
counts to events, instead of joining raw appointments to events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.columns import day
from vaxlake.operators import doses as D
from vaxlake.operators.ranking import latest_per_key
from vaxlake.sources.raw import RawTables, open_tables


def latest_arrivals(t: RawTables) -> DataFrame:
    """(batch, arrivalpoint): distinct sites of each batch's latest arrival day."""
    arrivals = (t.transports.where(F.col("arrivaldate").isNotNull())
                .select("batch", day("arrivaldate").alias("arrivalday"), "arrivalpoint")
                .distinct())
    return latest_per_key(arrivals, ["batch"], "arrivalday").select("batch", "arrivalpoint")


def batch_last_arrival(spark: SparkSession, source) -> DataFrame:
    """Each batch's recorded location beside the site(s) of its latest arrival.

    Batches never shipped keep one row with a null arrival. Ordered by id as
    text.
    """
    t = open_tables(spark, source)
    latest = latest_arrivals(t).withColumnRenamed("batch", "id")
    return (t.batches.select("id", F.col("location").alias("currentlocation"))
                     .join(latest, "id", "left")
                     .select("id", "currentlocation",
                             F.col("arrivalpoint").alias("latestarrivallocation"))
                     .orderBy("id", "latestarrivallocation"))


def misplaced_batches(spark: SparkSession, source) -> DataFrame:
    """Batches recorded at a site other than their latest arrival site, with
    the arrival site's phone. Ordered by id as text."""
    t = open_tables(spark, source)
    latest = latest_arrivals(t).withColumnRenamed("batch", "id")
    sites = t.sites.select(F.col("name").alias("arrivalpoint"), "phone")
    return (t.batches.where(F.col("location").isNotNull()).select("id", "location")
                     .join(latest, "id")
                     .where(F.col("location") != F.col("arrivalpoint"))
                     .join(sites, "arrivalpoint")
                     .select("id", "phone")
                     .orderBy("id", "phone"))


def stock_by_site(spark: SparkSession, source) -> DataFrame:
    """Doses held per site and vaccine name, with the site total on each row."""
    t = open_tables(spark, source)
    v = t.vaccine_types.select(F.col("id").alias("vaccine"), F.col("name").alias("vaccinename"))
    per_vaccine = (t.batches.join(v, "vaccine")
                   .groupBy("location", "vaccinename")
                   .agg(F.sum("amount").alias("vaccine_total")))
    return per_vaccine.select(
        "location", F.col("vaccinename").alias("vaccine"), "vaccine_total",
        F.sum("vaccine_total").over(Window.partitionBy("location")).alias("location_total"))


def event_patients(t: RawTables) -> DataFrame:
    """(date, vaccinationpoint, patients): distinct patients per event day and site."""
    return (t.appointments.select(day("date").alias("date"), "vaccinationpoint", "patient")
            .groupBy("date", "vaccinationpoint")
            .agg(F.countDistinct("patient").alias("patients")))


def event_usage(t: RawTables) -> DataFrame:
    """Distinct events with their batch amount and distinct patients (0 if none)."""
    amounts = t.batches.select(F.col("id").alias("batch"), "amount")
    return (D.event_days(t).join(amounts, "batch")
            .join(event_patients(t), ["date", "vaccinationpoint"], "left")
            .withColumn("patients", F.coalesce("patients", F.lit(0)).cast("long")))


def reserve_percentage(spark: SparkSession, source) -> DataFrame:
    """Share of a batch to reserve: mean event usage percentage plus one
    population standard deviation, over events with patients and a non-zero
    batch amount."""
    t = open_tables(spark, source)
    usage = event_usage(t).where((F.col("patients") > 0) & (F.col("amount") != 0))
    pct = F.col("patients") / F.col("amount") * 100
    return usage.agg((F.avg(pct) + F.stddev_pop(pct)).alias("reserve_percentage"))


def overbooked_events(spark: SparkSession, source) -> DataFrame:
    """Events with more distinct patients than their batch amount."""
    t = open_tables(spark, source)
    return (event_usage(t).where(F.col("amount").isNotNull()
                                 & (F.col("patients") > F.col("amount")))
            .select("date", "vaccinationpoint", "batch", F.col("patients").alias("doses"),
                    "amount"))


def events_without_appointments(spark: SparkSession, source) -> DataFrame:
    """Distinct events with no appointment on that day at that site."""
    t = open_tables(spark, source)
    visited = t.appointments.select(day("date").alias("date"), "vaccinationpoint")
    return D.event_days(t).join(visited, ["date", "vaccinationpoint"], "left_anti")


def batch_utilization(spark: SparkSession, source) -> DataFrame:
    """Doses given from each batch against its amount, flagging overuse."""
    t = open_tables(spark, source)
    # Every dose of an event's day and site is a dose of its batch.
    used = (D.event_vaccines(t).join(D.site_day_doses(t), ["date", "vaccinationpoint"])
            .groupBy(F.col("batch").alias("id")).agg(F.sum("doses").alias("doses")))
    b = t.batches.select("id", "amount").join(used, "id", "left")
    doses = F.coalesce(F.col("doses"), F.lit(0)).cast("long")
    return b.select("id", "amount", doses.alias("doses"),
                    (F.col("amount").cast("long") - doses).alias("remaining"),
                    F.when(F.col("amount").isNotNull(), doses > F.col("amount"))
                    .alias("overused"))


def dose_expiries(t: RawTables) -> DataFrame:
    """Dose records with their batch's expiry day, which the events bring along."""
    expiry = t.batches.select(F.col("id").alias("batch"), day("expirydate").alias("expirydate"))
    events = D.event_vaccines(t).join(expiry, "batch")
    return D.doses(t).join(events, ["date", "vaccinationpoint"])


def expired_batch_doses(spark: SparkSession, source) -> DataFrame:
    """Dose records given after their batch's expiry day."""
    t = open_tables(spark, source)
    return (dose_expiries(t)
            .where(F.col("date") > F.col("expirydate"))
            .select("patient", "date", "vaccinationpoint", "batch", "expirydate",
                    F.datediff("date", "expirydate").alias("days_past_expiry")))


def batch_shelf_life_at_dose(spark: SparkSession, source, soon_days: int = 30) -> DataFrame:
    """Shelf life left when doses are given, per vaccine id and site.

    For every dose record, days left = the batch's expiry day minus the dose
    day. Per (vaccine, vaccinationpoint): doses, the fewest and the mean days
    left, doses given with 0 to ``soon_days`` days left, and doses given after
    expiry. Stock rotation aims to keep the first two counts low.
    """
    t = open_tables(spark, source)
    left = dose_expiries(t).select("vaccine", "vaccinationpoint",
                                   F.datediff("expirydate", "date").alias("days_left"))
    return left.groupBy("vaccine", "vaccinationpoint").agg(
        F.count(F.lit(1)).alias("doses"),
        F.min("days_left").alias("min_days_left"),
        F.avg("days_left").alias("mean_days_left"),
        F.count(F.when(F.col("days_left").between(0, soon_days), True)).alias("doses_near_expiry"),
        F.count(F.when(F.col("days_left") < 0, True)).alias("doses_after_expiry"))


def unlicensed_batches(spark: SparkSession, source) -> DataFrame:
    """Batches whose manufacturer holds no license for the batch's vaccine."""
    t = open_tables(spark, source)
    licenses = t.manufacturers.select(F.col("id").alias("manufacturer"), "vaccine")
    return (t.batches.join(licenses, ["manufacturer", "vaccine"], "left_anti")
            .select("id", "vaccine", "manufacturer"))


def batch_transit_days(spark: SparkSession, source) -> DataFrame:
    """For each shipped batch: first departure, last arrival, days in transit
    and the number of distinct legs."""
    t = open_tables(spark, source)
    legs = t.transports.distinct()
    per_batch = legs.groupBy("batch").agg(
        F.min(day("departuredate")).alias("first_departure"),
        F.max(day("arrivaldate")).alias("last_arrival"),
        F.count(F.lit(1)).alias("legs"))
    return (per_batch.where(F.col("last_arrival").isNotNull())
            .select("batch", "first_departure", "last_arrival",
                    F.datediff("last_arrival", "first_departure").alias("transit_days"),
                    "legs"))


def batches_in_transit(spark: SparkSession, source) -> DataFrame:
    """Batches whose latest departure has not arrived."""
    t = open_tables(spark, source)
    legs = t.transports.select("batch", "departuredate", "departurepoint", "arrivaldate")
    return (latest_per_key(legs, ["batch"], "departuredate")
            .where(F.col("arrivaldate").isNull())
            .select("batch", "departuredate", "departurepoint").distinct())


def previous_arrived_departure(legs: DataFrame, arrived_times: DataFrame) -> DataFrame:
    """For each leg (batch, departuredate), the greatest arrived departure time
    of the same batch strictly before it, as ``previous`` (null if none).

    An as-of join split in two levels so that no task holds a whole batch:
    within a day, one ordered pass per (batch, day); across days, a running
    maximum over one row per (batch, day), which the calendar bounds.
    """
    legs_d = legs.withColumn("_day", day("departuredate"))
    arr_d = arrived_times.withColumn("_day", day("departuredate"))
    # Same day: arrived times sort after legs at the same time, so a leg only
    # sees strictly earlier ones.
    stream = (legs_d.select("batch", "_day", "departuredate",
                            F.lit(None).cast("timestamp_ntz").alias("_at"), F.lit(0).alias("_k"))
              .unionByName(arr_d.select("batch", "_day", "departuredate",
                                        F.col("departuredate").alias("_at"),
                                        F.lit(1).alias("_k"))))
    within = (Window.partitionBy("batch", "_day").orderBy("departuredate", "_k")
              .rowsBetween(Window.unboundedPreceding, -1))
    same_day = (stream.withColumn("_same", F.last("_at", ignorenulls=True).over(within))
                .where(F.col("_k") == 0).select("batch", "_day", "departuredate", "_same")
                .distinct())
    # Earlier days: latest arrived time of each day, then a running maximum.
    day_max = arr_d.groupBy("batch", "_day").agg(F.max("departuredate").alias("_max"))
    days = (legs_d.select("batch", "_day").distinct()
            .join(day_max, ["batch", "_day"], "full"))
    before = (Window.partitionBy("batch").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = days.select("batch", "_day", F.max("_max").over(before).alias("_earlier"))
    return (same_day.join(earlier, ["batch", "_day"], "left")
            .select("batch", "departuredate",
                    F.coalesce("_same", "_earlier").alias("previous")))


def transport_custody_breaks(spark: SparkSession, source) -> DataFrame:
    """Legs departing from somewhere other than where the batch last arrived.

    The previous legs of a leg are the arrived legs of the same batch at the
    greatest departure time strictly before its own (see
    :func:`previous_arrived_departure`). A leg is a break when its departure
    site is none of their arrival sites (an anti join), and ``expected_from`` is
    the smallest of those sites.
    """
    t = open_tables(spark, source)
    legs = t.transports.select("batch", "departuredate", "departurepoint").distinct()
    arrived = (t.transports.where(F.col("arrivaldate").isNotNull())
               .select("batch", "departuredate", "arrivalpoint").distinct())
    previous = previous_arrived_departure(
        legs.select("batch", "departuredate").distinct(),
        arrived.select("batch", "departuredate").distinct())
    with_prev = (legs.join(previous, ["batch", "departuredate"])
                 .where(F.col("previous").isNotNull()))
    same_site = arrived.select("batch", F.col("departuredate").alias("previous"),
                               F.col("arrivalpoint").alias("departurepoint"))
    expected = (arrived.groupBy("batch", F.col("departuredate").alias("previous"))
                .agg(F.min("arrivalpoint").alias("expected_from")))
    return (with_prev.join(same_site, ["batch", "previous", "departurepoint"], "left_anti")
            .join(expected, ["batch", "previous"])
            .select("batch", "departuredate", "departurepoint", "expected_from"))


def manufacturer_license_matrix(spark: SparkSession, source) -> DataFrame:
    """Manufacturer by vaccine license flags and the number of production
    countries. One boolean column per catalogue vaccine id, lower-cased."""
    from vaxlake.plans.safety import vaccine_ids

    t = open_tables(spark, source)
    ids = vaccine_ids(t)
    m = t.manufacturers
    flags = m.groupBy("id").agg(
        *[F.max(F.col("vaccine") == F.lit(i)).alias(i.lower()) for i in ids],
        F.countDistinct("country").alias("countries"))
    return flags.select("id", *[F.coalesce(F.col(i.lower()), F.lit(False)).alias(i.lower())
                                for i in ids], "countries")
