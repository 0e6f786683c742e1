"""Stock over time, transfers between sites, and invitations to the free places at coming events.

Both turn a question about many points in time or many people at one place into
counts and offsets: no task holds all rows of one site, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.columns import DEFAULT_AS_OF, date_lit, day
from vaxlake.operators import doses as D
from vaxlake.operators.storage import read_table, replace_table
from vaxlake.session import run_dir
from vaxlake.sources.raw import RawTables, open_tables

QUEUE_BUCKET = 256  # places of a queue that are matched together


def _month(c: "str | Column") -> Column:
    return F.trunc(day(c), "MM")


def located_batches(t: RawTables, first: str, last: str) -> DataFrame:
    """(batch, month, vaccinationpoint) for each month at whose end the batch lies at a site.

    The latest leg that departed by then decides: unless all its rows have arrived,
    the batch is in transit. Legs are first reduced to the latest of each month, so a
    batch has at most one row per month from there on.
    """
    missing = F.col("arrivaldate").isNull() | F.col("arrivalpoint").isNull()
    legs = t.transports.where("departuredate is not null").groupBy("batch", "departuredate").agg(
        F.max(missing).alias("open"), F.max(day("arrivaldate")).alias("arrived"),
        F.min("arrivalpoint").alias("vaccinationpoint"))
    latest = legs.groupBy("batch", _month("departuredate").alias("since")).agg(
        F.max(F.struct("departuredate", "open", "arrived", "vaccinationpoint")).alias("leg"))
    following = F.lead("since").over(Window.partitionBy("batch").orderBy("since"))
    start = F.greatest("since", date_lit(first))
    end = F.least(F.add_months(following, -1), date_lit(last))
    months = latest.withColumns({"start": start, "end": end}).where("start <= end").select(
        "batch", "leg", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"))
    return months.where(~F.col("leg.open") & (F.col("leg.arrived") <= F.last_day("month"))).select(
        "batch", "month", "leg.vaccinationpoint")


def batches_on_hand(t: RawTables, first: str, last: str) -> DataFrame:
    """Batches with doses ``left`` at a site at the end of each month from ``first`` to ``last``.

    A batch has its amount less the doses given from it so far, at least 0. The doses
    of a month count as one change, and changes add up over time.
    """
    given = (D.event_vaccines(t).join(D.site_day_doses(t), ["date", "vaccinationpoint"])
             .groupBy("batch", _month("date").alias("month")).agg(F.sum("doses").alias("given")))
    events = (located_batches(t, first, last).withColumn("given", F.lit(0).cast("long"))
              .unionByName(given, allowMissingColumns=True))
    so_far = Window.partitionBy("batch").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    held = (events.withColumn("month", F.datediff("month", F.lit("1970-01-01")))
            .withColumn("given", F.sum("given").over(so_far)).where("vaccinationpoint is not null")
            .withColumn("month_end", F.last_day(F.date_add(F.lit("1970-01-01").cast("date"), F.col("month")))))
    batches = t.batches.select(F.col("id").alias("batch"), "vaccine", F.coalesce("amount", F.lit(0)).alias("amount"),
                               day("expirydate").alias("expirydate"))
    left = F.greatest(F.col("amount") - F.col("given"), F.lit(0))
    return held.join(batches, "batch").withColumn("left", left).where("left > 0")


def stock_history_by_site(spark: SparkSession, source, first: str = "2021-01-01",
                          last: str = "2022-06-01") -> DataFrame:
    """Doses on hand at each site at the end of each month from ``first`` to ``last``.

    One row per month end, site and vaccine with doses on hand: usable, and expired
    before that day.
    """
    old = F.coalesce(F.col("expirydate") < F.col("month_end"), F.lit(False))
    return (batches_on_hand(open_tables(spark, source), first, last)
            .groupBy("month_end", "vaccinationpoint", "vaccine")
            .agg(F.sum(F.when(old, 0).otherwise(F.col("left"))).alias("usable"),
                 F.sum(F.when(old, F.col("left")).otherwise(0)).alias("expired")))


def waiting_patients(t: RawTables, as_of: str) -> DataFrame:
    """(patient, vaccinationpoint, vaccine, last_date) of patients due a further dose.

    They have had fewer dose days than the first day's vaccine requires, and no
    appointment after ``as_of``. Site and vaccine are those of their last dose.
    """
    by_day = (D.dose_records(t).where(F.col("date") <= date_lit(as_of)).groupBy("patient", "date").agg(
        F.max("requireddoses").alias("required"), F.min(F.struct("vaccinationpoint", "vaccine")).alias("place")))
    each = by_day.groupBy("patient").agg(
        F.count(F.lit(1)).alias("taken"), F.min(F.struct("date", "required")).alias("first"),
        F.max(F.struct("date", "place")).alias("last"))
    booked = t.appointments.where(day("date") > date_lit(as_of)).select("patient")
    return (each.where("taken < first.required").join(booked, "patient", "left_anti")
            .select("patient", "last.place.vaccinationpoint", "last.place.vaccine",
                    F.col("last.date").alias("last_date")))


def free_places(t: RawTables, as_of: str) -> DataFrame:
    """(date, vaccinationpoint, batch, vaccine, free) of events after ``as_of`` with places left.

    The batch must not have expired by the event's day.
    """
    batches = t.batches.select(F.col("id").alias("batch"), "vaccine", "amount", day("expirydate").alias("expirydate"))
    events = D.event_days(t).where(F.col("date") > date_lit(as_of)).join(batches, "batch").where("expirydate >= date")
    free = F.col("amount").cast("long") - F.coalesce("doses", F.lit(0))
    return (events.join(D.site_day_doses(t), ["date", "vaccinationpoint"], "left").withColumn("free", free)
            .where("free > 0").select("date", "vaccinationpoint", "batch", "vaccine", "free"))


def _ahead(count: str, *order: "str | Column", group: tuple = ("vaccinationpoint", "vaccine")) -> Column:
    """Sum of ``count`` over the rows before this one of the same ``group``."""
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(before), F.lit(0))


def plan_dose_invitations(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    """Give patients who wait for a further dose the free places at their site's events.

    For each site and vaccine the longest-waiting patient gets the earliest place.
    A patient's number in the queue is their number within their last dose day plus
    all who wait from earlier days, so a large site is ranked day by day. Returns the
    stored list, one row per waiting patient; date and batch are null where no place is left.
    """
    t = open_tables(spark, source)
    group = ["vaccinationpoint", "vaccine"]
    # Written once: the counts per day and the ranks read the same rows.
    target = target or run_dir(spark, "invitations")
    replace_table(waiting_patients(t, as_of), f"{target}/waiting")
    waiting = read_table(spark, f"{target}/waiting")
    days = waiting.groupBy(*group, "last_date").agg(F.count(F.lit(1)).alias("n"))
    ahead = days.select(*group, "last_date", _ahead("n", "last_date").alias("ahead"))
    in_day = F.row_number().over(Window.partitionBy(*group, "last_date").orderBy("patient"))
    queue = waiting.withColumn("number", in_day).join(ahead, [*group, "last_date"]).withColumn(
        "number", F.col("number") + F.col("ahead") - 1)

    places = free_places(t, as_of).withColumn("from", _ahead("free", "date", "batch"))
    places = places.withColumn("to", F.col("from") + F.col("free") - 1)
    # Patients meet only the events of their stretch of the queue.
    size = F.lit(QUEUE_BUCKET)
    dealt = places.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("from") / size), F.floor(F.col("to") / size))))
    same = [*group, "stretch"]
    found = (queue.withColumn("stretch", F.floor(F.col("number") / size)).select(*same, "patient", "number")
             .join(dealt, same).where("number between from and to").select("patient", "date", "batch"))
    replace_table(waiting.join(found, "patient", "left")
                  .select("patient", *group, "last_date", "date", "batch"), f"{target}/invited")
    return read_table(spark, f"{target}/invited")


def doses_needed(t: RawTables, month: str) -> DataFrame:
    """(vaccinationpoint, vaccine, need): doses that each site gave of each vaccine in the month."""
    events = D.event_vaccines(t).where(_month("date") == date_lit(month)).select(
        "date", "vaccinationpoint", "vaccine").distinct()
    # A site's patients of one day are counted first, so a hot site is a few rows here.
    return (events.join(D.site_day_doses(t), ["date", "vaccinationpoint"])
            .groupBy("vaccinationpoint", "vaccine").agg(F.sum("doses").alias("need")))


def _stretches(queue: DataFrame) -> DataFrame:
    """Rows holding the places ``from`` up to ``to`` of a queue, once for each stretch they touch."""
    size = F.lit(QUEUE_BUCKET)
    first, last = F.floor(F.col("from") / size), F.floor((F.col("to") - 1) / size)
    return queue.where(F.col("from") < F.col("to")).withColumn("stretch", F.explode(F.sequence(first, last)))


def plan_stock_transfers(spark: SparkSession, source, month: str = "2021-05-01",
                         target: str | None = None) -> DataFrame:
    """Move doses from sites with more than they need to sites that will run short.

    Next month's need is taken to be that of ``month``. Batches that last through
    the next month count, and those expiring soonest are used first: at their own
    site, then where most is missing. Spare and missing doses of a vaccine are two
    queues, matched stretch by stretch. Returns the stored plan.
    """
    t = open_tables(spark, source)
    site = ["vaccinationpoint", "vaccine"]
    lasting = F.col("expirydate") > F.last_day(F.add_months(date_lit(month), 1))
    target = target or run_dir(spark, "stock_transfers")
    stock = batches_on_hand(t, month, month).where(lasting).select("batch", *site, "expirydate", "left")
    replace_table(stock, f"{target}/stock")
    stock = read_table(spark, f"{target}/stock")
    replace_table(doses_needed(t, month), f"{target}/need")
    need = read_table(spark, f"{target}/need")

    open_need = F.greatest(F.coalesce("need", F.lit(0)) - _ahead("left", "expirydate", "batch"), F.lit(0))
    spare = stock.join(need, site, "left").withColumn("spare", F.greatest(F.col("left") - open_need, F.lit(0)))
    # A vaccine's queue is numbered by expiry day first, then within each day.
    days = spare.groupBy("vaccine", "expirydate").agg(F.sum("spare").alias("n"))
    days = days.select("vaccine", "expirydate", _ahead("n", "expirydate", group=("vaccine",)).alias("earlier"))
    place = F.col("earlier") + _ahead("spare", "batch", group=("vaccine", "expirydate"))
    offered = (spare.join(days, ["vaccine", "expirydate"]).withColumn("from", place)
               .withColumn("to", F.col("from") + F.col("spare")))

    held = stock.groupBy(*site).agg(F.sum("left").alias("held"))
    short = need.join(held, site, "left").withColumn("short", F.col("need") - F.coalesce("held", F.lit(0)))
    wanted = (short.where("short > 0")
              .withColumn("from", _ahead("short", F.desc("short"), "vaccinationpoint", group=("vaccine",)))
              .withColumn("to", F.col("from") + F.col("short")))

    a, b = _stretches(offered).alias("a"), _stretches(wanted).alias("b")
    start = F.greatest("a.from", "b.from", F.col("stretch") * QUEUE_BUCKET)
    end = F.least("a.to", "b.to", (F.col("stretch") + 1) * QUEUE_BUCKET)
    moves = (a.join(b, ["vaccine", "stretch"]).where(start < end)
             .groupBy("a.batch", "vaccine", F.col("a.vaccinationpoint").alias("from_site"),
                      F.col("b.vaccinationpoint").alias("to_site")).agg(F.sum(end - start).alias("doses")))
    replace_table(moves, f"{target}/transfers")
    return read_table(spark, f"{target}/transfers")
