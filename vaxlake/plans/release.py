"""What leaves the programme: certificates for patients and counts for the public."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.columns import DEFAULT_AS_OF, age_group, age_years
from vaxlake.operators import doses as D
from vaxlake.operators.storage import replace_table, replace_tables
from vaxlake.plans.load import agreed_registrations
from vaxlake.session import run_dir
from vaxlake.sources.raw import RawTables, open_tables

# Groups to publish, most detailed first.
LEVELS = (["vaccine", "agegroup", "month", "vaccinationpoint"], ["vaccine", "agegroup", "month"],
          ["vaccine", "agegroup"])


def vaccinated(t: RawTables) -> DataFrame:
    """(ssno, complete, doses) of every patient with a dose record.

    ``doses`` lists the records by date, site and batch, numbered by dose day. A
    patient's records are few, so they are put in order within the row.
    """
    makers = t.batches.select(F.col("id").alias("batch"), "manufacturer").distinct()
    events = D.event_vaccines(t).join(makers, "batch")
    entry = F.struct("date", "vaccinationpoint", "batch", "vaccinename", "manufacturer", "requireddoses")
    # Rows leave the join by site and day. Shuffled in that order, with the aggregation
    # after it, they compress far better than partly collected sets.
    each = (D.doses(t, "date", "vaccinationpoint").join(events, ["date", "vaccinationpoint"])
            .repartition("patient").groupBy(F.col("patient").alias("ssno"))
            .agg(F.sort_array(F.collect_set(entry)).alias("records"))
            .withColumn("days", F.array_distinct(F.transform("records", lambda r: r.date))))
    first = F.filter("records", lambda r: r.date == F.col("days")[0])
    required = F.array_max(F.transform(first, lambda r: r.requireddoses))
    doses = F.transform("records", lambda r: F.struct(
        F.array_position("days", r.date).cast("int").alias("number"), r.date.alias("date"),
        r.vaccinename.alias("vaccine"), r.manufacturer.alias("manufacturer"), r.batch.alias("batch"),
        r.vaccinationpoint.alias("vaccinationpoint")))
    return each.select("ssno", F.coalesce(F.size("days") >= required, F.lit(False)).alias("complete"),
                       doses.alias("doses"))


def issue_vaccination_certificates(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """One certificate per vaccinated patient whose registrations agree on name and birthday.

    Stores the certificates, the vaccinated patients refused one, and
    ``documents``: gzipped text files with one JSON document per line and certificate.
    """
    t = open_tables(spark, source)
    identities = agreed_registrations(D.patient_rows(t)).select("ssno", "name", "birthday")
    people = vaccinated(t).join(identities, "ssno", "left")
    target = target or run_dir(spark, "certificates")
    known = F.col("name").isNotNull() & F.col("birthday").isNotNull()
    checked = spark.read.parquet(replace_table(people.withColumn("known", known), f"{target}/checked"))
    certificates = checked.where("known").select("ssno", "name", "birthday", "complete", "doses")
    stored = replace_tables({"certificates": certificates, "refused": checked.where("not known").select("ssno")},
                            f"{target}/issued")
    issued = spark.read.parquet(f"{stored}/certificates")
    issued.select(F.to_json(F.struct("*")).alias("value")).write.text(f"{stored}/documents", compression="gzip")
    return issued


def publish_anonymous_doses(spark: SparkSession, source, fewest: int = 10, as_of: str = DEFAULT_AS_OF,
                            target: str | None = None) -> DataFrame:
    """Dose counts in the most detailed groups that hold at least ``fewest`` patients.

    Doses of smaller groups are counted again without their site, then without
    their month; columns not used are null. What is still in too small a group is
    withheld. Stores the published groups and the number of doses ``withheld``.
    """
    t = open_tables(spark, source)
    # Every shuffle has parts of a bounded number of rows, so no task's memory grows with the tables.
    parts = D.even_parts(t)
    birthdays = agreed_registrations(D.patient_rows(t, parts)).select(F.col("ssno").alias("patient"), "birthday")
    ages = F.coalesce(age_group(age_years("birthday", as_of)), F.lit("unknown"))
    # One row per patient and most detailed group, which all levels count from.
    rest = (D.dose_vaccines(t, parts).withColumn("month", F.date_format("date", "yyyy-MM")).drop("date")
            .repartition(parts, "patient")
            .groupBy("patient", "vaccine", "month", "vaccinationpoint").agg(F.count(F.lit(1)).alias("doses"))
            .join(birthdays, "patient", "left").withColumn("agegroup", ages).drop("birthday"))
    target = target or run_dir(spark, "anonymous_doses")
    published = None
    for level, keys in enumerate(LEVELS):
        rest = spark.read.parquet(replace_table(rest, f"{target}/left-{level}"))
        # A patient's rows meet first, so each part counts its patients without another shuffle of them.
        sizes = (rest.repartition(parts, "patient").groupBy(*keys, "patient").agg(F.sum("doses").alias("doses"))
                 .groupBy(*keys).agg(F.sum("doses").alias("doses"), F.count("patient").alias("patients"))
                 .where(F.col("patients") >= fewest))
        sizes = spark.read.parquet(replace_table(sizes, f"{target}/sizes-{level}"))
        published = sizes if published is None else published.unionByName(sizes, allowMissingColumns=True)
        rest = rest.repartition(parts, *keys).join(sizes.select(*keys), keys, "left_anti")
    columns = [*LEVELS[0], "doses", "patients"]
    withheld = rest.agg(F.coalesce(F.sum("doses"), F.lit(0)).alias("doses"))
    stored = replace_tables({"published": published.select(*columns), "withheld": withheld}, f"{target}/release")
    return spark.read.parquet(f"{stored}/published")
