"""Streaming jobs over arriving appointment and diagnosis rows.

All jobs read their sheet as a file stream with the declared schema and
survive restarts through a checkpoint folder:

* ``site_daily_doses`` keeps distinct (site, day, patient) keys in the state
  store (RocksDB, spilled to local disk and checkpointed) and emits the
  changed (site, day) counts each micro-batch. No watermark is used, because
  late rows for old days must still count.
* ``dedup_appointments`` and ``critical_diagnosis_alerts`` use
  ``foreachBatch``: each micro-batch is processed as a batch job and compared
  with earlier batches only. Sink files are partitioned by month, so a
  micro-batch reads back only the months it touches, not the whole history.
* ``overdue_reminders`` keeps each patient's dose days in the state store. The
  clock is the latest appointment day so far. A micro-batch looks at the patients
  it touches and at the reminders that fell due as the clock moved on.

Every run of a micro-batch writes a new ``<sink>/batch=<id>/attempt=<n>``, and
readers take one finished attempt of each batch. A batch replayed after a
failure is thus processed in full, as its state must be committed again, and
still counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.columns import day
from vaxlake.operators.doses import event_vaccines
from vaxlake.operators.storage import (
    finished_attempt,
    has_data_files,
    list_children,
    write_attempt,
)
from vaxlake.schema import RAW_SCHEMAS
from vaxlake.session import run_dir
from vaxlake.sources.raw import open_tables, read_raw, table_path


def stream_source(spark: SparkSession, folder: str, table: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of raw sheet ``table`` below ``folder``.

    ``<folder>/<table>.parquet`` may be a single file or a folder of part files
    that grows as new files land.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, table)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int, by_month_of: str | None = None) -> None:
    """Write a micro-batch's output as a new attempt, also when it is replayed;
    readers take one finished attempt per batch.
    With ``by_month_of`` (a date column), files are partitioned by its month so
    later micro-batches read back only the months they touch."""
    if by_month_of is not None:
        df = df.withColumn("month", F.date_format(by_month_of, "yyyy-MM"))
    write_attempt(df, _batch_folder(sink, batch_id), "month" if by_month_of else None)


def _finished_paths(spark: SparkSession, sink: str, before: int | None) -> list[str]:
    """Finished attempts holding data, of batches before ``before`` (or all)."""
    paths = []
    for child in list_children(spark, sink):
        if not child.startswith("batch="):
            continue
        if before is not None and int(child.split("=", 1)[1]) >= before:
            continue
        done = finished_attempt(spark, f"{sink.rstrip('/')}/{child}")
        # A micro-batch without rows leaves no data files to read.
        if done is not None and has_data_files(spark, done):
            paths.append(done)
    return paths


def read_sink(spark: SparkSession, sink: str, before: int | None = None,
              empty_schema: str | None = None) -> DataFrame | None:
    """The finished micro-batch outputs of a sink (``batch`` column included),
    optionally only those of batches before ``before``. With none, an empty
    frame of ``empty_schema`` (plus ``batch``), or None without a schema."""
    paths = _finished_paths(spark, sink, before)
    if not paths:
        if empty_schema is None:
            return None
        return spark.createDataFrame([], f"{empty_schema}, batch int")
    return spark.read.option("basePath", sink).parquet(*paths).drop("attempt", "month")


def _stored_by_month(spark: SparkSession, sink: str, before: int) -> DataFrame | None:
    """Output of the micro-batches before ``before``, or None.

    Literals on its partition column ``month`` prune the scan to the months needed.
    """
    paths = _finished_paths(spark, sink, before)
    return spark.read.option("basePath", sink).parquet(*paths) if paths else None


def _earlier_in_months(spark: SparkSession, sink: str, batch_id: int, rows: DataFrame,
                       date_col: str) -> DataFrame | None:
    """Earlier micro-batch output of the months that ``rows`` touch."""
    stored = _stored_by_month(spark, sink, batch_id)
    if stored is None:
        return None
    months = rows.select(F.date_format(date_col, "yyyy-MM")).distinct().collect()
    return stored.where(F.col("month").isin([m[0] for m in months])).drop("attempt", "month", "batch")


def _months_written(spark: SparkSession, sink: str, batch_id: int) -> list[str]:
    """The months in a micro-batch's output, by the names of its folders."""
    folders = list_children(spark, finished_attempt(spark, _batch_folder(sink, batch_id)))
    return [f.removeprefix("month=") for f in folders if f.startswith("month=")]


# Output schemas of the sinks.
SITE_DAY_SCHEMA = "vaccinationpoint string, date date, doses bigint"
DOSE_SCHEMA = "patient string, date date, vaccinationpoint string, first_time timestamp_ntz"
ALERT_SCHEMA = "patient string, symptom string, date date, last_dose_date date"
REMINDER_SCHEMA = "patient string, last_date date, dose_number int, due_date date, action string"


# Site daily doses ---------------------------------------------------------

def start_site_daily_doses(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                           files_per_trigger: int | None = None, available_now: bool = True):
    """Start the per-site daily dose counter; changes land in ``sink``."""
    rows = stream_source(spark, folder, "appointments", files_per_trigger)
    counts = (rows.select("vaccinationpoint", day("date").alias("date"), "patient")
              .dropDuplicates(["vaccinationpoint", "date", "patient"])
              .groupBy("vaccinationpoint", "date").agg(F.count(F.lit(1)).alias("doses")))

    def write_changes(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, sink, batch_id)

    builder = counts.writeStream.outputMode("update").foreachBatch(write_changes)
    return _run(builder, checkpoint, available_now)


def site_daily_doses_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: the latest change of every (site, day)."""
    changes = read_sink(spark, sink, empty_schema=SITE_DAY_SCHEMA)
    return (changes.groupBy("vaccinationpoint", "date")
            .agg(F.max_by("doses", "batch").alias("doses")))


def stream_site_daily_doses(spark: SparkSession, source, target: str | None = None
                            ) -> DataFrame:
    """Per-site daily distinct patients, kept current from the appointment
    stream; processes everything available, then returns the current table."""
    folder = open_tables(spark, source).folder
    target = target or run_dir(spark, "site_daily_doses")
    start_site_daily_doses(spark, folder, f"{target}/sink", f"{target}/checkpoint")
    return site_daily_doses_table(spark, f"{target}/sink")


# Appointment de-duplication -----------------------------------------------

DOSE_KEY = ["patient", "date", "vaccinationpoint"]


def start_dedup_appointments(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                             files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Pass each dose (patient, day, site) on once, with its earliest time so far.

    Earlier times that arrive later go to a second sink, ``<sink>-earlier``.
    """
    rows = stream_source(spark, folder, "appointments", files_per_trigger)

    def emit_new(batch: DataFrame, batch_id: int) -> None:
        doses = (batch.groupBy("patient", day("date").alias("date"), "vaccinationpoint")
                 .agg(F.min("date").alias("first_time")))
        seen = _earlier_in_months(spark, sink, batch_id, doses, "date")
        if seen is not None:
            passed = seen.withColumnRenamed("first_time", "passed")
            write_batch(doses.join(passed, DOSE_KEY).where("first_time < passed").drop("passed"),
                        earlier_times(sink), batch_id)
            doses = doses.join(seen.select(*DOSE_KEY), DOSE_KEY, "left_anti")
        write_batch(doses, sink, batch_id, by_month_of="date")

    builder = rows.writeStream.foreachBatch(emit_new)
    return _run(builder, checkpoint, available_now)


def earlier_times(sink: str) -> str:
    """Where earlier times of doses already passed on are kept."""
    return f"{sink.rstrip('/')}-earlier"


def distinct_doses(spark: SparkSession, sink: str) -> DataFrame:
    """Every dose passed on, with its earliest time over all micro-batches."""
    columns = [*DOSE_KEY, "first_time"]
    doses = read_sink(spark, sink, empty_schema=DOSE_SCHEMA).select(*columns)
    corrections = read_sink(spark, earlier_times(sink), empty_schema=DOSE_SCHEMA).select(*columns)
    return doses.union(corrections).groupBy(*DOSE_KEY).agg(F.min("first_time").alias("first_time"))


def stream_dedup_appointments(spark: SparkSession, source, target: str | None = None
                              ) -> DataFrame:
    """Distinct doses from the appointment stream, each passed on once."""
    folder = open_tables(spark, source).folder
    target = target or run_dir(spark, "dedup_appointments")
    start_dedup_appointments(spark, folder, f"{target}/sink", f"{target}/checkpoint")
    return distinct_doses(spark, f"{target}/sink")


# Critical diagnosis alerts ------------------------------------------------

ALERT_KEY = ["patient", "symptom", "date"]


def start_critical_diagnosis_alerts(spark: SparkSession, folder: str, sink: str,
                                    checkpoint: str, files_per_trigger: int | None = None,
                                    available_now: bool = True):
    """Alert once per new (patient, symptom, day) of a critical symptom, with
    the patient's latest appointment day on or before it."""
    rows = stream_source(spark, folder, "diagnoses", files_per_trigger)
    symptoms = read_raw(spark, table_path(folder, "symptoms"), RAW_SCHEMAS["symptoms"])
    appointments = read_raw(spark, table_path(folder, "appointments"),
                            RAW_SCHEMAS["appointments"])
    critical = symptoms.where(F.col("criticality")).select(F.col("name").alias("symptom"))
    visit_days = appointments.select("patient", day("date").alias("visit")).distinct()

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        new = (batch.select("patient", "symptom", day("date").alias("date")).distinct()
               .join(critical, "symptom", "left_semi"))
        seen = _earlier_in_months(spark, sink, batch_id, new, "date")
        if seen is not None:
            new = new.join(seen.select(*ALERT_KEY), ALERT_KEY, "left_anti")
        last = (new.join(visit_days.join(new.select("patient").distinct(), "patient",
                                         "left_semi"), "patient")
                .where(F.col("visit") <= F.col("date"))
                .groupBy(*ALERT_KEY).agg(F.max("visit").alias("last_dose_date")))
        alerts = new.join(last, ALERT_KEY, "left").select(*ALERT_KEY, "last_dose_date")
        write_batch(alerts, sink, batch_id, by_month_of="date")

    builder = rows.writeStream.foreachBatch(emit_alerts)
    return _run(builder, checkpoint, available_now)


def stream_critical_diagnosis_alerts(spark: SparkSession, source, target: str | None = None
                                     ) -> DataFrame:
    """Alerts for critical diagnoses from the diagnosis stream."""
    folder = open_tables(spark, source).folder
    target = target or run_dir(spark, "critical_alerts")
    start_critical_diagnosis_alerts(spark, folder, f"{target}/sink", f"{target}/checkpoint")
    return read_sink(spark, f"{target}/sink", empty_schema=ALERT_SCHEMA).select(
        *ALERT_KEY, "last_dose_date")


# Overdue-dose reminders ---------------------------------------------------

REMINDER_KEY = ["patient", "last_date", "due_date"]


def dose_calls(patients: DataFrame, within_days: int) -> DataFrame:
    """One row per dose day of patients with ``days``, an array of (date, required).

    ``open`` tells whether the day calls for a further dose and none followed
    within ``within_days``. The vaccines of the first day decide how many doses
    are required.
    """
    dates = F.array_sort(F.array_distinct(F.transform("days", lambda d: d.date)))
    first = F.transform(F.filter("days", lambda d: d.date == F.col("dates")[0]), lambda d: d.required)
    each = (patients.withColumn("dates", dates).withColumn("required", F.array_max(first))
            .select("patient", "dates", "required", F.posexplode("dates").alias("n", "last_date")))
    following = F.get("dates", F.col("n") + 1)
    due = F.date_add("last_date", within_days)
    missed = (F.col("n") + 1 < F.col("required")) & (following.isNull() | (following > due))
    return each.select("patient", "last_date", (F.col("n") + 2).alias("dose_number"), due.alias("due_date"),
                       F.coalesce(missed, F.lit(False)).alias("open"))


def reminder_actions(calls: DataFrame, sent: DataFrame | None, batch_id: int, before: dt.date | None,
                     now: dt.date) -> DataFrame:
    """What to send, withdraw or correct as micro-batch ``batch_id`` moves the clock from ``before`` to ``now``.

    ``calls`` holds what dose days called for up to this micro-batch and ``sent`` the
    earlier actions, or None. Both come together in one grouping, which also matches
    rows without a patient; each dose day's last values count.
    """
    # Nothing is sent before its due date. What the first micro-batch closes was never open.
    state = (calls.where((F.col("due_date") < F.lit(now)) & (F.col("open") | (F.col("batch") > 0)))
             .select(*REMINDER_KEY, "batch", "dose_number", "open"))
    if sent is None:
        state = state.withColumns({"told_in": F.lit(None).cast("int"), "told": F.lit(None).cast("int"),
                                   "standing": F.lit(None).cast("boolean")})
    else:
        state = state.unionByName(sent.select(
            *REMINDER_KEY, F.col("batch").alias("told_in"), F.col("dose_number").alias("told"),
            (F.col("action") != "withdraw").alias("standing")), allowMissingColumns=True)
    # Values of fixed width are grouped without sorting.
    state = state.groupBy(*REMINDER_KEY).agg(
        F.max("batch").alias("batch"), *(F.max_by(c, "batch").alias(c) for c in ("dose_number", "open")),
        *(F.max_by(c, "told_in").alias(c) for c in ("told", "standing")))
    passed = F.lit(False) if before is None else F.col("due_date") >= F.lit(before)
    standing = F.coalesce("standing", F.lit(False))
    action = (F.when(F.col("open") & ~standing, "send").when(~F.col("open") & standing, "withdraw")
              .when(F.col("open") & (F.col("told") != F.col("dose_number")), "correct"))
    return (state.where((F.col("batch") == batch_id) | passed).withColumn("action", action)
            .where("action is not null").select(*REMINDER_KEY[:2], "dose_number", "due_date", "action"))


def start_overdue_reminders(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                            within_days: int = 84, files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Remind patients once when ``within_days`` have passed without their next dose.

    A reminder falls due when an appointment later than its due date arrives.
    ``sink`` gets the actions: "send"; "withdraw" if late rows show a dose given in
    time; "correct" if they change the number of the missing dose.
    ``<sink>-calls`` keeps what each dose day calls for and ``<sink>-clock`` the
    latest appointment day of each micro-batch.
    """
    rows = stream_source(spark, folder, "appointments", files_per_trigger)
    events = event_vaccines(open_tables(spark, folder)).groupBy("date", "vaccinationpoint").agg(
        F.max("requireddoses").alias("required"), F.lit(True).alias("matched"))
    visits = rows.select("patient", day("date").alias("date"), "vaccinationpoint")
    # A patient's state is one entry per dose day and requirement, bounded per person.
    patients = (visits.join(events, ["date", "vaccinationpoint"], "left").groupBy("patient").agg(
        F.collect_set(F.when(F.col("matched"), F.struct("date", "required"))).alias("days"),
        F.max("date").alias("latest")))
    calls_sink, clock_sink = f"{sink.rstrip('/')}-calls", f"{sink.rstrip('/')}-clock"

    def remind(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        # The latest day is noted while the calls are written, so the state is read once.
        noted = Observation()
        changed = changed.observe(noted, F.max("latest").alias("latest"))
        write_batch(dose_calls(changed, within_days), calls_sink, batch_id, by_month_of="due_date")
        latest = F.lit(noted.get["latest"]).cast("date").alias("latest")
        write_batch(session.range(0, 1, 1, 1).select(latest), clock_sink, batch_id)
        clock = read_sink(session, clock_sink, batch_id + 1)
        before, now = clock.agg(F.max(F.when(F.col("batch") < batch_id, F.col("latest"))), F.max("latest")).first()
        calls = _stored_by_month(session, calls_sink, batch_id + 1)
        if calls is None:
            return
        # Months of the reminders that this micro-batch can change.
        months = F.col("month").isin(_months_written(session, calls_sink, batch_id))
        if before is not None:
            months |= F.col("month").between(*(F.date_format(F.lit(d), "yyyy-MM") for d in (before, now)))
        sent = _stored_by_month(session, sink, batch_id)
        actions = reminder_actions(calls.where(months), None if sent is None else sent.where(months),
                                   batch_id, before, now)
        write_batch(actions, sink, batch_id, by_month_of="due_date")

    return _run(patients.writeStream.outputMode("update").foreachBatch(remind), checkpoint, available_now)


def standing_reminders(spark: SparkSession, sink: str) -> DataFrame:
    """The reminders sent and not withdrawn since."""
    actions = read_sink(spark, sink, empty_schema=REMINDER_SCHEMA)
    standing = F.max_by(F.col("action") != "withdraw", "batch").alias("standing")
    return (actions.groupBy(*REMINDER_KEY).agg(F.max_by("dose_number", "batch").alias("dose_number"), standing)
            .where("standing").select("patient", "last_date", "dose_number", "due_date"))


def stream_overdue_dose_reminders(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Patients whose next dose is overdue, from the appointment stream."""
    folder = open_tables(spark, source).folder
    target = target or run_dir(spark, "overdue_reminders")
    start_overdue_reminders(spark, folder, f"{target}/sink", f"{target}/checkpoint")
    return standing_reminders(spark, f"{target}/sink")
