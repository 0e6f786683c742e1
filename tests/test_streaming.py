"""Streams fed in several files, stopped and restarted, against batch answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_for
from tests.fixture import small_tables
from vaxlake.functions.columns import day
from vaxlake.plans import result_sql
from vaxlake.sources.raw import RawTables
from vaxlake.streaming import doses as S


def staged_folder(spark, scratch, source, table, parts):
    """A copy of the raw sheets whose ``table`` is split into ``parts`` files,
    in stored order, so old days arrive late."""
    folder = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    for name in ("symptoms", "appointments", "diagnoses"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    os.remove(os.path.join(folder, f"{table}.parquet"))
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    chunks = rows.randomSplit([1.0] * parts, seed=3)
    return folder, chunks


def add(chunks, folder, table, i):
    chunks[i].coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_site_daily_doses_survives_restart(spark, scratch):
    source = data_dir("sf0.001")
    folder, chunks = staged_folder(spark, scratch, source, "appointments", 4)
    out = os.path.join(folder, "out")
    add(chunks, folder, "appointments", 0)
    add(chunks, folder, "appointments", 1)
    S.start_site_daily_doses(spark, folder, f"{out}/sink", f"{out}/ck", files_per_trigger=1)
    add(chunks, folder, "appointments", 2)
    add(chunks, folder, "appointments", 1)
    add(chunks, folder, "appointments", 3)
    S.start_site_daily_doses(spark, folder, f"{out}/sink", f"{out}/ck", files_per_trigger=1)
    got = sorted(tuple(r) for r in S.site_daily_doses_table(spark, f"{out}/sink").collect())
    a = RawTables(spark, source).appointments
    want = sorted(tuple(r) for r in a.groupBy("vaccinationpoint", day("date").alias("date"))
                  .agg(F.countDistinct("patient").alias("doses")).collect())
    assert got == want


def test_dedup_and_alerts_pass_each_row_once(spark, scratch):
    source = data_dir("sf0.001")
    folder, chunks = staged_folder(spark, scratch, source, "appointments", 3)
    out = os.path.join(folder, "dedup")
    for i in (0, 1):
        add(chunks, folder, "appointments", i)
    S.start_dedup_appointments(spark, folder, f"{out}/sink", f"{out}/ck", files_per_trigger=1)
    add(chunks, folder, "appointments", 0)
    add(chunks, folder, "appointments", 2)
    S.start_dedup_appointments(spark, folder, f"{out}/sink", f"{out}/ck", files_per_trigger=1)
    got = S.read_sink(spark, f"{out}/sink").drop("batch")
    assert got.count() == got.select(*S.DOSE_KEY).distinct().count()
    a = RawTables(spark, source).appointments
    assert got.count() == a.select("patient", day("date"), "vaccinationpoint").distinct().count()

    dfolder, dchunks = staged_folder(spark, scratch, source, "diagnoses", 2)
    aout = os.path.join(dfolder, "alerts")
    add(dchunks, dfolder, "diagnoses", 0)
    S.start_critical_diagnosis_alerts(spark, dfolder, f"{aout}/sink", f"{aout}/ck")
    add(dchunks, dfolder, "diagnoses", 0)
    add(dchunks, dfolder, "diagnoses", 1)
    S.start_critical_diagnosis_alerts(spark, dfolder, f"{aout}/sink", f"{aout}/ck")
    alerts = S.read_sink(spark, f"{aout}/sink").drop("batch")
    assert alerts.count() == alerts.select(*S.ALERT_KEY).distinct().count()
    batch = S.stream_critical_diagnosis_alerts(spark, source,
                                               os.path.join(scratch, uuid.uuid4().hex))
    assert alerts.count() == batch.count()


def test_replayed_batch_counts_once_and_unfinished_attempts_are_ignored(spark, scratch):
    sink = os.path.join(scratch, f"sink-{uuid.uuid4().hex[:8]}")
    rows = spark.createDataFrame([("P1", 1)], "patient string, n int")
    S.write_batch(rows, sink, 0)
    S.write_batch(rows, sink, 0)
    # An attempt without a finished job commit, as a crash would leave it.
    os.makedirs(os.path.join(sink, "batch=1", "attempt=0-crashed"))
    got = S.read_sink(spark, sink)
    assert [tuple(r) for r in got.collect()] == [("P1", 1, 0)]


def _append(spark, folder, rows):
    """Land made-up appointment rows as a new file of the stream."""
    frame = spark.createDataFrame(rows, "patient string, vaccinationpoint string, date timestamp_ntz")
    frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, "appointments.parquet"))


def test_site_counts_restart_after_a_stop_before_the_commit_log(spark, scratch):
    folder = os.path.join(scratch, f"stop-{uuid.uuid4().hex[:8]}")
    day1 = dt.datetime(2021, 3, 1, 9)
    _append(spark, folder, [("A", "S1", day1), ("B", "S1", day1)])
    S.start_site_daily_doses(spark, folder, f"{folder}/sink", f"{folder}/ck")
    _append(spark, folder, [("C", "S1", day1), ("A", "S1", day1)])
    S.start_site_daily_doses(spark, folder, f"{folder}/sink", f"{folder}/ck")
    # The checkpoint as a stop between writing the sink and the commit log leaves it.
    stopped = f"{folder}/stopped"
    last = max(int(n) for n in os.listdir(f"{folder}/ck/commits") if n.isdigit())
    shutil.copytree(f"{folder}/ck", stopped, ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n.strip(".").removesuffix(".crc") == str(last)])
    _append(spark, folder, [("D", "S1", day1), ("D", "S2", day1)])
    S.start_site_daily_doses(spark, folder, f"{folder}/sink", stopped)
    got = {(r.vaccinationpoint, r.doses) for r in S.site_daily_doses_table(spark, f"{folder}/sink").collect()}
    assert got == {("S1", 4), ("S2", 1)}


def test_an_earlier_time_in_a_later_batch_counts(spark, scratch):
    folder = os.path.join(scratch, f"time-{uuid.uuid4().hex[:8]}")
    noon, eight = dt.datetime(2021, 3, 1, 12), dt.datetime(2021, 3, 1, 8)
    for time in (noon, eight, noon):
        _append(spark, folder, [("A", "S1", time)])
        S.start_dedup_appointments(spark, folder, f"{folder}/sink", f"{folder}/ck")
    assert [r.first_time for r in S.distinct_doses(spark, f"{folder}/sink").collect()] == [eight]
    assert S.read_sink(spark, f"{folder}/sink").count() == 1


def test_reminders_are_sent_once_and_withdrawn_by_late_rows(spark, scratch):
    folder = os.path.join(scratch, f"remind-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Made-up events: a vaccine of two doses at S1 on any day used below.
    days = {n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n) for n in (0, 50, 84, 85, 90, 200)}
    t = small_tables(spark, {"vaccination_events": [(d, "S1", "B1") for d in days.values()]})
    for name in ("vaccination_events", "batches", "vaccine_types"):
        t[name].write.parquet(f"{folder}/{name}.parquet")

    def arrive(*rows):
        _append(spark, folder, [(p, "S1", days[n]) for p, n in rows])
        S.start_overdue_reminders(spark, folder, f"{folder}/sink", f"{folder}/ck")
        actions = S.read_sink(spark, f"{folder}/sink", empty_schema=S.REMINDER_SCHEMA)
        return sorted((r.batch, r.patient, r.dose_number, r.action) for r in actions.collect())

    assert arrive(("A", 0), ("B", 0), ("C", 0), ("C", 84)) == []
    # The clock stands on the due date, then passes it through another patient's visit.
    assert arrive(("D", 84)) == []
    sent = [(2, "A", 2, "send"), (2, "B", 2, "send")]
    assert arrive(("D", 85)) == sent
    assert arrive(("A", 90), ("A", 0)) == sent
    withdrawn = [*sent, (4, "B", 2, "withdraw")]
    assert arrive(("B", 50)) == withdrawn
    assert arrive(("E", 200)) == withdrawn
    assert [tuple(r)[0] for r in S.standing_reminders(spark, f"{folder}/sink").collect()] == ["A"]


def test_reminders_in_any_order_equal_those_of_the_whole_table(spark, scratch):
    source = data_dir("sf0.001")
    folder, chunks = staged_folder(spark, scratch, source, "appointments", 4)
    for name in ("vaccination_events", "batches", "vaccine_types"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    for landed in ((0, 1), (1, 2, 3)):
        for i in landed:
            add(chunks, folder, "appointments", i)
        S.start_overdue_reminders(spark, folder, f"{folder}/sink", f"{folder}/ck", files_per_trigger=1)
    got = [tuple(r) for r in S.standing_reminders(spark, f"{folder}/sink").collect()]
    assert got
    assert_same_rows(got, duck_for(source).execute(result_sql("stream_overdue_dose_reminders")).fetchall())


def test_reminders_read_each_table_once_and_reach_rows_without_a_patient(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, f"once-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # Made-up events and visits; one visitor has no patient id.
    days = {n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n) for n in (0, 50, 200)}
    t = small_tables(spark, {"vaccination_events": [(d, "S1", "B1") for d in days.values()]})
    for name in ("vaccination_events", "batches", "vaccine_types"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    plans, write = {}, S.write_attempt

    def noting(df, target, *by):
        plans[os.path.relpath(target, folder)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, target, *by)

    monkeypatch.setattr(S, "write_attempt", noting)
    for rows in ([(None, 0), (None, 0), ("A", 0), ("B", 200)], [(None, 50), ("A", 0)], []):
        _append(spark, folder, [(p, "S1", days[n]) for p, n in rows])
        S.start_overdue_reminders(spark, folder, f"{folder}/sink", f"{folder}/ck")
    actions = S.read_sink(spark, f"{folder}/sink").select("batch", "patient", "last_date", "action").collect()
    day0 = days[0].date()
    assert {tuple(r) for r in actions} == {
        (0, None, day0, "send"), (0, "A", day0, "send"), (1, None, day0, "withdraw")}
    assert [r.last_date for r in S.standing_reminders(spark, f"{folder}/sink").collect()] == [day0]
    # The calls, and from the second micro-batch on also the earlier actions.
    assert [plans[f"sink/batch={n}"].count("FileScan parquet") for n in (0, 1)] == [1, 2]
    assert not any("InMemoryTableScan" in plan for plan in plans.values())
