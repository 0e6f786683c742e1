"""Certificates, anonymous counts and repaired appointments on hand-made rows."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from tests.fixture import ROWS, small_tables, ts
from vaxlake.operators import doses
from vaxlake.operators.storage import latest_version, list_children
from vaxlake.plans import release


def stored(spark, folder, name):
    return sorted(tuple(r) for r in spark.read.parquet(f"{latest_version(spark, folder)}/{name}").collect())


def test_certificates_go_to_undisputed_patients_only(spark, scratch):
    # Made-up registrations: P2 is registered under two names, P5 without a birthday.
    patients = [*ROWS["patients"][:1] * 2, *ROWS["patients"][1:4], ("P2", "Peter", ts("1961-06-02"), "M"),
                ("P5", "Paul", None, "M")]
    out = os.path.join(scratch, uuid.uuid4().hex)
    found = {r.ssno: r for r in release.issue_vaccination_certificates(
        spark, small_tables(spark, {"patients": patients}), out).collect()}
    assert {k: r.complete for k, r in found.items()} == {"P1": True, "P3": False}
    assert [(d.number, str(d.date), d.vaccine, d.manufacturer, d.batch, d.vaccinationpoint)
            for d in found["P1"].doses] == [(1, "2021-05-03", "Alpha", "M1", "B1", "North"),
                                            (2, "2021-05-17", "Beta", "M2", "B2", "South")]
    assert stored(spark, f"{out}/issued", "refused") == [("P2",), ("P5",)]
    lines = spark.read.text(f"{latest_version(spark, f'{out}/issued')}/documents").collect()
    assert {json.loads(r.value)["ssno"]: len(json.loads(r.value)["doses"]) for r in lines} == {"P1": 2, "P3": 1}


def test_certificate_documents_are_compressed(spark, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    release.issue_vaccination_certificates(spark, small_tables(spark), out)
    files = list_children(spark, f"{latest_version(spark, f'{out}/issued')}/documents")
    assert {f.rsplit(".", 1)[1] for f in files if f.startswith("part-")} == {"gz"}


def test_no_task_gets_most_doses_of_the_anonymous_counts(spark, scratch, monkeypatch):
    # Made-up patients, 60 at one site and day.
    monkeypatch.setattr(doses, "PART_ROWS", 2)
    t = small_tables(spark, {"appointments": [(f"A{i}", ts("05-03"), "North") for i in range(60)]})
    assert doses.even_parts(t) == 31
    out = os.path.join(scratch, uuid.uuid4().hex)
    found = release.publish_anonymous_doses(spark, t, target=out).collect()
    assert [tuple(r) for r in found] == [("V01", "unknown", "2021-05", "North", 60, 60)]
    rows = spark.read.parquet(latest_version(spark, f"{out}/left-0")).groupBy(F.input_file_name()).count()
    assert max(r["count"] for r in rows.collect()) < 10


def test_small_groups_lose_detail_and_then_are_withheld(spark, scratch):
    # Made-up patients without registration: 3 at North in May, 1 at South in May, 1 at South in June.
    rows = {"appointments": [(f"A{i}", ts("05-03"), "North") for i in range(3)]
            + [("B", ts("05-17"), "South"), ("C", ts("05-24"), "South"), ("D", ts("06-01"), "South"),
               ("E", ts("05-10"), "North")],
            "vaccination_events": [*ROWS["vaccination_events"], (ts("06-01"), "South", "B2")]}
    out = os.path.join(scratch, uuid.uuid4().hex)
    found = release.publish_anonymous_doses(spark, small_tables(spark, rows), fewest=3, target=out).collect()
    assert sorted(map(tuple, found), key=str) == [("V01", "unknown", "2021-05", "North", 3, 3),
                                                  ("V02", "unknown", None, None, 3, 3)]
    assert stored(spark, f"{out}/release", "withheld") == [(1,)]
