"""A small hand-made data set (made up for the tests) whose results were
worked out by hand."""

from __future__ import annotations

import datetime as dt

from vaxlake.schema import RAW_SCHEMAS
from vaxlake.sources.raw import RawTables


def ts(text: str) -> dt.datetime:
    """A timestamp; 'MM-DD' means that day of 2021 at midnight."""
    if len(text) == 5:
        text = f"2021-{text}"
    return dt.datetime.fromisoformat(text)


ROWS = {
    "vaccine_types": [("V01", "Alpha", 2, -80, -60), ("V02", "Beta", 2, -25, -15),
                      ("V03", "Gamma", 1, 2, 8)],
    "manufacturers": [("M1", "555-1", "Aland", "V01"), ("M2", "555-2", "Borduria", "V02"),
                      ("M3", "555-3", "Carpania", "V03")],
    "symptoms": [("fever", False), ("chest pain", True), ("cough", False)],
    "sites": [("North", "1 Main St HELSINKI", "901"), ("South", "2 Side St Helsinki", "902")],
    "staff": [("E1", "Ann", ts("1980-01-01"), "040-1", "doctor", True, "North"),
              ("E2", "Bo", ts("1985-01-01"), "040-2", "nurse", False, "North"),
              ("E3", "Cy", ts("1990-01-01"), "040-3", "doctor", True, "South")],
    "shifts": [("Monday", "E1"), ("Wednesday", "E1"), ("Tuesday", "E2"), ("Monday", "E3"),
               ("Wednesday", "E3")],
    "batches": [("B1", "V01", 10, "M1", ts("03-01"), ts("09-01"), "North"),
                ("B2", "V02", 20, "M2", ts("03-01"), ts("09-01"), "South"),
                ("B3", "V03", 10, "M3", ts("03-01"), ts("09-01"), "North"),
                ("B4", "V01", 5, "M1", ts("03-01"), ts("09-01"), None)],
    "transports": [("B1", ts("03-31"), "South", ts("04-01"), "South"),
                   ("B1", ts("04-04"), "South", ts("04-05"), "North"),
                   ("B2", ts("04-01"), "North", ts("04-02"), "North"),
                   ("B2", ts("04-01"), "North", ts("04-02"), "South"),
                   ("B4", ts("04-02"), "North", ts("04-03"), "South")],
    "vaccination_events": [(ts("05-03"), "North", "B1"), (ts("05-10"), "North", "B3"),
                           (ts("05-17"), "North", "B1"), (ts("05-17"), "South", "B2"),
                           (ts("05-24"), "South", "B2")],
    "patients": [("P1", "Pia", ts("1961-06-01"), "F"), ("P2", "Pete", ts("1961-06-02"), "M"),
                 ("P3", "Paula", ts("2001-06-01"), "F"), ("P4", "Pat", ts("2015-01-01"), "O"),
                 ("P5", "Paul", ts("1990-01-01"), "M")],
    "appointments": [("P1", ts("05-03"), "North"), ("P1", ts("05-17"), "South"),
                     ("P2", ts("05-10"), "North"), ("P3", ts("05-03"), "North"),
                     ("P5", ts("05-10"), "North"), ("P5", ts("05-17"), "North")],
    "diagnoses": [("P1", "fever", ts("05-03")), ("P1", "fever", ts("05-18")),
                  ("P1", "chest pain", ts("05-18")), ("P2", "chest pain", ts("05-10")),
                  ("P3", "fever", ts("05-04")), ("P4", "chest pain", ts("05-20"))],
}


def small_tables(spark, changes: dict | None = None) -> RawTables:
    """The hand-made tables, with ``changes`` replacing or extending row lists."""
    rows = dict(ROWS)
    rows.update(changes or {})
    frames = {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}
    return RawTables(spark, None, frames)
