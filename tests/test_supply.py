"""Stock history and invitations on hand-made rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.fixture import ROWS, small_tables, ts
from vaxlake.plans import supply


def test_stock_follows_the_latest_leg(spark):
    # Made-up legs: B1 goes north in April, leaves in June and arrives south in July.
    rows = {"transports": [("B1", ts("03-31"), "South", ts("04-05"), "North"),
                           ("B1", ts("06-28"), "North", ts("07-02"), "South"),
                           ("B2", ts("04-01"), "North", None, None)],
            "batches": ROWS["batches"][:2]}
    found = {(str(r.month_end), r.vaccinationpoint): (r.usable, r.expired)
             for r in supply.stock_history_by_site(spark, small_tables(spark, rows), last="2021-10-01").collect()}
    # B1 holds 10 doses and gives 2 on 3 May and 1 on 17 May; it expires on 1 September.
    assert found == {("2021-04-30", "North"): (10, 0), ("2021-05-31", "North"): (7, 0),
                     ("2021-07-31", "South"): (7, 0), ("2021-08-31", "South"): (7, 0),
                     ("2021-09-30", "South"): (0, 7), ("2021-10-31", "South"): (0, 7)}


@pytest.mark.parametrize("together", [1, 3, 256])
def test_places_go_to_those_who_wait_longest(spark, monkeypatch, together):
    monkeypatch.setattr(supply, "QUEUE_BUCKET", together)
    # Made-up patients at one busy site, each with one dose of two.
    rng = random.Random(4)
    days = [dt.datetime(2021, 5, d) for d in (3, 4, 5)]
    later = [dt.datetime(2021, 6, d) for d in (7, 8, 9, 10)]
    appointments = [(f"P{i:03}", rng.choice(days), "North") for i in range(60)]
    batches = [("B0", "V01", 100, "M1", ts("03-01"), ts("09-01"), "North")]
    batches += [(f"N{i}", "V01", n, "M1", ts("03-01"), ts(end), "North")
                for i, (n, end) in enumerate([(7, "09-01"), (None, "09-01"), (20, "06-08"), (20, "09-01")])]
    events = [(d, "North", "B0") for d in days] + [(d, "North", f"N{i}") for i, d in enumerate(later)]
    booked = ("P000", later[0], "North")  # takes a place and no longer waits
    t = small_tables(spark, {"appointments": appointments + [booked], "batches": batches, "vaccination_events": events})

    places = [(later[0].date(), "N0")] * 6 + [(later[3].date(), "N3")] * 20
    queue = sorted((day.date(), p) for p, day, _ in appointments if p != "P000")
    expected = defaultdict(lambda: (None, None), {p: place for (_, p), place in zip(queue, places)})
    found = supply.plan_dose_invitations(spark, t).collect()
    assert len(found) == 59
    assert all((r.date, r.batch) == expected[r.patient] for r in found)


@pytest.mark.parametrize("together", [2, 256])
def test_spare_doses_go_where_most_is_missing(spark, monkeypatch, together):
    monkeypatch.setattr(supply, "QUEUE_BUCKET", together)
    # Made-up stock in the north; need in the south (5 doses), the east (3) and the north itself (2).
    end = ts("09-01")
    batches = [("B1", "V01", 4, "M1", ts("03-01"), ts("08-01"), None), ("B2", "V01", 9, "M1", ts("03-01"), end, None),
               ("B3", "V01", 50, "M1", ts("03-01"), ts("06-30"), None), ("B0", "V01", 0, "M1", ts("03-01"), end, None)]
    sites = {"South": 5, "East": 3, "North": 2}
    t = small_tables(spark, {
        "batches": batches, "transports": [(b[0], ts("04-01"), "Depot", ts("04-02"), "North") for b in batches],
        "vaccination_events": [(ts("05-03"), s, "B0") for s in sites],
        "appointments": [(f"{s}{i}", ts("05-03"), s) for s, n in sites.items() for i in range(n)]})
    found = sorted(tuple(r) for r in supply.plan_stock_transfers(spark, t).collect())
    # The north keeps two doses of B1, which expires first; B3 expires too early to count.
    assert found == [("B1", "V01", "North", "South", 2), ("B2", "V01", "North", "East", 3),
                     ("B2", "V01", "North", "South", 3)]
