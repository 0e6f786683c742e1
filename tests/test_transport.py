"""Custody breaks against a brute-force answer on generated transport legs."""

from __future__ import annotations

import datetime as dt
import random

from vaxlake.plans.logistics import transport_custody_breaks
from vaxlake.schema import RAW_SCHEMAS
from vaxlake.sources.raw import RawTables


def generated_legs(seed: int = 5):
    """Made-up legs: one busy batch, same-time ties, repeats and open legs."""
    rng = random.Random(seed)
    sites = ["A", "B", "C", "D"]
    start = dt.datetime(2021, 3, 1)
    rows = []
    for batch, n in (("B1", 300), ("B2", 12), ("B3", 1), ("B4", 40)):
        for _ in range(n):
            dep = start + dt.timedelta(days=rng.randint(0, 20), hours=rng.choice([6, 12, 18]))
            arrived = rng.random() < 0.8
            rows.append((batch, dep, rng.choice(sites),
                         dep + dt.timedelta(hours=5) if arrived else None,
                         rng.choice(sites) if arrived else None))
    rows += rows[:10]
    return rows


def brute_force(rows):
    legs = {(b, d, dp) for b, d, dp, _, _ in rows}
    out = set()
    for b, d, dp in legs:
        earlier = [r for r in rows if r[0] == b and r[3] is not None and r[1] < d]
        if not earlier:
            continue
        prev = max(r[1] for r in earlier)
        points = {r[4] for r in earlier if r[1] == prev}
        if dp not in points:
            out.add((b, d, dp, min(points)))
    return out


def test_custody_breaks_match_brute_force(spark):
    rows = generated_legs()
    frame = spark.createDataFrame(rows, RAW_SCHEMAS["transports"])
    t = RawTables(spark, None, {"transports": frame})
    got = {tuple(r) for r in transport_custody_breaks(spark, t).collect()}
    assert got == brute_force(rows)
    assert got
