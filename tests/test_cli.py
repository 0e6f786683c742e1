"""The command line lists queries and runs one."""

from __future__ import annotations

import os
import uuid

from tests.conftest import data_dir
from vaxlake.__main__ import main


def test_runs_a_query_to_parquet(spark, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["stock_by_site", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
