"""Property checks: rounding against exact fractions, dense index under any
partitioning."""

from __future__ import annotations

import os
import uuid
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxlake.functions.columns import ratio_round
from vaxlake.operators.index import with_row_index


def half_up(num: int, den: int) -> float:
    exact = Fraction(num, den)
    value = (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(
        Decimal("0.000001"), rounding=ROUND_HALF_UP)
    # Decimal division keeps 28 digits, enough for counts of this size.
    return float(value)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1,
                max_size=200))
def test_ratio_round_is_half_up_of_the_exact_ratio(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(ratio_round("n", "d").alias("v")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 3000), st.integers(1, 17))
def test_row_index_is_dense_for_any_partitioning(spark, scratch, rows, parts):
    path = os.path.join(scratch, f"p-{uuid.uuid4().hex[:8]}")
    spark.range(0, rows, 1, parts).write.parquet(path)
    indexed = with_row_index(spark.read.parquet(path))
    values = sorted(r["index"] for r in indexed.select("index").collect())
    assert values == list(range(rows))
    assert indexed.select(F.countDistinct("id")).first()[0] == rows
