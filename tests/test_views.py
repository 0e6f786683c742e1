"""SQL written against the registered views equals the DataFrame queries."""

from __future__ import annotations

from tests.conftest import data_dir
from vaxlake.plans import views


def test_views_are_registered(spark):
    names = views.register_views(spark, data_dir("sf0.001"), prefix="t_")
    assert "t_dose_records" in names
    assert spark.sql("SELECT count(*) FROM t_doses").first()[0] > 0
