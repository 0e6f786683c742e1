"""Predictive jobs judged on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixture import ROWS, small_tables, ts
from vaxlake.plans import models as M
from vaxlake.sources.raw import RawTables


def test_forecast_beats_naive_totals_on_held_out_weeks(spark):
    t = RawTables(spark, data_dir("sf0.01"))
    daily = M.daily_site_doses(t)
    origin = dt.date(2021, 6, 7)
    end = origin + dt.timedelta(days=28)
    fc = M.forecast_site_doses(daily.where(F.col("date") < F.lit(origin)), origin)
    actual = daily.where((F.col("date") >= F.lit(origin)) & (F.col("date") < F.lit(end)))
    last_week = (daily.where((F.col("date") >= F.lit(origin - dt.timedelta(days=7)))
                             & (F.col("date") < F.lit(origin)))
                 .groupBy("vaccinationpoint").agg((F.sum("doses") * 4).alias("naive")))
    totals = (fc.groupBy("vaccinationpoint").agg(F.sum("forecast_doses").alias("f"))
              .join(actual.groupBy("vaccinationpoint").agg(F.sum("doses").alias("a")),
                    "vaccinationpoint", "full")
              .join(last_week, "vaccinationpoint", "left").fillna(0))
    err = totals.agg(F.avg(F.abs(F.col("f") - F.col("a"))).alias("model"),
                     F.avg(F.col("a")).alias("zero"),
                     F.avg(F.abs(F.col("naive") - F.col("a"))).alias("naive")).first()
    assert err.model < err.zero
    assert err.model < err.naive


def test_risk_model_is_calibrated_on_held_out_doses(spark):
    t = RawTables(spark, data_dir("sf0.01"))
    features = M.dose_features(t).persist()
    train, test = features.randomSplit([0.8, 0.2], seed=11)
    model = M.fit_risk_model(train)
    scored = M.score_doses(model, test)
    stats = scored.agg(F.avg("risk").alias("p"), F.avg("label").alias("y")).first()
    assert abs(stats.p - stats.y) < 0.02
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk").evaluate(scored)
    # Not worse than chance on doses the model has not seen.
    assert auc > 0.45
    labels = features.groupBy("label").count().collect()
    assert {r.label for r in labels} <= {0.0, 1.0}


def test_risk_model_finds_a_planted_risk(spark):
    # Made-up doses: the risk rises with age, and is highest where the age is unknown.
    n = F.col("id")
    age = F.when(n % 10 != 0, (n * 7 % 90).cast("double"))
    chance = F.coalesce(age / 100, F.lit(0.95))
    rows = spark.range(6000).select(
        F.concat(F.lit("P"), n).alias("patient"), F.lit(dt.date(2021, 5, 1)).alias("date"),
        F.concat(F.lit("V0"), n % 3).alias("vaccine"), (1 + n % 2).alias("dose_number"), age.alias("age"),
        F.when(n % 2 == 0, "F").otherwise("M").alias("gender"),
        (F.pmod(F.hash("id"), F.lit(1000)) / 1000 < chance * chance).cast("double").alias("label"))
    train, test = rows.where("id % 4 <> 0"), rows.where("id % 4 = 0")
    scored = M.score_doses(M.fit_risk_model(train), test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk").evaluate(scored)
    assert auc > 0.8
    unknown = scored.groupBy(F.col("age").isNull().alias("u")).agg(F.avg("risk").alias("r")).collect()
    risk = {r.u: r.r for r in unknown}
    assert risk[True] > 0.8 > risk[False]


def test_dose_features_worked_by_hand(spark):
    # Made up: a repeated appointment, two registrations of P1, a diagnosis on the last day that counts and one after.
    t = small_tables(spark, {
        "appointments": [*ROWS["appointments"], ("P1", ts("05-03"), "North")],
        "patients": [*ROWS["patients"], ("P1", "Pia", ts("1960-06-01"), " f ")],
        "diagnoses": [("P1", "chest pain", ts("06-28")), ("P2", "chest pain", ts("06-21")), ("P2", "fever", ts("05-10")),
                      ("P3", "chest pain", ts("06-15")), ("P5", "chest pain", ts("05-16"))]})
    rows = {(r.patient, r.date.day): tuple(r)[2:] for r in M.dose_features(t).collect()}
    assert rows == {("P1", 3): ("V01", 1, 60.0, "F", 0.0), ("P1", 17): ("V02", 2, 60.0, "F", 1.0),
                    ("P2", 10): ("V03", 1, 59.0, "M", 1.0), ("P3", 3): ("V01", 1, 19.0, "F", 0.0),
                    ("P5", 10): ("V03", 1, 31.0, "M", 1.0), ("P5", 17): ("V01", 2, 31.0, "M", 0.0)}


def test_risk_model_derives_the_features_once(spark):
    scored = M.adverse_event_risk_model(spark, small_tables(spark))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 6 and "Exchange" not in plan and "Join" not in plan
