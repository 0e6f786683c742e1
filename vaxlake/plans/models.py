"""Predictive jobs: adverse-event risk per dose and dose demand per site.

Both are trained and applied on Spark: features are DataFrame expressions,
the risk model is a Spark ML pipeline, and the demand forecast is a grouped
average over recent weeks. Both are judged on held-out data in the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.columns import age_years, day
from vaxlake.operators import doses as D
from vaxlake.operators.storage import replace_table
from vaxlake.session import run_dir
from vaxlake.sources.raw import RawTables, open_tables

RISK_WINDOW_DAYS = 42


def dose_features(t: RawTables, window_days: int = RISK_WINDOW_DAYS) -> DataFrame:
    """One row per dose record with age, gender, vaccine, dose number and label.

    ``label`` is 1.0 when the patient has a diagnosis of a critical symptom on
    the dose day or within ``window_days`` after it. A ssno registered with
    conflicting values takes its smallest birthday and gender; gender is
    trimmed and upper-cased, blank or missing becoming UNKNOWN.
    """
    # All parts are grouped by patient alone, so each is shuffled once for every step and join.
    recs = (D.dose_records(t).select("patient", "date", "vaccine").where(F.col("patient").isNotNull())
            .repartition("patient").distinct()
            .withColumn("dose_number", F.dense_rank().over(Window.partitionBy("patient").orderBy("date"))))
    people = (t.patients.groupBy(F.col("ssno").alias("patient"))
              .agg(F.min(day("birthday")).alias("birthday"), F.min("gender").alias("gender")))
    critical = D.critical_symptoms(t).select(F.col("name").alias("symptom"))
    events = (t.diagnoses.join(critical, "symptom", "left_semi")
              .groupBy("patient").agg(F.collect_set(day("date")).alias("diagnosed")))
    hit = F.exists("diagnosed", lambda d: d.between(F.col("date"), F.date_add("date", window_days)))
    return (recs.join(people, "patient", "left")
            .join(events, "patient", "left")
            .select("patient", "date", "vaccine", "dose_number",
                    age_years("birthday", F.col("date")).cast("double").alias("age"),
                    F.coalesce(F.nullif(F.upper(F.trim("gender")), F.lit("")),
                               F.lit("UNKNOWN")).alias("gender"),
                    F.coalesce(hit, F.lit(False)).cast("double").alias("label")))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Logistic regression on age, missing age, dose number and one-hot gender and vaccine."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["gender", "vaccine"], outputCols=["_gender_i", "_vaccine_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_gender_i", "_vaccine_i"],
                      outputCols=["_gender_v", "_vaccine_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_age", "_age_missing", "dose_number", "_gender_v", "_vaccine_v"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])


def with_known_age(features: DataFrame, mean_age: float) -> DataFrame:
    """Give doses of unknown age the mean age and a flag of their own."""
    return features.withColumns({
        "_age": F.coalesce("age", F.lit(mean_age)),
        "_age_missing": F.col("age").isNull().cast("double")})


def fit_risk_model(features: DataFrame, reg_param: float = 0.01) -> tuple[PipelineModel, float]:
    """Train the risk pipeline on all dose features; returns it with the mean age."""
    mean_age = features.agg(F.avg("age")).first()[0] or 0.0
    return risk_pipeline(reg_param).fit(with_known_age(features, mean_age)), mean_age


def score_doses(model: tuple[PipelineModel, float], features: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of a critical diagnosis."""
    pipeline, mean_age = model
    scored = pipeline.transform(with_known_age(features, mean_age))
    return scored.select(*features.columns,
                         vector_to_array("probability")[1].alias("risk"))


def adverse_event_risk_model(spark: SparkSession, source,
                             window_days: int = RISK_WINDOW_DAYS) -> DataFrame:
    """Learn each dose's risk of a critical diagnosis within ``window_days``
    from age, gender, vaccine and dose number; return every dose with its
    features, observed label and predicted risk."""
    t = open_tables(spark, source)
    # Stored once: the indexers, the regression and the scores each read the features again.
    features = spark.read.parquet(replace_table(dose_features(t, window_days), run_dir(spark, "dose_features")))
    if features.isEmpty():
        # Nothing to learn from: every dose keeps an unknown risk.
        return features.withColumn("risk", F.lit(None).cast("double"))
    model = fit_risk_model(features)
    return score_doses(model, features)


# Demand forecast ------------------------------------------------------------

def daily_site_doses(t: RawTables) -> DataFrame:
    """(vaccinationpoint, date, doses): distinct patients per site and day."""
    return D.doses(t).groupBy("vaccinationpoint", "date").agg(F.count(F.lit(1)).alias("doses"))


def forecast_site_doses(daily: DataFrame, origin: _dt.date, horizon_days: int = 28,
                        history_weeks: int = 8) -> DataFrame:
    """Forecast doses per site for ``horizon_days`` from ``origin``.

    Each forecast day takes the mean of the site's doses on the same weekday
    over the ``history_weeks`` weeks before ``origin``, counting weekdays with
    no doses as 0. Sites without doses in that period get no forecast.
    ``reserve_doses`` is the standard deviation of those past days' doses.
    """
    start = origin - _dt.timedelta(weeks=history_weeks)
    recent = daily.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(origin)))
    per_weekday = (recent.groupBy("vaccinationpoint", F.dayofweek("date").alias("dow"))
                   .agg((F.sum("doses") / float(history_weeks)).alias("expected"),
                        (F.sum(F.col("doses") * F.col("doses")) / float(history_weeks)).alias("_square"))
                   .withColumn("spread", F.sqrt(F.greatest(
                       F.col("_square") - F.col("expected") * F.col("expected"), F.lit(0.0)))))
    last = origin + _dt.timedelta(days=horizon_days - 1)
    grid = (recent.select("vaccinationpoint").distinct()
            .select("vaccinationpoint",
                    F.explode(F.sequence(F.lit(origin), F.lit(last))).alias("date"))
            .withColumn("dow", F.dayofweek("date")))
    return (grid.join(per_weekday.select("vaccinationpoint", "dow", "expected", "spread"),
                      ["vaccinationpoint", "dow"], "left")
            .select("vaccinationpoint", "date",
                    F.coalesce("expected", F.lit(0.0)).alias("forecast_doses"),
                    F.coalesce("spread", F.lit(0.0)).alias("reserve_doses")))


def dose_demand_forecast(spark: SparkSession, source, horizon_days: int = 28,
                         history_weeks: int = 8, origin: str | None = None) -> DataFrame:
    """Forecast daily doses per site after the last recorded day, with a reserve
    for busier days and the batches that both need at the site's recent average
    batch size."""
    t = open_tables(spark, source)
    daily = daily_site_doses(t)
    if origin is None:
        last = daily.agg(F.max("date")).first()[0]
        if last is None:
            return spark.createDataFrame(
                [], "vaccinationpoint string, date date, forecast_doses double, "
                    "reserve_doses double, batch_size double, batches_needed bigint")
        start = last + _dt.timedelta(days=1)
    else:
        start = _dt.date.fromisoformat(origin)
    forecast = forecast_site_doses(daily, start, horizon_days, history_weeks)
    window_start = start - _dt.timedelta(weeks=history_weeks)
    batch_size = (D.event_days(t).where(F.col("date") >= F.lit(window_start))
                  .join(t.batches.select(F.col("id").alias("batch"), "amount"), "batch")
                  .where(F.col("amount") > 0)
                  .groupBy("vaccinationpoint").agg(F.avg("amount").alias("batch_size")))
    return (forecast.join(batch_size, "vaccinationpoint", "left")
            .withColumn("batches_needed",
                        F.when(F.col("batch_size") > 0,
                               F.ceil((F.col("forecast_doses") + F.col("reserve_doses"))
                                      / F.col("batch_size")))
                        .otherwise(F.lit(None)).cast("long")))
