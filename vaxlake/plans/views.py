"""SQL access: the raw sheets and the dose join as temporary views.

``register_views`` makes every raw sheet queryable by name, plus ``doses``
(distinct patient, day, site) and ``dose_records`` (the dose join), so that
reports can also be written as Spark SQL with common table expressions.
Spark plans the SQL text exactly like the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.operators import doses as D
from vaxlake.schema import RAW_TABLES
from vaxlake.sources.raw import open_tables

# Symptom frequency per vaccine name as Spark SQL over the registered views.
SYMPTOM_FREQUENCY_SQL = """
WITH first_dose AS (
    SELECT patient, vaccinename AS vaccine, min(date) AS first_dose
    FROM dose_records GROUP BY patient, vaccinename
), last_diagnosis AS (
    SELECT patient, symptom, max(CAST(date AS DATE)) AS last_diagnosis
    FROM diagnoses GROUP BY patient, symptom
), recipients AS (
    SELECT vaccine, count(*) AS recipients FROM first_dose GROUP BY vaccine
), cases AS (
    SELECT f.vaccine, l.symptom, count(*) AS cases
    FROM first_dose f JOIN last_diagnosis l
      ON l.patient = f.patient AND l.last_diagnosis > f.first_dose
    GROUP BY f.vaccine, l.symptom
)
SELECT c.vaccine, c.symptom,
       CAST(round(CAST(c.cases AS DECIMAL(20, 0)) / CAST(r.recipients AS DECIMAL(20, 0)), 6)
            AS DOUBLE) AS frequency
FROM cases c JOIN recipients r ON r.vaccine = c.vaccine
"""


def register_views(spark: SparkSession, source, prefix: str = "") -> list[str]:
    """Register the raw sheets and the dose views; return the view names."""
    t = open_tables(spark, source)
    names = []
    for name in RAW_TABLES:
        t[name].createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    D.doses(t).createOrReplaceTempView(prefix + "doses")
    D.dose_records(t).createOrReplaceTempView(prefix + "dose_records")
    return names + [prefix + "doses", prefix + "dose_records"]


def run_sql(spark: SparkSession, source, text: str) -> DataFrame:
    """Run Spark SQL text over freshly registered views of ``source``."""
    register_views(spark, source)
    return spark.sql(text)


def symptom_frequency_sql(spark: SparkSession, source) -> DataFrame:
    """Symptom frequency per vaccine name, written as SQL."""
    return run_sql(spark, source, SYMPTOM_FREQUENCY_SQL)
