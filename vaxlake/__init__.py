"""vaxlake: immunization logistics and patient-safety analytics on Spark.

The library loads the raw sheets of a vaccination programme (vaccines,
manufacturers, sites, staff, shifts, batches, transports, vaccination events,
patients, appointments, symptoms and diagnoses), checks them against a typed
14-table data model, and answers staffing, stock, coverage and safety
questions as lazy DataFrame functions.

Every query function takes ``(spark, source)`` where ``source`` is either a
folder holding one parquet table per raw sheet or an already opened
:class:`vaxlake.sources.raw.RawTables`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
