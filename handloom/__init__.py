"""handloom: a Spark-native warehouse loader and reporting engine for a handmade-goods marketplace.

The package loads raw order and customer feeds into a star schema (three type-1 dimensions and an
order fact), keeps a monthly customer report up to date incrementally with a load watermark, and
offers the audits, analytics, streaming and model jobs a data team runs around that warehouse.

Layout:

* ``functions``  column expressions (periods, day counts, ages, exact decimal rounding)
* ``operators``  reusable DataFrame operators (upsert, surrogate keys, ordered positions,
  top items, versions, connected components, sampling, data-quality rules)
* ``sources``    declared schemas, table readers and the run store that publishes several tables together
* ``plans``      the warehouse load, report build and refresh, audits and analytics as DataFrame plans
* ``streaming``  Structured Streaming jobs over the order feed
* ``jobs``       one entry point per job: ``job(spark, data_dir)`` reads the tables and runs the plan
"""

__version__ = "0.1.0"
