"""Helpers shared by the job entry points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from handloom.session import new_run_folder
from handloom.sources.store import TableStore

# Stamp of the nightly load run by the load jobs when no other is given.
DEFAULT_LOAD_TS = datetime(2025, 1, 1, 2, 0, 0)
# Reference day for ages in the report extracts.
AGE_AS_OF = "2025-01-01"
# Cut-off of the warehouse snapshot for backlog and recency measures.
WAREHOUSE_AS_OF = "2024-10-01"


def fresh_store(spark: SparkSession, job_name: str) -> TableStore:
    """A new, empty store for one run of a job under the shared folder."""
    return TableStore(spark, new_run_folder(spark, job_name))
