"""The report table's life cycle: full build and publication with its load log.

The report and its load log are published together in one commit of a ``TableStore``. A candidate
full build that breaks the report's NOT NULL or key rules is not published: its run stays uncommitted,
so readers keep the previous report. A refresh always publishes, with its rule results beside it: one
NULL in a feed must not stop all later nights.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom import schemas
from handloom.operators.quality import failed_rules, rule_violations
from handloom.plans import incremental
from handloom.plans.report import NEWEST_STAMP, customer_report, enrich_facts, number_report, report_columns
from handloom.sources.store import Run, TableStore
from handloom.sources.tables import Warehouse

REPORT_TABLE = "customer_report_datamart"
LOG_TABLE = "load_dates_customer_report_datamart"
RULES_TABLE = "customer_report_rules"
# Every report column must be filled except the median, which is NULL when no order completed.
REPORT_NOT_NULL = [c for c in schemas.field_names(schemas.REPORT) if c != "median_time_order_completed"]


def report_rules(report: DataFrame, ties: str = "first") -> DataFrame:
    key = ["customer_id", "report_period"] + (["top_product_category", "top_craftsman_id"] if ties == "all" else [])
    return rule_violations(report, REPORT_NOT_NULL, [["id"], key])


@dataclass
class Published:
    """Outcome of a report job: the report rows, the log, the rule results and whether it was published."""

    report: DataFrame
    log: DataFrame
    violations: DataFrame
    published: bool
    run_id: str


def log_row(spark: SparkSession, log: DataFrame | None, stamp) -> DataFrame | None:
    """A one-row frame ``(max(id) + 1, stamp)`` to append to the load log, or None for no stamp."""
    if stamp is None:
        return None
    next_id = 1
    if log is not None:
        top = log.agg(F.max("id")).first()[0]
        next_id = (int(top) if top is not None else 0) + 1
    return spark.createDataFrame([(next_id, stamp)], schemas.LOAD_LOG)


def full_build(store: TableStore, warehouse: Warehouse, top_scope: str = "period", ties: str = "first",
               enforce_rules: bool = True, run: Run | None = None) -> Published:
    """Reset the report and its log, build the report from the whole warehouse and publish both.

    The log gets one row: the newest stamp of the four tables among the facts used (none if there
    are none). If a rule fails, the unpublished candidate is returned with ``published=False``. With
    ``enforce_rules=False`` the report is published anyway, with the results as ``customer_report_rules``.
    Tables already written to ``run`` are published in the same commit.
    """
    spark = store.spark
    run = run or store.begin()
    # Aggregate once into the run folder, then number the written rows.
    unnumbered = run.scratch("report_unnumbered", customer_report(enrich_facts(warehouse), top_scope, ties))
    report = run.write(REPORT_TABLE, report_columns(number_report(unnumbered, ties)))
    stamp = unnumbered.agg(F.max(NEWEST_STAMP)).first()[0]
    new_log = log_row(spark, None, stamp)
    log = run.write(LOG_TABLE, new_log if new_log is not None else spark.createDataFrame([], schemas.LOAD_LOG))
    violations = report_rules(report, ties)
    if not enforce_rules:
        violations = run.write(RULES_TABLE, violations)
    failed = failed_rules(violations)
    if failed and not enforce_rules:
        logging.getLogger(__name__).warning("report published although rules failed: %s", ", ".join(failed))
    elif failed:
        logging.getLogger(__name__).warning("report not published; failed rules: %s", ", ".join(failed))
        return Published(report, log, violations, False, run.run_id)
    run.commit()
    return Published(report, log, violations, True, run.run_id)


def publish_state(store: TableStore, report: DataFrame, log: DataFrame, tag: str | None = None) -> None:
    """Publish a report and its log as they are (for example a report restored from its log)."""
    run = store.begin()
    run.write(REPORT_TABLE, report_columns(report))
    run.write(LOG_TABLE, log.select("id", "load_dttm"))
    run.commit(tag)


def refresh_published(store: TableStore, warehouse: Warehouse, top_scope: str = "period",
                      ties: str = "first", tag: str | None = None) -> incremental.Refresh:
    """Refresh the report published in ``store`` from ``warehouse`` and publish report and log together.

    Nothing is published when the delta is empty, so a rerun with no new load changes nothing. The
    results of the report's rules are published with it as ``customer_report_rules``.
    """
    run = store.begin()
    prior = store.read(REPORT_TABLE)
    log = store.read(LOG_TABLE)
    result = incremental.refresh(warehouse, prior, log, top_scope, ties, scratch=run.scratch)
    if not result.changed:
        return result
    report = run.write(REPORT_TABLE, result.report)
    new_log = run.write(LOG_TABLE, result.log)
    failed = failed_rules(run.write(RULES_TABLE, report_rules(report, ties)))
    if failed:
        logging.getLogger(__name__).warning("report published although rules failed: %s", ", ".join(failed))
    run.commit(tag)
    return incremental.Refresh(report, new_log, result.delta, result.inserted, result.updated, True, True)
