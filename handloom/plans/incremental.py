"""Incremental refresh of the monthly customer report.

The load log's newest stamp is the watermark W. A fact is in the delta when its own stamp or the
stamp of its product, craftsman or customer row is later than W (equal is not). Every customer
with a delta fact is recomputed from its whole history in the current warehouse; medians and top
items cannot be updated by addition, which is why the history is reread. Rows of other customers
stay as they are. A recomputed (customer, month) that was in the report keeps its id; a new one
gets the next id in (month, customer) order; a former row of a recomputed customer that no longer
arises is removed. The refresh then logs the newest stamp seen in the delta; an empty delta
changes nothing and logs nothing, so a rerun without a new load is a no-op.

The watermark is kept as a timestamp (not cut to a date), so rows stamped later on the same day
as the last refresh are not read twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import age_years, stamp_literal
from handloom.operators.keys import assign_ids, max_id
from handloom.plans.report import (
    NEWEST_STAMP, STAMP_COLS, customer_report, enrich_facts, newest_stamp, number_report,
    report_columns, report_id_order,
)
from handloom.sources.tables import Warehouse

WATERMARK_FLOOR = datetime(1900, 1, 1)
REPORT_KEY = ["customer_id", "report_period"]


def read_watermark(log: DataFrame) -> DataFrame:
    """One row: the newest stamp in the load log, or 1900-01-01 when there is none."""
    return log.agg(F.coalesce(F.max("load_dttm"), stamp_literal(WATERMARK_FLOOR)).alias("watermark"))


def watermark_value(log: DataFrame) -> datetime:
    """The watermark as a Python value, so it reaches the Parquet scans as a literal filter."""
    return read_watermark(log).first()[0]


def changed_after(watermark: datetime) -> Column:
    """True for an enriched fact with any of its four stamps strictly later than ``watermark``."""
    w = stamp_literal(watermark)
    cond = F.lit(False)
    for c in STAMP_COLS:
        cond = cond | (F.col(c) > w)
    return cond


def unchanged_since(watermark: datetime) -> Column:
    """True for an enriched fact whose four stamps are all at or before ``watermark``."""
    w = stamp_literal(watermark)
    cond = F.lit(True)
    for c in STAMP_COLS:
        cond = cond & (F.col(c) <= w)
    return cond


def changed_facts(warehouse: Warehouse, watermark: datetime) -> DataFrame:
    """Enriched facts changed after ``watermark``, without star-joining the whole fact table.

    The four-table OR cannot be pushed below the joins, so it is split: facts restamped after the
    watermark are read with the stamp filter pushed into the Parquet scan; facts of a restamped
    product, craftsman or customer are found by semi-joining the fact ids to the (filtered, usually
    small) sets of changed dimension ids. Only the union, the delta, is joined to the dimensions.
    """
    w = stamp_literal(watermark)
    fact = warehouse.f_order
    parts = [fact.filter(F.col("load_dttm") > w)]
    for dim, key in ((warehouse.d_product, "product_id"), (warehouse.d_craftsman, "craftsman_id"),
                     (warehouse.d_customer, "customer_id")):
        changed_ids = dim.filter(F.col("load_dttm") > w).select(key)
        parts.append(fact.join(changed_ids, key, "left_semi"))
    delta = parts[0]
    for p in parts[1:]:
        delta = delta.unionByName(p)
    delta = delta.distinct()
    scoped = Warehouse(warehouse.d_craftsman, warehouse.d_product, warehouse.d_customer, delta)
    return enrich_facts(scoped).filter(changed_after(watermark))


def extract_delta(warehouse: Warehouse, watermark: datetime, as_of: str) -> DataFrame:
    """Enriched delta orders with the customer's age at ``as_of``, days to completion and period."""
    delta = changed_facts(warehouse, watermark)
    return delta.select(
        "order_id", "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
        "product_id", "product_price", "product_type", "craftsman_id",
        age_years("customer_birthday", F.lit(as_of).cast("date")).alias("customer_age"),
        F.datediff("order_completion_date", "order_created_date").alias("diff_order_date"),
        "order_status",
        F.date_format("order_created_date", "yyyy-MM").alias("report_period"))


def report_as_of(warehouse: Warehouse, watermark: datetime, top_scope: str = "period", ties: str = "first",
                 scratch=lambda name, df: df) -> DataFrame:
    """The report as the last refresh left it: built from the facts whose four stamps are all at
    or before ``watermark``, ids 1, 2, ... in (month, customer) order. Restores a lost report
    table consistently with its load log. ``scratch`` materializes the rows before numbering."""
    old = enrich_facts(warehouse).filter(unchanged_since(watermark))
    rows = scratch("report_as_of", customer_report(old, top_scope, ties))
    return report_columns(number_report(rows, ties))


def affected_customers(delta: DataFrame) -> DataFrame:
    """Distinct customers with at least one delta fact."""
    return delta.select("customer_id").distinct()


def split_customers(affected: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers already in the report, customers new to it) among ``affected``; each once."""
    known = prior.select("customer_id")
    return (affected.join(known, "customer_id", "left_semi"),
            affected.join(known, "customer_id", "left_anti"))


def recompute(warehouse: Warehouse, customers: DataFrame, top_scope: str = "period", ties: str = "first") -> DataFrame:
    """Report rows (without ids) for ``customers`` over their whole history in ``warehouse``.

    The customer list is semi-joined to the fact before the star join, so only their facts are read
    into the joins and aggregation.
    """
    facts = warehouse.f_order.join(customers, "customer_id", "left_semi")
    scoped = Warehouse(warehouse.d_craftsman, warehouse.d_product, warehouse.d_customer, facts)
    return customer_report(enrich_facts(scoped), top_scope, ties).drop(NEWEST_STAMP)


def report_key(ties: str = "first") -> list[str]:
    return REPORT_KEY + (["top_product_category", "top_craftsman_id"] if ties == "all" else [])


def rows_to_insert(candidates: DataFrame, prior: DataFrame, ties: str = "first") -> DataFrame:
    """Candidates whose key has no prior row, with ids after the prior maximum in key order."""
    key = report_key(ties)
    fresh = candidates.join(prior.select(*key), key, "left_anti")
    return report_columns(assign_ids(fresh, report_id_order(ties), "id", after=max_id(prior, "id")))


def rows_to_update(candidates: DataFrame, prior: DataFrame, ties: str = "first") -> DataFrame:
    """Prior rows whose key is among the candidates: the prior id with the recomputed values."""
    key = report_key(ties)
    return report_columns(candidates.join(prior.select(*key, "id"), key, "inner"))


def next_log(log: DataFrame, delta: DataFrame) -> DataFrame:
    """The log plus one row for a non-empty delta: id max + 1, the newest of the four stamps seen."""
    stamp = delta.agg(F.max(newest_stamp())).first()[0]
    if stamp is None:
        return log
    next_id = max_id(log, "id") + 1
    return log.unionByName(log.sparkSession.createDataFrame([(next_id, stamp)], schemas.LOAD_LOG))


@dataclass
class Refresh:
    """What one refresh computed: the new report and log, and the pieces they were made of."""

    report: DataFrame
    log: DataFrame
    delta: DataFrame
    inserted: DataFrame
    updated: DataFrame
    changed: bool
    published: bool = False


def refresh(warehouse: Warehouse, prior: DataFrame, log: DataFrame, top_scope: str = "period", ties: str = "first",
            scratch=lambda name, df: df) -> Refresh:
    """Refresh ``prior`` (the current report) from the warehouse changes after the log's watermark.

    ``scratch(name, df)`` materializes intermediate tables that are read more than once.
    """
    watermark = watermark_value(log)
    delta = scratch("delta", changed_facts(warehouse, watermark).select("customer_id", *STAMP_COLS))
    affected = scratch("affected", affected_customers(delta))
    candidates = scratch("candidates", recompute(warehouse, affected, top_scope, ties))
    inserted = rows_to_insert(candidates, prior, ties)
    updated = rows_to_update(candidates, prior, ties)
    untouched = prior.join(affected, "customer_id", "left_anti")
    report = report_columns(untouched).unionByName(updated).unionByName(inserted)
    new_log = next_log(log, delta)
    changed = new_log is not log
    return Refresh(report if changed else prior, new_log, delta, inserted, updated, changed)
