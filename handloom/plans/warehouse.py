"""Load the order and customer feeds into the star schema.

Steps, all under one load stamp:

1. ``stage_sources``: distinct feed rows joined to the newest customer record per shop customer.
2. ``merge_dimension`` three times: upsert craftsmen, products and customers on their natural
   keys (type 1: attributes are overwritten), giving new keys surrogate ids in key order.
3. ``resolve_keys``: swap the staged natural keys for the merged dimensions' ids.
4. ``merge_fact``: upsert orders on (product, craftsman, customer, created date).

Staged rows with a NULL in a natural-key column can reach neither a dimension nor the fact; they are
reported by ``skipped_rows`` instead of silently vanishing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import newest_first, nulls_last
from handloom.operators.dedupe import pick_one
from handloom.operators.keys import max_ids
from handloom.operators.merge import upsert
from handloom.sources.tables import Feeds, Warehouse, conform

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed: its table, surrogate id, natural key and overwritten attributes."""

    table: str
    label: str
    id_col: str
    keys: tuple[str, ...]
    attrs: tuple[str, ...]


CRAFTSMAN = DimensionSpec("d_craftsman", "craftsman", "craftsman_id",
                          ("craftsman_name", "craftsman_email"), ("craftsman_address", "craftsman_birthday"))
PRODUCT = DimensionSpec("d_product", "product", "product_id",
                        ("product_name", "product_description", "product_price"), ("product_type",))
CUSTOMER = DimensionSpec("d_customer", "customer", "customer_id",
                         ("customer_name", "customer_email"), ("customer_address", "customer_birthday"))
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)

FACT_KEYS = ("product_id", "craftsman_id", "customer_id", "order_created_date")
FACT_UPDATES = ("order_completion_date", "order_status")


def latest_customers(customers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The newest record per shop customer (and ``per``): latest ``received_at``, ties to the smallest
    address, then email (then name and birthday), NULLs last."""
    return pick_one(
        customers.filter(F.col("customer_id").isNotNull()),
        ["customer_id", *per],
        [newest_first("received_at"), *nulls_last("customer_address", "customer_email",
                                                    "customer_name", "customer_birthday")],
        CUSTOMER_ATTRS)


def stage_sources(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct feed row whose customer is known, with that customer's newest details.

    Feed rows whose customer has no record drop out (see ``orders_without_customer``). Repeated rows are
    dropped after the join, which has already brought them together, so the wide feed is shuffled once.
    """
    feed = orders.select(*schemas.field_names(schemas.ORDER_FEED))
    return feed.join(latest_customers(customers), "customer_id", "inner").select(
        *schemas.field_names(schemas.ORDER_FEED), *CUSTOMER_ATTRS).distinct()


def _usable(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def dimension_winners(staged: DataFrame, spec: DimensionSpec, per: Sequence[str] = ()) -> DataFrame:
    """One row per natural key (and ``per``): the attributes of its newest staged row.

    Ties on ``received_at`` go to the smallest attribute values in column order, NULLs last.
    Rows with a NULL key column are left out.
    """
    rows = _usable(staged, spec.keys)
    return pick_one(rows, [*spec.keys, *per], [newest_first("received_at"), *nulls_last(*spec.attrs)], list(spec.attrs))


Materialize = Callable[[str, DataFrame], DataFrame]


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


def merge_dimension(dimension: DataFrame, staged: DataFrame, spec: DimensionSpec, load_ts: datetime,
                    skip_unchanged: bool = False, max_existing_id: int | None = None,
                    scratch: Materialize = _lazy) -> DataFrame:
    """Upsert one dimension from staged rows (type 1).

    Every dimension row sharing a staged natural key takes the winning attributes and the load
    stamp, even when nothing changed (pass ``skip_unchanged=True`` to restamp only real changes).
    New keys get ids after the current maximum, in ascending key order (text by code point).
    ``scratch(name, df)`` may write the winning rows, which both halves of the merge read.
    """
    winners = scratch(f"{spec.label}_winners", dimension_winners(staged, spec))
    schema = schemas.TABLES[spec.table]
    merged = upsert(conform(dimension, schema), winners, spec.keys, spec.attrs, spec.id_col, "load_dttm",
                    load_ts, skip_unchanged=skip_unchanged, max_existing_id=max_existing_id)
    return conform(merged, schema)


def resolve_keys(staged: DataFrame, d_craftsman: DataFrame, d_product: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate ids (exact match on every key column).

    A key held by several dimension rows yields one row per match; rows without a match in any of
    the three dimensions (NULL keys included) drop out.
    """
    product = d_product.select(PRODUCT.id_col, *PRODUCT.keys)
    craftsman = d_craftsman.select(CRAFTSMAN.id_col, *CRAFTSMAN.keys)
    customer = d_customer.select(CUSTOMER.id_col, *CUSTOMER.keys)
    rows = staged.select(
        *PRODUCT.keys, *CRAFTSMAN.keys, *CUSTOMER.keys, "order_created_date", "order_completion_date",
        "order_status", F.col("order_id").alias("source_order_id"), "received_at")
    # Craftsmen are few: their names become ids before the wide product texts are shuffled.
    joined = (rows.join(craftsman, list(CRAFTSMAN.keys))
              .join(product, list(PRODUCT.keys))
              .join(customer, list(CUSTOMER.keys)))
    return joined.select("product_id", "craftsman_id", "customer_id", "order_created_date",
                         "order_completion_date", "order_status", "source_order_id", "received_at")


def fact_order() -> list:
    """Which source row wins a fact key: latest ``received_at``, then the largest shop order id,
    then the smallest status and completion date, NULLs last."""
    return [newest_first("received_at"), F.col("source_order_id").isNull(), -F.col("source_order_id"),
            *nulls_last("order_status", "order_completion_date")]


def fact_winners(resolved: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One source row per fact key (and ``per``), chosen by ``fact_order``."""
    return pick_one(resolved, [*FACT_KEYS, *per], fact_order(), list(FACT_UPDATES))


def merge_fact(f_order: DataFrame, resolved: DataFrame, load_ts: datetime, skip_unchanged: bool = False,
               max_existing_id: int | None = None) -> DataFrame:
    """Upsert orders on the fact key; matched facts take the winner's completion date and status
    (a NULL overwrites) and the load stamp. New keys get order ids in ascending key order."""
    merged = upsert(conform(f_order, schemas.F_ORDER), fact_winners(resolved), FACT_KEYS, FACT_UPDATES,
                    "order_id", "load_dttm", load_ts,
                    id_order=[F.col(k).asc_nulls_last() for k in FACT_KEYS], skip_unchanged=skip_unchanged,
                    max_existing_id=max_existing_id)
    return conform(merged, schemas.F_ORDER)


def skipped_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot reach a dimension because a natural-key column is NULL.

    One row per dimension and shop order id, with the number of such staged rows.
    """
    parts = []
    for spec in DIMENSIONS:
        has_null = F.lit(False)
        for c in spec.keys:
            has_null = has_null | F.col(c).isNull()
        parts.append(staged.filter(has_null).select(F.lit(spec.label).alias("dimension"), "order_id"))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("dimension", "order_id").agg(F.count(F.lit(1)).alias("rows"))


def load_warehouse(warehouse: Warehouse, feeds: Feeds, load_ts: datetime, skip_unchanged: bool = False,
                   materialize: Materialize = _lazy, scratch: Materialize = _lazy,
                   report_skipped: bool = False) -> Warehouse:
    """Run the whole load: stage, merge three dimensions, resolve keys, merge the fact.

    ``materialize(name, df)`` is called on each new table (for example ``Run.write``, which writes it
    into the uncommitted run and returns the written copy, so the merged dimensions are computed
    once although the fact merge reads them again); ``scratch`` does the same for the staged rows,
    which four steps read. With ``report_skipped``, staged rows whose natural key has a NULL are
    materialized as ``skipped_natural_keys``. Returns the four new tables; the caller publishes
    them together.
    """
    staged = scratch("staged", stage_sources(feeds.orders, feeds.customers))
    ids = max_ids({spec.table: (getattr(warehouse, spec.table), spec.id_col) for spec in DIMENSIONS}
                  | {"f_order": (warehouse.f_order, "order_id")})
    dims = {spec.table: materialize(spec.table, merge_dimension(getattr(warehouse, spec.table), staged, spec,
                                                                load_ts, skip_unchanged, ids[spec.table], scratch))
            for spec in DIMENSIONS}
    resolved = resolve_keys(staged, dims["d_craftsman"], dims["d_product"], dims["d_customer"])
    # One source row per fact key, materialized because both halves of the merge read it.
    winners = scratch("fact_winners", fact_winners(resolved).withColumn("source_order_id", F.lit(None).cast("bigint"))
                      .withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    fact = materialize("f_order", merge_fact(warehouse.f_order, winners, load_ts, skip_unchanged, ids["f_order"]))
    if report_skipped:
        materialize("skipped_natural_keys", skipped_rows(staged))
    return Warehouse(dims["d_craftsman"], dims["d_product"], dims["d_customer"], fact)
