"""Audits of the feeds and the warehouse: duplicates, late rows, bad rows, key conflicts, orphans.

Each audit is a filter and a grouped aggregation over whole tables. Per-key choices ("latest row",
"first row") are ``pick_one`` aggregations, not windows, so a key holding a large share of the rows
is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handloom import schemas
from handloom.functions.expressions import newest_first, nulls_last
from handloom.operators.dedupe import pick_one
from handloom.plans.warehouse import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT_KEYS, PRODUCT, dimension_winners
from handloom.sources.tables import Feeds, Warehouse

FEED_COLS = schemas.field_names(schemas.ORDER_FEED)


def dedupe_feed(orders: DataFrame) -> DataFrame:
    """Rows equal in all 16 columns (NULL equal to NULL, text exact) collapse to one."""
    return orders.select(*FEED_COLS).distinct()


def latest_order_state(orders: DataFrame) -> DataFrame:
    """The newest state of every shop order: the row with the latest ``received_at`` (ties: the
    other columns smallest in column order, NULLs last), plus ``rows_seen`` distinct rows."""
    distinct = dedupe_feed(orders).filter(F.col("order_id").isNotNull())
    others = [c for c in FEED_COLS if c not in ("order_id", "received_at")]
    payload = [c for c in FEED_COLS if c != "order_id"]
    picked = pick_one(distinct, ["order_id"], [newest_first("received_at"), *nulls_last(*others)], payload,
                      extra_aggs=[F.count(F.lit(1)).alias("rows_seen")])
    return picked.select(*FEED_COLS, "rows_seen")


def feed_profile(orders: DataFrame) -> DataFrame:
    """Per feed column: rows, NULLs, distinct non-NULL values (exact) and the longest text in code points.

    The columns are unpivoted into (column, value) pairs, so the distinct counts are one grouped
    aggregation whose first phase is spread over the values.
    """
    text_cols = {f.name for f in schemas.ORDER_FEED.fields if f.dataType.simpleString() == "string"}
    pairs = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.length(F.col(c)) if c in text_cols else F.lit(None).cast("int")).alias("length"))
        for c in FEED_COLS])).alias("p")).select("p.*")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.countDistinct("value").alias("distinct_values"), F.max("length").cast("int").alias("max_length"))


def late_arrivals(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per month of creation: shop orders, those first received more than ``days`` days after
    creation, and the longest such lag."""
    first = pick_one(orders.filter(F.col("order_id").isNotNull()), ["order_id"],
                     [*nulls_last("received_at", "order_created_date")], ["received_at", "order_created_date"])
    lag = F.datediff(F.to_date("received_at"), F.col("order_created_date"))
    return (first.filter(F.col("order_created_date").isNotNull())
            .withColumn("lag", lag)
            .groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("lag") > days).alias("late_orders"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def price_change_history(orders: DataFrame) -> DataFrame:
    """Shop products seen at two or more prices: per price, when it was first and last received,
    distinct rows, and its rank by first receipt (ties: lower price)."""
    rows = dedupe_feed(orders).filter(F.col("product_id").isNotNull() & F.col("product_price").isNotNull())
    per_price = rows.groupBy("product_id", "product_price").agg(
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("rows"))
    product = Window.partitionBy("product_id")
    ranked = (per_price.withColumn("_prices", F.count(F.lit(1)).over(product)).filter(F.col("_prices") >= 2)
              .withColumn("price_rank", F.row_number().over(product.orderBy("first_received_at", "product_price")).cast("int")))
    return ranked.select("product_id", "product_price", "first_received_at", "last_received_at", "rows", "price_rank")


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed orders whose customer is missing from the customer feed (NULL never matches)."""
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    missing = dedupe_feed(orders).join(known, "customer_id", "left_anti")
    return missing.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def feed_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct feed rows with ``violations``: the names of the rules they break, sorted (may be empty)."""
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    rows = dedupe_feed(orders).join(known, "customer_id", "left")
    status = F.col("order_status")
    rules: list[tuple[str, Column]] = [
        ("bad_status", status.isNull() | ~status.isin(*schemas.KNOWN_STATUSES)),
        ("done_without_date", (status == schemas.STATUS_DONE) & F.col("order_completion_date").isNull()),
        ("completed_before_created", F.col("order_completion_date") < F.col("order_created_date")),
        ("null_natural_key", F.col("craftsman_name").isNull() | F.col("craftsman_email").isNull()
         | F.col("product_name").isNull() | F.col("product_description").isNull() | F.col("product_price").isNull()),
        ("unknown_customer", F.col("_known").isNull()),
    ]
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return rows.select(*FEED_COLS, F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("violations"))


def natural_key_conflicts(staged: DataFrame) -> DataFrame:
    """Natural keys staged with more than one distinct attribute tuple (NULL equal to NULL)."""
    parts = []
    for spec in DIMENSIONS:
        usable = staged
        for k in spec.keys:
            usable = usable.filter(F.col(k).isNotNull())
        key_parts = F.array(*[F.col(k).cast("string") for k in spec.keys])
        parts.append(usable.groupBy(*spec.keys).agg(
            F.countDistinct(F.struct(*spec.attrs)).alias("versions"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("versions") >= 2)
            .select(F.lit(spec.label).alias("dimension"), key_parts.alias("key_parts"), "versions", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FACT_IDENTITY = ["customer_name", "customer_email", "craftsman_name", "craftsman_email", "product_name",
                 "product_description", "product_price", "order_created_date"]


def duplicate_fact_keys(staged: DataFrame) -> DataFrame:
    """Fact identities carried by two or more distinct shop orders, which the load merges into one fact."""
    usable = staged
    for c in FACT_IDENTITY:
        usable = usable.filter(F.col(c).isNotNull())
    grouped = usable.groupBy(*FACT_IDENTITY).agg(
        F.array_sort(F.collect_set("order_id")).alias("order_ids"), F.count(F.lit(1)).alias("rows"))
    return grouped.filter(F.size("order_ids") >= 2)


def orphan_facts(f_order: DataFrame, d_product: DataFrame, d_craftsman: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Facts pointing at a product, craftsman or customer that has no dimension row."""
    flagged = f_order.select("order_id", "product_id", "craftsman_id", "customer_id")
    for dim, col, label in ((d_product, "product_id", "product"), (d_craftsman, "craftsman_id", "craftsman"),
                            (d_customer, "customer_id", "customer")):
        ids = dim.select(col).distinct().withColumn(f"_has_{label}", F.lit(True))
        flagged = flagged.join(ids, col, "left")
    missing = F.array(*[F.when(F.col(f"_has_{x}").isNull(), F.lit(x)) for x in ("product", "craftsman", "customer")])
    out = flagged.select("order_id", "product_id", "craftsman_id", "customer_id",
                         F.filter(missing, lambda x: x.isNotNull()).alias("missing"))
    return out.filter(F.size("missing") > 0)


def product_versions_by_price(d_product: DataFrame, f_order: DataFrame) -> DataFrame:
    """Warehouse products that are one listing (name and description) at several prices."""
    named = d_product.filter(F.col("product_name").isNotNull() & F.col("product_description").isNotNull())
    groups = named.groupBy("product_name", "product_description").agg(
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.array_sort(F.collect_set("product_price")).alias("prices"))
    groups = groups.filter(F.size("prices") >= 2)
    per_product = f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    members = named.join(groups.select("product_name", "product_description"), ["product_name", "product_description"],
                         "left_semi").select("product_name", "product_description", "product_id")
    orders = (members.join(per_product, "product_id", "left")
              .groupBy("product_name", "product_description")
              .agg(F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders")))
    return groups.join(orders, ["product_name", "product_description"], "left").select(
        "product_name", "product_description", "product_ids", "prices",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))


def _as_text(col: Column, data_type: str) -> Column:
    if data_type == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def dimension_changes(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each existing dimension value that the next load would overwrite (restamping is no change)."""
    parts = []
    for spec in (CRAFTSMAN, PRODUCT, CUSTOMER):
        dim = dims[spec.table]
        winners = dimension_winners(staged, spec).select(*spec.keys, *[F.col(a).alias(f"_new_{a}") for a in spec.attrs])
        matched = dim.join(winners, list(spec.keys), "inner")
        values = [F.struct(F.lit(attr).alias("column_name"), _as_text(F.col(attr), data_type).alias("old_value"),
                           _as_text(F.col(f"_new_{attr}"), data_type).alias("new_value"),
                           (~F.col(attr).eqNullSafe(F.col(f"_new_{attr}"))).alias("_changed"))
                  for attr in spec.attrs for data_type in [dim.schema[attr].dataType.simpleString()]]
        parts.append(matched.select(F.lit(spec.label).alias("dimension"), F.col(spec.id_col).cast("bigint").alias("id"),
                                    F.inline(F.array(*values))).filter("_changed").drop("_changed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_keys(resolved: DataFrame) -> DataFrame:
    """Which fact keys each shop order has: several if it was re-sent with another price or spelling."""
    return resolved.select(F.col("source_order_id").alias("shop_order"), *FACT_KEYS).dropna().distinct()


def sharing_orders(keys: DataFrame) -> DataFrame:
    """Per shop order, how many other ones have one of its fact keys.

    An order with a single key shares it with all others there, which a count tells. Only the few orders
    with several keys are joined to those others, so that an order met under two keys counts once.
    """
    per_key = keys.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("_orders"))
    per_order = keys.groupBy("shop_order").agg(F.count(F.lit(1)).alias("_keys"))
    counted = keys.join(per_key, list(FACT_KEYS)).join(per_order, "shop_order")
    single = counted.filter("_keys = 1").select("shop_order", (F.col("_orders") - 1).alias("sharing_orders"))
    several = counted.filter("_keys > 1 AND _orders > 1").select("shop_order", *FACT_KEYS)
    met = several.join(keys.withColumnRenamed("shop_order", "_other"), list(FACT_KEYS)).filter("_other <> shop_order")
    return single.unionByName(met.select("shop_order", "_other").distinct().groupBy("shop_order").agg(
        F.count(F.lit(1)).alias("sharing_orders")))


def shop_order_reconciliation(feeds: Feeds, keys: DataFrame, loaded: Warehouse) -> DataFrame:
    """Per shop order of the feed: its newest price, the facts that carry it and their value, how many
    other shop orders share them, and why none does.

    ``keys`` comes from ``order_keys``; ``loaded`` is the warehouse after loading the feeds.
    """
    price = loaded.d_product.select("product_id", "product_price")
    facts = (keys.join(loaded.f_order.select(*FACT_KEYS), list(FACT_KEYS)).join(price, "product_id", "left")
             .groupBy("shop_order").agg(F.count(F.lit(1)).alias("facts"), F.sum("product_price").alias("fact_money")))
    known = (feeds.orders.select(F.col("order_id").alias("shop_order"), "customer_id")
             .join(feeds.customers.select("customer_id"), "customer_id", "left_semi")
             .select("shop_order").distinct().withColumn("_known", F.lit(True)))
    orders = latest_order_state(feeds.orders).select(F.col("order_id").alias("shop_order"), F.col("product_price").alias("order_price"))
    joined = orders.join(facts, "shop_order", "left").join(sharing_orders(keys), "shop_order", "left").join(known, "shop_order", "left")
    reason = F.when(F.col("facts").isNotNull(), None).when(F.col("_known").isNull(), "unknown_customer").otherwise("null_natural_key")
    return joined.select(
        F.col("shop_order").alias("order_id"), "order_price", F.coalesce("facts", F.lit(0).cast("bigint")).alias("facts"),
        F.coalesce("fact_money", F.lit(0)).cast("decimal(25,2)").alias("fact_money"),
        F.coalesce("sharing_orders", F.lit(0).cast("bigint")).alias("sharing_orders"), reason.alias("missing_reason"))
