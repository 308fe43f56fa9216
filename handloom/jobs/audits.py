"""Audit jobs over the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handloom import schemas
from handloom.jobs.common import fresh_store
from handloom.jobs.warehouse import (
    MERGE_DIM_PRODUCT_SQL, MERGE_FACT_ORDERS_SQL, RESOLVE_FACT_KEYS_SQL, STAGE_SOURCES_SQL, load_warehouse_run,
)
from handloom.plans import audits as AU
from handloom.plans.warehouse import CRAFTSMAN, CUSTOMER, PRODUCT, resolve_keys, stage_sources
from handloom.sources.tables import read_feeds, read_table, read_warehouse

_COLS = ", ".join(schemas.field_names(schemas.ORDER_FEED))
_OTHERS = [c for c in schemas.field_names(schemas.ORDER_FEED) if c not in ("order_id", "received_at")]


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed without exact duplicate rows, written for every later reader."""
    run = fresh_store(spark, "dedupe_feed").begin()
    out = run.write("craft_products_orders", AU.dedupe_feed(read_table(spark, data_dir, "craft_products_orders")))
    run.commit()
    return out


# Distinct feed rows.
DEDUPE_FEED_SQL = f"SELECT DISTINCT {_COLS} FROM craft_products_orders"


def feed_latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest state of every shop order in the feed, with the number of distinct rows seen."""
    return AU.latest_order_state(read_table(spark, data_dir, "craft_products_orders"))


FEED_LATEST_ORDER_STATE_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM craft_products_orders WHERE order_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC NULLS LAST,
             {", ".join(c + " NULLS LAST" for c in _OTHERS)}) rn,
             COUNT(*) OVER (PARTITION BY order_id) rows_seen FROM d)
SELECT {_COLS}, CAST(rows_seen AS BIGINT) rows_seen FROM r WHERE rn = 1
"""


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: rows, NULLs, distinct values and the longest text."""
    return AU.feed_profile(read_table(spark, data_dir, "craft_products_orders"))


_TEXT = {f.name for f in schemas.ORDER_FEED.fields if f.dataType.simpleString() == "string"}
FEED_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' column_name, CAST(COUNT(*) AS BIGINT) rows, CAST(COUNT(*) - COUNT({c}) AS BIGINT) nulls, "
    f"CAST(COUNT(DISTINCT {c}) AS BIGINT) distinct_values, "
    + (f"CAST(max(length({c})) AS INT)" if c in _TEXT else "CAST(NULL AS INT)")
    + " max_length FROM craft_products_orders"
    for c in schemas.field_names(schemas.ORDER_FEED))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, how many shop orders first reached the feed more than 30 days after creation."""
    return AU.late_arrivals(read_table(spark, data_dir, "craft_products_orders"))


LATE_ARRIVALS_SQL = """
WITH f AS (SELECT order_id, received_at, order_created_date, row_number() OVER (PARTITION BY order_id
           ORDER BY received_at NULLS LAST, order_created_date NULLS LAST) rn
           FROM craft_products_orders WHERE order_id IS NOT NULL),
l AS (SELECT order_created_date, date_diff('day', order_created_date, CAST(received_at AS DATE)) lag
      FROM f WHERE rn = 1 AND order_created_date IS NOT NULL)
SELECT strftime(order_created_date, '%Y-%m') report_period, CAST(COUNT(*) AS BIGINT) orders,
       CAST(COUNT(*) FILTER (WHERE lag > 30) AS BIGINT) late_orders, CAST(max(lag) AS INT) max_lag_days
FROM l GROUP BY 1
"""


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop products re-sent at new prices, each of which the warehouse keeps as a separate product."""
    return AU.price_change_history(read_table(spark, data_dir, "craft_products_orders"))


PRICE_CHANGE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM craft_products_orders WHERE product_id IS NOT NULL AND product_price IS NOT NULL),
p AS (SELECT product_id, product_price, min(received_at) first_received_at, max(received_at) last_received_at,
             CAST(COUNT(*) AS BIGINT) rows FROM d GROUP BY 1, 2),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id) n,
             CAST(row_number() OVER (PARTITION BY product_id ORDER BY first_received_at, product_price) AS INT) price_rank FROM p)
SELECT product_id, product_price, first_received_at, last_received_at, rows, price_rank FROM k WHERE n >= 2
"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders the load drops because their customer is missing from the customer feed."""
    feeds = read_feeds(spark, data_dir)
    return AU.orders_without_customer(feeds.orders, feeds.customers)


ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM craft_products_orders)
SELECT order_id, customer_id, CAST(COUNT(*) AS BIGINT) rows, min(received_at) first_received_at,
       max(received_at) last_received_at
FROM d WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id)
GROUP BY 1, 2
"""


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct feed row against basic rules; quarantine failing rows, pass the rest on.

    Publishes ``quarantine`` (failing rows with their rule names) and ``craft_products_orders``
    (passing rows) together; returns the failing rows.
    """
    feeds = read_feeds(spark, data_dir)
    run = fresh_store(spark, "validate_feed").begin()
    checked = run.scratch("checked", AU.feed_violations(feeds.orders, feeds.customers))
    failing = run.write("quarantine", checked.filter(F.size("violations") > 0))
    run.write("craft_products_orders", checked.filter(F.size("violations") == 0).drop("violations"))
    run.commit()
    return failing


VALIDATE_FEED_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM craft_products_orders),
v AS (SELECT d.*, list_sort(list_filter([
        CASE WHEN order_status IS NULL OR order_status NOT IN ('created', 'in progress', 'delivery', 'done') THEN 'bad_status' END,
        CASE WHEN order_status = 'done' AND order_completion_date IS NULL THEN 'done_without_date' END,
        CASE WHEN order_completion_date < order_created_date THEN 'completed_before_created' END,
        CASE WHEN craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL
                  OR product_description IS NULL OR product_price IS NULL THEN 'null_natural_key' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id) THEN 'unknown_customer' END],
        lambda x: x IS NOT NULL)) violations FROM d)
SELECT * FROM v WHERE len(violations) > 0
"""


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys that arrive with more than one set of attributes."""
    feeds = read_feeds(spark, data_dir)
    return AU.natural_key_conflicts(stage_sources(feeds.orders, feeds.customers))


NATURAL_KEY_CONFLICTS_SQL = f"""
WITH s AS ({STAGE_SOURCES_SQL})
SELECT 'craftsman' dimension, [craftsman_name, craftsman_email] key_parts,
       CAST(COUNT(DISTINCT (craftsman_address, craftsman_birthday)) AS BIGINT) versions, CAST(COUNT(*) AS BIGINT) rows
FROM s WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL GROUP BY craftsman_name, craftsman_email
HAVING COUNT(DISTINCT (craftsman_address, craftsman_birthday)) >= 2
UNION ALL
SELECT 'product', [product_name, product_description, CAST(product_price AS VARCHAR)],
       COUNT(DISTINCT (product_type, 0)), COUNT(*)
FROM s WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name, product_description, product_price HAVING COUNT(DISTINCT (product_type, 0)) >= 2
UNION ALL
SELECT 'customer', [customer_name, customer_email],
       COUNT(DISTINCT (customer_address, customer_birthday)), COUNT(*)
FROM s WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL GROUP BY customer_name, customer_email
HAVING COUNT(DISTINCT (customer_address, customer_birthday)) >= 2
"""


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shop orders that collide on the warehouse fact key and would merge into one fact."""
    feeds = read_feeds(spark, data_dir)
    return AU.duplicate_fact_keys(stage_sources(feeds.orders, feeds.customers))


_ID = ", ".join(AU.FACT_IDENTITY)
DUPLICATE_FACT_KEYS_SQL = f"""
WITH s AS ({STAGE_SOURCES_SQL})
SELECT {_ID}, list_sort(list_distinct(list(order_id))) order_ids, CAST(COUNT(*) AS BIGINT) rows
FROM s WHERE {" AND ".join(c + " IS NOT NULL" for c in AU.FACT_IDENTITY)}
GROUP BY {_ID} HAVING COUNT(DISTINCT order_id) >= 2
"""


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse facts that point at a missing product, craftsman or customer."""
    w = read_warehouse(spark, data_dir)
    return AU.orphan_facts(w.f_order, w.d_product, w.d_craftsman, w.d_customer)


ORPHAN_FACTS_SQL = """
WITH m AS (SELECT order_id, product_id, craftsman_id, customer_id, list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM d_product p WHERE p.product_id = f.product_id) THEN 'product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM d_craftsman k WHERE k.craftsman_id = f.craftsman_id) THEN 'craftsman' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM d_customer c WHERE c.customer_id = f.customer_id) THEN 'customer' END],
    lambda x: x IS NOT NULL) missing FROM f_order f)
SELECT * FROM m WHERE len(missing) > 0
"""


def product_versions_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse products that are one listing at several prices."""
    return AU.product_versions_by_price(read_table(spark, data_dir, "d_product"), read_table(spark, data_dir, "f_order"))


PRODUCT_VERSIONS_BY_PRICE_SQL = """
WITH g AS (SELECT product_name, product_description, list_sort(list(product_id)) product_ids,
                  list_sort(list_distinct(list(product_price))) prices
           FROM d_product WHERE product_name IS NOT NULL AND product_description IS NOT NULL GROUP BY 1, 2
           HAVING COUNT(DISTINCT product_price) >= 2),
o AS (SELECT p.product_name, p.product_description, COUNT(f.order_id) n FROM d_product p
      JOIN f_order f ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT g.product_name, g.product_description, product_ids, prices, CAST(coalesce(o.n, 0) AS BIGINT) orders
FROM g LEFT JOIN o ON o.product_name = g.product_name AND o.product_description = g.product_description
"""


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next load would overwrite: each existing dimension value the feed changes."""
    feeds = read_feeds(spark, data_dir)
    w = read_warehouse(spark, data_dir)
    staged = fresh_store(spark, "dimension_changes").begin().scratch("staged", stage_sources(feeds.orders, feeds.customers))
    return AU.dimension_changes(staged, {"d_craftsman": w.d_craftsman, "d_product": w.d_product, "d_customer": w.d_customer})


def _changes_sql(spec, attr, as_text) -> str:
    keys = list(spec.keys)
    on = " AND ".join(f"d.{k} = w.{k}" for k in keys)
    order = ", ".join(f"{a} NULLS LAST" for a in spec.attrs)
    return f"""
SELECT '{spec.label}' dimension, CAST(d.{spec.id_col} AS BIGINT) id, '{attr}' column_name,
       {as_text.format(c="d." + attr)} old_value, {as_text.format(c="w." + attr)} new_value
FROM {spec.table} d JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)}
                 ORDER BY received_at DESC NULLS LAST, {order}) rn
                 FROM s WHERE {" AND ".join(k + " IS NOT NULL" for k in keys)}) r WHERE rn = 1) w ON {on}
WHERE d.{attr} IS DISTINCT FROM w.{attr}"""


def _text(attr: str) -> str:
    return "strftime({c}, '%Y-%m-%d')" if attr.endswith("birthday") else "CAST({c} AS VARCHAR)"


# Existing dimension values the next load would change, one row per row and attribute.
DIMENSION_CHANGES_SQL = f"WITH s AS ({STAGE_SOURCES_SQL}) " + " UNION ALL ".join(
    _changes_sql(spec, attr, _text(attr)) for spec in (CRAFTSMAN, PRODUCT, CUSTOMER) for attr in spec.attrs)


def feed_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about the order feed a load would read: rows, distinct rows, rows staged (customer
    known), distinct rows dropped for an unknown customer, and staged rows that reach no craftsman,
    product or customer because a natural-key column is NULL."""
    feeds = read_feeds(spark, data_dir)
    distinct = AU.dedupe_feed(feeds.orders)
    staged = stage_sources(feeds.orders, feeds.customers)
    known = feeds.customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()

    def nulls(cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return F.count_if(cond)

    parts = [
        feeds.orders.agg(F.count(F.lit(1)).alias("v")).select(F.lit("feed_rows").alias("measure"), "v"),
        distinct.agg(F.count(F.lit(1)).alias("v")).select(F.lit("distinct_rows").alias("measure"), "v"),
        distinct.join(known, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("unknown_customer_rows").alias("measure"), "v"),
        staged.agg(F.count(F.lit(1)).alias("staged_rows"), nulls(CRAFTSMAN.keys).alias("null_craftsman_key_rows"),
                   nulls(PRODUCT.keys).alias("null_product_key_rows"), nulls(CUSTOMER.keys).alias("null_customer_key_rows"))
        .unpivot([], ["staged_rows", "null_craftsman_key_rows", "null_product_key_rows", "null_customer_key_rows"],
                 "measure", "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", F.col("v").cast("bigint").alias("value"))


# Counts about the order feed, one row per measure.
FEED_HEALTH_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM craft_products_orders), s AS ({STAGE_SOURCES_SQL})
SELECT 'feed_rows' measure, CAST(COUNT(*) AS BIGINT) value FROM craft_products_orders
UNION ALL SELECT 'distinct_rows', COUNT(*) FROM d
UNION ALL SELECT 'unknown_customer_rows', COUNT(*) FROM d
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id)
UNION ALL SELECT 'staged_rows', COUNT(*) FROM s
UNION ALL SELECT 'null_craftsman_key_rows', COUNT(*) FROM s WHERE craftsman_name IS NULL OR craftsman_email IS NULL
UNION ALL SELECT 'null_product_key_rows', COUNT(*) FROM s
  WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL
UNION ALL SELECT 'null_customer_key_rows', COUNT(*) FROM s WHERE customer_name IS NULL OR customer_email IS NULL
"""


def shop_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, then account for every shop order: the facts that carry it, or why none does."""
    feeds = read_feeds(spark, data_dir)
    store, loaded = load_warehouse_run(spark, data_dir)
    resolved = resolve_keys(stage_sources(feeds.orders, feeds.customers), loaded.d_craftsman, loaded.d_product, loaded.d_customer)
    keys = store.begin().scratch("order_keys", AU.order_keys(resolved))
    return AU.shop_order_reconciliation(feeds, keys, loaded)


_FACT_KEY = "product_id, craftsman_id, customer_id, order_created_date"

# Every shop order with its newest price, its facts, the orders that share them, and why there are none.
SHOP_ORDER_RECONCILIATION_SQL = f"""
WITH k AS (SELECT DISTINCT source_order_id o, {_FACT_KEY} FROM ({RESOLVE_FACT_KEYS_SQL}) r),
fo AS ({MERGE_FACT_ORDERS_SQL}), dp AS ({MERGE_DIM_PRODUCT_SQL}), latest AS ({FEED_LATEST_ORDER_STATE_SQL}),
f AS (SELECT k.o, COUNT(*) facts, SUM(dp.product_price) fact_money
      FROM k JOIN fo USING ({_FACT_KEY}) JOIN dp ON dp.product_id = k.product_id GROUP BY k.o),
s AS (SELECT a.o, COUNT(DISTINCT b.o) sharing FROM k a JOIN k b USING ({_FACT_KEY}) WHERE a.o <> b.o GROUP BY a.o),
u AS (SELECT DISTINCT order_id o FROM craft_products_orders WHERE customer_id IN (SELECT customer_id FROM customers))
SELECT l.order_id, l.product_price order_price, coalesce(f.facts, 0) facts,
       CAST(coalesce(f.fact_money, 0) AS DECIMAL(25,2)) fact_money, coalesce(s.sharing, 0) sharing_orders,
       CASE WHEN f.facts > 0 THEN NULL WHEN u.o IS NULL THEN 'unknown_customer' ELSE 'null_natural_key' END missing_reason
FROM latest l LEFT JOIN f ON f.o = l.order_id LEFT JOIN s ON s.o = l.order_id LEFT JOIN u ON u.o = l.order_id
"""
