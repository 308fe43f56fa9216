"""Declared schemas of the feeds, the warehouse, the report and its load log.

Parquet tables enforce no types or constraints, so every table is read with its declared schema
and conformed to it before it is written.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(DECIMAL\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def ddl(text: str) -> T.StructType:
    """Build a nullable StructType from ``name TYPE, ...`` text (flat types only)."""
    fields = []
    for name, type_name, precision, scale in _FIELD.findall(text):
        data_type = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)

ORDER_FEED = ddl(
    "order_id BIGINT, order_created_date DATE, order_completion_date DATE, order_status STRING,"
    " craftsman_id BIGINT, craftsman_name STRING, craftsman_address STRING, craftsman_birthday DATE,"
    " craftsman_email STRING, product_id BIGINT, product_name STRING, product_description STRING,"
    " product_type STRING, product_price DECIMAL(15,2), customer_id BIGINT, received_at TIMESTAMP_NTZ"
)

CUSTOMER_FEED = ddl(
    "customer_id BIGINT, customer_name STRING, customer_address STRING, customer_birthday DATE,"
    " customer_email STRING, received_at TIMESTAMP_NTZ"
)

D_CRAFTSMAN = ddl(
    "craftsman_id BIGINT, craftsman_name STRING, craftsman_address STRING, craftsman_birthday DATE,"
    " craftsman_email STRING, load_dttm TIMESTAMP_NTZ"
)

D_PRODUCT = ddl(
    "product_id BIGINT, product_name STRING, product_description STRING, product_type STRING,"
    " product_price DECIMAL(15,2), load_dttm TIMESTAMP_NTZ"
)

D_CUSTOMER = ddl(
    "customer_id BIGINT, customer_name STRING, customer_address STRING, customer_birthday DATE,"
    " customer_email STRING, load_dttm TIMESTAMP_NTZ"
)

F_ORDER = ddl(
    "order_id BIGINT, product_id BIGINT, craftsman_id BIGINT, customer_id BIGINT,"
    " order_created_date DATE, order_completion_date DATE, order_status STRING, load_dttm TIMESTAMP_NTZ"
)

REPORT = ddl(
    "id BIGINT, customer_id BIGINT, customer_name STRING, customer_address STRING,"
    " customer_birthday DATE, customer_email STRING, customer_money DECIMAL(15,2),"
    " platform_money BIGINT, count_order BIGINT, avg_price_order DECIMAL(10,2),"
    " median_time_order_completed DECIMAL(10,1), top_product_category STRING,"
    " top_craftsman_id BIGINT, count_order_created BIGINT, count_order_in_progress BIGINT,"
    " count_order_delivery BIGINT, count_order_done BIGINT, count_order_not_done BIGINT,"
    " report_period STRING"
)

LOAD_LOG = ddl("id BIGINT, load_dttm TIMESTAMP_NTZ")

# Table name -> declared schema, for every table the jobs read or write.
TABLES: dict[str, T.StructType] = {
    "craft_products_orders": ORDER_FEED,
    "customers": CUSTOMER_FEED,
    "d_craftsman": D_CRAFTSMAN,
    "d_product": D_PRODUCT,
    "d_customer": D_CUSTOMER,
    "f_order": F_ORDER,
    "customer_report_datamart": REPORT,
    "load_dates_customer_report_datamart": LOAD_LOG,
}

WAREHOUSE_TABLES = ("d_craftsman", "d_product", "d_customer", "f_order")

# The report's business columns: every column but the row id.
REPORT_COLUMNS = [f.name for f in REPORT.fields if f.name != "id"]

# Statuses a fact can be in, exactly as stored. Anything else counts in no status column.
STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE = "created", "in progress", "delivery", "done"
KNOWN_STATUSES = (STATUS_CREATED, STATUS_IN_PROGRESS, STATUS_DELIVERY, STATUS_DONE)


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
