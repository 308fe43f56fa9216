"""Small hand-made feeds and warehouse tables for the golden and edge-case tests.

All names, addresses and emails below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from handloom import schemas

BATCH1_TS = datetime(2024, 3, 1, 10, 0, 0)
BATCH2_TS = datetime(2024, 3, 2, 10, 0, 0)

CUSTOMERS = [
    (31, "Ann", "1 Oak St", date(1990, 5, 17), "ann@example.com", datetime(2024, 2, 28, 8, 0)),
    (32, "Bo", "2 Elm St", date(2000, 2, 29), "bo@example.com", datetime(2024, 2, 28, 8, 0)),
    (33, "Cy", "3 Ash St", date(1975, 12, 1), "cy@example.com", datetime(2024, 2, 28, 8, 0)),
]
CRAFTSMEN = {
    "Kim": (11, "Kim", "5 Mill Rd", date(1980, 1, 1), "kim@example.com"),
    "Lee": (12, "Lee", "6 Mill Rd", date(1985, 6, 30), "lee@example.com"),
}
PRODUCTS = {
    "mug": (21, "mug", "clay mug", "ceramics", Decimal("100.00")),
    "scarf": (22, "scarf", "wool scarf", "textile", Decimal("25.00")),
    "bowl": (23, "bowl", "clay bowl", "ceramics", Decimal("40.00")),
}
CUSTOMER_IDS = {"Ann": 31, "Bo": 32, "Unknown": 99}


def order(order_id, customer, craftsman, product, created, completed, status, received):
    k = CRAFTSMEN[craftsman]
    p = PRODUCTS[product]
    return (order_id, created, completed, status, k[0], k[1], k[2], k[3], k[4], p[0], p[1], p[2], p[3], p[4],
            CUSTOMER_IDS[customer], received)


R1 = datetime(2024, 3, 1, 9, 0)
R2 = datetime(2024, 3, 2, 9, 0)
BATCH1 = [
    order(101, "Ann", "Kim", "mug", date(2024, 1, 5), date(2024, 1, 8), "done", R1),
    order(102, "Ann", "Kim", "bowl", date(2024, 1, 10), date(2024, 1, 14), "done", R1),
    order(103, "Ann", "Lee", "scarf", date(2024, 2, 2), None, "in progress", R1),
    order(104, "Bo", "Kim", "mug", date(2024, 1, 15), None, "created", R1),
    order(105, "Bo", "Lee", "scarf", date(2024, 1, 20), None, "delivery", R1),
    order(106, "Unknown", "Kim", "mug", date(2024, 1, 21), None, "created", R1),
]
BATCH2 = [
    order(103, "Ann", "Lee", "scarf", date(2024, 2, 2), date(2024, 2, 7), "done", R2),
    order(107, "Ann", "Kim", "mug", date(2024, 3, 1), None, "created", R2),
]


def frame(spark, rows, name):
    return spark.createDataFrame(rows, schemas.TABLES[name])
