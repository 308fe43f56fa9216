"""Column expressions for periods, day counts, ages, money and row ordering.

Every expression stays inside Spark's code generation. Money stays in DECIMAL from sum to rounding,
so no value passes through a binary float.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps this share of every order's price.
PLATFORM_FEE_RATE = Decimal("0.1")

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, built from its text so that the session
    time zone cannot shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def report_period(date_col: ColumnOrName) -> Column:
    """Year and month of a date as ``yyyy-MM`` (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(_col(date_col), "yyyy-MM")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier, NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def age_years(birthday: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Completed years from ``birthday`` to ``as_of``.

    A 29 February birthday completes a year on 1 March of a common year.
    """
    return F.timestamp_diff("YEAR", _col(birthday).cast("timestamp_ntz"), _col(as_of).cast("timestamp_ntz")).cast("int")


def fee_whole(money: ColumnOrName, rate: Decimal = PLATFORM_FEE_RATE) -> Column:
    """``money * rate`` in exact decimal arithmetic, rounded half up to a whole number."""
    return F.round(_col(money) * F.lit(rate), 0).cast("bigint")


def mean_half_up(total: ColumnOrName, count: ColumnOrName, scale: int = 2,
                 result_type: str = "decimal(10,2)") -> Column:
    """Exact mean ``total / count`` rounded half up (away from zero) to ``scale`` places.

    ``total`` is a decimal with at most ``scale`` places. Dividing decimals in Spark rounds to six
    places first, which can round twice; here the total is scaled to an integer and divided with
    integer division, so the single rounding is exact. NULL when ``count`` is 0.
    """
    units = (_col(total) * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(20,0)")
    halves = F.abs(units) * 2 + n
    quotient = F.when(n > 0, F.call_function("div", halves, n * 2))
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(result_type)


def nulls_last(*cols: ColumnOrName) -> list[ColumnOrName]:
    """Sort-key parts that order each column ascending with NULLs after every value.

    Columns given by name stay names.

    Use inside ``F.struct(...)`` for ``min``/``max`` aggregates, where Spark would otherwise rank
    NULL as the smallest value.
    """
    parts: list[ColumnOrName] = []
    for c in cols:
        parts.extend([_col(c).isNull(), c])
    return parts


def newest_first(ts: ColumnOrName) -> Column:
    """A key whose ascending order puts later timestamps first (and NULL stamps last)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              _col(ts).cast("timestamp_ntz"))
    return F.coalesce(-micros, F.lit(2 ** 62).cast("bigint"))
