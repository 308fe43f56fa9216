"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from handloom.functions.expressions import (
    age_years,
    days_between,
    fee_whole,
    mean_half_up,
    newest_first,
    nulls_last,
    report_period,
    stamp_literal,
)
