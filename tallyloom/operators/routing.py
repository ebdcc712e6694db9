"""Routing records to year or quarter tables.

Rows go to the table of their own business date (event date, or the slice's first
day when the time is unreadable), so a sale of 31 March lands in Q1 whenever it is
loaded. ``by_run_date`` reproduces the older convention of routing a daily load by
the day it runs (the day after its slice), kept for parity with existing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.functions.naming import (
    quarter_table,
    routed_table,
    sql_quarter_table,
    sql_year_table,
)
from tallyloom.plans.tables import new_table
from tallyloom.sources.landed import load_current
from tallyloom.sources.specs import spec_for

POSITION_COLUMNS = ["span", "period", "snapshot", "part_no", "row_no"]


def route(records: DataFrame, display_name: str, route_kind: str, day: str = "business_date") -> DataFrame:
    """Add ``target_table`` for each record by its ``day`` column."""
    return records.withColumn("target_table", routed_table(display_name, route_kind, day))


def route_by_run_date(records: DataFrame, display_name: str) -> DataFrame:
    """Route day-slice records by run date ``period + 1``, ignoring their own time."""
    run_date = F.date_add(F.to_date("period", "yyyy-MM-dd"), 1)
    return records.withColumn("target_table", quarter_table(display_name, run_date))


def write_routed(spark: SparkSession, purpose: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table with a partition per ``target_table`` and read it back."""
    table = new_table(spark, purpose, "routed", rows.schema, ["target_table"])
    table.append(rows)
    return table.read()


def run_route_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = spec_for(spark, data_dir, "C02")
    rows = route(load_current(spark, data_dir, "concession_lines"), spec.display_name, "year")
    return write_routed(spark, "route_by_year", rows).select(*POSITION_COLUMNS, "target_table")


def run_route_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = spec_for(spark, data_dir, "C06")
    rows = route(load_current(spark, data_dir, "coupon_redemptions"), spec.display_name, "quarter")
    return write_routed(spark, "route_by_quarter", rows).select(*POSITION_COLUMNS, "target_table")


def run_route_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = spec_for(spark, data_dir, "C06")
    days = load_current(spark, data_dir, "coupon_redemptions", where=F.col("span") == "day")
    rows = route_by_run_date(days, spec.display_name)
    return write_routed(spark, "route_by_run_date", rows).select("period", "snapshot", "part_no", "row_no", "target_table")


ROUTE_BY_YEAR_SQL = (
    f"WITH {duck.current_cte('c', 'concession_lines')}, {duck.timed('t', 'c', 'sale_time')} "
    f"SELECT span, period, snapshot, part_no, row_no, {sql_year_table('卖品销售明细', 'business_date')} AS target_table FROM t"
)
ROUTE_BY_QUARTER_SQL = (
    f"WITH {duck.current_cte('c', 'coupon_redemptions')}, {duck.timed('t', 'c', 'redeem_time')} "
    f"SELECT span, period, snapshot, part_no, row_no, {sql_quarter_table('优惠卷兑换明细', 'business_date')} AS target_table FROM t"
)
ROUTE_BY_RUN_DATE_SQL = (
    "WITH " + duck.current_cte("c", "coupon_redemptions", "span = 'day'") + " "
    f"SELECT period, snapshot, part_no, row_no, "
    f"{sql_quarter_table('优惠卷兑换明细', 'CAST(period AS DATE) + 1')} AS target_table FROM c"
)
