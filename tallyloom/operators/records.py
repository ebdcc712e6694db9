"""Record-level views of landed tickets: trading day, canonical time, newest fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck, times
from tallyloom.sources.landed import (
    current_records,
    load_records,
    read_landed,
)

POSITION_COLUMNS = ["span", "period", "snapshot", "part_no", "row_no"]


def run_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket record with its trading day (starting 06:00)."""
    rows = load_records(spark, data_dir, "ticket_lines")
    return rows.select(*POSITION_COLUMNS, "event_time", "business_date")


BUSINESS_DAY_SQL = (
    f"WITH {duck.records_cte('r', 'ticket_lines')}, {duck.timed('t', 'r', 'sale_time', 'seconds', 6)} "
    "SELECT span, period, snapshot, part_no, row_no, event_time, business_date FROM t"
)


def normalize_time(df: DataFrame, column: str, accuracy: str = "seconds") -> DataFrame:
    """Add ``event_time`` and ``<column>_norm``, the canonical text (null when unreadable)."""
    fmt = times.CANONICAL_DAY if accuracy == "day" else times.CANONICAL_SECONDS
    out = df.withColumn("event_time", times.parse_event_time(column, accuracy))
    return out.withColumn(f"{column}_norm", F.date_format("event_time", fmt))


def run_normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed ticket row, copies included, with its sale time rewritten canonically."""
    rows = normalize_time(read_landed(spark, data_dir, "ticket_lines"), "sale_time")
    return rows.select(*POSITION_COLUMNS, "sale_time", "event_time", "sale_time_norm")


NORMALIZE_TIME_SQL = (
    f"SELECT span, period, snapshot, part_no, row_no, sale_time, {times.sql_parse_seconds('sale_time')} AS event_time, "
    f"strftime({times.sql_parse_seconds('sale_time')}, '%Y-%m-%d %H:%M:%S') AS sale_time_norm FROM ticket_lines"
)


def run_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the newest fetch of every ticket slice."""
    rows = current_records(read_landed(spark, data_dir, "ticket_lines"))
    return rows.select(*POSITION_COLUMNS, "ticket_no")


LATEST_SNAPSHOT_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')} SELECT span, period, snapshot, part_no, row_no, ticket_no FROM c"
)

