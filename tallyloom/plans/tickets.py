"""Ticket table upkeep: the hourly refresh of the current business day and the daily
retention that expires tickets older than the horizon.

The ticket table is partitioned by business date, the trading day that starts at
06:00. Both jobs therefore work on whole partitions:

* the refresh replaces every partition from the run date on with the latest fetch of
  the current business day;
* the retention cutoff is 06:00 on ``as_of - horizon``, which is exactly the start of
  business date ``as_of - horizon``, so expiring means emptying the older partitions.
  Rows with an unreadable time sit under their slice's first day and expire with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.functions.times import sql_slice_first_day
from tallyloom.plans.tables import PartitionedTable, new_table
from tallyloom.sources.landed import LANDED_TABLES, load_current, load_records

TICKETS = "ticket_lines"
DAY_START_HOUR = LANDED_TABLES[TICKETS].day_start_hour


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def tag(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumn("origin", F.lit(origin))


def refresh_current_day(table: PartitionedTable, fresh: DataFrame, as_of) -> None:
    """Replace business dates ``as_of`` onward with ``fresh`` rows of business date ``as_of``.

    Stored rows of earlier business dates are untouched. The fresh rows are staged
    before anything is replaced, so a failed fetch leaves the table as it was.
    """
    as_of = _date(as_of)
    affected = {p for p in table.partition_values() if _date(p[0]) >= as_of}
    affected.add((str(as_of),))
    today = fresh.where(F.col("business_date") == F.lit(as_of))
    table.replace_partitions(today, affected)


def expired_partitions(table: PartitionedTable, as_of, horizon_days: int = 14) -> list[tuple]:
    cutoff = _date(as_of) - dt.timedelta(days=horizon_days)
    return [p for p in table.partition_values() if _date(p[0]) < cutoff]


def apply_retention(table: PartitionedTable, as_of, horizon_days: int = 14) -> None:
    """Drop every business date before ``as_of - horizon_days``; repeating it is harmless."""
    if horizon_days <= 0:
        raise ValueError("horizon_days must be positive")
    table.drop_partitions(expired_partitions(table, as_of, horizon_days))


def retained(rows: DataFrame, as_of, horizon_days: int = 14) -> DataFrame:
    """The rows ``apply_retention`` keeps, as a plain filter on business date."""
    cutoff = _date(as_of) - dt.timedelta(days=horizon_days)
    return rows.where(F.col("business_date") >= F.lit(cutoff))


def refresh_inputs(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    """Stored and fresh ticket rows around run date ``as_of``.

    Stored: current records of slices before ``as_of`` plus the first fetch of slice
    ``as_of`` (what the table held after the previous hourly run). Fresh: current
    records of slices ``as_of`` and ``as_of + 1`` (a late sale can land a day later).
    """
    as_of = _date(as_of)
    day = as_of.isoformat()
    nxt = (as_of + dt.timedelta(days=1)).isoformat()
    before = load_current(spark, data_dir, TICKETS, where=F.col("period") < day)
    first_fetch = load_records(
        spark, data_dir, TICKETS, where=(F.col("period") == day) & (F.col("snapshot") == 1)
    )
    stored = before.unionByName(first_fetch)
    fresh = load_current(spark, data_dir, TICKETS, where=F.col("period").isin(day, nxt))
    return stored, fresh


def ticket_table(spark: SparkSession, purpose: str, rows: DataFrame) -> PartitionedTable:
    """A new ticket table (partitioned by business date) holding ``rows``."""
    rows = rows if "origin" in rows.columns else tag(rows, "stored")
    table = new_table(spark, purpose, "tickets", rows.schema, ["business_date"])
    table.append(rows)
    return table


REFRESH_COLUMNS = [
    "ticket_no", "sale_time", "span", "period", "snapshot", "part_no", "row_no",
    "event_time", "business_date", "origin",
]


def run_refresh_current_day(spark: SparkSession, data_dir: str, as_of="2024-04-25") -> DataFrame:
    """Hourly refresh of run date ``as_of`` against a table holding the earlier state."""
    stored, fresh = refresh_inputs(spark, data_dir, as_of)
    table = ticket_table(spark, "refresh_current_day", tag(stored, "stored"))
    refresh_current_day(table, tag(fresh, "fresh"), as_of)
    return table.read().select(*REFRESH_COLUMNS)


RETENTION_COLUMNS = [
    "ticket_no", "sale_time", "span", "period", "snapshot", "part_no", "row_no", "event_time",
]


def run_apply_retention(
    spark: SparkSession, data_dir: str, as_of="2024-04-20", horizon_days: int = 14
) -> DataFrame:
    """Daily retention over a table holding the current records of every ticket slice."""
    table = ticket_table(spark, "apply_retention", load_current(spark, data_dir, TICKETS))
    apply_retention(table, as_of, horizon_days)
    return table.read().select(*RETENTION_COLUMNS)


TODAY_COLUMNS = [
    "ticket_no", "span", "period", "snapshot", "part_no", "row_no",
    "event_time", "business_date", "origin",
]


def run_ticket_table_today(
    spark: SparkSession, data_dir: str, as_of="2024-04-25", horizon_days: int = 14
) -> DataFrame:
    """What the ticket table holds after the hourly refresh and then the daily retention."""
    stored, fresh = refresh_inputs(spark, data_dir, as_of)
    table = ticket_table(spark, "ticket_table_today", tag(stored, "stored"))
    refresh_current_day(table, tag(fresh, "fresh"), as_of)
    apply_retention(table, as_of, horizon_days)
    return table.read().select(*TODAY_COLUMNS)


def _refresh_sql(as_of: str, nxt: str) -> str:
    first_fetch = f"period = '{as_of}' AND snapshot = 1"
    return (
        f"WITH {duck.current_cte('cur', 'ticket_lines')}, "
        f"{duck.timed('t', 'cur', 'sale_time', 'seconds', 6)}, "
        f"{duck.records_cte('first_fetch', 'ticket_lines', first_fetch)}, "
        f"{duck.timed('tf', 'first_fetch', 'sale_time', 'seconds', 6)}, "
        f"stored AS (SELECT * FROM t WHERE period < '{as_of}' UNION ALL SELECT * FROM tf), "
        f"refreshed AS ("
        f"SELECT *, 'stored' AS origin FROM stored WHERE business_date < DATE '{as_of}' "
        f"UNION ALL SELECT *, 'fresh' AS origin FROM t WHERE period IN ('{as_of}', '{nxt}') "
        f"AND business_date = DATE '{as_of}'), "
        f"refreshed_days AS (SELECT *, {sql_slice_first_day()} AS first_day FROM refreshed)"
    )


REFRESH_CURRENT_DAY_SQL = (
    _refresh_sql("2024-04-25", "2024-04-26")
    + " SELECT " + ", ".join(REFRESH_COLUMNS) + " FROM refreshed_days"
)

APPLY_RETENTION_SQL = (
    "WITH " + duck.current_cte("cur", "ticket_lines")
    + ", " + duck.timed("t", "cur", "sale_time", "seconds", 6)
    + " SELECT " + ", ".join(RETENTION_COLUMNS) + " FROM t WHERE event_time >= TIMESTAMP '2024-04-06 06:00:00'"
    " OR (event_time IS NULL AND CAST(CASE WHEN span = 'month' THEN period || '-01' ELSE period END AS DATE)"
    " >= DATE '2024-04-06')"
)

TICKET_TABLE_TODAY_SQL = (
    _refresh_sql("2024-04-25", "2024-04-26")
    + " SELECT " + ", ".join(TODAY_COLUMNS) + " FROM refreshed_days"
    " WHERE event_time >= TIMESTAMP '2024-04-11 06:00:00'"
    " OR (event_time IS NULL AND first_day >= DATE '2024-04-11')"
)
