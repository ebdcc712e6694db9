"""Jobs that replace whole dates of a date-partitioned table.

* ``slide_window`` keeps a rolling window: it drops the earliest stored date and adds
  yesterday's records.
* ``refresh_schedule`` replaces the 31 show dates from yesterday to 29 days ahead
  with their newest fetch, so cancelled shows disappear and older dates stay.
* ``replace_dates`` replaces a set of business dates with new records, emptying the
  dates that no longer have any; new records of other dates join those dates.

All of them stage the new content first and then replace partitions (see
``tables``), so a failure before the commit leaves the table as it was and a rerun
with the same inputs ends in the same state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.plans.tables import CommitLog, PartitionedTable, new_table
from tallyloom.sources.landed import (
    POSITION,
    current_records,
    first_fetch_records,
    load_current,
    read_landed,
)


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def tag(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumn("origin", F.lit(origin))


# ---- rolling window --------------------------------------------------------------------

def slide_window(table: PartitionedTable, fresh: DataFrame, as_of, date_col: str = "event_date") -> None:
    """Drop the earliest stored date and load yesterday's ``fresh`` rows, in one commit.

    The date to drop is chosen once per run date and noted beside the table, so a job that
    is repeated, after a failure or a fetch without rows, never drops another one. The fresh
    rows are written aside before the table changes.
    """
    yesterday = _date(as_of) - dt.timedelta(days=1)
    with table.staged(fresh.where(F.col(date_col) == F.lit(yesterday))) as day:
        log = CommitLog(table.spark, f"{table.folder}/_dropped/{table.name}")
        dropped = log.values(_date(as_of).isoformat())
        if not dropped:
            dropped = sorted(p[0] for p in table.partition_values() if _date(p[0]) < yesterday)[:1]
            for date in dropped:
                log.mark(_date(as_of).isoformat(), date)
        table.replace_partitions(day, [(yesterday.isoformat(),), *[(d,) for d in dropped]], staged=True)


SLIDE_COLUMNS = ["order_no", "topup_time", "span", "period", "snapshot", "part_no", "row_no", "event_date", "origin"]


def run_slide_window(spark: SparkSession, data_dir: str, as_of="2024-04-20", days: int = 14) -> DataFrame:
    """Top-up window of ``days`` dates ending two days ago, slid to end yesterday."""
    as_of = _date(as_of)
    first = as_of - dt.timedelta(days=days + 1)
    last = as_of - dt.timedelta(days=2)

    def in_window(df: DataFrame) -> DataFrame:
        dated = df.withColumn("event_date", F.to_date("event_time"))
        return dated.where(F.col("event_date").between(F.lit(first), F.lit(as_of - dt.timedelta(days=1))))

    timed = load_current(spark, data_dir, "card_topups", keep=in_window)
    stored = timed.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    table = new_table(spark, "slide_window", "topups", tag(stored, "stored").schema, ["event_date"])
    table.append(tag(stored, "stored"))
    slide_window(table, tag(timed, "fresh"), as_of)
    return table.read().select(*SLIDE_COLUMNS)


SLIDE_WINDOW_SQL = (
    f"WITH {duck.current_cte('c', 'card_topups')}, {duck.timed('t', 'c', 'topup_time')}, "
    "e AS (SELECT *, CAST(event_time AS DATE) AS event_date FROM t WHERE event_time IS NOT NULL), "
    "s AS (SELECT * FROM e WHERE event_date BETWEEN DATE '2024-04-05' AND DATE '2024-04-18') "
    "SELECT order_no, topup_time, span, period, snapshot, part_no, row_no, event_date, 'stored' AS origin "
    "FROM s WHERE event_date > (SELECT min(event_date) FROM s) "
    "UNION ALL SELECT order_no, topup_time, span, period, snapshot, part_no, row_no, event_date, 'fresh' AS origin "
    "FROM e WHERE event_date = DATE '2024-04-19'"
)


# ---- schedule refresh --------------------------------------------------------------------

def schedule_window(as_of, days_ahead: int = 29) -> list[str]:
    """Show dates ``as_of - 1`` to ``as_of + days_ahead``, 31 dates by default."""
    as_of = _date(as_of)
    return [(as_of + dt.timedelta(days=i)).isoformat() for i in range(-1, days_ahead + 1)]


def refresh_schedule(table: PartitionedTable, fresh: DataFrame, as_of, days_ahead: int = 29) -> None:
    """Replace every show date of the window with its newest fetch, emptied dates included."""
    window = schedule_window(as_of, days_ahead)
    rows = fresh.where(F.col("period").isin(*window))
    table.replace_partitions(rows, [(p,) for p in window])


SCHEDULE_COLUMNS = ["show_no", "period", "snapshot", "part_no", "row_no", "show_date", "show_time", "origin"]


def run_refresh_schedule(spark: SparkSession, data_dir: str, as_of="2024-04-10", days_ahead: int = 29) -> DataFrame:
    """Schedule table holding every show date's first fetch, refreshed on ``as_of``."""
    landed = read_landed(spark, data_dir, "screenings")
    stored = tag(first_fetch_records(landed), "stored")
    window = schedule_window(as_of, days_ahead)
    fresh = tag(current_records(landed.where(F.col("period").isin(*window))), "fresh")
    table = new_table(spark, "refresh_schedule", "screenings", stored.schema, ["period"])
    table.append(stored)
    refresh_schedule(table, fresh, as_of, days_ahead)
    return table.read().select(*SCHEDULE_COLUMNS)


REFRESH_SCHEDULE_SQL = (
    "WITH d AS (SELECT DISTINCT ON (period, snapshot, part_no, row_no) * FROM screenings), "
    "lo AS (SELECT period, min(snapshot) AS snapshot FROM screenings GROUP BY period), "
    "hi AS (SELECT period, max(snapshot) AS snapshot FROM screenings GROUP BY period) "
    "SELECT show_no, period, snapshot, part_no, row_no, show_date, show_time, 'stored' AS origin "
    "FROM d JOIN lo USING (period, snapshot) WHERE period NOT BETWEEN '2024-04-09' AND '2024-05-09' "
    "UNION ALL SELECT show_no, period, snapshot, part_no, row_no, show_date, show_time, 'fresh' AS origin "
    "FROM d JOIN hi USING (period, snapshot) WHERE period BETWEEN '2024-04-09' AND '2024-05-09'"
)


# ---- replacing business dates --------------------------------------------------------------

def replace_dates(
    table: PartitionedTable, new_rows: DataFrame, dates: Iterable, key: Sequence[str] = POSITION,
    date_col: str = "business_date",
) -> None:
    """Make ``dates`` hold exactly their new rows; add new rows of other dates to those dates.

    Rows of other dates already stored under the same ``key`` are replaced, not
    duplicated, so the commit can be repeated.
    """
    dates = {_date(d).isoformat() for d in dates}
    # One row per business date the new rows carry.
    new_dates = {str(r[0]) for r in new_rows.select(date_col).distinct().collect()}
    others = sorted(new_dates - dates)
    content = new_rows
    if others:
        kept = table.read().where(F.col(date_col).cast("string").isin(*others))
        kept = kept.join(new_rows.select(*key), list(key), "left_anti")
        content = new_rows.unionByName(kept.select(*new_rows.columns))
    table.replace_partitions(content, [(d,) for d in dates | new_dates])


REPLACE_COLUMNS = ["order_no", "span", "period", "snapshot", "part_no", "row_no", "business_date", "origin"]


def run_replace_dates(
    spark: SparkSession, data_dir: str, day="2024-04-11", first="2024-04-10", last="2024-04-12"
) -> DataFrame:
    """Top-up table without slice ``day``, then the dates ``first``..``last`` replaced by it."""
    current = load_current(spark, data_dir, "card_topups")
    in_slice = (F.col("span") == "day") & (F.col("period") == day)
    stored = tag(current.where(~in_slice), "stored")
    new = tag(current.where(in_slice), "fresh")
    table = new_table(spark, "replace_dates", "topups", stored.schema, ["business_date"])
    table.append(stored)
    first, last = _date(first), _date(last)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replace_dates(table, new, dates)
    return table.read().select(*REPLACE_COLUMNS)


REPLACE_DATES_SQL = (
    f"WITH {duck.current_cte('c', 'card_topups')}, {duck.timed('t', 'c', 'topup_time')} "
    "SELECT order_no, span, period, snapshot, part_no, row_no, business_date, 'stored' AS origin FROM t "
    "WHERE NOT (span = 'day' AND period = '2024-04-11') "
    "AND business_date NOT BETWEEN DATE '2024-04-10' AND DATE '2024-04-12' "
    "UNION ALL SELECT order_no, span, period, snapshot, part_no, row_no, business_date, 'fresh' AS origin FROM t "
    "WHERE span = 'day' AND period = '2024-04-11'"
)

