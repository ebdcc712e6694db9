"""Data-quality reports over the landed exports and the record store.

Each report is a side output for review; none of them changes what gets loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck, times
from tallyloom.sources.landed import (
    LANDED_TABLES,
    POSITION,
    load_current,
    load_records,
    read_landed,
    read_table,
)
from tallyloom.sources.specs import read_specs
from tallyloom.sources.store import first_piece, read_stored

ALL_TABLES = tuple(LANDED_TABLES)
SALES_TABLES = ("ticket_lines", "concession_lines", "card_topups", "coupon_redemptions", "stock_moves")
OVERLAP_TABLES = ("concession_lines", "card_topups", "coupon_redemptions")


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---- re-landed copies ----------------------------------------------------------------

def relanded_copies(rows: DataFrame, source: str) -> DataFrame:
    """Positions held by two or more rows, and whether the copies agree in every column."""
    data_cols = [c for c in rows.columns if c not in POSITION]
    whole = F.struct(*[F.col(c) for c in data_cols])
    grouped = rows.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(whole).alias("__variants"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.lit(source).alias("source"), *POSITION, "copies", (F.col("__variants") == 1).alias("all_equal")
    )


def run_relanded_copies(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    return _union(relanded_copies(read_landed(spark, data_dir, t), t) for t in tables)


_SCREENINGS_WITH_SPAN = "(SELECT *, 'day' AS span FROM screenings)"
# Rows are compared as whole structs: two copies agree when every column matches, nulls included.
RELANDED_COPIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, span, period, snapshot, part_no, row_no, count(*) AS copies, "
    f"count(DISTINCT x) = 1 AS all_equal FROM (SELECT span, period, snapshot, part_no, row_no, "
    f"struct_pack(COLUMNS(* EXCLUDE (span, period, snapshot, part_no, row_no))) AS x FROM "
    f"{_SCREENINGS_WITH_SPAN if t == 'screenings' else t}) "
    "GROUP BY span, period, snapshot, part_no, row_no HAVING count(*) >= 2"
    for t in ALL_TABLES
)


# ---- late arrivals ---------------------------------------------------------------------

def is_late() -> Column:
    """Whether a record of a day slice has a readable time on another day."""
    return (F.col("span") == "day") & (F.to_date("event_time") != F.to_date("period", "yyyy-MM-dd"))


def late_arrivals(records: DataFrame, source: str) -> DataFrame:
    """Timed day-slice records whose calendar event date is not the slice's date."""
    period_day = F.to_date("period", "yyyy-MM-dd")
    event_day = F.to_date("event_time")
    return records.where(is_late()).select(
        F.lit(source).alias("source"), "period", "snapshot", "part_no", "row_no",
        event_day.alias("event_date"), F.datediff(period_day, event_day).cast("int").alias("lag_days"),
    )


def run_late_arrivals(spark: SparkSession, data_dir: str, tables=SALES_TABLES) -> DataFrame:
    return _union(
        late_arrivals(load_current(spark, data_dir, t, where=F.col("span") == "day", keep=lambda df: df.where(is_late())), t) for t in tables
    )


_DAY_SPAN = "span = 'day'"


def _late_sql(table: str) -> str:
    spec = LANDED_TABLES[table]
    return (
        f"(WITH {duck.current_cte('c', table, _DAY_SPAN)}, "
        f"{duck.timed('t', 'c', spec.time_column, spec.accuracy, spec.day_start_hour)} "
        f"SELECT '{table}' AS source, period, snapshot, part_no, row_no, CAST(event_time AS DATE) AS event_date, "
        "CAST(CAST(period AS DATE) - CAST(event_time AS DATE) AS INTEGER) AS lag_days FROM t "
        "WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) <> CAST(period AS DATE))"
    )


LATE_ARRIVALS_SQL = " UNION ALL ".join(_late_sql(t) for t in SALES_TABLES)


# ---- unreadable times -------------------------------------------------------------------

def quarantine_bad_times(records: DataFrame, source: str, time_column: str) -> DataFrame:
    """Records whose time cell is null, blank or unreadable, with the raw text and why."""
    raw = F.col(time_column)
    reason = (
        F.when(raw.isNull(), "null")
        .when(F.trim(raw) == "", "empty")
        .otherwise("unparseable")
    )
    return records.where(F.col("event_time").isNull()).select(
        F.lit(source).alias("source"), *POSITION, raw.alias("time_text"), reason.alias("reason")
    )


def run_quarantine_bad_times(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    return _union(
        quarantine_bad_times(load_records(spark, data_dir, t, keep=lambda df: df.where("event_time IS NULL")), t, LANDED_TABLES[t].time_column)
        for t in tables
    )


def _bad_sql(table: str) -> str:
    spec = LANDED_TABLES[table]
    c = spec.time_column
    return (
        f"(WITH {duck.records_cte('r', table)}, {duck.timed('t', 'r', c, spec.accuracy, spec.day_start_hour)} "
        f"SELECT '{table}' AS source, span, period, snapshot, part_no, row_no, {c} AS time_text, "
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN trim({c}) = '' THEN 'empty' ELSE 'unparseable' END AS reason "
        "FROM t WHERE event_time IS NULL)"
    )


QUARANTINE_BAD_TIMES_SQL = " UNION ALL ".join(_bad_sql(t) for t in ALL_TABLES)


# ---- schedule changes ------------------------------------------------------------------

def schedule_changes(screenings: DataFrame) -> DataFrame:
    """Shows cancelled or added between consecutive fetches of the same show date."""
    from pyspark.sql import Window

    shows = screenings.where(F.col("show_no").isNotNull()).select("period", "snapshot", "show_no").distinct()
    fetches = screenings.select("period", "snapshot").distinct()
    nxt = F.lead("snapshot").over(Window.partitionBy("period").orderBy("snapshot"))
    # One row per (show date, fetch): at most three fetches per date.
    pairs = fetches.withColumn("to_snapshot", nxt).where(F.col("to_snapshot").isNotNull())
    pairs = pairs.withColumnRenamed("snapshot", "from_snapshot")

    earlier = shows.join(pairs, (shows.period == pairs.period) & (shows.snapshot == pairs.from_snapshot)).select(
        shows.period, "show_no", "from_snapshot", "to_snapshot"
    )
    later = shows.join(pairs, (shows.period == pairs.period) & (shows.snapshot == pairs.to_snapshot)).select(
        shows.period, "show_no", "from_snapshot", "to_snapshot"
    )
    keys = ["period", "show_no", "from_snapshot", "to_snapshot"]
    cancelled = earlier.join(later, keys, "left_anti").withColumn("change", F.lit("cancelled"))
    added = later.join(earlier, keys, "left_anti").withColumn("change", F.lit("added"))
    return cancelled.unionByName(added).select("period", "show_no", "change", "from_snapshot", "to_snapshot")


def run_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_changes(read_landed(spark, data_dir, "screenings"))


SCHEDULE_CHANGES_SQL = (
    "WITH f AS (SELECT DISTINCT period, snapshot FROM screenings), "
    "p AS (SELECT period, snapshot AS from_snapshot, lead(snapshot) OVER (PARTITION BY period ORDER BY snapshot) AS to_snapshot FROM f), "
    "s AS (SELECT DISTINCT period, snapshot, show_no FROM screenings WHERE show_no IS NOT NULL) "
    "SELECT p.period, s.show_no, 'cancelled' AS change, from_snapshot, to_snapshot FROM p JOIN s ON s.period = p.period AND s.snapshot = p.from_snapshot "
    "WHERE to_snapshot IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.period = p.period AND s2.snapshot = p.to_snapshot AND s2.show_no = s.show_no) "
    "UNION ALL "
    "SELECT p.period, s.show_no, 'added' AS change, from_snapshot, to_snapshot FROM p JOIN s ON s.period = p.period AND s.snapshot = p.to_snapshot "
    "WHERE to_snapshot IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.period = p.period AND s2.snapshot = p.from_snapshot AND s2.show_no = s.show_no)"
)


# ---- overlapping month and day slices ------------------------------------------------------

def overlapping_slices(records: DataFrame, source: str) -> DataFrame:
    """Days landed both as a day slice and inside a month slice, with both counts.

    ``records`` are the current records of one table. Counts are aggregated first, so
    only one row per slice or per month-slice day meets in the joins.
    """
    day_counts = (
        records.where(F.col("span") == "day")
        .groupBy("period").agg(F.count(F.lit(1)).alias("n_day"))
        .withColumn("month_period", F.substring("period", 1, 7))
    )
    months = records.where(F.col("span") == "month")
    month_slices = months.select(F.col("period").alias("month_period")).distinct()
    month_counts = (
        months.withColumn("day", F.to_date("event_time"))
        .where(F.col("day").isNotNull())
        .groupBy(F.col("period").alias("month_period"), "day")
        .agg(F.count(F.lit(1)).alias("n_month"))
    )
    overlapping = day_counts.join(month_slices, "month_period", "left_semi").withColumn(
        "day", F.to_date("period", "yyyy-MM-dd")
    )
    out = overlapping.join(month_counts, ["month_period", "day"], "left")
    return out.select(
        F.lit(source).alias("source"), "day", "month_period",
        F.col("n_day").cast("bigint").alias("n_day"),
        F.coalesce(F.col("n_month"), F.lit(0)).cast("bigint").alias("n_month"),
    )


def run_overlapping_slices(spark: SparkSession, data_dir: str, tables=OVERLAP_TABLES) -> DataFrame:
    return _union(overlapping_slices(load_current(spark, data_dir, t), t) for t in tables)


def _overlap_sql(table: str) -> str:
    spec = LANDED_TABLES[table]
    # Month slices count if landed at any snapshot; the counts use current records.
    return (
        f"(WITH {duck.current_cte('c', table)}, {duck.timed('t', 'c', spec.time_column)}, "
        f"d AS (SELECT period, count(*) AS n_day FROM t WHERE span = 'day' GROUP BY period), "
        f"m AS (SELECT DISTINCT period FROM {table} WHERE span = 'month') "
        f"SELECT '{table}' AS source, CAST(d.period AS DATE) AS day, m.period AS month_period, d.n_day, "
        f"(SELECT count(*) FROM t WHERE t.span = 'month' AND t.period = m.period "
        f"AND CAST(t.event_time AS DATE) = CAST(d.period AS DATE)) AS n_month "
        f"FROM d JOIN m ON m.period = substr(d.period, 1, 7))"
    )


OVERLAPPING_SLICES_SQL = " UNION ALL ".join(_overlap_sql(t) for t in OVERLAP_TABLES)


# ---- store against landed ------------------------------------------------------------------

def verify_store_sync(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Ticket numbers whose landed and stored counts differ; null is a key of its own.

    Both sides are aggregated (map-side combined) before the join, so a hot key is one
    row by the time it is joined.
    """
    left = landed.groupBy("ticket_no").agg(F.count(F.lit(1)).alias("landed_count"))
    right = stored.groupBy("ticket_no").agg(F.count(F.lit(1)).alias("stored_count"))
    joined = left.alias("l").join(right.alias("r"), F.col("l.ticket_no").eqNullSafe(F.col("r.ticket_no")), "full")
    out = joined.select(
        F.coalesce(F.col("l.ticket_no"), F.col("r.ticket_no")).alias("ticket_no"),
        F.coalesce(F.col("landed_count"), F.lit(0)).cast("bigint").alias("landed_count"),
        F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint").alias("stored_count"),
    )
    return out.where(F.col("landed_count") != F.col("stored_count"))


def run_verify_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = load_current(spark, data_dir, "ticket_lines").select("ticket_no")
    stored = read_stored(spark, data_dir).select(first_piece("票号").alias("ticket_no"))
    return verify_store_sync(landed, stored)


VERIFY_STORE_SYNC_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')}, "
    "l AS (SELECT ticket_no, count(*) AS n FROM c GROUP BY ticket_no), "
    "r AS (SELECT (CASE WHEN json_valid(fields) THEN json_extract_string(fields, '$.\"票号\"[0].text') END) AS ticket_no, "
    "count(*) AS n FROM stored_records WHERE table_name = '影票销售明细' GROUP BY 1) "
    "SELECT coalesce(l.ticket_no, r.ticket_no) AS ticket_no, coalesce(l.n, 0) AS landed_count, coalesce(r.n, 0) AS stored_count "
    "FROM l FULL OUTER JOIN r ON l.ticket_no IS NOT DISTINCT FROM r.ticket_no "
    "WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)"
)


# ---- slices fetched too early --------------------------------------------------------------

def stale_slices(files: DataFrame, specs: DataFrame, as_of) -> DataFrame:
    """Slices that have ended by ``as_of`` but whose newest fetch was made before they ended.

    A day slice ends at its category's day start on the next day, a month slice at that hour
    on the first of the next month. Files landed after ``as_of`` don't count, nor do slices of
    unknown categories or whose period is no date. One small aggregate per slice; the files'
    content isn't read.
    """
    as_of = F.lit(str(as_of)).cast("timestamp_ntz")
    # The smallest of these pairs belongs to the highest snapshot's first file.
    newest = files.where(F.col("landed_at") <= as_of).groupBy("category", "span", "period").agg(
        F.min(F.struct((-F.col("snapshot")).alias("newest_first"), "landed_at")).alias("fetch")
    )
    last_day = F.when(F.col("span") == "day", times.parse_day("period")).when(
        F.col("span") == "month", F.last_day(times.parse_day(F.concat("period", F.lit("-01"))))
    )
    # The catalogue is a fixed list of report categories.
    starts = F.broadcast(specs.select("category", "day_start_hour"))
    closed = F.date_add(last_day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("day_start_hour"))
    slices = newest.join(starts, "category").select(
        "category", "span", "period", (-F.col("fetch.newest_first")).alias("snapshot"),
        F.col("fetch.landed_at").alias("fetched_at"), closed.alias("closed_at"),
    )
    return slices.where((F.col("closed_at") <= as_of) & (F.col("fetched_at") < F.col("closed_at")))


def run_stale_slices(spark: SparkSession, data_dir: str, as_of="2024-04-20 08:15:00") -> DataFrame:
    """Report slices to fetch again."""
    return stale_slices(read_table(spark, data_dir, "report_files"), read_specs(spark, data_dir), as_of)


STALE_SLICES_SQL = (
    "WITH f AS (SELECT * FROM report_files WHERE landed_at <= TIMESTAMP '2024-04-20 08:15:00'), "
    "m AS (SELECT category, span, period, max(snapshot) AS snapshot FROM f GROUP BY ALL), "
    "n AS (SELECT category, span, period, snapshot, min(landed_at) AS fetched_at "
    "FROM f JOIN m USING (category, span, period, snapshot) GROUP BY ALL), "
    "c AS (SELECT n.*, CASE span WHEN 'day' THEN try_strptime(period, '%Y-%m-%d') + INTERVAL 1 DAY "
    "WHEN 'month' THEN try_strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH END "
    "+ to_hours(day_start_hour) AS closed_at FROM n JOIN category_specs USING (category)) "
    "SELECT category, span, period, snapshot, fetched_at, closed_at FROM c "
    "WHERE closed_at <= TIMESTAMP '2024-04-20 08:15:00' AND fetched_at < closed_at"
)
