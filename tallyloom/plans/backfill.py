"""Slice loads into routed tables: daily appends, backfills and the schedule look-ahead.

Routed tables hold one category each, partitioned by ``target_table`` (the year or
quarter table a row belongs to, named by the row's own business date) and by slice
(``span``, ``period``). Loading a slice replaces that slice in every target table it
landed in before and lands in now, so reruns never append a slice twice and a
restarted backfill can skip the slices it already committed.

Coverage of a date range follows the vendor's export convention: days of an earlier
month than the run date come from that month's slice when one was landed, all other
days from their day slices, so every day is covered exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.functions.naming import routed_table, sql_quarter_table, sql_year_table
from tallyloom.operators.ordering import number_within
from tallyloom.plans.tables import CommitLog, PartitionedTable, partition_key
from tallyloom.session import remove_run_dir, run_dir
from tallyloom.sources.landed import (
    LANDED_TABLES,
    current_records,
    load_current,
    read_landed,
    with_business_date,
    with_event_time,
)
from tallyloom.sources.specs import load_specs

ROUTED_PARTITIONS = ["target_table", "span", "period"]
SLICE = ["span", "period"]


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def covering_slices(landed: DataFrame, first, last, as_of) -> DataFrame:
    """The (span, period) slices covering each day from ``first`` to ``last`` once.

    A day of a month earlier than ``as_of``'s month comes from that month's slice when
    one was landed; every other day from its day slice. One row per slice: bounded
    by the days of the range.
    """
    first, last, as_of = _date(first), _date(last), _date(as_of)
    spark = landed.sparkSession
    if first > last:
        return spark.createDataFrame([], "span string, period string")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    ).withColumn("month", F.date_format("day", "yyyy-MM"))
    months = landed.where(F.col("span") == "month").select(F.col("period").alias("month")).distinct()
    marked = days.join(F.broadcast(months.withColumn("landed", F.lit(True))), "month", "left")
    use_month = F.coalesce(F.col("landed"), F.lit(False)) & (F.col("month") < F.lit(as_of.strftime("%Y-%m")))
    return marked.select(
        F.when(use_month, "month").otherwise("day").alias("span"),
        F.when(use_month, F.col("month")).otherwise(F.date_format("day", "yyyy-MM-dd")).alias("period"),
    ).distinct()


def day_slices(spark: SparkSession, first, last) -> DataFrame:
    """Day slices ``first`` to ``last`` (empty when ``first > last``)."""
    first, last = _date(first), _date(last)
    n = (last - first).days + 1
    rows = [("day", (first + dt.timedelta(days=i)).isoformat()) for i in range(max(n, 0))]
    return spark.createDataFrame(rows, "span string, period string")


def slice_records(spark: SparkSession, data_dir: str, table: str, slices: DataFrame) -> DataFrame:
    """Current records of the requested slices, with event time and business date.

    The list has one row per requested slice. Its periods also go into the scan as literals,
    so that files and row groups of other periods aren't read.
    """
    spec = LANDED_TABLES[table]
    periods = sorted({r["period"] for r in slices.select("period").distinct().collect()})
    landed = read_landed(spark, data_dir, table).where(F.col("period").isin(periods))
    landed = landed.join(F.broadcast(slices), SLICE, "left_semi")
    records = current_records(landed)
    return with_business_date(with_event_time(records, spec), spec)


def routed(records: DataFrame, display_name: str, route: str | None) -> DataFrame:
    return records.withColumn("target_table", routed_table(display_name, route, "business_date"))


def routed_table_for(spark: SparkSession, root: str, source: str, schema) -> PartitionedTable:
    return PartitionedTable(spark, root, source, ROUTED_PARTITIONS).create(schema)


def commit_slices(
    table: PartitionedTable, rows: DataFrame, slices: Sequence[tuple[str, str]], staged: bool = False,
    present: set[tuple] | None = None,
) -> None:
    """Replace the given slices in every target table of ``table``.

    A month slice also replaces the day slices of its month, which an earlier run may have
    loaded while the month was still open.
    """
    wanted = {(str(s), str(p)) for s, p in slices}

    def superseded(values: tuple) -> bool:
        _, span, period = values
        return (span, period) in wanted or (span == "day" and ("month", period[:7]) in wanted)

    table.replace_where(rows, superseded, staged, present)


def load_routed(
    spark: SparkSession, data_dir: str, table: str, slices: DataFrame, root: str,
    display_name: str, route: str | None, per_slice: bool = False,
) -> PartitionedTable:
    """Load the requested slices of ``table`` into its routed table under ``root``.

    With ``per_slice`` every slice is its own commit, recorded in a commit log next to
    the table; a restarted run skips the slices already committed.
    """
    def records(wanted: DataFrame) -> DataFrame:
        return routed(slice_records(spark, data_dir, table, wanted), display_name, route)

    rows = records(slices)
    target = routed_table_for(spark, root, table, rows.schema)
    # One row per requested slice: bounded by the calendar range asked for.
    requested = [(r["span"], r["period"]) for r in slices.orderBy("period", "span").collect()]
    if not per_slice:
        commit_slices(target, rows, requested)
        return target
    log = CommitLog(spark, f"{root}/_committed/{table}")
    todo = [(s, p) for s, p in requested if not log.done(s, p)]
    if not todo:
        return target
    rows = records(spark.createDataFrame(todo, "span string, period string"))
    # Parse the remaining slices once; each commit then reads one slice of the staged copy.
    staged_path = run_dir(spark, "staging")
    rows.write.partitionBy("span", "period").parquet(staged_path)
    staged = spark.read.schema(rows.schema).parquet(staged_path)
    # One row per (target table, slice) pair: bounded by the slices requested.
    pairs = staged.select(*ROUTED_PARTITIONS).distinct().collect()
    for span, period in todo:
        one = staged.where((F.col("span") == span) & (F.col("period") == period))
        present = {partition_key(r) for r in pairs if (r["span"], r["period"]) == (span, period)}
        commit_slices(target, one, [(span, period)], staged=True, present=present)
        log.mark(span, period)
    remove_run_dir(spark, staged_path)
    return target


# ---- jobs ----------------------------------------------------------------------------------

def per_table(tables: Sequence[str], load: Callable[[str], PartitionedTable]) -> dict[str, PartitionedTable]:
    """Run independent per-table loads as concurrent Spark jobs; each commits on its own."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {t: pool.submit(load, t) for t in tables}
        return {t: f.result() for t, f in futures.items()}


ROUTED_OUTPUT = ["source", "target_table", "span", "period", "snapshot", "part_no", "row_no", "time_text", "event_time"]


def _routed_output(table: PartitionedTable, source: str) -> DataFrame:
    spec = LANDED_TABLES[source]
    df = table.read().withColumn("source", F.lit(source)).withColumn("time_text", F.col(spec.time_column))
    return df.select(*ROUTED_OUTPUT)


def append_yesterday(
    spark: SparkSession, data_dir: str, as_of, root: str,
    tables: Sequence[str] = ("concession_lines", "card_topups", "coupon_redemptions", "stock_moves"),
) -> dict[str, PartitionedTable]:
    """Load yesterday's day slice of each table into its year or quarter tables."""
    yesterday = (_date(as_of) - dt.timedelta(days=1)).isoformat()
    specs = load_specs(spark, data_dir)

    def load(source: str) -> PartitionedTable:
        spec = specs[LANDED_TABLES[source].category]
        slices = day_slices(spark, yesterday, yesterday)
        return load_routed(spark, data_dir, source, slices, root, spec.display_name, spec.route)

    return per_table(tables, load)


def run_append_yesterday(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    root = run_dir(spark, "append_yesterday")
    loaded = append_yesterday(spark, data_dir, as_of, root)
    frames = [_routed_output(t, s) for s, t in loaded.items()]
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


BACKFILL_TABLES = ("ticket_lines", "concession_lines", "card_topups", "screenings", "stock_moves")


def backfill_all(
    spark: SparkSession, data_dir: str, as_of, root: str,
    tables: Sequence[str] = BACKFILL_TABLES, ticket_days: int = 14,
) -> dict[str, PartitionedTable]:
    """First full load: recent ticket days, year to date of everything else, routed."""
    as_of = _date(as_of)
    yesterday = as_of - dt.timedelta(days=1)
    specs = load_specs(spark, data_dir)

    def load(source: str) -> PartitionedTable:
        spec = specs[LANDED_TABLES[source].category]
        if source == "ticket_lines":
            slices = day_slices(spark, as_of - dt.timedelta(days=ticket_days), yesterday)
            route = None
        else:
            landed = read_landed(spark, data_dir, source)
            slices = covering_slices(landed, as_of.replace(month=1, day=1), yesterday, as_of)
            route = spec.route
        return load_routed(spark, data_dir, source, slices, root, spec.display_name, route)

    return per_table(tables, load)


def run_backfill_all(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    root = run_dir(spark, "backfill_all")
    loaded = backfill_all(spark, data_dir, as_of, root)
    return _union([_routed_output(t, s) for s, t in loaded.items()])


def load_year_to_date(
    spark: SparkSession, data_dir: str, as_of, root: str, table: str = "concession_lines",
    per_slice: bool = False,
) -> PartitionedTable | None:
    """Load 1 January to yesterday into the year tables; empty on 1 January."""
    as_of = _date(as_of)
    spec = load_specs(spark, data_dir)[LANDED_TABLES[table].category]
    landed = read_landed(spark, data_dir, table)
    slices = covering_slices(landed, as_of.replace(month=1, day=1), as_of - dt.timedelta(days=1), as_of)
    return load_routed(spark, data_dir, table, slices, root, spec.display_name, "year", per_slice)


YTD_COLUMNS = ["target_table", "order_no", "sale_time", "span", "period", "snapshot", "part_no", "row_no", "event_time"]


def run_load_year_to_date(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    table = load_year_to_date(spark, data_dir, as_of, run_dir(spark, "load_year_to_date"))
    return table.read().select(*YTD_COLUMNS)


def run_resume_backfill(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    """A backfill that commits slice by slice, so that a stopped run can go on where it was."""
    table = load_year_to_date(spark, data_dir, as_of, run_dir(spark, "resume_backfill"), per_slice=True)
    return table.read().select(*YTD_COLUMNS)


def load_recent_days(spark: SparkSession, data_dir: str, as_of, root: str, n: int = 14) -> PartitionedTable:
    """Load the ticket day slices of the ``n`` days before ``as_of`` into the ticket table."""
    if n <= 0:
        raise ValueError(f"n must be positive, not {n}")
    as_of = _date(as_of)
    spec = load_specs(spark, data_dir)["C01"]
    slices = day_slices(spark, as_of - dt.timedelta(days=n), as_of - dt.timedelta(days=1))
    return load_routed(spark, data_dir, "ticket_lines", slices, root, spec.display_name, None)


def run_load_recent_days(spark: SparkSession, data_dir: str, as_of="2024-04-20", n: int = 14) -> DataFrame:
    table = load_recent_days(spark, data_dir, as_of, run_dir(spark, "load_recent_days"), n)
    return table.read().select("ticket_no", "sale_time", "span", "period", "snapshot", "part_no", "row_no", "event_time")


def load_future_schedule(spark: SparkSession, data_dir: str, as_of, root: str, n: int = 30) -> PartitionedTable:
    """Load the newest fetch of the show dates ``as_of`` to ``as_of + n - 1``.

    The target year table is named by the show date (the slice's period).
    """
    if n <= 0:
        raise ValueError(f"n must be positive, not {n}")
    as_of = _date(as_of)
    spec = load_specs(spark, data_dir)["C18"]
    slices = day_slices(spark, as_of, as_of + dt.timedelta(days=n - 1))
    rows = slice_records(spark, data_dir, "screenings", slices)
    rows = rows.withColumn("target_table", routed_table(spec.display_name, "year", F.to_date("period")))
    rows = number_within(
        rows, ["period"],
        [F.col("event_time").asc_nulls_first(), F.col("show_time").asc_nulls_first(),
         F.col("part_no").asc(), F.col("row_no").asc()],
        "day_pos",
    )
    rows = rows.withColumn("day_pos", F.col("day_pos").cast("int"))
    target = routed_table_for(spark, root, "screenings", rows.schema)
    requested = [(r["span"], r["period"]) for r in slices.collect()]
    commit_slices(target, rows, requested)
    return target


def run_load_future_schedule(spark: SparkSession, data_dir: str, as_of="2024-04-20", n: int = 30) -> DataFrame:
    table = load_future_schedule(spark, data_dir, as_of, run_dir(spark, "load_future_schedule"), n)
    return table.read().select(
        "target_table", "show_no", "period", "snapshot", "part_no", "row_no", "show_date", "show_time", "day_pos"
    )


def backfill_by_quarter(spark: SparkSession, data_dir: str, as_of, root: str, table: str = "stock_moves") -> PartitionedTable | None:
    """Year to date (by business date) into one table per quarter; nothing when empty."""
    as_of = _date(as_of)
    spec = load_specs(spark, data_dir)[LANDED_TABLES[table].category]
    first, last = as_of.replace(month=1, day=1), as_of - dt.timedelta(days=1)
    in_year = F.col("business_date").between(F.lit(first), F.lit(last))
    rows = load_current(spark, data_dir, table, keep=lambda df: df.where(in_year))
    rows = routed(rows, spec.display_name, "quarter")
    target = routed_table_for(spark, root, table, rows.schema)
    # The run rebuilds the year, so partitions that its rows no longer reach end empty.
    quarters = {f"{spec.display_name} Q{q} {as_of.year}" for q in range(1, 5)}
    target.replace_where(rows, lambda values: values[0] in quarters)
    return target


def run_backfill_by_quarter(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    table = backfill_by_quarter(spark, data_dir, as_of, run_dir(spark, "backfill_by_quarter"))
    return table.read().select(
        "target_table", "cinema_code", "goods_code", "move_time", "period", "snapshot", "part_no", "row_no", "business_date"
    )


# ---- reference SQL -------------------------------------------------------------------------

def _routed_sql(table: str, slices_cte: str, display: str, route: str | None) -> str:
    spec = LANDED_TABLES[table]
    target = {
        "year": sql_year_table(display, "business_date"),
        "quarter": sql_quarter_table(display, "business_date"),
        None: f"'{display}'",
    }[route]
    return (
        f"(WITH {slices_cte}, {duck.slice_current_cte('c', table, 'sl')}, "
        f"{duck.timed('t', 'c', spec.time_column, spec.accuracy, spec.day_start_hour)} "
        f"SELECT '{table}' AS source, {target} AS target_table, span, period, snapshot, part_no, row_no, "
        f"{spec.time_column} AS time_text, event_time FROM t)"
    )


def _day_slices_sql(first: str, last: str) -> str:
    return (
        "sl AS (SELECT 'day' AS span, strftime(x, '%Y-%m-%d') AS period FROM "
        f"range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))"
    )


def _coverage_sql(table: str) -> str:
    return duck.coverage_cte("sl", table, "2024-01-01", "2024-04-19", "2024-04")


APPEND_YESTERDAY_SQL = " UNION ALL ".join([
    _routed_sql("concession_lines", _day_slices_sql("2024-04-19", "2024-04-19"), "卖品销售明细", "year"),
    _routed_sql("card_topups", _day_slices_sql("2024-04-19", "2024-04-19"), "会员卡充值明细", "year"),
    _routed_sql("coupon_redemptions", _day_slices_sql("2024-04-19", "2024-04-19"), "优惠卷兑换明细", "quarter"),
    _routed_sql("stock_moves", _day_slices_sql("2024-04-19", "2024-04-19"), "货品进销存汇明细", "quarter"),
])

BACKFILL_ALL_SQL = " UNION ALL ".join([
    _routed_sql("ticket_lines", _day_slices_sql("2024-04-06", "2024-04-19"), "影票销售明细", None),
    _routed_sql("concession_lines", _coverage_sql("concession_lines"), "卖品销售明细", "year"),
    _routed_sql("card_topups", _coverage_sql("card_topups"), "会员卡充值明细", "year"),
    _routed_sql("screenings", _coverage_sql("screenings"), "场次放映明细", "year"),
    _routed_sql("stock_moves", _coverage_sql("stock_moves"), "货品进销存汇明细", "quarter"),
])

LOAD_YEAR_TO_DATE_SQL = (
    "SELECT target_table, order_no, sale_time, span, period, snapshot, part_no, row_no, event_time FROM ("
    + _routed_sql("concession_lines", _coverage_sql("concession_lines"), "卖品销售明细", "year").replace(
        "time_text, event_time FROM t)", "time_text, event_time, order_no, sale_time FROM t)"
    )
    + ")"
)

LOAD_RECENT_DAYS_SQL = (
    "SELECT ticket_no, sale_time, span, period, snapshot, part_no, row_no, event_time FROM ("
    + _routed_sql("ticket_lines", _day_slices_sql("2024-04-06", "2024-04-19"), "影票销售明细", None).replace(
        "time_text, event_time FROM t)", "time_text, event_time, ticket_no, sale_time FROM t)"
    )
    + ")"
)


def _future_schedule_sql() -> str:
    return (
        f"WITH {_day_slices_sql('2024-04-20', '2024-05-19')}, {duck.slice_current_cte('c', 'screenings', 'sl')}, "
        f"{duck.timed('t', 'c', 'show_date', 'day')} "
        "SELECT '场次放映明细 ' || CAST(year(CAST(period AS DATE)) AS VARCHAR) AS target_table, show_no, period, snapshot, "
        "part_no, row_no, show_date, show_time, CAST(row_number() OVER (PARTITION BY period ORDER BY event_time ASC NULLS FIRST, "
        "show_time ASC NULLS FIRST, part_no, row_no) AS INTEGER) AS day_pos FROM t"
    )


LOAD_FUTURE_SCHEDULE_SQL = _future_schedule_sql()


def _backfill_by_quarter_sql() -> str:
    return (
        f"WITH {duck.current_cte('c', 'stock_moves')}, {duck.timed('t', 'c', 'move_time')} "
        f"SELECT {sql_quarter_table('货品进销存汇明细', 'business_date')} AS target_table, cinema_code, goods_code, move_time, "
        "period, snapshot, part_no, row_no, business_date FROM t "
        "WHERE business_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-19'"
    )


BACKFILL_BY_QUARTER_SQL = _backfill_by_quarter_sql()
