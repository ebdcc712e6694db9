"""Loading raw reports into maintained tables, steered by the report catalogue.

Every category whose catalogue row has columns and a route gets a table with those columns.
The route decides whether its records form one target table or one per year or quarter;
target tables are partitions, and so are the slices in them. A new catalogue row is all that
a new category needs.

``sync_reports`` loads all that has landed. ``sync_day`` is the daily cycle on the same kind
of tables: it appends yesterday's slices, replaces the schedule ahead and keeps the tickets
current and within their horizon. Both stage new rows first and commit each category by
itself, so both are safe to repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.naming import quarter_table, year_table
from tallyloom.functions.times import slice_first_day
from tallyloom.plans.loads import quarantine_table, sound_records, stage_parts
from tallyloom.plans.tables import CommitLog, PartitionedTable, quote
from tallyloom.plans.tickets import expired_partitions
from tallyloom.plans.windows import schedule_window
from tallyloom.session import remove_run_dir, run_dir
from tallyloom.sources.exports import SLICE
from tallyloom.sources.landed import read_table
from tallyloom.sources.specs import CategorySpec, load_specs, read_specs

TICKETS, SCHEDULE = "C01", "C18"
RUN_TIME = "08:15:00"
HORIZON_DAYS = 14

RECORD_FIELDS = "snapshot int, part_no int, record_no int, event_time timestamp_ntz, business_date date"
SLICE_FIELDS = "target_table string, span string, period string"


def routed_records(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``business_date`` and ``target_table`` by each record's catalogue row."""
    # The catalogue is a fixed list of report categories.
    catalogue = F.broadcast(specs.select("category", "display_name", "route", "day_start_hour"))
    day = F.to_date(F.col("event_time") - F.make_dt_interval(hours=F.col("day_start_hour")))
    dated = records.join(catalogue, "category").withColumn("business_date", F.coalesce(day, slice_first_day()))
    name = F.col("display_name")
    target = (
        F.when(F.col("route") == "year", year_table(name, "business_date"))
        .when(F.col("route") == "quarter", quarter_table(name, "business_date"))
        .otherwise(name)
    )
    return dated.withColumn("target_table", target)


def covered_once(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """``records`` without day slices of months that were loaded as a month slice too."""
    months = loaded.where(F.col("span") == "month").select(
        F.col("category").alias("month_category"), F.col("period").alias("month_period")
    )
    repeated = (
        (F.col("span") == "day")
        & (F.col("category") == F.col("month_category"))
        & (F.substring("period", 1, 7) == F.col("month_period"))
    )
    return records.join(F.broadcast(months), repeated, "left_anti")


def report_table(spark: SparkSession, root: str, spec: CategorySpec, expires: bool = False) -> PartitionedTable:
    """The category's table, created if absent: its catalogue columns as text, a partition per slice.

    A table whose records expire also has partitions by business date, so that old days can be
    dropped as they are.
    """
    schema = T.StructType.fromDDL(RECORD_FIELDS)
    for column in spec.columns:
        schema = schema.add(column, T.StringType())
    schema = T.StructType(schema.fields + T.StructType.fromDDL(SLICE_FIELDS).fields)
    partitions = [*(["business_date"] if expires else []), "target_table", "span", "period"]
    return PartitionedTable(spark, root, f"report_{spec.category.lower()}", partitions).create(schema)


def commit_reports(
    spark: SparkSession, records: DataFrame, quarantined: DataFrame, specs: Iterable[CategorySpec],
    slices: Mapping[str, set[tuple[str, str]]], root: str, expiring: tuple[str, ...] = (),
) -> dict[str, PartitionedTable]:
    """Make ``slices``, (span, period) pairs by category, hold exactly their rows in ``records``.

    A slice's earlier rows go from whichever target tables they are in. The files of failed
    slices are kept in the quarantine table until a later fetch passes.
    """
    fetched = [(category, *s) for category, pairs in slices.items() for s in pairs]
    quarantine_table(spark, root).replace_partitions(quarantined, fetched)
    staged_path = run_dir(spark, "staging")
    records.write.partitionBy("category").parquet(staged_path)
    staged = spark.read.schema(records.schema).parquet(staged_path)

    def commit(spec: CategorySpec) -> PartitionedTable:
        table = report_table(spark, root, spec, spec.category in expiring)
        named = [F.get("cells", F.lit(i)).alias(column) for i, column in enumerate(spec.columns)]
        own = staged.where(F.col("category") == spec.category)
        rows = own.select(*T.StructType.fromDDL(RECORD_FIELDS).names, *named, *T.StructType.fromDDL(SLICE_FIELDS).names)
        table.replace_where(rows, lambda p: tuple(p[-2:]) in slices[spec.category], staged=True)
        return table

    concerned = [s for s in specs if slices.get(s.category)]
    with ThreadPoolExecutor(max_workers=max(1, len(concerned))) as pool:
        tables = dict(zip([s.category for s in concerned], pool.map(commit, concerned)))
    remove_run_dir(spark, staged_path)
    return tables


def _routed_specs(spark: SparkSession, data_dir: str) -> list[CategorySpec]:
    return [s for s in load_specs(spark, data_dir).values() if s.routed]


# ---- everything that has landed ---------------------------------------------------------

def sync_reports(
    spark: SparkSession, data_dir: str, root: str, categories: Iterable[str] | None = None
) -> dict[str, PartitionedTable]:
    """Load the newest fetch of every slice into the tables under ``root``; returns them by category.

    All routed categories are loaded, or those of them that ``categories`` names.

    A day slice is left out if its month was loaded as a whole, and goes from the table if an
    earlier run had loaded it.
    """
    routed = [s for s in _routed_specs(spark, data_dir) if categories is None or s.category in categories]
    files = read_table(spark, data_dir, "report_files").where(F.col("category").isin([s.category for s in routed]))
    specs = read_specs(spark, data_dir)
    parts = stage_parts(spark, files, specs)
    records, loaded, quarantined = sound_records(parts)
    slices: dict[str, set] = {}
    # One row per slice: bounded by categories times calendar periods.
    for category, span, period in parts.select(*SLICE).distinct().collect():
        slices.setdefault(category, set()).add((span, period))
    rows = routed_records(covered_once(records, loaded), specs)
    return commit_reports(spark, rows, quarantined, routed, slices, root)


def run_sync_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded record with its target table and its cells by column name."""
    tables = sync_reports(spark, data_dir, run_dir(spark, "sync_reports"))
    columns = {s.category: s.columns for s in _routed_specs(spark, data_dir)}
    empty = spark.createDataFrame(
        [], "target_table string, category string, span string, period string, snapshot int, part_no int, "
        "record_no int, business_date date, fields map<string,string>"
    )
    frames = [
        table.read().select(
            "target_table", F.lit(category).alias("category"), "span", "period", "snapshot", "part_no", "record_no",
            "business_date",
            F.map_from_arrays(
                F.array(*[F.lit(c) for c in columns[category]]), F.array(*[F.col(quote(c)) for c in columns[category]])
            ).alias("fields"),
        )
        for category, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames) if frames else empty


# ---- the daily cycle ------------------------------------------------------------------------

def at_run(run_date: dt.date | str) -> Column:
    return F.lit(f"{run_date} {RUN_TIME}").cast("timestamp_ntz")


def sync_day(spark: SparkSession, data_dir: str, run_date: dt.date, root: str) -> dict[str, PartitionedTable]:
    """Bring the tables under ``root`` from where the last run left them to the morning of ``run_date``.

    Only files landed by then are seen, and only day slices. Yesterday's slice of most
    categories is added and not looked at again. The schedule is replaced from yesterday to 29
    days ahead, also where nothing is left. Tickets take every slice that had a new file since the
    last run, and those before the horizon expire. Returns all tables by category.
    """
    routed = _routed_specs(spark, data_dir)
    specs = read_specs(spark, data_dir)
    files = read_table(spark, data_dir, "report_files").where((F.col("span") == "day") & (F.col("landed_at") <= at_run(run_date)))

    log = CommitLog(spark, f"{root}/_runs")
    fresh = files.where(F.col("category") == TICKETS)
    if runs := log.values("synced"):
        fresh = fresh.where(F.col("landed_at") > at_run(runs[-1]))
    periods = {s.category: {str(run_date - dt.timedelta(days=1))} for s in routed}
    periods[SCHEDULE] = set(schedule_window(run_date))
    periods[TICKETS] = {r["period"] for r in fresh.select("period").distinct().collect()}

    wanted = [(F.col("category") == c) & F.col("period").isin(sorted(p)) for c, p in periods.items() if p]
    parts = stage_parts(spark, files.where(reduce(lambda a, b: a | b, wanted)), specs)
    records, _, quarantined = sound_records(parts)
    oldest = run_date - dt.timedelta(days=HORIZON_DAYS)
    rows = routed_records(records, specs).where((F.col("category") != TICKETS) | (F.col("business_date") >= F.lit(oldest)))
    slices = {c: {("day", period) for period in p} for c, p in periods.items()}
    commit_reports(spark, rows, quarantined, routed, slices, root, expiring=(TICKETS,))

    tables = {s.category: report_table(spark, root, s, s.category == TICKETS) for s in routed}
    if TICKETS in tables:
        tables[TICKETS].drop_partitions(expired_partitions(tables[TICKETS], run_date, HORIZON_DAYS))
    log.mark("synced", str(run_date))
    return tables


def run_sync_days(
    spark: SparkSession, data_dir: str, run_dates: Iterable[str] = ("2024-04-18", "2024-04-19", "2024-04-20")
) -> DataFrame:
    """What all tables hold after each of several daily runs, one after the other."""
    root, out_dir = run_dir(spark, "sync_days"), run_dir(spark, "sync_days_content")
    columns = "target_table string, category string, period string, snapshot int, part_no int, record_no int, event_time timestamp_ntz"
    for run_date in map(dt.date.fromisoformat, run_dates):
        tables = sync_day(spark, data_dir, run_date, root)
        frames = [t.read().withColumn("category", F.lit(c)) for c, t in tables.items()]
        content = [f.select(*T.StructType.fromDDL(columns).names) for f in frames]
        # The next run changes the tables, so what they hold now is written down.
        reduce(DataFrame.unionByName, content).write.parquet(f"{out_dir}/run_date={run_date}")
    held = spark.read.schema(f"{columns}, run_date date").parquet(out_dir)
    return held.select("run_date", *T.StructType.fromDDL(columns).names)
