"""Monthly takings kept as a table that each run brings up to date from newly landed reports.

Every report file is parsed once, in the first run after it landed, and summed up per slice
fetch, cinema and month. The sums stay. Which fetches count can change later: a newer one
replaces an older one or, if it fails its checks, removes its slice, and a month slice
displaces the month's day slices. So a run finds the months that new files can have changed
and adds those up again from the sums of the fetches that now count; other months stay as they are.

Each step replaces whole partitions, so a run that was stopped can be started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.reports import SETTLED_TABLES, SUM_TYPE, clean_cinema, settled_amount
from tallyloom.plans.loads import quarantine_table, stage_parts
from tallyloom.plans.sync import at_run, covered_once, routed_records
from tallyloom.plans.tables import CommitLog, PartitionedTable, touched_partitions
from tallyloom.session import run_dir
from tallyloom.sources import exports as E
from tallyloom.sources.landed import read_table
from tallyloom.sources.specs import read_specs

# Category -> (its cinema's column, its amount's column, the settlement's column).
TAKINGS = {
    "C01": ("影院名称", "支付金额", "ticket_amount"),
    "C02": ("影院名称", "支付金额", "concession_amount"),
    "C04": ("充值/续费影院名称", "充值金额", "topup_amount"),
    "C06": ("回兑影院名称", "券支付金额", "coupon_amount"),
}
AMOUNTS = [target for _, target in SETTLED_TABLES.values()]

FILES = (
    "category string, span string, period string, snapshot int, part_no int, file_id bigint, path string, "
    "valid boolean, status string, run string"
)
SUMS = (
    "category string, span string, period string, snapshot int, cinema string, month string, "
    f"amount {SUM_TYPE}, bad bigint, run string"
)


def _table(spark: SparkSession, root: str, name: str, fields: str, partition: str) -> PartitionedTable:
    return PartitionedTable(spark, root, name, [partition]).create(T.StructType.fromDDL(fields))


def settlement_table(spark: SparkSession, root: str) -> PartitionedTable:
    fields = ", ".join(f"{c} {SUM_TYPE}" for c in AMOUNTS)
    return _table(spark, root, "settlement", f"cinema string, {fields}, bad_amounts bigint, month string", "month")


def fetch_sums(parts: DataFrame, specs: DataFrame) -> DataFrame:
    """Amounts of the sound ones among the checked ``parts`` per slice fetch, cinema and month."""
    records = routed_records(E.timed_records(E.read_ragged_csv(parts.where("status = 'ok'"))), specs)
    # The catalogue is a fixed list of report categories.
    names = specs.select("category", F.col("columns").alias("names"))

    def cell(which: int) -> F.Column:
        wanted = reduce(lambda w, c: w.when(F.col("category") == c, TAKINGS[c][which]), TAKINGS, F)
        place = F.array_position("names", wanted).cast("int")
        return F.when(place > 0, F.get("cells", place - 1))

    lines = records.join(F.broadcast(names), "category").withColumns({"cinema": cell(0), "amount": cell(1)})
    amount = settled_amount("amount")
    lines = lines.select(
        *E.FETCH, clean_cinema("cinema").alias("cinema"), F.date_format("business_date", "yyyy-MM").alias("month"), amount.alias("amount")
    )
    return lines.groupBy(*E.FETCH, "cinema", "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("amount"), F.count_if(F.col("amount").isNull()).alias("bad")
    )


def _settled(sums: DataFrame, counted: DataFrame) -> DataFrame:
    # One row per slice fetch: bounded by categories times calendar periods.
    known = sums.join(F.broadcast(counted), E.FETCH, "left_semi")
    own = [F.sum(F.when(F.col("category") == c, F.col("amount"))) for c in TAKINGS]
    amounts = [F.coalesce(total, F.lit(0)).cast(SUM_TYPE).alias(TAKINGS[c][2]) for c, total in zip(TAKINGS, own)]
    return known.groupBy("cinema", "month").agg(*amounts, F.sum("bad").alias("bad_amounts"))


def settle_reports(spark: SparkSession, data_dir: str, run_date: dt.date, root: str) -> PartitionedTable:
    """Bring the settlement under ``root`` from where the last run left it to the morning of ``run_date``.

    Only files that landed since the last run are parsed. Files of slices whose newest fetch
    fails are listed in the quarantine table. A date that was settled before changes nothing;
    one before the last run is an error.
    """
    log, run = CommitLog(spark, f"{root}/_runs"), str(run_date)
    settlement, runs = settlement_table(spark, root), log.values("settled")
    if run in runs:
        return settlement
    if runs and run < runs[-1]:
        raise ValueError(f"reports were settled up to {runs[-1]} already, so {run} is too late")
    files = read_table(spark, data_dir, "report_files")
    files = files.where(F.col("category").isin(*TAKINGS) & (F.col("landed_at") <= at_run(run)))
    if runs:
        files = files.where(F.col("landed_at") > at_run(runs[-1]))

    specs = read_specs(spark, data_dir)
    parts = stage_parts(spark, files, specs)
    seen, sums = _table(spark, root, "seen_files", FILES, "run"), _table(spark, root, "fetch_sums", SUMS, "run")
    seen.replace_partitions(parts.withColumn("run", F.lit(run)), [(run,)])
    sums.replace_partitions(fetch_sums(parts, specs).withColumn("run", F.lit(run)), [(run,)])

    newest = E.newest_fetch(seen.read())
    verdicts = E.fetch_verdicts(newest)
    good = verdicts.where("slice_ok").select(*E.FETCH)
    fresh = touched_partitions(parts, E.SLICE)
    failed = verdicts.where("NOT slice_ok").select(*E.FETCH, F.col("reason").alias("slice_reason"))
    quarantined = newest.join(F.broadcast(failed), E.FETCH)
    quarantine = quarantine_table(spark, root)
    concerned = F.broadcast(parts.select(*E.SLICE).distinct())
    quarantine.replace_partitions(quarantined.join(concerned, E.SLICE, "left_semi"), fresh)

    # A new fetch concerns its slice, and other slices of its calendar month.
    changed = parts.select("category", F.substring("period", 1, 7).alias("calendar")).distinct()
    known = sums.read()
    concerned = known.withColumn("calendar", F.substring("period", 1, 7)).join(F.broadcast(changed), ["category", "calendar"], "left_semi")
    months = touched_partitions(concerned, ["month"])
    again = known.where(F.col("month").isin(sorted(m for m, in months)))
    settlement.replace_partitions(_settled(again, covered_once(good, good)), months)
    log.mark("settled", run)
    return settlement


def run_incremental_settlement(
    spark: SparkSession, data_dir: str, run_dates: Iterable[str] = ("2024-04-01", "2024-04-11", "2024-04-21")
) -> DataFrame:
    """What the settlement holds after each of several runs, one after the other."""
    root, out_dir = run_dir(spark, "settlement"), run_dir(spark, "settlement_content")
    schema = settlement_table(spark, root).schema
    for run_date in map(dt.date.fromisoformat, run_dates):
        # The next run changes the table, so what it holds now is written down.
        settle_reports(spark, data_dir, run_date, root).read().write.parquet(f"{out_dir}/run_date={run_date}")
    held = spark.read.schema(T.StructType([*schema, T.StructField("run_date", T.DateType())])).parquet(out_dir)
    return held.select("run_date", "cinema", "month", *AMOUNTS, "bad_amounts")
