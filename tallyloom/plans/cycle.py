"""The daily cycle: yesterday's appends, the schedule refresh, then ticket retention.

Each step commits on its own, in order, so a failure in a later step leaves the
earlier steps' tables committed and the step can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.backfill import append_yesterday
from tallyloom.plans.tables import PartitionedTable
from tallyloom.plans.tickets import TICKETS, apply_retention, tag
from tallyloom.plans.windows import refresh_schedule, schedule_window
from tallyloom.session import run_dir
from tallyloom.sources.landed import current_records, first_fetch_records, load_current, read_landed

DAILY_APPENDS = ("concession_lines", "card_topups", "coupon_redemptions", "stock_moves")


def _filled(table: PartitionedTable, rows: DataFrame) -> PartitionedTable:
    if not table.create(rows.schema).partition_values():
        table.append(rows)
    return table


def daily_cycle(spark: SparkSession, data_dir: str, as_of, root: str, horizon_days: int = 14) -> dict:
    """Run the three daily steps against the tables under ``root``; returns the tables.

    Each day goes on from what the day before left. The schedule and ticket tables are
    filled from the landed data only if they hold nothing yet.
    """
    appended = append_yesterday(spark, data_dir, as_of, root, DAILY_APPENDS)

    landed = read_landed(spark, data_dir, "screenings")
    window = schedule_window(as_of)
    first_fetch = tag(first_fetch_records(landed), "stored")
    schedule = _filled(PartitionedTable(spark, root, "schedule", ["period"]), first_fetch)
    refresh_schedule(schedule, tag(current_records(landed.where(F.col("period").isin(*window))), "fresh"), as_of)

    rows = tag(load_current(spark, data_dir, TICKETS), "stored")
    tickets = _filled(PartitionedTable(spark, root, "tickets", ["business_date"]), rows)
    apply_retention(tickets, as_of, horizon_days)
    return {"append_yesterday": appended, "refresh_schedule": schedule, "apply_retention": tickets}


def run_daily_cycle(spark: SparkSession, data_dir: str, as_of="2024-04-20") -> DataFrame:
    """Row counts per step and target table after one daily cycle."""
    tables = daily_cycle(spark, data_dir, as_of, run_dir(spark, "daily_cycle"))
    frames = [
        t.read().groupBy("target_table").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("append_yesterday").alias("step"), F.lit(source).alias("source"), "target_table", "rows"
        )
        for source, t in tables["append_yesterday"].items()
    ]
    frames.append(
        tables["refresh_schedule"].read().groupBy("origin").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("refresh_schedule").alias("step"), F.lit("screenings").alias("source"),
            F.concat(F.lit("schedule "), F.col("origin")).alias("target_table"), "rows",
        )
    )
    frames.append(
        tables["apply_retention"].read().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("apply_retention").alias("step"), F.lit(TICKETS).alias("source"),
            F.lit("tickets").alias("target_table"), "rows",
        )
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
