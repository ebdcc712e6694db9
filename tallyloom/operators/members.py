"""What members do: visits made of purchases that lie close together, and how many are active."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.operators.reports import SETTLED_AMOUNT_TEXT, SUM_TYPE, covered_once, settled_amount
from tallyloom.session import run_dir
from tallyloom.sources.landed import load_current

VISIT_GAP_MINUTES = 30
SALES = {"ticket_lines": "售票", "concession_lines": "销售"}


def _is_member() -> F.Column:
    return F.col("member_id").isNotNull() & (F.col("member_id") != "")


def member_visits(tickets: DataFrame, concessions: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Purchases of one member, each less than ``gap_minutes`` after the one before, as one visit.

    Takes current records. Refunds and records without a member or a readable time are left
    out. Visits are first put together within each day and then across midnight, so a member
    number that many people use is spread over days.
    """
    none, one = F.lit(0), F.lit(1)
    sales = [
        records.where(_is_member() & (F.col("sale_type") == SALES[name]) & F.col("event_time").isNotNull()).select(
            "member_id", "event_time", (one if name == "ticket_lines" else none).alias("tickets"),
            (none if name == "ticket_lines" else one).alias("concessions"), F.coalesce(settled_amount("pay_amount"), none).alias("paid"),
        )
        for name, records in (("ticket_lines", tickets), ("concession_lines", concessions))
    ]

    figures = {"tickets": "bigint", "concessions": "bigint", "paid": SUM_TYPE}
    totals = [F.sum(c).cast(kind).alias(c) for c, kind in figures.items()]
    # Spark joins sessions that touch, so a session ends just before the gap does.
    session = F.session_window("event_time", f"{gap_minutes * 60_000_000 - 1} microseconds")
    within_day = sales[0].unionByName(sales[1]).groupBy("member_id", F.to_date("event_time").alias("day"), session).agg(
        F.min("event_time").alias("begin"), F.max("event_time").alias("end"), *totals
    )
    by_time = Window.partitionBy("member_id").orderBy("begin")
    goes_on = F.col("begin") < F.lag("end").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    parts = within_day.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    parts = parts.withColumn("visit", F.sum("begins").over(by_time))
    visits = parts.groupBy("member_id", "visit").agg(F.min("begin").alias("visit_start"), F.max("end").alias("visit_end"), *totals)
    return visits.select(
        "member_id", "visit_start", "visit_end", F.col("tickets").alias("ticket_records"),
        F.col("concessions").alias("concession_records"), F.col("paid").alias("amount"),
    )


def run_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    concessions = covered_once(load_current(spark, data_dir, "concession_lines"))
    return member_visits(load_current(spark, data_dir, "ticket_lines"), concessions)


_PAID = f"CASE WHEN regexp_matches(pay_amount, '{SETTLED_AMOUNT_TEXT}') THEN CAST(pay_amount AS DECIMAL(14,2)) ELSE 0 END"
_BOUGHT = "sale_type = '{}' AND event_time IS NOT NULL AND member_id <> ''"
MEMBER_VISITS_SQL = (
    f"WITH {duck.current_cte('tc', 'ticket_lines')}, {duck.timed('t', 'tc', 'sale_time')}, "
    f"{duck.current_cte('cc', 'concession_lines')}, {duck.timed('c', 'cc', 'sale_time')}, "
    f"b AS (SELECT member_id, event_time, 1 AS n, 0 AS m, {_PAID} AS paid FROM t WHERE {_BOUGHT.format('售票')} "
    f"UNION ALL SELECT member_id, event_time, 0, 1, {_PAID} FROM c WHERE {_BOUGHT.format('销售')} "
    "AND NOT (span = 'day' AND substr(period, 1, 7) IN (SELECT period FROM concession_lines WHERE span = 'month'))), "
    "g AS (SELECT *, CASE WHEN event_time < lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins "
    "FROM b WINDOW w AS (PARTITION BY member_id ORDER BY event_time)), "
    "v AS (SELECT *, sum(begins) OVER (PARTITION BY member_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM g) "
    "SELECT member_id, min(event_time) AS visit_start, max(event_time) AS visit_end, CAST(sum(n) AS BIGINT) AS ticket_records, "
    "CAST(sum(m) AS BIGINT) AS concession_records, CAST(sum(paid) AS DECIMAL(38,2)) AS amount FROM v GROUP BY member_id, visit"
)


# ---- active members ---------------------------------------------------------------------------

ACTIVE_TABLES = ("ticket_lines", "concession_lines", "card_topups", "coupon_redemptions")
ACTIVE_DAYS = (1, 7, 30)
# 2 ** 14 registers give a standard error of 0.8 %.
SKETCH_SIZE = 14


def daily_members(records: DataFrame) -> DataFrame:
    """``day`` and ``members``, a sketch of a few KB of the distinct members active that day."""
    active = records.where(_is_member()).groupBy(F.col("business_date").alias("day"))
    return active.agg(F.hll_sketch_agg("member_id", SKETCH_SIZE).alias("members"))


def active_members(daily: DataFrame, lengths=ACTIVE_DAYS) -> DataFrame:
    """Distinct members of the last so many days, for every day in ``daily``, from its sketches alone."""
    windows = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    reach = daily.select("day", "members", windows)
    ahead = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day")
    reach = reach.select("days", "members", ahead).join(F.broadcast(daily.select("day")), "day", "left_semi")
    return reach.groupBy("day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"))


def run_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary for each day and answer all windows from these."""
    tables = [load_current(spark, data_dir, name).select("member_id", "business_date") for name in ACTIVE_TABLES]
    path = run_dir(spark, "daily_members")
    daily_members(reduce(DataFrame.unionByName, tables)).write.parquet(path)
    return active_members(spark.read.parquet(path))
