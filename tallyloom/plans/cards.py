"""What cinemas owe the holders of their stored-value cards, from the raw card reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.reports import SUM_TYPE, clean_cinema, settled_amount
from tallyloom.plans.sync import sync_reports
from tallyloom.plans.tables import quote
from tallyloom.session import run_dir

# Category -> (its cinema's column, its amount's column, the report's column).
CARD_REPORTS = {
    "C03": ("发卡影院名称", "开卡金额", "issued"),
    "C04": ("充值/续费影院名称", "充值金额", "topped_up"),
    "C05": ("消费影院名称", "卡消费金额", "spent"),
}


def card_liability(reports: dict[str, DataFrame]) -> DataFrame:
    """Money put on cards and spent from them per cinema and month, and what is ``owed`` by then.

    ``reports`` are the loaded records by category. Amounts that can't be read add nothing to
    their sum and one to ``bad_amounts``.
    """
    names = [name for _, _, name in CARD_REPORTS.values()]
    lines = []
    for category, records in reports.items():
        cinema, column, own = CARD_REPORTS[category]
        amount = settled_amount(quote(column))
        lines.append(records.select(
            clean_cinema(quote(cinema)).alias("cinema"), F.date_format("business_date", "yyyy-MM").alias("month"),
            *[(amount if name == own else F.lit(None).cast("decimal(14,2)")).alias(name) for name in names],
            amount.isNull().cast("int").alias("bad"),
        ))
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(SUM_TYPE).alias(name) for name in names]
    months = reduce(DataFrame.unionByName, lines).groupBy("cinema", "month").agg(*sums, F.sum("bad").alias("bad_amounts"))
    # One row for each cinema and month from here on.
    so_far = Window.partitionBy("cinema").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = F.sum(F.expr("issued + topped_up - spent")).over(so_far).cast(SUM_TYPE)
    return months.select("cinema", "month", *names, owed.alias("owed"), "bad_amounts")


def run_card_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card reports into their tables, failed slices into the quarantine, and report on them."""
    tables = sync_reports(spark, data_dir, run_dir(spark, "card_liability"), CARD_REPORTS)
    if not tables:
        amounts = ", ".join(f"{name} {SUM_TYPE}" for name in ("issued", "topped_up", "spent", "owed"))
        return spark.createDataFrame([], f"cinema string, month string, {amounts}, bad_amounts bigint")
    return card_liability({category: table.read() for category, table in tables.items()})
