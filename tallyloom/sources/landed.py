"""Landed export tables: one row per export record, every cell as text.

Each landed table carries the record's *position*: ``span`` (``day`` or ``month``),
``period`` (``yyyy-MM-dd`` or ``yyyy-MM``), ``snapshot`` (fetch number of the slice),
``part_no`` (export file within the fetch) and ``row_no`` (record within the file).
Screenings have no ``span`` (always a day) and add ``fetched_on``.

Rows that share a position are one record landed twice; they count once. The
*current* records of a slice are those of its highest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import times

POSITION = ("span", "period", "snapshot", "part_no", "row_no")
SLICE = ("span", "period")


@dataclass(frozen=True)
class LandedTable:
    """How one landed table maps onto its report category."""

    name: str
    category: str
    time_column: str
    accuracy: str = "seconds"
    day_start_hour: int = 0
    has_span: bool = True


LANDED_TABLES = {
    t.name: t
    for t in (
        LandedTable("ticket_lines", "C01", "sale_time", day_start_hour=6),
        LandedTable("concession_lines", "C02", "sale_time"),
        LandedTable("card_topups", "C04", "topup_time"),
        LandedTable("coupon_redemptions", "C06", "redeem_time"),
        LandedTable("stock_moves", "C07", "move_time"),
        LandedTable("screenings", "C18", "show_date", accuracy="day", has_span=False),
    )
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with a uniform position: screenings get ``span = 'day'``."""
    df = read_table(spark, data_dir, name)
    if not LANDED_TABLES[name].has_span:
        df = df.withColumn("span", F.lit("day"))
    return df


def distinct_records(df: DataFrame, position=POSITION) -> DataFrame:
    """One row per position: copies of a re-landed file count once.

    ``dropDuplicates`` hashes the whole position, so the shuffle spreads evenly even
    when one slice holds most rows, and it pre-aggregates map-side.
    """
    return df.dropDuplicates(list(position))


def latest_snapshots(df: DataFrame, slice_cols=SLICE) -> DataFrame:
    """Highest snapshot landed for each slice; one small row per slice."""
    return df.groupBy(*slice_cols).agg(F.max("snapshot").alias("snapshot"))


def first_fetch_records(df: DataFrame, slice_cols=SLICE, position=POSITION) -> DataFrame:
    """Records of each slice's lowest snapshot (what its first fetch delivered)."""
    first = df.groupBy(*slice_cols).agg(F.min("snapshot").alias("snapshot"))
    keep = df.join(F.broadcast(first), [*slice_cols, "snapshot"], "left_semi")
    return distinct_records(keep, position)


def _newest(df: DataFrame, slice_cols=SLICE) -> DataFrame:
    """Rows of each slice's highest snapshot, copies included.

    The maximum is a map-side-combined aggregate with one row per slice, and the calendar
    bounds the number of slices, so it joins back as a broadcast.
    """
    latest = latest_snapshots(df, slice_cols)
    return df.join(F.broadcast(latest), [*slice_cols, "snapshot"], "left_semi")


def current_records(df: DataFrame, slice_cols=SLICE, position=POSITION) -> DataFrame:
    """Records of each slice's highest snapshot, copies counted once."""
    return distinct_records(_newest(df, slice_cols), position)


def with_event_time(df: DataFrame, spec: LandedTable, name: str = "event_time") -> DataFrame:
    return df.withColumn(name, times.parse_event_time(spec.time_column, spec.accuracy))


def with_business_date(
    df: DataFrame, spec: LandedTable, event_time: str = "event_time", name: str = "business_date"
) -> DataFrame:
    first = times.slice_first_day("span", "period")
    return df.withColumn(name, times.business_date(event_time, first, spec.day_start_hour))


def _timed(df: DataFrame, spec: LandedTable, keep: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """One row per position with event time and business date, of the rows that ``keep`` selects.

    Copies are equal in all columns, so selecting first gives the same rows and leaves fewer
    to shuffle.
    """
    df = with_business_date(with_event_time(df, spec), spec)
    return distinct_records(keep(df) if keep else df)


def load_current(
    spark: SparkSession, data_dir: str, name: str, where=None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Current records of a landed table with ``event_time`` and ``business_date``.

    ``where`` is applied to the raw rows before the snapshot choice, so a filter on
    ``span``/``period`` prunes whole slices at the scan. ``keep`` selects among the current
    rows, by time for example.
    """
    df = read_landed(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    return _timed(_newest(df), LANDED_TABLES[name], keep)


def load_records(
    spark: SparkSession, data_dir: str, name: str, where=None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """All records (every snapshot) of a landed table, copies counted once."""
    df = read_landed(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    return _timed(df, LANDED_TABLES[name], keep)
