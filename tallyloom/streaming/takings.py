"""Takings per cinema and hour, kept up to date while ticket slices arrive.

A later fetch replaces its slice, also with fewer tickets, so what a stream has once added up
must be taken back. Sums are therefore kept per slice: a batch merges its records into those
of the slices it touches and replaces these slices' sums. The takings of an hour are what all
slices have for it.

A ticket is late by its slice's first day, not by what the stream has seen so far. So it does
not matter how the stream is cut into batches. Late tickets are counted apart and listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions import times
from tallyloom.operators.reports import SUM_TYPE, clean_cinema, settled_amount, settled_count
from tallyloom.plans.tables import PartitionedTable, partition_filter, touched_partitions
from tallyloom.sources.landed import POSITION, SLICE, current_records
from tallyloom.streaming.streams import file_stream, run_batches

LATE_AFTER_HOURS = 48

LINE_FIELDS = (
    "snapshot int, part_no int, row_no int, ticket_no string, cinema string, event_time timestamp_ntz, tickets int, "
    "amount decimal(14,2), late boolean, span string, period string"
)
SUM_FIELDS = f"cinema string, hour timestamp_ntz, late boolean, tickets bigint, amount {SUM_TYPE}, span string, period string"


def ticket_lines(tickets: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """What takings need of ticket records: figures that can't be read are 0, times null and never late."""
    event_time = times.parse_seconds("sale_time")
    oldest = times.slice_first_day().cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(late_after_hours))
    return tickets.select(
        *POSITION, "ticket_no", clean_cinema("cinema_name").alias("cinema"), event_time.alias("event_time"),
        F.coalesce(settled_count("ticket_count"), F.lit(0)).alias("tickets"),
        F.coalesce(settled_amount("pay_amount"), F.lit(0)).alias("amount"),
        F.coalesce(event_time < oldest, F.lit(False)).alias("late"),
    )


@dataclass
class TakingsTables:
    """The tables of one stream, each partitioned by slice."""

    lines: PartitionedTable
    late: PartitionedTable
    sums: PartitionedTable

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> TakingsTables:
        fields = {"ticket_takings_lines": LINE_FIELDS, "late_tickets": LINE_FIELDS, "slice_takings": SUM_FIELDS}
        tables = [PartitionedTable(spark, root, name, SLICE) for name in fields]
        return cls(*[t.create(T.StructType.fromDDL(f)) for t, f in zip(tables, fields.values())])

    def takings(self) -> DataFrame:
        """One row per cinema and hour, with tickets and amounts that came in time and late ones."""

        def total(column: str, late: bool, kind: str) -> F.Column:
            return F.coalesce(F.sum(F.when(F.col("late") == late, F.col(column))), F.lit(0)).cast(kind)

        return self.sums.read().groupBy("cinema", "hour").agg(
            total("tickets", False, "bigint").alias("tickets"), total("amount", False, SUM_TYPE).alias("amount"),
            total("tickets", True, "bigint").alias("late_tickets"), total("amount", True, SUM_TYPE).alias("late_amount"),
        )


def merge_takings(tables: TakingsTables):
    """``foreachBatch`` handler: a slice's records, late ones and sums follow its newest fetch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        slices = touched_partitions(batch, SLICE)
        if not slices:
            return
        incoming = ticket_lines(batch)
        stored = tables.lines.read().where(partition_filter(SLICE, slices))
        with tables.lines.staged(current_records(stored.unionByName(incoming))) as merged:
            sums = merged.groupBy(*SLICE, "cinema", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour"), "late")
            tables.sums.replace_partitions(sums.agg(F.sum("tickets").alias("tickets"), F.sum("amount").alias("amount")), slices)
            tables.late.replace_partitions(merged.where("late"), slices, staged=True)
            tables.lines.replace_partitions(merged, slices, staged=True)

    return handle


def stream_takings(
    spark: SparkSession, source_dir: str, tables: TakingsTables, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Take in every ticket file landed in ``source_dir`` and not yet seen."""
    schema = spark.read.parquet(source_dir).schema
    return run_batches(file_stream(spark, source_dir, schema, files_per_batch), merge_takings(tables), checkpoint)
