"""File streams for ticket snapshots, daily slices and raw export parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.naming import routed_table
from tallyloom.plans.loads import LOAD_COLUMNS, load_slices, stage_parts
from tallyloom.plans.tables import PartitionedTable, partition_filter, touched_partitions
from tallyloom.session import remove_run_dir, run_dir
from tallyloom.sources.exports import SLICE
from tallyloom.sources.landed import (
    LANDED_TABLES,
    POSITION,
    current_records,
    distinct_records,
    with_business_date,
    with_event_time,
)

SLICE_PARTITIONS = ["span", "period"]


def _matching(table: PartitionedTable, cols, wanted: set[tuple]) -> DataFrame:
    return table.read().where(partition_filter(cols, wanted))


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_batches(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---- ticket snapshots -------------------------------------------------------------------------

def merge_ticket_snapshots(table: PartitionedTable):
    """``foreachBatch`` handler: each slice keeps the records of its highest snapshot seen."""
    spec = LANDED_TABLES["ticket_lines"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        slices = touched_partitions(batch, SLICE_PARTITIONS)
        if not slices:
            return
        incoming = with_business_date(with_event_time(batch, spec), spec)
        stored = _matching(table, SLICE_PARTITIONS, slices)
        merged = current_records(stored.unionByName(incoming.select(*stored.columns)))
        table.replace_partitions(merged, slices)

    return handle


def stream_ticket_snapshots(
    spark: SparkSession, source_dir: str, table: PartitionedTable, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Process every ticket snapshot file landed in ``source_dir`` not yet seen."""
    schema = table.read().drop("event_time", "business_date").schema
    return run_batches(file_stream(spark, source_dir, schema, files_per_batch), merge_ticket_snapshots(table), checkpoint)


def expire_tickets(table: PartitionedTable, as_of, horizon_days: int = 14, day_start_hour: int = 6) -> None:
    """Retention on a slice-partitioned ticket table: rewrite only slices holding expired rows.

    A row expires when its business date (trading day from ``day_start_hour``, or its
    slice's first day when its time is unreadable) is before ``as_of - horizon_days``.
    """
    cutoff = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=horizon_days)
    rows = table.read()
    expired = rows.where(F.col("business_date") < F.lit(cutoff))
    slices = touched_partitions(expired, SLICE_PARTITIONS)
    if slices:
        kept = _matching(table, SLICE_PARTITIONS, slices).where(F.col("business_date") >= F.lit(cutoff))
        table.replace_partitions(kept, slices)


# ---- daily slices appended once -----------------------------------------------------------------

def append_once(table: PartitionedTable, source: str, display_name: str, route: str):
    """``foreachBatch`` handler: add batch records to their routed tables exactly once."""
    spec = LANDED_TABLES[source]

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = with_business_date(with_event_time(distinct_records(batch), spec), spec)
        incoming = incoming.withColumn("target_table", routed_table(display_name, route, "business_date"))
        slices = touched_partitions(incoming, ["span", "period"])
        if not slices:
            return
        stored = table.read().where(partition_filter(["span", "period"], slices))
        merged = distinct_records(stored.unionByName(incoming.select(*stored.columns)), POSITION)
        table.replace_where(merged, lambda values: (values[1], values[2]) in slices)

    return handle


def stream_daily_slices(
    spark: SparkSession, source_dir: str, table: PartitionedTable, checkpoint: str,
    source: str, display_name: str, route: str, files_per_batch: int = 1000,
) -> StreamingQuery:
    """Append every day slice file landed in ``source_dir`` once to its year or quarter table."""
    schema = table.read().drop("event_time", "business_date", "target_table").schema
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    return run_batches(stream, append_once(table, source, display_name, route), checkpoint)


# ---- raw export parts ---------------------------------------------------------------------------

def ingest_exports(landing_dir: str, specs: DataFrame, table_for, quarantine: PartitionedTable):
    """``foreachBatch`` handler: reload every slice whose files arrived in the batch.

    A slice's parts can arrive in different batches, so each touched slice is parsed
    again from all of its parts landed so far; its newest snapshot wins, and a slice
    whose newest fetch fails validation ends with no rows and its files in ``quarantine``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        slices = touched_partitions(batch, SLICE)
        if not slices:
            return
        spark = batch.sparkSession
        # The periods are literals, so that the contents of other periods' files aren't read.
        landed = spark.read.parquet(landing_dir).where(F.col("period").isin(sorted({s[2] for s in slices})))
        landed = landed.where(partition_filter(SLICE, slices))
        records, loaded, quarantined = load_slices(stage_parts(spark, landed, specs))
        quarantine.replace_partitions(quarantined, slices)
        # Parse the batch's slices once; each category then commits from the staged rows.
        staged_path = run_dir(spark, "staging")
        rows = records.select(*LOAD_COLUMNS)
        rows.write.partitionBy("category").parquet(staged_path)
        staged = spark.read.schema(rows.schema).parquet(staged_path)
        for category in sorted({s[0] for s in slices}):
            own = staged.where(F.col("category") == category).select(*LOAD_COLUMNS)
            table_for(category).replace_partitions(own, [s[1:] for s in slices if s[0] == category], staged=True)
        remove_run_dir(spark, staged_path)

    return handle


def stream_exports(
    spark: SparkSession, landing_dir: str, specs: DataFrame, table_for, quarantine: PartitionedTable,
    checkpoint: str, files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest raw export parts landed in ``landing_dir``, by landing order."""
    schema = spark.read.parquet(landing_dir).schema
    stream = file_stream(spark, landing_dir, schema, files_per_batch)
    return run_batches(stream, ingest_exports(landing_dir, specs, table_for, quarantine), checkpoint)
