"""Ordering, numbering, paging and batching of records.

Numbering rows within a group (a slice, a day, a whole table) with a window function
would send each group to one task, so a slice holding a third of all rows would run
on one core. ``number_within`` instead sorts globally with range partitioning, which
splits a hot group across many tasks, and then repairs the per-partition row counters
with a small table of per-partition offsets:

1. ``orderBy(group, order)`` range-partitions and sorts; ``monotonically_increasing_id``
   then increases along the order, by one inside each partition. The result is
   written once to the shared folder so that every later use sees the same ids.
2. A map-side-combined aggregate gives, per (partition, group), its first id and row
   count: at most one row per partition plus one per group boundary.
3. A window over that small table adds the counts of earlier partitions of the same
   group; the offsets join back as a broadcast.

"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.session import run_dir
from tallyloom.sources.landed import POSITION, load_current, load_records
from tallyloom.sources.store import TICKET_TABLE, read_stored

_ID, _PART, _FIRST, _BEFORE = "__row_id", "__part", "__first_id", "__rows_before"


def number_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "pos", many_groups: bool = False
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within ``group`` by ``order``.

    ``order`` must break every tie (end with a unique key) for a stable result.
    ``group`` may be empty to number the whole frame; a null group value is a group too.
    ``many_groups`` says that the number of groups grows with the data, so that their offsets
    are not broadcast.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ided = df.orderBy(*keys).withColumn(_ID, F.monotonically_increasing_id())
    # The ids depend on how the sorted rows are split into partitions, and adaptive
    # execution may split them differently for each consumer of the sort. Both
    # consumers (the offsets and the final join) must see the same ids, so the rows are
    # written once as Parquet under the shared folder, which also survives lost
    # executors. The id column carries its partition, so how the copy is read back
    # does not matter. Callers should select the columns they need first.
    spark = df.sparkSession
    path = run_dir(spark, "numbering")
    ided.write.parquet(path)
    ided = spark.read.schema(ided.schema).parquet(path)
    ided = ided.withColumn(_PART, F.shiftright(F.col(_ID), 33))
    counts = ided.groupBy(_PART, *group).agg(
        F.min(_ID).alias(_FIRST), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(_BEFORE, F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    # One row per (sort partition, group) pair: bounded by partitions plus groups. A group that
    # fills many sort partitions is spread over as many join keys.
    keys = [_PART, *group]
    offsets = offsets.toDF(*[f"__own_{i}" for i in range(len(keys))], _FIRST, _BEFORE)
    same = [F.col(c).eqNullSafe(F.col(f"__own_{i}")) for i, c in enumerate(keys)]
    joined = ided.join(offsets if many_groups else F.broadcast(offsets), same, "inner")
    pos = F.col(_ID) - F.col(_FIRST) + F.col(_BEFORE) + F.lit(1)
    return joined.select(*df.columns, pos.alias(name))


def time_order(event_time: str = "event_time", *tie_break: str) -> list[Column]:
    """Event time ascending with unreadable times first, then the tie-break columns."""
    return [F.col(event_time).asc_nulls_first(), *[F.col(c).asc() for c in tie_break]]


# ---- ticket slices ---------------------------------------------------------------------

def order_by_time(records: DataFrame, slice_cols=("span", "period", "snapshot")) -> DataFrame:
    """Number each slice fetch's records by event time, nulls first, then part and row."""
    placed = number_within(records, slice_cols, time_order("event_time", "part_no", "row_no"), "pos")
    return placed.withColumn("pos", F.col("pos").cast("int"))


def run_order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_records(spark, data_dir, "ticket_lines")
    rows = order_by_time(records.select("span", "period", "snapshot", "part_no", "row_no", "event_time"))
    return rows.select("span", "period", "snapshot", "part_no", "row_no", "event_time", "pos")


ORDER_BY_TIME_SQL = (
    f"WITH {duck.records_cte('r', 'ticket_lines')}, {duck.timed('t', 'r', 'sale_time', 'seconds', 6)} "
    "SELECT span, period, snapshot, part_no, row_no, event_time, CAST(row_number() OVER ("
    "PARTITION BY span, period, snapshot ORDER BY event_time ASC NULLS FIRST, part_no, row_no) AS INTEGER) AS pos FROM t"
)


# ---- upload and delete batches -----------------------------------------------------------

UPLOAD_BATCH_ROWS = 1000
DELETE_BATCH_IDS = 500


def batch_records(records: DataFrame, group=("period",), size: int = UPLOAD_BATCH_ROWS) -> DataFrame:
    """Assign ``batch_no`` and ``batch_pos`` (both from 0) in time order within ``group``."""
    placed = number_within(records, group, time_order("event_time", "part_no", "row_no"), "__place")
    zero = F.col("__place") - 1
    return (
        placed.withColumn("batch_no", (zero / size).cast("int"))
        .withColumn("batch_pos", (zero % size).cast("int"))
        .drop("__place")
    )


def batch_payloads(batched: DataFrame, group=("period",), fields: Sequence[str] | None = None) -> DataFrame:
    """One JSON insert payload ``{"records": [{"fields": row}]}`` per batch, nulls kept.

    A batch holds at most the batch size of rows, so collecting it is bounded.
    """
    fields = list(fields or [c for c in batched.columns if c not in (*group, "batch_no", "batch_pos")])
    record = F.struct(F.col("batch_pos"), F.struct(*fields).alias("fields"))
    grouped = batched.groupBy(*group, "batch_no").agg(F.sort_array(F.collect_list(record)).alias("r"))
    payload = F.struct(F.transform("r", lambda x: F.struct(x["fields"].alias("fields"))).alias("records"))
    return grouped.select(*group, "batch_no", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))


def run_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every upload batch's payload; returns each record's place in the batches."""
    current = load_current(spark, data_dir, "ticket_lines")
    rows = batch_records(current)
    derived = (*POSITION, "event_time", "business_date", "batch_no", "batch_pos")
    payloads = batch_payloads(rows, fields=[c for c in rows.columns if c not in derived])
    payloads.write.parquet(run_dir(spark, "upload_batches"))
    return rows.select("period", "snapshot", "part_no", "row_no", "ticket_no", "batch_no", "batch_pos")


BATCH_RECORDS_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')}, {duck.timed('t', 'c', 'sale_time', 'seconds', 6)}, "
    "n AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY event_time ASC NULLS FIRST, part_no, row_no) AS place FROM t) "
    "SELECT period, snapshot, part_no, row_no, ticket_no, CAST((place - 1) // 1000 AS INTEGER) AS batch_no, "
    "CAST((place - 1) % 1000 AS INTEGER) AS batch_pos FROM n"
)


def delete_batches(ids: DataFrame, size: int = DELETE_BATCH_IDS) -> DataFrame:
    """Pack ``record_id`` values, ascending as text, into requests of at most ``size`` ids."""
    placed = number_within(ids.select("record_id"), [], [F.col("record_id").asc()], "__place")
    placed = placed.withColumn("batch_no", ((F.col("__place") - 1) / size).cast("int"))
    grouped = placed.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("__place", "record_id"))).alias("r")
    )
    ids_col = F.transform("r", lambda x: x["record_id"])
    return grouped.select("batch_no", F.size(ids_col).cast("int").alias("n_ids"), ids_col.alias("ids"))


def run_delete_batches(spark: SparkSession, data_dir: str, cutoff="2024-04-06 06:00:00") -> DataFrame:
    from tallyloom.operators.filters import rows_before

    return delete_batches(rows_before(read_stored(spark, data_dir, TICKET_TABLE), cutoff))


DELETE_BATCHES_SQL = (
    f"WITH {duck.stored_cte()}, e AS (SELECT record_id, row_number() OVER (ORDER BY record_id) AS place "
    "FROM stored WHERE event_time < TIMESTAMP '2024-04-06 06:00:00') "
    "SELECT CAST((place - 1) // 500 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids, "
    "list(record_id ORDER BY place) AS ids FROM e GROUP BY 1"
)


# ---- paged listings of the store --------------------------------------------------------

PAGE_SIZE = 500


def page_records(stored: DataFrame, page: int = 2, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page ``page`` (from 1) of the records newest first, ties by ``record_id``.

    A page is a top-k: each task keeps its best ``page * page_size`` rows and only those
    reach the final merge; ``page_pos`` is the place in the whole order.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    skip = (page - 1) * page_size
    order = [F.col("event_time").desc_nulls_last(), F.col("record_id").asc()]
    top = stored.orderBy(*order).offset(skip).limit(page_size)
    # The page holds at most page_size rows, so numbering it in one task is bounded.
    w = Window.orderBy(*order)
    return top.withColumn("page_pos", (F.row_number().over(w) + F.lit(skip)).cast("int"))


def run_page_records(spark: SparkSession, data_dir: str, page: int = 2, page_size: int = PAGE_SIZE) -> DataFrame:
    stored = read_stored(spark, data_dir, TICKET_TABLE).select("record_id", "event_time")
    return page_records(stored, page, page_size).select("record_id", "event_time", "page_pos")


PAGE_RECORDS_SQL = (
    f"WITH {duck.stored_cte()}, o AS (SELECT record_id, event_time, CAST(row_number() OVER ("
    "ORDER BY event_time DESC NULLS LAST, record_id) AS INTEGER) AS page_pos FROM stored) "
    "SELECT record_id, event_time, page_pos FROM o WHERE page_pos BETWEEN 501 AND 1000"
)


def scan_all_pages(stored: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every record once, in storage order (``created_ms``, ``record_id``), with its page."""
    placed = number_within(stored, [], [F.col("created_ms").asc(), F.col("record_id").asc()], "__place")
    zero = F.col("__place") - 1
    return placed.withColumn("page_no", (zero / page_size + 1).cast("int")).withColumn(
        "page_pos", (zero % page_size + 1).cast("int")
    ).drop("__place")


def run_scan_all_pages(spark: SparkSession, data_dir: str, table_name: str = TICKET_TABLE) -> DataFrame:
    stored = read_stored(spark, data_dir, table_name).select("record_id", "created_ms")
    return scan_all_pages(stored).select("record_id", "created_ms", "page_no", "page_pos")


SCAN_ALL_PAGES_SQL = (
    "WITH o AS (SELECT record_id, created_ms, row_number() OVER (ORDER BY created_ms, record_id) AS place "
    "FROM stored_records WHERE table_name = '影票销售明细') "
    "SELECT record_id, created_ms, CAST((place - 1) // 500 + 1 AS INTEGER) AS page_no, "
    "CAST((place - 1) % 500 + 1 AS INTEGER) AS page_pos FROM o"
)
