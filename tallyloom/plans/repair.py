"""Bringing the hosted ticket table in line with the landed tickets.

Records are matched by ticket number alone, so a number needs as many deletes as the store
holds too many, or as many inserts as it lacks. That is the fewest there can be: double
uploads go, gaps are filled and everything else stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.operators.ordering import batch_payloads, batch_records, delete_batches, number_within
from tallyloom.plans.tickets import TICKETS, retained
from tallyloom.session import run_dir
from tallyloom.sources.landed import POSITION, load_current
from tallyloom.sources.store import first_piece, read_stored

INSERT_POSITION = ["span", "period", "part_no", "row_no"]


def surplus(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """``number`` and ``excess``: how many more records the store holds than wanted, if not as many.

    A null ticket number is a number of its own. Counts are combined in every task first, so
    a number that many records share is a few rows by the time it is shuffled.
    """
    counted = wanted.select("ticket_no", F.lit(-1).alias("n")).unionAll(stored.select("ticket_no", F.lit(1)))
    totals = counted.groupBy(F.col("ticket_no").alias("number")).agg(F.sum("n").alias("excess"))
    return totals.where("excess != 0")


def _latest(rows: DataFrame, numbers: DataFrame, order: list[str]) -> DataFrame:
    """Of each ticket number in ``numbers``, the last ``n`` of ``rows`` by ``order``."""
    concerned = rows.join(numbers, rows["ticket_no"].eqNullSafe(numbers["number"])).drop("number")
    last_first = [F.col(c).desc_nulls_last() for c in order]
    placed = number_within(concerned, ["ticket_no"], last_first, "__place", many_groups=True)
    return placed.where(F.col("__place") <= F.col("n")).drop("__place", "n")


def repair_actions(wanted: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored records to delete and the wanted records to insert.

    The latest go: stored records by ``created_ms`` and ``record_id``, wanted ones by event
    time and position. Applying both leaves nothing to do for another run.
    """
    difference = surplus(wanted, stored)
    too_many = difference.where("excess > 0").select("number", F.col("excess").alias("n"))
    too_few = difference.where("excess < 0").select("number", (-F.col("excess")).alias("n"))
    return (
        _latest(stored, too_many, ["created_ms", "record_id"]),
        _latest(wanted, too_few, ["event_time", *INSERT_POSITION]),
    )


def write_requests(deletes: DataFrame, inserts: DataFrame, out_dir: str) -> None:
    """Write the store's requests: ``deletes`` of at most 500 ids, ``inserts`` of at most 1,000 rows."""
    delete_batches(deletes).write.parquet(f"{out_dir}/deletes")
    derived = (*POSITION, "event_time", "business_date", "batch_no", "batch_pos")
    fields = [c for c in inserts.columns if c not in derived]
    batch_payloads(batch_records(inserts), fields=fields).write.parquet(f"{out_dir}/inserts")


def repair_ticket_store(wanted: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Write the requests that repair the store under ``out_dir``; returns one row per action."""
    spark = wanted.sparkSession
    actions = []
    for kind, rows in zip(("deleted", "inserted"), repair_actions(wanted, stored)):
        rows.write.parquet(f"{out_dir}/{kind}")
        actions.append(spark.read.schema(rows.schema).parquet(f"{out_dir}/{kind}"))
    deletes, inserts = actions
    write_requests(deletes, inserts, out_dir)
    none = F.lit(None)
    return deletes.select(
        F.lit("delete").alias("action"), "ticket_no", "record_id", none.cast("string").alias("span"),
        none.cast("string").alias("period"), *[none.cast("int").alias(c) for c in ("snapshot", "part_no", "row_no")],
    ).unionByName(
        inserts.select(F.lit("insert").alias("action"), "ticket_no", none.cast("string").alias("record_id"), *POSITION)
    )


def run_repair_ticket_store(
    spark: SparkSession, data_dir: str, as_of="2024-04-20", horizon_days: int = 14
) -> DataFrame:
    """The store should hold the current tickets that the daily retention keeps."""
    wanted = retained(load_current(spark, data_dir, TICKETS), as_of, horizon_days)
    stored = read_stored(spark, data_dir).select("record_id", "created_ms", first_piece("票号").alias("ticket_no"))
    return repair_ticket_store(wanted, stored, run_dir(spark, "repair_ticket_store"))


REPAIR_TICKET_STORE_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')}, {duck.timed('t', 'c', 'sale_time', 'seconds', 6)}, "
    "w AS (SELECT *, count(*) OVER (PARTITION BY ticket_no) AS n, row_number() OVER (PARTITION BY ticket_no ORDER BY "
    "event_time DESC NULLS LAST, span DESC, period DESC, part_no DESC, row_no DESC) AS place "
    "FROM t WHERE business_date >= DATE '2024-04-06'), "
    "r AS (SELECT record_id, created_ms, (CASE WHEN json_valid(fields) THEN "
    "json_extract_string(fields, '$.\"票号\"[0].text') END) AS ticket_no FROM stored_records WHERE table_name = '影票销售明细'), "
    "s AS (SELECT *, count(*) OVER (PARTITION BY ticket_no) AS n, row_number() OVER (PARTITION BY ticket_no ORDER BY "
    "created_ms DESC, record_id DESC) AS place FROM r) "
    "SELECT 'delete' AS action, ticket_no, record_id, NULL AS span, NULL AS period, NULL AS snapshot, NULL AS part_no, "
    "NULL AS row_no FROM s WHERE place <= n - (SELECT count(*) FROM w WHERE w.ticket_no IS NOT DISTINCT FROM s.ticket_no) "
    "UNION ALL SELECT 'insert', ticket_no, NULL, span, period, snapshot, part_no, row_no FROM w "
    "WHERE place <= n - (SELECT count(*) FROM s WHERE s.ticket_no IS NOT DISTINCT FROM w.ticket_no)"
)
