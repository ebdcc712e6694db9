"""Matching landed tickets with their uploaded records while both arrive.

Two streams are joined by ticket number, where the upload was made within a time limit after
the sale. Spark keeps what has no match yet and gives it out unmatched once the other stream
has moved on beyond the limit. A row may arrive ``lateness`` behind the newest one of its
stream; if rows come later than that, the run fails instead of losing them.

A stream moves on with its rows. When it pauses or ends, a *tick* moves it: a ticket without a
``period``, or a stored record without a ``record_id``, that has nothing but a time. It says
that all rows up to then have arrived, and takes no part in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions import times
from tallyloom.sources.landed import POSITION
from tallyloom.sources.store import FLAT_TICKET_CELLS, TICKET_TABLE, cell_text, cells
from tallyloom.streaming.streams import file_stream

UPLOAD_HOURS = 14 * 24
LATENESS = "30 days"
RESULT = ["ticket_no", "record_id", *POSITION, "delay_ms"]


def match_uploads(
    tickets: DataFrame, stored: DataFrame, table_name: str = TICKET_TABLE, upload_hours: int = UPLOAD_HOURS, lateness: str = LATENESS
) -> DataFrame:
    """One row for each ticket and upload that match, and for each of either that stays alone.

    ``delay_ms`` is the time from sale to upload; sale times count as UTC. Tickets or records
    without a number, and tickets without a readable time, can't match and come out at once.
    """
    sold_ms = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', sold)")
    # Rows without a number get no time, so that they are never too late; ticks keep theirs.
    sold = tickets.select("ticket_no", *POSITION, times.parse_seconds("sale_time").alias("sold")).select(
        "ticket_no", *POSITION, F.when(F.expr("ticket_no IS NOT NULL OR period IS NULL"), F.timestamp_millis(sold_ms)).alias("sold_at")
    )
    uploads = stored.where((F.col("table_name") == table_name) | F.col("record_id").isNull()).select(
        "record_id", cell_text(cells("fields"), FLAT_TICKET_CELLS["ticket_no"]).alias("number"), "created_ms"
    ).select(
        "record_id", "number", F.when(F.expr("number IS NOT NULL OR record_id IS NULL"), F.timestamp_millis("created_ms")).alias("created_at")
    )
    # Rows without a number or time fail the tests for null and come out at once, without being kept.
    # The position or record id takes the number's place as their key, which spreads them over all tasks.
    within = f"""
        coalesce(ticket_no, string(xxhash64({", ".join(POSITION)}))) = coalesce(number, record_id)
        AND ticket_no IS NOT NULL AND sold_at IS NOT NULL AND number IS NOT NULL AND created_at IS NOT NULL
        AND created_at >= sold_at AND created_at <= sold_at + INTERVAL {upload_hours} HOURS
    """
    joined = sold.withWatermark("sold_at", lateness).join(uploads.withWatermark("created_at", lateness), F.expr(within), "full_outer")
    return joined.where("period IS NOT NULL OR record_id IS NOT NULL").select(
        F.coalesce("ticket_no", "number").alias("ticket_no"), "record_id", *POSITION,
        F.expr("unix_millis(created_at) - unix_millis(sold_at)").alias("delay_ms"),
    )


def stream_matches(
    spark: SparkSession, tickets_dir: str, stored_dir: str, out_dir: str, checkpoint: str, **options
) -> StreamingQuery:
    """Match all files landed in either folder and not yet seen; add the results to ``out_dir``.

    Results are files that Spark commits together with the checkpoint, so a restart neither
    loses nor repeats rows. ``options`` are those of ``match_uploads``.
    """
    streams = [file_stream(spark, d, spark.read.parquet(d).schema, 1000) for d in (tickets_dir, stored_dir)]
    query = (
        match_uploads(*streams, **options).writeStream.format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    late = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    if late:
        raise RuntimeError(f"{late} rows came later than the streams allow; start anew with a greater lateness")
    return query
