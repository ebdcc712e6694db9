"""Where two copies of a table differ, cell by cell, without joining what is equal.

Both sides are cut into buckets by key, and each bucket is reduced to a digest of its distinct
rows. Only buckets whose digests differ are looked at again, with a digest for each key, and
only keys that still differ have their rows fetched and compared. Two equal tables exchange
hashes and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck
from tallyloom.sources.landed import load_current, read_table
from tallyloom.sources.store import FLAT_TICKET_CELLS, TICKET_TABLE, flatten_records

BUCKETS = 1 << 16
FIELDS = ["sale_time", "cinema_name", "film_name", "ticket_price", "pay_amount", "order_no", "member_id"]


def _hashed(rows: DataFrame, key: str, fields: Sequence[str], side: int) -> DataFrame:
    """A hash of each distinct row, of its key, and its bucket; null fields count as ''."""
    values = [F.coalesce(F.col(c), F.lit("")) for c in fields]
    hashes = rows.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("key_hash"), F.xxhash64(key, *values).alias("row_hash"))
    bucket = F.pmod("key_hash", F.lit(BUCKETS)).cast("int").alias("bucket")
    return hashes.distinct().select("key_hash", "row_hash", bucket, F.lit(side).alias("side"))


def _unequal(hashes: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` under which the two sides have different rows.

    Rows on both sides cancel out in either digest; the second one mixes the hashes anew.
    """
    mixed = [F.col("row_hash"), F.xxhash64("row_hash")]
    digests = [F.bit_xor(x).alias(f"digest_{i}") for i, x in enumerate(mixed)]
    return hashes.groupBy(by).agg(*digests).where("digest_0 != 0 OR digest_1 != 0").select(by)


def differing_keys(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key_hash`` of the keys that both sides have, but not with the same rows."""
    hashes = _hashed(left, key, fields, 0).unionByName(_hashed(right, key, fields, 1))
    buckets = _unequal(hashes, "bucket")
    inside = hashes.join(F.broadcast(buckets), "bucket", "left_semi")  # at most BUCKETS rows
    on_both = inside.groupBy("key_hash").agg(F.count_distinct("side").alias("sides")).where("sides = 2")
    return _unequal(inside.join(on_both, "key_hash", "left_semi"), "key_hash")


def locate_differences(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """One row for each key on both sides and each field whose sets of distinct values differ.

    Values are compared as text, null as ''. ``names`` are the columns for the two sets.
    """
    keys = differing_keys(left, right, key, fields)

    def sets(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull()).withColumn("key_hash", F.xxhash64(key)).join(keys, "key_hash", "left_semi")
        values = [F.array_sort(F.collect_set(F.coalesce(F.col(c), F.lit("")))).alias(c) for c in fields]
        return rows.groupBy(key).agg(F.struct(*values).alias(name))

    both = sets(left, "left").join(sets(right, "right"), key)
    cells = [F.struct(F.lit(c).alias("field"), F.col(f"left.{c}").alias(names[0]), F.col(f"right.{c}").alias(names[1])) for c in fields]
    return both.select(key, F.inline(F.array(*cells))).where(F.col(names[0]) != F.col(names[1]))


def run_locate_store_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of stored ticket records that are not as the landed tickets have them."""
    landed = load_current(spark, data_dir, "ticket_lines")
    stored = flatten_records(read_table(spark, data_dir, "stored_records").where(F.col("table_name") == TICKET_TABLE))
    return locate_differences(landed, stored, "ticket_no", FIELDS, ("landed_values", "stored_values"))


_CELLS = ", ".join(
    f"CASE WHEN json_valid(fields) THEN json_extract_string(fields, '$.\"{FLAT_TICKET_CELLS[c]}\"[0].text') END AS {c}" for c in ["ticket_no", *FIELDS]
)


def _values_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT ticket_no, '{c}' AS field, list_sort(list(DISTINCT coalesce({c}, ''))) AS v FROM {table} WHERE ticket_no IS NOT NULL GROUP BY ticket_no"
        for c in FIELDS
    )


LOCATE_STORE_DIFFERENCES_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')}, s AS (SELECT {_CELLS} FROM stored_records WHERE table_name = '影票销售明细'), "
    f"a AS ({_values_sql('c')}), b AS ({_values_sql('s')}) "
    "SELECT ticket_no, field, a.v AS landed_values, b.v AS stored_values FROM a JOIN b USING (ticket_no, field) WHERE a.v <> b.v"
)
