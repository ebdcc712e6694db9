"""Slice requests: validating them and selecting what they ask for.

A request names a slice: ``(category, span, period)`` with span ``day`` (period
``yyyy-MM-dd``) or ``month`` (period ``yyyy-MM``). A request list is a small,
ordered parameter, so it becomes a small DataFrame carrying ``request_no`` and is
joined to the data (broadcast, its size being the list's length). Every request is
validated, and overlapping requests are kept: a month plus one of its days returns
that day twice, once per request.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import times
from tallyloom.sources.exports import read_export_files
from tallyloom.sources.landed import current_records, read_landed
from tallyloom.sources.specs import read_specs

REQUEST_SCHEMA = "request_no int, category string, span string, period string"
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
MONTH_TEXT = r"^\d{4}-(0[1-9]|1[0-2])\z"


def request_frame(spark: SparkSession, requests: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Requests as a DataFrame numbered from 1 in list order."""
    rows = [(i, c, s, p) for i, (c, s, p) in enumerate(requests, 1)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def validate_requests(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Verdict per request: ``reason`` is the first failing check, ``valid`` when none."""
    catalogue = specs.select(
        F.col("category").alias("spec_category"),
        (F.col("columns").isNotNull() & (F.size("columns") > 0)).alias("has_columns"),
    )
    joined = requests.join(
        F.broadcast(catalogue), requests["category"] == catalogue["spec_category"], "left"
    )
    real_day = times.parse_day(F.col("period")).isNotNull() & F.col("period").rlike(DAY_TEXT)
    real_month = F.col("period").rlike(MONTH_TEXT)
    period_ok = F.when(F.col("span") == "day", real_day).otherwise(real_month)
    reason = (
        F.when(F.col("spec_category").isNull(), "unknown_category")
        .when(~F.col("has_columns"), "no_spec")
        .when(~F.col("span").isin("day", "month") | F.col("span").isNull(), "bad_span")
        .when(~F.coalesce(period_ok, F.lit(False)), "bad_period")
    )
    return joined.select(
        "request_no", "category", "span", "period", reason.isNull().alias("valid"), reason.alias("reason")
    )


def run_validate_slice_requests(spark: SparkSession, data_dir: str, requests=None) -> DataFrame:
    requests = requests if requests is not None else [
        ("C04", "day", "2024-02-29"), ("C04", "day", "2023-02-29"), ("C09", "day", "2024-01-02"),
        ("C01", "week", "2024-01"), ("C18", "month", "2024-13"), ("C07", "month", "2024-03"),
        ("c01", "day", "2024-01-05"), ("C02", "day", "2024-1-5"), ("C15", "day", "2024-01-05"),
        ("C99", "day", "2024-01-05"),
    ]
    return validate_requests(request_frame(spark, requests), read_specs(spark, data_dir))


def require_valid(verdicts: DataFrame) -> None:
    """Raise when the list is empty or any request fails validation."""
    bad = verdicts.where(~F.col("valid")).select("request_no", "reason").limit(5).collect()
    if bad:
        raise ValueError(f"invalid slice requests: {[(r['request_no'], r['reason']) for r in bad]}")


def scan_slices(files: DataFrame, requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Export files answering each request at its slice's newest snapshot.

    Fails when the request list is empty or any request is invalid. A slice asked for
    twice is returned twice; a request matching nothing returns nothing.
    """
    if requests.isEmpty():
        raise ValueError("the slice request list is empty")
    require_valid(validate_requests(requests, specs))
    slice_cols = ["category", "span", "period"]
    meta = files.select("file_id", *slice_cols, "snapshot", "part_no", "path")
    wanted = meta.join(F.broadcast(requests.select(*slice_cols).distinct()), slice_cols, "left_semi")
    latest = wanted.groupBy(*slice_cols).agg(F.max("snapshot").alias("snapshot"))
    newest = wanted.join(latest, [*slice_cols, "snapshot"], "left_semi")
    return newest.join(F.broadcast(requests), slice_cols).select(
        "request_no", "file_id", *slice_cols, "snapshot", "part_no", "path"
    )


def february_and_more() -> list[tuple[str, str, str]]:
    """Every ticket day of February 2024, a top-up month, a schedule day and a repeat."""
    import datetime as dt

    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(29)]
    return (
        [("C01", "day", d.isoformat()) for d in days]
        + [("C04", "month", "2024-01"), ("C18", "day", "2024-03-15"), ("C01", "day", "2024-02-10")]
    )


def run_scan_slices(spark: SparkSession, data_dir: str, requests=None) -> DataFrame:
    requests = request_frame(spark, february_and_more() if requests is None else requests)
    return scan_slices(read_export_files(spark, data_dir), requests, read_specs(spark, data_dir))


SCAN_SLICES_SQL = (
    "WITH req AS (SELECT * FROM (VALUES "
    + ", ".join(
        f"({i}, '{c}', '{s}', '{p}')" for i, (c, s, p) in enumerate(february_and_more(), 1)
    )
    + ") AS t(request_no, category, span, period)), "
    "m AS (SELECT category, span, period, max(snapshot) AS snapshot FROM export_files GROUP BY ALL) "
    "SELECT CAST(r.request_no AS INTEGER) AS request_no, f.file_id, f.category, f.span, f.period, f.snapshot, f.part_no, f.path "
    "FROM req r JOIN export_files f USING (category, span, period) JOIN m USING (category, span, period, snapshot)"
)


def union_slices(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of slices in request order; slices with differing columns are an error."""
    first = frames[0].columns
    for f in frames[1:]:
        if f.columns != first:
            raise ValueError(f"slices have differing columns: {first} vs {f.columns}")
    return reduce(DataFrame.unionByName, frames)


CONCESSION_REQUESTS = [("month", "2024-01"), ("month", "2024-02"), ("day", "2024-02-13"), ("day", "2024-03-05")]


def run_union_slices(spark: SparkSession, data_dir: str, requests=CONCESSION_REQUESTS) -> DataFrame:
    """Concession slices in request order, each request numbered; duplicates kept."""
    numbered = spark.createDataFrame(
        [(i, s, p) for i, (s, p) in enumerate(requests, 1)], "request_no int, span string, period string"
    )
    landed = read_landed(spark, data_dir, "concession_lines")
    wanted = landed.join(F.broadcast(numbered.select("span", "period").distinct()), ["span", "period"], "left_semi")
    # Joining the numbered request list once is the UNION ALL of the requested slices:
    # each request contributes its slice's rows under its own number.
    out = current_records(wanted).join(F.broadcast(numbered), ["span", "period"])
    return out.select("request_no", "span", "period", "snapshot", "part_no", "row_no", "order_no", "sale_time")


UNION_SLICES_SQL = (
    "WITH req AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{s}', '{p}')" for i, (s, p) in enumerate(CONCESSION_REQUESTS, 1))
    + ") AS t(request_no, span, period)), "
    "d AS (SELECT DISTINCT ON (span, period, snapshot, part_no, row_no) * FROM concession_lines), "
    "m AS (SELECT span, period, max(snapshot) AS snapshot FROM concession_lines GROUP BY ALL), "
    "c AS (SELECT d.* FROM d JOIN m USING (span, period, snapshot)) "
    "SELECT CAST(request_no AS INTEGER) AS request_no, span, period, snapshot, part_no, row_no, order_no, sale_time "
    "FROM req JOIN c USING (span, period)"
)

VALIDATE_SLICE_REQUESTS_SQL = (
    "WITH req AS (SELECT * FROM (VALUES (1, 'C04', 'day', '2024-02-29'), (2, 'C04', 'day', '2023-02-29'), "
    "(3, 'C09', 'day', '2024-01-02'), (4, 'C01', 'week', '2024-01'), (5, 'C18', 'month', '2024-13'), "
    "(6, 'C07', 'month', '2024-03'), (7, 'c01', 'day', '2024-01-05'), (8, 'C02', 'day', '2024-1-5'), "
    "(9, 'C15', 'day', '2024-01-05'), (10, 'C99', 'day', '2024-01-05')) AS t(request_no, category, span, period)), "
    "v AS (SELECT r.*, s.category AS sc, s.columns IS NOT NULL AND len(s.columns) > 0 AS has_columns FROM req r "
    "LEFT JOIN category_specs s ON s.category = r.category), "
    "w AS (SELECT *, CASE WHEN sc IS NULL THEN 'unknown_category' WHEN NOT has_columns THEN 'no_spec' "
    "WHEN span NOT IN ('day', 'month') THEN 'bad_span' "
    "WHEN span = 'day' AND NOT (regexp_matches(period, '^\\d{4}-\\d{2}-\\d{2}$') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL) THEN 'bad_period' "
    "WHEN span = 'month' AND NOT regexp_matches(period, '^\\d{4}-(0[1-9]|1[0-2])$') THEN 'bad_period' END AS reason FROM v) "
    "SELECT CAST(request_no AS INTEGER) AS request_no, category, span, period, reason IS NULL AS valid, reason FROM w"
)
