"""DuckDB SQL fragments mirroring the Spark expressions, for reference SQL in tests.

Tables are DuckDB views named like the Parquet tables. ``current_cte`` and friends
return a CTE body (``name AS (...)``) with the same record rules as
``tallyloom.sources.landed``.
"""

from __future__ import annotations

from tallyloom.functions.times import (
    sql_business_date,
    sql_parse_day,
    sql_parse_seconds,
    sql_slice_first_day,
)

POSITION = "span, period, snapshot, part_no, row_no"


def _span(table: str) -> str:
    return "*" if table != "screenings" else "*, 'day' AS span"


def records_cte(name: str, table: str, where: str = "TRUE") -> str:
    """Every record of ``table`` (copies once) with a uniform ``span``."""
    return (
        f"{name} AS (SELECT DISTINCT ON (span, period, snapshot, part_no, row_no) * "
        f"FROM (SELECT {_span(table)} FROM {table}) WHERE {where})"
    )


def current_cte(name: str, table: str, where: str = "TRUE") -> str:
    """Current records of ``table``: each slice's highest snapshot, copies once."""
    return (
        f"{name} AS (SELECT r.* FROM (SELECT DISTINCT ON (span, period, snapshot, part_no, row_no) * "
        f"FROM (SELECT {_span(table)} FROM {table}) WHERE {where}) r "
        f"JOIN (SELECT span, period, max(snapshot) AS snapshot FROM (SELECT {_span(table)} FROM {table}) "
        f"WHERE {where} GROUP BY span, period) m USING (span, period, snapshot))"
    )


def timed(name: str, source: str, time_col: str, accuracy: str = "seconds", day_start: int = 0) -> str:
    """``source`` plus ``event_time`` and ``business_date`` columns."""
    if accuracy == "day":
        et = f"CAST({sql_parse_day(time_col)} AS TIMESTAMP)"
    else:
        et = sql_parse_seconds(time_col)
    bd = sql_business_date("event_time", sql_slice_first_day(), day_start)
    return (
        f"{name} AS (SELECT *, {bd} AS business_date FROM "
        f"(SELECT *, {et} AS event_time FROM {source}))"
    )


TICKET_TIME = ("sale_time", "seconds", 6)


def stored_cte(name: str = "stored", table_name: str = "影票销售明细") -> str:
    """Stored records of one table with ``event_time`` from the first 销售时间 piece."""
    text = "json_extract_string(fields, '$.\"销售时间\"[0].text')"
    guarded = f"(CASE WHEN json_valid(fields) THEN {text} END)"
    return (
        f"{name} AS (SELECT record_id, table_name, fields, created_ms, "
        f"{sql_parse_seconds(guarded)} AS event_time FROM stored_records "
        f"WHERE table_name = '{table_name}')"
    )


def coverage_cte(name: str, table: str, first: str, last: str, as_of_month: str) -> str:
    """Slices covering ``first``..``last`` once: earlier months by their month slice if landed."""
    src = "(SELECT *, 'day' AS span FROM screenings)" if table == "screenings" else table
    use_month = f"(m.month IS NOT NULL AND d.month < '{as_of_month}')"
    return (
        f"{name} AS (SELECT DISTINCT CASE WHEN {use_month} THEN 'month' ELSE 'day' END AS span, "
        f"CASE WHEN {use_month} THEN d.month ELSE strftime(d.day, '%Y-%m-%d') END AS period "
        f"FROM (SELECT CAST(x AS DATE) AS day, strftime(x, '%Y-%m') AS month "
        f"FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)) d "
        f"LEFT JOIN (SELECT DISTINCT period AS month FROM {src} WHERE span = 'month') m ON m.month = d.month)"
    )


def slice_current_cte(name: str, table: str, slices: str) -> str:
    """Current records of the slices listed in CTE ``slices``."""
    return current_cte(name, table, f"(span, period) IN (SELECT (span, period) FROM {slices})")
