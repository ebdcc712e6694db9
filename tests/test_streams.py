"""Streams whose later files change or complete what earlier ones gave. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyloom.session import run_dir
from tallyloom.streaming.takings import TakingsTables, stream_takings

TICKET = "span string, period string, snapshot int, part_no int, row_no int, ticket_no string, cinema_name string, sale_time string, ticket_count string, pay_amount string"
STORED = "table_name string, record_id string, fields string, created_ms long"


def ticket(snapshot, row, time, count="1", amount="10.50", period="2024-04-03"):
    return ("day", period, snapshot, 1, row, f"T{row}", " A(1) ", time, count, amount)


def test_a_later_fetch_takes_back_what_it_no_longer_has(spark):
    root = run_dir(spark, "test_takings")
    landing, checkpoint, tables = f"{root}/landing", f"{root}/checkpoint", TakingsTables.create(spark, root)

    def arrive(*rows):
        if rows:
            spark.createDataFrame(rows, TICKET).write.mode("append").parquet(landing)
        stream_takings(spark, landing, tables, checkpoint)
        return sorted(tuple(r) for r in tables.takings().where("hour IS NOT NULL").collect())

    ten, april, march = dt.datetime(2024, 4, 3, 10), "2024-04-03 10:0", "2024-03-31 23:59:59"
    first = arrive(ticket(1, 0, april + "0:00"), ticket(1, 0, april + "0:00"), ticket(1, 1, april + "5:00"), ticket(1, 2, "bad"))
    assert first == [("A（1）", ten, 2, Decimal("21.00"), 0, Decimal(0))]
    second = arrive(ticket(2, 0, april + "0:00", amount="7"), ticket(2, 3, march, "-1", "-10.50"), ticket(2, 4, "2024-04-01 00:00:00", "x"))
    late, in_time, hour = second[0], second[1], second[2]
    assert late[1:] == (dt.datetime(2024, 3, 31, 23), 0, Decimal(0), -1, Decimal("-10.50"))
    assert in_time[1:] == (dt.datetime(2024, 4, 1), 0, Decimal("10.50"), 0, Decimal(0))
    assert hour[1:] == (ten, 1, Decimal("7.00"), 0, Decimal(0))
    assert [r["ticket_no"] for r in tables.late.read().collect()] == ["T3"]
    assert arrive() == second
