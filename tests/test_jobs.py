"""Table jobs: reruns end in the same state, failures before the commit change nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyloom.operators.ordering import number_within
from tallyloom.plans import backfill, tickets, windows
from tallyloom.plans.cycle import daily_cycle
from tallyloom.plans.tables import CommitLog, new_table
from tallyloom.session import run_dir
from tallyloom.sources import exports
from tallyloom.sources.landed import current_records, first_fetch_records, load_current, read_landed

from conftest import data_root, rows_of


def snapshot(table):
    return Counter(rows_of(table.read().collect()))


def test_ticket_refresh_and_retention_are_repeatable(spark, data_dir):
    stored, fresh = tickets.refresh_inputs(spark, data_dir, "2024-04-25")
    table = tickets.ticket_table(spark, "test_jobs", tickets.tag(stored, "stored"))
    tickets.refresh_current_day(table, tickets.tag(fresh, "fresh"), "2024-04-25")
    once = snapshot(table)
    tickets.refresh_current_day(table, tickets.tag(fresh, "fresh"), "2024-04-25")
    assert snapshot(table) == once
    tickets.apply_retention(table, "2024-04-25")
    retained = snapshot(table)
    tickets.apply_retention(table, "2024-04-25")
    assert snapshot(table) == retained


def test_schedule_refresh_is_repeatable(spark, data_dir):
    landed = read_landed(spark, data_dir, "screenings")
    stored = windows.tag(first_fetch_records(landed), "stored")
    window = windows.schedule_window("2024-04-10")
    fresh = windows.tag(current_records(landed.where(F.col("period").isin(*window))), "fresh")
    table = new_table(spark, "test_jobs", "screenings", stored.schema, ["period"])
    table.append(stored)
    windows.refresh_schedule(table, fresh, "2024-04-10")
    once = snapshot(table)
    windows.refresh_schedule(table, fresh, "2024-04-10")
    assert snapshot(table) == once
    periods = {r["period"] for r in table.read().select("period").distinct().collect()}
    fresh_periods = {r["period"] for r in fresh.select("period").distinct().collect()}
    assert not (set(window) - fresh_periods) & periods


def test_daily_append_rerun_replaces_the_slice(spark, data_dir):
    root = run_dir(spark, "test_jobs")
    first = backfill.append_yesterday(spark, data_dir, "2024-04-20", root)
    once = {k: snapshot(t) for k, t in first.items()}
    again = backfill.append_yesterday(spark, data_dir, "2024-04-20", root)
    assert {k: snapshot(t) for k, t in again.items()} == once


def test_quarters_add_up_to_year_to_date(spark, data_dir):
    table = backfill.backfill_by_quarter(spark, data_dir, "2024-04-20", run_dir(spark, "test_jobs"))
    rows = load_current(spark, data_dir, "stock_moves")
    ytd = rows.where(F.col("business_date").between("2024-01-01", "2024-04-19")).count()
    by_quarter = {r["target_table"]: r["n"] for r in table.read().groupBy("target_table").agg(F.count("*").alias("n")).collect()}
    assert sum(by_quarter.values()) == ytd
    assert all(" Q" in name for name in by_quarter)


def test_failure_before_commit_leaves_the_table(spark, data_dir):
    stored, fresh = tickets.refresh_inputs(spark, data_dir, "2024-04-25")
    table = tickets.ticket_table(spark, "test_jobs", tickets.tag(stored, "stored"))
    before = snapshot(table)
    broken = tickets.tag(fresh, "fresh").withColumn("ticket_no", F.raise_error(F.lit("fetch failed")))
    with pytest.raises(Exception):
        tickets.refresh_current_day(table, broken, "2024-04-25")
    assert snapshot(table) == before


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from tallyloom.operators.ordering import run_order_by_time

    counts = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        counts.append(Counter(rows_of(run_order_by_time(spark, data_dir).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert counts[0] == counts[1]


def test_resumed_backfill_commits_each_slice_once(spark, data_dir, monkeypatch):
    root = run_dir(spark, "test_jobs")
    marked, mark = [], CommitLog.mark

    def stop_after_two(log, name, value):
        mark(log, name, value)
        marked.append((name, value))
        if len(marked) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(CommitLog, "mark", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.load_year_to_date(spark, data_dir, "2024-04-20", root, per_slice=True)
    whole = backfill.load_year_to_date(spark, data_dir, "2024-04-20", root, per_slice=True)
    assert len(marked) == len(set(marked)) > 2
    once = backfill.load_year_to_date(spark, data_dir, "2024-04-20", run_dir(spark, "test_jobs"))
    assert snapshot(whole) == snapshot(once)


def test_dropping_many_partitions_leaves_the_other_files(spark):
    first = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(i, first + dt.timedelta(days=i)) for i in range(25)] + [(99, None)], "k int, d date")
    table = new_table(spark, "test_jobs", "t", rows.schema, ["d"])
    table.append(rows)
    files = set(table.read().inputFiles())
    table.drop_partitions([(first + dt.timedelta(days=i),) for i in range(-5, 20)])
    assert {r["k"] for r in table.read().collect()} == {20, 21, 22, 23, 24, 99}
    assert set(table.read().inputFiles()) < files
    table.replace_partitions(rows.where("k = 99").withColumn("k", F.lit(100)), [(None,)])
    assert {r["k"] for r in table.read().where("d IS NULL").collect()} == {100}
    table.drop_partitions([(None,)])
    assert table.read().where("d IS NULL").count() == 0


def test_daily_cycle_goes_on_from_the_day_before(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = run_dir(spark, "test_jobs")
    daily_cycle(spark, data_dir, "2024-04-19", root)
    tables = daily_cycle(spark, data_dir, "2024-04-20", root)
    for name, table in tables["append_yesterday"].items():
        loaded = {(r["span"], r["period"]) for r in table.read().select("span", "period").distinct().collect()}
        days = read_landed(spark, data_dir, name).where("span = 'day'").select("period").distinct().collect()
        assert loaded == {("day", r["period"]) for r in days} & {("day", "2024-04-18"), ("day", "2024-04-19")}
    kept = load_current(spark, data_dir, "ticket_lines").where(F.col("business_date") >= "2024-04-06")
    assert tables["apply_retention"].read().count() == kept.count()
    # The window starts a day before the run date; what the first day refreshed stays.
    schedule = tables["refresh_schedule"].read().where("origin = 'fresh'")
    assert str(schedule.agg(F.min("period")).first()[0]) == "2024-04-18"


def test_slide_window_drops_one_date_per_run_date(spark):
    def rows(dates):
        return spark.createDataFrame([(i, dt.date.fromisoformat(d)) for i, d in enumerate(dates)], "k int, event_date date")

    table = new_table(spark, "test_jobs", "window", rows([]).schema, ["event_date"])
    table.append(rows(["2024-04-01", "2024-04-02", "2024-04-03"]))
    for fetched in ([], [], ["2024-04-04"], ["2024-04-04"]):  # two empty fetches, then a retry, then a repeat
        windows.slide_window(table, rows(fetched), "2024-04-05")
    dates = sorted(str(r["event_date"]) for r in table.read().collect())
    assert dates == ["2024-04-02", "2024-04-03", "2024-04-04"]


def test_month_slice_replaces_its_day_slices(spark):
    schema = "k int, target_table string, span string, period string"
    table = new_table(spark, "test_jobs", "routed", spark.createDataFrame([], schema).schema, backfill.ROUTED_PARTITIONS)
    backfill.commit_slices(table, spark.createDataFrame([(1, "t", "day", "2024-02-13"), (2, "t", "day", "2024-03-01")], schema),
                           [("day", "2024-02-13"), ("day", "2024-03-01")])
    backfill.commit_slices(table, spark.createDataFrame([(3, "t", "month", "2024-02")], schema), [("month", "2024-02")])
    assert {r["k"] for r in table.read().collect()} == {2, 3}


def test_stray_quotes_stay_in_their_record(spark):
    # Made-up lines: a quote inside an unquoted field, alone and on two lines.
    # Then text behind a closing quote, and a quote that is never closed.
    lines = ['A,5" TV,10', 'B,"x, ""y""\nz",11', 'C,6" TV,12', "D,plain,13", '"a""b"c,d', '"5,b']
    df = spark.createDataFrame([(lines,)], "data array<string>")
    parsed = df.select(F.explode(exports.parse_records(F.col("data"))).alias("r")).select(exports.parse_fields(F.col("r")).alias("f"))
    assert [r["f"] for r in parsed.collect()] == [
        ["A", '5" TV', "10"], ["B", 'x, "y"\nz', "11"], ["C", '6" TV', "12"], ["D", "plain", "13"],
        ['a"bc', "d"], ['"5', "b"],
    ]


def test_numbering_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), (None, 3)], "g string, k int")
    got = {r["k"]: r["pos"] for r in number_within(df, ["g"], [F.col("k").asc()]).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
