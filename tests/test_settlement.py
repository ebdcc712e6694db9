"""The settlement kept up to date, against one worked out afresh in plain Python for each run."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import export_model as model
import pytest

from tallyloom.plans import settlement
from tallyloom.session import run_dir
from test_sync import dated_records

from conftest import rows_of

RUNS = ["2024-04-01", "2024-04-11", "2024-04-21"]
AMOUNT = re.compile(r"-?[0-9]{1,12}(\.[0-9]{1,2})?")


def expected_settlement(data_dir, run):
    """The settlement from all files that had landed by the morning of ``run``."""
    landed = dt.datetime.fromisoformat(f"{run} 08:15:00")
    source = {"keep": lambda f: f.landed_at <= landed}
    parts, _ = model.part_rows(data_dir, table="report_files", **source)
    ok = model.fetch_ok(parts)
    months = {(p["category"], p["period"]) for p in model.newest(parts)
              if p["span"] == "month" and ok[p["category"], p["span"], p["period"], p["snapshot"]]}
    sums = defaultdict(lambda: [Decimal(0)] * 4 + [0])
    for (_, c, span, period, *_), _, day, cells in dated_records(data_dir, **source):
        if c not in settlement.TAKINGS or span == "day" and (c, period[:7]) in months:
            continue
        cinema, amount, _ = settlement.TAKINGS[c]
        name = (cells[cinema] or "").strip(" ").replace("(", "（").replace(")", "）")
        row, text = sums[name, f"{day:%Y-%m}"], cells[amount] or ""
        if AMOUNT.fullmatch(text):
            row[list(settlement.TAKINGS).index(c)] += Decimal(text)
        else:
            row[4] += 1
    return [(dt.date.fromisoformat(run), *key, *row) for key, row in sums.items()]


def test_every_run_ends_as_if_computed_afresh(spark, data_dir):
    got = settlement.run_incremental_settlement(spark, data_dir, RUNS).collect()
    expected = [row for run in RUNS for row in expected_settlement(data_dir, run)]
    assert len({row[0] for row in expected}) == 3
    assert Counter(rows_of(got)) == Counter(rows_of(expected))


def test_repeated_and_stopped_runs(spark, data_dir, monkeypatch):
    root, first, second = run_dir(spark, "test_settlement"), *map(dt.date.fromisoformat, RUNS[1:])

    def held(run):
        return Counter(rows_of(settlement.settle_reports(spark, data_dir, run, root).read().collect()))

    before = held(first)
    assert before and held(first) == before
    with monkeypatch.context() as patch:
        patch.setattr(settlement, "_settled", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            held(second)
    again = held(second)
    whole = settlement.run_incremental_settlement(spark, data_dir, [RUNS[2]]).drop("run_date")
    assert again == Counter(rows_of(whole.select(*settlement.settlement_table(spark, root).schema.names).collect()))
    with pytest.raises(ValueError):
        settlement.settle_reports(spark, data_dir, first - dt.timedelta(days=1), root)
    assert {"status", "slice_reason", "file_id"} <= set(settlement.quarantine_table(spark, root).read().columns)
