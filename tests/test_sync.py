"""Loading reports into maintained tables, against the plain-Python model of the exports."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import export_model as model

from tallyloom.plans import sync
from tallyloom.session import run_dir

from conftest import rows_of

FIRST_RUN = dt.date(2024, 4, 18)
DAY = dt.timedelta(days=1)


def dated_records(data_dir, **source):
    """Records of the categories with columns and a route, with event time, business date and target table."""
    for (c, span, period, sn, pn, rn, _, cells, spec) in model.records(data_dir, table="report_files", **source):
        if spec.route is None:
            continue
        time = model.parse_time(cells[int(spec.time_col)], spec.accuracy)
        first = dt.date.fromisoformat(period if span == "day" else period + "-01")
        day = (time - dt.timedelta(hours=spec.day_start_hour)).date() if time else first
        target = {
            "none": spec.display_name,
            "year": f"{spec.display_name} {day.year}",
            "quarter": f"{spec.display_name} Q{(day.month + 2) // 3} {day.year}",
        }[spec.route]
        yield (target, c, span, period, sn, pn, rn), time, day, dict(zip(spec.columns, cells))


def expected_reports(data_dir):
    parts, _ = model.part_rows(data_dir, table="report_files")
    ok = model.fetch_ok(parts)
    sound = {(p["category"], p["span"], p["period"], p["snapshot"]) for p in model.newest(parts)}
    months = {(c, period) for (c, span, period, sn) in sound if span == "month" and ok[(c, span, period, sn)]}
    return [
        (*key, day, fields)
        for key, _, day, fields in dated_records(data_dir)
        if not (key[2] == "day" and (key[1], key[3][:7]) in months)
    ]


def test_reports_go_to_their_target_tables(spark, data_dir):
    got = sync.run_sync_reports(spark, data_dir).collect()
    expected = expected_reports(data_dir)
    assert expected
    assert Counter(rows_of(got)) == Counter(rows_of(expected))


def expected_days(data_dir):
    """What the tables hold after each run, worked out from what each run could see."""
    seen, out = {}, []
    for run in (FIRST_RUN + i * DAY for i in range(3)):
        landed = dt.datetime.combine(run, dt.time(8, 15))
        seen[run] = list(dated_records(data_dir, keep=lambda f: (f.span == "day") & (f.landed_at <= landed)))
        for source in seen:
            for (target, c, _, period, *place), time, day, _ in seen[source]:
                age = dt.date.fromisoformat(period)
                if c == "C01":
                    held = source == run and day >= run - 14 * DAY
                elif c == "C18":
                    held = FIRST_RUN - DAY <= age <= run + 29 * DAY and source == min(run, age + DAY)
                else:
                    held = source == age + DAY
                if held:
                    out.append((run, target, c, period, *place, time))
    return out


def test_daily_runs_build_on_each_other(spark, data_dir):
    got = sync.run_sync_days(spark, data_dir).collect()
    expected = expected_days(data_dir)
    assert expected
    assert Counter(rows_of(got)) == Counter(rows_of(expected))


def test_repeating_a_daily_run_changes_nothing(spark, data_dir):
    root = run_dir(spark, "test_sync")

    def held():
        tables = sync.sync_day(spark, data_dir, FIRST_RUN, root)
        return {c: Counter(rows_of(t.read().collect())) for c, t in tables.items()}

    once = held()
    assert any(once.values())
    assert held() == once
