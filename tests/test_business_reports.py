"""Reports whose results SQL can't state or whose edges the tables may not hold."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from test_sync import expected_reports

from tallyloom.operators import baskets, differences, members, schedule
from tallyloom.plans import cards
from tallyloom.sources.landed import load_current, read_landed

from conftest import duck_for, rows_of

AMOUNT = re.compile(r"-?[0-9]{1,12}(\.[0-9]{1,2})?")


def test_active_members_are_close_to_the_exact_count(spark, data_dir):
    got = {(r["day"], r["days"]): r["members"] for r in members.run_active_members(spark, data_dir).collect()}
    active = defaultdict(set)
    for name in members.ACTIVE_TABLES:
        for day, member in load_current(spark, data_dir, name).where("member_id <> ''").select("business_date", "member_id").collect():
            active[day].add(member)
    assert set(got) == {(day, days) for day in active for days in (1, 7, 30)}
    for (day, days), count in got.items():
        exact = len(set().union(*[active.get(day - dt.timedelta(days=i), ()) for i in range(days)]))
        assert abs(count - exact) <= max(2, 0.05 * exact)


def expected_sets(orders, per_mille):
    """Every frequent set, by counting all sets of each order."""
    counts = Counter(s for goods in orders.values() for n in range(1, len(goods) + 1) for s in combinations(sorted(goods), n))
    for goods, n in counts.items():
        if len(goods) > 1 and 1000 * n >= per_mille * len(orders):
            lift = n / len(orders)
            for g in goods:
                lift /= counts[(g,)] / len(orders)
            yield goods, n, round(lift, 6)


@pytest.mark.parametrize("per_mille", [1, 20])
def test_goods_bought_together(spark, data_dir, per_mille):
    sales = baskets.covered_once(load_current(spark, data_dir, "concession_lines")).where("sale_type = '销售'")
    # Made up: a product that is in every order.
    everywhere = sales.select("order_no", F.lit("everywhere").alias("goods_code"))
    sales = sales.select("order_no", "goods_code").unionAll(everywhere).where("order_no IS NOT NULL AND goods_code IS NOT NULL")
    orders = defaultdict(set)
    for order, goods in sales.collect():
        orders[order].add(goods)
    got = baskets.goods_bought_together(sales, per_mille).collect()
    assert Counter(rows_of(got)) == Counter(expected_sets(orders, per_mille))
    assert baskets.goods_bought_together(sales.limit(0)).count() == 0


def test_card_liability(spark, data_dir):
    sums = defaultdict(lambda: [Decimal(0)] * 3 + [0])
    for _, category, *_, day, cells in expected_reports(data_dir):
        if category not in cards.CARD_REPORTS:
            continue
        cinema, amount, _ = cards.CARD_REPORTS[category]
        name = (cells[cinema] or "").strip(" ").replace("(", "（").replace(")", "）")
        row, text = sums[name, f"{day:%Y-%m}"], cells[amount] or ""
        if AMOUNT.fullmatch(text):
            row[list(cards.CARD_REPORTS).index(category)] += Decimal(text)
        else:
            row[3] += 1
    owed, expected = defaultdict(Decimal), []
    for (cinema, month), (issued, topped_up, spent, bad) in sorted(sums.items()):
        owed[cinema] += issued + topped_up - spent
        expected.append((cinema, month, issued, topped_up, spent, owed[cinema], bad))
    got = cards.run_card_liability(spark, data_dir).collect()
    assert expected and sorted(rows_of(got)) == expected


def squared_errors(folder, forecast, as_of="2024-04-10"):
    """Summed squares of the forecast's errors and of those of one occupancy for all shows."""
    con = duck_for(folder)
    con.register("forecast", forecast)
    known = "CASE WHEN regexp_matches({0}, '^[0-9]{{1,6}}$') THEN CAST({0} AS INTEGER) END"
    people, seats = known.format("audience"), known.format("seats")
    newest = "(SELECT *, max(snapshot) OVER (PARTITION BY period) AS newest FROM (SELECT DISTINCT * FROM screenings WHERE {}))"
    ratio = f"(SELECT sum({people}) / sum({seats}) FROM {newest.format(f"fetched_on <= '{as_of}'")} WHERE snapshot = newest AND period < '{as_of}')"
    final = f"SELECT period, show_no, any_value({people}) AS people, any_value({seats}) AS seats FROM {newest.format('fetched_on > period')} WHERE snapshot = newest GROUP BY ALL HAVING count(*) = 1"
    single = "SELECT period, show_no, any_value(expected_audience) AS guess FROM forecast GROUP BY ALL HAVING count(*) = 1"
    return con.execute(
        f"SELECT count(*), sum((guess - people) ** 2), sum((seats * {ratio} - people) ** 2) FROM ({final}) JOIN ({single}) USING (period, show_no) "
        "WHERE people IS NOT NULL AND guess IS NOT NULL"
    ).fetchone()


def test_forecast_is_about_as_good_where_all_shows_are_alike(spark):
    """In these tables nothing known beforehand tells full shows from empty ones, so one occupancy for all is best."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    shows, own, plain = squared_errors(folder, schedule.run_forecast_attendance(spark, folder).toPandas())
    assert shows > 200 and (own / plain) ** 0.5 < 1.02


def test_forecast_learns_where_shows_differ(spark):
    """Made-up shows: evenings are nearly full, mornings nearly empty."""
    rows = [
        ("day", f"2024-{m:02}-{d:02}", 1, 1, 2 * i + late, "2024-04-09", f"n{i}", "20:00" if late else "10:00", "F", "100", str(80 * late + 5))
        for m in (3, 4) for d in range(1, 29) for i in range(40) for late in (0, 1)
    ]
    columns = "span string, period string, snapshot int, part_no int, row_no int, fetched_on string, show_no string, show_time string, film_code string, seats string, audience string"
    got = schedule.forecast_attendance(spark.createDataFrame(rows, columns), "2024-04-10")
    evening, morning = (got.where(F.col("row_no") % 2 == x).agg(F.avg("expected_audience")).first()[0] for x in (1, 0))
    assert evening > 60 and morning < 30

def test_forecast_keeps_every_show_and_its_bounds(spark, data_dir):
    screenings = read_landed(spark, data_dir, "screenings")
    got = schedule.forecast_attendance(screenings, "2024-04-10").join(screenings.drop("show_no").distinct(), ["period", "snapshot", "part_no", "row_no"])
    for r in got.collect():
        if re.fullmatch("[0-9]{1,6}", r["seats"] or ""):
            assert 0 <= r["expected_audience"] <= int(r["seats"])
        else:
            assert r["expected_audience"] is None
    later = screenings.withColumn("audience", F.when(F.col("fetched_on") > "2024-04-10", "999").otherwise(F.col("audience")))
    same = schedule.forecast_attendance(later, "2024-04-10").collect()
    assert Counter(rows_of(same)) == Counter(rows_of(schedule.forecast_attendance(screenings, "2024-04-10").collect()))


def test_a_visit_ends_after_half_an_hour(spark):
    """Made-up purchases around midnight: 29:59, exactly 30:00, and a ticket with a snack at once."""
    start = dt.datetime(2024, 1, 1, 23, 45)
    minutes = [0, 29 + 59 / 60, 59 + 59 / 60, 59 + 59 / 60]
    rows = [("m", start + dt.timedelta(minutes=m), "售票", "1.5") for m in minutes]
    tickets = spark.createDataFrame(rows, "member_id string, event_time timestamp_ntz, sale_type string, pay_amount string")
    snacks = tickets.limit(1).withColumn("sale_type", F.lit("销售"))
    got = [tuple(r)[1:] for r in members.member_visits(tickets, snacks).orderBy("visit_start").collect()]
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    assert got == [(at[0], at[1], 2, 1, Decimal("4.50")), (at[2], at[2], 2, 0, Decimal("3.00"))]


def test_equal_tables_have_no_differing_keys(spark):
    rows = [(str(i % 50), str(i), None if i % 3 else "x") for i in range(200)]
    table = spark.createDataFrame(rows, "k string, a string, b string")
    other = table.unionAll(table.limit(20)).fillna("")
    assert differences.differing_keys(table, other, "k", ["a", "b"]).count() == 0
    changed = other.withColumn("a", F.when(F.col("a") == "7", "new").otherwise(F.col("a")))
    found = differences.locate_differences(table, changed, "k", ["a", "b"], ("l", "r")).collect()
    assert [tuple(r) for r in found] == [("7", "a", ["107", "157", "57", "7"], ["107", "157", "57", "new"])]
