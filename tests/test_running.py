"""Running values and as-of matches where one group holds most of the rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.running import as_of, running

START = dt.datetime(2024, 1, 1)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables would otherwise end up in one range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_values_of_a_large_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, 1, -2, 5])) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    got = running(frame, ["g"], [F.col("i").asc()], sums={"total": "v"}, lasts={"latest": "v"})
    ranges = frame.repartitionByRange("g", "i").where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert ranges > 1
    total, latest, expected = {}, {}, []
    for g, i, v in rows:
        if v is not None:
            total[g], latest[g] = total.get(g, 0) + v, v
        expected.append((i, total.get(g), latest.get(g)))
    assert sorted(tuple(r) for r in got.select("i", "total", "latest").collect()) == expected


def test_as_of_takes_the_latest_row_up_to_then(spark):
    rng = random.Random(2)

    def table(n, name):
        return [(rng.choice(["hot"] * 6 + ["a", "b", None]), START + dt.timedelta(hours=rng.randrange(300)) if rng.random() < 0.95 else None, i, f"{name}{i}") for i in range(n)]

    left, right = table(1_500, "l"), table(700, "r")
    frames = [spark.createDataFrame(t, "k string, t timestamp_ntz, i int, v string").repartition(4) for t in (left, right)]
    got = as_of(*frames, ["k"], "t", ["i"]).select("v", "latest.v").collect()
    expected = []
    for k, t, _, v in left:
        earlier = [(s, i, w) for j, s, i, w in right if None not in (k, t, s) and j == k and s <= t]
        expected.append((v, max(earlier)[2] if earlier else None))
    assert sorted(map(tuple, got)) == sorted(expected)
