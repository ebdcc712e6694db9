"""Properties checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions import times
from tallyloom.operators.ordering import batch_records, number_within

import export_model

FEW = settings(max_examples=12, deadline=None)

time_text = st.one_of(
    st.builds(
        lambda y, m, d, h, mi, s, sep: f"{y}-{m}-{d}{sep}{h}:{mi}:{s}",
        st.sampled_from(["2024", "2023", "0999", "20245"]),
        st.sampled_from(["1", "01", "2", "02", "12", "13", "0", "001"]),
        st.sampled_from(["1", "09", "29", "30", "31", "32"]),
        st.sampled_from(["0", "06", "23", "24"]),
        st.sampled_from(["0", "5", "59", "60"]),
        st.sampled_from(["0", "07", "59", "60"]),
        st.sampled_from([" ", "T", "  "]),
    ),
    st.text(max_size=6),
)


@FEW
@given(st.lists(time_text, min_size=1, max_size=40))
def test_time_parsing_matches_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(times.parse_seconds("t")).collect()]
    assert got == [export_model.parse_time(t) for t in texts]


@FEW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]), st.integers(0, 5)), max_size=200))
def test_numbering_matches_sorted_ranks(spark, rows):
    data = [(g, t, i) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, k int").repartition(5)
    got = {r["k"]: r["pos"] for r in number_within(df, ["g"], [F.col("t").asc(), F.col("k").asc()]).collect()}
    expected = {}
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        expected.update({d[2]: pos for pos, d in enumerate(members, 1)})
    assert got == expected


@FEW
@given(st.lists(st.integers(0, 2500), min_size=1, max_size=3), st.integers(1, 700))
def test_batches_hold_at_most_the_cap(spark, sizes, cap):
    rows = [
        (f"2024-01-0{g + 1}", 1, 0, i, None if i % 7 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i % 50))
        for g, n in enumerate(sizes) for i in range(n)
    ]
    df = spark.createDataFrame(rows, "period string, snapshot int, part_no int, row_no int, event_time timestamp_ntz")
    out = batch_records(df, size=cap)
    per = {(r["period"], r["batch_no"]): r["n"] for r in out.groupBy("period", "batch_no").agg(F.count("*").alias("n")).collect()}
    assert all(n <= cap for n in per.values())
    for g, n in enumerate(sizes):
        period = f"2024-01-0{g + 1}"
        assert sorted(b for p, b in per if p == period) == list(range(-(-n // cap)))
