"""Edge cases on small rows built in the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import times
from tallyloom.operators.ordering import batch_payloads, batch_records, delete_batches, number_within
from tallyloom.plans.loads import checked_parts, download_slices, load_slices
from tallyloom.plans.tables import new_table
from tallyloom.session import run_dir
from tallyloom.sources import exports
from tallyloom.sources.cipher import decrypt, derive_key
from tallyloom.sources.requests import request_frame, run_scan_slices, scan_slices, union_slices

SPEC_SCHEMA = (
    "category string, display_name string, columns array<string>, time_col int, time_col2 int, "
    "accuracy string, route string, day_start_hour int"
)
FILE_SCHEMA = (
    "file_id bigint, path string, category string, span string, period string, snapshot int, "
    "part_no int, landed_at timestamp, size_bytes bigint, content binary"
)


def test_time_parsing(spark):
    cases = [
        ("2024-01-02 09:00:00", dt.datetime(2024, 1, 2, 9)),
        ("2024-1-5 9:03:07", dt.datetime(2024, 1, 5, 9, 3, 7)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2023-02-29 10:00:00", None),
        ("2024-01-05 24:00:00", None),
        (" 2024-01-05 09:00:00", None),
        ("2024-01-05T09:00:00", None),
        ("2024/01/05 12:00", None),
        ("", None),
        ("N/A", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(times.parse_seconds("t")).collect()]
    assert got == [e for _, e in cases]


def test_day_parsing_and_business_day(spark):
    df = spark.createDataFrame(
        [("2024-01-02 05:59:59", "2024-1-2"), ("2024-01-02 06:00:00", "2024-13-01"), (None, "x")], "t string, d string"
    )
    first = F.lit(dt.date(2024, 1, 9))
    out = df.select(
        times.business_date(times.parse_seconds("t"), first, 6).alias("b"), times.parse_day("d").alias("d")
    ).collect()
    assert [r["b"] for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 9)]
    assert [r["d"] for r in out] == [dt.date(2024, 1, 2), None, None]


def test_cipher_vectors(spark):
    # Made-up seed and ciphertexts, encrypted for the test.
    df = spark.createDataFrame(
        [("bOpzX3BNNL+K974LjuQKlb2qa6jKOBl5MLS+GlrZXMo=",), ("SLH3IS5q0vqseRB7GKdlOg==",), ("@@not base64",), ("YWJj",)],
        "c string",
    )
    key = derive_key("LEASE01")
    assert spark.range(1).select(F.hex(key)).first()[0] == "20127929C30324E901C44C36807C1B6E"
    got = [r[0] for r in df.select(decrypt("c", key)).collect()]
    assert got == ["https://example.invalid/p0.csv", "abc", None, None]


def _files(spark, parts):
    rows = [
        (i, f"category=C04/span=day/period=2024-01-02/snapshot=1/part{n}.csv", "C04", "day", "2024-01-02", 1, n,
         dt.datetime(2024, 1, 3, 8, i), len(b), bytearray(b))
        for i, (n, b) in enumerate(parts)
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def _specs(spark):
    # A made-up three-column catalogue entry for C04.
    return spark.createDataFrame(
        [("C04", "会员卡充值明细", ["充值/续费日期", "订单号", "充值金额"], 0, None, "seconds", "year", 0)], SPEC_SCHEMA
    )


# A made-up three-column top-up export in two parts: comments, a title, quoted commas,
# doubled quotes, a quoted line break, an extra field, a short row and an unreadable time.
PART0 = "#导出说明\r\n充值明细\r\n充值/续费日期,订单号,充值金额\r\n2024-01-02 10:00:00,\"A,1\",100.00\r\n#小计\r\n2024-01-02 09:00:00,007,50,EXTRA\r\nbad,A3\r\n"
PART1 = "充值明细\n充值/续费日期,订单号,充值金额\n2024-1-2 8:05:00,\"甲\"\"乙\n丙\",\n2024-01-02 10:00:00,\"A,1\",100.00\n"


def _load(spark, parts):
    records, _, quarantined = load_slices(checked_parts(_files(spark, parts), _specs(spark)))
    return records.orderBy("load_pos").collect(), quarantined.collect()


def test_header_only_slices_get_a_file_and_failed_ones_are_listed(spark):
    # Made-up files: one with a header but no records, one of another day that isn't GBK.
    header_only = _files(spark, [(0, "充值明细\n充值/续费日期,订单号,充值金额\n".encode("gbk"))])
    broken = _files(spark, [(0, b"\x81")]).withColumn("period", F.lit("2024-01-03"))
    out_dir = run_dir(spark, "test")
    assert download_slices(checked_parts(header_only.union(broken), _specs(spark)), _specs(spark), out_dir) == ["C04"]
    written = spark.read.option("recursiveFileLookup", "true").text(f"{out_dir}/category=C04").collect()
    assert [r["value"] for r in written] == ['"充值/续费日期","订单号","充值金额"']
    listed = spark.read.parquet(f"{out_dir}/_quarantine").collect()
    assert [(r["period"], r["slice_reason"]) for r in listed] == [("2024-01-03", "bad_encoding")]


def test_messy_export_parts(spark):
    rows, quarantined = _load(spark, [(0, PART0.encode("gbk")), (1, PART1.encode("gbk"))])
    assert not quarantined
    got = [(r["part_no"], r["record_no"], list(r["cells"]), r["event_time"], r["load_pos"]) for r in rows]
    assert got == [
        (0, 2, ["bad", "A3", None], None, 1),
        (1, 0, ["2024-1-2 8:05:00", '甲"乙\n丙', None], dt.datetime(2024, 1, 2, 8, 5), 2),
        (0, 1, ["2024-01-02 09:00:00", "007", "50"], dt.datetime(2024, 1, 2, 9), 3),
        (0, 0, ["2024-01-02 10:00:00", "A,1", "100.00"], dt.datetime(2024, 1, 2, 10), 4),
        (1, 1, ["2024-01-02 10:00:00", "A,1", "100.00"], dt.datetime(2024, 1, 2, 10), 5),
    ]


def test_header_only_part_gives_no_rows(spark):
    rows, quarantined = _load(spark, [(0, PART0.encode("gbk")), (1, "充值明细\n充值/续费日期,订单号,充值金额\n".encode("gbk"))])
    assert len(rows) == 3 and not quarantined


@pytest.mark.parametrize(
    "first, reason",
    [
        ("只有一行\n".encode("gbk"), "too_short"),
        ("标题\n充值/续费日期,订单号\n2024-01-02 10:00:00,A\n".encode("gbk"), "header_mismatch"),
        # Deliberately corrupted: a lone GBK lead byte at the end of the file.
        (PART0.encode("gbk") + b"\x81", "bad_encoding"),
    ],
)
def test_failed_slices_are_quarantined(spark, first, reason):
    rows, quarantined = _load(spark, [(0, first), (1, PART1.encode("gbk"))])
    assert rows == []
    assert {r["slice_reason"] for r in quarantined} == {reason}


def test_many_parts_in_numeric_order(spark):
    head = "标题\n充值/续费日期,订单号,充值金额\n"
    parts = [(n, (head + f"2024-01-02 10:00:00,P{n},1\n").encode("gbk")) for n in range(12)]
    rows, _ = _load(spark, parts)
    assert [r["cells"][1] for r in rows] == [f"P{n}" for n in range(12)]


def test_lines_split_rules(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("",), ("\n",), ("x",)], "text string")
    got = [list(r[0]) for r in df.select(exports.split_lines("text")).collect()]
    assert got == [["a", "b", "c"], [], [""], ["x"]]


def test_number_within_survives_a_hot_group(spark):
    random.seed(7)
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", random.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, k int").repartition(7)
    got = {r["k"]: r["pos"] for r in number_within(df, ["g"], [F.col("t").asc(), F.col("k").asc()]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            expected[r[2]] = pos
    assert got == expected


def test_batches_respect_their_cap(spark):
    def batches(n):
        df = spark.createDataFrame(
            [("2024-01-01", 1, i, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)) for i in range(n)],
            "period string, snapshot int, part_no int, row_no int, event_time timestamp_ntz",
        )
        return batch_records(df)

    for n, expected in [(0, 0), (1000, 1), (1001, 2)]:
        assert batches(n).select("batch_no").distinct().count() == expected
    payloads = batch_payloads(batches(1001), fields=["row_no", "event_time"]).orderBy("batch_no").collect()
    first = json.loads(payloads[0]["payload"])
    assert len(first["records"]) == 1000 and first["records"][0]["fields"]["row_no"] == 0
    assert len(json.loads(payloads[1]["payload"])["records"]) == 1


def test_batch_payload_keeps_nulls(spark):
    df = spark.createDataFrame([("d", 1, 0, 0, None, None)], "period string, snapshot int, part_no int, row_no int, event_time timestamp_ntz, note string")
    payload = json.loads(batch_payloads(batch_records(df), fields=["note"]).first()["payload"])
    assert payload == {"records": [{"fields": {"note": None}}]}


def test_delete_batches(spark):
    ids = spark.createDataFrame([(f"rec{i:05d}",) for i in range(1201)], "record_id string")
    out = delete_batches(ids).orderBy("batch_no").collect()
    assert [r["n_ids"] for r in out] == [500, 500, 201]
    assert out[1]["ids"][0] == "rec00500"
    assert delete_batches(ids.limit(0)).count() == 0


def test_replace_partitions_commit(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2)), ("c", dt.date(2024, 1, 3))], "v string, d date"
    )
    table = new_table(spark, "test", "t", rows.schema, ["d"])
    table.append(rows)
    new = spark.createDataFrame([("x", dt.date(2024, 1, 2))], "v string, d date")
    for _ in range(2):
        table.replace_partitions(new, [("2024-01-02",), ("2024-01-03",)])
        assert sorted((r["v"], str(r["d"])) for r in table.read().collect()) == [("a", "2024-01-01"), ("x", "2024-01-02")]
    with pytest.raises(ValueError):
        table.replace_partitions(new, [("2024-01-05",)])
    table.drop_partitions([(f"2024-01-{d:02d}",) for d in range(1, 20)])
    assert table.read().count() == 0


def test_scan_and_union_requests(spark):
    files = _files(spark, [(0, b"x")])
    with pytest.raises(ValueError):
        scan_slices(files, request_frame(spark, []), _specs(spark))
    with pytest.raises(ValueError):
        run_scan_slices(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), requests=[])
    with pytest.raises(ValueError):
        scan_slices(files, request_frame(spark, [("C04", "week", "2024-01-02")]), _specs(spark))
    twice = request_frame(spark, [("C04", "day", "2024-01-02"), ("C04", "day", "2024-01-02")])
    assert scan_slices(files, twice, _specs(spark)).count() == 2
    a = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        union_slices([a, spark.createDataFrame([(1,)], "y int")])
    assert union_slices([a, a]).count() == 2


def test_number_within_under_adaptive_coalescing(spark):
    # Many shuffle partitions on little data make adaptive execution coalesce the sort's
    # output; the numbering must not depend on how it does so.
    rows = [(f"g{i % 3}", (i * 7919) % 1000, i) for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, t int, k int")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        out = number_within(df, ["g"], [F.col("t").asc(), F.col("k").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r["pos"])
    for g, positions in by_group.items():
        assert sorted(positions) == list(range(1, len(positions) + 1)), g


def test_slide_window_from_an_empty_table(spark):
    from tallyloom.plans.windows import slide_window

    schema = "v string, event_date date"
    table = new_table(spark, "test", "window", spark.createDataFrame([], schema).schema, ["event_date"])
    fresh = spark.createDataFrame([("x", dt.date(2024, 4, 19)), ("y", dt.date(2024, 4, 10))], schema)
    slide_window(table, fresh, "2024-04-20")
    assert [r["v"] for r in table.read().collect()] == ["x"]
    table.append(spark.createDataFrame([("old", dt.date(2024, 4, 5)), ("mid", dt.date(2024, 4, 6))], schema))
    slide_window(table, fresh, "2024-04-21")
    assert sorted(r["v"] for r in table.read().collect()) == ["mid", "x"]
