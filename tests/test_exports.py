"""The export pipeline against a plain-Python model of the same rules."""

from __future__ import annotations

import csv
import io
from collections import Counter

import export_model as model

from tallyloom.plans import loads
from tallyloom.sources import exports

from conftest import rows_of


def same(got, expected):
    assert Counter(rows_of(got)) == Counter(rows_of(expected))


def test_check_export_headers(spark, data_dir):
    same(exports.run_check_export_headers(spark, data_dir).collect(), model.check_export_headers(data_dir))


def test_combine_parts(spark, data_dir):
    same(exports.run_combine_parts(spark, data_dir).collect(), model.combine_parts(data_dir))


def test_read_ragged_csv(spark, data_dir):
    same(exports.run_read_ragged_csv(spark, data_dir).collect(), model.read_ragged_csv(data_dir))


def test_load_slices(spark, data_dir):
    same(loads.run_load_slices(spark, data_dir).collect(), model.load_slices(data_dir))


def test_download_slices(spark, data_dir):
    same(loads.run_download_slices(spark, data_dir).collect(), model.download_slices(data_dir))


def test_decode_parts_agrees_with_python_codec(spark, data_dir):
    parts, _ = model.part_rows(data_dir)
    expected = {p["file_id"]: p["text"] for p in parts}
    for row in exports.run_decode_parts(spark, data_dir).collect():
        assert row["valid"] == (expected[row["file_id"]] is not None)
        assert row["text"] == expected[row["file_id"]]
        assert row["n_chars"] == (len(row["text"]) if row["text"] is not None else None)


def test_apply_schema_names_cells(spark, data_dir):
    specs = {r.category: r for r in model.load(data_dir)[1].values()}
    for row in exports.run_apply_schema(spark, data_dir).collect():
        spec = specs[row["category"]]
        assert set(row["named"].keys()) == set(spec.columns)
        assert row["time_value"] == row["named"][spec.columns[int(spec.time_col)]]


def test_goods_operations_are_read_under_their_own_header(spark, data_dir):
    parts, _ = model.part_rows(data_dir, table="report_files", keep=lambda f: f.category == "C15")
    slices = {}
    for part in sorted(model.newest(parts), key=lambda p: p["part_no"]):
        slices.setdefault((part["category"], part["span"], part["period"]), []).append(part)
    expected = Counter()
    for key, own in slices.items():
        header = own[0]["header"]
        if header and all(p["text"] is not None and p["header"] in (None, header) for p in own):
            expected[key] = 1 + sum(len(list(csv.reader(io.StringIO("\n".join(p["data"]), newline="")))) for p in own)
    assert expected
    lines = loads.run_download_goods_operations(spark, data_dir).collect()
    assert Counter((r["category"], r["span"], r["period"]) for r in lines) == expected
