"""A plain-Python model of the export pipeline, used as the expected result in tests.

It reads the same ``export_files`` rows with pandas, decodes with Python's GBK codec
and parses with the ``csv`` module, one file at a time, with none of the Spark code.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

import pandas as pd

TIME_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")
DAY_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$")


def parse_time(text, accuracy="seconds"):
    import datetime as dt

    if text is None:
        return None
    m = (DAY_RE if accuracy == "day" else TIME_RE).match(text)
    if not m:
        return None
    try:
        parts = [int(x) for x in m.groups()] + [0, 0, 0]
        return dt.datetime(*parts[:6])
    except ValueError:
        return None


def lines_of(text: str) -> list[str]:
    if text == "":
        return []
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\n")


def decode(content: bytes):
    try:
        return content.decode("gbk")
    except UnicodeDecodeError:
        return None


def load(data_dir: str, table: str = "export_files", keep=None):
    """The files of ``table``, or those of them that ``keep`` selects, and the catalogue."""
    files = pd.read_parquet(f"{data_dir}/{table}.parquet")
    files = files[keep(files)] if keep else files
    specs = pd.read_parquet(f"{data_dir}/category_specs.parquet")
    spec = {r.category: r for r in specs.itertuples()}
    return files, spec


def part_rows(data_dir: str, **source):
    files, spec = load(data_dir, **source)
    out = []
    for f in files.itertuples():
        text = decode(bytes(f.content))
        kept = [ln for ln in lines_of(text) if not ln.startswith("#")] if text is not None else []
        s = spec.get(f.category)
        expected = ",".join(s.columns) if s is not None and s.columns is not None else None
        if text is None:
            status = "bad_encoding"
        elif len(kept) < 2:
            status = "too_short"
        elif kept[1] != expected:
            status = "header_mismatch"
        else:
            status = "ok"
        data = [ln for ln in kept[2:] if ln != ""]
        out.append(dict(file_id=f.file_id, path=f.path, category=f.category, span=f.span, period=f.period,
                        snapshot=f.snapshot, part_no=f.part_no, text=text, kept=kept, data=data,
                        status=status, header=kept[1] if len(kept) >= 2 else None))
    return out, spec


def fetch_ok(parts):
    by_fetch = defaultdict(list)
    for p in parts:
        by_fetch[(p["category"], p["span"], p["period"], p["snapshot"])].append(p)
    ok = {}
    for k, ps in by_fetch.items():
        lowest = min(ps, key=lambda p: p["part_no"])
        ok[k] = lowest["status"] == "ok" and not any(p["status"] in ("bad_encoding", "header_mismatch") for p in ps)
    return ok


def newest(parts):
    top = defaultdict(int)
    for p in parts:
        k = (p["category"], p["span"], p["period"])
        top[k] = max(top[k], p["snapshot"])
    return [p for p in parts if p["snapshot"] == top[(p["category"], p["span"], p["period"])]]


def check_export_headers(data_dir):
    parts, _ = part_rows(data_dir)
    ok = fetch_ok(parts)
    return [(p["file_id"], p["path"], p["status"], len(p["data"]) if p["status"] == "ok" else None,
             ok[(p["category"], p["span"], p["period"], p["snapshot"])]) for p in parts]


def combine_parts(data_dir):
    parts, _ = part_rows(data_dir)
    by_slice = defaultdict(list)
    for p in newest(parts):
        by_slice[(p["category"], p["span"], p["period"])].append(p)
    out = []
    for k, ps in by_slice.items():
        ps.sort(key=lambda p: p["part_no"])
        if any(p["text"] is None for p in ps) or len(ps[0]["kept"]) < 2:
            continue
        header = ps[0]["kept"][1]
        for p in ps:
            for i, line in enumerate(p["data"]):
                out.append((*k, p["part_no"], i, header, line))
    return out


def records(data_dir, **source):
    """(category, span, period, snapshot, part_no, record_no, n_fields, cells, spec) per record."""
    parts, spec = part_rows(data_dir, **source)
    ok = fetch_ok(parts)
    out = []
    for p in newest(parts):
        k = (p["category"], p["span"], p["period"], p["snapshot"])
        if not ok[k] or len(p["kept"]) < 2:
            continue
        width = len(p["header"].split(","))
        reader = csv.reader(io.StringIO("\n".join(p["data"]), newline=""))
        for i, fields in enumerate(reader):
            cells = [(x if x != "" else None) for x in fields[:width]] + [None] * max(0, width - len(fields))
            out.append((*k, p["part_no"], i, len(fields), cells, spec[p["category"]]))
    return out


def read_ragged_csv(data_dir):
    return [(c, s, pe, pn, rn, nf, cells) for (c, s, pe, _, pn, rn, nf, cells, _) in records(data_dir)]


def load_slices(data_dir):
    rows = []
    for (c, s, pe, sn, pn, rn, nf, cells, sp) in records(data_dir):
        tc = int(sp.time_col)
        t = cells[tc] if tc < len(cells) else None
        et = parse_time(t, sp.accuracy)
        has2 = sp.time_col2 is not None and sp.time_col2 == sp.time_col2
        t2 = cells[int(sp.time_col2)] if has2 else None
        rows.append([c, s, pe, sn, pn, rn, cells, et, t2])
    by_slice = defaultdict(list)
    for r in rows:
        by_slice[(r[0], r[1], r[2])].append(r)
    import datetime as dt

    low = dt.datetime.min
    out = []
    for ps in by_slice.values():
        ps.sort(key=lambda r: (r[7] is not None, r[7] or low, r[8] is not None, r[8] or "", r[4], r[5]))
        for i, r in enumerate(ps, 1):
            out.append((*r[:8], i))
    return out


def download_slices(data_dir):
    """Expected read-back rows: load_slices records in load_pos order, time cell canonical."""
    _, spec = load(data_dir)
    out = []
    for (c, s, pe, sn, pn, rn, cells, et, pos) in load_slices(data_dir):
        sp = spec[c]
        cells = list(cells)
        fmt = "%Y-%m-%d" if sp.accuracy == "day" else "%Y-%m-%d %H:%M:%S"
        cells[int(sp.time_col)] = et.strftime(fmt) if et is not None else None
        out.append((c, s, pe, pos, cells))
    return out
