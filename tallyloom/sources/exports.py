"""Raw export files: decoding, preamble stripping, header checks and CSV parsing.

Vendors deliver each slice (category, span, period) as one or more numbered GBK CSV
files per fetch (``snapshot``). A file holds optional ``#`` comment lines (also between
data lines), one title line, a header naming the category's columns, then records.
Fields may be quoted, with commas, doubled quotes and line breaks inside quotes; rows
may carry extra fields or too few.

Everything here is built-in Spark expressions over the ``export_files`` rows (one row
per file with its bytes in ``content``), so each file is handled by one task and a
slice's files spread across the cluster. Slice-level verdicts are small aggregates
(one row per slice fetch) joined back by broadcast.

Terms:
* *lines* of a file: its text split at CRLF, LF or CR; a final line end does not
  start another line.
* *kept lines*: lines not starting with ``#``. The first kept line is the title, the
  second the header; the rest, minus empty lines, are data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import times
from tallyloom.session import ensure_codec_settings, run_dir
from tallyloom.sources.landed import read_table
from tallyloom.sources.specs import read_specs

SLICE = ["category", "span", "period"]
FETCH = SLICE + ["snapshot"]
REPLACEMENT_CHAR = "�"

# One CSV record: a quote at the start of a field opens a run that may hold commas, line
# breaks and doubled quotes; any other quote is an ordinary character.
RECORD_PATTERN = r'(?:(?<=\A|[,\n])"(?:[^"]|"")*+"|[^\n])++'
# One CSV field: starts the record or follows a comma, and goes up to the next comma outside
# quotes. Text behind a closing quote belongs to the field; a quote that is never closed is text.
FIELD_PATTERN = r'(?<=^|,)((?:"(?:[^"]|"")*+")?+[^,]*+)'
QUOTED_FIELD = r'(?s)\A"((?:[^"]|"")*+)"(.*)\z'


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


# ---- decoding -------------------------------------------------------------------------

def decode_gbk(content: str | Column = "content") -> Column:
    """GBK text of ``content``; malformed bytes come out as U+FFFD (see ``session``)."""
    return F.decode(content, "GBK")


def decode_parts(files: DataFrame) -> DataFrame:
    """Add ``valid``, ``text`` (null when invalid) and ``n_chars`` to each file row."""
    ensure_codec_settings(files.sparkSession)
    raw = decode_gbk("content")
    valid = F.instr(raw, REPLACEMENT_CHAR) == 0
    return (
        files.withColumn("valid", valid)
        .withColumn("text", F.when(F.col("valid"), raw))
        .withColumn("n_chars", F.char_length("text").cast("int"))
    )


def run_decode_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = decode_parts(read_export_files(spark, data_dir))
    return parts.select("file_id", "category", "period", "snapshot", "part_no", "valid", "text", "n_chars")


# ---- lines ------------------------------------------------------------------------------

def split_lines(text: str | Column) -> Column:
    """Lines of ``text`` split at CRLF, LF or CR; no extra line after a final line end."""
    text = F.col(text) if isinstance(text, str) else text
    unified = F.regexp_replace(text, r"\r\n?", "\n")
    trimmed = F.regexp_replace(unified, r"\n\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))


def with_part_lines(parts: DataFrame) -> DataFrame:
    """Add ``kept`` (non-``#`` lines), ``n_kept``, ``header`` and ``data`` (data lines)."""
    kept = F.filter(split_lines("text"), lambda line: ~line.startswith("#"))
    data = F.filter(
        F.slice("kept", 3, F.greatest(F.size("kept") - 2, F.lit(0))), lambda line: line != ""
    )
    return (
        parts.withColumn("kept", kept)
        .withColumn("n_kept", F.size("kept"))
        .withColumn("header", F.try_element_at("kept", F.lit(2)))
        .withColumn("data", data)
    )


# ---- verdicts ---------------------------------------------------------------------------

def part_status(parts: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``expected_header`` and ``status`` to decoded parts with lines.

    ``status``: ``bad_encoding``, ``too_short`` (under two kept lines),
    ``header_mismatch`` (the second kept line is not the catalogue's columns joined by
    commas, exactly), else ``ok``.
    """
    catalogue = specs.select(
        "category",
        F.array_join("columns", ",").alias("expected_header"),
        F.size("columns").alias("width"),
        "time_col", "time_col2", "accuracy", "display_name",
    )
    # The catalogue is a fixed list of report categories.
    with_spec = parts.join(F.broadcast(catalogue), "category", "left")
    status = (
        F.when(~F.col("valid"), "bad_encoding")
        .when(F.col("n_kept") < 2, "too_short")
        .when(~F.col("header").eqNullSafe(F.col("expected_header")), "header_mismatch")
        .otherwise("ok")
    )
    return with_spec.withColumn("status", status)


def fetch_verdicts(status: DataFrame, keys=FETCH) -> DataFrame:
    """One row per slice fetch: ``slice_ok`` and the reason when it fails.

    A fetch fails when its lowest part is not ``ok`` or any part is undecodable or has
    a wrong header; a later part that is merely too short does not fail it.
    """
    bad = F.col("status").isin("bad_encoding", "header_mismatch")
    agg = status.groupBy(*keys).agg(
        F.min_by("status", "part_no").alias("lowest_status"),
        F.max(bad.cast("int")).alias("any_bad"),
        F.min_by(F.when(bad, F.col("status")), F.when(bad, F.col("part_no"))).alias("first_bad"),
        F.max(F.col("valid").cast("int") == 0).alias("any_undecodable"),
    )
    ok = (F.col("lowest_status") == "ok") & (F.col("any_bad") == 0)
    reason = F.when(ok, None).when(F.col("first_bad").isNotNull(), F.col("first_bad")).otherwise(
        F.col("lowest_status")
    )
    return agg.select(*keys, ok.alias("slice_ok"), reason.alias("reason"), "any_undecodable", "lowest_status")


def check_export_headers(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Every file with ``status``, ``data_lines`` (ok files only) and its fetch's ``slice_ok``."""
    status = part_status(with_part_lines(decode_parts(files)), specs)
    verdicts = fetch_verdicts(status)
    out = status.join(F.broadcast(verdicts.select(*FETCH, "slice_ok")), FETCH)
    data_lines = F.when(F.col("status") == "ok", F.size("data")).cast("int")
    return out.withColumn("data_lines", data_lines)


def quarantine(checked: DataFrame) -> DataFrame:
    """Files that fail a check, with the reason; sound files of a failed fetch are ``slice_failed``."""
    reason = F.when(F.col("status") != "ok", F.col("status")).when(~F.col("slice_ok"), "slice_failed")
    return checked.select(*FETCH, "part_no", "file_id", "path", reason.alias("reason")).where("reason IS NOT NULL")


def write_verdicts(files: DataFrame, specs: DataFrame, out_dir: str) -> DataFrame:
    """Check every file once: all verdicts go to ``out_dir/files``, failing files to ``out_dir/quarantine``."""
    checked = check_export_headers(files, specs).select(
        *FETCH, "part_no", "file_id", "path", "status", "data_lines", "slice_ok"
    )
    checked.write.parquet(f"{out_dir}/files")
    checked = files.sparkSession.read.schema(checked.schema).parquet(f"{out_dir}/files")
    quarantine(checked).write.parquet(f"{out_dir}/quarantine")
    return checked


def run_check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = run_dir(spark, "check_export_headers")
    checked = write_verdicts(read_export_files(spark, data_dir), read_specs(spark, data_dir), out_dir)
    return checked.select("file_id", "path", "status", "data_lines", "slice_ok")


# ---- newest fetch -------------------------------------------------------------------------

def newest_fetch(files: DataFrame) -> DataFrame:
    """Files of each slice's highest snapshot."""
    latest = files.groupBy(*SLICE).agg(F.max("snapshot").alias("snapshot"))
    return files.join(F.broadcast(latest), FETCH, "left_semi")


# ---- combining parts ----------------------------------------------------------------------

def combine_parts(files: DataFrame) -> DataFrame:
    """Data lines of each slice's newest fetch under the lowest part's header.

    A slice gives nothing when any part is undecodable or its lowest part has under two
    kept lines; a later part with under two kept lines gives nothing. ``line_no`` is the
    line's place in its part after comments, title, header and empty lines are dropped.
    """
    parts = with_part_lines(decode_parts(newest_fetch(files)))
    verdict = parts.groupBy(*SLICE).agg(
        F.min(F.col("valid").cast("int")).alias("all_valid"),
        F.min_by("n_kept", "part_no").alias("lowest_kept"),
        F.min_by("header", "part_no").alias("slice_header"),
    )
    good = verdict.where((F.col("all_valid") == 1) & (F.col("lowest_kept") >= 2)).select(*SLICE, "slice_header")
    kept = parts.join(F.broadcast(good), SLICE)
    return kept.select(
        *SLICE, "part_no", F.posexplode("data").alias("line_no", "line"), F.col("slice_header").alias("header")
    ).select(*SLICE, "part_no", F.col("line_no").cast("int"), "header", "line")


def run_combine_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_parts(read_export_files(spark, data_dir))


# ---- CSV records ---------------------------------------------------------------------------

def unquote(field: Column) -> Column:
    inner, rest = (F.regexp_extract(field, QUOTED_FIELD, i) for i in (1, 2))
    closed = field.startswith('"') & field.rlike(QUOTED_FIELD)
    return F.when(closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def parse_records(lines: Column) -> Column:
    """Array of records in the data lines (joined with LF); quoted breaks stay inside."""
    return F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(RECORD_PATTERN), 0)


def parse_fields(record: Column) -> Column:
    """All fields of one record, unquoted, as text."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), unquote)


def fit_width(fields: Column, width: Column) -> Column:
    """First ``width`` fields, padded with nulls; empty fields become null.

    ``fields`` should be a column reference: it is used twice, never inside a lambda.
    """
    padding = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size(fields), F.lit(0)))
    fitted = F.concat(F.slice(fields, 1, width), padding)
    return F.transform(fitted, lambda x: F.nullif(x, F.lit("")))


def loadable_parts(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Parts of each slice's newest fetch whose fetch passes every check, with their spec."""
    status = part_status(with_part_lines(decode_parts(newest_fetch(files))), specs)
    verdicts = fetch_verdicts(status)
    good = verdicts.where(F.col("slice_ok")).select(*FETCH)
    return status.join(F.broadcast(good), FETCH, "left_semi").where(F.col("n_kept") >= 2)


def read_ragged_csv(parts: DataFrame) -> DataFrame:
    """One row per CSV record: ``record_no``, ``n_fields`` and ``cells`` at the header width."""
    records = parts.select(
        *FETCH, "part_no", "header", "time_col", "time_col2", "accuracy", "file_id",
        F.posexplode(parse_records(F.col("data"))).alias("record_no", "record"),
    )
    records = records.withColumn("fields", parse_fields(F.col("record")))
    width = F.size(F.split("header", ",", -1))
    return records.select(
        *FETCH, "part_no", F.col("record_no").cast("int"), "time_col", "time_col2", "accuracy", "header",
        F.size("fields").cast("int").alias("n_fields"), fit_width(F.col("fields"), width).alias("cells"),
    )


def run_read_ragged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = loadable_parts(read_export_files(spark, data_dir), read_specs(spark, data_dir))
    return read_ragged_csv(parts).select(*SLICE, "part_no", "record_no", "n_fields", "cells")


# ---- schema -------------------------------------------------------------------------------

def apply_schema(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Name each record's cells by its category's columns and expose its time cells."""
    names = specs.select("category", F.col("columns").alias("names"))
    named = records.join(F.broadcast(names), "category")
    return named.select(
        *SLICE, "part_no", "record_no",
        F.map_from_arrays("names", "cells").alias("named"),
        F.try_element_at("cells", F.col("time_col") + 1).alias("time_value"),
        F.when(F.col("time_col2").isNotNull(), F.try_element_at("cells", F.col("time_col2") + 1)).alias("time2_value"),
    )


def run_apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = read_specs(spark, data_dir)
    records = read_ragged_csv(loadable_parts(read_export_files(spark, data_dir), specs))
    return apply_schema(records, specs)


# ---- timed records -----------------------------------------------------------------------

def timed_records(records: DataFrame) -> DataFrame:
    """Add ``event_time`` from the time cell at the category's accuracy and ``time2``."""
    cell = F.try_element_at("cells", F.col("time_col") + 1)
    event_time = F.when(F.col("accuracy") == "day", times.parse_event_time(cell, "day")).otherwise(
        times.parse_event_time(cell, "seconds")
    )
    time2 = F.when(F.col("time_col2").isNotNull(), F.try_element_at("cells", F.col("time_col2") + 1))
    return records.withColumn("event_time", event_time).withColumn("time2", time2)
