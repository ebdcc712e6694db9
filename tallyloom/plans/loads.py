"""Loading raw export files into one table per category, and writing cleaned CSVs.

``load_slices`` runs the whole chain as one lazy plan: choose each slice's newest
fetch, decode, strip preambles, parse ragged CSV, check every header against the
catalogue, parse the event time and number rows by time within the slice. Failed
slices are quarantined with their file ids and reasons instead of being loaded.

``commit_load`` writes each category's rows to its own table, partitioned by slice
(span, period). Every slice's partition is replaced, so a rerun replaces the slice's
earlier rows instead of appending them again. The newest fetch is authoritative: a
slice whose newest fetch is empty, or fails validation, ends with no rows (its files
are listed in the quarantine with the reason).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.ordering import number_within
from tallyloom.plans.tables import PartitionedTable
from tallyloom.session import remove_run_dir, run_dir
from tallyloom.sources import exports as E
from tallyloom.sources.landed import read_table
from tallyloom.sources.specs import read_specs

LOAD_COLUMNS = [
    "category", "span", "period", "snapshot", "part_no", "record_no", "cells", "event_time", "load_pos",
]
SLICE_PARTITION = ["span", "period"]


def checked_parts(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Each newest-fetch part with its status, header and data lines (no raw bytes)."""
    newest = E.newest_fetch(files)
    status = E.part_status(E.with_part_lines(E.decode_parts(newest)), specs)
    return status.select(
        *E.FETCH, "part_no", "file_id", "path", "valid", "status", "n_kept", "header", "data",
        "time_col", "time_col2", "accuracy",
    )


def stage_parts(spark: SparkSession, files: DataFrame, specs: DataFrame) -> DataFrame:
    """Decode and check every part once, writing the result to a folder of this run.

    Later steps (verdicts, records, quarantine) read the staged parts instead of
    decoding the raw bytes again; the staged copy also survives lost executors.
    """
    path = run_dir(spark, "parts")
    parts = checked_parts(files, specs)
    parts.write.parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


def sound_records(parts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the checked parts of every slice fetch that passes its checks.

    Returns ``(records, loaded, quarantined)``: the records with ``event_time`` and
    ``time2``; one row per loaded slice fetch; one row per file of a failed fetch.
    """
    verdicts = E.fetch_verdicts(parts)
    good = verdicts.where(F.col("slice_ok")).select(*E.FETCH)
    # One row per slice fetch: bounded by categories times calendar periods.
    loadable = parts.join(F.broadcast(good), E.FETCH, "left_semi").where(F.col("n_kept") >= 2)
    records = E.timed_records(E.read_ragged_csv(loadable))
    failed = verdicts.where(~F.col("slice_ok")).select(*E.FETCH, F.col("reason").alias("slice_reason"))
    quarantined = parts.join(F.broadcast(failed), E.FETCH).select(
        *E.FETCH, "part_no", "file_id", "path", "status", "slice_reason"
    )
    return records, good, quarantined


def load_slices(parts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``sound_records``, with ``load_pos``, each record's place by time within its slice."""
    records, good, quarantined = sound_records(parts)
    order = [
        F.col("event_time").asc_nulls_first(),
        F.col("time2").asc_nulls_first(),
        F.col("part_no").asc(),
        F.col("record_no").asc(),
    ]
    numbered = number_within(records, E.SLICE, order, "load_pos")
    numbered = numbered.withColumn("load_pos", F.col("load_pos").cast("int"))
    return numbered.select(*LOAD_COLUMNS), good, quarantined


def category_table(spark: SparkSession, root: str, category: str, schema) -> PartitionedTable:
    return PartitionedTable(spark, root, f"export_{category.lower()}", SLICE_PARTITION).create(schema)


def quarantine_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The files of slices whose newest fetch fails; a slice leaves it once a later fetch passes."""
    schema = T.StructType.fromDDL(
        "snapshot int, part_no int, file_id bigint, path string, status string, slice_reason string, "
        "category string, span string, period string"
    )
    return PartitionedTable(spark, root, "quarantine", E.SLICE).create(schema)


def commit_load(
    spark: SparkSession, records: DataFrame, loaded: DataFrame, quarantined: DataFrame, root: str
) -> dict[str, PartitionedTable]:
    """Write each category's records to its table, replacing every slice of the newest fetches.

    The records are staged once, in a folder of this run; the categories then commit
    concurrently from the staged copy, so the parse runs once however many
    categories there are.
    """
    staged_path = run_dir(spark, "staging")
    records.write.partitionBy("category").parquet(staged_path)
    staged = spark.read.schema(records.schema).parquet(staged_path)
    # One row per slice fetch, loaded or quarantined: bounded by categories times periods.
    failed = quarantined.select("category", "span", "period")
    slices = loaded.select("category", "span", "period").unionByName(failed).distinct().collect()
    quarantine_table(spark, root).replace_partitions(quarantined, slices)
    present = staged.select("category", "span", "period").distinct().collect()

    def commit(category: str) -> PartitionedTable:
        rows = staged.where(F.col("category") == category).select(*LOAD_COLUMNS)
        table = category_table(spark, root, category, rows.schema)
        table.replace_partitions(
            rows,
            [(r["span"], r["period"]) for r in slices if r["category"] == category],
            staged=True,
            present={(r["span"], r["period"]) for r in present if r["category"] == category},
        )
        return table

    categories = sorted({r["category"] for r in slices})
    with ThreadPoolExecutor(max_workers=max(1, len(categories))) as pool:
        futures = {c: pool.submit(commit, c) for c in categories}
        tables = {c: f.result() for c, f in futures.items()}
    remove_run_dir(spark, staged_path)
    return tables


def run_load_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed export file and read the category tables back."""
    files = E.read_export_files(spark, data_dir)
    specs = read_specs(spark, data_dir)
    root = run_dir(spark, "load_slices")
    records, loaded, quarantined = load_slices(stage_parts(spark, files, specs))
    tables = commit_load(spark, records, loaded, quarantined, root)
    if not tables:
        return records.limit(0)
    frames = [t.read().select(*LOAD_COLUMNS) for t in tables.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- cleaned CSV per slice --------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def canonical_cells(records: DataFrame) -> DataFrame:
    """Replace the time cell with its canonical text, empty when it does not parse."""
    seconds = F.coalesce(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    day = F.coalesce(F.date_format("event_time", "yyyy-MM-dd"), F.lit(""))
    canon = F.when(F.col("accuracy") == "day", day).otherwise(seconds)
    cells = F.transform("cells", lambda c, i: F.when(i == F.col("time_col"), canon).otherwise(c))
    return records.withColumn("cells", cells)


def quoted_line(cells: str = "cells") -> Column:
    """One CSV line with every field quoted and quotes doubled; nulls as empty fields."""
    quoted = F.transform(
        cells, lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
    )
    return F.array_join(quoted, ",")


def write_slice_files(headers: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/category=<c>/span=<s>/period=<p>``, one UTF-8 file per row of ``headers``.

    ``headers`` has each slice's header as ``line``; its records follow in ``load_pos`` order.
    Rows of a slice go to one task so that the slice becomes one file. Returns the lines.
    """
    lines = headers.select(*E.SLICE, F.lit(1).alias("line_no"), "line").unionByName(
        records.select(*E.SLICE, (F.col("load_pos") + 1).alias("line_no"), quoted_line("cells").alias("line"))
    )
    placed = lines.repartition(*E.SLICE).sortWithinPartitions(*E.SLICE, "line_no")
    placed.select(*E.SLICE, "line").write.partitionBy(*E.SLICE).text(out_dir)
    return lines


def download_slices(parts: DataFrame, specs: DataFrame, out_dir: str) -> list[str]:
    """Write one cleaned CSV per slice that passes its checks, also if it has no records.

    Files of failed slices are listed in ``out_dir/_quarantine``. Returns the categories written.
    """
    records, loaded, quarantined = load_slices(parts)
    catalogue = F.broadcast(specs.select("category", "columns", "time_col", "accuracy"))
    headers = loaded.join(catalogue, "category").select(*E.SLICE, quoted_line("columns").alias("line"))
    write_slice_files(headers, canonical_cells(records.join(catalogue, "category")), out_dir)
    quarantined.write.parquet(f"{out_dir}/_quarantine")
    return sorted(r["category"] for r in loaded.select("category").distinct().collect())


def read_back_csv(spark: SparkSession, out_dir: str, categories: list[str]) -> DataFrame:
    """Read the written CSVs back: one row per record with its 1-based line in the file."""
    frames = []
    for category in categories:
        raw = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.txt")
            .csv(f"{out_dir}/category={category}")
        )
        names = raw.columns
        path = F.col("_metadata.file_path")
        frame = raw.select(
            F.lit(category).alias("category"),
            F.regexp_extract(path, r"/span=([^/]+)/", 1).alias("span"),
            F.regexp_extract(path, r"/period=([^/]+)/", 1).alias("period"),
            path.alias("file"),
            F.monotonically_increasing_id().alias("read_order"),
            F.transform(F.array(*[F.col(f"`{n}`") for n in names]), lambda c: F.nullif(c, F.lit(""))).alias("cells"),
        )
        frames.append(frame)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    numbered = number_within(out, ["file"], [F.col("read_order").asc()], "line_no")
    return numbered.select("category", "span", "period", "line_no", "cells")


def run_download_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    files = E.read_export_files(spark, data_dir)
    specs = read_specs(spark, data_dir)
    out_dir = run_dir(spark, "download_slices")
    categories = download_slices(stage_parts(spark, files, specs), specs, out_dir)
    if not categories:
        return spark.createDataFrame([], "category string, span string, period string, line_no int, cells array<string>")
    return read_back_csv(spark, out_dir, categories)


# ---- categories without a column list ----------------------------------------------------------

def header_checked_parts(files: DataFrame, specs: DataFrame, category: str) -> DataFrame:
    """Newest-fetch parts of a category whose spec lists no columns.

    The expected header is the lowest part's own header; every other part must agree.
    """
    parts = E.part_status(
        E.with_part_lines(E.decode_parts(E.newest_fetch(files.where(F.col("category") == category)))), specs
    )
    file_header = parts.groupBy(*E.SLICE).agg(F.min_by("header", "part_no").alias("file_header"))
    parts = parts.join(F.broadcast(file_header), E.SLICE).withColumn(
        "expected_header", F.coalesce("expected_header", "file_header")
    )
    status = (
        F.when(~F.col("valid"), "bad_encoding")
        .when(F.col("n_kept") < 2, "too_short")
        .when(~F.col("header").eqNullSafe(F.col("expected_header")), "header_mismatch")
        .otherwise("ok")
    )
    return parts.withColumn("status", status).select(
        *E.FETCH, "part_no", "file_id", "path", "valid", "status", "n_kept", "header", "data",
        "time_col", "time_col2", "accuracy",
    )


def download_goods_operations(
    spark: SparkSession, files: DataFrame, specs: DataFrame, out_dir: str, category: str = "C15"
) -> DataFrame:
    """Download-only job for a category with a time position but no column list.

    Each slice is parsed under its own file header, ordered by the time cell (written
    canonically) and saved as one UTF-8 CSV per slice: the header, then every record
    with all fields quoted. Files of failed slices are listed in ``out_dir/_quarantine``. Returns the written lines with their 1-based place.
    """
    parts = header_checked_parts(files, specs, category)
    parts = parts.withColumn("accuracy", F.coalesce("accuracy", F.lit("seconds")))
    records, loaded, quarantined = load_slices(parts)
    timing = specs.select("category", "time_col", F.coalesce("accuracy", F.lit("seconds")).alias("accuracy"))
    cleaned = canonical_cells(records.join(F.broadcast(timing), "category"))
    header = parts.join(F.broadcast(loaded), E.FETCH, "left_semi").groupBy(*E.SLICE)
    lines = write_slice_files(header.agg(F.min_by("header", "part_no").alias("line")), cleaned, out_dir)
    quarantined.write.parquet(f"{out_dir}/_quarantine")
    return lines


def run_download_goods_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "report_files")
    out_dir = run_dir(spark, "goods_operations")
    return download_goods_operations(spark, files, read_specs(spark, data_dir), out_dir)
