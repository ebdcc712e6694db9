"""Date-partitioned Parquet tables and their staged commit.

A maintained table is a managed catalog table ``USING parquet``, partitioned by one or more
columns (a date, or a target table name and a date). Its database lies in a folder that the
caller names. Jobs never delete rows one by one; they replace whole partitions:

1. *Stage*: the new content of every affected partition is written to a fresh
   staging folder. This cuts the lineage to the table, which Spark cannot overwrite
   while reading it, and means a failure before the commit leaves the table untouched.
2. *Commit*: ``INSERT OVERWRITE`` in dynamic mode replaces every partition that has staged
   rows; requested partitions without staged rows are dropped. Other partitions' files are
   never touched. The staging folder goes once the commit is over.

Every step is a pure function of the staged rows and the requested partitions, so a
commit that is repeated after a failure ends in the same state. The protocol assumes a
single writer per table; commits are not atomic across partitions.

Later sessions find the tables through the catalog, so scheduled jobs need a persistent one
(a Hive metastore); Spark's in-memory catalog lasts as long as its application.
"""

from __future__ import annotations

import contextlib
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.session import remove_run_dir, run_dir

# The partition value that stands for null in folder names and partition listings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_key(values: Iterable) -> tuple[str, ...]:
    """Partition values as text, the form in which partitions are listed and compared."""
    return tuple(NULL_PARTITION if v is None else str(v) for v in values)


def touched_partitions(rows: DataFrame, cols: Sequence[str]) -> set[tuple]:
    """The partitions that ``rows`` fall in: one small row for each reaches the driver."""
    return {partition_key(r) for r in rows.select(*cols).distinct().collect()}


class PartitionedTable:
    """Table ``name`` of the database in ``folder``, partitioned by ``partition_cols``."""

    def __init__(self, spark: SparkSession, folder: str, name: str, partition_cols: Sequence[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name
        self.partition_cols = list(partition_cols)
        self.database = "tallyloom_" + hashlib.sha256(self.folder.encode()).hexdigest()[:16]

    @property
    def ident(self) -> str:
        return f"{quote(self.database)}.{quote(self.name)}"

    def create(self, schema: T.StructType) -> "PartitionedTable":
        """Create the table if absent; partition columns go last, as Spark stores them."""
        if self.spark.catalog.tableExists(self.ident):
            return self
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION {_text_literal(self.folder)}"
        )
        fields = [f for f in schema.fields if f.name not in self.partition_cols]
        fields += [schema[c] for c in self.partition_cols]
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
        parts = ", ".join(quote(c) for c in self.partition_cols)
        partitioned = f"PARTITIONED BY ({parts})" if self.partition_cols else ""
        # As an option of the table, the overwrite mode needs no change of session settings,
        # so several tables can commit at once.
        self.spark.sql(
            f"CREATE TABLE {self.ident} ({cols}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' 'dynamic') {partitioned}"
        )
        return self

    @property
    def schema(self) -> T.StructType:
        return self.spark.table(self.ident).schema

    def partition_values(self) -> list[tuple]:
        """Values of every partition, one tuple per partition."""
        if not self.partition_cols:
            return []
        listed = self.spark.sql(f"SHOW PARTITIONS {self.ident}").collect()
        return [tuple(_unescape(part.partition("=")[2]) for part in r[0].split("/")) for r in listed]

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.ident)
        return self.spark.table(self.ident)

    def _aligned(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(quote(f.name)).cast(f.dataType) for f in self.schema.fields])

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Group rows by partition before a partitioned write.

        Without this every task writes a file into every partition it holds rows for,
        so a daily table gains tasks times days small files. ``REBALANCE`` shuffles by
        the partition columns, and adaptive execution splits a partition holding a
        hot key across several tasks and merges small ones.
        """
        if not self.partition_cols:
            return df
        return df.hint("rebalance", *self.partition_cols)

    def append(self, df: DataFrame) -> None:
        """Append rows as they are; duplicates are kept."""
        self._balanced(self._aligned(df)).write.insertInto(self.ident, overwrite=False)

    @contextlib.contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` in the table's columns, written to a staging folder for as long as the block runs."""
        path = run_dir(self.spark, "staging")
        aligned = self._aligned(df)
        try:
            aligned.write.parquet(path)
            yield self.spark.read.schema(aligned.schema).parquet(path)
        finally:
            remove_run_dir(self.spark, path)

    def replace_where(
        self, new_rows: DataFrame, match, staged: bool = False, present: set[tuple] | None = None
    ) -> None:
        """Replace every existing partition ``match(values)`` accepts, plus those of ``new_rows``.

        For tables partitioned by target table and slice: replacing a slice means
        replacing it in whichever target tables it landed before and lands now.
        ``staged`` says ``new_rows`` already come from a staged copy that does not read
        this table, so they need no second staging; ``present`` may then name the
        partitions those rows fall in, when the caller already knows them.
        """
        if not staged:
            with self.staged(new_rows) as copy:
                return self.replace_where(copy, match, staged=True)
        if present is None:
            present = touched_partitions(new_rows, self.partition_cols)
        existing = {p for p in self.partition_values() if match(p)}
        self._commit(new_rows, present, existing | present)

    def replace_partitions(
        self, new_rows: DataFrame, partitions: Iterable[tuple], staged: bool = False,
        present: set[tuple] | None = None,
    ) -> None:
        """Make each partition in ``partitions`` hold exactly its rows in ``new_rows``.

        ``new_rows`` must only hold rows of the requested partitions. Partitions outside
        the request are left alone; requested partitions without new rows are dropped.
        ``staged`` and ``present`` are as for ``replace_where``.
        """
        requested = {partition_key(p) for p in partitions}
        if not staged:
            with self.staged(new_rows) as copy:
                return self.replace_partitions(copy, requested, staged=True)
        if present is None:
            present = touched_partitions(new_rows, self.partition_cols)
        stray = present - requested
        if stray:
            raise ValueError(f"staged rows fall outside the requested partitions: {sorted(stray)}")
        self._commit(new_rows, present, requested)

    def _commit(self, rows: DataFrame, present: set[tuple], requested: set[tuple]) -> None:
        if present:
            self._balanced(self._aligned(rows)).write.insertInto(self.ident, overwrite=True)
        self.drop_partitions(requested - present)

    def drop_partitions(self, partitions: Iterable[tuple]) -> None:
        """Drop the given partitions with their files; absent ones do no harm."""
        wanted = {partition_key(p) for p in partitions}
        # Spark takes long to analyze a statement that names hundreds of absent partitions.
        specs = [self._spec(values) for values in sorted(wanted.intersection(self.partition_values()))] if wanted else []
        if specs:
            self.spark.sql(f"ALTER TABLE {self.ident} DROP IF EXISTS {', '.join(specs)}")

    def _spec(self, values: tuple) -> str:
        pairs = [
            f"{quote(c)} = {'null' if v == NULL_PARTITION else _text_literal(v)}"
            for c, v in zip(self.partition_cols, values)
        ]
        return f"PARTITION ({', '.join(pairs)})"


_KEY_SEPARATOR = "\u0001"


def partition_filter(cols: Sequence[str], values: Iterable[tuple]) -> Column:
    """Rows whose partition values are one of ``values``, as a single ``isin``.

    The key joins only partition columns, so Spark still prunes partitions, and the
    expression stays one hashed set lookup however many partitions are listed.
    """
    keys = sorted({_KEY_SEPARATOR.join(partition_key(p)) for p in values})
    if not keys:
        return F.lit(False)
    parts = [F.coalesce(F.col(quote(c)).cast("string"), F.lit(NULL_PARTITION)) for c in cols]
    return F.concat_ws(_KEY_SEPARATOR, *parts).isin(*keys)


class CommitLog:
    """Marker files in a table's folder that say what has been committed, as pairs of names.

    A marker is written only after its commit finished, so a run stopped at any point and
    started again with the same arguments redoes at most the step it was in, which is safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str, value: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}={value}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def done(self, name: str, value: str) -> bool:
        path, fs = self._path(name, value)
        return bool(fs.exists(path))

    def values(self, name: str) -> list[str]:
        """Every value marked under ``name``."""
        pattern, fs = self._path(name, "*")
        return sorted(s.getPath().getName().partition("=")[2] for s in fs.globStatus(pattern) or [])

    def mark(self, name: str, value: str) -> None:
        path, fs = self._path(name, value)
        fs.create(path, True).close()


def _unescape(raw: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), raw)


def new_table(
    spark: SparkSession, purpose: str, name: str, schema: T.StructType, partition_cols: Sequence[str]
) -> PartitionedTable:
    """A new, empty table under a fresh run folder of the shared folder."""
    return PartitionedTable(spark, run_dir(spark, purpose), name, partition_cols).create(schema)
