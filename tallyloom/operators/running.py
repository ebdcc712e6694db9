"""Running sums and last-seen values over groups of any size.

A window function would send each group to one task. Here rows are first dealt out by ranges
of group and order, so that a large group spreads over many tasks, and the window runs within
each range. Of every range only the first group can go on from the one before, so what has to
be carried over is one small row for each range at most; it joins back as a broadcast.

``as_of`` builds on that: it gives each row of one table the latest row of another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import run_dir

_RANGE, _NTH, _END, _CARRIED = "__range", "__nth", "__end", "__carried"


def running(
    df: DataFrame, group: Sequence[str], order: Sequence[Column],
    sums: Mapping[str, str] | None = None, lasts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running values from each group's first row up to and including the current one.

    ``sums`` and ``lasts`` map new columns to the columns they are made from: the sum so far,
    and the latest value that isn't null. ``order`` must break every tie. Null is a group too.
    """
    sums, lasts, group = dict(sums or {}), dict(lasts or {}), list(group)
    names = [*sums, *lasts]
    ranged = df.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], *order).withColumn(_RANGE, F.spark_partition_id())
    within = Window.partitionBy(_RANGE, *group).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranged.select(
        *df.columns, _RANGE, F.row_number().over(within).alias(_NTH),
        *[F.sum(c).over(so_far).alias(name) for name, c in sums.items()],
        *[F.last(c, ignorenulls=True).over(so_far).alias(name) for name, c in lasts.items()],
    )
    # Both uses below must see the same ranges, so the rows are written once.
    spark, path = df.sparkSession, run_dir(df.sparkSession, "running")
    own.write.parquet(path)
    own = spark.read.schema(own.schema).parquet(path)

    ends = own.groupBy(_RANGE, *group).agg(F.max_by(F.struct(*names), _NTH).alias(_END))
    before = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.struct(
        *[F.sum(f"{_END}.{name}").over(before).alias(name) for name in sums],
        *[F.last(f"{_END}.{name}", ignorenulls=True).over(before).alias(name) for name in lasts],
    )
    going_on = ends.select(
        F.col(_RANGE).alias("__own_range"), *[F.col(g).alias(f"__own_{i}") for i, g in enumerate(group)],
        carried.alias(_CARRIED), F.count("*").over(before).alias("__earlier"),
    ).where("__earlier > 0").drop("__earlier")
    same = [F.col(_RANGE) == F.col("__own_range")]
    same += [F.col(g).eqNullSafe(F.col(f"__own_{i}")) for i, g in enumerate(group)]
    joined = own.join(F.broadcast(going_on), same, "left")
    total = {name: F.when(F.col(_CARRIED).isNull(), F.col(name)).otherwise(
        F.coalesce(F.col(name) + F.col(f"{_CARRIED}.{name}"), F.col(name), F.col(f"{_CARRIED}.{name}"))) for name in sums}
    latest = {name: F.coalesce(F.col(name), F.col(f"{_CARRIED}.{name}")) for name in lasts}
    return joined.select(*df.columns, *[c.alias(name) for name, c in (total | latest).items()])


def as_of(
    left: DataFrame, right: DataFrame, on: Sequence[str], time: str, tie_break: Sequence[str], name: str = "latest"
) -> DataFrame:
    """``left`` with ``name``: the row of ``right`` with equal ``on`` and the latest ``time`` up to its own.

    Among equal times the last by ``tie_break`` counts; both tables have these columns. Rows
    with a null in ``on`` or ``time`` have no match and stay.
    """
    keys = [*on, time, *tie_break]
    values = [c for c in right.columns if c not in on]
    right = right.where(" AND ".join(f"{c} IS NOT NULL" for c in (*on, time)))
    matches = right.select(*keys, F.struct(*values).alias("__match"))
    rows = left.select(*keys, F.struct(*[c for c in left.columns if c not in keys]).alias("__row"))
    both = matches.unionByName(rows, allowMissingColumns=True).withColumn("__side", F.col("__row").isNotNull())
    order = [F.col(c).asc() for c in (time, "__side", *tie_break)]
    found = running(both, on, order, lasts={name: "__match"}).where("__side")
    own = [F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in left.columns]
    return found.select(*own, name)
