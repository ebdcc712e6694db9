"""The report catalogue: one row per category code.

``category_specs`` is a fixed catalogue (16 codes) giving each category's display
name, export columns in order, 0-based time column positions, time accuracy, how daily
loads are routed (``none``, ``year`` or ``quarter``) and the hour its business day
starts. Being fixed and tiny, it is read to the driver as plain values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.landed import read_table


@dataclass(frozen=True)
class CategorySpec:
    category: str
    display_name: str | None
    columns: tuple[str, ...] | None
    time_col: int | None
    time_col2: int | None
    accuracy: str | None
    route: str | None
    day_start_hour: int

    @property
    def loadable(self) -> bool:
        return bool(self.columns)

    @property
    def routed(self) -> bool:
        """Whether the category's records go into maintained tables."""
        return self.loadable and self.route is not None


def read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_specs")


def load_specs(spark: SparkSession, data_dir: str) -> dict[str, CategorySpec]:
    rows = read_specs(spark, data_dir).collect()
    return {
        r["category"]: CategorySpec(
            r["category"], r["display_name"],
            tuple(r["columns"]) if r["columns"] is not None else None,
            r["time_col"], r["time_col2"], r["accuracy"], r["route"], r["day_start_hour"],
        )
        for r in rows
    }


def spec_for(spark: SparkSession, data_dir: str, category: str) -> CategorySpec:
    specs = load_specs(spark, data_dir)
    if category not in specs:
        raise KeyError(f"unknown category {category!r}")
    return specs[category]
