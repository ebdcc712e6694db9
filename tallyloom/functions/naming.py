"""Names of the year and quarter tables that daily loads are routed to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_table(display_name: str, day: str | Column) -> Column:
    """``'<display_name> <yyyy>'`` for the year of ``day``."""
    return F.format_string("%s %d", F.lit(display_name), F.year(day))


def quarter_table(display_name: str, day: str | Column) -> Column:
    """``'<display_name> Q<q> <yyyy>'`` for the quarter of ``day``."""
    return F.format_string("%s Q%d %d", F.lit(display_name), F.quarter(day), F.year(day))


def routed_table(display_name: str, route: str | None, day: str | Column) -> Column:
    """Target table for a row of business date ``day`` under a category's route."""
    if route == "year":
        return year_table(display_name, day)
    if route == "quarter":
        return quarter_table(display_name, day)
    return F.lit(display_name)


def sql_year_table(display_name: str, day: str) -> str:
    return f"'{display_name} ' || CAST(year({day}) AS VARCHAR)"


def sql_quarter_table(display_name: str, day: str) -> str:
    return f"'{display_name} Q' || CAST(quarter({day}) AS VARCHAR) || ' ' || CAST(year({day}) AS VARCHAR)"
