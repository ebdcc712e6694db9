"""What goods cost when they were sold, and how much of them came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck, times
from tallyloom.operators.reports import (
    SETTLED_AMOUNT_TEXT, SETTLED_COUNT_TEXT, SUM_TYPE, clean_cinema, clean_cinema_sql, covered_once, settled_amount, settled_count,
)
from tallyloom.operators.running import as_of, running
from tallyloom.sources.landed import POSITION, load_current

ORDER = ["span", "period", "part_no", "row_no"]


def _cinema_key() -> F.Column:
    """The cleaned cinema name; a null one matches nothing."""
    return F.when(F.col("cinema_name").isNotNull(), clean_cinema("cinema_name"))


def sale_cost_as_of(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Each concession sale with the average cost its goods had in that cinema when it was made.

    The cost is that of the latest stock record at or before the sale, with the same cinema
    and goods and a readable ``avg_cost``. Returns are negative. Sales without such a record
    stay, with null costs.
    """
    costs = stock.select(
        _cinema_key().alias("cinema"), "goods_code", "event_time", *ORDER, settled_amount("avg_cost").alias("avg_cost")
    ).where("avg_cost IS NOT NULL")
    sold = sales.select(
        _cinema_key().alias("cinema"), "goods_code", "event_time", *POSITION, settled_count("quantity").alias("quantity")
    )
    found = as_of(sold, costs, ["cinema", "goods_code"], "event_time", ORDER, "stock")
    return found.select(
        *POSITION, "goods_code", F.col("stock.event_time").alias("cost_time"),
        F.col("stock.avg_cost").cast(SUM_TYPE).alias("unit_cost"),
        (F.col("stock.avg_cost") * F.col("quantity")).cast(SUM_TYPE).alias("cost"),
    )


def run_sale_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = covered_once(load_current(spark, data_dir, "concession_lines"))
    return sale_cost_as_of(sales, load_current(spark, data_dir, "stock_moves"))


def _key_sql(table: str) -> str:
    return f"CASE WHEN {table}.cinema_name IS NOT NULL THEN {clean_cinema_sql(f'{table}.cinema_name')} END"


SALE_COST_AS_OF_SQL = (
    f"WITH {duck.current_cte('c', 'concession_lines')}, {duck.timed('s', 'c', 'sale_time')}, "
    f"{duck.current_cte('m', 'stock_moves')}, {duck.timed('k', 'm', 'move_time')}, "
    "sold AS (SELECT * FROM s WHERE NOT (span = 'day' AND substr(period, 1, 7) IN (SELECT period FROM concession_lines WHERE span = 'month'))), "
    f"costs AS (SELECT *, CAST(avg_cost AS DECIMAL(14,2)) AS cost_each FROM k WHERE regexp_matches(avg_cost, '{SETTLED_AMOUNT_TEXT}')), "
    "found AS (SELECT sold.*, costs.event_time AS cost_time, costs.cost_each, row_number() OVER ("
    "PARTITION BY sold.span, sold.period, sold.part_no, sold.row_no "
    "ORDER BY costs.event_time DESC NULLS LAST, costs.span DESC, costs.period DESC, costs.part_no DESC, costs.row_no DESC) AS nth "
    f"FROM sold LEFT JOIN costs ON {_key_sql('sold')} = {_key_sql('costs')} AND sold.goods_code = costs.goods_code "
    "AND costs.event_time <= sold.event_time) "
    "SELECT span, period, snapshot, part_no, row_no, goods_code, cost_time, CAST(cost_each AS DECIMAL(38,2)) AS unit_cost, "
    f"CAST(cost_each * CASE WHEN regexp_matches(quantity, '{SETTLED_COUNT_TEXT}') THEN CAST(quantity AS INTEGER) END AS DECIMAL(38,2)) AS cost "
    "FROM found WHERE nth = 1"
)


# ---- ledger of each product ---------------------------------------------------------------

QUANTITIES = {"received": "in_qty", "sold": "sales_qty", "lost": "loss_qty"}


def stock_running_change(stock: DataFrame) -> DataFrame:
    """Every stock record with what its product had received, sold and lost by then in all cinemas.

    Records go by event time, unreadable ones from the start of their slice. Quantities that
    can't be read count as 0.
    """
    placed = F.coalesce("event_time", times.slice_first_day().cast("timestamp_ntz")).alias("at")
    read = [F.coalesce(settled_amount(c), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_now") for name, c in QUANTITIES.items()]
    rows = stock.select(*POSITION, "goods_code", placed, *read)
    order = [F.col(c).asc() for c in ("at", *ORDER)]
    totals = running(rows, ["goods_code"], order, sums={name: f"{name}_now" for name in QUANTITIES})
    sums = [F.col(name).cast(SUM_TYPE).alias(name) for name in QUANTITIES]
    return totals.select(*POSITION, "goods_code", *sums, F.expr("received - sold - lost").cast(SUM_TYPE).alias("change"))


def run_stock_running_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_running_change(load_current(spark, data_dir, "stock_moves"))


def _so_far_sql(column: str) -> str:
    read = f"CASE WHEN regexp_matches({column}, '{SETTLED_AMOUNT_TEXT}') THEN CAST({column} AS DECIMAL(14,2)) ELSE 0 END"
    return f"CAST(sum({read}) OVER so_far AS DECIMAL(38,2))"


STOCK_RUNNING_CHANGE_SQL = (
    f"WITH {duck.current_cte('c', 'stock_moves')}, {duck.timed('t', 'c', 'move_time')}, "
    f"r AS (SELECT span, period, snapshot, part_no, row_no, goods_code, "
    + ", ".join(f"{_so_far_sql(c)} AS {name}" for name, c in QUANTITIES.items())
    + " FROM t WINDOW so_far AS (PARTITION BY goods_code ORDER BY "
    f"coalesce(event_time, CAST({times.sql_slice_first_day()} AS TIMESTAMP)), span, period, part_no, row_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT *, CAST(received - sold - lost AS DECIMAL(38,2)) AS change FROM r"
)
