"""Goods that customers often buy in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.reports import covered_once
from tallyloom.session import run_dir
from tallyloom.sources.landed import load_current

LEAST_PER_MILLE = 1  # of all orders


def goods_bought_together(sales: DataFrame, least_per_mille: int = LEAST_PER_MILLE) -> DataFrame:
    """Sets of two or more goods that at least ``least_per_mille`` of all orders contain.

    ``sales`` has ``order_no`` and ``goods_code``. ``lift`` compares a set's share of all orders
    with what it would be if its goods were bought independently. Larger sets are only looked
    for among orders that hold a frequent smaller one, so a product in nearly every order does
    not bring up all its pairs.
    """
    orders = sales.where("order_no IS NOT NULL AND goods_code IS NOT NULL").groupBy("order_no").agg(F.collect_set("goods_code").alias("items"))
    # The search reads the orders several times.
    spark, path = sales.sparkSession, run_dir(sales.sparkSession, "orders")
    orders.select("items").write.parquet(path)
    orders = spark.read.parquet(path)
    total = orders.count()
    if not total:
        return spark.createDataFrame([], "goods array<string>, orders bigint, lift double")
    # A little less, since the share is rounded; the exact condition follows.
    found = FPGrowth(itemsCol="items", minSupport=(least_per_mille - 1e-6) / 1000).fit(orders).freqItemsets
    found = found.where(F.col("freq") * 1000 >= least_per_mille * total)
    # No more frequent goods than 1000 times the goods of an average order.
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("goods"), F.col("freq").alias("orders"))
    shares = sets.select("goods", "orders", F.explode("goods").alias("item")).join(F.broadcast(single), "item")
    return shares.groupBy("goods", "orders").agg((F.col("orders") / total / F.product("share")).alias("lift"))


def run_goods_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = covered_once(load_current(spark, data_dir, "concession_lines"))
    return goods_bought_together(sales.where("sale_type = '销售'"))
