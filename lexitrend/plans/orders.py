"""Order-line jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrend.operators import orders as O
from lexitrend.settings import work_path
from lexitrend.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.distinct_lines(_lines(spark, tables_dir))


def orphan_order_lines(spark: SparkSession, tables_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Write lines whose product is unknown to a quarantine table and return it."""
    out = quarantine_dir or work_path(spark, "orphan-lines")
    O.orphan_order_lines(_lines(spark, tables_dir), _products(spark, tables_dir)) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def product_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.product_order_counts(_lines(spark, tables_dir), _products(spark, tables_dir))


def reorder_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.reorder_rate_by_product(_lines(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.basket_size_distribution(_lines(spark, tables_dir))


def department_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.department_line_share(_lines(spark, tables_dir), _products(spark, tables_dir))


def order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_baskets(_lines(spark, tables_dir), _products(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    return O.frequent_itemsets(_lines(spark, tables_dir), min_support)


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.2) -> DataFrame:
    return O.association_rules(_lines(spark, tables_dir), min_support, min_confidence)


def cart_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """The products that shoppers often put into the cart one after another."""
    return O.cart_sequences(_lines(spark, tables_dir), min_support)
