"""Explicit schemas for the input tables, and readers that apply them.

Reading with a declared schema avoids inference passes over the data and makes a schema
drift in the files fail loudly instead of changing query results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOPICS_SCHEMA = T.StructType([
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("terms", T.StringType()),
    T.StructField("term_weights", T.StringType()),
])

LABELLED_HEADLINES_SCHEMA = T.StructType([
    T.StructField("headline", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("pub_year", T.IntegerType()),
])

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle", T.StringType()),
    T.StructField("department", T.StringType()),
])

SEARCHES_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("searched_at", T.TimestampType()),
])

QUOTED_HEADLINES_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("headline", T.StringType()),
    T.StructField("quoted_at", T.TimestampType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SCHEMAS = {
    "articles": ARTICLES_SCHEMA,
    "topics": TOPICS_SCHEMA,
    "labelled_headlines": LABELLED_HEADLINES_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "searches": SEARCHES_SCHEMA,
    "quoted_headlines": QUOTED_HEADLINES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), name)
