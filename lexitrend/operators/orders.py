"""Grocery order lines: de-duplication, orphans, per-product and per-order summaries.

An order line is identified by (order_id, add_to_cart_order), and rows equal in that key
are exact copies. De-duplication, per-order, per-(product, order) and per-product steps
are all partial aggregates, so a product on a tenth (or a third) of all lines, or one
very large order, is combined on the map side before any shuffle. Spark chooses by size in bytes
whether the product table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.fpm import FPGrowth, PrefixSpan

from lexitrend.operators.skew import join_per_key
from lexitrend.settings import parts_for, stored

TASK_LINES = 500_000
LINE_KEY = ["order_id", "add_to_cart_order"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, add_to_cart_order).

    A partial aggregate on the line key: copies are dropped on the map side, and hashing
    on both key columns spreads even an order that holds a third of all lines.
    """
    return lines.dropDuplicates(LINE_KEY).select(*LINE_COLUMNS)


def orphan_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, repeats included, whose product_id is missing from the product table."""
    ids = products.select("product_id")
    return lines.join(ids, "product_id", "left_anti").select(*LINE_COLUMNS)


def product_order_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines and orders per product, with its name (null when not in the catalogue).

    Lines are hashed once on (product_id, order_id): copies of a line share both, so the
    de-duplication and the per-(product, order) count run in place, and a hot product is
    still spread over its many orders. Only per-(product, order) partial counts move after.
    A task gets about ``TASK_LINES`` lines, however many there are.
    """
    by_pair = lines.repartition(parts_for(lines, TASK_LINES), "product_id", "order_id")
    per_order = (by_pair.dropDuplicates(LINE_KEY + ["product_id"])
                 .groupBy("product_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines")))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"))
    names = products.select("product_id", "product_name")
    return (per_product.join(names, "product_id", "left")
            .select("product_id", "product_name", "n_lines", "n_orders"))


def reorder_rate_by_product(lines: DataFrame) -> DataFrame:
    # copies of a line agree in every column, so the filter can run before de-duplication
    known = distinct_lines(lines.where(F.col("reordered").isNotNull()))
    return (known.groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_known"),
                 F.count_if(F.col("reordered") == 1).cast("bigint").alias("n_reordered"))
            .withColumn("reorder_rate", F.col("n_reordered") / F.col("n_known")))


def basket_sizes(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    return (basket_sizes(lines).groupBy(F.col("size").cast("bigint").alias("size"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_orders")))


def department_line_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of distinct lines per department; lines of unknown products left out."""
    depts = products.select("product_id", "department")
    # Lines are counted per product first, so a product on very many lines is one row in the join.
    per_product = distinct_lines(lines).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (per_product.join(depts, "product_id")
              .groupBy("department").agg(F.sum("_n").cast("bigint").alias("n_lines")))
    total = F.sum("n_lines").over(Window.partitionBy())
    return counts.select("department", "n_lines", (F.col("n_lines") / total).alias("share"))


def order_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: product names of its lines sorted by code point, and its line count.

    A task gets about ``TASK_LINES`` lines, however many there are: a product on very many lines
    is spread over several tasks to get its name. Only an order's own lines have to meet in one.
    """
    names = products.select("product_id", "product_name")
    parts = parts_for(lines, TASK_LINES)
    distinct = lines.select(*LINE_KEY, "product_id").repartition(parts, *LINE_KEY).dropDuplicates(LINE_KEY)
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (join_per_key(distinct, names, "product_id", LINE_KEY, per_product)
            .repartition(parts, "order_id").groupBy("order_id")
            .agg(F.sort_array(F.collect_list("product_name")).alias("basket"),
                 F.count(F.lit(1)).cast("bigint").alias("n_lines")))


def product_sets(lines: DataFrame) -> DataFrame:
    """Per order, its distinct product_ids (the basket as a set)."""
    return (lines.select("order_id", "product_id").groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def fit_itemsets(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2):
    """Fit MLlib's parallel FP-growth on the order baskets.

    FP-growth grows conditional trees per item group instead of enumerating item pairs
    per basket, and only items above ``min_support`` (at most avg basket / min_support of
    them) are listed on the driver.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    baskets = product_sets(lines)
    return fp.fit(baskets), baskets


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    model, baskets = fit_itemsets(lines, min_support)
    n_orders = baskets.select(F.count(F.lit(1))).scalar()
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("n_orders"),
        (F.col("freq") / n_orders).alias("support"))


def association_rules(lines: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> consequent from the frequent itemsets, by confidence."""
    model, _ = fit_itemsets(lines, min_support, min_confidence)
    return (model.associationRules
            .where(F.col("confidence") >= min_confidence)
            .select(F.array_sort("antecedent").alias("antecedent"),
                    F.col("consequent")[0].alias("consequent"),
                    "confidence", "lift", "support"))


def cart_sequences(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sequences of two or more products that at least ``min_support`` of all orders follow.

    A product's place in an order is its first one there. Returns products, n_orders, support and
    share: of the orders with all these products, the part that took them in this sequence.

    PrefixSpan finds the sequences in one projection per frequent beginning, and FP-growth counts
    the same products in any sequence; a sequence is never more frequent than its products, so none
    lacks its count.
    """
    carts = stored(
        lines.where("product_id is not null").groupBy("order_id", "product_id")
        .agg(F.min("add_to_cart_order").alias("place"))
        .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("place", "product_id"))).alias("placed"))
        .select(F.col("placed.product_id").alias("items"),
                F.transform("placed.product_id", lambda p: F.array(p)).alias("sequence")), "carts")
    n_orders = lines.select(F.count_distinct("order_id")).scalar()
    # Both algorithms round the support up to whole orders, so they get a hair less than asked for.
    floor = min_support * (1 - 1e-9)
    in_sequence = (PrefixSpan(minSupport=floor, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(carts)
                   .where(F.size("sequence") > 1)
                   .select(F.flatten("sequence").alias("products"), F.col("freq").alias("n_orders")))
    together = (FPGrowth(itemsCol="items", minSupport=floor).fit(carts).freqItemsets
                .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_together")))
    return (in_sequence.withColumn("items", F.array_sort("products")).join(together, "items")
            .withColumn("support", F.col("n_orders") / n_orders)
            .where(F.col("support") >= min_support)
            .select("products", "n_orders", "support", (F.col("n_orders") / F.col("n_together")).alias("share")))
