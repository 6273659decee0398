"""Product marts of the web shop, rebuilt from its silver tables: what sells together, at what discount, and how long stock lasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import half_up_ratio, ts_literal
from stratum.operators.joins import join_spread
from stratum.plans.commerce import DEFAULT_AS_OF, current_products, silver_order_items_table, silver_orders_table, unnumbered_products, valid_orders


def product_pairs(items: DataFrame) -> DataFrame:
    """How often two products share an order, and how strongly one goes with the other.

    A basket is the set of an order's known products, so repeated lines count once. It is no longer than the order
    itself, and its pairs are counted in each task before they are shuffled. Each pair appears once, in string order.
    """
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).where(F.size("products") > 0)
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    first = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    together = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counted = (
        together.join(sold.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(baskets.agg(F.count("*").alias("_baskets"))))  # one row
    )
    both = F.col("orders_together").cast("double")
    return counted.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (both / F.col("orders_a")).alias("confidence_a_to_b"),
        (both / F.col("orders_b")).alias("confidence_b_to_a"),
        (both * F.col("_baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def sales_by_product_version(items: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per version of a product in force when it was ordered, and the discount from that version's price.

    A line belongs to the product's version with the latest known effective date up to the order's date; of versions with
    the same date, the last one counts. Lines without such a version stay, with NULL version columns. A product's
    versions are few, so they meet its lines as one row; lines of a best seller are spread over tasks.
    """
    # Versions of a product end in their order, the current one last.
    last = F.max_by(F.struct("category_name", F.col("price").alias("list_price")), F.struct("is_current", "end_date"))
    dated = history.where(F.col("effective_date").isNotNull()).groupBy("product_id", "effective_date").agg(last.alias("version"))
    versions = dated.groupBy("product_id").agg(F.collect_list(F.struct("effective_date", "version")).alias("versions"))
    lines = items.select("product_id", "order_id", "order_date", "quantity", "line_total")
    in_force = F.array_max(F.filter("versions", lambda v: v["effective_date"] <= F.col("order_date")))
    sold = join_spread(lines, versions, "product_id").withColumn("_of", in_force).select(*lines.columns, "_of.effective_date", "_of.version.*")
    keys = ["product_id", "effective_date", "category_name", "list_price"]
    # Summed per order first, which spreads large groups and leaves one row for each order to count.
    per_order = sold.groupBy(*keys, "order_id").agg(
        F.sum("quantity").alias("_quantity"),
        F.sum("line_total").alias("_revenue"),
        F.sum(F.col("quantity") * F.col("list_price") - F.col("line_total")).alias("_discount"),
    )
    return per_order.groupBy(*keys).agg(
        F.count("order_id").alias("order_count"),
        F.sum("_quantity").cast("long").alias("total_quantity_sold"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("_discount").cast("decimal(20,2)").alias("total_discount"),
    )


def stock_cover(history: DataFrame, items: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Days that each current product's stock lasts at the rate at which valid orders took it in the ``days`` before ``as_of``.

    Empty stock lasts 0 days. Otherwise the answer is NULL where the stock is unknown or nothing was sold.
    """
    end = dt.datetime.combine(as_of, dt.time())
    recent = items.where((F.col("order_date") >= ts_literal(end - dt.timedelta(days=days))) & (F.col("order_date") < ts_literal(end)))
    sold = recent.join(valid_orders(orders).select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    stock, units = F.col("stock_quantity"), F.coalesce("_sold", F.lit(0))
    tenths = half_up_ratio(stock.cast("long") * (10 * days), units)
    left = F.when(stock <= 0, F.lit(0)).when(units > 0, tenths / F.lit(10).cast("decimal(2,0)"))
    return (
        current_products(history)
        .join(sold, "product_id", "left")
        .select("product_id", "name", "category_name", "stock_quantity", units.alias("units_sold"), left.cast("decimal(20,1)").alias("days_left"))
    )


# ---------------------------------------------------------------- entry points (spark, data_dir)


def product_pairs_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pairs(silver_order_items_table(spark, data_dir))


def sales_by_product_version_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_product_version(silver_order_items_table(spark, data_dir), unnumbered_products(spark, data_dir))


def stock_cover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_cover(unnumbered_products(spark, data_dir), silver_order_items_table(spark, data_dir), silver_orders_table(spark, data_dir))
