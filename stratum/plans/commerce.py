"""Web shop: landed JSON records -> bronze -> silver change merges -> gold marts.

Landed records are typed once (``typed_orders`` and friends, the bronze shape).
Silver tables are built by the merge operators of ``stratum.operators.merge``,
which apply any number of load runs in one distributed pass. The daily schedule
loads the files that landed on day *d* in the run at *d + 1 day, 00:00*;
``daily_runs`` stamps each landed file with that run time, so a backfill over
all landed files gives the same silver tables as running every day in turn.

Gold marts are batch rebuilds over silver. "Valid" orders exclude the cancelled,
refunded and failed statuses and a NULL status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import (
    date_key,
    first_match,
    half_up_ratio,
    month_start,
    parse_timestamp,
    to_money,
    ts_literal,
    units_to_double,
)
from stratum.operators.joins import join_spread
from stratum.operators.latest import latest_per_key
from stratum.operators.merge import merge_if_newer, replace_by_key, scd2_apply, upsert_latest
from stratum.operators.numbering import ntile
from stratum.sources import read_table, register_view

# Statuses that make an order invalid for sales marts (exact match).
EXCLUDED_STATUSES = ("cancelled", "refunded", "failed")
# Date the customer marts measure recency against in reproducible runs.
DEFAULT_AS_OF = dt.date(2026, 2, 1)

INGEST_TS = "_ingest_timestamp"
LANDED = "_landed_at"
SOURCE = "_source_file"

CUSTOMER_COLUMNS = [
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "full_name",
    "username",
    "billing_address",
    "billing_city",
    "billing_state",
    "billing_postcode",
    "billing_country",
    "billing_phone",
    "shipping_address",
    "shipping_city",
    "shipping_state",
    "shipping_postcode",
    "shipping_country",
    "date_created",
    "date_modified",
]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "order_date_key",
    "status",
    "total",
    "currency",
    "payment_method",
    "billing_first_name",
    "billing_last_name",
    "billing_city",
    "billing_state",
    "billing_country",
    "billing_email",
    "item_count",
]
ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "sku",
    "quantity",
    "unit_price",
    "line_total",
]
PRODUCT_COLUMNS = [
    "product_id",
    "name",
    "slug",
    "sku",
    "price",
    "regular_price",
    "sale_price",
    "stock_quantity",
    "stock_status",
    "category_id",
    "category_name",
]
PRODUCT_HISTORY_COLUMNS = (
    ["product_key"] + PRODUCT_COLUMNS + ["effective_date", "end_date", "is_current", "_updated_at"]
)


#: Fields of the JSON files that a shop delivers, one record a file.
_ADDRESS = "address_1:string,city:string,state:string,postcode:string,country:string"
LANDED_JSON = {
    "orders": "order_id string, customer_id string, order_date string, status string, total string, currency string, payment_method string, "
    f"billing_address struct<first_name:string,last_name:string,{_ADDRESS},email:string,phone:string>, "
    "line_items array<struct<product_id:string,name:string,quantity:string,price:string,sku:string>>",
    "customers": "customer_id string, email string, first_name string, last_name string, username string, date_created string, "
    f"date_modified string, billing struct<{_ADDRESS},phone:string>, shipping struct<{_ADDRESS}>",
    "products": "product_id string, name string, slug string, sku string, price string, regular_price string, sale_price string, "
    "stock_quantity string, stock_status string, categories array<struct<id:string,name:string>>, date_created string, date_modified string",
}


# ---------------------------------------------------------------- bronze typing


def one_row_per_file(landed: DataFrame) -> DataFrame:
    """Landed rows that share a source file are copies; keep one per file."""
    return landed.dropDuplicates(["source_file"])


def run_of_landing(landed_at: str) -> Column:
    """The daily load that a landed file belongs to: midnight after the day it landed."""
    return F.date_add(F.to_date(landed_at), 1).cast("timestamp_ntz")


def daily_runs(landed: DataFrame) -> DataFrame:
    """Stamp each landed row with the run time of the daily load that it belongs to."""
    return landed.withColumn(INGEST_TS, run_of_landing("landed_at"))


def _audit(df: DataFrame, now: dt.datetime | None) -> list[Column]:
    ingest = ts_literal(now) if now is not None else F.col(INGEST_TS)
    return [
        ingest.alias(INGEST_TS),
        F.to_date(ingest).alias("_ingest_date"),
        F.col("source_file").alias(SOURCE),
        F.col("landed_at").alias(LANDED),
    ]


def typed_orders(landed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Bronze shape of landed orders: typed times and money, plus audit columns."""
    items = F.transform(
        "line_items",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["name"].alias("name"),
            x["quantity"].try_cast("int").alias("quantity"),
            to_money(x["price"]).alias("price"),
            x["sku"].alias("sku"),
        ),
    )
    cols = [
        F.col("order_id"),
        F.col("customer_id"),
        parse_timestamp("order_date").alias("order_date"),
        F.col("status"),
        to_money("total").alias("total"),
        *_present(landed, ["currency", "payment_method", "billing_address"]),
        items.alias("line_items"),
        *_audit(landed, now),
    ]
    return landed.select(*cols)


def _present(df: DataFrame, names: list[str]) -> list[Column]:
    """The named pass-through columns the landed files carry; a field files do not
    carry yet is left out, so the bronze table gains it when files first bring it."""
    return [F.col(n) for n in names if n in df.columns]


def typed_customers(landed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Bronze shape of landed customers: typed times, plus audit columns."""
    return landed.select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "username",
        parse_timestamp("date_created").alias("date_created"),
        parse_timestamp("date_modified").alias("date_modified"),
        "billing",
        "shipping",
        *_audit(landed, now),
    )


def typed_products(landed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Bronze shape of landed products: money as DECIMAL(10,2) ('' gives NULL), typed times, audit columns."""
    return landed.select(
        "product_id",
        "name",
        "slug",
        "sku",
        to_money("price").alias("price"),
        to_money("regular_price").alias("regular_price"),
        to_money("sale_price").alias("sale_price"),
        F.col("stock_quantity").try_cast("int").alias("stock_quantity"),
        "stock_status",
        "categories",
        parse_timestamp("date_created").alias("date_created"),
        parse_timestamp("date_modified").alias("date_modified"),
        *_audit(landed, now),
    )


BRONZE_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total",
    "currency",
    "payment_method",
    "billing_address",
    "line_items",
    INGEST_TS,
    "_ingest_date",
    SOURCE,
]
BRONZE_CUSTOMER_COLUMNS = [
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "username",
    "date_created",
    "date_modified",
    "billing",
    "shipping",
    INGEST_TS,
    "_ingest_date",
    SOURCE,
]
BRONZE_PRODUCT_COLUMNS = [
    "product_id",
    "name",
    "slug",
    "sku",
    "price",
    "regular_price",
    "sale_price",
    "stock_quantity",
    "stock_status",
    "categories",
    "date_created",
    "date_modified",
    INGEST_TS,
    "_ingest_date",
    SOURCE,
]


_TYPERS = {"shop_orders": typed_orders, "shop_customers": typed_customers, "shop_products": typed_products}


def backfill_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Bronze rows of one landed table (one per file), each stamped with its daily run."""
    return _TYPERS[table](daily_runs(one_row_per_file(read_table(spark, data_dir, table))))


def backfill_changes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Typed landed rows stamped with their daily run, for the silver merges.

    Copies of one file are not removed first: they are identical, so the merges'
    per-run choice of one row per key collapses them, and the extra shuffle that
    de-duplication by file would cost is saved.
    """
    return _TYPERS[table](daily_runs(read_table(spark, data_dir, table)))


# ---------------------------------------------------------------- silver


def customer_changes(bronze: DataFrame) -> DataFrame:
    """Bronze customers flattened to the silver shape (run time and tie columns kept)."""
    return bronze.select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "username",
        F.col("billing.address_1").alias("billing_address"),
        F.col("billing.city").alias("billing_city"),
        F.col("billing.state").alias("billing_state"),
        F.col("billing.postcode").alias("billing_postcode"),
        F.col("billing.country").alias("billing_country"),
        F.col("billing.phone").alias("billing_phone"),
        F.col("shipping.address_1").alias("shipping_address"),
        F.col("shipping.city").alias("shipping_city"),
        F.col("shipping.state").alias("shipping_state"),
        F.col("shipping.postcode").alias("shipping_postcode"),
        F.col("shipping.country").alias("shipping_country"),
        "date_created",
        "date_modified",
        run_of_landing(LANDED).alias(INGEST_TS),
        LANDED,
        SOURCE,
    )


def merge_customers(target: DataFrame | None, bronze: DataFrame) -> DataFrame:
    """Type-1 customers: newest version per id, stale updates ignored, nothing deleted."""
    merged = merge_if_newer(
        target,
        customer_changes(bronze),
        key="customer_id",
        version="date_modified",
        columns=CUSTOMER_COLUMNS,
        run_col=INGEST_TS,
        ties=[LANDED, SOURCE],
        keep_from_first=["date_created"],
    )
    return merged.withColumn("_is_current", F.lit(True))


def order_changes(bronze: DataFrame) -> DataFrame:
    """Bronze orders flattened to the silver header shape; keeps the lines, run time and tie columns for the merges."""
    b = F.col("billing_address")
    return bronze.select(
        "order_id",
        "customer_id",
        "order_date",
        date_key("order_date").alias("order_date_key"),
        "status",
        "total",
        "currency",
        "payment_method",
        b["first_name"].alias("billing_first_name"),
        b["last_name"].alias("billing_last_name"),
        b["city"].alias("billing_city"),
        b["state"].alias("billing_state"),
        b["country"].alias("billing_country"),
        b["email"].alias("billing_email"),
        F.size("line_items").cast("int").alias("item_count"),
        "line_items",
        run_of_landing(LANDED).alias(INGEST_TS),
        LANDED,
        SOURCE,
    )


def merge_orders(target: DataFrame | None, bronze: DataFrame) -> DataFrame:
    """Type-1 order headers: the last-landed state of each order replaces the stored one."""
    return upsert_latest(
        target, order_changes(bronze), "order_id", ORDER_COLUMNS, run_col=INGEST_TS, ties=[LANDED, SOURCE]
    )


def item_changes(bronze: DataFrame) -> DataFrame:
    """Lines of each order's last-landed row *per run*, one row per line."""
    per_run = order_changes(bronze).groupBy("order_id", INGEST_TS).agg(
        F.max_by(
            F.struct("customer_id", "order_date", "line_items"), F.struct(F.col(LANDED), F.col(SOURCE))
        ).alias("_w")
    )
    line = F.explode("_w.line_items").alias("line")
    exploded = per_run.select("order_id", INGEST_TS, F.col("_w.customer_id").alias("customer_id"),
                              F.col("_w.order_date").alias("order_date"), line)
    l = F.col("line")
    return exploded.select(
        "order_id",
        F.concat_ws("-", F.col("order_id"), l["product_id"]).alias("order_item_id"),
        "customer_id",
        "order_date",
        l["product_id"].alias("product_id"),
        l["name"].alias("product_name"),
        l["sku"].alias("sku"),
        l["quantity"].alias("quantity"),
        l["price"].alias("unit_price"),
        (l["quantity"] * l["price"]).try_cast("decimal(10,2)").alias("line_total"),
        INGEST_TS,
    )


def merge_items(target: DataFrame | None, bronze: DataFrame) -> DataFrame:
    """Order lines merged by ``order_item_id``: a run's rows replace all stored rows
    of that id; lines later dropped from an order stay."""
    return replace_by_key(target, item_changes(bronze), "order_item_id", ITEM_COLUMNS, run_col=INGEST_TS)


def product_changes(bronze: DataFrame) -> DataFrame:
    """Bronze products in the version shape: first category as id and name, modification time as effective date."""
    first = F.get(F.col("categories"), 0)
    return bronze.select(
        "product_id",
        "name",
        "slug",
        "sku",
        "price",
        "regular_price",
        "sale_price",
        "stock_quantity",
        "stock_status",
        first["id"].alias("category_id"),
        first["name"].alias("category_name"),
        F.col("date_modified").alias("_effective"),
        "date_modified",
        run_of_landing(LANDED).alias(INGEST_TS),
        LANDED,
        SOURCE,
    )


def merge_products(history: DataFrame | None, bronze: DataFrame, numbered: bool = True, last_key: int | None = None) -> DataFrame:
    """Type-2 products: a new version when price or stock changes. Without ``numbered``, new versions have no key."""
    changes = product_changes(bronze)
    return scd2_apply(
        history,
        changes,
        key="product_id",
        tracked=["price", "stock_quantity"],
        columns=PRODUCT_COLUMNS + ["_effective"],
        run_col=INGEST_TS,
        effective_col="_effective",
        ties=[LANDED, SOURCE],
        version="date_modified",
        numbered=numbered,
        last_key=last_key,
    ).select(*PRODUCT_HISTORY_COLUMNS)


def current_products(history: DataFrame) -> DataFrame:
    """The open version of each product."""
    return history.where(F.col("is_current"))


def register_current_products(history: DataFrame, name: str = "current_products") -> DataFrame:
    """Expose the open versions as a named view, as SQL users query them."""
    return register_view(current_products(history), name)


def status_flow(bronze: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive landed versions of each order.

    Versions of an order are ordered by landing time (ties: file name); each
    version after the first gives one (from_status, to_status) transition, an
    unchanged status included. An order has only a handful of versions, so the
    window that pairs consecutive versions spans a few rows per order.
    """
    w = Window.partitionBy("order_id").orderBy(F.col(LANDED), F.col(SOURCE))
    steps = bronze.select("order_id", "status", F.lag("status").over(w).alias("from_status"), F.row_number().over(w).alias("_pos"))
    return (
        steps.where(F.col("_pos") > 1)
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))
        .orderBy(F.desc("transitions"), F.asc_nulls_first("from_status"), F.asc_nulls_first("to_status"))
    )


def sales_restatement(bronze: DataFrame) -> DataFrame:
    """How the sales reported for a month changed in later months, as orders were cancelled, refunded, corrected or landed late.

    An order counts at a month's end as its last landed version says. Each change of what it adds to a sale month takes the
    old amount back and books the new one, in the month in which the version landed; the changes of a sale
    month add up to its valid orders today.
    """
    month = lambda name: F.trunc(F.to_date(name), "month")
    total = F.coalesce("total", F.lit(0).cast("decimal(10,2)"))
    booked = F.when(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_STATUSES), F.struct(month("order_date").alias("sale_month"), total.alias("total")))
    versions = bronze.select("order_id", month(LANDED).alias("booking_month"), LANDED, SOURCE, booked.alias("_now"))
    months = latest_per_key(versions, ["order_id", "booking_month"], [F.col(LANDED), F.col(SOURCE)])
    # An order has at most one row for each month in which it landed.
    before = F.lag("_now").over(Window.partitionBy("order_id").orderBy("booking_month"))
    changed = months.withColumn("_before", before).where(~F.col("_now").eqNullSafe(F.col("_before")))
    entries = F.array(F.struct(F.col("_before").alias("booking"), F.lit(-1).alias("sign")), F.struct(F.col("_now").alias("booking"), F.lit(1).alias("sign")))
    changes = (
        changed.select("booking_month", F.inline(entries))
        .where(F.col("booking").isNotNull())
        .groupBy("booking.sale_month", "booking_month")
        .agg(F.sum("sign").alias("orders_change"), F.sum(F.col("booking.total") * F.col("sign")).cast("decimal(20,2)").alias("revenue_change"))
    )
    to_date = F.sum("revenue_change").over(Window.partitionBy("sale_month").orderBy("booking_month"))
    return changes.withColumn("revenue_to_date", to_date.cast("decimal(20,2)"))


# ---------------------------------------------------------------- gold marts


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as sales: status known and not cancelled, refunded or failed."""
    return orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_STATUSES))


def _order_measures() -> list[Column]:
    # order_id is unique in silver orders, so a plain count equals the distinct count.
    return [
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total").alias("gross_revenue"),
        F.avg("total").alias("avg_order_value"),
    ]


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order date over valid orders: orders, distinct customers, revenue, mean order value and lines sold."""
    return (
        valid_orders(orders)
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(*_order_measures(), F.sum("item_count").cast("long").alias("total_items_sold"))
        .orderBy(F.desc_nulls_last("sale_date"))
    )


def daily_sales_approx(orders: DataFrame, log2_size: int = 14) -> DataFrame:
    """As ``daily_sales`` but counts customers with a HyperLogLog sketch, which merges
    map-side, needs no per-day set of customer ids and is near exact on days with few."""
    return (
        valid_orders(orders)
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_size)), F.lit(0)).alias("unique_customers"),
            F.sum("total").alias("gross_revenue"),
            F.avg("total").alias("avg_order_value"),
            F.sum("item_count").cast("long").alias("total_items_sold"),
        )
        .orderBy(F.desc_nulls_last("sale_date"))
    )


def sales_by_country(orders: DataFrame) -> DataFrame:
    """Per billing country over valid orders: order measures and first and last order dates."""
    return (
        valid_orders(orders)
        .groupBy(F.col("billing_country").alias("country"))
        .agg(*_order_measures(), F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
        .orderBy(F.desc_nulls_last("gross_revenue"), F.asc_nulls_last("country"))
    )


def _with_current_products(items: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of products (aggregated items) with the product's current category and price.

    The product dimension grows with the catalogue, so no broadcast is forced:
    the planner broadcasts it only when its measured size is under the broadcast
    threshold (AQE re-checks at run time) and otherwise joins by shuffle.
    """
    cur = current_products(history).select(
        "product_id", F.col("category_name"), F.col("price").alias("current_price")
    )
    return items.join(cur, "product_id", "left")


def product_performance(items: DataFrame, history: DataFrame) -> DataFrame:
    """Per item product, item name and current category and price, over all statuses: distinct orders, units, revenue and mean unit price."""
    # A product has one current version, so the groups are the same before and after the join.
    sold = items.groupBy("product_id", "product_name").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.avg("unit_price").alias("avg_selling_price"),
    )
    return (
        _with_current_products(sold, history)
        .select(
            "product_id",
            "product_name",
            "category_name",
            "current_price",
            "order_count",
            "total_quantity_sold",
            "total_revenue",
            "avg_selling_price",
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"))
    )


def sales_by_category(items: DataFrame, history: DataFrame) -> DataFrame:
    """Per raw current category (NULL shown as 'Unknown', so a real 'Unknown' gives a second row), over all statuses.

    Products are summed before they meet their category. Orders are counted from distinct
    (category, order) pairs, so no line is repeated for the two distinct counts.
    """
    sold = items.groupBy("product_id").agg(F.sum("quantity").alias("_quantity"), F.sum("line_total").alias("_revenue"))
    sums = _with_current_products(sold, history).groupBy("category_name").agg(
        F.sum("_quantity").cast("long").alias("total_quantity_sold"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.count("product_id").alias("unique_products"),
    )
    # A best seller has a pair for each of its orders: unlike the sums, they have to be spread when they meet the product.
    pairs = join_spread(items.select("product_id", "order_id").distinct(), current_products(history).select("product_id", "category_name"), "product_id")
    orders = pairs.select("category_name", "order_id").distinct().groupBy(F.col("category_name").alias("_category")).agg(
        F.count("order_id").alias("order_count")
    )
    return (
        sums.join(orders, F.col("category_name").eqNullSafe(F.col("_category")))
        .select(
            F.coalesce("category_name", F.lit("Unknown")).alias("category"),
            "order_count",
            "total_quantity_sold",
            "total_revenue",
            "unique_products",
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("category"))
    )


def _cents(amount: Column) -> Column:
    """A two-place decimal amount as whole cents."""
    return (amount * 100).cast("long")


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Per month over valid orders: order measures and the change from the previous month that had sales (percent NULL when that month's revenue is zero)."""
    monthly = valid_orders(orders).groupBy(month_start("order_date").alias("month")).agg(*_order_measures())
    # One row per month: the window orders a handful of rows, not orders.
    w = Window.orderBy(F.asc_nulls_first("month"))
    prev = F.lag("gross_revenue").over(w)
    change = (F.col("gross_revenue") - prev).cast("decimal(21,2)")
    pct = units_to_double(half_up_ratio(_cents(F.col("gross_revenue") - prev) * F.lit(10000), _cents(prev)), 2)
    return monthly.select(
        "month",
        "total_orders",
        "unique_customers",
        "gross_revenue",
        "avg_order_value",
        change.alias("revenue_change"),
        pct.alias("revenue_change_pct"),
    ).orderBy(F.desc_nulls_last("month"))


def _per_customer(orders: DataFrame) -> DataFrame:
    return valid_orders(orders).groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total").alias("lifetime_value"),
        F.avg("total").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_status(days_since_last: Column) -> Column:
    """Activity band from days since the last valid order: Active, At Risk, Dormant, else Churned."""
    return first_match(
        [(days_since_last <= 30, "Active"), (days_since_last <= 90, "At Risk"), (days_since_last <= 180, "Dormant")],
        "Churned",
    )


def customer_ltv(customers: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with lifetime measures over valid orders (aggregated before the join)."""
    per = _per_customer(orders)
    as_of_d = F.lit(as_of.isoformat()).cast("date")
    days_since = F.datediff(as_of_d, F.to_date("last_order_date"))
    return (
        customers.select("customer_id", "full_name", "email", "billing_country", "billing_city",
                         F.col("date_created").alias("customer_since"))
        .join(per, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "email",
            "billing_country",
            "billing_city",
            "customer_since",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            "lifetime_value",
            "avg_order_value",
            "first_order_date",
            "last_order_date",
            F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date")).alias("customer_tenure_days"),
            days_since.alias("days_since_last_order"),
            customer_status(days_since).alias("customer_status"),
        )
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id"))
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment from the three scores; the first matching rule wins."""
    return first_match(
        [
            ((r >= 4) & (f >= 4) & (m >= 4), "Champions"),
            ((r >= 4) & (f >= 3), "Loyal Customers"),
            ((r >= 4) & (f <= 2), "New Customers"),
            ((r >= 3) & (f >= 3), "Potential Loyalists"),
            ((r <= 2) & (f >= 4), "At Risk"),
            ((r <= 2) & (f <= 2) & (m >= 4), "Cant Lose Them"),
            ((r <= 2) & (f <= 2), "Hibernating"),
        ],
        "Need Attention",
    )


def customer_rfm(customers: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quintile recency, frequency and monetary scores per customer id.

    Scores are taken over every id with valid orders (guests and unknown ids
    included), then only known customers are kept. Tiles use distributed
    numbering, so no step sorts all customers in one task.
    """
    as_of_d = F.lit(as_of.isoformat()).cast("date")
    base = valid_orders(orders).groupBy("customer_id").agg(
        F.datediff(as_of_d, F.to_date(F.max("order_date"))).alias("recency"),
        F.count("order_id").alias("frequency"),
        F.sum("total").alias("monetary"),
    )
    cid = F.asc("customer_id")
    scored = ntile(base, [F.desc_nulls_last("recency"), cid], 5, "r_score")
    scored = ntile(scored, [F.asc_nulls_first("frequency"), cid], 5, "f_score")
    scored = ntile(scored, [F.asc_nulls_first("monetary"), cid], 5, "m_score")
    people = customers.select("customer_id", "full_name", "email", "billing_country")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (
        scored.join(people, "customer_id", "inner")
        .select(
            "customer_id",
            "full_name",
            "email",
            "billing_country",
            F.col("recency").alias("days_since_last_purchase"),
            F.col("frequency").cast("long").alias("total_orders"),
            F.col("monetary").alias("total_spend"),
            r,
            f,
            m,
            F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
            rfm_segment(r, f, m).alias("customer_segment"),
        )
        .orderBy(F.desc_nulls_last("total_spend"), F.asc("customer_id"))
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Active customers per (first-order month, months since) and their running sum.

    Valid orders are first reduced to distinct (customer, month) pairs, combined in
    each task before the shuffle, so a customer with a huge share of the orders
    (guest checkouts, wholesale accounts) becomes a few dozen rows. The first month
    per customer is then a window over those pairs only: at most one row per month.
    """
    pairs = valid_orders(orders).select("customer_id", month_start("order_date").alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = pairs.withColumn("cohort_month", first)
    months = (
        (F.year("order_month") - F.year("cohort_month")) * 12 + (F.month("order_month") - F.month("cohort_month"))
    ).cast("int")
    # (customer, month) pairs are distinct, so counting rows counts distinct customers.
    grid = cohorts.groupBy("cohort_month", months.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # One row per (cohort, offset): the running sum spans a cohort's offsets only.
    w = (
        Window.partitionBy("cohort_month")
        .orderBy(F.asc_nulls_first("months_since_first"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return grid.withColumn("cumulative_customers", F.sum("active_customers").over(w).cast("long")).orderBy(
        F.asc_nulls_first("cohort_month"), F.asc_nulls_first("months_since_first")
    )


def customer_geography(customers: DataFrame) -> DataFrame:
    """Per billing country, state and city: customers and current customers.

    Each (place, customer) pair is reduced first (combined map-side), then the
    pairs are counted, which gives both exact distinct counts without the row
    doubling that two distinct aggregates would cost.
    """
    place = [F.col("billing_country").alias("country"), F.col("billing_state").alias("state"), F.col("billing_city").alias("city")]
    pairs = customers.groupBy(*place, "customer_id").agg(F.max(F.col("_is_current")).alias("_current"))
    return (
        pairs.groupBy("country", "state", "city")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count_if(F.col("_current") & F.col("customer_id").isNotNull()).alias("active_customers"),
        )
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("country"), F.asc_nulls_last("state"), F.asc_nulls_last("city"))
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers and spend per RFM segment."""
    return (
        rfm.groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("total_spend").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_segment"))
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders and revenue per status, every status included."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("status"))
    )


def customer_country_counts(customers: DataFrame) -> DataFrame:
    """Customers per billing country."""
    return customers.groupBy("billing_country").count().orderBy(F.desc("count"), F.asc_nulls_last("billing_country"))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Rows against distinct keys (a NULL key counts as one key)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


def version_counts(history: DataFrame) -> DataFrame:
    """One row: all, current and closed product versions."""
    return history.agg(
        F.count(F.lit(1)).alias("total_versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if(~F.col("is_current")).alias("historical_versions"),
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Each price change between consecutive versions of a product: old and new price,
    the change and its percent (half up to 2 places, NULL from a NULL or zero price).

    Versions follow each other by key, the order in which they were opened; a late record
    can open a version whose effective date is older. The window that pairs consecutive
    versions spans a product's versions only.
    """
    w = Window.partitionBy("product_id").orderBy("product_key")
    paired = history.select(
        "product_id",
        "name",
        "effective_date",
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.row_number().over(w).alias("_pos"),
    )
    changed = paired.where((F.col("_pos") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    change = (F.col("new_price") - F.col("old_price")).cast("decimal(11,2)")
    pct = units_to_double(half_up_ratio(_cents(F.col("new_price") - F.col("old_price")) * F.lit(10000), _cents(F.col("old_price"))), 2)
    return changed.select(
        "product_id",
        "name",
        F.col("effective_date").alias("changed_at"),
        "old_price",
        "new_price",
        change.alias("price_change"),
        pct.alias("price_change_pct"),
    ).orderBy("product_id", F.asc_nulls_first("changed_at"))


def price_history(history: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` versions in product, effective-date order, to inspect price changes."""
    return (
        history.select("product_id", "name", "price", "stock_quantity", "effective_date", "end_date", "is_current")
        .orderBy(
            F.asc("product_id"),
            F.asc_nulls_first("effective_date"),
            F.asc("is_current"),
            F.asc_nulls_first("end_date"),
        )
        .limit(k)
    )


# ---------------------------------------------------------------- entry points (spark, data_dir)


def silver_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_customers(None, backfill_changes(spark, data_dir, "shop_customers"))


def silver_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_orders(None, backfill_changes(spark, data_dir, "shop_orders"))


def silver_order_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_items(None, backfill_changes(spark, data_dir, "shop_orders"))


def product_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_products(None, backfill_changes(spark, data_dir, "shop_products"))


def unnumbered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product history without keys, for reports that don't show them."""
    return merge_products(None, backfill_changes(spark, data_dir, "shop_products"), numbered=False)


def current_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_current_products(product_history_table(spark, data_dir))


def gold_daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(silver_orders_table(spark, data_dir))


def gold_daily_sales_approx_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_approx(silver_orders_table(spark, data_dir))


def gold_sales_by_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_country(silver_orders_table(spark, data_dir))


def gold_product_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance(silver_order_items_table(spark, data_dir), unnumbered_products(spark, data_dir))


def gold_sales_by_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_category(silver_order_items_table(spark, data_dir), unnumbered_products(spark, data_dir))


def gold_monthly_trends_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trends(silver_orders_table(spark, data_dir))


def gold_customer_ltv_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ltv(silver_customers_table(spark, data_dir), silver_orders_table(spark, data_dir))


def gold_customer_rfm_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm(silver_customers_table(spark, data_dir), silver_orders_table(spark, data_dir))


def gold_customer_cohorts_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohorts(silver_orders_table(spark, data_dir))


def gold_customer_geography_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_geography(silver_customers_table(spark, data_dir))


def rfm_segment_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_summary(gold_customer_rfm_mart(spark, data_dir))


def order_status_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_summary(silver_orders_table(spark, data_dir))


def customer_country_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_country_counts(silver_customers_table(spark, data_dir))


def customer_key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_uniqueness(silver_customers_table(spark, data_dir), "customer_id")


def product_version_counts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_counts(unnumbered_products(spark, data_dir))


def order_status_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_flow(backfill_bronze(spark, data_dir, "shop_orders"))


def sales_restatement_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_restatement(backfill_bronze(spark, data_dir, "shop_orders"))


def product_price_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_changes(product_history_table(spark, data_dir))


def product_price_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_history(unnumbered_products(spark, data_dir))
