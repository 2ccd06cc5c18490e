"""Sales reports that match the fact table's totals without building the fact table.

A duplicate product row doubles that product's sales in the fact table. Here products are
pre-aggregated to avoid join fan-out. Orders are also aggregated per customer before joining to
customers, which reduces a hot key (such as a walk-in customer with a third of all orders) to a
few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_diff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from feedmill.functions.times import iso_date
from feedmill.operators.columns import all_not_null, with_columns_computed_once
from feedmill.operators.joins import balanced_lookup, lookup_join
from feedmill.operators.ranking import add_dense_rank, summarize_distribution
from feedmill.operators.sketches import distinct_sketch
from feedmill.plans.sales.models import customer_surrogate_key, flag_rejected_orders
from feedmill.running import pinned, pinned_with

TOTAL_COLUMNS = ("sale_count", "units", "revenue")


def total(name: str) -> Column:
    """Sum a column, keeping its name and defaulting to 0 if it has no non-null values."""
    return coalesce(F.sum(name), lit(0)).alias(name)


def aggregate_product_prices(raw_products: DataFrame) -> DataFrame:
    """Return one row per product with its row count (``listings``) and summed price."""
    grouped_products = raw_products.filter(all_not_null("product_id")).groupBy(
        "product_id"
    )
    return grouped_products.agg(
        count("*").alias("listings"), F.sum("price").alias("summed_price")
    )


def with_sales_totals(
    orders: DataFrame, raw_products: DataFrame, order_count: Column | int = 1
) -> DataFrame:
    """Add sale count, units and revenue to orders, dropping those with unknown products.

    A row is one staged order, or ``order_count`` orders of a product with their summed quantity.
    """
    return balanced_lookup(
        orders, aggregate_product_prices(raw_products), ["product_id"], "inner"
    ).withColumns(
        {
            "sale_count": col("listings") * order_count,
            "units": col("listings") * col("quantity"),
            "revenue": col("summed_price") * col("quantity"),
        }
    )


def _get_customer_cities(raw_customers: DataFrame) -> DataFrame:
    """Return the minimum non-null city per customer, so duplicates never double-count a sale."""
    customers_with_city = raw_customers.filter(all_not_null("customer_id", "city"))
    return customers_with_city.groupBy("customer_id").agg(F.min("city").alias("city"))


def compute_monthly_city_sales(
    orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Aggregate sales, customers, units and revenue by city and month, including null groups."""
    sales_by_customer = (
        with_sales_totals(orders, raw_products)
        .groupBy("customer_id", trunc("order_date", "month").alias("order_month"))
        .agg(*map(total, TOTAL_COLUMNS))
    )
    sales_with_city = lookup_join(
        sales_by_customer, _get_customer_cities(raw_customers), ["customer_id"]
    )
    return sales_with_city.groupBy("city", "order_month").agg(
        total("sale_count"),
        count("customer_id").alias("customers"),
        total("units"),
        total("revenue"),
    )


def get_top_products(
    orders: DataFrame,
    raw_products: DataFrame,
    raw_customers: DataFrame,
    max_rank: int = 5,
) -> DataFrame:
    """Return each city's top products by revenue, up to a dense rank of ``max_rank``."""
    sales_by_customer = (
        with_sales_totals(orders, raw_products)
        .filter(all_not_null("customer_id", "revenue"))
        .groupBy("customer_id", "product_id")
        .agg(total("revenue"))
    )
    sales_with_city = lookup_join(
        sales_by_customer, _get_customer_cities(raw_customers), ["customer_id"], "inner"
    )
    sales_by_city = pinned(
        sales_with_city.groupBy("city", "product_id").agg(total("revenue"))
    )
    return add_dense_rank(
        sales_by_city, ["city"], ["revenue"], "rank_in_city", max_rank
    )


def compute_customer_totals(
    orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Compute order count, revenue and order date range per known customer, even with no sales."""
    sales_by_customer = (
        with_sales_totals(orders.filter(all_not_null("customer_id")), raw_products)
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            total("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    customer_ids = (
        raw_customers.filter(all_not_null("customer_id"))
        .select("customer_id")
        .distinct()
    )
    customers = customer_ids.select("customer_id", customer_surrogate_key())
    return customers.join(sales_by_customer, "customer_id", "left").fillna(
        0, ["order_count", "revenue"]
    )


def compute_product_totals(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute sales, buyers, units, revenue and revenue share per product, even with no sales."""
    sales_by_product = (
        with_sales_totals(orders, raw_products)
        .groupBy("product_id")
        .agg(
            total("sale_count"),
            count_distinct("customer_id").alias("buyers"),
            total("units"),
            total("revenue"),
        )
    )
    products = (
        aggregate_product_prices(raw_products)
        .select("product_id")
        .join(sales_by_product, "product_id", "left")
    )
    total_revenue = F.sum(col("revenue").cast("decimal(38,0)")).cast("double")
    products, totals = pinned_with(products.fillna(0), revenue=total_revenue)
    revenue_share = try_divide("revenue", lit(totals["revenue"] or 0.0))
    return products.withColumn("revenue_share", revenue_share)


def _load_month() -> Column:
    return trunc(col("loaded_at").cast("date"), "month").alias("load_month")


def compute_arrival_lags(orders: DataFrame) -> DataFrame:
    """Compute the exact min, median and max days from order date to load date, per load month.

    The maximum lag shows how long late-arriving orders may still change a day's sales totals.
    """
    lag = date_diff(col("loaded_at").cast("date"), "order_date").alias("lag")
    lags = orders.filter(all_not_null("order_date")).select(_load_month(), lag)
    lag_stats = summarize_distribution(lags, ["load_month"], "lag").drop("value_count")
    return lag_stats.toDF(
        "load_month", "orders", "min_lag_days", "median_lag_days", "max_lag_days"
    )


def reconcile_order_counts(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count raw, rejected, unmatched, matched and resulting fact rows per load month."""
    counts = (
        flag_rejected_orders(raw_orders)
        .groupBy(_load_month(), "is_rejected", "product_id")
        .count()
    )
    row_count = col("count")
    is_rejected = col("is_rejected")
    listings = col("listings")
    count_columns = {
        "raw_rows": row_count,
        "rejected_rows": when(is_rejected, row_count),
        "unmatched_rows": when(~is_rejected & listings.isNull(), row_count),
        "matched_rows": when(~is_rejected & listings.isNotNull(), row_count),
        "fact_rows": when(~is_rejected, row_count * listings),
    }
    joined_counts = lookup_join(
        counts, aggregate_product_prices(raw_products), ["product_id"]
    )
    return (
        joined_counts.withColumns(count_columns)
        .groupBy("load_month")
        .agg(*map(total, count_columns))
    )


def estimate_active_customers(
    raw_orders: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct customers per order date and over the trailing ``window_days`` days.

    Orders are scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    parsed_orders = with_columns_computed_once(
        raw_orders, day=iso_date(col("order_date"))
    )
    valid_orders = parsed_orders.filter(all_not_null("day", "customer_id"))
    daily_sketches = valid_orders.groupBy("day").agg(
        count("*").alias("rows"), distinct_sketch(col("customer_id")).alias("customers")
    )
    window_sketches = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    estimates = window_sketches.groupBy(
        date_add("day", col("age")).alias("order_date")
    ).agg(
        F.max(when(is_same_day, col("rows"))).alias("order_rows"),
        F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
            "customers_1_day"
        ),
        hll_sketch_estimate(hll_union_agg("customers")).alias(
            f"customers_{window_days}_days"
        ),
    )
    return estimates.filter(all_not_null("order_rows"))
