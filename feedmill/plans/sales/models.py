"""Star schema models and their data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from feedmill.functions.numbers import rounded_int
from feedmill.functions.text import surrogate_key
from feedmill.functions.times import iso_date
from feedmill.operators.checks import RelationshipCheck, RowCheck, UniqueCheck, not_null
from feedmill.operators.columns import (
    all_not_null,
    build_struct,
    with_columns_computed_once,
)
from feedmill.operators.joins import balanced_lookup
from feedmill.sinks.versioned import REJECTION_COLUMN

NON_POSITIVE_AMOUNT_CONDITION = "total_amount <= 0"

# Data quality checks that every build of the marts must pass.
CHECKS = (
    UniqueCheck("dim_customers", "customer_sk"),
    not_null("dim_customers", "customer_sk"),
    UniqueCheck("fact_sales", "order_id"),
    not_null("fact_sales", "order_id"),
    not_null("fact_sales", "customer_sk"),
    RelationshipCheck("fact_sales", "customer_sk", "dim_customers", "customer_sk"),
    not_null("fact_sales", "total_amount"),
    RowCheck("fact_sales", "total_amount", "positive", NON_POSITIVE_AMOUNT_CONDITION),
)

# Parsers for the order columns that arrive as strings.
_COLUMN_PARSERS = {"order_date": iso_date, "quantity": rounded_int}


def _with_typed_struct(raw_orders: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed columns, with null fields where parsing fails."""
    fields = {
        name: parser(col(name).cast("string"))
        for name, parser in _COLUMN_PARSERS.items()
    }
    return with_columns_computed_once(raw_orders, typed=build_struct(**fields))


def _is_cast_failure(column_name: str) -> Column:
    return col(column_name).isNotNull() & col("typed")[column_name].isNull()


def _is_rejected() -> Column:
    return _is_cast_failure("order_date") | _is_cast_failure("quantity")


def stage_orders(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return typed orders whose date and quantity are valid or null, keeping duplicates."""
    valid_orders = _with_typed_struct(raw_orders).filter(~_is_rejected())
    return valid_orders.select(
        "order_id", "customer_id", "product_id", "typed.*", *extra_columns
    )


def stage_orders_with_rejections(raw_orders: DataFrame) -> DataFrame:
    """Parse all orders, storing the raw row in ``rejection`` for those with a cast failure."""
    rejection = when(_is_rejected(), struct(*raw_orders.columns)).alias(
        REJECTION_COLUMN
    )
    return _with_typed_struct(raw_orders).select(
        "order_id", "customer_id", "product_id", "typed.*", rejection
    )


def flag_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Add an ``is_rejected`` flag marking the raw orders that staging rejects."""
    return (
        _with_typed_struct(raw_orders)
        .withColumn("is_rejected", _is_rejected())
        .drop("typed")
    )


def rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the raw orders that staging rejects."""
    return flag_rejected_orders(raw_orders).filter("is_rejected").drop("is_rejected")


def find_cast_failures(raw_orders: DataFrame) -> DataFrame:
    """Return one row per cast failure, with its order and column, so it can be fixed upstream."""
    failures = [
        when(
            _is_cast_failure(name),
            build_struct(column_name=lit(name), raw_value=col(name)),
        )
        for name in _COLUMN_PARSERS
    ]
    rejected_orders = _with_typed_struct(raw_orders).filter(_is_rejected())
    return rejected_orders.select(
        "order_id", "loaded_at", inline(array_compact(array(*failures)))
    )


def customer_surrogate_key() -> Column:
    """Return the ``customer_sk`` expression shared by the dimension and fact tables."""
    return surrogate_key(col("customer_id")).alias("customer_sk")


def build_customer_dimension(raw_customers: DataFrame) -> DataFrame:
    """Add a surrogate key to each customer row, keeping duplicates for the checks to detect."""
    return raw_customers.select(
        customer_surrogate_key(), "customer_id", "customer_name", "city"
    )


def with_prices(
    orders: DataFrame, raw_products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each order to every matching product row, adding ``price`` and ``is_sale``."""
    prices = raw_products.filter(all_not_null("product_id")).select(
        "product_id", "price"
    )
    return balanced_lookup(
        orders, prices.withColumn("is_sale", lit(True)), ["product_id"], how
    )


def fact_columns() -> list[Column]:
    """Return the fact table columns to select from staged orders joined to products."""
    amount = col("quantity").cast("bigint") * col("price")
    order_columns = [col(name) for name in ("product_id", "order_date", "quantity")]
    return [
        col("order_id"),
        customer_surrogate_key(),
        *order_columns,
        amount.alias("total_amount"),
    ]


def build_sales_fact(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Build one fact row per staged order and matching product row, dropping unmatched orders."""
    return with_prices(orders, raw_products).select(*fact_columns())
