"""Gold layer: a star schema with three dimensions and two fact tables, built from silver."""

from datetime import date

from pyspark.sql import DataFrame

from cartlake.functions.calendar import calendar_attributes, date_key
from cartlake.models.measures import DISTINCT_COUNTS, measure_columns
from cartlake.models.silver import ITEM_KEY_EXPR
from cartlake.operators.joins import skew_join
from cartlake.operators.latest import latest_by_key
from cartlake.operators.packing import (
    pack_strings,
    pack_for_join,
    get_string_columns,
    unpack_strings,
)
from cartlake.operators.sieve import Sieve
from cartlake.schemas import INGESTED_AT, UPDATED_AT

UNKNOWN = "unknown"

# Default bounds for the date dimension, so that a mistyped year cannot add centuries of rows.
CALENDAR = CALENDAR_START, CALENDAR_END = date(2016, 1, 1), date(2019, 1, 1)

VALID_SALE_CONDITION = "price >= 0 AND freight_value >= 0"
GROSS_AMOUNT_EXPR = "price + freight_value AS gross_amount"

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
BUYER_COLUMNS = ("customer_id", "customer_unique_id")
LINE_COLUMNS = (
    "order_item_key",
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "order_date",
    UPDATED_AT,
    INGESTED_AT,
)
FACT_IDS = ("order_id", "product_id", "seller_id", *BUYER_COLUMNS)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per `customer_unique_id`, with the address from its latest record."""
    business_key = "customer_unique_id"
    columns = [business_key, *ADDRESS_COLUMNS, UPDATED_AT]
    latest = latest_by_key(
        customers, [business_key], [UPDATED_AT, "customer_id"], columns
    )
    return latest.selectExpr(f"{business_key} AS customer_sk", "*")


def dim_customer_to_store(customers: DataFrame) -> DataFrame:
    """Return the same rows as `dim_customer`, skipping the shuffle for single-record customers."""
    duplicate_filter = Sieve.of_repeats(customers, "customer_unique_id")
    deduplicated = dim_customer(duplicate_filter.passing(customers))
    already_unique = duplicate_filter.ruled_out(customers).selectExpr(
        "customer_unique_id AS customer_sk", "*"
    )
    return already_unique.select(*deduplicated.columns).unionByName(deduplicated)


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per product, with a non-null reporting category (English if available)."""
    category = (
        f"coalesce(product_category_name_english, product_category_name, '{UNKNOWN}')"
    )
    return products.selectExpr(
        "product_id AS product_sk",
        "product_id",
        "product_category_name",
        f"{category} AS product_category",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        UPDATED_AT,
    )


def dim_date(
    orders: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from the first to the last order, clamped to `start` and `end`."""
    date_range = orders.selectExpr(
        "min(order_date) AS first_day", "max(order_date) AS last_day"
    )
    overlapping = date_range.filter(
        f"first_day <= DATE '{end}' AND last_day >= DATE '{start}'"
    )
    dates_expr = (
        f"sequence(greatest(first_day, DATE '{start}'), least(last_day, DATE '{end}'))"
    )
    dates = overlapping.selectExpr(f"explode({dates_expr}) AS date_actual")
    keyed_dates = dates.selectExpr(
        f"{date_key('date_actual')} AS date_key", "date_actual"
    )
    return keyed_dates.withColumns(calendar_attributes("date_actual"))


def get_valid_sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join line items with non-null, non-negative price and freight to their orders."""
    return skew_join(items.filter(VALID_SALE_CONDITION), orders, "order_id", "inner")


def fct_order_items(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per valid line item, with a null `customer_sk` if no customer matches."""
    orders, customers = orders.select(*ORDER_COLUMNS), customers.select(*BUYER_COLUMNS)
    join_inputs = (items, orders, customers)
    id_columns = [
        c
        for c in FACT_IDS
        if all(get_string_columns(df, [c]) for df in join_inputs if c in df.columns)
    ]
    items, orders = (
        pack_for_join(df, "order_id", id_columns) for df in (items, orders)
    )
    # Join orders to customers first, so the much larger items table is shuffled only once.
    customer_orders = skew_join(
        orders, pack_for_join(customers, "customer_id", id_columns), "customer_id"
    )
    # The item key is derived from two other columns, so rebuild it instead of shuffling it.
    return unpack_strings(
        get_valid_sales_lines(items, customer_orders), id_columns
    ).selectExpr(
        ITEM_KEY_EXPR,
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        "customer_unique_id AS customer_sk",
        "product_id",
        "product_id AS product_sk",
        "seller_id",
        "order_status",
        "order_date",
        f"{date_key('order_date')} AS date_key",
        "order_purchase_timestamp",
        "price",
        "freight_value",
        GROSS_AMOUNT_EXPR,
        UPDATED_AT,
        INGESTED_AT,
    )


def fct_daily_sales(line_items: DataFrame) -> DataFrame:
    """Aggregate line items to one row per day with sales. Null dates form their own group."""
    packed = pack_strings(line_items, DISTINCT_COUNTS.values())
    return packed.groupBy("date_key", "order_date").agg(
        *measure_columns(
            "order_count",
            "order_item_count",
            "revenue",
            "freight_amount",
            "gross_amount",
            "average_order_value",
            "customer_count",
            "canceled_item_count",
        )
    )
