"""Registry of reports and their input tables. Reports run on a warehouse or directly on bronze."""

from pyspark.sql import DataFrame

from cartlake.models.warehouse import ALL_COLUMNS, CUSTOMERS, FACT, ITEMS, ORDERS, View
from cartlake.reports import customers, fulfilment, sales
from cartlake.storage.scratch import materialize

_FACT_INPUTS = {FACT: ALL_COLUMNS}
_CATEGORY_INPUTS = {"dim_product": ("product_sk", "product_category")}
_STATE_INPUTS = {"dim_customer": ("customer_sk", "customer_state")}


def _counts_from_stored_sketches(sales_lines: DataFrame) -> DataFrame:
    return customers.estimate_period_counts(
        materialize(customers.build_daily_sketches(sales_lines))
    )


REPORTS = {
    "revenue_trend": View(sales.revenue_trend, _FACT_INPUTS),
    "top_categories": View(sales.top_categories, _FACT_INPUTS | _CATEGORY_INPUTS),
    "revenue_by_state": View(sales.revenue_by_state, _FACT_INPUTS | _STATE_INPUTS),
    "freight_share_by_category": View(
        sales.freight_share_by_category, _FACT_INPUTS | _CATEGORY_INPUTS
    ),
    "measure_cube": View(
        sales.measure_cube, _FACT_INPUTS | _CATEGORY_INPUTS | _STATE_INPUTS
    ),
    "repeat_cohorts": View(customers.repeat_cohorts, _FACT_INPUTS),
    "customer_counts": View(_counts_from_stored_sketches, _FACT_INPUTS),
    "identity_groups": View(
        customers.identity_groups, {"bronze_customers": ALL_COLUMNS}
    ),
    "payment_reconciliation": View(
        fulfilment.payment_reconciliation,
        {
            ORDERS: ("order_id",),
            ITEMS: ("order_id", "price", "freight_value"),
            "silver_order_payments": ("order_id", "payment_value"),
        },
    ),
    "seller_scorecard": View(
        fulfilment.seller_scorecard,
        {
            ITEMS: (
                "order_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
            ORDERS: ("order_id", "order_delivered_carrier_date"),
            "silver_order_reviews": ("order_id", "review_score"),
            "silver_sellers": ("seller_id", "seller_state"),
        },
    ),
    "delivery_performance": View(
        fulfilment.delivery_performance,
        {
            ORDERS: (
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
            CUSTOMERS: ("customer_id", "customer_state"),
        },
    ),
    "freight_by_distance": View(
        fulfilment.freight_by_distance,
        {
            ITEMS: ("order_id", "seller_id", "price", "freight_value"),
            ORDERS: ("order_id", "customer_id"),
            "silver_sellers": ("seller_id", "seller_zip_code_prefix"),
            CUSTOMERS: ("customer_id", "customer_zip_code_prefix"),
            "bronze_geolocation": ALL_COLUMNS,
        },
    ),
}
