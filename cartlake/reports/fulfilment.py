"""Fulfilment reports on order payments, shipping and delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
)

from cartlake.functions.calendar import days_between
from cartlake.functions.geo import great_circle_km
from cartlake.models.gold import (
    GROSS_AMOUNT_EXPR,
    VALID_SALE_CONDITION,
    UNKNOWN,
    get_valid_sales_lines,
)
from cartlake.models.measures import measure_columns
from cartlake.models.staging import stage_source
from cartlake.operators.joins import skew_join
from cartlake.operators.median import exact_median
from cartlake.operators.stacking import union_all
from cartlake.storage.scratch import materialize

PAYMENT_TOLERANCE = 0.005
UNKNOWN_DISTANCE_BAND = -1

_MINUTE_IN_DAYS = 1 / (24 * 60)


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order's gross amount against its total payments."""
    # Union and aggregate the three tables in one pre-aggregated shuffle to avoid join fan-out.
    combined = union_all(
        [
            orders.selectExpr("order_id", "true AS ordered"),
            items.filter(VALID_SALE_CONDITION).selectExpr(
                "order_id", GROSS_AMOUNT_EXPR
            ),
            payments.select("order_id", "payment_value"),
        ]
    )
    totals = combined.groupBy("order_id").agg(
        bool_or("ordered").alias("ordered"),
        *measure_columns("gross_amount"),
        F.sum("payment_value").alias("paid_amount"),
    )
    outcome_sql = f"""
        CASE WHEN gross_amount IS NULL THEN 'no_items'
             WHEN paid_amount IS NULL THEN 'no_payment'
             WHEN abs(paid_amount - gross_amount) < {PAYMENT_TOLERANCE} THEN 'matched'
             WHEN paid_amount > gross_amount THEN 'overpaid'
             ELSE 'underpaid' END AS outcome
    """
    return totals.filter("ordered").selectExpr(
        "order_id", "gross_amount", "paid_amount", outcome_sql
    )


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate sales, items shipped after their deadline and review scores per seller.

    A review counts once per seller on the order, regardless of that seller's number of items.
    """
    sales_lines = get_valid_sales_lines(items.filter("seller_id IS NOT NULL"), orders)
    seller_order_totals = sales_lines.groupBy("seller_id", "order_id").agg(
        *measure_columns("order_item_count", "revenue"),
        expr(
            "count_if(order_delivered_carrier_date > shipping_limit_date) AS late_item_count"
        ),
    )
    review_totals = (
        reviews.filter("review_score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    seller_totals = (
        skew_join(seller_order_totals, review_totals, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            *(
                F.sum(c).alias(c)
                for c in ("order_item_count", "revenue", "late_item_count")
            ),
            expr("coalesce(sum(reviews), 0) AS review_count"),
            expr("sum(points) / sum(reviews) AS mean_review_score"),
        )
    )
    totals_with_state = skew_join(
        seller_totals, sellers.select("seller_id", "seller_state"), "seller_id"
    )
    return totals_with_state.select(
        "seller_id", "seller_state", *seller_totals.columns[1:]
    )


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute days to delivery and late order counts by purchase month and destination state."""
    purchase_col = "order_purchase_timestamp"
    delivery_col = "order_delivered_customer_date"
    delivered_orders = orders.filter(
        f"order_status = 'delivered' AND {delivery_col} >= {purchase_col}"
    )
    orders_with_state = skew_join(
        delivered_orders,
        customers.select("customer_id", "customer_state"),
        "customer_id",
    )
    deliveries = materialize(
        orders_with_state.fillna({"customer_state": UNKNOWN}).select(
            expr(f"trunc(date({purchase_col}), 'month') AS month_start"),
            "customer_state",
            expr(f"date({delivery_col}) > date(order_estimated_delivery_date) AS late"),
            expr(days_between(purchase_col, delivery_col)).alias("days"),
        )
    )
    group_cols = ["month_start", "customer_state"]
    totals = deliveries.groupBy(*group_cols).agg(
        count("*").alias("delivered_orders"),
        count_if("late").alias("late_orders"),
        avg("days").alias("mean_days"),
    )
    medians = exact_median(
        deliveries, group_cols, "days", bucket_width=10 * _MINUTE_IN_DAYS
    )
    return totals.join(medians.withColumnRenamed("median", "median_days"), group_cols)


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Return the mean `lat` and `lng` of staged points per `zip`, ignoring out-of-range points."""
    valid_points = points.filter(
        "abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"
    )
    return valid_points.groupBy(col("geolocation_zip_code_prefix").alias("zip")).agg(
        avg("geolocation_lat").alias("lat"), avg("geolocation_lng").alias("lng")
    )


def freight_by_distance(
    items: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    raw_geolocation: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate freight by seller-to-customer distance band, using -1 for missing coordinates."""
    centroids = compute_zip_centroids(stage_source(raw_geolocation, "geolocation"))
    seller_zips = sellers.selectExpr("seller_id", "seller_zip_code_prefix AS from_zip")
    customer_zips = customers.selectExpr(
        "customer_id", "customer_zip_code_prefix AS to_zip"
    )
    origins = skew_join(
        seller_zips, centroids.toDF("from_zip", "from_lat", "from_lng"), "from_zip"
    )
    destinations = skew_join(
        customer_zips, centroids.toDF("to_zip", "to_lat", "to_lng"), "to_zip"
    )
    routes = skew_join(
        get_valid_sales_lines(items, skew_join(orders, destinations, "customer_id")),
        origins,
        "seller_id",
    )

    distance_km = great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")
    band = coalesce(
        (floor(distance_km / band_km) * band_km).cast("int"), lit(UNKNOWN_DISTANCE_BAND)
    )
    return routes.groupBy(band.alias("band_km")).agg(
        *measure_columns(
            "order_item_count", "revenue", "freight_amount", "freight_share"
        )
    )
