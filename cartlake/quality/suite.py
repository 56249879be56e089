"""The data quality suite that validates every warehouse build."""

from datetime import datetime

from cartlake.models.warehouse import PRIMARY_KEYS, QUARANTINE
from cartlake.quality.checks import (
    AcceptedValues,
    Check,
    DistinctCountAbove,
    GroupRule,
    InRange,
    MeanBetween,
    NotNull,
    Recent,
    References,
    Rule,
    SameRowCount,
    Unique,
)
from cartlake.schemas import INGESTED_AT

# Tags for checks that require fresh data or the full data volume.
FRESHNESS_TAG = "freshness"
VOLUME_TAG = "volume"

# Fixed as-of time for freshness checks in the standalone queries, so results are reproducible.
CHECKED_AT = datetime(2018, 10, 20)

# The marketplace's valid order statuses and payment types.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# The 27 federative units of Brazil, sorted by full name.
STATES = (
    "AC",
    "AL",
    "AP",
    "AM",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MT",
    "MS",
    "MG",
    "PA",
    "PB",
    "PR",
    "PE",
    "PI",
    "RJ",
    "RN",
    "RS",
    "RO",
    "RR",
    "SC",
    "SP",
    "SE",
    "TO",
)

# Skip the quarantine table: it is a subset of silver order items, whose key is already checked.
_CHECKED_KEYS = [
    (table, key) for table, key in PRIMARY_KEYS.items() if table != QUARANTINE
]

UNIQUE_CHECKS = tuple(Unique(table, key) for table, key in _CHECKED_KEYS)

NOT_NULL_CHECKS = (
    *(NotNull(table, key) for table, key in _CHECKED_KEYS),
    NotNull("silver_orders", "customer_id"),
    NotNull("silver_orders", "order_date"),
    NotNull("silver_order_items", "order_id"),
    NotNull("silver_order_items", "product_id"),
    NotNull("silver_order_items", "seller_id"),
    NotNull("silver_order_payments", "order_id"),
    NotNull("silver_order_reviews", "order_id"),
    NotNull("silver_order_reviews", "review_score"),
    NotNull("silver_customers", "customer_unique_id"),
    NotNull("fct_order_items", "price"),
    NotNull("fct_daily_sales", "revenue"),
)

ACCEPTED_VALUES_CHECKS = (
    AcceptedValues("silver_orders", "order_status", values=ORDER_STATUSES),
    AcceptedValues("silver_order_payments", "payment_type", values=PAYMENT_TYPES),
    AcceptedValues("silver_customers", "customer_state", values=STATES),
)

RELATIONSHIP_CHECKS = (
    References("silver_order_items", "order_id", parent="silver_orders"),
    References("silver_order_items", "product_id", parent="silver_products"),
    References("silver_order_items", "seller_id", parent="silver_sellers"),
    References("silver_order_payments", "order_id", parent="silver_orders"),
    References("silver_order_reviews", "order_id", parent="silver_orders"),
    References("fct_order_items", "customer_sk", parent="dim_customer"),
    References("fct_order_items", "product_sk", parent="dim_product"),
    References("fct_order_items", "date_key", parent="dim_date"),
)

NOT_QUARANTINED = "is_quarantined = 0"

SCORE_RANGE_CHECK = InRange("silver_order_reviews", "review_score", low=1, high=5)

# Agreed bounds, set well above observed values. `profile.propose_bounds` suggests new ones.
RANGE_CHECKS = (
    InRange("silver_order_items", "order_item_id", low=1, high=30),
    InRange("silver_order_items", "price", high=15_000, where=NOT_QUARANTINED),
    InRange(
        "silver_order_items", "freight_value", low=0, high=2_000, where=NOT_QUARANTINED
    ),
    InRange("silver_order_payments", "payment_value", low=0, high=20_000),
    InRange("silver_order_payments", "payment_installments", low=0, high=24),
    SCORE_RANGE_CHECK,
    InRange("silver_products", "product_weight_g", low=0, high=50_000),
)

MEAN_SCORE_CHECK = MeanBetween(
    "silver_order_reviews", "review_score", low=3.5, high=4.7, tag=VOLUME_TAG
)

DISTRIBUTION_CHECKS = (
    MEAN_SCORE_CHECK,
    DistinctCountAbove("silver_orders", "order_status", count=1),
)

DELIVERY_AFTER_PURCHASE_RULE = Rule(
    "silver_orders",
    name="pair",
    condition="order_delivered_customer_date >= order_purchase_timestamp",
)

GROSS_AMOUNT_RULE = Rule(
    "fct_order_items",
    name="gross_amount",
    condition="abs(gross_amount - (price + freight_value)) <= 0.0001",
)

FACT_ROW_COUNT_CHECK = SameRowCount(
    "fct_order_items",
    other="silver_order_items",
    other_where=NOT_QUARANTINED,
    tag=VOLUME_TAG,
)

# Business rules whose violations are reported per order but do not block a build.
ORDER_RULES = (
    Rule(
        "silver_orders",
        name="carrier_before_customer",
        where="order_status = 'delivered'",
        condition="order_delivered_carrier_date <= order_delivered_customer_date",
    ),
    GroupRule(
        "silver_order_items",
        name="lines_complete",
        group_by=("order_id",),
        condition="max(order_item_id) = count(1)",
    ),
    GroupRule(
        "silver_order_payments",
        name="card_total_positive",
        where="payment_type = 'credit_card'",
        group_by=("order_id",),
        condition="sum(payment_value) > 0.005",
    ),
)


def order_recency_check(as_of: datetime | None) -> Recent:
    """Build the order freshness check on ingestion time, as replayed order dates are always old."""
    return Recent("silver_orders", INGESTED_AT, as_of=as_of, days=7, tag=FRESHNESS_TAG)


def build_checks(as_of: datetime | None = None) -> list[Check]:
    """Return all 61 checks. Freshness is evaluated at `as_of` (UTC), or at run time if omitted."""
    return [
        *UNIQUE_CHECKS,
        *NOT_NULL_CHECKS,
        *ACCEPTED_VALUES_CHECKS,
        *RELATIONSHIP_CHECKS,
        *RANGE_CHECKS,
        *DISTRIBUTION_CHECKS,
        order_recency_check(as_of),
        DELIVERY_AFTER_PURCHASE_RULE,
        FACT_ROW_COUNT_CHECK,
        GROSS_AMOUNT_RULE,
    ]
