"""Silver layer: cleaned tables, deduplicated to the latest record per business key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cartlake.models.staging import stage_source
from cartlake.operators.joins import skew_join
from cartlake.operators.latest import latest_by_key, latest_by_key_sparse_duplicates
from cartlake.schemas import INGESTED_AT, LINEAGE_COLUMNS, UPDATED_AT
from cartlake.sources.bronze import Bronze

VERSION_PRECEDENCE = (UPDATED_AT, INGESTED_AT)
INGESTION_PRECEDENCE = (INGESTED_AT, UPDATED_AT)

TRANSLATION_SOURCE = "product_category_translation"

ITEM_KEY_EXPR = "concat(order_id, '-', order_item_id) AS order_item_key"

# Broader than `is_quarantined`: a line item with a null amount is not a valid sale either.
QUARANTINE_CONDITION = "is_quarantined = 1 OR price IS NULL OR freight_value IS NULL"


@dataclass(frozen=True)
class SilverModel:
    """Defines how a bronze source is cleaned and deduplicated into a silver table.

    `grain` lists the business key columns, and `key` is the single-column primary key. Rows with a
    null in `grain` or `required` are dropped before ranking, so they never replace a valid row.
    `cleaning` maps columns to SQL expressions; `finish` adds derived columns after deduplication.
    """

    source: str
    key: str
    grain: tuple[str, ...]
    required: tuple[str, ...] = ()
    cleaning: Mapping[str, str] = field(default_factory=dict)
    finish: Callable[[DataFrame, Bronze], DataFrame] = lambda df, bronze: df

    @property
    def name(self) -> str:
        return f"silver_{self.source}"

    def versions(self, raw: DataFrame) -> DataFrame:
        """Cast and clean bronze rows, returning every valid record version."""
        staged = stage_source(raw, self.source)
        valid = staged.filter(
            " AND ".join(f"{c} IS NOT NULL" for c in self.grain + self.required)
        )
        if not self.cleaning:
            return valid
        return valid.selectExpr(
            *(f"{self.cleaning.get(c, c)} AS {c}" for c in staged.columns)
        )

    def current(
        self,
        raw: DataFrame,
        bronze: Bronze,
        precedence: Sequence[str] = VERSION_PRECEDENCE,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest silver record per business key, optionally selecting only `columns`."""
        versions = self.versions(raw)
        if columns and set(columns) <= set(versions.columns):
            return latest_by_key(versions, self.grain, precedence, columns)
        if columns and set(columns).isdisjoint(LINEAGE_COLUMNS):
            # Lineage columns are the final tie-breakers, so dropping them affects no other column.
            versions = versions.drop(*LINEAGE_COLUMNS)
        latest = self.finish(latest_by_key(versions, self.grain, precedence), bronze)
        return latest.selectExpr(*columns) if columns else latest

    def to_store(
        self,
        raw: DataFrame,
        bronze: Bronze,
        precedence: Sequence[str] = VERSION_PRECEDENCE,
    ) -> DataFrame:
        """Return the same rows as `current` for writes, which do not need partitioning by key."""
        latest = latest_by_key_sparse_duplicates(
            self.versions(raw), self.grain, precedence
        )
        return self.finish(latest, bronze)


def _enrich_items(items: DataFrame, bronze: Bronze) -> DataFrame:
    return items.selectExpr(
        ITEM_KEY_EXPR,
        "*",
        "if(price < 0 OR freight_value < 0, 1, 0) AS is_quarantined",
    )


def _enrich_payments(payments: DataFrame, bronze: Bronze) -> DataFrame:
    return payments.selectExpr(
        "concat(order_id, '-', payment_sequential) AS payment_key", "*"
    )


def _enrich_products(products: DataFrame, bronze: Bronze) -> DataFrame:
    join_key = "product_category_name"
    english_column = "product_category_name_english"
    staged = stage_source(bronze.read(TRANSLATION_SOURCE), TRANSLATION_SOURCE)
    translations = latest_by_key(
        staged, [join_key], VERSION_PRECEDENCE, [join_key, english_column]
    )
    leading_columns = ["product_id", join_key, english_column]
    other_columns = [
        column for column in products.columns if column not in leading_columns
    ]
    return skew_join(products, translations, join_key).select(
        *leading_columns, *other_columns
    )


def _address_cleaning_exprs(prefix: str) -> dict[str, str]:
    city, state = f"{prefix}_city", f"{prefix}_state"
    return {city: f"lower(trim({city}))", state: f"upper(trim({state}))"}


_MODEL_DEFINITIONS = (
    SilverModel(
        "orders",
        key="order_id",
        grain=("order_id",),
        cleaning={
            "order_status": "lower(trim(order_status))",
            "order_date": "coalesce(order_date, date(order_purchase_timestamp))",
        },
    ),
    SilverModel(
        "order_items",
        key="order_item_key",
        grain=("order_id", "order_item_id"),
        required=("product_id",),
        finish=_enrich_items,
    ),
    SilverModel(
        "order_payments",
        key="payment_key",
        grain=("order_id", "payment_sequential"),
        cleaning={"payment_type": "lower(trim(payment_type))"},
        finish=_enrich_payments,
    ),
    SilverModel(
        "order_reviews", key="review_id", grain=("review_id",), required=("order_id",)
    ),
    SilverModel(
        "customers",
        key="customer_id",
        grain=("customer_id",),
        required=("customer_unique_id",),
        cleaning=_address_cleaning_exprs("customer"),
    ),
    SilverModel(
        "products", key="product_id", grain=("product_id",), finish=_enrich_products
    ),
    SilverModel(
        "sellers",
        key="seller_id",
        grain=("seller_id",),
        cleaning=_address_cleaning_exprs("seller"),
    ),
    SilverModel(
        "geolocation",
        key="geolocation_zip_code_prefix",
        grain=("geolocation_zip_code_prefix",),
        cleaning=_address_cleaning_exprs("geolocation"),
    ),
)

SILVER_MODELS = {model.name: model for model in _MODEL_DEFINITIONS}


def quarantine(items: DataFrame) -> DataFrame:
    """Return line items with a negative or null amount. They also remain in the silver table."""
    return items.filter(QUARANTINE_CONDITION)
