"""DuckDB SQL reference models over the bronze tables, used by tests to validate Spark's output.

The `sql` modules share no logic with the Spark code, and use window functions and plain joins
wherever the Spark code uses another technique.
"""

DAILY_SOURCES = (
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
)
ALL = (
    *DAILY_SOURCES,
    "products",
    "sellers",
    "geolocation",
    "product_category_translation",
)

VERSION_PRECEDENCE = "updated_at, _ingested_at"
LINEAGE_COLUMNS = "_source_file, _batch_id"


def with_ctes(query: str, **ctes: str) -> str:
    """Prepend materialized CTEs to a query."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})"


def union(queries) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def number(column: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({column} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match(trim({column}, ' '), '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def whole(column: str) -> str:
    return f"TRY_CAST(round({number(column)}) AS INTEGER)"


def time(column: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"[+-](0\d|1[0-7])(:?[0-5]\d)?"
    pattern = f"{date_pattern}({time_pattern}(Z|{offset_pattern})?)?"
    text = f"trim({column}, ' ')"
    value = f"TRY_CAST(regexp_extract({text}, '{date_pattern}({time_pattern})?') AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN {value} END"


def lowered(column: str) -> str:
    return f"lower(trim({column}, ' '))"


def uppered(column: str) -> str:
    return f"upper(trim({column}, ' '))"


COLUMN_CASTS = {
    "orders": {
        "order_purchase_timestamp": time,
        "order_approved_at": time,
        "order_delivered_carrier_date": time,
        "order_delivered_customer_date": time,
        "order_estimated_delivery_date": time,
    },
    "order_items": {
        "order_item_id": whole,
        "shipping_limit_date": time,
        "price": number,
        "freight_value": number,
    },
    "order_payments": {
        "payment_sequential": whole,
        "payment_installments": whole,
        "payment_value": number,
    },
    "order_reviews": {
        "review_score": whole,
        "review_creation_date": time,
        "review_answer_timestamp": time,
    },
    "products": {
        "product_name_lenght": whole,
        "product_description_lenght": whole,
        "product_photos_qty": whole,
        "product_weight_g": number,
        "product_length_cm": number,
        "product_height_cm": number,
        "product_width_cm": number,
    },
    "geolocation": {"geolocation_lat": number, "geolocation_lng": number},
}


def _get_column_casts(source: str) -> dict:
    return {**COLUMN_CASTS.get(source, {}), "_ingested_at": time}


def staging_sql(source: str, raw_table: str | None = None, **normalizers) -> str:
    transforms = {**_get_column_casts(source), **normalizers}
    replacements = ", ".join(
        f"{transform(column)} AS {column}" for column, transform in transforms.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {raw_table or 'bronze_' + source}"


def qualify_latest(key: str, order_by: str) -> str:
    descending = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(",")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1"


ORDER_TIE_BREAKERS = f"""customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    order_date, {LINEAGE_COLUMNS}"""


def order_versions_sql(raw_table: str | None = None) -> str:
    return f"""
        SELECT * REPLACE (coalesce(order_date, order_purchase_timestamp::DATE) AS order_date)
        FROM ({staging_sql("orders", raw_table, order_status=lowered)}) WHERE order_id IS NOT NULL"""


def current_orders(raw_table: str | None = None) -> str:
    return f"SELECT * FROM ({order_versions_sql(raw_table)}) {qualify_latest('order_id', f'{VERSION_PRECEDENCE}, {ORDER_TIE_BREAKERS}')}"


def current_items(
    raw_table: str | None = None, precedence: str = VERSION_PRECEDENCE
) -> str:
    tie_breakers = f"product_id, seller_id, shipping_limit_date, price, freight_value, order_date, {LINEAGE_COLUMNS}"
    return f"""
        SELECT order_id || '-' || order_item_id AS order_item_key, *,
               CASE WHEN price < 0 OR freight_value < 0 THEN 1 ELSE 0 END AS is_quarantined
        FROM ({staging_sql("order_items", raw_table)})
        WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
        {qualify_latest("order_id, order_item_id", f"{precedence}, {tie_breakers}")}"""


def current_payments(raw_table: str | None = None) -> str:
    tie_breakers = f"payment_type, payment_installments, payment_value, order_date, {LINEAGE_COLUMNS}"
    return f"""
        SELECT order_id || '-' || payment_sequential AS payment_key, *
        FROM ({staging_sql("order_payments", raw_table, payment_type=lowered)})
        WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
        {qualify_latest("order_id, payment_sequential", f"{VERSION_PRECEDENCE}, {tie_breakers}")}"""


def current_reviews(raw_table: str | None = None) -> str:
    tie_breakers = f"""order_id, review_score, review_comment_title, review_comment_message,
        review_creation_date, review_answer_timestamp, order_date, {LINEAGE_COLUMNS}"""
    return f"""
        SELECT * FROM ({staging_sql("order_reviews", raw_table)})
        WHERE review_id IS NOT NULL AND order_id IS NOT NULL
        {qualify_latest("review_id", f"{VERSION_PRECEDENCE}, {tie_breakers}")}"""


def current_customers(raw_table: str | None = None) -> str:
    tie_breakers = "customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, order_date"
    return f"""
        SELECT * FROM ({staging_sql("customers", raw_table, customer_city=lowered, customer_state=uppered)})
        WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
        {qualify_latest("customer_id", f"{VERSION_PRECEDENCE}, {tie_breakers}, {LINEAGE_COLUMNS}")}"""


def current_products(
    raw_table: str | None = None, translations: str | None = None
) -> str:
    size_columns = (
        "product_weight_g, product_length_cm, product_height_cm, product_width_cm"
    )
    tie_breakers = f"""product_category_name, product_name_lenght, product_description_lenght,
        product_photos_qty, {size_columns}, {LINEAGE_COLUMNS}"""
    return f"""
        SELECT product_id, product_category_name, product_category_name_english,
               product_name_lenght AS product_name_length,
               product_description_lenght AS product_description_length,
               product_photos_qty, {size_columns}, {VERSION_PRECEDENCE}, {LINEAGE_COLUMNS}
        FROM (SELECT * FROM ({staging_sql("products", raw_table)}) WHERE product_id IS NOT NULL
              {qualify_latest("product_id", f"{VERSION_PRECEDENCE}, {tie_breakers}")})
        LEFT JOIN (SELECT product_category_name, product_category_name_english
                   FROM ({staging_sql("product_category_translation", translations)})
                   {qualify_latest("product_category_name", f"{VERSION_PRECEDENCE}, product_category_name_english")})
        USING (product_category_name)"""


def current_sellers(raw_table: str | None = None) -> str:
    tie_breakers = (
        f"seller_zip_code_prefix, seller_city, seller_state, {LINEAGE_COLUMNS}"
    )
    return f"""
        SELECT * FROM ({staging_sql("sellers", raw_table, seller_city=lowered, seller_state=uppered)})
        WHERE seller_id IS NOT NULL {qualify_latest("seller_id", f"{VERSION_PRECEDENCE}, {tie_breakers}")}"""


def current_points(raw_table: str | None = None) -> str:
    staged = staging_sql(
        "geolocation", raw_table, geolocation_city=lowered, geolocation_state=uppered
    )
    tie_breakers = f"geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, {LINEAGE_COLUMNS}"
    return f"""
        SELECT * FROM ({staged}) WHERE geolocation_zip_code_prefix IS NOT NULL
        {qualify_latest("geolocation_zip_code_prefix", f"{VERSION_PRECEDENCE}, {tie_breakers}")}"""


# For each source with a keyed silver table: its primary key and deduplication query builder.
DEDUP_QUERIES = {
    "orders": ("order_id", current_orders),
    "order_items": ("order_item_key", current_items),
    "order_payments": ("payment_key", current_payments),
    "order_reviews": ("review_id", current_reviews),
    "customers": ("customer_id", current_customers),
    "products": ("product_id", current_products),
    "sellers": ("seller_id", current_sellers),
    "geolocation": ("geolocation_zip_code_prefix", current_points),
}


def quarantine_sql(items: str = "silver_order_items") -> str:
    return f"SELECT * FROM {items} WHERE NOT coalesce(price >= 0 AND freight_value >= 0, false)"


def dim_customer_sql(customers: str = "silver_customers") -> str:
    return f"""
        SELECT customer_unique_id AS customer_sk, customer_unique_id, customer_zip_code_prefix,
               customer_city, customer_state, updated_at
        FROM {customers} {qualify_latest("customer_unique_id", "updated_at, customer_id")}"""


def dim_product_sql(products: str = "silver_products") -> str:
    return f"""
        SELECT product_id AS product_sk, product_id, product_category_name,
               coalesce(product_category_name_english, product_category_name, 'unknown')
                   AS product_category,
               * EXCLUDE (product_id, product_category_name, product_category_name_english,
                          _ingested_at, {LINEAGE_COLUMNS})
        FROM {products}"""


def calendar(orders: str = "silver_orders") -> str:
    return f"""
        SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS date_actual,
               year(d) AS year_number, quarter(d) AS quarter_number, month(d) AS month_number,
               week(d) AS week_number, day(d) AS day_of_month, dayname(d) AS day_name,
               monthname(d) AS month_name, (isodow(d) >= 6)::INTEGER AS is_weekend
        FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) t(d)
        WHERE d >= (SELECT min(order_date) FROM {orders})
          AND d <= (SELECT max(order_date) FROM {orders})"""


def fct_order_items_sql(
    items: str = "silver_order_items",
    orders: str = "silver_orders",
    customers: str = "silver_customers",
) -> str:
    return f"""
        SELECT order_item_key, i.order_id, order_item_id, o.customer_id, customer_unique_id,
               customer_unique_id AS customer_sk, product_id, product_id AS product_sk, seller_id,
               order_status, i.order_date, strftime(i.order_date, '%Y%m%d')::INTEGER AS date_key,
               order_purchase_timestamp, price, freight_value,
               price + freight_value AS gross_amount, i.updated_at, i._ingested_at
        FROM {items} i JOIN {orders} o ON o.order_id = i.order_id
        LEFT JOIN {customers} c ON c.customer_id = o.customer_id
        WHERE price >= 0 AND freight_value >= 0"""


def daily(fact_table: str = "fct_order_items") -> str:
    return f"""
        SELECT date_key, order_date, count(DISTINCT order_id) AS order_count,
               count(*) AS order_item_count, sum(price) AS revenue,
               sum(freight_value) AS freight_amount, sum(gross_amount) AS gross_amount,
               sum(price) / count(DISTINCT order_id) AS average_order_value,
               count(DISTINCT customer_unique_id) AS customer_count,
               count(*) FILTER (order_status = 'canceled') AS canceled_item_count
        FROM {fact_table} GROUP BY date_key, order_date"""


TABLE_QUERIES = {
    **{
        f"silver_{source}": build_query()
        for source, (_, build_query) in DEDUP_QUERIES.items()
    },
    "silver_quarantine_order_items": quarantine_sql(),
    "dim_customer": dim_customer_sql(),
    "dim_product": dim_product_sql(),
    "dim_date": calendar(),
    "fct_order_items": fct_order_items_sql(),
    "fct_daily_sales": daily(),
}


def over(ctes: dict[str, str], query: str) -> str:
    """Prepend the CTEs a query depends on, transitively. `ctes` must be in dependency order."""
    required_ctes: dict[str, str] = {}
    for name, sql in reversed(ctes.items()):
        if any(name in text for text in (query, *required_ctes.values())):
            required_ctes = {name: sql, **required_ctes}
    return with_ctes(query, **required_ctes)


def with_warehouse_ctes(query: str, **ctes: str) -> str:
    """Prepend the CTEs needed to query the silver and gold tables of a full build."""
    return over({**TABLE_QUERIES, **ctes}, query)


SILVER_ORDERS = current_orders()
SILVER_ORDER_ITEMS = current_items()
SILVER_ORDER_PAYMENTS = current_payments()
SILVER_ORDER_REVIEWS = current_reviews()
SILVER_CUSTOMERS = current_customers()
SILVER_PRODUCTS = current_products()
SILVER_SELLERS = current_sellers()
SILVER_GEOLOCATION = current_points()
SILVER_QUARANTINE_ORDER_ITEMS = with_warehouse_ctes(quarantine_sql())
DIM_CUSTOMER = with_warehouse_ctes(dim_customer_sql())
DIM_PRODUCT = with_warehouse_ctes(dim_product_sql())
DIM_DATE = with_warehouse_ctes(calendar())
FCT_ORDER_ITEMS = with_warehouse_ctes(fct_order_items_sql())
FCT_DAILY_SALES = with_warehouse_ctes(daily())

CAST_FAILURES = union(
    f"""SELECT '{source}' AS table_name, '{column.replace("lenght", "length")}' AS column_name,
               count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS missing_count,
               count({column}) FILTER (({cast(column)}) IS NULL) AS unreadable_count
        FROM bronze_{source}"""
    for source in ALL
    for column, cast in _get_column_casts(source).items()
)
