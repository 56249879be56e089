"""DuckDB reference queries for testing the order sample, its slice and the merge gate."""

from cartlake.models import sql as models
from cartlake.models.sql import over, time, qualify_latest, union, whole
from cartlake.quality.sql import CHECK_RESULTS

SAMPLED_ORDERS = """
    SELECT DISTINCT order_id, md5(order_id || 'ci-seeds') AS sample_hash
    FROM bronze_orders SEMI JOIN bronze_customers USING (customer_id)
    WHERE order_id IS NOT NULL ORDER BY sample_hash, order_id LIMIT 2000"""

_GEOLOCATION_COLUMNS = (
    "geolocation_lat, geolocation_lng, geolocation_city, geolocation_state"
)

_SLICE_CTES = {
    "sampled": SAMPLED_ORDERS,
    "slice_orders": "FROM bronze_orders SEMI JOIN sampled USING (order_id)",
    "slice_order_payments": "FROM bronze_order_payments SEMI JOIN sampled USING (order_id)",
    "slice_order_reviews": "FROM bronze_order_reviews SEMI JOIN sampled USING (order_id)",
    "slice_order_items": """
        FROM bronze_order_items SEMI JOIN sampled USING (order_id)
        WHERE product_id || seller_id IS NOT NULL""",
    "slice_customers": "FROM bronze_customers SEMI JOIN slice_orders USING (customer_id)",
    "slice_products": "FROM bronze_products SEMI JOIN slice_order_items USING (product_id)",
    "slice_sellers": "FROM bronze_sellers SEMI JOIN slice_order_items USING (seller_id)",
    "slice_product_category_translation": """
        FROM bronze_product_category_translation
        SEMI JOIN slice_products USING (product_category_name)""",
    "slice_geolocation": f"""
        SELECT * EXCLUDE (arrival)
        FROM (SELECT *, {time("_ingested_at")} AS arrival FROM bronze_geolocation)
        WHERE geolocation_zip_code_prefix IN (SELECT customer_zip_code_prefix FROM slice_customers)
           OR geolocation_zip_code_prefix IN (SELECT seller_zip_code_prefix FROM slice_sellers)
        {qualify_latest("geolocation_zip_code_prefix", f"arrival, updated_at, {_GEOLOCATION_COLUMNS}")}""",
}

SAMPLED_GEOLOCATION = over(
    _SLICE_CTES, "SELECT * EXCLUDE (_source_file, _batch_id) FROM slice_geolocation"
)

SLICE_PROFILE = over(
    _SLICE_CTES,
    f"""SELECT count(DISTINCT order_status) AS distinct_order_status,
               count(DISTINCT customer_state) AS distinct_customer_state,
               min(score) AS review_score_min, max(score) AS review_score_max,
               round(avg(score), 4) AS review_score_avg,
               min(arrival) AS min_ingested_at, max(arrival) AS max_ingested_at
        FROM (SELECT order_status, {time("_ingested_at")} AS arrival FROM slice_orders
              UNION ALL BY NAME SELECT customer_state FROM slice_customers
              UNION ALL BY NAME
              SELECT {whole("review_score")} AS score FROM slice_order_reviews)""",
)


def _orphan_counts_sql(scope: str) -> str:
    return union(
        f"""SELECT '{scope}' AS scope, '{child}.{column}' AS link_name, count(*) AS child_rows,
                   count(*) - count(p.{column}) AS orphan_rows
            FROM {scope}_{child} c
            LEFT JOIN (SELECT DISTINCT {column} FROM {scope}_{parent}) p
                ON p.{column} = c.{column}"""
        for child, column, parent in (
            ("order_items", "order_id", "orders"),
            ("order_payments", "order_id", "orders"),
            ("order_reviews", "order_id", "orders"),
            ("orders", "customer_id", "customers"),
            ("order_items", "product_id", "products"),
            ("order_items", "seller_id", "sellers"),
        )
    )


ORPHAN_COUNTS = over(
    _SLICE_CTES, union([_orphan_counts_sql("bronze"), _orphan_counts_sql("slice")])
)

EXPORT_SUMMARY = over(
    _SLICE_CTES,
    f"""SELECT *, (SELECT sum(orphan_rows) = 0 FROM ({_orphan_counts_sql("slice")})) AS written
        FROM ({union(
            f"SELECT '{source}' AS table_name, count(*) AS row_count FROM slice_{source}"
            for source in models.ALL
        )})""",
)

_SLICE_WAREHOUSE_CTES = {
    **_SLICE_CTES,
    **models.TABLE_QUERIES,
    **{
        f"silver_{s}": dedup(f"slice_{s}")
        for s, (_, dedup) in models.DEDUP_QUERIES.items()
    },
    "silver_products": models.current_products(
        "slice_products", "slice_product_category_translation"
    ),
    "table_sizes": union(
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
        for table in models.TABLE_QUERIES
    ),
}

MERGE_GATE = over(
    _SLICE_WAREHOUSE_CTES,
    f"""SELECT table_name, row_count, count(passed) FILTER (tag IS NULL) AS checks_run,
               count(tag) AS checks_excluded,
               count(*) FILTER (tag IS NULL AND NOT passed) AS checks_failed,
               CASE WHEN table_name NOT LIKE 'silver%' THEN true END AS schema_passed
        FROM table_sizes LEFT JOIN ({CHECK_RESULTS}) USING (table_name) GROUP BY 1, 2""",
)

RESTAMPED_REVIEWS = """
    SELECT * REPLACE ('2018-10-20T00:00:00.000000+00:00' AS _ingested_at,
                      'ci_seed' AS _source_file, 'ci_seed' AS _batch_id)
    FROM bronze_order_reviews"""
