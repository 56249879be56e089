"""DuckDB reference SQL for the data quality checks, declared independently for use in tests."""

from cartlake.models.sql import DEDUP_QUERIES, with_warehouse_ctes, union

_PRIMARY_KEYS = [
    *((f"silver_{source}", key) for source, (key, _) in DEDUP_QUERIES.items()),
    ("dim_customer", "customer_sk"),
    ("dim_date", "date_key"),
    ("dim_product", "product_sk"),
    ("fct_order_items", "order_item_key"),
    ("fct_daily_sales", "date_key"),
]
_BRONZE_KEYS = [
    (f"bronze_{source}", DEDUP_QUERIES[source][0])
    for source in ("orders", "order_reviews", "customers", "geolocation")
]
_REQUIRED_NON_KEY_COLUMNS = {
    "silver_orders": "customer_id order_date",
    "silver_order_items": "order_id product_id seller_id",
    "silver_order_payments": "order_id",
    "silver_order_reviews": "order_id review_score",
    "silver_customers": "customer_unique_id",
    "fct_order_items": "price",
    "fct_daily_sales": "revenue",
}
_REQUIRED_COLUMNS = _PRIMARY_KEYS + [
    (t, column)
    for t, names in _REQUIRED_NON_KEY_COLUMNS.items()
    for column in names.split()
]
_ACCEPTED_VALUES = {
    ("silver_orders", "order_status"): (
        "delivered shipped canceled unavailable invoiced processing created approved"
    ),
    (
        "silver_order_payments",
        "payment_type",
    ): "credit_card boleto voucher debit_card not_defined",
    ("silver_customers", "customer_state"): (
        "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
    ),
}
_FOREIGN_KEYS = [
    ("silver_order_items", "order_id", "silver_orders"),
    ("silver_order_payments", "order_id", "silver_orders"),
    ("silver_order_reviews", "order_id", "silver_orders"),
    ("silver_order_items", "product_id", "silver_products"),
    ("silver_order_items", "seller_id", "silver_sellers"),
    ("fct_order_items", "customer_sk", "dim_customer"),
    ("fct_order_items", "product_sk", "dim_product"),
    ("fct_order_items", "date_key", "dim_date"),
]
_BOUNDS = [
    ("silver_order_items", "order_item_id", 1, 30, "true"),
    ("silver_order_items", "price", "NULL", 15000, "is_quarantined = 0"),
    ("silver_order_items", "freight_value", 0, 2000, "is_quarantined = 0"),
    ("silver_order_payments", "payment_value", 0, 20000, "true"),
    ("silver_order_payments", "payment_installments", 0, 24, "true"),
    ("silver_order_reviews", "review_score", 1, 5, "true"),
    ("silver_products", "product_weight_g", 0, 50000, "true"),
]


def _check_target_sql(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _duplicate_keys_sql(keys) -> str:
    return union(
        f"""SELECT {_check_target_sql(table, key)}, count(*) AS key_count,
                   count(*) FILTER (n > 1) AS repeated_keys,
                   coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated_rows,
                   repeated_keys = 0 AS passed
            FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"""
        for table, key in keys
    )


def _recency_sql(day: str) -> str:
    return f"""
        SELECT TIMESTAMP '{day}' AS as_of, max(_ingested_at) AS newest_arrival,
               count(*) FILTER (_ingested_at + INTERVAL 7 DAY >= TIMESTAMP '{day}') AS recent_rows,
               recent_rows > 0 AS passed
        FROM silver_orders WHERE _ingested_at <= TIMESTAMP '{day}'"""


def _invalid_values_sql(table: str, column: str) -> str:
    return f"FROM {table} WHERE NOT list_contains({_ACCEPTED_VALUES[table, column].split()}, {column})"


_NULL_CHECKS = union(
    f"""SELECT {_check_target_sql(table, column)}, count(*) AS row_count, count(*) - count({column}) AS null_rows,
               null_rows = 0 AS passed FROM {table}"""
    for table, column in _REQUIRED_COLUMNS
)
_RELATIONSHIP_CHECKS = union(
    f"""SELECT {_check_target_sql(child, column)}, '{parent}' AS parent_table, count(*) AS checked_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys,
               orphan_rows = 0 AS passed
        FROM (SELECT CASE WHEN p.{column} IS NULL THEN c.{column} END AS orphan
              FROM {child} c LEFT JOIN {parent} p ON p.{column} = c.{column}
              WHERE c.{column} IS NOT NULL)"""
    for child, column, parent in _FOREIGN_KEYS
)
_RANGE_CHECKS = union(
    f"""SELECT {_check_target_sql(table, column)}, count({column}) AS checked_rows,
               count(*) FILTER ({column} < {low}) AS below_rows,
               count(*) FILTER ({column} > {high}) AS above_rows,
               below_rows = 0 AND above_rows = 0 AS passed FROM {table} WHERE {where}"""
    for table, column, low, high, where in _BOUNDS
)
_MEAN_CHECK = f"""
    SELECT 'mean' AS check_name, {_check_target_sql("silver_order_reviews", "review_score")},
           avg(review_score) AS measured, measured IS NULL OR measured BETWEEN 3.5 AND 4.7 AS passed
    FROM silver_order_reviews"""
_DISTINCT_COUNT_CHECK = f"""
    SELECT 'distinct_count' AS check_name, {_check_target_sql("silver_orders", "order_status")},
           count(DISTINCT order_status)::DOUBLE AS measured, measured > 1 AS passed
    FROM silver_orders"""
_DELIVERY_DATE_VIOLATIONS = (
    "FROM silver_orders WHERE order_delivered_customer_date < order_purchase_timestamp"
)
_GROSS_AMOUNT_VIOLATIONS = (
    "FROM fct_order_items WHERE abs(price + freight_value - gross_amount) > 0.0001"
)
_FACT_ROW_COUNT_CHECK = """
    SELECT (SELECT count(*) FROM fct_order_items) AS fact_rows, count(*) AS unflagged_rows,
           count(*) FILTER (price + freight_value IS NULL) AS null_amount_rows,
           count(price + freight_value) FILTER (o.order_id IS NULL) AS orderless_rows,
           count(*) = (SELECT count(*) FROM fct_order_items) AS passed
    FROM silver_order_items i LEFT JOIN silver_orders o ON o.order_id = i.order_id
    WHERE is_quarantined = 0"""


def _check_results_sql(
    check_name: str, query: str, target_sql: str = "table_name, column_name", tag="NULL"
) -> str:
    return f"SELECT {target_sql}, '{check_name}' AS check_name, {tag}::TEXT AS tag, passed FROM ({query})"


def _no_violations_sql(violations_sql: str) -> str:
    return f"SELECT count(*) = 0 AS passed {violations_sql}"


# Results of all checks. Expects relations with the same names as the warehouse tables.
CHECK_RESULTS = union(
    [
        _check_results_sql("unique", _duplicate_keys_sql(_PRIMARY_KEYS)),
        _check_results_sql("not_null", _NULL_CHECKS),
        *(
            _check_results_sql(
                "accepted_values",
                _no_violations_sql(_invalid_values_sql(*c)),
                _check_target_sql(*c),
            )
            for c in _ACCEPTED_VALUES
        ),
        _check_results_sql("relationships", _RELATIONSHIP_CHECKS),
        _check_results_sql("range", _RANGE_CHECKS),
        _check_results_sql("mean", _MEAN_CHECK, tag="'volume'"),
        _check_results_sql("distinct_count", _DISTINCT_COUNT_CHECK),
        _check_results_sql(
            "recent",
            _recency_sql("2018-10-20"),
            _check_target_sql("silver_orders", "_ingested_at"),
            "'freshness'",
        ),
        _check_results_sql(
            "pair",
            _no_violations_sql(_DELIVERY_DATE_VIOLATIONS),
            _check_target_sql("silver_orders", ""),
        ),
        _check_results_sql(
            "row_count",
            _FACT_ROW_COUNT_CHECK,
            _check_target_sql("fct_order_items", ""),
            "'volume'",
        ),
        _check_results_sql(
            "gross_amount",
            _no_violations_sql(_GROSS_AMOUNT_VIOLATIONS),
            _check_target_sql("fct_order_items", ""),
        ),
    ]
)

# The second input table of each cross-table check.
CHECK_DEPENDENCIES = f"""
    SELECT * FROM (VALUES {", ".join(str((*foreign_key, "relationships")) for foreign_key in _FOREIGN_KEYS)},
                          ('fct_order_items', '', 'silver_order_items', 'row_count')
    ) t(table_name, column_name, second_table, check_name)"""

QUALITY_SUITE = with_warehouse_ctes(CHECK_RESULTS)
DUPLICATE_KEYS = with_warehouse_ctes(_duplicate_keys_sql(_PRIMARY_KEYS + _BRONZE_KEYS))
NULL_COUNTS = with_warehouse_ctes(_NULL_CHECKS)
ORPHANS = with_warehouse_ctes(_RELATIONSHIP_CHECKS)
OUT_OF_RANGE = with_warehouse_ctes(_RANGE_CHECKS)
DISTRIBUTIONS = with_warehouse_ctes(union([_MEAN_CHECK, _DISTINCT_COUNT_CHECK]))
RECENT_ARRIVALS = with_warehouse_ctes(
    union(map(_recency_sql, ("2018-09-15", "2018-10-20", "2018-11-01")))
)
FACT_ROW_RECONCILIATION = with_warehouse_ctes(_FACT_ROW_COUNT_CHECK)

INVALID_VALUES = with_warehouse_ctes(
    union(
        f"""SELECT {_check_target_sql(table, column)}, {column} AS bad_value, count(*) AS row_count
            {_invalid_values_sql(table, column)} GROUP BY {column}"""
        for table, column in _ACCEPTED_VALUES
    )
)


def _failing_rows_sql(
    check_name: str, table: str, column: str, violations_sql: str
) -> str:
    primary_key = dict(_PRIMARY_KEYS)[table]
    return f"SELECT {_check_target_sql(table, column)}, '{check_name}' AS check_name, {primary_key}::TEXT row_key {violations_sql}"


def _orphans_sql(child: str, column: str, parent: str) -> str:
    return (
        f"FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"
    )


FAILING_ROWS = with_warehouse_ctes(
    union(
        [
            *(
                _failing_rows_sql("not_null", t, c, f"FROM {t} WHERE {c} IS NULL")
                for t, c in _REQUIRED_COLUMNS
            ),
            *(
                _failing_rows_sql("accepted_values", t, c, _invalid_values_sql(t, c))
                for t, c in _ACCEPTED_VALUES
            ),
            *(
                _failing_rows_sql("relationships", t, c, _orphans_sql(t, c, parent))
                for t, c, parent in _FOREIGN_KEYS
            ),
            *(
                _failing_rows_sql(
                    "range",
                    t,
                    c,
                    f"FROM {t} WHERE {where} AND {c} NOT BETWEEN {lo} AND {hi}",
                )
                for t, c, lo, hi, where in _BOUNDS
            ),
            _failing_rows_sql("pair", "silver_orders", "", _DELIVERY_DATE_VIOLATIONS),
        ]
    )
)

DELIVERED_BEFORE_PURCHASE = with_warehouse_ctes(f"""
    SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date
    {_DELIVERY_DATE_VIOLATIONS}""")

RULE_VIOLATIONS = with_warehouse_ctes(
    """
    SELECT 'carrier_before_customer' AS rule_name, order_id FROM silver_orders
    WHERE order_status = 'delivered'
      AND order_delivered_carrier_date > order_delivered_customer_date
    UNION ALL
    SELECT 'lines_complete', order_id FROM silver_order_items
    GROUP BY order_id HAVING max(order_item_id) <> count(*)
    UNION ALL
    SELECT 'card_total_positive', order_id FROM silver_order_payments
    WHERE payment_type = 'credit_card' GROUP BY order_id HAVING sum(payment_value) <= 0.005"""
)

TABLE_CONTRACTS = with_warehouse_ctes(
    union(
        [
            f"""SELECT '{table}' AS table_name, 'row_count' AS check_name,
                       count(*)::DOUBLE AS measured, measured BETWEEN {low} AND {high} AS passed
                FROM {table}"""
            for table, low, high in (
                ("silver_orders", 80000, 120000),
                ("dim_customer", 70000, 110000),
                ("fct_order_items", 90000, 130000),
                ("fct_daily_sales", 400, 800),
            )
        ]
        + [
            f"""SELECT '{table}', 'freshness',
                       (epoch_us(TIMESTAMP '2018-10-20') - epoch_us(max(_ingested_at))) / 86400e6
                           AS measured,
                       coalesce(measured < 7, false) FROM {table}"""
            for table in ("silver_orders", "fct_order_items")
        ]
    )
)

COLUMN_PROFILE = with_warehouse_ctes(
    union(
        f"""SELECT {_check_target_sql(table, c)}, count(*) AS row_count, count(*) - count({c}) AS null_count,
                   count(DISTINCT {c}) AS distinct_count, min({c})::DOUBLE AS min_value,
                   max({c})::DOUBLE AS max_value, avg({c}) AS mean_value FROM {table}"""
        for table, c, *_ in _BOUNDS
    )
)

SORTED_CHECKED_VALUES = with_warehouse_ctes(
    union(
        f"""SELECT '{column}', list({column}::DOUBLE ORDER BY {column})
            FROM {table} WHERE {where} AND {column} IS NOT NULL"""
        for table, column, _, _, where in _BOUNDS
    )
)
