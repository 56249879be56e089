"""DuckDB SQL reference implementations of the builds, used by the tests.

Incremental builds are expressed as a chain of CTEs: `orders_2_new` holds the rows that build 2
upserts into silver orders, and `orders_2` is the resulting table.
"""

from collections.abc import Callable

from cartlake.models import sql as models
from cartlake.models.sql import with_warehouse_ctes, over, time, union
from cartlake.quality.sql import CHECK_RESULTS, CHECK_DEPENDENCIES

_INGESTED_AT = time("_ingested_at")
_BUILD_CUTOFFS = {1: "2018-07-02", 2: "2018-09-01", 3: "infinity"}


def _watermark_predicate(ingested_at: str, name: str, build_number: int) -> str:
    if build_number == 1:
        return "true"
    return f"{ingested_at} > (SELECT coalesce(max(_ingested_at), '-infinity') FROM {name}_{build_number - 1})"


def _upsert_ctes(
    name: str, build_number: int, key: str, upserts_sql: str
) -> dict[str, str]:
    upserts_cte = f"{name}_{build_number}_new"
    unchanged_selects = (
        [
            f"SELECT * FROM {name}_{build_number - 1} ANTI JOIN {upserts_cte} USING ({key})"
        ]
        if build_number > 1
        else []
    )
    return {
        upserts_cte: upserts_sql,
        f"{name}_{build_number}": union(
            [f"SELECT * FROM {upserts_cte}", *unchanged_selects]
        ),
    }


def incremental_build_ctes(
    num_builds: int, bronze_as_of: Callable[[str, int], str]
) -> dict[str, str]:
    """Return CTEs for successive builds. `bronze_as_of(source, n)` gives the input of build `n`."""
    ctes = {}
    for n in range(1, num_builds + 1):
        for source, (key, deduplicate) in models.DEDUP_QUERIES.items():
            raw_sql = f"(FROM {bronze_as_of(source, n)} WHERE {_watermark_predicate(_INGESTED_AT, source, n)})"
            lookups = (
                [bronze_as_of("product_category_translation", n)]
                if source == "products"
                else []
            )
            ctes |= _upsert_ctes(source, n, key, deduplicate(raw_sql, *lookups))
        items_sql = f"(FROM order_items_{n} WHERE {_watermark_predicate('_ingested_at', 'fact', n)})"
        fact_sql = models.fct_order_items_sql(
            items_sql, f"orders_{n}", f"customers_{n}"
        )
        ctes |= _upsert_ctes("fact", n, "order_item_key", fact_sql)
    return ctes


INCREMENTAL_CTES = incremental_build_ctes(
    3,
    lambda source, n: f"(FROM bronze_{source} WHERE {_INGESTED_AT} < TIMESTAMP '{_BUILD_CUTOFFS[n]}')",
)

UPSERTED_ORDERS = over(INCREMENTAL_CTES, "FROM orders_3")
UPSERTED_ORDER_ITEMS = over(INCREMENTAL_CTES, "FROM order_items_3")
UPSERTED_PRODUCTS = over(INCREMENTAL_CTES, "FROM products_3")
UPSERTED_FACT = over(INCREMENTAL_CTES, "FROM fact_3")
UPSERTED_DIM_CUSTOMER = over(INCREMENTAL_CTES, models.dim_customer_sql("customers_3"))
FACT_FROM_UPSERTED_SILVER = over(
    INCREMENTAL_CTES,
    models.fct_order_items_sql("order_items_3", "orders_3", "customers_3"),
)


def _recomputed_days_sql(n: int) -> str:
    date_selects = [f"SELECT order_date FROM fact_{n}_new"]
    if n > 1:
        replaced_sql = f"fact_{n - 1} SEMI JOIN fact_{n}_new USING (order_item_key)"
        date_selects.append(f"SELECT order_date FROM {replaced_sql}")
    return f"""
        SELECT {n} AS build_number, d.* FROM ({models.daily(f"fact_{n}")}) d
        SEMI JOIN ({union(date_selects)}) t ON t.order_date IS NOT DISTINCT FROM d.order_date"""


RECOMPUTED_DAYS = over(
    INCREMENTAL_CTES, union(map(_recomputed_days_sql, _BUILD_CUTOFFS))
)


def _build_row_counts_sql(n: int) -> str:
    upserted = {f"silver_{s}": f"{s}_{n}" for s in models.DEDUP_QUERIES}
    upserted["fct_order_items"] = f"fact_{n}"
    rebuilt = {
        "silver_quarantine_order_items": models.quarantine_sql(f"order_items_{n}"),
        "dim_customer": models.dim_customer_sql(f"customers_{n}"),
        "dim_product": models.dim_product_sql(f"products_{n}"),
        "dim_date": models.calendar(f"orders_{n}"),
        "fct_daily_sales": models.daily(f"fact_{n}"),
    }
    count_specs = [
        (t, f"(SELECT count(*) FROM {cte}_new)", cte) for t, cte in upserted.items()
    ]
    count_specs += [(t, "NULL::BIGINT", f"({sql})") for t, sql in rebuilt.items()]
    return union(
        f"""SELECT {n} AS build_number, '{table}' AS table_name, {upsert_count} AS rows_upserted,
                   count(*) AS row_count FROM {relation}"""
        for table, upsert_count, relation in count_specs
    )


INCREMENTAL_BUILD_ROW_COUNTS = over(
    INCREMENTAL_CTES, union(map(_build_row_counts_sql, _BUILD_CUTOFFS))
)

FULL_BUILD_ROW_COUNTS = with_warehouse_ctes(union(f"""SELECT '{table}' AS table_name,
                   '{"silver" if table.startswith("silver") else "gold"}' AS layer,
                   count(*) AS row_count,
                   {"NULL" if table in ("dim_date", "fct_daily_sales") else "max(updated_at)"}
                       AS last_updated_at
            FROM {table}""" for table in models.TABLE_QUERIES))

_FACT_INPUTS = ["silver_order_items", "silver_orders", "silver_customers"]

GATED_BUILD = with_warehouse_ctes(
    """SELECT table_name,
              CASE WHEN table_name IN (FROM skipped_tables) THEN 'skipped'
                   WHEN bool_or(NOT passed) THEN 'failed' ELSE 'passed' END AS status,
              CASE WHEN table_name NOT IN (FROM skipped_tables) THEN size END AS row_count,
              count(passed) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
       FROM table_sizes LEFT JOIN checks_that_ran USING (table_name) GROUP BY table_name, size""",
    table_sizes=union(
        f"SELECT '{table}' AS table_name, count(*) AS size FROM {table}"
        for table in models.TABLE_QUERIES
    ),
    all_outcomes=f"""
        SELECT table_name, passed, [table_name, coalesce(second_table, table_name)] AS involved
        FROM ({CHECK_RESULTS})
        LEFT JOIN ({CHECK_DEPENDENCIES}) USING (table_name, column_name, check_name)""",
    skipped_tables=f"""
        SELECT name FROM (VALUES
            ('silver_quarantine_order_items', ['silver_order_items']),
            ('dim_customer', ['silver_customers']),
            ('dim_product', ['silver_products']),
            ('dim_date', ['silver_orders']),
            ('fct_order_items', {_FACT_INPUTS}),
            ('fct_daily_sales', {[*_FACT_INPUTS, "fct_order_items"]})) t(name, upstream)
        WHERE EXISTS (FROM all_outcomes WHERE NOT passed AND list_has_all(upstream, involved))""",
    checks_that_ran="""
        FROM all_outcomes
        WHERE NOT EXISTS (FROM skipped_tables WHERE list_contains(involved, name))""",
)


def _selective_rebuild_sql() -> str:
    """Return SQL for the totals after each rebuild, tracking each table's state in `relations`."""
    relations = {
        f"silver_{source}": f"{source}_1" for source in models.DEDUP_QUERIES
    } | {
        "silver_quarantine_order_items": f"({models.quarantine_sql('order_items_1')})",
        "dim_customer": f"({models.dim_customer_sql('customers_1')})",
        "dim_product": f"({models.dim_product_sql('products_1')})",
        "dim_date": f"({models.calendar('orders_1')})",
        "fct_order_items": "fact_1",
    }
    rebuilds = [
        {"fct_daily_sales": f"({models.daily('fact_1')})"},
        {"silver_order_items": "order_items_2"},
        {"fct_order_items": "fact_2"},
        {
            "silver_orders": "all_orders",
            "dim_date": f"({models.calendar('all_orders')})",
            "fct_order_items": "whole_fact",
            "fct_daily_sales": f"({models.daily('whole_fact')})",
        },
    ]
    backfill_filter = f"WHERE {_INGESTED_AT} < TIMESTAMP '{_BUILD_CUTOFFS[1]}'"
    ctes = incremental_build_ctes(
        2, lambda s, n: f"(FROM bronze_{s} {backfill_filter if n == 1 else ''})"
    )
    items_sql = (
        f"(FROM order_items_2 WHERE {_watermark_predicate('_ingested_at', 'fact', 2)})"
    )
    ctes["fact_2_new"] = models.fct_order_items_sql(
        items_sql, "orders_1", "customers_1"
    )
    ctes["all_orders"] = models.current_orders()
    ctes["whole_fact"] = models.fct_order_items_sql(
        "order_items_2", "all_orders", "customers_1"
    )
    revenue_columns = {"fct_order_items": "price", "fct_daily_sales": "revenue"}
    selects = []
    for call_number, rebuilt in enumerate(rebuilds, start=1):
        relations |= rebuilt
        for table, relation in relations.items():
            max_updated_at = (
                "NULL"
                if table in ("dim_date", "fct_daily_sales")
                else "max(updated_at)"
            )
            revenue = (
                f"coalesce(sum({revenue_columns[table]}), 0)"
                if table in revenue_columns
                else "NULL"
            )
            selects.append(
                f"""SELECT {call_number} AS call_number, '{table}' AS table_name,
                           {table in rebuilt} AS built, count(*) AS row_count,
                           {max_updated_at} AS last_updated_at, {revenue} AS revenue FROM {relation}"""
            )
    return over(ctes, union(selects))


SELECTIVE_REBUILD_TABLES = _selective_rebuild_sql()
