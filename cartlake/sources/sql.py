"""DuckDB reference SQL for testing the dump's event-time columns and the manifest summary."""

from cartlake.models.sql import time, union, with_ctes
from cartlake.schemas import SOURCES
from cartlake.sources.dump import NULL_TOKENS

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))


def build_dump_records_sql(source: str) -> str:
    """Build SQL to parse a source's CSV records, prepending a comma so each field follows one."""
    fields_expr = (
        """regexp_extract_all(',' || csv_record, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    )
    unquote_expr = (
        """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    select_list = ", ".join(
        f"CASE WHEN fields[{index}] NOT IN ({_NULL_TOKENS_SQL}) THEN fields[{index}] END AS {column}"
        for index, column in enumerate(SOURCES[source].columns, start=1)
    )
    return f"""
        SELECT {select_list}
        FROM (SELECT [{unquote_expr} FOR f IN {fields_expr}] AS fields
              FROM archive_records WHERE source_table = '{source}')"""


def _latest_timestamp_expr(source: str) -> str:
    return f"greatest({', '.join(['NULL::TIMESTAMP', *map(time, SOURCES[source].time_columns)])})"


DATED_ORDERS_SQL = f"""
    SELECT *, ({time("order_purchase_timestamp")})::DATE AS order_date,
           {_latest_timestamp_expr("orders")} AS updated_at
    FROM ({build_dump_records_sql("orders")})"""


def build_dated_children_sql(source: str) -> str:
    """Build SQL to add child event-time columns. Requires `DATED_ORDERS_SQL` as `dated_orders`."""
    join_key = "customer_id" if source == "customers" else "order_id"
    return f"""
        SELECT c.*, o.order_date, coalesce({_latest_timestamp_expr(source)}, o.updated_at) AS updated_at
        FROM ({build_dump_records_sql(source)}) c LEFT JOIN dated_orders o ON o.{join_key} = c.{join_key}"""


ORDER_TIMESTAMPS_SQL = (
    f"SELECT order_id, customer_id, order_date, updated_at FROM ({DATED_ORDERS_SQL})"
)

CHILD_TIMESTAMPS_SQL = with_ctes(
    union(
        f"""SELECT '{source}' AS table_name, {parent_key} AS parent_id, {child_key} AS child_id,
                   order_date, updated_at
            FROM ({build_dated_children_sql(source)})"""
        for source, parent_key, child_key in (
            ("order_items", "order_id", "order_item_id"),
            ("order_payments", "order_id", "payment_sequential"),
            ("order_reviews", "order_id", "review_id"),
            ("customers", "customer_id", "customer_unique_id"),
        )
    ),
    dated_orders=DATED_ORDERS_SQL,
)

MANIFEST_SUMMARY_SQL = """
    SELECT count(*) AS total_batches,
           count(*) FILTER (batch_date <= DATE '2018-06-30') AS backfilled,
           count(*) FILTER (batch_date > DATE '2018-06-30') AS replay_queue,
           min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
    FROM landing_batches"""
