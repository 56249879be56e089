"""DuckDB SQL reference implementations of the audits, used by the tests."""

from cartlake.models import sql as models
from cartlake.models.sql import (
    with_warehouse_ctes,
    over,
    time,
    qualify_latest,
    union,
    with_ctes,
)
from cartlake.plans.sql import INCREMENTAL_CTES


def _ingest_metadata_sql(sources) -> str:
    return union(
        f"""SELECT '{source}' AS table_name, {time("_ingested_at")} AS ingested_at, _batch_id,
                   updated_at FROM bronze_{source}"""
        for source in sources
    )


BATCH_INVENTORY = f"""
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS batch_number,
           (batch_date - lag(batch_date) OVER (ORDER BY batch_date))::INTEGER AS gap_days,
           batch_date IN (FROM landing_batches) AS in_manifest,
           CASE WHEN batch_date > DATE '2018-06-30' THEN 'replay' ELSE 'backfill' END AS phase,
           coalesce(source_count, 0) AS source_count, coalesce(row_count, 0) AS row_count
    FROM landing_batches FULL JOIN (
        SELECT TRY_CAST(_batch_id AS DATE) AS batch_date,
               count(DISTINCT table_name) AS source_count, count(*) AS row_count
        FROM ({_ingest_metadata_sql(models.DAILY_SOURCES)})
        WHERE TRY_CAST(_batch_id AS DATE)::VARCHAR = _batch_id GROUP BY 1
    ) USING (batch_date)"""

RUN_HISTORY = with_ctes(
    """SELECT table_name, ingested_at, count(*) AS rows_written,
              sum(count(*)) OVER runs::BIGINT AS total_rows,
              count(DISTINCT _batch_id) AS batch_count,
              count(DISTINCT _batch_id) FILTER (ingested_at > first_load) AS reloaded_batch_count,
              max(updated_at) AS last_updated_at,
              (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER runs)) / 3600e6
                  AS hours_since_previous
       FROM loaded GROUP BY table_name, ingested_at
       WINDOW runs AS (PARTITION BY table_name ORDER BY ingested_at)""",
    loaded=f"""
        SELECT *, min(ingested_at) OVER (PARTITION BY table_name, _batch_id) AS first_load
        FROM ({_ingest_metadata_sql(models.ALL)})""",
)

WATERMARK_LOSSES = f"""
    SELECT table_name, ingested_at, count(*) AS arrived_rows, updated_watermark,
           count(updated_watermark) FILTER (updated_at IS NULL OR updated_at <= updated_watermark)
               AS lost_rows,
           count(*) FILTER (updated_at > ingested_at) AS future_rows
    FROM (SELECT *, max(updated_at) OVER (
                        PARTITION BY table_name ORDER BY epoch_us(ingested_at)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS updated_watermark
          FROM ({_ingest_metadata_sql(models.DAILY_SOURCES)}))
    GROUP BY table_name, ingested_at, updated_watermark"""

INCREMENTAL_DRIFT = over(
    {**models.TABLE_QUERIES, **INCREMENTAL_CTES},
    union(
        f"""SELECT '{table}' AS table_name, coalesce(a.{key}, b.{key}) AS row_key,
                   CASE WHEN a.{key} IS NULL THEN 'missing' WHEN b.{key} IS NULL THEN 'extra'
                        ELSE 'different' END AS drift
            FROM (FROM {incremental_cte} EXCEPT FROM {table}) a
            FULL JOIN (FROM {table} EXCEPT FROM {incremental_cte}) b ON a.{key} = b.{key}"""
        for table, incremental_cte, key in (
            ("silver_orders", "orders_3", "order_id"),
            ("silver_order_items", "order_items_3", "order_item_key"),
            ("silver_customers", "customers_3", "customer_id"),
            ("fct_order_items", "fact_3", "order_item_key"),
        )
    ),
)

RESTATED_DAYS = with_warehouse_ctes(
    f"""SELECT order_date,
               coalesce(b.order_item_count, 0) AS items_before,
               coalesce(a.order_item_count, 0) AS items_after,
               coalesce(b.revenue, 0) AS revenue_before, coalesce(a.revenue, 0) AS revenue_after,
               coalesce(b.canceled_item_count, 0) AS canceled_before,
               coalesce(a.canceled_item_count, 0) AS canceled_after
        FROM ({models.daily("fact_1")}) b FULL JOIN fct_daily_sales a USING (order_date)
        WHERE order_date <= DATE '2018-06-30'""",
    **INCREMENTAL_CTES,
)

STATUS_HISTORY = with_ctes(
    """SELECT order_id, row_number() OVER periods::INTEGER AS version_number, order_status,
              _ingested_at AS known_from, lead(_ingested_at) OVER periods AS known_to
       FROM changes WINDOW periods AS (PARTITION BY order_id ORDER BY _ingested_at)""",
    per_run=f"""
        FROM ({models.order_versions_sql()})
        {qualify_latest("order_id, _ingested_at", f"updated_at, {models.ORDER_TIE_BREAKERS}")}""",
    changes="""
        FROM per_run QUALIFY [order_status] IS DISTINCT FROM
                             lag([order_status])
                                 OVER (PARTITION BY order_id ORDER BY _ingested_at)""",
)
