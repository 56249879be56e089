"""DuckDB SQL reference implementations of the reports, used in tests."""

from cartlake.models.sql import with_warehouse_ctes, staging_sql

_CATEGORIZED_LINES = """
    SELECT f.*, coalesce(product_category, 'unknown') AS product_category
    FROM fct_order_items f LEFT JOIN dim_product USING (product_sk)"""

REVENUE_TREND = with_warehouse_ctes(
    """SELECT m.*, p.revenue AS previous_month_revenue,
              sum(m.revenue) OVER (ORDER BY m.month_start) AS cumulative_revenue
       FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start""",
    months="""
        SELECT date_trunc('month', order_date)::DATE AS month_start,
               count(DISTINCT order_id) AS order_count, sum(price) AS revenue
        FROM fct_order_items WHERE order_date IS NOT NULL GROUP BY 1""",
)

TOP_CATEGORIES = with_warehouse_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY round(sum(price), 2) DESC, product_category)::INTEGER
               AS category_rank,
           product_category, sum(price) AS revenue, count(*) AS order_item_count,
           count(DISTINCT order_id) AS order_count
    FROM ({_CATEGORIZED_LINES}) GROUP BY product_category QUALIFY category_rank <= 10"""
)

REVENUE_BY_STATE = with_warehouse_ctes("""
    SELECT coalesce(customer_state, 'unknown') AS customer_state, sum(price) AS revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_sk) AS customer_count,
           sum(price) / nullif((SELECT sum(price) FROM fct_order_items), 0) AS revenue_share
    FROM fct_order_items LEFT JOIN dim_customer USING (customer_sk) GROUP BY 1""")

FREIGHT_SHARE_BY_CATEGORY = with_warehouse_ctes(f"""
    SELECT product_category, sum(price) AS revenue, sum(freight_value) AS freight_amount,
           freight_amount / nullif(revenue, 0) AS freight_share
    FROM ({_CATEGORIZED_LINES}) GROUP BY product_category""")

SALES_MEASURE_CUBE = with_warehouse_ctes(
    f"""
    SELECT order_month, product_category, customer_state,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_sk) AS customer_count,
           sum(price) AS revenue, sum(freight_value) AS freight_amount,
           revenue / order_count AS average_order_value,
           freight_amount / nullif(revenue, 0) AS freight_share
    FROM (SELECT f.*, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
                 coalesce(customer_state, 'unknown') AS customer_state
          FROM ({_CATEGORIZED_LINES}) f LEFT JOIN dim_customer USING (customer_sk))
    GROUP BY CUBE (order_month, product_category, customer_state) HAVING count(*) > 0"""
)

REPEAT_COHORTS = with_warehouse_ctes(
    """SELECT c.*, c.customer_count / z.customer_count AS retention
       FROM cohorts c JOIN cohorts z ON z.cohort_month = c.cohort_month AND z.months_since = 0""",
    cohorts="""
        SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
               count(DISTINCT customer_sk) AS customer_count,
               count(DISTINCT order_id) AS order_count, sum(price) AS revenue
        FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_sk))::DATE
                            AS cohort_month
              FROM fct_order_items WHERE customer_sk IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY 1, 2""",
)

EXACT_PERIOD_COUNTS = with_warehouse_ctes("""
    SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id)
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
                        AS period
          FROM fct_order_items WHERE order_date IS NOT NULL)
    GROUP BY period""")

IDENTITY_GROUPS = """
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT customer_id, customer_unique_id AS person FROM bronze_customers
        WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    ), spokes AS (
        SELECT DISTINCT person, min(person) OVER (PARTITION BY customer_id) AS other FROM pairs
    ), links AS (
        SELECT person, other FROM spokes UNION SELECT other, person FROM spokes
    ), reach AS (
        SELECT person, person AS origin FROM spokes GROUP BY person HAVING min(other) = person
        UNION SELECT l.other, r.origin FROM reach r JOIN links l ON l.person = r.person
    ), members AS (SELECT person, min(origin) AS group_id FROM reach GROUP BY person)
    SELECT person AS customer_unique_id, group_id, group_size, customer_id_count
    FROM members JOIN (SELECT group_id, count(DISTINCT person) AS group_size,
                              count(DISTINCT customer_id) AS customer_id_count
                       FROM members JOIN pairs USING (person) GROUP BY group_id) USING (group_id)"""

PAYMENT_RECONCILIATION = with_warehouse_ctes("""
    SELECT order_id, gross_amount, paid_amount,
           CASE WHEN gross_amount IS NULL THEN 'no_items'
                WHEN paid_amount IS NULL THEN 'no_payment'
                WHEN abs(gross_amount - paid_amount) < 0.005 THEN 'matched'
                WHEN gross_amount < paid_amount THEN 'overpaid' ELSE 'underpaid' END AS outcome
    FROM silver_orders
    LEFT JOIN (SELECT order_id, sum(gross_amount) AS gross_amount
               FROM fct_order_items GROUP BY 1) USING (order_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid_amount
               FROM silver_order_payments GROUP BY 1) USING (order_id)""")

SELLER_SCORECARD = with_warehouse_ctes(
    """SELECT seller_id, seller_state, order_count, order_item_count, revenue, late_item_count,
              coalesce(review_count, 0) AS review_count, mean_review_score
       FROM seller_sales LEFT JOIN seller_scores USING (seller_id)
       LEFT JOIN silver_sellers USING (seller_id)""",
    seller_sales="""
        SELECT f.seller_id, count(DISTINCT f.order_id) AS order_count,
               count(*) AS order_item_count, sum(f.price) AS revenue,
               count(*) FILTER (order_delivered_carrier_date > shipping_limit_date)
                   AS late_item_count
        FROM fct_order_items f JOIN silver_order_items USING (order_item_key)
        JOIN silver_orders o ON o.order_id = f.order_id
        WHERE f.seller_id IS NOT NULL GROUP BY 1""",
    seller_scores="""
        SELECT seller_id, count(*) AS review_count, avg(review_score) AS mean_review_score
        FROM (SELECT DISTINCT seller_id, order_id FROM fct_order_items)
        JOIN silver_order_reviews USING (order_id)
        WHERE review_score BETWEEN 1 AND 5 GROUP BY 1""",
)

DELIVERY_PERFORMANCE = with_warehouse_ctes("""
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           coalesce(customer_state, 'unknown') AS customer_state, count(*) AS delivered_orders,
           count(*) FILTER (
               order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
           ) AS late_orders,
           avg(taken) AS mean_days, median(taken) AS median_days
    FROM (SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                        / 86400e6 AS taken
          FROM silver_orders WHERE order_status = 'delivered')
    LEFT JOIN silver_customers USING (customer_id) WHERE taken >= 0 GROUP BY 1, 2""")

FREIGHT_BY_DISTANCE = with_warehouse_ctes(
    """SELECT CASE WHEN cosine IS NULL THEN -1
                   ELSE floor(6371 * acos(greatest(least(cosine, 1), -1)) / 250) * 250
              END::INTEGER AS band_km,
              count(*) AS order_item_count, sum(price) AS revenue,
              sum(freight_value) AS freight_amount,
              freight_amount / nullif(revenue, 0) AS freight_share
       FROM routes GROUP BY 1""",
    positions=f"""
        SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
               radians(avg(geolocation_lng)) AS lng
        FROM ({staging_sql("geolocation")})
        WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
        GROUP BY 1""",
    routes="""
        SELECT price, freight_value,
               sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS cosine
        FROM fct_order_items LEFT JOIN silver_sellers USING (seller_id)
        LEFT JOIN silver_customers USING (customer_id)
        LEFT JOIN positions a ON a.zip = seller_zip_code_prefix
        LEFT JOIN positions b ON b.zip = customer_zip_code_prefix""",
)
