"""DuckDB SQL reference implementations of the exact profiling queries."""

from marketlens.plans.inputs_sql import money_sum
from marketlens.sources.schemas import SCHEMAS

COLUMN_COMPLETENESS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count,
           count(*) FILTER (regexp_full_match(v, '[ \t\r\n]*')) AS blank_count,
           count(*) FILTER (v = 'Unknown') AS unknown_count,
           count(v) / nullif(count(*), 0) AS filled_share
    FROM (SELECT CAST({column} AS VARCHAR) AS v FROM {table})"""
    for table in ("raw_products", "raw_customers", "raw_payments", "raw_reviews")
    for column in SCHEMAS[table].names
)

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean,
           stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
           quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT CAST({column} AS DOUBLE) AS v FROM {table})"""
    for table, column in (
        ("raw_products", "product_weight_g"),
        ("raw_products", "product_length_cm"),
        ("raw_products", "product_height_cm"),
        ("raw_products", "product_width_cm"),
        ("raw_order_items", "price"),
        ("raw_order_items", "freight_value"),
        ("raw_payments", "payment_value"),
        ("raw_reviews", "review_score"),
    )
)

CUSTOMER_CITY_COUNTS = """
SELECT customer_city, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_customers GROUP BY customer_city
"""

PAYMENT_MIX = f"""
SELECT payment_type, count(*) AS payment_count, count(*) / sum(count(*)) OVER () AS share,
       {money_sum("payment_value")} AS total_value
FROM raw_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
"""
