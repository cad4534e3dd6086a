"""DuckDB SQL reference implementations of the warehouse queries."""

from marketlens.plans.inputs_sql import (
    ORDERS,
    PRODUCTS,
    SOLD_ITEMS,
    date_id,
    days,
    media_season,
    money,
    money_sum,
)

PRODUCT_DIMENSION = f"SELECT * FROM {PRODUCTS}"

SELLER_DIMENSION = "SELECT * FROM raw_sellers"

CUSTOMER_DIMENSION = "SELECT * FROM raw_customers"

PAYMENT_FACTS = "SELECT * FROM raw_payments"

REVIEW_FACTS = """
SELECT review_id, order_id, review_score, review_comment_title,
       replace(review_comment_message, chr(10), ' ') AS review_comment_message,
       review_creation_date AS review_date
FROM raw_reviews
"""

ORDER_ITEM_FACTS = f"""
SELECT order_id, customer_id, product_id, seller_id, order_item_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
       order_estimated_delivery_date, date_id, price, freight_value,
       {money("price + freight_value")} AS total_value,
       CAST(NULL AS VARCHAR) AS marketing_channel,
       CAST(NULL AS DECIMAL(18, 2)) AS acquisition_cost,
       CAST(NULL AS DECIMAL(18, 2)) AS net_profit
FROM {SOLD_ITEMS}
"""

SEASONAL_CALENDAR = f"""
WITH calendar AS (SELECT {days("DATE '2016-01-01'", "DATE '2023-12-31'")} AS d)
SELECT {date_id("d")} AS date_id, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       CAST({media_season("d")} AS DOUBLE) AS media_season,
       CAST(CASE WHEN month(d) = 11 AND day(d) BETWEEN 20 AND 26 THEN 4.0
                 WHEN month(d) = 12 AND day(d) <= 20 THEN 1.8 ELSE 1.0 END
            * CASE isodow(d) WHEN 1 THEN 1.1 WHEN 6 THEN 0.8 ELSE 1.0 END
            AS DOUBLE) AS scenario_season,
       count(order_id) AS order_count
FROM calendar LEFT JOIN raw_orders ON CAST(order_purchase_timestamp AS DATE) = d
GROUP BY d
"""

ORDER_ROLLUP = f"""
SELECT order_id, date_id, max(seller_id) AS seller_id, max(product_id) AS main_product_id,
       {money_sum("price")} AS price, {money_sum("freight_value")} AS freight_value,
       count(*) AS items_count
FROM {SOLD_ITEMS} GROUP BY order_id, date_id
"""

REVIEW_CONTEXT = f"""
SELECT review_id, review_score, review_comment_message, order_id, product_id, category,
       customer_state, customer_city
FROM ({REVIEW_FACTS})
JOIN {ORDERS} USING (order_id)
JOIN raw_order_items USING (order_id)
JOIN {PRODUCTS} USING (product_id)
JOIN raw_customers USING (customer_id)
"""

WAREHOUSE_TABLE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT ({key})) AS key_count,
           {money_sum(amount_expr) if amount_expr else "CAST(NULL AS DECIMAL(18, 2))"} AS amount
    FROM ({query})"""
    for table, query, key, amount_expr in (
        ("dim_sellers", SELLER_DIMENSION, "seller_id", None),
        ("dim_customers", CUSTOMER_DIMENSION, "customer_id", None),
        ("dim_products", PRODUCT_DIMENSION, "product_id", None),
        ("dim_date", SEASONAL_CALENDAR, "date_id", None),
        (
            "fact_orders",
            ORDER_ITEM_FACTS,
            "order_id, order_item_id",
            "price + freight_value",
        ),
        (
            "fact_payments",
            PAYMENT_FACTS,
            "order_id, payment_sequential",
            "payment_value",
        ),
        ("fact_reviews", REVIEW_FACTS, "order_id, review_id", None),
    )
)

_FOREIGN_KEY_CHECKS = [
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS rows_checked,
           count({key}) FILTER ({key} NOT IN (SELECT {key} FROM raw_{ref_table})) AS rows_failed
    FROM raw_{table}"""
    for check_name, table, key, ref_table in (
        ("items_without_order", "order_items", "order_id", "orders"),
        ("items_without_product", "order_items", "product_id", "products"),
        ("items_without_seller", "order_items", "seller_id", "sellers"),
        ("orders_without_items", "orders", "order_id", "order_items"),
        ("orders_without_customer", "orders", "customer_id", "customers"),
        ("payments_without_order", "payments", "order_id", "orders"),
        ("reviews_without_order", "reviews", "order_id", "orders"),
        (
            "products_without_translation",
            "products",
            "product_category_name",
            "category_translation",
        ),
    )
]
_DUPLICATE_KEY_CHECKS = [
    f"SELECT '{check_name}', count(*), count(*) - count(DISTINCT (order_id, {key})) FROM raw_{table}"
    for check_name, table, key in (
        ("repeated_items", "order_items", "order_item_id"),
        ("repeated_payments", "payments", "payment_sequential"),
        ("repeated_reviews", "reviews", "review_id"),
    )
]
RAW_INTEGRITY_REPORT = " UNION ALL ".join(_FOREIGN_KEY_CHECKS + _DUPLICATE_KEY_CHECKS)
