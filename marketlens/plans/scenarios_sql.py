"""DuckDB SQL reference implementations of the scenario queries that use no random sampling."""

from marketlens.plans.inputs_sql import (
    CHANNEL_DAYS,
    date_id,
    days,
    money,
    to_scaled_int,
)
from marketlens.plans.products_sql import PRODUCT_QUALITY_FLAGS
from marketlens.plans.warehouse_sql import ORDER_ROLLUP

_PRESETS = """
unnest(['Easy', 'Medium', 'Hard']) AS scenario,
unnest([1.0, 1.5, 2.5]) AS spend_mult,
unnest([1, 1, 2]) AS cpc_mult,
unnest([1.5, 2.0, 3.5]) AS ops_base,
unnest([0.5, 0.5, 1.0]) AS ops_item,
unnest([1.0, 1.0, 1.5]) AS weekend_tax,
unnest([1.1, 1.25, 1.6]) AS markup
"""

SCENARIO_MEDIA = f"""
WITH grid AS (
    SELECT *, {date_id(days("DATE '2017-01-01'", "DATE '2018-08-31'"))} AS date_id
    FROM (SELECT channel, cpc, {_PRESETS} FROM channel_params WHERE NOT is_organic AND cpc > 0)
), bought AS (
    SELECT scenario, date_id, channel, greatest(coalesce(spend, 0), 0) * spend_mult AS budget,
           cpc * cpc_mult AS price,
           CAST({to_scaled_int("budget", 1000)} // {to_scaled_int("price", 1000)} AS BIGINT) AS clicks
    FROM grid LEFT JOIN {CHANNEL_DAYS} USING (date_id, channel)
)
SELECT scenario, date_id, channel, {money("budget")} AS spend, {money("price")} AS unit_cost,
       clicks,
       clicks * 6 // 10 + lag(clicks, 1, 0) OVER series * 3 // 10
       + lag(clicks, 2, 0) OVER series // 10 AS pool_clicks
FROM bought WINDOW series AS (PARTITION BY scenario, channel ORDER BY date_id)
"""

# Bitwise CRC-32, least significant bit first, using the reflected polynomial 0xEDB88320.
_ORDER_CHECKSUM = """
xor(4294967295, list_reduce(
    flatten([[(CAST('0x' || byte AS BIGINT) >> shift) & 1 FOR shift IN range(8)]
             FOR byte IN regexp_extract_all(hex(order_id), '..')]),
    lambda crc, x: xor(crc >> 1, xor(crc & 1, x) * 3988292384), 4294967295))
"""

SCENARIO_ORDER_COSTS = f"""
WITH bought AS (
    SELECT o.*, {_ORDER_CHECKSUM} % 100 AS distance, coalesce(is_bulky, false) AS is_bulky,
           isodow(order_purchase_timestamp) >= 6 AS is_weekend,
           price * CASE WHEN s.seller_id IS NULL THEN 0.20
                        WHEN seller_state IN ('SP', 'RJ') THEN 0.10 ELSE 0.15 END AS commission
    FROM ({ORDER_ROLLUP}) o
    JOIN raw_orders USING (order_id)
    LEFT JOIN raw_sellers s ON s.seller_id = o.seller_id
    LEFT JOIN ({PRODUCT_QUALITY_FLAGS}) ON product_id = main_product_id
    WHERE date_id BETWEEN 20170101 AND 20180831
), costed AS (
    SELECT *,
           if(is_bulky, 2.5 * freight_value, markup * freight_value + 0.02 * distance) AS carrier,
           (ops_base + items_count * ops_item) * if(is_weekend, weekend_tax, 1.0) AS handling
    FROM (SELECT *, {_PRESETS} FROM bought)
)
SELECT scenario, order_id, date_id, price, {money("commission")} AS commission_revenue,
       {money("carrier")} AS carrier_cost, {money("handling")} AS ops_cost,
       {money("commission + freight_value - carrier - handling")} AS margin
FROM costed
"""
