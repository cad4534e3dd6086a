"""DuckDB reference SQL for the attribution queries that do not use random sampling."""

from marketlens.plans.inputs_sql import (
    CHANNEL_DAYS,
    SOLD_ITEMS,
    SOLD_ORDERS,
    TRACKED_CHANNELS,
    date_id,
    to_date,
    bigint_sum,
)
from marketlens.plans.warehouse_sql import ORDER_ROLLUP

_LAGGED_CHANNEL_DAYS = f"""(
SELECT {date_id(to_date("date_id") + " + lag")} AS date_id, channel, lag, spend, clicks
FROM (SELECT *, unnest([0, 1, 2]) AS lag FROM {CHANNEL_DAYS} WHERE clicks > 0))"""

_POOL_SIXTHS = f"""(
SELECT date_id, channel, sum(clicks * 6 // (lag + 1)) AS sixths
FROM {_LAGGED_CHANNEL_DAYS} GROUP BY date_id, channel)"""

DECAYED_CLICK_POOL = f"""
SELECT date_id, channel, sixths / 6 AS pool,
       sixths / sum(sixths) OVER (PARTITION BY date_id) AS pool_share
FROM {_POOL_SIXTHS}
"""

CARRYOVER_CLICK_POOL = f"""
SELECT date_id, channel, {bigint_sum("part")} AS pool_clicks,
       sum(part * (greatest(spend, 0) / clicks)) AS total_cost,
       total_cost / pool_clicks AS unit_cost
FROM (SELECT *, clicks * [6, 3, 1][lag + 1] // 10 AS part FROM {_LAGGED_CHANNEL_DAYS})
WHERE date_id <= (SELECT max(date_id) FROM media_feed)
GROUP BY date_id, channel HAVING sum(part) > 0
"""

ATTRIBUTION_DAILY_SUMMARY = f"""
WITH demand AS (SELECT date_id, count(*) AS order_count FROM {SOLD_ORDERS} GROUP BY date_id),
supplied AS (
    SELECT *,
           (SELECT {bigint_sum("greatest(clicks, 0)")} FROM {CHANNEL_DAYS} m
            WHERE m.date_id = demand.date_id) AS clicks,
           (SELECT {bigint_sum("sixths")} FROM {_POOL_SIXTHS} p
            WHERE p.date_id = demand.date_id) AS sixths
    FROM demand
)
SELECT date_id, clicks, sixths / 6 AS pool, order_count,
       least(order_count, sixths // 6) AS attributed_orders,
       order_count - attributed_orders AS organic_orders,
       CASE WHEN sixths < 6 THEN 'empty' WHEN sixths >= 6 * order_count THEN 'abundant'
            ELSE 'scarce' END AS supply
FROM supplied
"""

ATTRIBUTION_TOTALS = f"""
SELECT (SELECT {bigint_sum("greatest(clicks, 0)")} FROM {CHANNEL_DAYS}) AS total_clicks,
       {bigint_sum("order_count")} AS total_orders,
       {bigint_sum("attributed_orders")} AS attributed_orders,
       {bigint_sum("organic_orders")} AS organic_orders
FROM ({ATTRIBUTION_DAILY_SUMMARY})
"""

EXPECTED_CHANNEL_CREDIT = f"""
WITH ranked AS (
    SELECT date_id, price,
           row_number() OVER (PARTITION BY date_id ORDER BY order_id) <= attributed_orders AS drawn
    FROM ({ORDER_ROLLUP}) JOIN ({ATTRIBUTION_DAILY_SUMMARY}) USING (date_id)
), credits AS (
    SELECT date_id, price, channel, pool_share AS share
    FROM ranked JOIN ({DECAYED_CLICK_POOL}) USING (date_id) WHERE drawn
    UNION ALL
    SELECT date_id, price, 'Direct/Organic', 1 FROM ranked WHERE NOT drawn
)
SELECT date_id // 100 AS month_id, channel, sum(share) AS credited_orders,
       sum(share * price) AS credited_gmv
FROM credits GROUP BY month_id, channel
"""

MERGED_ORDER_CHANNELS = f"""
SELECT order_id, order_item_id, date_id, price, marketing_channel,
       nullif(first_channel, marketing_channel) AS previous_channel
FROM {SOLD_ITEMS} LEFT JOIN {TRACKED_CHANNELS} USING (order_id)
"""
