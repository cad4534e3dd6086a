"""DuckDB reference SQL for the audit queries."""

from marketlens.plans.attribution_sql import MERGED_ORDER_CHANNELS
from marketlens.plans.finance_sql import ITEM_FINANCIALS
from marketlens.plans.inputs_sql import (
    CHANNEL_DAYS,
    money_from_cents_fraction,
    to_date,
    money,
    money_sum,
    to_scaled_int,
)

_IS_PAID = "marketing_channel NOT IN ('Direct/Organic', 'Organic_SEO')"

_RECENT_SPEND = f"""(
SELECT {money_sum("spend")} FROM {CHANNEL_DAYS} m
WHERE m.channel = b.marketing_channel
  AND {to_date("b.date_id")} - {to_date("m.date_id")} BETWEEN 0 AND 30)"""


def _impossible_orders_query(table_name: str) -> str:
    return f"""
SELECT * FROM (
    SELECT *, {_RECENT_SPEND} AS historical_spend_pool
    FROM (SELECT date_id, marketing_channel, count(DISTINCT order_id) AS order_count,
                 {money_sum("price")} AS revenue_at_risk
          FROM {table_name} WHERE {_IS_PAID} GROUP BY date_id, marketing_channel) b
) WHERE historical_spend_pool = 0
"""


def _future_leakage_query(table_name: str) -> str:
    return f"""
SELECT DISTINCT order_id, date_id AS order_date, marketing_channel, first_channel_activity_date
FROM {table_name}
JOIN (SELECT channel, min(date_id) AS first_channel_activity_date FROM media_feed GROUP BY channel)
  ON channel = marketing_channel
WHERE {_IS_PAID} AND date_id < first_channel_activity_date
"""


IMPOSSIBLE_ORDERS = _impossible_orders_query("order_ledger")

FUTURE_LEAKAGE = _future_leakage_query("order_ledger")

DAILY_DRIFT = f"""
SELECT date_id, {money_sum("spend")} AS platform_spend,
       {money_sum("acquisition_cost")} AS ledger_cost,
       {money("platform_spend - ledger_cost")} AS drift_amount,
       CASE WHEN abs(drift_amount) <= 0.01 THEN 'Balanced'
            WHEN abs(drift_amount) < 1 THEN 'Rounding Noise'
            WHEN platform_spend > 0 AND ledger_cost = 0 THEN 'Unallocated Waste (Critical)'
            WHEN platform_spend = 0 AND ledger_cost > 0 THEN 'Phantom Cost (Critical)'
            ELSE 'Allocation Logic Error' END AS status
FROM (FROM media_feed UNION ALL BY NAME FROM order_ledger) GROUP BY date_id
"""

FINANCIAL_DRIFT = f"""
SELECT * RENAME (status AS drift_category),
       if(abs(drift_amount) > 1000, 'High Impact', 'Low Impact') AS monetary_severity
FROM ({DAILY_DRIFT}) WHERE status <> 'Balanced'
"""

GRAIN_DUPLICATES = """
SELECT order_id, order_item_id, count(*) AS frequency, count(DISTINCT entry_id) AS entry_count
FROM order_ledger GROUP BY order_id, order_item_id HAVING frequency > 1
"""

ORGANIC_SPEND = f"""
SELECT * FROM {CHANNEL_DAYS} WHERE channel IN ('Organic_SEO', 'Direct', 'Referral') AND spend > 0
"""

_BOOKED_ORDERS = """(
SELECT date_id, marketing_channel AS channel, count(DISTINCT order_id) AS orders
FROM order_ledger GROUP BY date_id, channel)"""

DEMAND_OVERFLOW = f"""
SELECT date_id, channel, clicks AS traffic_in, orders AS conversions_out,
       orders / nullif(clicks, 0) AS conversion_rate
FROM {CHANNEL_DAYS} JOIN {_BOOKED_ORDERS} USING (date_id, channel)
WHERE orders > clicks OR 5 * orders > 2 * clicks
"""

IMPLAUSIBLE_SCALING = f"""
SELECT *, lag(spend) OVER series AS prev_spend, lag(clicks) OVER series AS prev_clicks,
       {money("spend - prev_spend")} AS delta_spend, clicks - prev_clicks AS delta_clicks
FROM {CHANNEL_DAYS} WHERE spend > 500 AND channel NOT IN ('Email', 'Email_Marketing')
WINDOW series AS (PARTITION BY channel ORDER BY date_id)
QUALIFY spend > 1.5 * prev_spend AND delta_clicks > 1.5 * prev_clicks
"""

ATTRIBUTION_SKEW = f"""
WITH spent AS (
    SELECT *, {to_scaled_int("spend")} AS cents, sum(cents) OVER (PARTITION BY date_id) AS day_cents
    FROM {CHANNEL_DAYS}
), booked AS (
    SELECT *, sum(orders) OVER (PARTITION BY date_id) AS day_orders
    FROM {_BOOKED_ORDERS} WHERE channel NOT IN ('Direct/Organic', 'Unknown')
)
SELECT date_id, channel, {money_from_cents_fraction("100 * cents", "day_cents")} AS spend_share,
       {money_from_cents_fraction("100 * orders", "day_orders")} AS order_share,
       orders / day_orders - cents / day_cents AS leverage_delta
FROM spent JOIN booked USING (date_id, channel)
WHERE day_orders >= 2
  AND 2 * (orders * day_cents - cents * day_orders) * sign(day_cents) > day_orders * abs(day_cents)
"""

ROLLING_BALANCE = f"""
SELECT date_id, drift_amount AS daily_diff,
       {money("sum(drift_amount) OVER recent")} AS rolling_7d_drift
FROM ({DAILY_DRIFT}) WINDOW recent AS (ORDER BY {to_date("date_id")} RANGE INTERVAL 6 DAYS PRECEDING)
"""

JUDGMENT_REPORT = f"""
SELECT 'Causal: Impossible Orders (No AdStock)' AS violation_type, count(*) AS incident_count,
       {money_sum("revenue_at_risk")} AS financial_impact_value,
       'Revoke Attribution' AS recommended_action
FROM ({IMPOSSIBLE_ORDERS})
UNION ALL
SELECT 'Temporal: Future Leakage', count(*), 0, 'Fix Timezone/ETL Logic' FROM ({FUTURE_LEAKAGE})
UNION ALL
SELECT 'Structural: Grain Violation', count(*), 0, 'Deduplicate Source' FROM ({GRAIN_DUPLICATES})
UNION ALL
SELECT 'Financial: ' || drift_category, count(*), {money_sum("abs(drift_amount)")},
       'Audit Allocation Algo'
FROM ({FINANCIAL_DRIFT}) GROUP BY drift_category
"""

CLOSED_BOOKS_REPORT = f"""
WITH closed AS MATERIALIZED (SELECT *, 0 AS entry_id FROM ({ITEM_FINANCIALS}))
SELECT * FROM (WITH order_ledger AS (FROM closed) {JUDGMENT_REPORT})
"""

DYNAMICS_REPORT = f"""
SELECT 'Conversion Physics (Demand)' AS check_type, count(*) AS failures FROM ({DEMAND_OVERFLOW})
UNION ALL SELECT 'Saturation Physics (Scaling)', count(*) FROM ({IMPLAUSIBLE_SCALING})
UNION ALL SELECT 'Attribution Physics (Skew)', count(*) FROM ({ATTRIBUTION_SKEW})
UNION ALL SELECT 'Mass Balance (Rolling Drift)', count(*) FROM ({ROLLING_BALANCE})
          WHERE abs(rolling_7d_drift) > 500
"""

REPAIRED_LEDGER = f"""
WITH latest AS (
    SELECT *, count(*) OVER item - 1 AS removed_rows FROM order_ledger
    WINDOW item AS (PARTITION BY order_id, order_item_id)
    QUALIFY row_number() OVER (item ORDER BY entry_id DESC) = 1
), judged AS (
    SELECT *, coalesce({_IS_PAID} AND {_RECENT_SPEND} = 0, false) AS revoked FROM latest b
)
SELECT order_id, order_item_id, entry_id, date_id,
       if(revoked, 'Direct/Organic', marketing_channel) AS marketing_channel, price,
       {money("if(revoked, 0, acquisition_cost)")} AS acquisition_cost, revoked, removed_rows
FROM judged
"""

DAILY_AUDIT_RESULTS = f"""
WITH facts AS ({MERGED_ORDER_CHANNELS}), days AS (
    SELECT date_id, CAST(coalesce(impossible, 0) AS BIGINT) AS impossible_orders,
           coalesce(leaked, 0) AS leaked_orders, coalesce(doubled, 0) AS duplicate_items,
           {money("coalesce(drift_amount, 0)")} AS drift_amount,
           nullif(status, 'Balanced') AS drift_category
    FROM (SELECT date_id, count(*) FILTER (copies > 1) AS doubled
          FROM (SELECT date_id, count(*) AS copies FROM facts
                GROUP BY date_id, order_id, order_item_id)
          GROUP BY date_id)
    FULL JOIN ({DAILY_DRIFT}) USING (date_id)
    LEFT JOIN (SELECT date_id, sum(order_count) AS impossible
               FROM ({_impossible_orders_query("facts")}) GROUP BY date_id) USING (date_id)
    LEFT JOIN (SELECT order_date AS date_id, count(*) AS leaked
               FROM ({_future_leakage_query("facts")}) GROUP BY order_date) USING (date_id)
)
SELECT *, CASE WHEN impossible_orders > 0 OR leaked_orders > 0
                 OR drift_category IN ('Phantom Cost (Critical)', 'Allocation Logic Error')
               THEN 'critical' WHEN duplicate_items > 0 THEN 'structural' ELSE 'accepted'
          END AS verdict
FROM days
"""
