"""DuckDB reference SQL for the finance queries."""

from marketlens.plans.inputs_sql import (
    CHANNEL_DAYS,
    PRODUCTS,
    SOLD_ITEMS,
    SOLD_ORDERS,
    TRACKED_CHANNELS,
    money_from_cents_fraction,
    date_id,
    to_date,
    money,
    money_sum,
    to_scaled_int,
)

SELLER_COMMISSION_RATES = """
WITH summed AS (
    SELECT *, list_reduce(
        [{'a': CAST('0x' || byte AS BIGINT), 'b': 0::BIGINT}
         FOR byte IN regexp_extract_all(hex(seller_id), '..')],
        lambda s, x: {'a': (s.a + x.a) % 65521, 'b': (s.b + s.a + x.a) % 65521},
        {'a': 1::BIGINT, 'b': 0::BIGINT}) AS sums
    FROM raw_sellers
)
SELECT seller_id, CAST((sums.b * 65536 + sums.a) % 100 AS INTEGER) AS bucket,
       CASE WHEN bucket < 20 THEN 0.10 WHEN bucket < 80 THEN 0.15 ELSE 0.20 END AS tier_rate,
       CASE WHEN seller_state IN ('SP', 'RJ') THEN 0.10 ELSE 0.15 END AS region_rate
FROM summed
"""

CHANNEL_UNIT_CAC = f"""
SELECT m.date_id, channel, spend, count(order_id) AS order_count,
       coalesce(spend / nullif(order_count, 0), 0) AS unit_cac
FROM {CHANNEL_DAYS} m
LEFT JOIN (SELECT * FROM {SOLD_ORDERS} JOIN {TRACKED_CHANNELS} USING (order_id)) o
       ON o.date_id = m.date_id AND o.marketing_channel = m.channel
GROUP BY m.date_id, channel, spend
"""

_UNROUNDED_ITEMS = f"""(
SELECT *, if(order_status = 'delivered', price * coalesce(tier_rate, 0.15), 0) AS commission,
       if(is_late, freight_value * 0.5, 0) AS penalty
FROM {SOLD_ITEMS}
LEFT JOIN {TRACKED_CHANNELS} USING (order_id)
LEFT JOIN ({SELLER_COMMISSION_RATES}) USING (seller_id))"""

_ITEMS_WITH_PRODUCT = f"""(
WITH shared AS (
    SELECT i.*, sum(price) OVER own = 0 AS is_free,
           {to_scaled_int("coalesce(spend, 0)")} * if(is_free, 1, {to_scaled_int("price")}) AS cost,
           coalesce(order_count, 1)
           * if(is_free, count(*) OVER own, {to_scaled_int("sum(price) OVER own")}) AS parts,
           {to_scaled_int("commission - 0.10 * freight_value - 1.50 - penalty", 10000)} AS margin
    FROM {_UNROUNDED_ITEMS} i
    LEFT JOIN ({CHANNEL_UNIT_CAC}) c
           ON c.date_id = i.date_id AND channel = nullif(marketing_channel, 'Direct/Organic')
    WINDOW own AS (PARTITION BY order_id)
)
SELECT order_id, order_item_id, seller_id, date_id, marketing_channel, price,
       {money_from_cents_fraction("cost", "parts")} AS acquisition_cost,
       {money("commission")} AS commission_revenue, {money("penalty")} AS sla_penalty,
       {money_from_cents_fraction("margin * parts - 100 * cost", "100 * parts")} AS net_contribution,
       product_id
FROM shared)"""

ITEM_FINANCIALS = f"SELECT * EXCLUDE (product_id) FROM {_ITEMS_WITH_PRODUCT}"

ITEM_ECONOMICS = (
    f"SELECT * EXCLUDE (seller_id, date_id, sla_penalty) FROM ({ITEM_FINANCIALS})"
)


def daily_pnl_query(daily_spend_sql: str) -> str:
    """Build the daily P&L query.

    `daily_spend_sql` must return total spend (`spent`) and attributed spend (`won`) per `date_id`.
    """
    return f"""
    WITH sales AS (
        SELECT date_id, sum(commission) AS commission, sum(-0.10 * freight_value) AS logistics,
               sum(1.50) AS ops, sum(penalty) AS penalty
        FROM {_UNROUNDED_ITEMS} GROUP BY date_id
    ), both_sides AS (
        SELECT coalesce(COLUMNS(*), 0) FROM (FROM sales FULL JOIN ({daily_spend_sql}) USING (date_id))
    )
    SELECT date_id, {money("spent")} AS total_marketing_spend,
           {money("commission")} AS commission_revenue, {money("logistics")} AS logistics_margin,
           {money("ops")} AS ops_cost, {money("penalty")} AS sla_penalty,
           {money("won")} AS acquisition_cost,
           {money("if(spent - won > 0.01, spent - won, 0)")} AS marketing_waste,
           {money("commission + logistics - ops - penalty - spent")} AS net_profit_loss
    FROM both_sides ORDER BY date_id"""


DAILY_PNL = daily_pnl_query(f"""
SELECT date_id, sum(spend) AS spent,
       sum(spend) FILTER (order_count > 0 AND channel <> 'Direct/Organic') AS won
FROM ({CHANNEL_UNIT_CAC}) GROUP BY date_id
""")

PNL_REPORT = f"""
SELECT date_id, total_marketing_spend, acquisition_cost, marketing_waste, net_profit_loss
FROM ({DAILY_PNL}) ORDER BY date_id
"""

MONTHLY_WASTE = f"""
SELECT date_id // 100 AS month_id, {money_sum("total_marketing_spend")} AS total_marketing_spend,
       {money_sum("marketing_waste")} AS marketing_waste,
       100 * sum(marketing_waste) / nullif(sum(total_marketing_spend), 0) AS waste_pct
FROM ({DAILY_PNL}) GROUP BY month_id
"""

SELLER_SUBSCRIPTIONS = f"""
WITH monthly AS (
    SELECT seller_id, date_trunc('month', order_purchase_timestamp) AS m, sum(price) AS sales
    FROM {SOLD_ITEMS} GROUP BY seller_id, m
), every_month AS (
    SELECT seller_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m
    FROM monthly GROUP BY seller_id
), rolled AS (
    SELECT *, coalesce(sum(sales) OVER recent, 0) AS total, count(*) OVER recent AS n
    FROM every_month LEFT JOIN monthly USING (seller_id, m)
    WINDOW recent AS (PARTITION BY seller_id ORDER BY m ROWS 2 PRECEDING)
)
SELECT seller_id, {date_id("m")} AS date_id, {money("coalesce(sales, 0)")} AS gmv,
       total / n AS rolling_gmv,
       CASE WHEN total > 10000 * n THEN 'Enterprise' WHEN total > 2000 * n THEN 'Pro'
            ELSE 'Basic' END AS plan_type,
       CAST(CASE plan_type WHEN 'Enterprise' THEN 999.90 WHEN 'Pro' THEN 199.90 ELSE 49.90 END
            AS DECIMAL(18, 2)) AS subscription_fee
FROM rolled
"""

MONTHLY_STATEMENT = f"""
SELECT date_id // 100 AS month_id, count(order_id) AS item_rows, {money_sum("price")} AS gmv,
       {money_sum("net_contribution")} AS net_contribution,
       {money_sum("total_marketing_spend")} AS total_marketing_spend,
       {money_sum("marketing_waste")} AS marketing_waste,
       {money_sum("net_profit_loss")} AS net_profit_loss, count(plan_type) AS billed_sellers,
       {money_sum("subscription_fee")} AS subscription_fees
FROM (({ITEM_FINANCIALS}) UNION ALL BY NAME ({DAILY_PNL})
      UNION ALL BY NAME ({SELLER_SUBSCRIPTIONS}))
GROUP BY month_id
"""

ORDER_ECONOMICS = f"""
SELECT order_id, any_value(marketing_channel) AS marketing_channel, count(*) AS item_rows,
       {money_sum("COLUMNS('price|acquisition_cost|commission_revenue|net_contribution')")}
FROM ({ITEM_FINANCIALS}) GROUP BY order_id
"""

CHANNEL_RETURN = f"""
WITH summed AS (
    SELECT date_id // 100 AS month_id, coalesce(channel, marketing_channel, 'Unknown') AS name,
           {money_sum("spend")} AS spend, count(DISTINCT order_id) AS order_count,
           {money_sum("price")} AS gmv,
           {money_sum("net_contribution + acquisition_cost")} AS margin
    FROM (({ITEM_FINANCIALS}) UNION ALL BY NAME FROM media_feed) GROUP BY month_id, name
)
SELECT * RENAME (name AS channel), {money("margin - spend")} AS net_return,
       spend / nullif(order_count, 0) AS cost_per_order,
       CASE WHEN spend > 0 THEN margin / spend END AS return_on_spend
FROM summed
"""

SELLER_PROFITABILITY = f"""
WITH sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count, {money_sum("price")} AS gmv,
           {money_sum("COLUMNS('commission_revenue|sla_penalty|net_contribution')")}
    FROM ({ITEM_FINANCIALS}) GROUP BY seller_id
), fees AS (
    SELECT seller_id, {money_sum("subscription_fee")} AS subscription_fees
    FROM ({SELLER_SUBSCRIPTIONS}) GROUP BY seller_id
)
SELECT *, {money("net_contribution + subscription_fees")} AS total_profit,
       rank() OVER (ORDER BY total_profit DESC) AS profit_rank
FROM sales JOIN fees USING (seller_id)
"""

CATEGORY_TOP_PRODUCTS = f"""
WITH sold AS (
    SELECT coalesce(any_value(category), 'Unknown') AS category, product_id, count(*) AS units,
           {money_sum("price")} AS gmv, {money_sum("net_contribution")} AS net_contribution
    FROM {_ITEMS_WITH_PRODUCT} LEFT JOIN {PRODUCTS} USING (product_id) GROUP BY product_id
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY net_contribution DESC, product_id)
            AS INTEGER) AS position,
       product_id, units, gmv, net_contribution,
       gmv / nullif(sum(gmv) OVER (PARTITION BY category), 0) AS gmv_share
FROM sold QUALIFY position <= 5
"""

LATE_DELIVERY_REPORT = f"""
WITH delivered AS (
    SELECT order_id, date_id // 100 AS month_id, is_late,
           coalesce(customer_state, 'Unknown') AS customer_state
    FROM {SOLD_ORDERS} LEFT JOIN raw_customers USING (customer_id) WHERE order_status = 'delivered'
), penalties AS (
    SELECT month_id, customer_state, count(DISTINCT order_id) AS delivered_orders,
           count(DISTINCT order_id) FILTER (is_late) AS late_orders,
           {money_sum("if(is_late, freight_value * 0.5, 0)")} AS sla_penalty
    FROM delivered JOIN raw_order_items USING (order_id) GROUP BY month_id, customer_state
), stars AS (
    SELECT month_id, customer_state, avg(review_score) FILTER (is_late) AS late_stars,
           avg(review_score) FILTER (NOT is_late) AS on_time_stars
    FROM delivered JOIN (SELECT DISTINCT * FROM raw_reviews) USING (order_id)
    GROUP BY month_id, customer_state
)
SELECT * FROM penalties LEFT JOIN stars USING (month_id, customer_state)
"""

PAYMENT_RECONCILIATION = f"""
SELECT order_id, {money("coalesce(due, 0)")} AS billed, {money("coalesce(received, 0)")} AS paid,
       {money("paid - billed")} AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payment'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (SELECT order_id, sum(price + freight_value) AS due
      FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id)
FULL JOIN (SELECT order_id, sum(payment_value) AS received
           FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id) USING (order_id)
WHERE abs(difference) > 0.01
"""

COHORT_PAYBACK = f"""
WITH bought AS (
    SELECT f.*, customer_unique_id AS person,
           date_trunc('month', order_purchase_timestamp) AS month,
           dense_rank() OVER (PARTITION BY customer_unique_id
                              ORDER BY order_purchase_timestamp, order_id) AS nth
    FROM ({ITEM_FINANCIALS}) f
    JOIN raw_orders USING (order_id) JOIN raw_customers USING (customer_id)
), people AS (
    SELECT person, month AS start, coalesce(marketing_channel, 'Unknown') AS channel,
           sum(acquisition_cost) AS cost
    FROM bought WHERE nth = 1 GROUP BY ALL
), cohorts AS (
    SELECT start, channel, count(*) AS cohort_size, {money_sum("cost")} AS cohort_cost
    FROM people GROUP BY ALL
), activity AS (
    SELECT start, channel, month, count(DISTINCT person) AS buyers, sum(net_contribution) AS net
    FROM bought JOIN people USING (person) GROUP BY ALL
)
SELECT CAST(strftime(start, '%Y%m') AS INTEGER) AS cohort_month, channel,
       CAST(date_diff('month', start, month) AS INTEGER) AS months_since, cohort_size, cohort_cost,
       coalesce(buyers, 0) AS active_buyers, {money("coalesce(net, 0)")} AS contribution,
       {money("sum(net) OVER so_far")} AS cumulative_contribution,
       sum(net) OVER so_far >= 0 AS paid_back
FROM (SELECT *, unnest(generate_series(start, (SELECT max(month) FROM bought), INTERVAL 1 MONTH))
                AS month FROM cohorts)
LEFT JOIN activity USING (start, channel, month)
WINDOW so_far AS (PARTITION BY start, channel ORDER BY month)
"""

SELLER_PLAN_HISTORY = f"""
WITH bills AS (
    SELECT *, date_id = max(date_id) OVER () AS is_latest,
           row_number() OVER (PARTITION BY seller_id ORDER BY date_id)
           - row_number() OVER (PARTITION BY seller_id, plan_type ORDER BY date_id) AS run
    FROM ({SELLER_SUBSCRIPTIONS})
)
SELECT seller_id, min(date_id) AS valid_from,
       if(bool_or(is_latest), NULL, {date_id(to_date("max(date_id)") + " + INTERVAL 1 MONTH")})
           AS valid_to,
       plan_type,
       lag(plan_type) OVER (PARTITION BY seller_id ORDER BY min(date_id)) AS previous_plan,
       bool_or(is_latest) AS is_current, {money_sum("subscription_fee")} AS fees
FROM bills GROUP BY seller_id, plan_type, run
"""
