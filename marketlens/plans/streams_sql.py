"""DuckDB SQL for the expected output of the streaming queries after all input is processed."""

from marketlens.plans.finance_sql import SELLER_SUBSCRIPTIONS
from marketlens.plans.inputs_sql import date_id, to_date, money_sum, bigint_sum
from marketlens.plans.media_sql import CAMPAIGN_MEDIA_RESPONSE
from marketlens.plans.reviews_sql import REVIEW_SENTIMENT
from marketlens.plans.warehouse_sql import ORDER_ITEM_FACTS

DISTINCT_ORDER_FACTS = f"""
SELECT DISTINCT order_id, order_item_id, customer_id, product_id, seller_id, order_status, date_id,
       total_value
FROM ({ORDER_ITEM_FACTS})
"""

CURRENT_ORDER_CHANNELS = """
SELECT order_id,
       first(marketing_channel ORDER BY marketing_channel IS NULL, entry_id DESC)
       AS marketing_channel,
       max(entry_id) FILTER (marketing_channel IS NOT NULL) AS channel_entry_id,
       CAST(count(DISTINCT marketing_channel) AS INTEGER) AS channels_seen
FROM order_ledger GROUP BY order_id
"""

LATEST_SELLER_PLANS = f"""
SELECT * EXCLUDE (gmv) FROM ({SELLER_SUBSCRIPTIONS})
QUALIFY date_id = max(date_id) OVER (PARTITION BY seller_id)
"""

CHANNEL_DAILY_MEDIA = f"""
SELECT date_id, channel, {money_sum("spend")} AS spend, {bigint_sum("clicks")} AS clicks,
       count(*) AS report_rows,
       count(*) FILTER (CAST(reported_at AS DATE) > {to_date("date_id")} + 1) AS late_rows,
       max(reported_at) AS last_reported_at
FROM media_feed GROUP BY date_id, channel
"""

LATEST_CAMPAIGN_ADSTOCK = f"""
SELECT campaign_id, channel, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       arg_max(ad_stock, date_id) AS ad_stock
FROM ({CAMPAIGN_MEDIA_RESPONSE}) GROUP BY campaign_id, channel
"""

DAILY_REVIEW_SENTIMENT = f"""
SELECT {date_id("review_creation_date")} AS date_id, count(*) AS review_count,
       count(nullif(review_comment_message, '')) AS commented_count,
       count(*) FILTER (sentiment < 0) AS negative_count, avg(hybrid_score) AS avg_hybrid_score
FROM (SELECT DISTINCT * FROM raw_reviews) JOIN ({REVIEW_SENTIMENT}) USING (review_id, order_id)
GROUP BY date_id
"""
