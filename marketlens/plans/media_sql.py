"""DuckDB SQL reference implementations of the advertising queries."""

from marketlens.plans.inputs_sql import (
    CHANNEL_DAYS,
    money_from_cents_fraction,
    date_id,
    to_date,
    days,
    media_season,
    money,
    money_sum,
    to_scaled_int,
    bigint_sum,
)

_ADSTOCK = """
list_reduce(history, lambda stock, x: greatest(0.001, 1 - adstock_decay) * x
                                      + (1 - greatest(0.001, 1 - adstock_decay)) * stock)
"""

_CLICK_RATE = """
CASE WHEN saturation_cap > 0 THEN base_ctr / (1 + pow(s / saturation_cap, 1.5)) ELSE base_ctr END
"""

MARKETING_DAILY = f"""
WITH grid AS (
    SELECT *, {days("DATE '2016-09-01'", "DATE '2018-10-31'")} AS d FROM channel_params
), spent AS (
    SELECT grid.*,
           {money("CASE WHEN is_organic THEN 0 ELSE greatest(coalesce(spend, 0), 0) END")} AS spend,
           5000 * {media_season("d")} * (790 + 2 * (d - DATE '2016-09-01')) AS earned
    FROM grid LEFT JOIN {CHANNEL_DAYS} m ON m.channel = grid.channel AND m.date_id = {date_id("d")}
), exposed AS (
    SELECT *,
           CASE WHEN is_organic THEN {to_scaled_int("earned")} // 79000
                WHEN cpm > 0 THEN {to_scaled_int("spend")} * 1000 // {to_scaled_int("cpm")}
                ELSE 0 END AS impressions,
           list(CASE WHEN is_organic THEN earned / 790 WHEN cpm > 0 THEN spend / cpm * 1000
                     ELSE 0 END) OVER (PARTITION BY channel ORDER BY d) AS history
    FROM spent
), stocked AS (SELECT *, {_ADSTOCK} AS s FROM exposed)
SELECT {date_id("d")} AS date_id, channel, spend, CAST(impressions AS BIGINT) AS impressions,
       CAST(floor(s * ({_CLICK_RATE})) AS BIGINT) AS clicks,
       round({_CLICK_RATE}, 4) AS effective_ctr, round(s) AS ad_stock
FROM stocked
"""

PLANNED_MARKETING_DAILY = f"""
WITH planned AS MATERIALIZED (
    SELECT channel, {date_id("d")} AS date_id, 0 AS clicks,
           {money(f"greatest(0, budget * {media_season('d')})")} AS spend
    FROM (SELECT channel, {money_from_cents_fraction(to_scaled_int(money_sum("spend")), "791")} AS budget,
                 {days("DATE '2016-09-01'", "DATE '2018-10-31'")} AS d
          FROM media_feed WHERE date_id BETWEEN 20160901 AND 20181031 GROUP BY channel)
)
SELECT * FROM (WITH media_feed AS (FROM planned) SELECT * FROM ({MARKETING_DAILY}))
"""

CHANNEL_PERFORMANCE = f"""
SELECT channel, {money_sum("spend")} AS total_spend, {bigint_sum("clicks")} AS total_clicks,
       avg(effective_ctr) AS avg_ctr
FROM ({MARKETING_DAILY}) GROUP BY channel
"""

DAYS_WITH_CLICKS = f"SELECT * FROM {CHANNEL_DAYS} WHERE clicks > 0"

_LISTED_CHANNELS = (
    "Social_Ads",
    "Paid_Search",
    "Influencer_Posts",
    "Email_Marketing",
    "Video_Ads",
    "Organic_SEO",
    "Referral",
)
_PIVOT_COLUMNS = ", ".join(
    bigint_sum(f"if(channel = '{channel}', clicks, 0)") + f" AS {channel.lower()}"
    for channel in _LISTED_CHANNELS
)
CLICK_MATRIX = f"""
SELECT date_id, {_PIVOT_COLUMNS}, {bigint_sum(f"if(channel IN {_LISTED_CHANNELS}, 0, clicks)")} AS other_channels
FROM ({DAYS_WITH_CLICKS}) GROUP BY date_id
"""

PAID_MEDIA_WITHOUT_OUTAGES = f"""
SELECT date_id // 100 AS month_id, channel, CAST(count(DISTINCT date_id) AS INTEGER) AS active_days,
       {money_sum("spend")} AS spend, {bigint_sum("clicks")} AS clicks,
       CASE WHEN sum(clicks) > 0 THEN coalesce(sum(spend), 0) / sum(clicks) END AS cost_per_click
FROM media_feed
WHERE date_id BETWEEN 20160901 AND 20181031
  AND channel NOT IN ('Organic_SEO', 'Direct', 'Referral')
  AND date_id IN (SELECT date_id FROM media_feed WHERE clicks IS NOT NULL)
GROUP BY month_id, channel
"""

_CAMPAIGN_CALENDAR = f"""(
SELECT s.campaign_id, s.channel, budget, d, {date_id("d")} AS date_id,
       {money_sum("spend")} AS spend, {bigint_sum("clicks")} AS clicks
FROM (SELECT campaign_id, channel, max(daily_budget) AS budget,
             {days(to_date("min(date_id)"), to_date("max(date_id)"))} AS d
      FROM media_feed GROUP BY campaign_id, channel) s
LEFT JOIN media_feed m
       ON m.campaign_id = s.campaign_id AND m.channel = s.channel AND m.date_id = {date_id("d")}
GROUP BY s.campaign_id, s.channel, budget, d)"""

CAMPAIGN_BUDGET_PLAN = f"""
SELECT campaign_id, channel, date_id, CAST({media_season("d")} AS DOUBLE) AS season,
       {money(f"greatest(0, budget * {media_season('d')})")} AS planned_spend,
       spend AS actual_spend, {money("spend - planned_spend")} AS overspend
FROM {_CAMPAIGN_CALENDAR} WHERE budget IS NOT NULL
"""

CAMPAIGN_SPEND_TREND = f"""
SELECT *, {money("sum(spend) OVER recent")} AS trailing_spend,
       lag(date_id) OVER series AS previous_date_id,
       {money("spend - lag(spend) OVER series")} AS delta_spend,
       clicks - lag(clicks) OVER series AS delta_clicks
FROM (SELECT campaign_id, channel, date_id, {money_sum("spend")} AS spend,
             {bigint_sum("clicks")} AS clicks
      FROM media_feed GROUP BY campaign_id, channel, date_id)
WINDOW series AS (PARTITION BY campaign_id, channel ORDER BY date_id),
       recent AS (PARTITION BY campaign_id, channel ORDER BY {to_date("date_id")}
                  RANGE INTERVAL 30 DAYS PRECEDING)
"""

CAMPAIGN_MEDIA_RESPONSE = f"""
WITH exposed AS (
    SELECT *, greatest(spend, 0) / cpm * 1000 AS impressions,
           list(impressions) OVER (PARTITION BY campaign_id, channel ORDER BY d) AS history
    FROM {_CAMPAIGN_CALENDAR} JOIN channel_params USING (channel)
    WHERE NOT is_organic AND cpm > 0
)
SELECT campaign_id, channel, date_id, impressions, s AS ad_stock, {_CLICK_RATE} AS effective_ctr,
       s * effective_ctr AS expected_clicks
FROM (SELECT *, {_ADSTOCK} AS s FROM exposed)
"""
