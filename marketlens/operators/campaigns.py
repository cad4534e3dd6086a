"""Campaign budget pacing, spend trends and adstock models. A series is a campaign-channel pair."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import date_id_to_epoch_day
from marketlens.functions.money import round_money, money_sum
from marketlens.functions.seasonality import MEDIA_SEASONALITY, Seasonality
from marketlens.operators.media import (
    paid_impressions,
    paced_spend,
    filter_paid_channels,
    saturated_ctr,
)
from marketlens.operators.relational import sum_by_key
from marketlens.operators.timeseries import (
    with_adstock,
    adstock_alpha,
    fill_days,
    with_period_deltas,
    trailing_sum,
)

SERIES_KEYS = ("campaign_id", "channel")
SERIES_DAY_KEYS = (*SERIES_KEYS, "date_id")


def budget_plan(
    feed: DataFrame,
    multiplier: Decimal = Decimal(1),
    seasonality: Seasonality = MEDIA_SEASONALITY,
) -> DataFrame:
    """Apply seasonal pacing to each series' maximum daily budget and compare with actual spend."""
    daily_budgets = (
        feed.groupBy(*SERIES_DAY_KEYS)
        .agg(
            money_sum("spend").alias("actual_spend"),
            F.max("daily_budget").alias("budget"),
        )
        .withColumn("budget", F.max("budget").over(Window.partitionBy(*SERIES_KEYS)))
        .filter(F.col("budget").isNotNull())
    )
    return (
        fill_days(daily_budgets, SERIES_KEYS, ["actual_spend"])
        .select(
            *SERIES_DAY_KEYS,
            seasonality.factor().cast("double").alias("season"),
            paced_spend("budget", multiplier, seasonality).alias("planned_spend"),
            "actual_spend",
        )
        .withColumn(
            "overspend", round_money(F.col("actual_spend") - F.col("planned_spend"))
        )
    )


def spend_trend(feed: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute trailing spend per reported day and deltas from the series' previous report."""
    daily = sum_by_key(feed, SERIES_DAY_KEYS, ["spend", "clicks"])
    return with_period_deltas(daily, SERIES_KEYS, ["spend", "clicks"]).select(
        *daily.columns,
        round_money(trailing_sum("spend", SERIES_KEYS, lookback_days + 1)).alias(
            "trailing_spend"
        ),
        "previous_date_id",
        "delta_spend",
        "delta_clicks",
    )


def media_response(feed: DataFrame, channel_params: DataFrame) -> DataFrame:
    """Compute unrounded daily impressions, adstock, CTR and expected clicks per paid series."""
    paid_channels = filter_paid_channels(channel_params, "cpm")
    daily = (
        sum_by_key(feed, SERIES_DAY_KEYS, ["spend"])
        .join(paid_channels, "channel")
        .select(
            *SERIES_DAY_KEYS,
            "adstock_decay",
            "base_ctr",
            "saturation_cap",
            paid_impressions("spend").alias("impressions"),
        )
    )
    gap_filled = fill_days(daily, SERIES_KEYS, ["impressions"])
    return (
        with_adstock(gap_filled, SERIES_KEYS, "impressions", "adstock_decay")
        .select(
            *SERIES_DAY_KEYS,
            "impressions",
            "ad_stock",
            saturated_ctr().alias("effective_ctr"),
        )
        .withColumn("expected_clicks", F.col("ad_stock") * F.col("effective_ctr"))
    )


def latest_adstock(feed: DataFrame, channel_params: DataFrame) -> DataFrame:
    """Return each paid series' first and last date and its final `media_response` adstock.

    The final adstock is a weighted sum over the reported days, so no gap filling is needed.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    alpha = adstock_alpha("adstock_decay")
    age_days = (
        F.max(date_id_to_epoch_day()).over(series_window) - date_id_to_epoch_day()
    )
    is_first_day = F.col("date_id") == F.min("date_id").over(series_window)
    decay_weight = F.when(is_first_day, 1.0).otherwise(alpha) * F.pow(
        1 - alpha, age_days
    )
    return (
        sum_by_key(feed, SERIES_DAY_KEYS, ["spend"])
        .join(filter_paid_channels(channel_params, "cpm"), "channel")
        .withColumn("part", decay_weight * paid_impressions("spend"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            F.sum("part").alias("ad_stock"),
        )
    )
