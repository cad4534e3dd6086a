"""Daily click pools for order attribution under three models: decay, carryover and FIFO."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import at_least_zero, zero_if_null, safe_divide
from marketlens.functions.money import truncated_quotient
from marketlens.operators.media import (
    CHANNEL_DAY_KEY,
    aggregate_channel_days,
    get_days_with_clicks,
)
from marketlens.operators.relational import reconcile
from marketlens.operators.timeseries import fill_days, with_running_state, explode_lags
from marketlens.operators.warehouse import count_daily_orders

LOOKBACK_DAYS = 3

# Share of a day's clicks that reaches the shop at a lag of 0, 1 and 2 days.
CARRYOVER_SHARES = (Decimal("0.6"), Decimal("0.3"), Decimal("0.1"))


def units_per_click(days: int = LOOKBACK_DAYS) -> int:
    """Return the scale factor that represents decayed clicks as exact integer units."""
    return math.lcm(*range(1, days + 1))


def decayed_units(media: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute same-day `clicks` and the decayed pool in integer `units` per day and channel.

    A click has weight 1 on the day it occurs, 1/2 the next day, 1/3 the day after, and so on.
    """
    units = F.col("clicks") * truncated_quotient(
        F.lit(units_per_click(days)), F.col("lag") + 1
    )
    same_day_clicks = F.when(F.col("lag") == 0, F.col("clicks"))
    return (
        explode_lags(get_days_with_clicks(media), days)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            zero_if_null(F.sum(same_day_clicks)).alias("clicks"),
            F.sum(units).alias("units"),
        )
    )


def decayed_pool(media: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute each channel's decayed click pool per day and its share of the daily total."""
    daily_units = F.sum("units").over(Window.partitionBy("date_id"))
    return decayed_units(media, days).select(
        *CHANNEL_DAY_KEY,
        (F.col("units") / units_per_click(days)).alias("pool"),
        safe_divide("units", daily_units).alias("pool_share"),
    )


def split_carryover_clicks(
    daily_clicks: DataFrame, shares: Sequence[Decimal] = CARRYOVER_SHARES
) -> DataFrame:
    """Allocate each row's `clicks` to its own and following days, rounding each `part` down."""
    share = F.get(F.lit(list(shares)), F.col("lag"))
    allocated_clicks = F.floor(F.col("clicks") * share).cast("long")
    return explode_lags(daily_clicks, len(shares)).withColumn("part", allocated_clicks)


def carryover_pool(
    media: DataFrame, shares: Sequence[Decimal] = CARRYOVER_SHARES
) -> DataFrame:
    """Compute click inventory per day and channel, valued at the purchase-day cost per click."""
    daily_clicks = (
        aggregate_channel_days(media)
        .filter(F.col("clicks") > 0)
        .withColumn("click_cost", safe_divide(at_least_zero("spend"), "clicks"))
    )
    max_date_id = media.agg(F.max("date_id")).scalar()
    return (
        split_carryover_clicks(daily_clicks, shares)
        .filter((F.col("part") > 0) & (F.col("date_id") <= max_date_id))
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            F.sum("part").alias("pool_clicks"),
            F.sum(F.col("part") * F.col("click_cost")).alias("total_cost"),
        )
        .withColumn("unit_cost", safe_divide("total_cost", "pool_clicks"))
    )


def inventory_rollover(orders: DataFrame, media: DataFrame) -> DataFrame:
    """Track daily click inventory, with FIFO consumption by orders and a three-day expiry.

    Under FIFO, the carryover is the unused balance capped at the last two days' new clicks.
    Each day depends on the previous one, so the inputs are first aggregated to one narrow row
    per calendar day, and only those rows are processed sequentially.
    """
    supply = aggregate_channel_days(media).select(
        "date_id", at_least_zero("clicks").alias("new_clicks")
    )
    daily = reconcile([supply, count_daily_orders(orders)], ["date_id"])

    def build_state(**counts: Column) -> Column:
        return F.struct(*(count.alias(name) for name, count in counts.items()))

    def update_state(state: Column, day: Column) -> Column:
        available = state.carried + day.new_clicks
        served = F.least(day.order_count, available)
        carried = F.least(available - served, state.newest + day.new_clicks)
        expired = available - served - carried
        return build_state(
            newest=day.new_clicks, served=served, expired=expired, carried=carried
        )

    zero = F.lit(0).cast("long")
    initial_state = build_state(newest=zero, served=zero, expired=zero, carried=zero)
    gap_filled = fill_days(daily, [], ["new_clicks", "order_count"])
    return with_running_state(
        gap_filled, [], "shelf", initial_state, update_state
    ).select(
        "date_id",
        "new_clicks",
        "order_count",
        F.col("shelf.served").alias("served_orders"),
        (F.col("order_count") - F.col("shelf.served")).alias("organic_orders"),
        F.col("shelf.expired").alias("expired_clicks"),
        F.col("shelf.carried").alias("carried_clicks"),
    )
