"""Allocate each market's monthly budget across channels to maximize clicks.

A channel's clicks show diminishing returns on spend up to their peak. The optimal allocation
therefore equalizes the marginal yield across channels, and that yield is found by bisection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import clamp, evaluate_once, zero_if_null, safe_divide
from marketlens.functions.dates import from_date_id, month_id
from marketlens.operators.media import filter_paid_channels
from marketlens.operators.relational import sum_by_key

_MARKET_MONTH_KEYS = ("market_id", "month_id")
_BISECTION_STEPS = 60


def reallocate_budgets(spend: DataFrame, params: DataFrame) -> DataFrame:
    """Return current and optimized clicks per market, month and paid channel with net spend.

    Spend is assumed to be spread evenly over the month. Oversaturation reduces clicks, so a
    month's total `planned_spend` may be less than its `spend`.
    """
    monthly_spend = sum_by_key(
        spend.withColumn("month_id", month_id()),
        [*_MARKET_MONTH_KEYS, "channel"],
        ["spend"],
    )
    days_in_month = F.dayofmonth(F.last_day(from_date_id(F.col("month_id") * 100 + 1)))
    cost_per_impression = F.col("cpm").cast("double") / 1000
    # Monthly spend at which the click-through rate halves; null if the channel never saturates.
    half_ctr_spend = F.when(
        F.col("saturation_cap") > 0,
        F.col("saturation_cap") * days_in_month * cost_per_impression,
    )
    initial_yield = F.col("base_ctr") / cost_per_impression
    channel = F.struct(
        "channel",
        "spend",
        initial_yield.alias("first_yield"),
        half_ctr_spend.alias("halving"),
    )
    market_months = (
        monthly_spend.filter(F.col("spend") > 0)
        .join(filter_paid_channels(params, "cpm"), "channel")
        .groupBy(*_MARKET_MONTH_KEYS)
        .agg(
            F.sort_array(F.collect_list(channel)).alias("offers"),
            F.sum("spend").cast("double").alias("budget"),
        )
        .withColumn("yields", evaluate_once(_bisect_marginal_yield()))
    )

    # Spend is discontinuous at a non-saturating channel's yield, so interpolate between the bounds.
    low = F.col("yields.low")
    high = F.col("yields.high")
    channel = F.col("offer")
    blend_weight = safe_divide(
        F.col("budget") - _total_spend_at_marginal_yield(high),
        _total_spend_at_marginal_yield(low) - _total_spend_at_marginal_yield(high),
    )
    planned_spend = _spend_at_marginal_yield(channel, high) + F.col("blend") * (
        _spend_at_marginal_yield(channel, low) - _spend_at_marginal_yield(channel, high)
    )
    return (
        market_months.withColumn("blend", clamp(zero_if_null(blend_weight), 0.0, 1.0))
        .withColumn("offer", F.explode("offers"))
        .withColumn("planned_spend", planned_spend)
        .select(
            *_MARKET_MONTH_KEYS,
            "offer.channel",
            "offer.spend",
            _expected_clicks(channel, channel.spend.cast("double")).alias(
                "expected_clicks"
            ),
            "planned_spend",
            _expected_clicks(channel, F.col("planned_spend")).alias("planned_clicks"),
        )
    )


def _expected_clicks(channel: Column, spend: Column) -> Column:
    return (
        channel.first_yield
        * spend
        / (1 + zero_if_null(safe_divide(spend, channel.halving) ** 1.5))
    )


def _spend_at_marginal_yield(channel: Column, marginal_yield: Column) -> Column:
    """Return the spend at which one more unit buys `marginal_yield` clicks, capped at the budget.

    With v = (spend / halving)^1.5, the ratio of marginal to initial yield is (1 - v/2) / (1 + v)^2.
    This solves the resulting quadratic for v.
    """
    yield_ratio = safe_divide(marginal_yield, channel.first_yield)
    v = 2 * (1 - yield_ratio) / (2 * yield_ratio + 0.5 + F.sqrt(6 * yield_ratio + 0.25))
    capped_spend = F.least(channel.halving * v ** (2 / 3), F.col("budget"))
    return F.when(channel.first_yield > marginal_yield, capped_spend).otherwise(0.0)


def _total_spend_at_marginal_yield(marginal_yield: Column) -> Column:
    return F.aggregate(
        "offers",
        F.lit(0.0),
        lambda acc, channel: acc + _spend_at_marginal_yield(channel, marginal_yield),
    )


def _bisect_marginal_yield() -> Column:
    """Find tight marginal yield bounds: spend fits the budget at `high` but may not at `low`."""

    def make_bounds(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds.low + bounds.high) / 2
        exceeds_budget = _total_spend_at_marginal_yield(midpoint) > F.col("budget")
        return F.when(exceeds_budget, make_bounds(midpoint, bounds.high)).otherwise(
            make_bounds(bounds.low, midpoint)
        )

    initial_bounds = make_bounds(
        F.lit(0.0), F.greatest(F.array_max("offers.first_yield"), F.lit(0.0))
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial_bounds, bisect_step
    )
