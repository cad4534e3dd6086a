"""Media response modelling: impressions, adstock, saturation and clicks from advertising spend.

`media` is any DataFrame with `date_id`, `channel`, `spend` and `clicks`, such as the ad platform
feed or the modelled marketing fact table. Rows are additive: each is a charge or a credit.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    ColumnOrName,
    as_column,
    at_least_zero,
    zero_if_null,
    safe_divide,
)
from marketlens.functions.dates import Period, month_id
from marketlens.functions.money import (
    round_money,
    money_sum,
    rounded_quotient,
    truncated_quotient,
)
from marketlens.functions.seasonality import MEDIA_SEASONALITY, Seasonality
from marketlens.labels import UNPAID_CHANNELS
from marketlens.operators.relational import (
    exclude_days,
    filter_by_period,
    filter_channels,
    sum_by_key,
)
from marketlens.operators.timeseries import with_adstock

CHANNEL_DAY_KEY = ("date_id", "channel")

MEDIA_PERIOD = Period(date(2016, 9, 1), date(2018, 10, 31))

FEED_CHANNELS = (
    "Social_Ads",
    "Paid_Search",
    "Influencer_Posts",
    "Email_Marketing",
    "Video_Ads",
    "Organic_SEO",
    "Referral",
)

# An organic channel starts at this many impressions a day and grows to three times as many.
ORGANIC_IMPRESSIONS = 5000
ORGANIC_GROWTH = (1, 3)

SATURATION_EXPONENT = 1.5


def aggregate_channel_days(
    media: DataFrame, measures: Sequence[str] = ("spend", "clicks")
) -> DataFrame:
    """Sum measures per day and channel. Output size is bounded by the date range, not feed size."""
    return sum_by_key(media, CHANNEL_DAY_KEY, measures)


def get_days_with_clicks(media: DataFrame) -> DataFrame:
    return aggregate_channel_days(media, ["clicks"]).filter(F.col("clicks") > 0)


def get_days_with_spend(media: DataFrame, above: Decimal | int = 0) -> DataFrame:
    return aggregate_channel_days(media).filter(F.col("spend") > above)


def filter_paid_channels(params: DataFrame, price_col: str) -> DataFrame:
    """Return the parameters of paid channels with a positive `price_col` ('cpm' or 'cpc')."""
    return params.filter(~F.col("is_organic") & (F.col(price_col) > 0))


def paced_spend(
    budget: ColumnOrName,
    multiplier: Decimal = Decimal(1),
    seasonality: Seasonality = MEDIA_SEASONALITY,
) -> Column:
    """Return the daily budget scaled by `multiplier` and the seasonal factor of the row's date."""
    return round_money(
        at_least_zero(as_column(budget) * multiplier * seasonality.factor())
    )


def pace_budgets(
    budgets: DataFrame,
    period: Period = MEDIA_PERIOD,
    multiplier: Decimal = Decimal(1),
    seasonality: Seasonality = MEDIA_SEASONALITY,
) -> DataFrame:
    """Expand rows with a `daily_budget` into the planned `spend` for every day of a period.

    Given one row per channel, the result can substitute for a feed that does not exist yet.
    """
    return budgets.withColumn("date_id", F.explode(period.date_ids())).withColumn(
        "spend", paced_spend("daily_budget", multiplier, seasonality)
    )


def compute_mean_daily_budgets(
    media: DataFrame, period: Period = MEDIA_PERIOD
) -> DataFrame:
    """Compute each channel's `daily_budget` as its mean daily spend over the period."""
    daily_budget = rounded_quotient("spend", F.lit(period.length)).alias("daily_budget")
    return sum_by_key(filter_by_period(media, period), ["channel"], ["spend"]).select(
        "channel", daily_budget
    )


def paid_impressions(spend: ColumnOrName) -> Column:
    """Convert spend to impressions at the row's `cpm`. Negative spend (a net credit) yields 0."""
    return F.when(
        F.col("cpm") > 0, safe_divide(at_least_zero(spend), "cpm") * 1000
    ).otherwise(0.0)


def saturated_ctr(exponent: float = SATURATION_EXPONENT) -> Column:
    """Return the CTR at the row's `ad_stock`; `base_ctr` is halved at `saturation_cap`, if set."""
    cap = F.col("saturation_cap")
    saturation = F.when(cap > 0, F.pow(F.col("ad_stock") / cap, exponent)).otherwise(
        0.0
    )
    return F.col("base_ctr") / (1 + saturation)


def build_marketing_daily(
    media: DataFrame,
    params: DataFrame,
    period: Period = MEDIA_PERIOD,
    seasonality: Seasonality = MEDIA_SEASONALITY,
) -> DataFrame:
    """Build the marketing fact table: modelled response per `params` channel and day of `period`.

    Paid exposure is derived from spend. Organic channels have no spend and follow a linear growth
    trend with seasonality. Clicks are modelled, so platform-reported clicks are not used.
    """
    is_organic = F.col("is_organic")
    growth, growth_steps = period.ramp("date_id", *ORGANIC_GROWTH)
    organic_numerator = ORGANIC_IMPRESSIONS * seasonality.factor() * growth
    exposure = F.when(
        is_organic, safe_divide(organic_numerator, F.lit(growth_steps))
    ).otherwise(paid_impressions("spend"))
    # Truncate impressions using exact decimals: a double can fall just below an integer.
    impressions = (
        F.when(is_organic, truncated_quotient(organic_numerator, F.lit(growth_steps)))
        .when(F.col("cpm") > 0, truncated_quotient(F.col("spend") * 1000, "cpm"))
        .otherwise(0)
    )
    daily_media = (
        params.withColumn("date_id", F.explode(period.date_ids()))
        .join(
            aggregate_channel_days(filter_by_period(media, period), ["spend"]),
            list(CHANNEL_DAY_KEY),
            "left",
        )
        .withColumn(
            "spend",
            round_money(F.when(is_organic, 0).otherwise(at_least_zero("spend"))),
        )
        .withColumns({"exposure": exposure, "impressions": impressions})
    )
    return with_adstock(daily_media, ["channel"], "exposure", "adstock_decay").select(
        *CHANNEL_DAY_KEY,
        "spend",
        "impressions",
        F.floor(F.col("ad_stock") * saturated_ctr()).alias("clicks"),
        F.round(saturated_ctr(), 4).alias("effective_ctr"),
        F.round("ad_stock").alias("ad_stock"),
    )


def summarize_channel_performance(marketing: DataFrame) -> DataFrame:
    """Aggregate the marketing fact table to totals and unweighted mean CTR per channel."""
    return marketing.groupBy("channel").agg(
        money_sum("spend").alias("total_spend"),
        F.sum("clicks").alias("total_clicks"),
        F.avg("effective_ctr").alias("avg_ctr"),
    )


def pivot_clicks_by_channel(
    media: DataFrame, channels: Sequence[str] = FEED_CHANNELS
) -> DataFrame:
    """Pivot to one row per day with clicks, one column per listed channel, and one for the rest."""
    channel = F.col("channel")
    conditions = {name.lower(): channel == name for name in channels}
    conditions["other_channels"] = ~channel.isin(list(channels))
    click_sums = [
        zero_if_null(F.sum(F.when(condition, F.col("clicks")))).alias(name)
        for name, condition in conditions.items()
    ]
    return get_days_with_clicks(media).groupBy("date_id").agg(*click_sums)


def find_outage_days(media: DataFrame) -> DataFrame:
    """Find tracking outages: days on which `clicks` is null in every row of every channel."""
    tracked_counts = media.groupBy("date_id").agg(
        F.count("clicks").alias("tracked_rows")
    )
    return tracked_counts.filter(F.col("tracked_rows") == 0).select("date_id")


def compute_monthly_cpc(
    media: DataFrame,
    excluded_days: DataFrame,
    period: Period = MEDIA_PERIOD,
    unpaid_channels: Sequence[str] = UNPAID_CHANNELS,
) -> DataFrame:
    """Compute CPC per paid channel and month, omitting `excluded_days` that would distort it."""
    daily_media = aggregate_channel_days(
        filter_channels(filter_by_period(media, period), exclude=unpaid_channels)
    )
    return (
        exclude_days(daily_media, excluded_days)
        .groupBy(month_id().alias("month_id"), "channel")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            money_sum("spend").alias("spend"),
            F.sum("clicks").alias("clicks"),
        )
        .withColumn(
            "cost_per_click",
            F.when(F.col("clicks") > 0, safe_divide("spend", "clicks")),
        )
    )
