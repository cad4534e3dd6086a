"""What-if profit analysis of actual orders and ad spend under alternative market assumptions.

Each row is expanded to one row per preset, with the preset's parameters as literal columns, so
any number of presets can be evaluated in a single pass over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.checksums import crc32
from marketlens.functions.columns import at_least_zero
from marketlens.functions.dates import Period, from_date_id, is_weekend, month_id
from marketlens.functions.money import round_money, truncated_quotient
from marketlens.operators.attribution import attribute_from_inventory
from marketlens.operators.click_pools import split_carryover_clicks
from marketlens.operators.media import (
    CHANNEL_DAY_KEY,
    aggregate_channel_days,
    filter_paid_channels,
)
from marketlens.operators.profiling import is_bulky
from marketlens.operators.relational import filter_by_period, lookup, reconcile
from marketlens.operators.warehouse import WEIGHT_COLUMN, dim_date, build_order_rollup

SCENARIO_PERIOD = Period(date(2017, 1, 1), date(2018, 8, 31))

# Commission rates by seller state.
HOME_STATES = ("SP", "RJ")
HOME_RATE = Decimal("0.10")
AWAY_RATE = Decimal("0.15")
UNLISTED_RATE = Decimal("0.20")

BULKY_FREIGHT_MARKUP = Decimal("2.5")
DISTANCE_FEE_STEP = Decimal("0.02")
MAX_FUNNEL_LOSS = 0.9

_RATE_TYPE = "decimal(6,3)"
_UNROUNDED_TYPE = "decimal(26,10)"


@dataclass(frozen=True)
class Preset:
    """A set of market assumptions. Rates are applied with three decimal places of precision.

    Attributes:
        spend_mult: multiplier on actual ad spend.
        ad_eff: multiplier on the channel's baseline clicks per unit of spend.
        base_burn: share of clicks lost in the funnel at full efficiency.
        organic_share: share of orders placed without an ad click.
        ops_base, ops_item: handling cost per order and per item.
        weekend_tax: multiplier on the handling cost on weekends.
        freight_markup: carrier cost as a multiple of the freight collected.
    """

    name: str
    seed: int = 42
    spend_mult: float = 1.0
    ad_eff: float = 1.0
    base_burn: float = 0.2
    organic_share: float = 0.3
    ops_base: float = 1.5
    ops_item: float = 0.5
    weekend_tax: float = 1.0
    freight_markup: float = 1.1

    def __post_init__(self) -> None:
        if self.ad_eff <= 0:
            raise ValueError(f"preset {self.name}: ad_eff must be positive")

    @property
    def funnel_loss(self) -> float:
        """Click drop-off probability. Less efficient advertising brings lower-quality traffic."""
        return min(MAX_FUNNEL_LOSS, self.base_burn + (1 - self.ad_eff) / 2)

    def as_struct(self) -> Column:
        rate_fields = [field.name for field in fields(self) if field.type is float] + [
            "funnel_loss"
        ]
        return F.struct(
            F.lit(self.name).alias("scenario"),
            F.lit(self.seed).cast("long").alias("seed"),
            *(
                F.lit(getattr(self, name)).cast(_RATE_TYPE).alias(name)
                for name in rate_fields
            ),
        )


EASY = Preset("Easy", seed=101)
MEDIUM = Preset(
    "Medium",
    seed=202,
    spend_mult=1.5,
    base_burn=0.3,
    organic_share=0.2,
    ops_base=2.0,
    freight_markup=1.25,
)
HARD = Preset(
    "Hard",
    seed=404,
    spend_mult=2.5,
    ad_eff=0.5,
    base_burn=0.4,
    organic_share=0.1,
    ops_base=3.5,
    ops_item=1.0,
    weekend_tax=1.5,
    freight_markup=1.6,
)
PRESETS = (EASY, MEDIUM, HARD)


def get_preset(name: str) -> Preset:
    presets = {preset.name: preset for preset in PRESETS}
    if name not in presets:
        raise ValueError(f"no preset {name!r}; choose from {', '.join(presets)}")
    return presets[name]


def region_rate(home_states: Sequence[str] = HOME_STATES) -> Column:
    """Return a known seller's commission rate, based on an exact match of `seller_state`."""
    return F.when(F.col("seller_state").isin(list(home_states)), HOME_RATE).otherwise(
        AWAY_RATE
    )


def build_scenario_media(
    media: DataFrame,
    channel_params: DataFrame,
    presets: Sequence[Preset] = PRESETS,
    period: Period = SCENARIO_PERIOD,
) -> DataFrame:
    """Compute spend, paid clicks and click inventory per preset, paid channel and day of `period`.

    `unit_cost`, the cost per click, is not rounded to cents.
    """
    channel_days = (
        filter_paid_channels(channel_params, "cpc")
        .select("channel", "cpc", F.explode(period.date_ids()).alias("date_id"))
        .join(
            aggregate_channel_days(filter_by_period(media, period), ["spend"]),
            list(CHANNEL_DAY_KEY),
            "left",
        )
    )
    spend = at_least_zero("spend") * F.col("spend_mult")
    paid_clicks = _with_presets(channel_days, presets).select(
        "scenario",
        *CHANNEL_DAY_KEY,
        round_money(spend).alias("spend"),
        (F.col("cpc").cast(_UNROUNDED_TYPE) / F.col("ad_eff"))
        .cast(_UNROUNDED_TYPE)
        .alias("unit_cost"),
        truncated_quotient(spend * F.col("ad_eff"), "cpc").alias("clicks"),
    )
    same_day_aggs = [
        F.max(F.when(F.col("lag") == 0, F.col(name))).alias(name)
        for name in ("spend", "unit_cost", "clicks")
    ]
    return (
        filter_by_period(split_carryover_clicks(paid_clicks), period)
        .groupBy("scenario", *CHANNEL_DAY_KEY)
        .agg(*same_day_aggs, F.sum("part").alias("pool_clicks"))
    )


def scenario_orders(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    period: Period = SCENARIO_PERIOD,
) -> DataFrame:
    """Return the orders in `period` with preset-independent columns such as totals and commission.

    The source tables do not record distance, so a checksum of the order id is used to simulate it.
    """
    rollup = build_order_rollup(
        orders.filter(period.holds_moment("order_purchase_timestamp")), items
    )
    seller_rates = sellers.select("seller_id", region_rate().alias("rate"))
    bulky_products = products.filter(is_bulky()).select(
        F.col("product_id").alias("main_product_id"), F.lit(True).alias("is_bulky")
    )
    with_rates = lookup(
        rollup, seller_rates, "seller_id", defaults={"rate": UNLISTED_RATE}
    )
    return lookup(
        with_rates, bulky_products, "main_product_id", defaults={"is_bulky": False}
    ).select(
        "order_id",
        "date_id",
        "price",
        "freight_value",
        "items_count",
        "main_product_id",
        "is_bulky",
        is_weekend(from_date_id()).alias("is_weekend"),
        ((crc32("order_id") % 100).cast("int") * DISTANCE_FEE_STEP).alias(
            "distance_fee"
        ),
        (F.col("price") * F.col("rate")).alias("commission_revenue"),
    )


def carrier_cost() -> Column:
    freight = F.col("freight_value")
    return F.when(F.col("is_bulky"), freight * BULKY_FREIGHT_MARKUP).otherwise(
        freight * F.col("freight_markup") + F.col("distance_fee")
    )


def handling_cost() -> Column:
    weekday_cost = F.col("ops_base") + F.col("items_count") * F.col("ops_item")
    return weekday_cost * F.when(F.col("is_weekend"), F.col("weekend_tax")).otherwise(
        Decimal(1)
    )


def compute_order_costs(
    orders: DataFrame, presets: Sequence[Preset] = PRESETS
) -> DataFrame:
    """Compute costs and margin for `scenario_orders` per preset, excluding acquisition cost."""
    money_cols = ("price", "commission_revenue", "carrier_cost", "ops_cost", "margin")
    return _with_costs(_with_presets(orders, presets)).select(
        "scenario",
        "order_id",
        "date_id",
        *(round_money(name).alias(name) for name in money_cols),
    )


def recompute_order_costs(
    orders: DataFrame, imputed_products: DataFrame, presets: Sequence[Preset] = PRESETS
) -> DataFrame:
    """Recompute costs for `scenario_orders` with imputed product data and add the margin change."""
    products = imputed_products.select(
        F.col("product_id").alias("main_product_id"),
        "category",
        WEIGHT_COLUMN,
        (F.col("weight_imputed") | F.col("category_imputed")).alias("was_completed"),
        is_bulky().alias("is_now_bulky"),
    )
    unmatched_defaults = {"was_completed": False, "is_now_bulky": False}
    enriched = lookup(orders, products, "main_product_id", defaults=unmatched_defaults)
    baseline = _with_costs(_with_presets(enriched, presets)).withColumn(
        "old_margin", round_money("margin")
    )
    return _with_costs(baseline.withColumn("is_bulky", F.col("is_now_bulky"))).select(
        "scenario",
        "order_id",
        *products.columns[:-1],
        "is_bulky",
        round_money("carrier_cost").alias("carrier_cost"),
        round_money("margin").alias("margin"),
        round_money(round_money("margin") - F.col("old_margin")).alias("margin_change"),
    )


def compute_order_profit(
    orders: DataFrame, media: DataFrame, presets: Sequence[Preset] = PRESETS
) -> DataFrame:
    """Attribute `scenario_orders` to the `build_scenario_media` click pools and compute net profit."""
    order_costs = _with_costs(_with_presets(orders, presets))
    money_cols = ("price", "acquisition_cost", "carrier_cost", "ops_cost")
    return _attribute_orders(order_costs, media).select(
        "scenario",
        "order_id",
        "date_id",
        "marketing_channel",
        *(round_money(name).alias(name) for name in money_cols),
        round_money(F.col("margin") - F.col("acquisition_cost")).alias("net_profit"),
    )


def compare_presets(
    orders: DataFrame,
    media: DataFrame,
    presets: Sequence[Preset] = PRESETS,
    period: Period = SCENARIO_PERIOD,
) -> DataFrame:
    """Sum profit and unconverted spend per preset and month, from the `compute_order_profit` inputs."""
    order_costs = _with_costs(_with_presets(orders, presets)).withColumn(
        "margin", round_money("margin")
    )
    key_cols = ("scenario", month_id().alias("month_id"))
    sales = _attribute_orders(order_costs, media).select(
        *key_cols,
        F.lit(1).cast("long").alias("order_count"),
        F.col("price").alias("gmv"),
        "margin",
        (F.col("outcome") == "converted").cast("long").alias("paid_orders"),
        "acquisition_cost",
    )
    month_spine = _with_presets(dim_date(orders.sparkSession, period), presets).select(
        *key_cols
    )
    sources = [sales, media.select(*key_cols, "spend"), month_spine]
    return reconcile(sources, ["scenario", "month_id"]).select(
        "scenario",
        "month_id",
        "order_count",
        "gmv",
        "margin",
        "spend",
        round_money(F.col("margin") - F.col("spend")).alias("net_after_spend"),
        "paid_orders",
        round_money("acquisition_cost").alias("acquisition_cost"),
        round_money(F.col("spend") - F.col("acquisition_cost")).alias(
            "unconverted_spend"
        ),
    )


def _with_presets(df: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    return df.select(
        "*", F.inline(F.array(*(preset.as_struct() for preset in presets)))
    )


def _with_costs(orders: DataFrame) -> DataFrame:
    revenue = F.col("commission_revenue") + F.col("freight_value")
    return orders.withColumns(
        {"carrier_cost": carrier_cost(), "ops_cost": handling_cost()}
    ).withColumn("margin", revenue - F.col("carrier_cost") - F.col("ops_cost"))


def _attribute_orders(orders: DataFrame, media: DataFrame) -> DataFrame:
    return attribute_from_inventory(
        orders,
        media,
        F.col("organic_share"),
        F.col("funnel_loss"),
        F.col("seed"),
        by=["scenario"],
    )
