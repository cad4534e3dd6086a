"""Unit economics and daily profit and loss (P&L).

`orders` has one row per order, with its `date_id`, `marketing_channel`, status and timestamps.
`items` has one row per unit sold. Order-level attributes are computed once per order, and items
are aggregated to order grain before being joined to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.checksums import adler32
from marketlens.functions.columns import (
    ColumnOrName,
    as_column,
    first_match,
    zero_if_null,
    safe_divide,
)
from marketlens.functions.dates import elapsed_days
from marketlens.functions.money import CENT, round_money, rounded_quotient
from marketlens.labels import DELIVERED, ORGANIC
from marketlens.operators.media import CHANNEL_DAY_KEY, aggregate_channel_days
from marketlens.operators.relational import lookup, reconcile, sum_by_key
from marketlens.operators.warehouse import ITEM_KEY
from marketlens.session import broadcast_if_small, materialize


@dataclass(frozen=True)
class FeeSchedule:
    """The marketplace's per-item commission rates, costs and penalties.

    `commission_tiers` holds (exclusive upper bound, rate) pairs over seller buckets 0 to 99.
    """

    commission_tiers: tuple[tuple[int, Decimal], ...] = (
        (20, Decimal("0.10")),
        (80, Decimal("0.15")),
        (100, Decimal("0.20")),
    )
    unlisted_seller_rate: Decimal = Decimal("0.15")
    carrier_markup: Decimal = Decimal("1.10")
    ops_cost_per_item: Decimal = Decimal("1.50")
    grace_days: int = 2
    late_penalty_share: Decimal = Decimal("0.5")

    def logistics_margin(self, freight: ColumnOrName) -> Column:
        """Return the freight paid by the customer minus the carrier's charge."""
        return as_column(freight) * (1 - self.carrier_markup)

    def is_late(self) -> Column:
        """Check whether an order was delivered more than `grace_days` after its estimated date."""
        actual_days = elapsed_days(
            "order_purchase_timestamp", "order_delivered_customer_date"
        )
        estimated_days = elapsed_days(
            "order_purchase_timestamp", "order_estimated_delivery_date"
        )
        return is_delivered() & (actual_days > estimated_days + self.grace_days)

    def late_penalty(self, freight: ColumnOrName) -> Column:
        """Return the freight refund for rows where `is_late` is true, otherwise 0."""
        return F.when(
            F.col("is_late"), as_column(freight) * self.late_penalty_share
        ).otherwise(0)


STANDARD_FEE_SCHEDULE = FeeSchedule()


def is_delivered() -> Column:
    return F.col("order_status") == DELIVERED


def with_tier_rate(
    sellers: DataFrame, fees: FeeSchedule = STANDARD_FEE_SCHEDULE
) -> DataFrame:
    """Add a deterministic hash `bucket` of the seller ID and the corresponding `tier_rate`."""
    tiers = [
        (F.col("bucket") < upper_bound, rate)
        for upper_bound, rate in fees.commission_tiers
    ]
    return sellers.withColumn(
        "bucket", (adler32("seller_id") % 100).cast("int")
    ).withColumn("tier_rate", first_match(tiers, fees.unlisted_seller_rate))


def orders_per_channel_day(orders: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate order rows by day and channel into `order_count` and any extra `measures`."""
    channel = F.col("marketing_channel").alias("channel")
    return orders.groupBy("date_id", channel).agg(
        F.count("*").alias("order_count"), *measures
    )


def unit_cac(orders: DataFrame, media: DataFrame) -> DataFrame:
    """Compute acquisition cost per order for each day and channel in `media`; 0 if no orders."""
    return (
        aggregate_channel_days(media, ["spend"])
        .join(orders_per_channel_day(orders), list(CHANNEL_DAY_KEY), "left")
        .withColumn("order_count", zero_if_null("order_count"))
        .withColumn("unit_cac", zero_if_null(safe_divide("spend", "order_count")))
    )


def compute_item_financials(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    media: DataFrame,
    fees: FeeSchedule = STANDARD_FEE_SCHEDULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute commission, late penalty, acquisition cost and net contribution for each item.

    A channel's daily spend is allocated equally across its attributed orders, then within each
    order by price, or equally if the order was free. `keep` lists extra item columns to return.
    """
    totals = items.groupBy("order_id").agg(*_order_aggregates())
    order_totals = orders.select(_order_attributes(fees)).join(totals, "order_id")
    return _compute_item_financials(order_totals, items, sellers, media, fees, keep)


def compute_item_financials_from_facts(
    facts: DataFrame,
    sellers: DataFrame,
    media: DataFrame,
    fees: FeeSchedule = STANDARD_FEE_SCHEDULE,
) -> DataFrame:
    """Like `compute_item_financials`, but read the denormalised order fact table."""
    order_totals = facts.groupBy(_order_attributes(fees)).agg(*_order_aggregates())
    items = facts.select(*ITEM_KEY, "seller_id", "price", "freight_value")
    return _compute_item_financials(order_totals, items, sellers, media, fees)


def _compute_item_financials(
    order_totals: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    media: DataFrame,
    fees: FeeSchedule,
    keep: Sequence[str] = (),
) -> DataFrame:
    order_totals = materialize(order_totals)
    attributed_spend = (
        aggregate_channel_days(media, ["spend"])
        .filter(F.col("channel") != ORGANIC)
        .join(orders_per_channel_day(order_totals), list(CHANNEL_DAY_KEY))
        .withColumnRenamed("channel", "marketing_channel")
    )
    orders_with_spend = order_totals.join(
        broadcast_if_small(attributed_spend), ["date_id", "marketing_channel"], "left"
    )
    enriched_items = lookup(
        _with_commission_rate(items, sellers, fees),
        orders_with_spend,
        "order_id",
        "inner",
    )

    is_free = F.col("order_price") == 0
    numerator = F.col("spend") * F.when(is_free, 1).otherwise(F.col("price"))
    denominator = F.col("order_count") * F.when(is_free, F.col("order_rows")).otherwise(
        F.col("order_price")
    )
    commission = F.when(
        F.col("is_delivered"), F.col("price") * F.col("tier_rate")
    ).otherwise(0)
    penalty = fees.late_penalty("freight_value")
    logistics = fees.logistics_margin("freight_value")
    margin = commission + logistics - fees.ops_cost_per_item - penalty
    # Acquisition cost is numerator / denominator, so compute the net over the same denominator.
    net = F.coalesce(
        rounded_quotient(margin * denominator - numerator, denominator),
        round_money(margin),
    )
    return enriched_items.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "date_id",
        "marketing_channel",
        "price",
        round_money(zero_if_null(rounded_quotient(numerator, denominator))).alias(
            "acquisition_cost"
        ),
        round_money(commission).alias("commission_revenue"),
        round_money(penalty).alias("sla_penalty"),
        net.alias("net_contribution"),
        *keep,
    )


def split_daily_spend(channel_orders: DataFrame, media: DataFrame) -> DataFrame:
    """Split daily spend into `acquisition_cost` (non-organic channels with orders) and waste.

    `channel_orders` comes from `orders_per_channel_day`; its measures are also summed per day.
    """
    spend = media.select(
        *CHANNEL_DAY_KEY, F.col("spend").alias("total_marketing_spend")
    )
    is_attributed = (F.col("order_count") > 0) & (F.col("channel") != ORGANIC)
    channel_days = reconcile([spend, channel_orders], CHANNEL_DAY_KEY).withColumn(
        "acquisition_cost", F.when(is_attributed, F.col("total_marketing_spend"))
    )
    measures = [name for name in channel_days.columns if name not in CHANNEL_DAY_KEY]
    unattributed_spend = F.col("total_marketing_spend") - F.col("acquisition_cost")
    waste = round_money(
        F.when(unattributed_spend > CENT, unattributed_spend).otherwise(0)
    )
    return sum_by_key(channel_days, ["date_id"], measures).withColumn(
        "marketing_waste", waste
    )


def compute_daily_pnl(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    media: DataFrame,
    fees: FeeSchedule = STANDARD_FEE_SCHEDULE,
) -> DataFrame:
    """Compute daily P&L net of all advertising spend, including spend with no attributed orders.

    Components are summed before rounding. Subscription fees are not included.
    """
    totals = (
        _with_commission_rate(items, sellers, fees)
        .groupBy("order_id")
        .agg(
            F.sum(F.col("price") * F.col("tier_rate")).alias("commission"),
            F.sum("freight_value").alias("freight"),
            F.count("*").alias("order_rows"),
        )
    )
    return _aggregate_daily_pnl(
        orders.select(_order_attributes(fees)).join(totals, "order_id"), media, fees
    )


def compute_daily_pnl_from_facts(
    facts: DataFrame,
    sellers: DataFrame,
    media: DataFrame,
    fees: FeeSchedule = STANDARD_FEE_SCHEDULE,
) -> DataFrame:
    """Like `compute_daily_pnl`, but aggregate the order fact table without a shuffle by order."""
    sales = _with_commission_rate(facts, sellers, fees).select(
        *_order_attributes(fees),
        (F.col("price") * F.col("tier_rate")).alias("commission"),
        F.col("freight_value").alias("freight"),
        F.lit(1).alias("order_rows"),
    )
    return _aggregate_daily_pnl(sales, media, fees)


def _aggregate_daily_pnl(
    sales: DataFrame, media: DataFrame, fees: FeeSchedule
) -> DataFrame:
    """Aggregate daily P&L from sales rows at order grain or finer."""
    channel_orders = orders_per_channel_day(
        sales,
        F.sum(F.when(F.col("is_delivered"), F.col("commission"))).alias(
            "commission_revenue"
        ),
        fees.logistics_margin(F.sum("freight")).alias("logistics_margin"),
        (F.sum("order_rows") * fees.ops_cost_per_item).alias("ops_cost"),
        F.sum(fees.late_penalty("freight")).alias("sla_penalty"),
    )
    income = F.col("commission_revenue") + F.col("logistics_margin")
    expenses = F.col("ops_cost") + F.col("sla_penalty") + F.col("total_marketing_spend")
    amount_cols = (
        "total_marketing_spend",
        "commission_revenue",
        "logistics_margin",
        "ops_cost",
        "sla_penalty",
        "acquisition_cost",
        "marketing_waste",
    )
    return split_daily_spend(channel_orders, media).select(
        "date_id",
        *(round_money(name).alias(name) for name in amount_cols),
        round_money(income - expenses).alias("net_profit_loss"),
    )


def _order_aggregates() -> list[Column]:
    return [
        round_money(F.sum("price")).alias("order_price"),
        F.count("*").alias("order_rows"),
    ]


def _order_attributes(fees: FeeSchedule) -> list[ColumnOrName]:
    return [
        "order_id",
        "date_id",
        "marketing_channel",
        is_delivered().alias("is_delivered"),
        fees.is_late().alias("is_late"),
    ]


def _with_commission_rate(
    items: DataFrame, sellers: DataFrame, fees: FeeSchedule
) -> DataFrame:
    rates = with_tier_rate(sellers, fees).select("seller_id", "tier_rate")
    return lookup(
        items, rates, "seller_id", defaults={"tier_rate": fees.unlisted_seller_rate}
    )
