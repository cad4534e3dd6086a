"""Attribute orders to marketing channels.

`orders` has one row per order, with `order_id` and `date_id`. Sampling is keyed by order, so a seed
gives the same result on any cluster, and a day's orders are never processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null
from marketlens.functions.dates import month_id
from marketlens.functions.money import truncated_quotient
from marketlens.functions.sampling import (
    Seed,
    sample_without_replacement,
    keyed_hash,
    keyed_uniform,
)
from marketlens.labels import ORGANIC
from marketlens.operators.click_pools import (
    LOOKBACK_DAYS,
    decayed_pool,
    decayed_units,
    units_per_click,
)
from marketlens.operators.media import get_days_with_clicks
from marketlens.operators.ranking import (
    bucket_count,
    key_range_bucket,
    with_running_count,
)
from marketlens.operators.relational import lookup, reconcile, sum_by_key
from marketlens.operators.warehouse import count_daily_orders
from marketlens.session import broadcast_if_small


def get_tracked_channels(ledger: DataFrame) -> DataFrame:
    """Return each order's `first_channel` and latest `marketing_channel` from the ledger's tags."""
    return (
        ledger.filter(F.col("marketing_channel").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by("marketing_channel", "entry_id").alias("first_channel"),
            F.max_by("marketing_channel", "entry_id").alias("marketing_channel"),
        )
    )


def with_tracked_channel(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the channel from each order's latest tagged ledger entry, or null if it has none."""
    return orders.join(
        get_tracked_channels(ledger).drop("first_channel"), "order_id", "left"
    )


def apply_channels(
    facts: DataFrame, channels: DataFrame, history: str | None = None
) -> DataFrame:
    """Update `marketing_channel` on the fact rows of orders in `channels`, leaving others as is.

    If `history` is given, that column stores the previous value whenever the channel changes.
    The update is idempotent.
    """
    old_channel = F.col("marketing_channel")
    new_channel = F.col("_new_channel")
    updates = {"marketing_channel": F.coalesce(new_channel, old_channel)}
    if history:
        existing_history = F.col(history) if history in facts.columns else F.lit(None)
        updates[history] = F.when(new_channel != old_channel, old_channel).otherwise(
            existing_history
        )
    incoming = channels.select("order_id", old_channel.alias("_new_channel"))
    return lookup(facts, incoming, "order_id").withColumns(updates).drop("_new_channel")


def with_daily_position(orders: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Add `position`, each order's 1-based row number within its day by ascending `order_id`.

    `ids` is an optional, cheaper DataFrame with the same order ids, used to find their distribution.
    """
    bucket = key_range_bucket(orders if ids is None else ids, "order_id")
    ranked_orders = with_running_count(orders, ["date_id"], ["order_id"], bucket)
    return ranked_orders.select(
        *orders.columns, (F.col("rows_before") + 1).alias("position")
    )


def attribute_to_pool(
    ranked_orders: DataFrame,
    media: DataFrame,
    seed: Seed = 42,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Sample a channel for each order from `with_daily_position`, weighted by the decayed pools.

    Each day's attributed orders are capped at the number of whole clicks in its pool, and the rest
    are organic. Sampling is with replacement.
    """
    slot = F.when(
        _is_within_pool("slot_count", lookback_days),
        F.pmod(keyed_hash(seed, "channel", "order_id"), "slot_count"),
    )
    assigned_orders = _join_channel_by_slot(
        ranked_orders, decayed_units(media, lookback_days), ["date_id"], "units", slot
    )
    return assigned_orders.select(
        *ranked_orders.columns,
        F.col("owner").isNotNull().alias("is_attributed"),
        F.coalesce("owner.channel", F.lit(ORGANIC)).alias("marketing_channel"),
    )


def expected_credit(
    ranked_orders: DataFrame, media: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the expected monthly orders and GMV per channel under `attribute_to_pool`."""
    daily_units = broadcast_if_small(
        sum_by_key(decayed_units(media, lookback_days), ["date_id"], ["units"])
    )
    daily_totals = (
        ranked_orders.join(daily_units, "date_id", "left")
        .groupBy(
            "date_id", _is_within_pool("units", lookback_days).alias("is_attributed")
        )
        .agg(F.count("*").alias("orders"), F.sum("price").cast("double").alias("gmv"))
    )
    shares = decayed_pool(media, lookback_days).withColumn("is_attributed", F.lit(True))
    share = F.coalesce("pool_share", F.lit(1.0))
    return (
        daily_totals.join(shares, ["date_id", "is_attributed"], "left")
        .withColumn("channel", F.coalesce("channel", F.lit(ORGANIC)))
        .groupBy(month_id().alias("month_id"), "channel")
        .agg(
            F.sum(share * F.col("orders")).alias("credited_orders"),
            F.sum(share * F.col("gmv")).alias("credited_gmv"),
        )
    )


def daily_coverage(
    orders: DataFrame, media: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """For each day with orders, report whether the decayed pool covers them, without sampling."""
    supply = decayed_units(media, lookback_days).drop("channel")
    daily_totals = reconcile([supply, count_daily_orders(orders)], ["date_id"])
    demand = F.col("order_count")
    whole_clicks = truncated_quotient("units", F.lit(units_per_click(lookback_days)))
    attributed_count = F.least(demand, whole_clicks)
    supply_status = F.when(whole_clicks == 0, "empty").when(
        whole_clicks >= demand, "abundant"
    )
    return daily_totals.filter(demand > 0).select(
        "date_id",
        "clicks",
        (F.col("units") / units_per_click(lookback_days)).alias("pool"),
        "order_count",
        attributed_count.alias("attributed_orders"),
        (demand - attributed_count).alias("organic_orders"),
        supply_status.otherwise("scarce").alias("supply"),
    )


def attribution_totals(orders: DataFrame, media: DataFrame) -> DataFrame:
    """Return a single row with total clicks and the total, attributed and organic order counts."""
    clicks = get_days_with_clicks(media).select(F.col("clicks").alias("total_clicks"))
    orders = daily_coverage(orders, media).select(
        F.col("order_count").alias("total_orders"),
        "attributed_orders",
        "organic_orders",
    )
    return reconcile([clicks, orders], by=[])


def attribute_from_inventory(
    orders: DataFrame,
    pool: DataFrame,
    organic_share: float | Column,
    funnel_loss: float | Column,
    seed: Seed,
    by: Sequence[str] = (),
) -> DataFrame:
    """Allocate each day's `pool_clicks` to orders without replacement, at the click's `unit_cost`.

    An order is 'organic' with probability `organic_share`. The rest are ranked randomly, and each
    consumes one remaining click or is marked 'no_click'. A click is then 'bounced' (wasted) with
    probability `funnel_loss`, and otherwise 'converted'. `by` lists extra keys partitioning the pool.

    Because the ranking is random, only the number of clicks consumed per channel matters, not which
    order gets which click. These counts are sampled once per day, then allocated in channel order.
    """
    day_keys = [*by, "date_id"]
    wants_click = F.col("wants_click")
    randomized_orders = orders.withColumns(
        {
            "wants_click": keyed_uniform(seed, "organic", "order_id") >= organic_share,
            "ticket": keyed_uniform(seed, "queue", "order_id"),
        }
    )
    demand = randomized_orders.groupBy(
        *day_keys, keyed_hash(seed, "clicks", "date_id").alias("day_key")
    ).agg(F.count_if(wants_click).alias("wanted"))
    bucket = F.floor(F.col("ticket") * bucket_count(orders.sparkSession))
    ranked_orders = with_running_count(
        randomized_orders,
        day_keys,
        ["ticket", "order_id"],
        bucket,
        wants_click.cast("int"),
    )
    slot = F.when(wants_click, F.col("rows_before"))
    assigned_orders = _join_channel_by_slot(
        ranked_orders,
        _sample_consumed_clicks(pool, demand, day_keys),
        day_keys,
        "taken",
        slot,
    )
    outcome = (
        F.when(~wants_click, "organic")
        .when(F.col("owner").isNull(), "no_click")
        .when(keyed_uniform(seed, "funnel", "order_id") < funnel_loss, "bounced")
        .otherwise("converted")
    )
    converted_click = F.when(F.col("outcome") == "converted", F.col("owner"))
    return assigned_orders.withColumn("outcome", outcome).select(
        *orders.columns,
        "outcome",
        F.col("owner.channel").alias("click_channel"),
        F.coalesce(converted_click.channel, F.lit(ORGANIC)).alias("marketing_channel"),
        zero_if_null(converted_click.unit_cost).alias("acquisition_cost"),
    )


def _is_within_pool(units_column: str, lookback_days: int) -> Column:
    """Check whether the day's decayed pool has at least `position` whole clicks."""
    return F.col("position") * units_per_click(lookback_days) <= zero_if_null(
        units_column
    )


def _sample_consumed_clicks(
    pool: DataFrame, demand: DataFrame, day_keys: Sequence[str]
) -> DataFrame:
    """Sample `taken`, the number of clicks consumed by non-organic orders per channel and day."""
    channel_pools = F.sort_array(
        F.collect_list(F.struct("channel", "unit_cost", "pool_clicks"))
    )
    consumed_clicks = sample_without_replacement(
        "offer.pool_clicks", "wanted", "day_key"
    ).alias("taken")
    return (
        pool.groupBy(*day_keys)
        .agg(channel_pools.alias("offer"))
        .join(demand, list(day_keys))
        .select(*day_keys, F.inline(F.arrays_zip("offer", consumed_clicks)))
        .select(*day_keys, "offer.channel", "offer.unit_cost", "taken")
    )


def _join_channel_by_slot(
    orders: DataFrame,
    channels: DataFrame,
    day_keys: Sequence[str],
    size_column: str,
    slot: Column,
) -> DataFrame:
    """Range-join orders to `channels` on `slot`, adding the matching row (or null) as `owner`.

    Each day's slots are numbered from 0 in channel order, and `size_column` gives each channel's
    number of slots. The `slot` expression may reference the day's `slot_count`.
    """
    day_window = Window.partitionBy(*day_keys)
    slot_end = F.sum(size_column).over(day_window.orderBy("channel"))
    slot_ranges = channels.filter(F.col(size_column) > 0).select(
        F.struct(*channels.columns).alias("owner"),
        (slot_end - F.col(size_column)).alias("slot_start"),
        slot_end.alias("slot_end"),
        F.sum(size_column).over(day_window).alias("slot_count"),
    )
    same_day = [F.col(key) == F.col("owner")[key] for key in day_keys]
    slot_in_range = [slot >= F.col("slot_start"), slot < F.col("slot_end")]
    return orders.join(
        broadcast_if_small(slot_ranges), same_day + slot_in_range, "left"
    )
