"""Audit booked orders against advertising data: causal, financial, grain and plausibility checks.

`bookings` is any item-level table with `order_id`, `order_item_id`, `date_id`, `marketing_channel`,
`price` and `acquisition_cost`, such as the ledger or the financial fact table. Rows are audited as
is, without deduplication, and channel names are matched exactly.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_divide
from marketlens.functions.money import CENT, round_money, money_sum, rounded_quotient
from marketlens.labels import ORGANIC, AUDIT_EXEMPT_CHANNELS, UNKNOWN, UNPAID_CHANNELS
from marketlens.operators.media import (
    CHANNEL_DAY_KEY,
    aggregate_channel_days,
    get_days_with_spend,
)
from marketlens.operators.relational import reconcile, filter_channels, union_by_name
from marketlens.operators.timeseries import with_period_deltas, explode_lags
from marketlens.operators.warehouse import ITEM_KEY
from marketlens.session import broadcast_if_small

SPEND_LOOKBACK_DAYS = 30

# Email channels scale linearly with spend, so they are exempt from the diminishing returns check.
LINEAR_CHANNELS = ("Email", "Email_Marketing")


def find_funded_days(
    media: DataFrame, lookback_days: int = SPEND_LOOKBACK_DAYS
) -> DataFrame:
    """Return `date_id`, `marketing_channel` pairs with net spend over that day and its lookback."""
    return broadcast_if_small(
        aggregate_channel_days(
            explode_lags(aggregate_channel_days(media, ["spend"]), lookback_days + 1),
            ["spend"],
        )
        .filter(F.col("spend") != 0)
        .select("date_id", F.col("channel").alias("marketing_channel"))
    )


def find_orders_without_spend(
    bookings: DataFrame, media: DataFrame, lookback_days: int = SPEND_LOOKBACK_DAYS
) -> DataFrame:
    """Find days where a paid channel has attributed orders but no spend in the lookback window."""
    join_keys = ["date_id", "marketing_channel"]
    return (
        _filter_paid_bookings(bookings)
        .join(find_funded_days(media, lookback_days), join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            money_sum("price").alias("revenue_at_risk"),
        )
        .withColumn("historical_spend_pool", round_money(F.lit(0)))
    )


def find_future_leakage(bookings: DataFrame, media: DataFrame) -> DataFrame:
    """Find orders attributed to a channel before its first activity, skipping unknown channels."""
    first_activity = media.groupBy(F.col("channel").alias("marketing_channel")).agg(
        F.min("date_id").alias("first_channel_activity_date")
    )
    return (
        _filter_paid_bookings(bookings)
        .select("order_id", F.col("date_id").alias("order_date"), "marketing_channel")
        .join(broadcast_if_small(first_activity), "marketing_channel")
        .filter(F.col("order_date") < F.col("first_channel_activity_date"))
        .select(
            "order_id", "order_date", "marketing_channel", "first_channel_activity_date"
        )
        .distinct()
    )


def reconcile_daily_spend(bookings: DataFrame, media: DataFrame) -> DataFrame:
    """Reconcile platform spend against booked cost per day. Both inputs may be streaming."""
    spend = media.select("date_id", F.col("spend").alias("platform_spend"))
    cost = bookings.select("date_id", F.col("acquisition_cost").alias("ledger_cost"))
    drift = round_money(F.col("platform_spend") - F.col("ledger_cost"))
    return reconcile([spend, cost], ["date_id"]).withColumn("drift_amount", drift)


def is_balanced() -> Column:
    return F.abs("drift_amount") <= CENT


def drift_category() -> Column:
    """Classify the likely cause of the drift in a `reconcile_daily_spend` row.

    A day on which only some channels had orders is also classified as 'Allocation Logic Error'.
    """
    spend = F.col("platform_spend")
    cost = F.col("ledger_cost")
    return (
        F.when(F.abs("drift_amount") < 1, "Rounding Noise")
        .when((spend > 0) & (cost == 0), "Unallocated Waste (Critical)")
        .when((spend == 0) & (cost > 0), "Phantom Cost (Critical)")
        .otherwise("Allocation Logic Error")
    )


def find_financial_drift(
    bookings: DataFrame, media: DataFrame, high_impact_threshold: int = 1000
) -> DataFrame:
    """Find days that fail reconciliation, with their likely cause and severity."""
    severity = F.when(
        F.abs("drift_amount") > high_impact_threshold, "High Impact"
    ).otherwise("Low Impact")
    return (
        reconcile_daily_spend(bookings, media)
        .filter(~is_balanced())
        .withColumns(
            {"drift_category": drift_category(), "monetary_severity": severity}
        )
    )


def compute_rolling_drift(
    bookings: DataFrame, media: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute daily drift and its rolling sum over a trailing window of calendar days."""
    drift = F.col("drift_amount")
    return (
        explode_lags(reconcile_daily_spend(bookings, media), window_days)
        .groupBy("date_id")
        .agg(
            F.max(F.when(F.col("lag") == 0, drift)).alias("daily_diff"),
            money_sum(drift).alias(f"rolling_{window_days}d_drift"),
        )
        .filter(F.col("daily_diff").isNotNull())
    )


def find_duplicate_keys(
    bookings: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Find duplicate keys, with their distinct `entry_id` count if that column is present."""
    counts = [F.count("*").alias("frequency")]
    if "entry_id" in bookings.columns:
        counts.append(F.count_distinct("entry_id").alias("entry_count"))
    return bookings.groupBy(*keys).agg(*counts).filter(F.col("frequency") > 1)


def find_organic_spend(
    media: DataFrame, unpaid_channels: Sequence[str] = UNPAID_CHANNELS
) -> DataFrame:
    """Find days with net spend on an unpaid channel."""
    return get_days_with_spend(filter_channels(media, include=unpaid_channels))


def find_demand_overflow(
    bookings: DataFrame,
    media: DataFrame,
    max_conversion_rate: Decimal = Decimal("0.40"),
) -> DataFrame:
    """Find days where a channel's click-to-order conversion rate is implausibly high."""
    clicks = F.col("clicks")
    orders = F.col("order_count")
    return (
        aggregate_channel_days(media, ["clicks"])
        .join(_count_booked_orders(bookings), list(CHANNEL_DAY_KEY))
        .filter((orders > clicks) | (orders > clicks * max_conversion_rate))
        .select(
            *CHANNEL_DAY_KEY,
            clicks.alias("traffic_in"),
            orders.alias("conversions_out"),
            safe_divide(orders, clicks).alias("conversion_rate"),
        )
    )


def find_implausible_scaling(
    media: DataFrame,
    min_spend: int = 500,
    growth_factor: Decimal = Decimal("1.5"),
    exempt_channels: Sequence[str] = LINEAR_CHANNELS,
) -> DataFrame:
    """Find spikes between a channel's high-spend days where clicks violate diminishing returns."""
    high_spend_days = get_days_with_spend(
        filter_channels(media, exclude=exempt_channels), above=min_spend
    )
    return (
        with_period_deltas(high_spend_days, ["channel"], ["spend", "clicks"])
        .filter(F.col("spend") > F.col("prev_spend") * growth_factor)
        .filter(F.col("delta_clicks") > F.col("prev_clicks") * growth_factor)
        .drop("previous_date_id")
    )


def find_attribution_skew(
    bookings: DataFrame,
    media: DataFrame,
    max_share_gap: Decimal = Decimal("0.50"),
    min_orders: int = 2,
) -> DataFrame:
    """Find channels whose daily share of tagged orders far exceeds their share of spend."""
    day_window = Window.partitionBy("date_id")
    tagged_bookings = filter_channels(
        bookings, "marketing_channel", exclude=(ORGANIC, UNKNOWN)
    )
    orders = _count_booked_orders(tagged_bookings).withColumn(
        "day_orders", F.sum("order_count").over(day_window)
    )
    spend = aggregate_channel_days(media, ["spend"]).withColumn(
        "day_spend", F.sum("spend").over(day_window)
    )
    # Keep the share gap as an exact fraction. Credits can make the denominator negative.
    numerator = F.col("order_count") * F.col("day_spend") - F.col("spend") * F.col(
        "day_orders"
    )
    denominator = F.col("day_orders") * F.col("day_spend")
    excess = numerator - denominator * max_share_gap
    return (
        orders.join(spend, list(CHANNEL_DAY_KEY))
        .filter(F.col("day_orders") >= min_orders)
        .filter(F.signum(excess) * F.signum(denominator) > 0)
        .select(
            *CHANNEL_DAY_KEY,
            rounded_quotient("spend", "day_spend").alias("spend_share"),
            rounded_quotient("order_count", "day_orders").alias("order_share"),
            safe_divide(numerator, denominator).alias("leverage_delta"),
        )
    )


def build_integrity_audits(
    bookings: DataFrame, media: DataFrame, orders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the causal, financial and structural audits, keyed by output table name.

    If a separate `orders` fact table is given, only the financial audit reads `bookings`.
    """
    orders = bookings if orders is None else orders
    return {
        "violation_causal_impossible_orders": find_orders_without_spend(orders, media),
        "violation_temporal_future_leakage": find_future_leakage(orders, media),
        "violation_financial_drift_analysis": find_financial_drift(bookings, media),
        "violation_grain_duplication": find_duplicate_keys(orders),
        "violation_organic_spend": find_organic_spend(media),
    }


def daily_verdicts(
    bookings: DataFrame, media: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return violation counts and a data quality verdict for each day present in any input.

    Rounding noise and spend with no orders are 'accepted', duplicate items are 'structural',
    and orders or costs that the advertising data cannot explain are 'critical'.
    """
    one = F.lit(1).cast("long")
    daily_metrics = [
        orders.select("date_id"),
        find_orders_without_spend(orders, media).selectExpr(
            "date_id", "order_count AS impossible_orders"
        ),
        find_future_leakage(orders, media).select(
            F.col("order_date").alias("date_id"), one.alias("leaked_orders")
        ),
        find_duplicate_keys(orders, [*ITEM_KEY, "date_id"]).select(
            "date_id", one.alias("duplicate_items")
        ),
        reconcile_daily_spend(bookings, media),
    ]
    category = F.when(~is_balanced(), drift_category())
    is_critical = (
        F.col("impossible_orders") + F.col("leaked_orders") > 0
    ) | category.isin("Phantom Cost (Critical)", "Allocation Logic Error")
    verdict = F.when(is_critical, "critical").when(
        F.col("duplicate_items") > 0, "structural"
    )
    return (
        reconcile(daily_metrics, ["date_id"])
        .withColumns(
            {"drift_category": category, "verdict": verdict.otherwise("accepted")}
        )
        .drop("platform_spend", "ledger_cost")
    )


def integrity_report(audits: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize `build_integrity_audits` as incident counts, financial impact and actions."""

    def summarize_audit(
        audit_name: str,
        violation_type: Column,
        impact: Column,
        action: str,
        *group_keys: str,
    ) -> DataFrame:
        grouped = audits[audit_name].groupBy(*group_keys)
        return grouped.agg(
            violation_type.alias("violation_type"),
            F.count("*").alias("incident_count"),
            money_sum(impact).alias("financial_impact_value"),
            F.lit(action).alias("recommended_action"),
        ).drop(*group_keys)

    return union_by_name(
        [
            summarize_audit(
                "violation_causal_impossible_orders",
                F.lit("Causal: Impossible Orders (No AdStock)"),
                F.col("revenue_at_risk"),
                "Revoke Attribution",
            ),
            summarize_audit(
                "violation_temporal_future_leakage",
                F.lit("Temporal: Future Leakage"),
                F.lit(0),
                "Fix Timezone/ETL Logic",
            ),
            summarize_audit(
                "violation_grain_duplication",
                F.lit("Structural: Grain Violation"),
                F.lit(0),
                "Deduplicate Source",
            ),
            summarize_audit(
                "violation_financial_drift_analysis",
                F.concat(F.lit("Financial: "), "drift_category"),
                F.abs("drift_amount"),
                "Audit Allocation Algo",
                "drift_category",
            ),
        ]
    )


def build_plausibility_audits(
    bookings: DataFrame, media: DataFrame
) -> dict[str, DataFrame]:
    """Build the market plausibility audits, keyed by output table name."""
    return {
        "violation_physics_demand_overflow": find_demand_overflow(bookings, media),
        "violation_physics_infinite_scaling": find_implausible_scaling(media),
        "violation_physics_attribution_skew": find_attribution_skew(bookings, media),
        "violation_physics_rolling_mass_balance": compute_rolling_drift(
            bookings, media
        ),
    }


def plausibility_report(
    audits: Mapping[str, DataFrame], max_drift: int = 500
) -> DataFrame:
    """Count the failures in each audit from `build_plausibility_audits`."""
    rolling_drift = audits["violation_physics_rolling_mass_balance"]
    failures = {
        "Conversion Physics (Demand)": audits["violation_physics_demand_overflow"],
        "Saturation Physics (Scaling)": audits["violation_physics_infinite_scaling"],
        "Attribution Physics (Skew)": audits["violation_physics_attribution_skew"],
        "Mass Balance (Rolling Drift)": rolling_drift.filter(
            F.abs("rolling_7d_drift") > max_drift
        ),
    }
    return union_by_name(
        df.agg(F.lit(check).alias("check_type"), F.count("*").alias("failures"))
        for check, df in failures.items()
    )


def _filter_paid_bookings(bookings: DataFrame) -> DataFrame:
    return filter_channels(bookings, "marketing_channel", exclude=AUDIT_EXEMPT_CHANNELS)


def _count_booked_orders(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("date_id", F.col("marketing_channel").alias("channel")).agg(
        F.count_distinct("order_id").alias("order_count")
    )
