"""A marketing mix model that estimates incremental orders from advertising.

    orders = baseline + sum over channels of ceiling * adstock / (adstock + half_saturation)

Adstock is a channel's carried-over spend in a market, and the baseline models that market's trend,
seasonality and day-of-week effects. For each channel in turn, executors score all candidate curves
given the curves selected for the other channels, and return only the best. The estimates are
correlational, not causal: spend that follows demand looks effective.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlens.functions.arrays import complex_literal
from marketlens.functions.columns import zero_if_null, safe_divide
from marketlens.functions.dates import Period, date_id_to_epoch_day, from_date_id
from marketlens.functions.seasonality import MEDIA_SEASONALITY, Seasonality
from marketlens.operators.factorization import nonnegative_least_squares
from marketlens.operators.relational import sum_by_key
from marketlens.operators.response_curves import (
    ALL,
    HIDDEN,
    ORDERS,
    SHOWN,
    SPREAD,
    CurveGrid,
    compute_inner_products,
)
from marketlens.operators.warehouse import count_daily_orders, dim_date
from marketlens.session import broadcast_if_small, map_concurrently, materialize

DECAYS = tuple(step / 10 for step in range(10))

# Candidate half-saturation points, as multiples of the channel's mean daily spend.
SATURATIONS = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0)

# Limits the inner products that a task accumulates in memory to about 100 MB.
MAX_CURVES = 2_000

_TOLERANCE = 1e-9
_RESULT_SCHEMA = """
    channel string, adstock_decay double, half_saturation double, daily_order_ceiling double,
    spend decimal(18,2), added_orders double, order_share double, on_grid_edge boolean,
    converged boolean, holdout_r2 double, baseline_holdout_r2 double"""


def fit_mix_model(
    demand: DataFrame,
    spend: DataFrame,
    params: DataFrame,
    decays: Sequence[float] = DECAYS,
    saturations: Sequence[float] = SATURATIONS,
    seasonality: Seasonality = MEDIA_SEASONALITY,
    max_sweeps: int = 20,
) -> DataFrame:
    """Fit one response curve per paid channel with spend, scaled to a market of average size.

    `demand` has the `order_count` per `market_id` and `date_id`; null or no row means unobserved.
    `added_orders` and `order_share` are a channel's estimated effect. Check the diagnostics too:
    `on_grid_edge` means a curve outside the search grid might fit better, and `converged` means
    coordinate descent converged. `holdout_r2` is the share of variance in daily orders that the
    model explains in the holdout weeks, and `baseline_holdout_r2` is the share explained without
    advertising. `cost_per_added_order` is null unless all of these diagnostics support the fit.
    """
    observed_days, paid_spend = _prepare_model_inputs(demand, spend, params)
    observed_spend = paid_spend.join(
        observed_days, ["market_id", "date_id"], "left_semi"
    )
    channel_totals = (
        sum_by_key(observed_spend, ["channel"], ["spend"])
        .orderBy("channel")
        .head(MAX_CURVES)
    )
    total_orders, mean_daily_orders = observed_days.agg(
        F.sum("order_count"), F.avg("order_count")
    ).first()
    grid = CurveGrid(
        [float(row.spend) / total_orders for row in channel_totals], decays, saturations
    )
    if math.prod(grid.shape) >= MAX_CURVES:
        raise ValueError(f"channels x decays x saturations must be under {MAX_CURVES}")

    rows = []
    if channel_totals:
        markets = _collect_market_series(
            observed_days,
            paid_spend,
            [row.channel for row in channel_totals],
            seasonality,
        )
        inner_products = materialize(compute_inner_products(markets, grid))
        full_fit, train_fit = map_concurrently(
            observed_days.sparkSession,
            lambda split: _run_coordinate_descent(
                inner_products, split, grid, max_sweeps
            ),
            (ALL, SHOWN),
        )
        diagnostics = (
            full_fit.converged,
            *_compute_holdout_r2(inner_products, train_fit, grid),
        )
        for (channel, total_spend), curve, share in zip(
            channel_totals, full_fit.curves, full_fit.shares.tolist()
        ):
            channel_idx, decay_idx, saturation_idx = np.unravel_index(
                curve.series, grid.shape
            )
            half_saturation = (
                saturations[saturation_idx]
                * grid.spend_per_order[channel_idx]
                * mean_daily_orders
            )
            on_grid_edge = decay_idx == len(decays) - 1 or saturation_idx in (
                0,
                len(saturations) - 1,
            )
            added_orders = share * curve.total
            effect = (
                share * mean_daily_orders,
                total_spend,
                added_orders,
                added_orders / total_orders,
                bool(on_grid_edge),
            )
            rows.append(
                (
                    channel,
                    float(decays[decay_idx]),
                    half_saturation,
                    *effect,
                    *diagnostics,
                )
            )
    beats_baseline = F.col("holdout_r2") > F.col("baseline_holdout_r2")
    is_reliable = beats_baseline & F.col("converged") & ~F.col("on_grid_edge")
    return observed_days.sparkSession.createDataFrame(rows, _RESULT_SCHEMA).withColumn(
        "cost_per_added_order",
        F.when(is_reliable, safe_divide("spend", "added_orders")),
    )


def aggregate_to_single_market(
    orders: DataFrame, media: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return marketplace-wide demand and spend, filling gaps between order dates with 0 orders."""
    demand = broadcast_if_small(count_daily_orders(orders))
    start_date, end_date = demand.agg(
        F.min(from_date_id()), F.max(from_date_id())
    ).first()
    if start_date is not None:
        demand = dim_date(orders.sparkSession, Period(start_date, end_date)).join(
            demand, "date_id", "left"
        )
    market_id = F.lit(0).alias("market_id")
    return (
        demand.select(
            market_id, "date_id", zero_if_null("order_count").alias("order_count")
        ),
        media.select(market_id, "date_id", "channel", "spend"),
    )


def _prepare_model_inputs(
    demand: DataFrame, spend: DataFrame, params: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """For markets with orders, return observed days and net paid spend up to the last such day."""
    observed_days = (
        demand.select("market_id", "date_id", "order_count").dropna().distinct()
    )
    markets = observed_days.groupBy("market_id").agg(
        F.max("date_id").alias("last"), F.sum("order_count")
    )
    markets = broadcast_if_small(
        markets.filter(markets[2] > 0).select("market_id", "last")
    )
    paid_media = spend.join(params.filter(~F.col("is_organic")), "channel", "left_semi")
    paid_spend = sum_by_key(
        paid_media, ["market_id", "channel", "date_id"], ["spend"]
    ).filter(F.col("spend") > 0)
    paid_spend = paid_spend.join(markets, "market_id").filter(
        F.col("date_id") <= F.col("last")
    )
    return materialize(
        observed_days.join(markets, "market_id", "left_semi")
    ), materialize(paid_spend)


def _collect_market_series(
    observed_days: DataFrame,
    paid_spend: DataFrame,
    channels: list[str],
    seasonality: Seasonality,
) -> DataFrame:
    epoch_day = date_id_to_epoch_day().alias("day")
    demand_struct = F.struct(
        epoch_day, "order_count", seasonality.factor().cast("double").alias("season")
    )
    channel_idx = (
        F.array_position(complex_literal(channels, "array<string>"), F.col("channel"))
        - 1
    )
    spend_struct = F.struct(
        epoch_day, channel_idx.alias("channel_number"), F.col("spend").cast("double")
    )
    return (
        observed_days.unionByName(
            paid_spend.filter(channel_idx >= 0), allowMissingColumns=True
        )
        .withColumn("date", from_date_id())
        .groupBy("market_id")
        .agg(
            F.collect_list(F.when(F.col("channel").isNull(), demand_struct)).alias(
                "days"
            ),
            F.collect_list(F.when(F.col("channel").isNotNull(), spend_struct)).alias(
                "charges"
            ),
        )
    )


@dataclass(frozen=True)
class _FitResult:
    """Each channel's selected `compute_inner_products` row and ceiling relative to market size."""

    curves: list[Row]
    shares: np.ndarray
    converged: bool


def _run_coordinate_descent(
    inner_products: DataFrame, split: int, grid: CurveGrid, max_sweeps: int
) -> _FitResult:
    """Update each channel's curve until a full sweep changes nothing or `max_sweeps` is reached."""
    num_channels = grid.shape[0]
    curves_per_channel = math.prod(grid.shape[1:])
    curves, shares, unchanged_steps = {}, [], 0
    for step in range(max_sweeps * num_channels):
        channel_idx = step % num_channels
        other_curves = [
            curves[i]
            for i, share in enumerate(shares)
            if share > 0 and i != channel_idx
        ]
        is_candidate = (F.col("part") == split) & (
            F.floor(F.col("series") / curves_per_channel) == channel_idx
        )
        best_curve = _select_best_candidate(
            inner_products.filter(is_candidate), other_curves
        )
        unchanged_steps = (
            unchanged_steps + 1 if best_curve == curves.get(channel_idx) else 0
        )
        curves[channel_idx] = best_curve
        shares = nonnegative_least_squares(
            *_build_normal_equations(list(curves.values())), sweeps=1000
        )
        if unchanged_steps == num_channels:
            break
    return _FitResult(list(curves.values()), shares, unchanged_steps == num_channels)


def _build_normal_equations(curves: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    indices = [*(curve.series for curve in curves), ORDERS]
    augmented = np.array([np.take(curve.products, indices) for curve in curves])
    # Zero out the floating-point noise left by curves that are collinear with the baseline.
    augmented = np.where(np.abs(augmented) < _TOLERANCE, 0, augmented).reshape(
        len(curves), len(indices)
    )
    return augmented[:, :-1], augmented[:, -1]


def _select_best_candidate(candidates: DataFrame, fixed_curves: list[Row]) -> Row:
    """Return the candidate that, with a positive weight, best fits the `fixed_curves` residual."""
    gram, fixed_dot_orders = _build_normal_equations(fixed_curves)
    gram_pinv = np.linalg.pinv(gram)
    fixed_indices = [curve.series for curve in fixed_curves]

    @F.arrow_udf("double")
    def compute_gain(series: pa.Array, inner_products: pa.Array) -> pa.Array:
        inner_products = inner_products.flatten().to_numpy().reshape(len(series), -1)
        projection_coefs = inner_products[:, fixed_indices] @ gram_pinv
        residual_dot_orders = (
            inner_products[:, ORDERS] - projection_coefs @ fixed_dot_orders
        )
        residual_sq_norm = inner_products[np.arange(len(series)), series.to_numpy()]
        residual_sq_norm -= (projection_coefs * inner_products[:, fixed_indices]).sum(
            axis=1
        )
        return pa.array(
            np.maximum(residual_dot_orders, 0) ** 2
            / np.maximum(residual_sq_norm, _TOLERANCE)
        )

    scored = candidates.withColumn("gain", compute_gain("series", "products"))
    return scored.orderBy(F.desc("gain"), "series").drop("gain").first()


def _compute_holdout_r2(
    inner_products: DataFrame, fit: _FitResult, grid: CurveGrid
) -> tuple[float | None, float | None]:
    """Return R-squared on the holdout weeks for the fitted model and for the baseline alone."""
    num_curves = math.prod(grid.shape)
    is_needed = F.col("series").isin([c.series for c in fit.curves]) | (
        F.col("series") >= num_curves
    )
    rows = inner_products.filter((F.col("part") == HIDDEN) & is_needed).collect()
    *selected_curves, orders_row, deviations_row = sorted(
        rows, key=lambda row: row.series
    )
    baseline_sse = orders_row.products[ORDERS]
    total_sum_squares = deviations_row.products[SPREAD]
    if total_sum_squares < _TOLERANCE:
        return None, None
    gram, curves_dot_orders = _build_normal_equations(selected_curves)
    model_sse = baseline_sse + fit.shares @ (gram @ fit.shares - 2 * curves_dot_orders)
    return (
        float(1 - model_sse / total_sum_squares),
        1 - baseline_sse / total_sum_squares,
    )
