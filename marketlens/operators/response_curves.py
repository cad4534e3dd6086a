"""Sufficient statistics for fitting a marketing mix model, computed per market.

A candidate curve is one channel's response, `adstock / (adstock + half_saturation)`, for a given
decay and half-saturation point. Each task regresses out the per-market baseline from the curves
and orders, then sums the inner products of the residuals. Only these aggregates are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Data splits: all days, training (four weeks in five), and holdout (uses the training baseline).
ALL, SHOWN, HIDDEN = range(3)

# Indices of the two series that follow the curves: residual orders and mean-centred orders.
ORDERS, SPREAD = -2, -1


@dataclass(frozen=True)
class CurveGrid:
    """Grid of candidate response curves, indexed by channel, then decay, then saturation.

    A half-saturation point is a multiple of the channel's typical spend per order, times the
    market's mean daily orders. This makes a channel's response comparable across market sizes.
    """

    spend_per_order: Sequence[float]
    decays: Sequence[float]
    saturations: Sequence[float]

    @property
    def shape(self) -> tuple[int, int, int]:
        return len(self.spend_per_order), len(self.decays), len(self.saturations)

    def responses(self, spend: np.ndarray, market_size: float) -> np.ndarray:
        """Convert spend (days x channels) to orders (days x curves), saturating at `market_size`."""
        decays = np.array(self.decays)
        adstock = np.repeat(spend[:, :, None], len(decays), axis=2)
        for day in range(1, len(adstock)):
            adstock[day] += decays * (adstock[day - 1] - adstock[day])
        half_sat = (
            market_size * np.outer(self.spend_per_order, self.saturations)[:, None]
        )
        return market_size * (
            adstock[..., None] / (adstock[..., None] + half_sat)
        ).reshape(len(spend), -1)


def compute_inner_products(markets: DataFrame, grid: CurveGrid) -> DataFrame:
    """Return one row per `part` and `series`, with inner `products` against all series and a `total`.

    Each input row is a market with two arrays: `days` of (day, order_count, season), and `charges`
    of (day, channel_number, spend). The date range bounds the size of both.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["days"], batch["charges"])
        )
        sums = sum(
            _compute_market_sums(days.values, charges.values, grid)
            for days, charges in rows
        )
        for split, matrix in enumerate(sums if np.ndim(sums) else ()):
            series_ids = np.arange(len(matrix))
            yield pa.record_batch(
                {
                    "part": [split] * len(series_ids),
                    "series": series_ids,
                    "sums": list(matrix),
                }
            )

    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    return (
        markets.mapInArrow(
            aggregate_partition, "part long, series long, sums array<double>"
        )
        .groupBy("part", "series")
        .agg(elementwise_sum.alias("sums"))
        .select(
            "part",
            "series",
            F.slice("sums", 2, F.size("sums")).alias("products"),
            F.col("sums")[0].alias("total"),
        )
    )


def _compute_market_sums(
    days: pa.StructArray, charges: pa.StructArray, grid: CurveGrid
) -> np.ndarray:
    day, orders, season = (field.to_numpy() for field in days.flatten())
    charge_day, channel, amount = (field.to_numpy() for field in charges.flatten())
    start_day = charge_day.min(initial=day.min())
    market_size = orders.mean()
    spend = np.zeros((day.max() - start_day + 1, grid.shape[0]))
    spend[charge_day - start_day, channel] = amount
    series = np.column_stack(
        [grid.responses(spend, market_size)[day - start_day], orders]
    )

    trend = (day - day.min()) / max(np.ptp(day), 1)
    controls = np.column_stack(
        [trend, trend**2, season, season * trend, np.eye(7)[day % 7]]
    )
    holdout = (day - day.min()) // 7 % 5 == 4

    def sum_split(train_mask: np.ndarray, eval_mask: np.ndarray) -> np.ndarray:
        baseline = (
            controls
            @ np.linalg.lstsq(controls[train_mask], series[train_mask], rcond=None)[0]
        )
        # Count noise grows roughly with the square root of the mean, so scale each market by that.
        residuals = np.column_stack([series - baseline, orders - market_size])[
            eval_mask
        ] / np.sqrt(market_size)
        return np.column_stack(
            [np.append(series.sum(axis=0), 0), residuals.T @ residuals]
        )

    all_days = np.ones(len(day), bool)
    return np.stack(
        [
            sum_split(all_days, all_days),
            sum_split(~holdout, ~holdout),
            sum_split(~holdout, holdout),
        ]
    )
