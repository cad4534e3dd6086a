"""Estimation of each campaign's adstock decay rate from its reported spend and clicks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import at_least_zero
from marketlens.functions.dates import date_id_to_epoch_day
from marketlens.operators.campaigns import SERIES_KEYS, SERIES_DAY_KEYS
from marketlens.operators.relational import sum_by_key
from marketlens.operators.timeseries import collect_series
from marketlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

DECAY_GRID = tuple(step / 20 for step in range(20))


def fit_decay(feed: DataFrame, decays: Sequence[float] = DECAY_GRID) -> DataFrame:
    """Grid-search `decays` for the rate at which adstocked spend best fits each series' clicks.

    The score is the uncentred R-squared of a regression through the origin, and
    `clicks_per_spend` is its slope. Ties go to the smaller decay. Series that never had spend
    and clicks on the same day are excluded because they are uninformative about decay.
    """
    if not all(0 <= decay < 1 for decay in decays):
        raise ValueError("a decay must be at least 0 and below 1")
    grid = np.array(sorted(decays), float)

    @F.arrow_udf(
        "day_count int, best_fit double, adstock_decay double, clicks_per_spend double"
    )
    def fit_decay_udf(series: pa.Array) -> pa.Array:
        return pa.record_batch(_fit_decay_batch(series, grid)).to_struct_array()

    measures = {
        name: at_least_zero(name).cast("double") for name in ("spend", "clicks")
    }
    daily = sum_by_key(feed, SERIES_DAY_KEYS, list(measures)).withColumns(
        {"day": date_id_to_epoch_day(), **measures}
    )
    return (
        collect_series(daily, SERIES_KEYS)
        .filter(F.exists("days", lambda day: (day.spend > 0) & (day.clicks > 0)))
        .withColumn("fitted", fit_decay_udf("days"))
        .select(*SERIES_KEYS, "fitted.*")
    )


def _fit_decay_batch(series: pa.ListArray, decays: np.ndarray) -> dict[str, np.ndarray]:
    """Run the decay grid search, vectorised over a batch of series.

    The accumulators have one row per series and one column per decay.
    """
    records = series.flatten()
    day, spend, clicks = (
        records.field(name).to_numpy() for name in ("day", "spend", "clicks")
    )
    lengths = series.value_lengths().to_numpy()
    offsets = lengths.cumsum() - lengths

    adstock = np.tile(spend[offsets, None], len(decays))
    sum_products = adstock * clicks[offsets, None]
    sum_squares = adstock**2
    for step in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        record_idx = offsets[active] + step
        gap_decay = decays ** (day[record_idx] - day[record_idx - 1])[:, None]
        # Adstock only decays between reported days, so its squares form a geometric series.
        sum_squares[active] += (
            adstock[active] ** 2 * (decays**2 - gap_decay**2) / (1 - decays**2)
        )
        adstock[active] = (
            adstock[active] * gap_decay + (1 - decays) * spend[record_idx, None]
        )
        sum_squares[active] += adstock[active] ** 2
        sum_products[active] += adstock[active] * clicks[record_idx, None]

    slopes = sum_products / sum_squares
    r_squared = slopes * sum_products / np.add.reduceat(clicks**2, offsets)[:, None]
    series_idx = np.arange(len(r_squared))
    best_idx = r_squared.round(12).argmax(axis=1)
    return {
        "day_count": day[offsets + lengths - 1] - day[offsets] + 1,
        "best_fit": r_squared[series_idx, best_idx],
        "adstock_decay": decays[best_idx],
        "clicks_per_spend": slopes[series_idx, best_idx],
    }
