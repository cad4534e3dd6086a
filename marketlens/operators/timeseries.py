"""Operators for daily and monthly time series.

Every function expects input that is pre-aggregated to one row per series and period, keyed by
`date_id`. Series length is therefore bounded by the date range regardless of the source row
count, and processing is parallelised across series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.arrays import scan
from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.functions.dates import (
    epoch_day_to_date_id,
    date_id_to_epoch_day,
    from_date_id,
    to_date_id,
)

# Minimum weight of the current day's exposure in the adstock, applied even at a decay of 1.
MIN_ADSTOCK_ALPHA = 0.001


def explode_lags(df: DataFrame, num_days: int) -> DataFrame:
    """Explode each row over `num_days` consecutive days starting at its date, numbered by `lag`.

    Grouping the result by day computes a lookback window without a range join, including for days
    that have no input row.
    """
    return (
        df.withColumn("_day", date_id_to_epoch_day())
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(num_days - 1))))
        .withColumn("date_id", epoch_day_to_date_id(F.col("_day") + F.col("lag")))
        .drop("_day")
    )


def trailing_sum(value: ColumnOrName, by: Sequence[str], num_days: int) -> Column:
    """Return a rolling sum over `num_days` calendar days (not rows), ending on the row's date."""
    return F.sum(value).over(
        Window.partitionBy(*by)
        .orderBy(date_id_to_epoch_day())
        .rangeBetween(1 - num_days, Window.currentRow)
    )


def with_period_deltas(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare each row with the previous row in its series.

    Adds `previous_date_id`, `prev_<measure>` and `delta_<measure>`, all null for the first row.
    """
    window = Window.partitionBy(*by).orderBy("date_id")
    dtypes = dict(df.dtypes)
    lag_cols = {f"prev_{name}": F.lag(name).over(window) for name in measures}
    delta_cols = {
        f"delta_{name}": (F.col(name) - F.col(f"prev_{name}")).cast(dtypes[name])
        for name in measures
    }
    return df.withColumns(
        {"previous_date_id": F.lag("date_id").over(window), **lag_cols}
    ).withColumns(delta_cols)


def fill_days(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Insert rows for the missing days within each series, with `measures` set to 0.

    All other columns are forward-filled.
    """
    return _fill_gaps(df, by, measures, F.datediff, F.date_add)


def fill_months(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fill missing months like `fill_days`. Each `date_id` must be the first day of a month."""

    def month_diff(end: Column, start: Column) -> Column:
        return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

    return _fill_gaps(df, by, measures, month_diff, F.add_months)


def _fill_gaps(df, by, measures, period_diff, add_periods) -> DataFrame:
    start, step = F.col("_start"), F.col("_step")
    next_date = F.lead(start).over(Window.partitionBy(*by).orderBy("date_id"))
    last_step = F.coalesce(period_diff(F.col("_following"), start) - 1, F.lit(0))
    dtypes = dict(df.dtypes)
    zero_filled_cols = {
        name: F.when(step == 0, F.col(name)).otherwise(0).cast(dtypes[name])
        for name in measures
    }
    return (
        df.withColumn("_start", from_date_id())
        .withColumn("_following", next_date)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), last_step)))
        .withColumns(
            {"date_id": to_date_id(add_periods(start, step)), **zero_filled_cols}
        )
        .select(*df.columns)
    )


def collect_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each series into one row, with non-key columns in a date-sorted `days` array."""
    value_cols = [name for name in df.columns if name not in (*by, "date_id")]
    days = F.sort_array(F.collect_list(F.struct("date_id", *value_cols)))
    return df.groupBy(*by).agg(days.alias("days"))


def with_running_state(
    df: DataFrame,
    by: Sequence[str],
    output_col: str,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running state after each day, computed as `update_state(previous_state, day)`.

    A window function cannot reference its own previous result, so this scans each series as an array.
    """
    return (
        collect_series(df, by)
        .withColumn(output_col, scan("days", initial_state, update_state))
        .select(*by, F.inline(F.arrays_zip("days", output_col)))
        .select(*by, "days.*", output_col)
    )


def adstock_alpha(decay: ColumnOrName) -> Column:
    """Return the smoothing factor: the weight of the day's exposure versus the previous adstock."""
    return F.greatest(F.lit(MIN_ADSTOCK_ALPHA), 1 - as_column(decay))


def with_adstock(
    df: DataFrame,
    by: Sequence[str],
    exposure_col: str,
    decay_col: str,
    output_col: str = "ad_stock",
) -> DataFrame:
    """Add the adstock (carried-over exposure), computed as an exponential moving average.

    The adstock starts at the first day's exposure. Each series must have no gaps, and `decay_col`
    must be constant within it.
    """
    alpha = adstock_alpha(decay_col)

    def update_adstock(adstock: Column, day: Column) -> Column:
        exposure = day[exposure_col].cast("double")
        return F.coalesce(alpha * exposure + (1 - alpha) * adstock, exposure)

    return with_running_state(
        df, [*by, decay_col], output_col, F.lit(None).cast("double"), update_adstock
    )
