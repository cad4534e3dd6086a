"""Streaming queries on the media feed: daily totals, drift from the ledger and campaign adstock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import zero_if_null
from marketlens.functions.dates import from_date_id
from marketlens.functions.money import money_sum
from marketlens.operators.audits import (
    reconcile_daily_spend,
    drift_category,
    is_balanced,
)
from marketlens.operators.campaigns import SERIES_KEYS, latest_adstock
from marketlens.operators.media import CHANNEL_DAY_KEY
from marketlens.sources.store import TableStore, Transaction
from marketlens.streaming.history import BatchKeys
from marketlens.streaming.sink import (
    start_foreach_batch_query,
    start_aggregate_upsert_query,
)

CHANNEL_DAILY_MEDIA = "channel_daily_media"
DAILY_DRIFT = "daily_drift"
CAMPAIGN_SPEND = "campaign_daily_spend"
CAMPAIGN_ADSTOCK = "campaign_adstock"

# A report is on time if it arrives no later than the day after the date it covers.
REPORTING_DAYS = 1


def start_channel_daily_query(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates spend, clicks and late reports by day and channel.

    The streaming state holds one row per row of the output table.
    """
    is_late = (
        F.datediff(F.col("reported_at").cast("date"), from_date_id()) > REPORTING_DAYS
    )
    daily_totals = feed.groupBy(*CHANNEL_DAY_KEY).agg(
        money_sum("spend").alias("spend"),
        zero_if_null(F.sum("clicks")).alias("clicks"),
        F.count("*").alias("report_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max("reported_at").alias("last_reported_at"),
    )
    return start_aggregate_upsert_query(
        store, CHANNEL_DAILY_MEDIA, daily_totals, CHANNEL_DAY_KEY, every
    )


def start_drift_query(
    store: TableStore, ledger: DataFrame, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that reconciles daily spend with booked cost. Late data can clear an alert."""
    status = F.when(is_balanced(), "Balanced").otherwise(drift_category())
    daily_drift = reconcile_daily_spend(ledger, feed).withColumn("status", status)
    return start_aggregate_upsert_query(
        store, DAILY_DRIFT, daily_drift, ["date_id"], every
    )


def start_campaign_adstock_query(
    store: TableStore, feed: DataFrame, params: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the latest adstock for each paid campaign.

    A late report changes the adstock for all later dates, so the campaigns in each batch are
    recomputed from their stored daily spend.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        campaign_keys = BatchKeys(txn, batch_df.select(*SERIES_KEYS))
        daily_spend = campaign_keys.add_up(CAMPAIGN_SPEND, batch_df, "spend")
        campaign_keys.replace(CAMPAIGN_ADSTOCK, latest_adstock(daily_spend, params))

    return start_foreach_batch_query(
        store,
        CAMPAIGN_ADSTOCK,
        feed.select(*SERIES_KEYS, "date_id", "spend"),
        process_batch,
        every,
    )
