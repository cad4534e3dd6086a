"""Apply audit recommendations to the ledger and quarantine the removed or changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import round_money
from marketlens.labels import ORGANIC, AUDIT_EXEMPT_CHANNELS
from marketlens.operators.audits import find_funded_days
from marketlens.operators.relational import lookup
from marketlens.operators.warehouse import ITEM_KEY


def repaired_ledger(ledger: DataFrame, media: DataFrame) -> DataFrame:
    """Keep each item's latest entry, revoking attribution if its channel had no recent spend."""
    entry = F.struct(
        "entry_id", "date_id", "marketing_channel", "price", "acquisition_cost"
    )
    latest_entries = (
        ledger.groupBy(*ITEM_KEY)
        .agg(
            F.max_by(entry, "entry_id").alias("kept"),
            (F.count("*") - 1).alias("removed_rows"),
        )
        .select(*ITEM_KEY, "kept.*", "removed_rows")
    )
    funded_days = find_funded_days(media).withColumn("is_funded", F.lit(True))
    channel = F.col("marketing_channel")
    requires_spend = channel.isNotNull() & ~channel.isin(list(AUDIT_EXEMPT_CHANNELS))
    is_revoked = requires_spend & F.col("is_funded").isNull()
    return latest_entries.join(
        funded_days, ["date_id", "marketing_channel"], "left"
    ).select(
        *ITEM_KEY,
        "entry_id",
        "date_id",
        F.when(is_revoked, ORGANIC).otherwise(channel).alias("marketing_channel"),
        "price",
        round_money(F.when(is_revoked, 0).otherwise(F.col("acquisition_cost"))).alias(
            "acquisition_cost"
        ),
        is_revoked.alias("revoked"),
        "removed_rows",
    )


def get_quarantined_entries(
    ledger: DataFrame, repaired_entries: DataFrame
) -> DataFrame:
    """Return the original ledger rows that the repair removed or changed, with the `reason`.

    Identical rows are deduplicated and counted in `occurrences`.
    """
    affected_items = repaired_entries.filter(
        F.col("revoked") | (F.col("removed_rows") > 0)
    ).select(*ITEM_KEY, F.col("entry_id").alias("kept_entry_id"), "revoked")
    affected_entries = (
        lookup(ledger, affected_items, ITEM_KEY, "inner")
        .groupBy(*ledger.columns, "kept_entry_id", "revoked")
        .agg(F.count("*").alias("copies"))
    )
    is_latest = F.col("entry_id") == F.col("kept_entry_id")
    copy_count = F.col("copies")
    counts_by_reason = {
        "superseded_booking": F.when(~is_latest, copy_count),
        "repeated_row": F.when(is_latest, copy_count - 1),
        "revoked_attribution": (is_latest & F.col("revoked")).cast("long"),
    }
    return (
        affected_entries.withColumns(counts_by_reason)
        .unpivot(ledger.columns, list(counts_by_reason), "reason", "occurrences")
        .filter(F.col("occurrences") > 0)
    )
