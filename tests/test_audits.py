"""Test that each audit flags an injected violation and passes data just within its threshold."""

import pytest

from marketlens.jobs import audit as jobs
from marketlens.operators import audits
from marketlens.plans.inputs import InputTables
from tests.support import assert_same_rows, table, collect_sorted_tuples


@pytest.fixture
def feed(spark):
    return lambda *rows: table(spark, "media_feed", rows)


@pytest.fixture
def books(spark):
    """Return an order ledger factory that defaults to one order per row, on channel A."""

    def make_ledger(*rows):
        entries = [
            {
                "entry_id": entry_id,
                "order_id": f"o{entry_id}",
                "marketing_channel": "A",
                **row,
            }
            for entry_id, row in enumerate(rows)
        ]
        return table(spark, "order_ledger", entries)

    return make_ledger


def test_flags_orders_without_spend_in_thirty_day_lookback(feed, books):
    ledger_df = books({"date_id": 20180131}, {"date_id": 20180201})
    violations_df = audits.find_orders_without_spend(
        ledger_df, feed({"date_id": 20180101, "spend": 1})
    )
    assert collect_sorted_tuples(violations_df) == [(20180201, "A", 1, 100, 0)]


def test_flags_orders_before_channel_start_date(feed, books):
    ledger_df = books(
        {"date_id": 20180104}, {"date_id": 20180105}, {"marketing_channel": "new"}
    )
    assert collect_sorted_tuples(audits.find_future_leakage(ledger_df, feed({}))) == [
        ("o0", 20180104, "A", 20180105)
    ]


def test_drift_is_classified_by_magnitude_and_direction(feed, books):
    daily_amounts = list(
        enumerate([(10, 9.99), (10, 9.5), (2000, 0), (0, 5), (50, 30)], start=20180101)
    )
    violations_df = audits.find_financial_drift(
        books(
            *(
                {"date_id": date_id, "acquisition_cost": cost}
                for date_id, (_, cost) in daily_amounts
            )
        ),
        feed(
            *(
                {"date_id": date_id, "spend": spend}
                for date_id, (spend, _) in daily_amounts
            )
        ),
    )
    assert collect_sorted_tuples(
        violations_df, "date_id", "drift_category", "monetary_severity"
    ) == [
        (20180102, "Rounding Noise", "Low Impact"),
        (20180103, "Unallocated Waste (Critical)", "High Impact"),
        (20180104, "Phantom Cost (Critical)", "Low Impact"),
        (20180105, "Allocation Logic Error", "Low Impact"),
    ]


def test_only_duplicate_order_items_violate_grain(books):
    ledger_df = books(
        *({"order_id": "o", "order_item_id": item_id} for item_id in (1, 1, 2))
    )
    assert collect_sorted_tuples(audits.find_duplicate_keys(ledger_df)) == [
        ("o", 1, 2, 2)
    ]


def test_flags_spend_on_organic_channels(feed):
    feed_df = feed(
        {"channel": "Organic_SEO", "spend": 1}, {"channel": "Direct", "spend": 0}
    )
    assert collect_sorted_tuples(audits.find_organic_spend(feed_df), "channel") == [
        ("Organic_SEO",)
    ]


@pytest.mark.parametrize(
    ("orders", "clicks", "rates"), [(5, 10, [0.5]), (1, 0, [None]), (4, 10, [])]
)
def test_flags_conversion_rate_above_threshold(feed, books, orders, clicks, rates):
    violations_df = audits.find_demand_overflow(
        books(*[{}] * orders), feed({"clicks": clicks})
    )
    assert [row.conversion_rate for row in violations_df.collect()] == rates


@pytest.mark.parametrize(
    ("channel", "clicks", "reported"),
    [("A", 251, 1), ("A", 250, 0), ("Email_Marketing", 251, 0)],
)
def test_flags_click_growth_disproportionate_to_spend_growth(
    feed, channel, clicks, reported
):
    feed_df = feed(
        {"channel": channel, "date_id": 20180101, "spend": 600, "clicks": 100},
        {"channel": channel, "date_id": 20180102, "spend": 500, "clicks": 9000},
        {"channel": channel, "date_id": 20180103, "spend": 1000, "clicks": clicks},
    )
    assert audits.find_implausible_scaling(feed_df).count() == reported


@pytest.mark.parametrize(("spend", "expected"), [(10, [("A", 0.1, 0.75)]), (25, [])])
def test_flags_order_share_disproportionate_to_spend_share(
    feed, books, spend, expected
):
    feed_df = feed({"spend": spend}, {"channel": "B", "spend": 100 - spend})
    violations_df = audits.find_attribution_skew(
        books({}, {}, {}, {"marketing_channel": "B"}), feed_df
    )
    assert (
        collect_sorted_tuples(violations_df, "channel", "spend_share", "order_share")
        == expected
    )


def test_constant_drift_fails_rolling_check_on_seventh_day(feed, books):
    feed_df = feed(
        *({"date_id": 20180101 + day_offset, "spend": 80} for day_offset in range(7))
    )
    failures = dict(
        collect_sorted_tuples(
            audits.plausibility_report(
                audits.build_plausibility_audits(books(), feed_df)
            )
        )
    )
    assert failures.pop("Mass Balance (Rolling Drift)") == 1
    assert list(failures.values()) == [0, 0, 0]


def test_clean_ledger_passes_all_integrity_audits(feed, books):
    audit_results = audits.build_integrity_audits(
        books({"acquisition_cost": 7}), feed({"spend": 7, "clicks": 9})
    )
    report_df = audits.integrity_report(audit_results)
    assert (
        collect_sorted_tuples(report_df, "incident_count", "financial_impact_value")
        == [(0, 0)] * 3
    )


def test_published_violations_are_unaffected_by_source_overwrite(
    spark, store, feed, books, tmp_path
):
    source_path = str(tmp_path / "ledger")
    books({"order_id": "twice"}, {"order_id": "twice"}).write.parquet(source_path)
    jobs.take_snapshots(
        store, spark.read.parquet(source_path), feed({"channel": "Direct", "spend": 1})
    )
    books().write.parquet(source_path, mode="overwrite")
    incidents = dict(
        collect_sorted_tuples(jobs.judge(store), "violation_type", "incident_count")
    )
    jobs.run_plausibility_audits(store)
    assert incidents["Structural: Grain Violation"] == 1
    assert collect_sorted_tuples(
        spark.table("violation_grain_duplication"), "order_id"
    ) == [("twice",)]
    assert spark.table("violation_organic_spend").count() == 1
    assert collect_sorted_tuples(
        spark.table("violation_physics_rolling_mass_balance")
    ) == [(20180105, 1, 1)]


def test_repaired_ledger_passes_audits_without_data_loss(spark, store, dataset):
    inputs = InputTables(spark, dataset.folder)
    repaired_df = jobs.repair_ledger(store, inputs.ledger, inputs.feed)
    assert audits.find_duplicate_keys(repaired_df).isEmpty()
    assert audits.find_orders_without_spend(repaired_df, inputs.feed).isEmpty()
    assert audits.find_future_leakage(repaired_df, inputs.feed).isEmpty()
    reconstructed_ledger = dataset.sql(
        """
        SELECT DISTINCT * FROM order_ledger
        WHERE entry_id IN (SELECT entry_id FROM repaired WHERE NOT revoked)
        UNION ALL
        SELECT * EXCLUDE (reason, occurrences, nth)
        FROM (SELECT *, unnest(range(occurrences)) AS nth FROM quarantine)""",
        repaired=repaired_df,
        quarantine=store["ledger_quarantine"],
    )
    assert_same_rows(reconstructed_ledger, inputs.ledger)
