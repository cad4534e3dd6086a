"""Tests for the generic join, ranking, time series and profiling operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.dates import shift_date_id
from marketlens.operators import profiling, ranking, relational, timeseries
from marketlens.session import broadcast_if_small
from tests.support import assert_same_rows, settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed data: sequential keys with a long common prefix, half in one group, and many ties."""
    return spark.range(6000, numPartitions=5).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 7).alias("group"),
        F.format_string("order-%012d", "id").alias("key"),
        ((F.xxhash64("id") % 400) * F.abs(F.xxhash64("id") % 9) / 8).alias("value"),
    )


def test_running_count_matches_window_functions(lopsided):
    group_window = Window.partitionBy("group")
    expected = lopsided.select(
        "key",
        (F.row_number().over(group_window.orderBy("key")) - 1)
        .cast("long")
        .alias("rows_before"),
        F.count("*").over(group_window).alias("group_rows"),
    )
    bucket = ranking.key_range_bucket(lopsided, "key")
    actual = ranking.with_running_count(lopsided, ["group"], ["key"], bucket)
    assert_same_rows(actual.select(expected.columns), expected)


def test_key_range_bucket_splits_keys_with_common_prefix(lopsided):
    bucket_sizes = lopsided.groupBy(ranking.key_range_bucket(lopsided, "key")).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 6000 / 5


def test_exact_quantiles_match_numpy(lopsided):
    quantiles = {"low": 0.0, "some": 0.137, "half": 0.5, "high": 1.0}
    groups = lopsided.toPandas().groupby("group")["value"]
    expected = [
        (group, *np.quantile(values, list(quantiles.values())))
        for group, values in groups
    ]
    actual = collect_sorted_tuples(
        ranking.exact_quantiles(lopsided, "value", quantiles, ["group"])
    )
    assert np.allclose(actual, expected)


def test_rank_descending_matches_sql_rank(lopsided):
    rank = F.rank().over(Window.orderBy(F.desc("value"))).cast("long")
    ranked = ranking.rank_descending(lopsided, "value", "rank")
    assert_same_rows(ranked, lopsided.withColumn("rank", rank))


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(7, True), (6, False)])
def test_broadcast_if_small_respects_row_limit(spark, plan_of, max_rows, is_broadcast):
    df = spark.range(100).selectExpr("id % 7 AS group")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = df.join(
            broadcast_if_small(df.groupBy("group").count(), max_rows), "group"
        )
        plan = plan_of(joined)
    assert ("BroadcastHashJoin" in plan) == is_broadcast
    assert "HashAggregate" not in plan and joined.count() == 100


def test_lookup_fills_defaults_and_never_matches_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    rates = spark.createDataFrame([("a", 1), (None, 2)], "k string, rate int")
    actual = relational.lookup(df, rates, "k", defaults={"rate": 9})
    assert collect_sorted_tuples(actual) == [(None, 9), ("a", 1), ("a", 1), ("b", 9)]


def test_reconcile_keeps_keys_from_both_sides(spark):
    left = spark.createDataFrame([(1, 5), (1, None), (2, 1)], "k int, a int")
    right = spark.createDataFrame([(2, 7), (3, 8), (3, 8)], "k int, b int")
    assert collect_sorted_tuples(relational.reconcile([left, right], ["k"])) == [
        (1, 5, 0),
        (2, 1, 7),
        (3, 0, 16),
    ]


def test_share_of_total_is_computed_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 0)], "k string, v int")
    shares = relational.with_share_of_total(df, "v", ["k"])
    assert collect_sorted_tuples(shares) == [
        ("a", 1, 0.25),
        ("a", 3, 0.75),
        ("b", 0, None),
    ]


def test_filter_channels_always_drops_null_channels(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,)], "channel string")
    assert collect_sorted_tuples(relational.filter_channels(df, include=["A"])) == [
        ("A",)
    ]
    assert collect_sorted_tuples(relational.filter_channels(df, exclude=["A"])) == [
        ("a",)
    ]
    assert collect_sorted_tuples(relational.filter_channels(df)) == [("A",), ("a",)]


def test_adstock_carries_over_missing_days(spark):
    daily = spark.createDataFrame(
        [
            ("A", 20171230, 100.0, 0.5),
            ("A", 20180102, 50.0, 0.5),
            ("B", 20171231, 8.0, 1.0),
        ],
        "channel string, date_id int, x double, decay double",
    )
    filled = timeseries.fill_days(daily, ["channel"], ["x"])
    adstock_df = timeseries.with_adstock(filled, ["channel"], "x", "decay")
    actual = collect_sorted_tuples(adstock_df, "channel", "date_id", "ad_stock")
    assert [adstock for *_, adstock in actual] == [100, 50, 25, 37.5, 8]


@pytest.mark.parametrize("decay", [0.2, 0.99, 1.0])
def test_adstock_matches_pandas_over_decades(spark, decay):
    daily = spark.range(12_000).select(
        shift_date_id(F.lit(19900101), F.col("id").cast("int")).alias("date_id"),
        (F.abs(F.xxhash64("id") % 1000) / 7).alias("x"),
        F.lit(decay).alias("decay"),
    )
    actual = (
        timeseries.with_adstock(daily, [], "x", "decay")
        .toPandas()
        .sort_values("date_id")
    )
    expected = actual["x"].ewm(alpha=max(0.001, 1 - decay), adjust=False).mean()
    pd.testing.assert_series_equal(
        actual["ad_stock"], expected, check_names=False, rtol=1e-10
    )


def test_describe_includes_single_value_null_and_empty_columns(spark):
    df = spark.createDataFrame([(3, None)], "one int, none double")
    assert collect_sorted_tuples(
        profiling.describe(df, spark.createDataFrame([], "empty int"))
    ) == [
        ("empty", 0, *[None] * 7),
        ("none", 0, *[None] * 7),
        ("one", 1, 3, None, 3, 3, 3, 3, 3),
    ]


def test_distinct_values_and_preview(spark):
    first, second = spark.range(3), spark.range(2, 30)
    assert collect_sorted_tuples(
        profiling.get_distinct_values("id", first, second)
    ) == [(n,) for n in range(30)]
    assert collect_sorted_tuples(
        profiling.preview(second.repartition(4), ["id"], 2)
    ) == [(2,), (3,)]
