"""Tests for column expressions against plain Python reference implementations."""

import math
import random
import zlib
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions import checksums, dates, sampling
from marketlens.functions.arrays import count_below, scan
from marketlens.functions.columns import clamp, first_match, safe_divide
from marketlens.functions.money import round_money, rounded_quotient
from marketlens.functions.statistics import normal_quantile
from marketlens.functions.text import (
    is_blank,
    matches_keywords,
    replace_newlines,
    tokenize,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *columns):
        df = spark.createDataFrame(list(zip(*columns)), schema)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_checksums_match_zlib(evaluate):
    texts = ["", "a", "s1", "vendedor-é", "😀\x00\x7f\x80", "ÿ" * 6000]
    assert evaluate(checksums.adler32("t"), "t string", texts) == [
        zlib.adler32(text.encode()) for text in texts
    ]
    assert evaluate(checksums.crc32("t"), "t string", texts) == [
        zlib.crc32(text.encode()) for text in texts
    ]


def test_draws_are_uniform_and_uncorrelated_across_streams_and_seeds(spark):
    draws = spark.range(100_000).select(
        sampling.keyed_uniform(1, "one", "id").alias("a"),
        sampling.keyed_uniform(1, "other", "id").alias("b"),
        sampling.keyed_uniform(2, "one", "id").alias("c"),
    )
    minimum, maximum, mean, variance, *correlations = draws.agg(
        F.min("a"),
        F.max("a"),
        F.avg("a"),
        F.var_pop("a"),
        F.corr("a", "b"),
        F.corr("a", "c"),
    ).first()
    assert 0 <= minimum and maximum < 1
    assert (mean, variance) == pytest.approx((1 / 2, 1 / 12), abs=0.004)
    assert correlations == pytest.approx([0, 0], abs=0.015)


def test_sample_without_replacement_handles_boundary_sample_sizes(evaluate):
    sampled_counts = sampling.sample_without_replacement(
        F.lit([3, 0, 4]), "n", F.lit(-1).cast("long")
    )
    assert evaluate(sampled_counts, "n int", [0, 7, 99]) == [
        [0, 0, 0],
        [3, 0, 4],
        [3, 0, 4],
    ]


@pytest.mark.parametrize("scale", [1, 10**10])
def test_sample_without_replacement_is_hypergeometric_at_any_scale(spark, scale):
    group_sizes = [15 * scale, 25 * scale]
    sample_size = 30 * scale
    total = 40 * scale
    sample_expr = sampling.sample_without_replacement(
        F.lit(group_sizes), F.lit(sample_size), F.xxhash64("id")
    )
    counts = np.array(
        [row[0] for row in spark.range(4000).select(sample_expr).collect()]
    )
    expected_std = math.sqrt(
        sample_size * (15 / 40) * (25 / 40) * (total - sample_size) / (total - 1)
    )
    assert (counts.sum(axis=1) == sample_size).all() and (counts <= group_sizes).all()
    assert counts[:, 0].mean() == pytest.approx(
        sample_size * 15 / 40, abs=0.1 * expected_std
    )
    assert counts[:, 0].std() == pytest.approx(expected_std, rel=0.05)


def test_rounded_quotient_is_exact_at_and_near_half_cents(evaluate):
    rng = random.Random(1)
    pairs = [
        ("0.01", "2"),
        ("-0.01", "2"),
        ("0.01", "-2"),
        ("4999999999999.99", "1e15"),
    ]
    pairs += [
        (rng.randint(-999, 999) / 100, rng.choice([-8, 3, 4, 7])) for _ in range(200)
    ]
    numerators, denominators = (
        [Decimal(str(v)) for v in operands] for operands in zip(*pairs)
    )

    def compute_expected(numerator, denominator):
        cents = Fraction(numerator) / Fraction(denominator) * 100
        return (
            Decimal(math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1))
            / 100
        )

    schema = "n decimal(18,2), d decimal(18,2)"
    actual = evaluate(rounded_quotient("n", "d"), schema, numerators, denominators)
    assert actual == list(map(compute_expected, numerators, denominators))
    assert evaluate(rounded_quotient("n", "d"), schema, [Decimal(1)], [Decimal(0)]) == [
        None
    ]


def test_round_money_rounds_half_away_from_zero(evaluate):
    amounts = map(Decimal, ["0.005", "-0.005", "0.0049", "2.675"])
    assert evaluate(round_money("a"), "a decimal(9,4)", amounts) == [
        Decimal(amount) for amount in ("0.01", "-0.01", "0.00", "2.68")
    ]


def test_elapsed_days_round_down_like_timedelta(evaluate):
    start = datetime(2017, 10, 14, 0, 30)
    deltas = [
        timedelta(days, 0, micros)
        for days in (-2, -1, 0, 1, 3)
        for micros in (-1, 0, 1)
    ]
    ends = [start + delta for delta in deltas] + [None]
    schema = "a timestamp_ntz, b timestamp_ntz"
    actual = evaluate(dates.elapsed_days("a", "b"), schema, [start] * len(ends), ends)
    assert actual == [delta.days for delta in deltas] + [0]


def test_date_id_functions_handle_month_and_year_boundaries(evaluate):
    date_ids = [20160228, 20171230, 20171013]
    assert evaluate(dates.shift_date_id("k", 2), "k int", date_ids) == [
        20160301,
        20180101,
        20171015,
    ]
    assert evaluate(dates.month_start_id("k"), "k int", date_ids) == [
        20160201,
        20171201,
        20171001,
    ]


def test_period_lists_date_ids_and_interpolates_linearly(evaluate):
    period = dates.Period(date(2017, 12, 31), date(2018, 1, 2))
    date_ids = [20171231, 20180101, 20180102]
    numerator, denominator = period.ramp("k", 1, 3)
    assert evaluate(period.date_ids(), "k int", [0]) == [date_ids]
    assert evaluate(numerator / denominator, "k int", date_ids) == [1, 2, 3]
    with pytest.raises(ValueError, match="before its start"):
        dates.Period(period.end, period.start)


def test_normal_quantile_matches_standard_library(evaluate):
    probabilities = [1e-300, 1e-12, 1e-7, 0.01, 0.075, 0.3, 0.5, 0.9, 0.999, 1 - 1e-15]
    actual = evaluate(
        normal_quantile("p"), "p double", [*probabilities, 0.0, 1.0, None]
    )
    assert actual[:-3] == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14
    )
    assert actual[-3:] == [-math.inf, math.inf, None]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 100])
def test_count_below_matches_bisect(evaluate, size):
    constants = [float(i // 3) for i in range(size)]
    values = [i / 2 for i in range(-1, 70)]
    for inclusive, bisect_fn in ((False, bisect_left), (True, bisect_right)):
        actual = evaluate(
            count_below(constants, "double", "v", inclusive), "v double", values
        )
        assert actual == [bisect_fn(constants, value) for value in values]


def test_scan_matches_itertools_accumulate(evaluate):
    arrays = [list(range(size)) for size in (0, 1, 63, 64, 65, 128, 1000)]
    running_totals = scan("a", F.lit(0), lambda acc, x: acc + x)
    assert evaluate(running_totals, "a array<int>", arrays) == [
        list(accumulate(a)) for a in arrays
    ]


def test_text_functions(evaluate):
    texts = ["Não,\r\nÓTIMO_2 é", "\N{NO-BREAK SPACE}\t", None]
    assert evaluate(tokenize("t"), "t string", texts) == [
        ["não", "ótimo_2", "é"],
        [],
        None,
    ]
    assert evaluate(tokenize("t", 2), "t string", texts)[0] == ["não", "ótimo_2"]
    assert evaluate(is_blank("t"), "t string", texts) == [False, True, None]
    assert evaluate(replace_newlines("t"), "t string", texts)[0] == "Não,\r ÓTIMO_2 é"
    assert evaluate(matches_keywords(tokenize("t"), ["é"]), "t string", texts) == [
        True,
        False,
        False,
    ]


def test_column_helpers_handle_nulls(evaluate):
    values = [-1, 0, 9, None]
    rules = [(F.col("v") > 0, "positive"), (F.col("v") >= 0, "zero")]
    assert evaluate(clamp("v", 0, 5), "v int", values) == [0, 0, 5, None]
    assert evaluate(safe_divide(F.lit(9), "v"), "v int", values) == [-9, None, 1, None]
    assert evaluate(first_match(rules, "-"), "v int", values) == [
        "-",
        "zero",
        "positive",
        "-",
    ]
