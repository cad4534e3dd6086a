"""Tests for product dimension imputation, with models evaluated on held-out products."""

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from marketlens.operators import forests, imputation
from marketlens.plans import products as plans
from marketlens.plans.products_sql import MEDIAN_FILLED_SIZES
from tests.support import assert_same_rows, collect_sorted_tuples, write_data_folder

PRODUCT_MEASUREMENTS = {
    "product_length_cm": 2,
    "product_height_cm": 3,
    "product_width_cm": 4,
}


def load_imputed_product_sizes(dataset):
    return dataset.sql(
        f"""
        SELECT sized.*, product_weight_g
        FROM ({MEDIAN_FILLED_SIZES}) sized JOIN raw_products USING (product_id)"""
    ).to_pandas()


def test_global_median_includes_values_imputed_by_category(spark):
    values = [
        ("a", 10.0),
        ("a", None),
        ("a", None),
        ("b", 40.0),
        ("b", 50.0),
        ("c", None),
    ]
    df = spark.createDataFrame(
        [(*row, None) for row in values], "k string, v double, no double"
    )
    imputed = imputation.impute_medians(df, ["v", "no"], by="k")
    assert (
        collect_sorted_tuples(imputed.where("k != 'b'"), "v", "no") == [(10, None)] * 4
    )
    assert collect_sorted_tuples(
        imputation.impute_medians(df, ["v"]).where("k = 'c'"), "v"
    ) == [(40,)]


def test_weight_model_beats_median_baseline_on_held_out_products(spark, sample):
    results = plans.weight_model_validation(spark, sample.folder).toPandas()
    actual = results.actual_weight_g
    predicted = results.predicted_weight_g
    expected = load_imputed_product_sizes(sample).query("product_weight_g > 0")
    assert sorted(results.product_id) == sorted(expected.product_id)
    assert results.fold.mean() == pytest.approx(0.5, abs=0.05)
    assert (predicted - actual).abs().mean() <= 0.5 * (
        actual.median() - actual
    ).abs().mean()
    assert (
        results.groupby(["fold", "category", "volume_cm3"])
        .predicted_weight_g.nunique()
        .max()
        == 1
    )
    for fold in (0, 1):
        train_weights = actual[results.fold != fold]
        assert (
            predicted[results.fold == fold]
            .between(train_weights.min(), train_weights.max())
            .all()
        )


def test_category_model_beats_majority_class_baseline_on_held_out_products(
    spark, sample
):
    results = plans.category_model_validation(spark, sample.folder).toPandas()
    expected = load_imputed_product_sizes(sample).query(
        "product_weight_g > 0 and category != 'Unknown'"
    )
    assert sorted(results.product_id) == sorted(expected.product_id)
    baseline_error_rate = (results.category != results.category.mode()[0]).mean()
    assert (
        results.predicted_category != results.category
    ).mean() <= 0.75 * baseline_error_rate
    for fold in (0, 1):
        train_categories = set(results.category[results.fold != fold])
        assert set(results.predicted_category[results.fold == fold]) <= train_categories


def test_enrichment_imputes_plausible_values_and_preserves_known_values(
    spark, store, large
):
    after = plans.enrich_products(spark, large.folder, store.root).toPandas()
    after = after.set_index("product_id").sort_index()
    before = load_imputed_product_sizes(large).set_index("product_id").sort_index()
    has_weight = before.product_weight_g > 0
    has_category = before.category != "Unknown"
    counts = after.category[~has_category].value_counts()
    top_categories = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[
        :10
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(store["most_predicted_categories"])
    ] == top_categories
    assert collect_sorted_tuples(store["products_still_unknown"]) == [(0,)]
    assert after.weight_imputed.equals(~has_weight) and after.category_imputed.equals(
        ~has_category
    )
    assert after.product_weight_g[has_weight].equals(
        before.product_weight_g[has_weight]
    )
    assert after.category[has_category].equals(before.category[has_category])
    size_columns = [*PRODUCT_MEASUREMENTS, "volume_cm3"]
    pd.testing.assert_frame_equal(after[size_columns], before[size_columns])

    observed = before[has_weight]
    assert after.product_weight_g.between(
        *observed.product_weight_g.agg(["min", "max"])
    ).all()
    density = (
        (observed.product_weight_g / observed.volume_cm3)
        .groupby(observed.category)
        .median()
    )
    weight_from_density = before.volume_cm3 * before.category.map(density)
    assert (after.product_weight_g / weight_from_density)[~has_weight].between(
        0.5, 2
    ).mean() >= 0.8

    features = ["product_weight_g", "volume_cm3"]
    by_category = after[has_category].groupby("category")[features]
    imputed = after[~has_category]
    lower, upper = (
        by_category.agg(stat).loc[imputed.category].to_numpy()
        for stat in ("min", "max")
    )
    in_range = (lower <= imputed[features]) & (imputed[features] <= upper)
    assert in_range.all(axis=1).mean() >= 0.8


def test_enrichment_does_not_depend_on_row_order(spark, sample, reshuffled_sample):
    original, reshuffled = (
        plans.enrich_products(spark, d.folder) for d in (sample, reshuffled_sample)
    )
    assert collect_sorted_tuples(original) == collect_sorted_tuples(reshuffled)


def test_enrichment_handles_edge_case_measurements(spark, awkward):
    enriched = plans.enrich_products(spark, awkward.folder).toPandas()
    assert enriched.product_weight_g.between(20, 9000).all()
    assert len(enriched) == 9 and "Unknown" not in set(enriched.category)


def test_enrichment_handles_few_distinct_product_sizes(spark, tmp_path):
    category_specs = {"pins": (10, 1), "books": (600, 90), "desks": (30_000, 9000)}
    products = [
        {
            **PRODUCT_MEASUREMENTS,
            "product_id": f"{category_name}-{i}",
            "product_length_cm": length,
            "product_weight_g": None if i == 0 else weight,
            "product_category_name": None if i == 1 else category_name,
        }
        for category_name, (weight, length) in category_specs.items()
        for i in range(200)
    ]
    enriched = plans.enrich_products(
        spark, write_data_folder(tmp_path, {"raw_products": products})
    )
    for product_id, category, weight in collect_sorted_tuples(
        enriched, *enriched.columns[:3]
    ):
        assert product_id.startswith(category)
        assert weight == pytest.approx(category_specs[category][0], rel=0.01)


def make_identical_products(spark, count, category, weight, volume):
    return spark.range(count).selectExpr(
        f"concat('{category}-', id) AS product_id",
        f"'{category}' AS category",
        f"double({weight}) AS product_weight_g",
        f"double({volume}) AS volume_cm3",
    )


def test_weight_model_is_accurate_for_dominant_product(spark, sample):
    sample_products = load_imputed_product_sizes(sample).query("product_weight_g > 0")
    dominant_df = make_identical_products(
        spark, 50_000, sample_products.category.mode()[0], 8_000, 1_000
    )
    train_df = spark.createDataFrame(sample_products[dominant_df.columns]).union(
        dominant_df
    )
    predicted = (
        forests.fit_weight_model(train_df)(dominant_df.limit(1), "guess").first().guess
    )
    assert predicted == pytest.approx(8_000, rel=0.02)


def test_category_model_separates_categories_with_similar_measurements(spark):
    train_df = make_identical_products(spark, 200, "cups", 1_060, 1_060)
    train_df = train_df.union(make_identical_products(spark, 200, "mugs", 1_140, 1_140))
    predicted = forests.fit_category_model(train_df)(train_df, "guess")
    assert predicted.where("guess = category").count() == 400


def test_forest_scores_once_per_feature_region_and_matches_per_product_scoring(
    spark, monkeypatch
):
    products = spark.range(20_000).selectExpr(
        "string(id) AS product_id",
        "string(pmod(hash(id), 3)) AS category",
        "double(id % 200) AS product_weight_g",
        "double(id div 200) AS volume_cm3",
    )
    non_finite = [
        make_identical_products(spark, 1, "0", value, 5) for value in ("'inf'", "'nan'")
    ]
    train_df = products.where("product_weight_g % 40 = 20 AND volume_cm3 % 4 = 2")
    products = products.union(non_finite[0]).union(non_finite[1].replace("0-0", "0-1"))
    transform_calls = []
    original_transform = PipelineModel.transform

    def spy_transform(forest, df):
        transform_calls.append((forest, df.count()))
        return original_transform(forest, df)

    monkeypatch.setattr(PipelineModel, "transform", spy_transform)
    predicted = forests.fit_category_model(train_df)(products, "guess")
    actual = dict(collect_sorted_tuples(predicted, "product_id", "guess"))
    [(forest, scored_row_count)] = transform_calls
    assert scored_row_count < 2_000

    log_weight = F.log1p("product_weight_g")
    log_volume = F.log1p("volume_cm3")
    features = array_to_vector(
        F.array(log_weight, log_volume, log_weight - log_volume)
    ).alias("features")
    product_votes = (
        original_transform(forest, products.select("product_id", features))
        .drop("features")
        .collect()
    )
    assert actual == {
        key: str(sum(v.toArray() for v in votes).argmax())
        for key, *votes in product_votes
    }


@pytest.mark.parametrize(
    "known", [{"product_category_name": "a", "product_weight_g": 5}, {}]
)
def test_enrichment_skips_training_when_all_or_no_labels_are_missing(
    spark, tmp_path, monkeypatch, known
):
    monkeypatch.setattr(imputation, "fit_weight_model", pytest.fail)
    monkeypatch.setattr(imputation, "fit_category_model", pytest.fail)
    folder = write_data_folder(
        tmp_path, {"raw_products": [{**PRODUCT_MEASUREMENTS, **known}]}
    )
    products = plans.InputTables(spark, folder).products
    assert_same_rows(
        plans.enrich_products(spark, folder).select(products.columns), products
    )
