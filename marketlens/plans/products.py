"""Queries that detect and impute missing values in the product dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import enrichment
from marketlens.operators import forests, imputation, profiling
from marketlens.operators.warehouse import WEIGHT_COLUMN
from marketlens.plans.inputs import InputTables, open_store


def product_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products that have an invalid category, lack a measurement, or are bulky to ship."""
    return profiling.compute_product_flags(InputTables(spark, data_dir).products)


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a null or zero weight or size."""
    return InputTables(spark, data_dir).products.filter(profiling.is_incomplete())


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by product count."""
    return profiling.get_top_values(
        InputTables(spark, data_dir).products, "category", name="product_count"
    )


def impute_dimension_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sizes with category medians, then global medians, and compute volume."""
    return imputation.impute_sizes(InputTables(spark, data_dir).products).drop(
        WEIGHT_COLUMN
    )


def enrich_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return products with imputed sizes and predicted weights and categories."""
    store = open_store(spark, store_dir)
    return enrichment.enrich_products(store, InputTables(spark, data_dir).products)


def weight_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weight model training and prediction rows per category, and flag unseen categories."""
    products = InputTables(spark, data_dir).products
    is_weight_missing = imputation.is_weight_missing()
    return imputation.compute_category_coverage(
        products.filter(~is_weight_missing), products.filter(is_weight_missing)
    )


def weight_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known product weight with its out-of-fold prediction."""
    prediction_column = "predicted_weight_g"
    labeled_products = _get_products_with_weight(InputTables(spark, data_dir))
    return imputation.cross_val_predict(
        labeled_products, forests.fit_weight_model, prediction_column
    ).select(
        "product_id",
        "category",
        forests.VOLUME_COLUMN,
        F.col(WEIGHT_COLUMN).alias("actual_weight_g"),
        "fold",
        prediction_column,
    )


def category_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold category predictions for products with a known category and weight."""
    prediction_column = "predicted_category"
    labeled_products = _get_products_with_weight(InputTables(spark, data_dir)).filter(
        ~imputation.is_category_missing()
    )
    return imputation.cross_val_predict(
        labeled_products, forests.fit_category_model, prediction_column
    ).select(
        "product_id",
        "category",
        WEIGHT_COLUMN,
        forests.VOLUME_COLUMN,
        "fold",
        prediction_column,
    )


def _get_products_with_weight(data: InputTables) -> DataFrame:
    return imputation.impute_sizes(data.products).filter(
        ~imputation.is_weight_missing()
    )
