"""Product dimension imputation: medians for sizes, then random forests for weight and category."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sampling import keyed_hash
from marketlens.labels import UNKNOWN
from marketlens.operators.forests import (
    VOLUME_COLUMN,
    Predictor,
    fit_category_model,
    fit_weight_model,
)
from marketlens.operators.ranking import exact_quantiles
from marketlens.operators.relational import reconcile, union_by_name
from marketlens.operators.warehouse import SIZE_COLUMNS, WEIGHT_COLUMN
from marketlens.session import broadcast_if_small, map_concurrently, materialize

FitFunction = Callable[[DataFrame, int], Predictor]


def impute_medians(
    rows: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Fill nulls with the exact group median, then with the median of the group-imputed column.

    Zeros and negatives are treated as valid values. An all-null column stays null.
    """
    group_cols = [by] if by else []
    unpivoted = rows.unpivot(group_cols, list(columns), "measure", "value")
    counts = materialize(unpivoted.groupBy(*group_cols, "measure", "value").count())
    if by:
        group_medians = broadcast_if_small(
            _compute_medians(counts.filter(F.col(by).isNotNull()), [by, "measure"])
        )
        counts = counts.join(group_medians, [by, "measure"], "left").withColumn(
            "value", F.coalesce("value", "median")
        )
        for name in columns:
            column_medians = group_medians.filter(F.col("measure") == name).select(
                by, "median"
            )
            imputed = rows.join(column_medians, by, "left").withColumn(
                name, F.coalesce(name, "median")
            )
            rows = imputed.select(*rows.columns)
    global_medians = {
        row.measure: row.median
        for row in _compute_medians(counts, ["measure"]).collect()
    }
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(global_medians[name])) for name in global_medians}
    )


def impute_sizes(products: DataFrame) -> DataFrame:
    """Impute the three sizes by category; add volume and the original null count, `filled_sizes`."""
    null_count = reduce(
        add, (F.col(name).isNull().cast("int") for name in SIZE_COLUMNS)
    )
    imputed = impute_medians(
        products.withColumn("filled_sizes", null_count), SIZE_COLUMNS, by="category"
    )
    volume = reduce(mul, map(F.col, SIZE_COLUMNS))
    return imputed.select(
        *products.columns, volume.alias(VOLUME_COLUMN), "filled_sizes"
    )


def is_weight_missing() -> Column:
    return F.col(WEIGHT_COLUMN).isNull() | (F.col(WEIGHT_COLUMN) <= 0)


def is_category_missing() -> Column:
    return F.col("category") == UNKNOWN


def impute_products(products: DataFrame, seed: int = 42) -> DataFrame:
    """Impute sizes, then predict missing weights, then predict 'Unknown' categories."""
    flags = {
        "weight_imputed": is_weight_missing(),
        "category_imputed": is_category_missing(),
    }
    with_sizes = materialize(
        impute_sizes(products).drop("filled_sizes").withColumns(flags)
    )
    with_weights = _predict_missing(
        with_sizes, WEIGHT_COLUMN, "weight_imputed", fit_weight_model, seed
    )
    return _predict_missing(
        with_weights, "category", "category_imputed", fit_category_model, seed
    )


def compute_category_coverage(known: DataFrame, missing: DataFrame) -> DataFrame:
    """Count training products and products to predict per category, flagging unseen categories."""
    counts = [
        known.select("category", F.lit(1).cast("long").alias("known_products")),
        missing.select("category", F.lit(1).cast("long").alias("products_to_predict")),
    ]
    return reconcile(counts, ["category"]).withColumn(
        "is_unseen", F.col("known_products") == 0
    )


def cross_val_predict(
    products: DataFrame, fit: FitFunction, name: str, num_folds: int = 2, seed: int = 42
) -> DataFrame:
    """Add each product's `fold` and its out-of-fold prediction."""
    fold = F.pmod(keyed_hash(seed, "fold", "product_id"), F.lit(num_folds)).cast("int")
    with_folds = materialize(products.withColumn("fold", fold))

    def predict_fold(fold_idx: int) -> DataFrame:
        predict = fit(with_folds.filter(F.col("fold") != fold_idx), seed)
        return predict(with_folds.filter(F.col("fold") == fold_idx), name)

    return union_by_name(
        map_concurrently(products.sparkSession, predict_fold, range(num_folds))
    )


def _compute_medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return exact_quantiles(counts, "value", {"median": 0.5}, by, weight="count")


def _predict_missing(
    rows: DataFrame, target_col: str, flag_col: str, fit: FitFunction, seed: int
) -> DataFrame:
    """Train on unflagged rows and impute flagged ones; return `rows` as is if either is empty."""
    known = rows.filter(~F.col(flag_col))
    missing = rows.filter(flag_col)
    if missing.isEmpty() or known.isEmpty():
        return rows
    return known.unionByName(materialize(fit(known, seed)(missing, target_col)))
