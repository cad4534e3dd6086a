"""Data profiling: frequencies, completeness, summary statistics and product flags."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import clamp, zero_if_null, safe_divide
from marketlens.functions.money import money_sum
from marketlens.functions.text import is_blank
from marketlens.labels import UNKNOWN
from marketlens.operators.ranking import exact_quantiles
from marketlens.operators.relational import with_share_of_total, union_by_name
from marketlens.operators.warehouse import SIZE_COLUMNS, WEIGHT_COLUMN

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(
    df: DataFrame,
    column: str,
    name: str = "row_count",
    keep_null: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return each value's count and `share` of the counted rows, plus any `extra` aggregates."""
    filtered_df = df if keep_null else df.filter(F.col(column).isNotNull())
    return with_share_of_total(
        filtered_df.groupBy(column).agg(F.count("*").alias(name), *extra), name
    )


def compute_payment_mix(payments: DataFrame) -> DataFrame:
    """Compute payment count, share and total value per payment type, excluding null types."""
    total_value = money_sum("payment_value").alias("total_value")
    mix = value_counts(
        payments, "payment_type", "payment_count", keep_null=False, extra=[total_value]
    )
    return mix.select("payment_type", "payment_count", "share", "total_value")


def get_top_values(
    df: DataFrame, column: str, limit: int = 10, name: str = "row_count"
) -> DataFrame:
    """Return the most frequent values, numbered by `position`, breaking ties by ascending value."""
    order_by = [F.desc(name), F.asc(column)]
    top_values = (
        df.groupBy(column).agg(F.count("*").alias(name)).orderBy(*order_by).limit(limit)
    )
    return top_values.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), column, name
    )


def get_distinct_values(column: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct values of `column` across all the DataFrames."""
    return union_by_name(df.select(column) for df in dfs).distinct()


def preview(df: DataFrame, keys: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first `limit` rows, sorted by key so that the preview is deterministic."""
    return df.orderBy(*keys).limit(limit)


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count null, blank and 'Unknown' values in a single scan, returning one row per column."""

    def build_column_stats(name: str, dtype: str) -> Column:
        text = F.col(name) if dtype == "string" else F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_if(F.btrim(text, F.lit(" \t\r\n")) == "").alias("blank_count"),
            F.count_if(text == UNKNOWN).alias("unknown_count"),
            safe_divide(F.count(name), F.count("*")).alias("filled_share"),
        )

    column_stats = F.array(
        *(build_column_stats(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def profile_table_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        profile_completeness(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def describe(*dfs: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    unpivoted_df = union_by_name(
        df.select(*(F.col(name).cast("double") for name in df.columns)).unpivot(
            [], df.columns, "column_name", "value"
        )
        for df in dfs
    )
    # Add a null placeholder per column so that columns of empty tables still appear in the result.
    column_names = F.lit([name for df in dfs for name in df.columns])
    placeholders = unpivoted_df.sparkSession.tvf.explode(column_names).toDF(
        "column_name"
    )
    summary_stats = (
        union_by_name([unpivoted_df, placeholders])
        .groupBy("column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = exact_quantiles(unpivoted_df, "value", QUARTILES, by=["column_name"])
    return summary_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def compute_histogram(
    df: DataFrame, column: str, low: float, high: float, bins: int
) -> DataFrame:
    """Count rows per non-empty equal-width bin, clamping out-of-range values to the outer bins."""
    bin_width = (high - low) / bins
    bin_idx = clamp(F.floor((F.col(column) - low) / bin_width), 0, bins - 1).cast("int")
    counts = df.groupBy(bin_idx.alias("bin")).agg(F.count(column).alias("row_count"))
    return counts.filter(F.col("row_count") > 0).select(
        "bin",
        (low + F.col("bin") * bin_width).alias("bin_start"),
        (low + (F.col("bin") + 1) * bin_width).alias("bin_end"),
        "row_count",
        safe_divide("row_count", F.sum("row_count").over(Window.partitionBy())).alias(
            "share"
        ),
    )


def has_bad_category() -> Column:
    category = F.col("category")
    return category.isNull() | is_blank(category) | (category == UNKNOWN)


def is_incomplete(
    measurement_cols: Sequence[str] = (WEIGHT_COLUMN, *SIZE_COLUMNS)
) -> Column:
    """Return whether any measurement is null or 0."""
    return reduce(or_, (zero_if_null(name) == 0 for name in measurement_cols))


def is_bulky(keyword: str = "furniture", min_weight_g: float = 5000) -> Column:
    """Return whether a product is heavy furniture, which incurs a carrier surcharge."""
    bulky = F.lower("category").contains(keyword.lower()) & (
        F.col(WEIGHT_COLUMN) > min_weight_g
    )
    return F.coalesce(bulky, F.lit(False))


def compute_product_flags(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        "category",
        has_bad_category().alias("bad_category"),
        is_incomplete().alias("incomplete"),
        is_bulky().alias("is_bulky"),
    )
