"""DuckDB SQL reference implementations of the product queries that do not train a model."""

from marketlens.plans.inputs_sql import PRODUCTS

_IS_INCOMPLETE = """
0 IN (coalesce(product_weight_g, 0), coalesce(product_length_cm, 0),
      coalesce(product_height_cm, 0), coalesce(product_width_cm, 0))
"""

PRODUCT_QUALITY_FLAGS = rf"""
SELECT product_id, category,
       regexp_full_match(category, '[\s\pZ]*') OR category = 'Unknown' AS bad_category,
       {_IS_INCOMPLETE} AS incomplete,
       coalesce(category ILIKE '%furniture%' AND product_weight_g > 5000, false) AS is_bulky
FROM {PRODUCTS}
"""

INCOMPLETE_PRODUCTS = f"SELECT * FROM {PRODUCTS} WHERE {_IS_INCOMPLETE}"

TOP_CATEGORIES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS position,
       category, count(*) AS product_count
FROM {PRODUCTS} GROUP BY category QUALIFY position <= 10
"""

MEDIAN_FILLED_SIZES = f"""
WITH by_category AS (
    SELECT product_id, category,
           coalesce(product_length_cm, median(product_length_cm) OVER kind) AS l,
           coalesce(product_height_cm, median(product_height_cm) OVER kind) AS h,
           coalesce(product_width_cm, median(product_width_cm) OVER kind) AS w,
           CAST(3 - list_count([product_length_cm, product_height_cm, product_width_cm])
                AS INTEGER) AS filled_sizes
    FROM {PRODUCTS} WINDOW kind AS (PARTITION BY category)
), overall AS (
    SELECT * REPLACE (coalesce(l, median(l) OVER ()) AS l, coalesce(h, median(h) OVER ()) AS h,
                      coalesce(w, median(w) OVER ()) AS w)
    FROM by_category
)
SELECT product_id, category, l AS product_length_cm, h AS product_height_cm, w AS product_width_cm,
       l * h * w AS volume_cm3, filled_sizes
FROM overall
"""

WEIGHT_MODEL_COVERAGE = f"""
SELECT category, count(*) FILTER (product_weight_g > 0) AS known_products,
       count(*) - known_products AS products_to_predict, known_products = 0 AS is_unseen
FROM {PRODUCTS} GROUP BY category
"""
