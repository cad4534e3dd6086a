"""DuckDB SQL fragments shared by the reference queries."""


def date_id(timestamp: str) -> str:
    return f"CAST(strftime({timestamp}, '%Y%m%d') AS INTEGER)"


def to_date(date_key: str) -> str:
    return f"CAST(strptime(CAST({date_key} AS VARCHAR), '%Y%m%d') AS DATE)"


def days(start_date: str, end_date: str) -> str:
    """Build a SELECT expression yielding each date from `start_date` to `end_date`, inclusive."""
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY)) AS DATE)"


def money(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DECIMAL(18, 2))"


def money_sum(amount: str) -> str:
    return money(f"coalesce(sum({amount}), 0)")


def bigint_sum(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def to_scaled_int(amount: str, factor: int = 100) -> str:
    """Scale a decimal by `factor` and cast it to an integer (cents by default)."""
    return f"CAST(({amount}) * {factor} AS HUGEINT)"


def money_from_cents_fraction(numerator: str, denominator: str) -> str:
    """Convert an integer ratio in cents to a monetary amount, rounding half away from zero."""
    abs_cents = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return money(
        f"CAST(sign({numerator}) * sign({denominator}) * ({abs_cents}) AS BIGINT) * 0.01"
    )


def media_season(date: str) -> str:
    return f"""(
        CASE WHEN month({date}) = 11 AND day({date}) BETWEEN 20 AND 28 THEN 3.5
             WHEN month({date}) = 12 AND day({date}) <= 15 THEN 1.8
             WHEN month({date}) = 1 THEN 0.8
             WHEN month({date}) = 2 AND day({date}) BETWEEN 5 AND 12 THEN 1.3
             WHEN month({date}) = 5 AND day({date}) <= 10 THEN 1.4
             ELSE 1.0 END
        * CASE WHEN isodow({date}) >= 6 THEN 0.9 ELSE 1.0 END)"""


def _elapsed_days(timestamp: str) -> str:
    micros = f"epoch_us({timestamp}) - epoch_us(order_purchase_timestamp)"
    return f"coalesce(floor(({micros}) / 86400000000), 0)"


ORDERS = f"""(
SELECT *, {date_id("order_purchase_timestamp")} AS date_id,
       order_status = 'delivered'
       AND {_elapsed_days("order_delivered_customer_date")}
           > {_elapsed_days("order_estimated_delivery_date")} + 2 AS is_late
FROM raw_orders)"""

SOLD_ORDERS = (
    f"(SELECT * FROM {ORDERS} WHERE order_id IN (SELECT order_id FROM raw_order_items))"
)

SOLD_ITEMS = f"(SELECT * FROM raw_order_items JOIN {ORDERS} USING (order_id))"

PRODUCTS = """(
SELECT product_id,
       coalesce(product_category_name_english, product_category_name, 'Unknown') AS category,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name))"""

CHANNEL_DAYS = f"""(
SELECT date_id, channel, {money_sum("spend")} AS spend, {bigint_sum("clicks")} AS clicks
FROM media_feed GROUP BY date_id, channel)"""

TRACKED_CHANNELS = """(
SELECT order_id, arg_max(marketing_channel, entry_id) AS marketing_channel,
       arg_min(marketing_channel, entry_id) AS first_channel
FROM order_ledger WHERE marketing_channel IS NOT NULL GROUP BY order_id)"""
