"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_MONEY = DecimalType(18, 2)
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_orders": _schema(
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        order_purchase_timestamp=_TIMESTAMP,
        order_approved_at=_TIMESTAMP,
        order_delivered_customer_date=_TIMESTAMP,
        order_estimated_delivery_date=_TIMESTAMP,
    ),
    "raw_order_items": _schema(
        order_id=_STRING,
        order_item_id=_INT,
        product_id=_STRING,
        seller_id=_STRING,
        price=_MONEY,
        freight_value=_MONEY,
    ),
    "raw_customers": _schema(
        customer_id=_STRING,
        customer_unique_id=_STRING,
        customer_zip_code_prefix=_STRING,
        customer_state=_STRING,
        customer_city=_STRING,
    ),
    "raw_sellers": _schema(
        seller_id=_STRING,
        seller_zip_code_prefix=_STRING,
        seller_state=_STRING,
        seller_city=_STRING,
    ),
    "raw_products": _schema(
        product_id=_STRING,
        product_category_name=_STRING,
        product_weight_g=_DOUBLE,
        product_length_cm=_DOUBLE,
        product_height_cm=_DOUBLE,
        product_width_cm=_DOUBLE,
    ),
    "raw_category_translation": _schema(
        product_category_name=_STRING, product_category_name_english=_STRING
    ),
    "raw_payments": _schema(
        order_id=_STRING,
        payment_sequential=_INT,
        payment_type=_STRING,
        payment_installments=_INT,
        payment_value=_MONEY,
    ),
    "raw_reviews": _schema(
        review_id=_STRING,
        order_id=_STRING,
        review_score=_INT,
        review_comment_title=_STRING,
        review_comment_message=_STRING,
        review_creation_date=_TIMESTAMP,
    ),
    "media_feed": _schema(
        campaign_id=_LONG,
        date_id=_INT,
        channel=_STRING,
        daily_budget=_MONEY,
        spend=_MONEY,
        clicks=_LONG,
        reported_at=_TIMESTAMP,
    ),
    "order_ledger": _schema(
        entry_id=_LONG,
        order_id=_STRING,
        order_item_id=_INT,
        date_id=_INT,
        marketing_channel=_STRING,
        price=_MONEY,
        acquisition_cost=_MONEY,
        booked_at=_TIMESTAMP,
    ),
    "channel_params": _schema(
        channel=_STRING,
        cpm=_MONEY,
        cpc=_MONEY,
        base_ctr=_DOUBLE,
        saturation_cap=_DOUBLE,
        adstock_decay=_DOUBLE,
        is_organic=_BOOLEAN,
    ),
    "review_lexicon": _schema(
        term=_STRING,
        valence=_DOUBLE,
        is_negator=_BOOLEAN,
        is_stop_word=_BOOLEAN,
        theme=_STRING,
    ),
    "market_spend": _schema(
        market_id=_LONG, date_id=_INT, channel=_STRING, spend=_MONEY
    ),
    "market_orders": _schema(market_id=_LONG, date_id=_INT, order_count=_LONG),
}

# Geolocation data is only available as a CSV export.
EXPORT_SCHEMAS = {
    **SCHEMAS,
    "raw_geolocation": _schema(
        geolocation_zip_code_prefix=_STRING,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_STRING,
        geolocation_state=_STRING,
    ),
}

MARKETING_FACT_SCHEMA = _schema(
    date_id=_INT,
    channel=_STRING,
    spend=_MONEY,
    impressions=_LONG,
    clicks=_LONG,
    effective_ctr=_DOUBLE,
    ad_stock=_DOUBLE,
)
