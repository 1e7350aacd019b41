"""Declared schemas of the marketplace tables. Every column is nullable."""

from pyspark.sql.types import (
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

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine tables of a marketplace export.
CORE_SCHEMAS = {
    "market_orders": _schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
    "customers": _schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_city=STRING,
        customer_state=STRING,
    ),
    "order_items": _schema(
        order_id=STRING,
        order_item_id=INT,
        product_id=STRING,
        seller_id=STRING,
        price=MONEY,
        freight_value=MONEY,
    ),
    # The "lenght" misspelling matches the column names in the source export.
    "products": _schema(
        product_id=STRING,
        product_category_name=STRING,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "sellers": _schema(
        seller_id=STRING,
        seller_city=STRING,
        seller_state=STRING,
    ),
    "order_payments": _schema(
        order_id=STRING,
        payment_sequential=INT,
        payment_type=STRING,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "order_reviews": _schema(
        review_id=STRING,
        order_id=STRING,
        review_score=INT,
        review_comment_title=STRING,
        review_comment_message=STRING,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    "geolocations": _schema(
        geolocation_zip_code_prefix=STRING,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=STRING,
        geolocation_state=STRING,
    ),
    "category_translation": _schema(
        product_category_name=STRING,
        product_category_name_english=STRING,
    ),
}

CORE_TABLES = tuple(CORE_SCHEMAS)

ORDER_COLUMNS = tuple(CORE_SCHEMAS["market_orders"].names)

SCHEMAS = {
    **CORE_SCHEMAS,
    # Order change records, each containing the full updated row.
    "order_updates": StructType(
        _schema(update_id=BIGINT, changed_at=TIMESTAMP, received_at=TIMESTAMP).fields
        + CORE_SCHEMAS["market_orders"].fields
    ),
    # Landing table for raw CSV files, one record per row; record 0 of each file is the header.
    "csv_records": _schema(
        record_id=BIGINT,
        table_name=STRING,
        file_name=STRING,
        record_no=BIGINT,
        record_text=STRING,
    ),
}

REJECTED_SCHEMA = _schema(
    table_name=STRING,
    file_name=STRING,
    record_no=BIGINT,
    record_text=STRING,
    reason=STRING,
)
