"""Column names and schemas for the shop's raw and cleaned tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Orders belong to an account; analyses count people, who may own several accounts.
ACCOUNT_ID = "customer_id"
PERSON_ID = "customer_unique_id"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
SEGMENT = "rfm_segment"

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"

SHOP_TABLES = ("customers", "orders", "order_items", "products")
EXPORTED_TABLES = (*SHOP_TABLES, "product_category")

TABLE_KEYS = {
    "customers": (ACCOUNT_ID,),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
}

# Maps misspelled column names in the products export to their corrected names.
COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _timestamps_as_strings(schema: StructType) -> dict[str, DataType]:
    return {
        field.name: TEXT if field.dataType == TIME else field.dataType
        for field in schema
    }


# The logical type of each exported column, under its source column name.
TYPED_SCHEMAS = {
    "customers": _table(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "orders": _table(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": _table(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=NUMBER,
        freight_value=NUMBER,
    ),
    "products": _table(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=NUMBER,
        product_description_lenght=NUMBER,
        product_photos_qty=NUMBER,
        product_weight_g=NUMBER,
        product_length_cm=NUMBER,
        product_height_cm=NUMBER,
        product_width_cm=NUMBER,
    ),
}

# Schemas used to validate exports. The approval timestamp is excluded because no analysis relies on it.
DECLARED_SCHEMAS = {
    table: StructType([field for field in schema if field.name != "order_approved_at"])
    for table, schema in TYPED_SCHEMAS.items()
}

# Schemas of the stored tables, after cleaning.
CLEAN_SCHEMAS = {
    table: _table(
        **{
            COLUMN_RENAMES.get(field.name, field.name): field.dataType
            for field in schema
        }
    )
    for table, schema in TYPED_SCHEMAS.items()
}

# Schemas of the raw exports, with timestamps as unparsed strings.
RAW_SCHEMAS = {
    table: _table(**_timestamps_as_strings(schema))
    for table, schema in TYPED_SCHEMAS.items()
} | {
    "product_category": _table(
        product_category_name=TEXT, product_category_name_english=TEXT
    )
}

_FEED_TIMESTAMP_FIELDS = {"changed_at": TIME, "received_at": TIME}

# Incremental sources that follow the export: three change feeds, the file upload log and the campaign contact log.
FEED_SCHEMAS = {
    "order_changes": _table(
        change_id=INTEGER,
        change_type=TEXT,
        **_timestamps_as_strings(TYPED_SCHEMAS["orders"]),
        **_FEED_TIMESTAMP_FIELDS
    ),
    "order_item_changes": _table(
        change_id=INTEGER,
        change_type=TEXT,
        **_timestamps_as_strings(TYPED_SCHEMAS["order_items"]),
        **_FEED_TIMESTAMP_FIELDS
    ),
    "account_changes": _table(
        change_id=INTEGER,
        **_timestamps_as_strings(TYPED_SCHEMAS["customers"]),
        **_FEED_TIMESTAMP_FIELDS
    ),
    "csv_uploads": _table(
        upload_id=INTEGER,
        file_name=TEXT,
        target_table=TEXT,
        received_at=TIME,
        content=TEXT,
    ),
    "campaign_contacts": _table(
        contact_id=INTEGER,
        customer_unique_id=TEXT,
        campaign=TEXT,
        campaign_group=TEXT,
        contacted_at=TIME,
    ),
}

PRODUCT_MEASURES = tuple(
    field.name for field in CLEAN_SCHEMAS["products"] if field.dataType == NUMBER
)

# The columns that the six analyses read.
ANALYZED_COLUMNS = {
    "customers": (ACCOUNT_ID, PERSON_ID, "customer_state"),
    "orders": ("order_id", ACCOUNT_ID, "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "product_id", "price", "freight_value"),
    "products": ("product_id", CATEGORY),
}
