"""Column lists and schemas of the warehouse layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns of an order line, in feed order, with their warehouse
# types and, for text, the maximum length in characters.
BUSINESS_FIELDS: list[tuple[str, T.DataType, int | None]] = [
    ("row_id", T.IntegerType(), None),
    ("order_id", T.StringType(), 20),
    ("order_date", T.DateType(), None),
    ("ship_date", T.DateType(), None),
    ("ship_mode", T.StringType(), 50),
    ("customer_id", T.StringType(), 20),
    ("customer_name", T.StringType(), 200),
    ("segment", T.StringType(), 50),
    ("country", T.StringType(), 100),
    ("city", T.StringType(), 100),
    ("state", T.StringType(), 100),
    ("postal_code", T.IntegerType(), None),
    ("region", T.StringType(), 50),
    ("product_id", T.StringType(), 30),
    ("category", T.StringType(), 50),
    ("sub_category", T.StringType(), 50),
    ("product_name", T.StringType(), 500),
    ("sales", T.DecimalType(18, 4), None),
    ("quantity", T.IntegerType(), None),
    ("discount", T.DecimalType(5, 2), None),
    ("profit", T.DecimalType(18, 4), None),
]

BUSINESS_COLUMNS: list[str] = [name for name, _, _ in BUSINESS_FIELDS]
BUSINESS_TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in BUSINESS_FIELDS}
TEXT_COLUMNS: list[str] = [n for n, t, _ in BUSINESS_FIELDS if isinstance(t, T.StringType)]
MAX_LENGTH: dict[str, int] = {n: m for n, _, m in BUSINESS_FIELDS if m is not None}

# Staged records: every business field as delivered text.
STAGING_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in BUSINESS_COLUMNS])

BRONZE_COLUMNS = ["bronze_id", *BUSINESS_COLUMNS, "bronze_load_date"]
# Provenance kept beside each stored version: the file whose load appended it.
BRONZE_LINEAGE_COLUMNS = ["source_file", "source_received_at"]

SILVER_DERIVED: list[tuple[str, T.DataType]] = [
    ("profit_margin", T.DecimalType(9, 4)),
    ("order_year", T.ShortType()),
    ("order_month", T.ByteType()),
    ("shipping_delay_days", T.ShortType()),
    ("is_loss_making", T.BooleanType()),
]
SILVER_COLUMNS = [*BUSINESS_COLUMNS, *[n for n, _ in SILVER_DERIVED], "dwh_create_date"]
SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t, _ in BUSINESS_FIELDS]
    + [T.StructField(n, t) for n, t in SILVER_DERIVED]
    + [T.StructField("dwh_create_date", T.TimestampType())]
)

# Allowed values of the three domain columns.
SHIP_MODES = ["Standard Class", "Second Class", "First Class", "Same Day"]
SEGMENTS = ["Consumer", "Corporate", "Home Office"]
CATEGORIES = ["Office Supplies", "Furniture", "Technology"]
DOMAINS: dict[str, list[str]] = {"ship_mode": SHIP_MODES, "segment": SEGMENTS, "category": CATEGORIES}

DIM_CUSTOMER_ATTRS = ["customer_id", "customer_name", "segment"]
DIM_PRODUCT_ATTRS = ["product_id", "category", "sub_category", "product_name"]
DIM_LOCATION_ATTRS = ["country", "state", "city", "postal_code", "region"]

FACT_COLUMNS = [
    "sales_key", "order_number", "ship_mode", "customer_key", "product_key", "location_key",
    "order_date_key", "ship_date_key", "sales", "quantity", "discount", "profit",
    "profit_margin", "shipping_delay_days", "is_loss_making",
]
