"""The retail sales model: extract columns, staged types and natural keys."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 50 columns of the flat sales extract, in file order.
EXTRACT_COLUMNS = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "pet_category",
    "product_price",
    "product_quantity",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

EXTRACT_SCHEMA = StructType([StructField(name, StringType(), True) for name in EXTRACT_COLUMNS])

# Numeric columns of the staging table and their types; the other text
# columns stay strings.
NUMERIC_TYPES = {
    "customer_age": "int",
    "product_price": "double",
    "product_quantity": "int",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "double",
    "product_weight": "double",
    "product_rating": "double",
    "product_reviews": "int",
}

# Date columns of the staging table, written as month/day/four-digit year.
DATE_COLUMNS = ("product_release_date", "product_expiry_date", "sale_date")

# Natural keys of the dimensions, in hashing order.
CUSTOMER_NATURAL_KEY = (
    "customer_email",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
    "customer_pet_name",
)
SELLER_NATURAL_KEY = ("seller_email", "seller_first_name", "seller_last_name", "seller_country")
PRODUCT_NATURAL_KEY = (
    "product_name",
    "product_category",
    "product_brand",
    "product_material",
    "product_color",
    "product_size",
    "supplier_email",
)
STORE_NATURAL_KEY = ("store_name", "store_email", "store_phone", "store_city", "store_country")
SUPPLIER_NATURAL_KEY = ("supplier_name", "supplier_email", "supplier_phone", "supplier_country")

NATURAL_KEYS = {
    "customer_key": CUSTOMER_NATURAL_KEY,
    "seller_key": SELLER_NATURAL_KEY,
    "product_key": PRODUCT_NATURAL_KEY,
    "store_key": STORE_NATURAL_KEY,
    "supplier_key": SUPPLIER_NATURAL_KEY,
}

# Names of the star tables as the modelling job publishes them.
STAR_TABLES = (
    "dim_customer",
    "dim_seller",
    "dim_supplier",
    "dim_product",
    "dim_store",
    "dim_date",
    "fact_sales",
)

# Names of the marts as the reporting job publishes them.
MART_TABLES = (
    "report_product_sales",
    "report_customer_sales",
    "report_time_sales",
    "report_store_sales",
    "report_supplier_sales",
    "report_product_quality",
)
