"""Column names, types and limits of the order-line data."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen raw extract columns, normalized names, in the extract's column order.
RAW_COLUMNS = [
    "order_id", "order_date", "ship_mode", "segment", "country", "city", "state",
    "postal_code", "region", "category", "sub_category", "product_id",
    "cost_price", "list_price", "quantity", "discount_percent",
]

# Header spellings of the raw CSV extract, in the same order as RAW_COLUMNS.
RAW_HEADERS = [
    "Order Id", "Order Date", "Ship Mode", "Segment", "Country", "City", "State",
    "Postal Code", "Region", "Category", "Sub Category", "Product Id",
    "cost price", "List Price", "Quantity", "Discount Percent",
]

# The curated fact table: 19 columns in their stored order.
FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("cost_price", T.DecimalType(10, 2)),
    T.StructField("list_price", T.DecimalType(10, 2)),
    T.StructField("discount_percent", T.IntegerType()),
    T.StructField("discount", T.DecimalType(10, 2)),
    T.StructField("sale_price", T.DecimalType(10, 2)),
    T.StructField("profit", T.DecimalType(10, 2)),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Cell typing of the raw text columns when loaded into the fact table.
INT_COLUMNS = ["order_id", "quantity", "discount_percent"]
PRICE_COLUMNS = ["cost_price", "list_price"]
DATE_COLUMNS = ["order_date"]

# Longest text each string column of the loaded table may hold (VARCHAR(n)).
TEXT_LIMITS = {
    "ship_mode": 50, "segment": 50, "country": 100, "city": 100, "state": 100,
    "postal_code": 20, "region": 50, "category": 50, "sub_category": 50,
    "product_id": 100,
}

# Cells that stand for a missing value, matched whole and case-sensitively:
# the two placeholders of the extract, then the usual CSV missing-value list.
MISSING_TOKENS = [
    "Not Available", "unknown",
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The only placeholders the dashboard tool's own cleaner replaces, in ship_mode.
SHIP_MODE_PLACEHOLDERS = ["Not Available", "unknown"]

# Order-level fields: one value per order expected on every line.
ORDER_LEVEL_FIELDS = [
    "order_date", "ship_mode", "segment", "country", "city", "state",
    "postal_code", "region",
]

# Label columns whose values split into case or spacing variants.
LABEL_COLUMNS = [
    "ship_mode", "segment", "country", "city", "state", "region", "category",
    "sub_category",
]

# Fixed comparison years of the year-over-year figures.
BASE_YEAR = 2022
COMPARE_YEAR = 2023
