"""Declared schemas of the eight raw tables.

Ids are 64-bit integers so joins between tables always match; money is
``decimal(10,2)``; day, week, quantity and HHMM time are 32-bit integers.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

TRANSACTION_DATA = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sales_value", MONEY),
    T.StructField("retail_disc", MONEY),
    T.StructField("coupon_disc", MONEY),
    T.StructField("coupon_match_disc", MONEY),
    T.StructField("trans_time", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("week_no", T.IntegerType()),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("manufacturer", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("sub_commodity_desc", T.StringType()),
])

HH_DEMOGRAPHIC = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("age_desc", T.StringType()),
    T.StructField("marital_status_code", T.StringType()),
    T.StructField("income_desc", T.StringType()),
    T.StructField("homeowner_desc", T.StringType()),
    T.StructField("hh_comp_desc", T.StringType()),
    T.StructField("household_size_desc", T.StringType()),
    T.StructField("kid_category_desc", T.StringType()),
])

CAMPAIGN_DESC = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("campaign", T.IntegerType()),
    T.StructField("start_day", T.IntegerType()),
    T.StructField("end_day", T.IntegerType()),
])

CAMPAIGN_TABLE = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("household_key", T.LongType()),
    T.StructField("campaign", T.IntegerType()),
])

COUPON = T.StructType([
    T.StructField("coupon_upc", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("campaign", T.IntegerType()),
])

COUPON_REDEMPT = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("coupon_upc", T.LongType()),
    T.StructField("campaign", T.IntegerType()),
])

CAUSAL_DATA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("week_no", T.IntegerType()),
    T.StructField("display", T.StringType()),
    T.StructField("mailer", T.StringType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "transaction_data": TRANSACTION_DATA,
    "hh_demographic": HH_DEMOGRAPHIC,
    "product": PRODUCT,
    "campaign_desc": CAMPAIGN_DESC,
    "campaign_table": CAMPAIGN_TABLE,
    "coupon": COUPON,
    "coupon_redempt": COUPON_REDEMPT,
    "causal_data": CAUSAL_DATA,
}

RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

RAW_TRANSACTION_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRANSACTION_DATA.fields)
