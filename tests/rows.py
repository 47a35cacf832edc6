"""Builders of small raw tables for hand-written cases.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.schemas import RAW_SCHEMAS

TRANSACTION_DEFAULTS = dict(household_key=1, basket_id=1, day=1, product_id=1, quantity=1,
                            sales_value=Decimal("1.00"), retail_disc=Decimal("0.00"), coupon_disc=Decimal("0.00"),
                            coupon_match_disc=Decimal("0.00"), trans_time=1200, store_id=1, week_no=1)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def raw(spark: SparkSession, name: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    base = defaults or {}
    data = []
    for r in rows:
        merged = {**base, **r}
        values = []
        for f in schema.fields:
            v = merged.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = money(v)
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return raw(spark, "transaction_data", rows, TRANSACTION_DEFAULTS)


def products(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = dict(manufacturer=1, department="GROCERY", brand="National", sub_commodity_desc="x")
    return raw(spark, "product", rows, defaults)
