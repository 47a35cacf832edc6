"""Raw readers: declared schemas, 64-bit ids and a CSV round trip of the raw
tables that keeps blanks, the text 'None' and NULLs apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F, types as T

from compare import diff
from tillscope.sources import sinks
from tillscope.sources.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from tillscope.sources.sinks import write_table
from tillscope.sources.tables import read_raw_table, read_raw_tables


def test_parquet_tables_follow_declared_schemas(spark, data_root):
    raw = read_raw_tables(spark, f"{data_root}/odd")
    for name in RAW_TABLE_NAMES:
        assert raw.table(name).schema == RAW_SCHEMAS[name]
    assert dict(raw.transaction_data.dtypes)["household_key"] == "bigint"


def test_csv_raw_tables_read_back_equal(spark, data_root, scratch):
    for name in ("transaction_data", "hh_demographic", "product", "campaign_desc"):
        source = read_raw_table(spark, f"{data_root}/odd", name)
        write_table(source, f"{scratch}/{name}.csv", fmt="csv")
        back = read_raw_table(spark, scratch, name, fmt="csv")
        assert back.schema == source.schema
        assert diff(back.collect(), source.collect(), source.columns) is None, name


def test_narrow_id_columns_are_widened(spark, scratch):
    narrow = spark.createDataFrame([(1, 2, 3, 4)], "household_key int, day int, coupon_upc int, campaign int")
    narrow.write.parquet(f"{scratch}/coupon_redempt.parquet")
    df = read_raw_table(spark, scratch, "coupon_redempt")
    assert isinstance(df.schema["coupon_upc"].dataType, T.LongType)
    assert df.select(F.sum("coupon_upc")).first()[0] == 3


def test_csv_columns_are_matched_by_name(spark, scratch):
    with open(f"{scratch}/coupon_redempt.csv", "w") as file:
        file.write("DAY,household_key,CAMPAIGN,coupon_upc\n421,1,NA,5\n,2,3,6\n")
    got = [tuple(r) for r in read_raw_table(spark, scratch, "coupon_redempt").orderBy("household_key").collect()]
    assert got == [(1, 421, 5, None), (2, None, 6, 3)]


def test_csv_keeps_text_exactly(spark, scratch):
    rows = [(1, "None", "NA", " x ", 'a "b", c', "", None, "ä\\")]
    schema = "household_key long, age_desc string, marital_status_code string, income_desc string, homeowner_desc string, " \
             "hh_comp_desc string, household_size_desc string, kid_category_desc string"
    write_table(spark.createDataFrame(rows, schema), f"{scratch}/hh_demographic.csv", fmt="csv")
    assert [tuple(r) for r in read_raw_table(spark, scratch, "hh_demographic", "csv").collect()] == rows


def test_missing_column_is_named(spark, scratch):
    spark.createDataFrame([(1, 2)], "coupon_upc long, product_id long").write.parquet(f"{scratch}/coupon.parquet")
    with pytest.raises(ValueError, match="coupon lacks the column.* campaign"):
        read_raw_table(spark, scratch, "coupon")


def test_csv_files_do_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10, raising=False)
    table = spark.range(35).selectExpr("id", "concat('two\nlines', id) AS text").coalesce(1)
    sinks.write_table(table, f"{scratch}/out", "csv")
    back = sinks.read_table(spark, f"{scratch}/out", "csv", table.schema)
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(table.collect())
