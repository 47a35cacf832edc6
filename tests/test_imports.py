"""CSV deliveries with broken records. The damage is made up for the tests."""

from __future__ import annotations

import pytest

from rows import money
from tillscope.plans.imports import column_report, import_damaged_csv, import_raw_csv
from tillscope.sources.records import read_csv_records
from tillscope.sources.schemas import RAW_SCHEMAS
from tillscope.sources.tables import read_raw_table

PRODUCTS = '''PRODUCT_ID,department,brand,commodity_desc,sub_commodity_desc,manufacturer
1,"MEAT","Private","a
b, ""c""","",5
2,MEAT,Private,x,,NA
3,MEAT,Private,"two
lines",y
4,MEAT,Private,x,y,unknown
5,MEAT,Private,x,y,7,8
99999999999999999999,MEAT,Private,x,y,7
'''
LINES = '''household_key,basket_id,day,product_id,quantity,sales_value,retail_disc,coupon_disc,coupon_match_disc,trans_time,store_id,week_no
1,10,1,5,2,12.50,0,0,0,1200,3,1
1,10,1,5,2 pcs,12.50,0,0,0,1200,3,1
1,10,1,5,99999999999,12.50,0,0,0,1200,3,1
1,10,1,5,2,12.505,0,0,0,1200,3,1
1,10,1,5,2,12.50,0,0,0,1200,3
1,11,1,5,,0.25,0,0,0,,3,
'''


def test_broken_records_are_filed_and_sound_ones_loaded(spark, scratch):
    for name, text in (("product", PRODUCTS), ("transaction_data", LINES)):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    report = {(r.table_name, r.outcome): tuple(r)[2:] for r in import_damaged_csv(spark, scratch, out_dir=f"{scratch}/out").collect()}
    assert report == {("transaction_data", "loaded"): (2, 0, money("12.75")), ("transaction_data", "missing_field"): (1, None, None),
                      ("transaction_data", "bad_number"): (3, None, None), ("product", "loaded"): (2, 1, None),
                      ("product", "missing_field"): (1, None, None), ("product", "extra_field"): (1, None, None),
                      ("product", "bad_number"): (2, None, None)}
    loaded = spark.read.parquet(f"{scratch}/out/product.parquet")
    assert loaded.schema == RAW_SCHEMAS["product"]
    assert [tuple(r) for r in loaded.orderBy("product_id").collect()] == [
        (1, 5, "MEAT", "Private", 'a\nb, "c"', ""), (2, None, "MEAT", "Private", "x", None)]
    rejects = {r.record for r in spark.read.parquet(f"{scratch}/out/product_rejects").collect()}
    assert rejects == {'3,MEAT,Private,"two\nlines",y', "4,MEAT,Private,x,y,unknown", "5,MEAT,Private,x,y,7,8",
                       "99999999999999999999,MEAT,Private,x,y,7"}


def test_delivery_without_a_column_is_an_error(spark, scratch):
    with open(f"{scratch}/coupon.csv", "w") as file:
        file.write("coupon_upc,product_id\n1,2\n")
    with pytest.raises(ValueError, match="coupon lacks the column.* campaign"):
        read_csv_records(spark, f"{scratch}/coupon.csv", RAW_SCHEMAS["coupon"], "coupon")


def test_tables_without_rows_are_reported(spark, scratch):
    for name, schema in RAW_SCHEMAS.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(",".join(schema.fieldNames()) + "\n" + ('1,1,M,B,"two\nlines",z\n' if name == "product" else ""))
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in import_raw_csv(spark, scratch, f"{scratch}/out").collect()}
    assert len(report) == sum(len(s.fields) for s in RAW_SCHEMAS.values())
    assert report["coupon", "campaign"] == (0, 0, 0, 0) and report["hh_demographic", "age_desc"] == (0, 0, 0, None)
    assert report["product", "commodity_desc"] == (1, 0, 1, None)


def test_numbers_are_read_with_and_without_quotes(spark, scratch):
    """Each line and what becomes of it: the record's values, or its fault. The lines are made up for this test."""
    outcomes = {'1,2,3': (1, 2, 3), '"1","2",""': (1, 2, None), '1,NA,3': (1, None, 3), '1,2,3,': (1, 2, 3), '1,2,': (1, 2, None),
                '1,"2",x': "bad_number", '1,"2,5",3': "bad_number", '1,"2,3"': "missing_field", '1,2': "missing_field",
                '1,2,3,"4,5"': "extra_field", '1,2,3,4,5': "extra_field"}
    with open(f"{scratch}/coupon.csv", "w") as file:
        file.write("coupon_upc,product_id,campaign\n" + "".join(f"{line}\n" for line in outcomes))
    records = read_csv_records(spark, f"{scratch}/coupon.csv", RAW_SCHEMAS["coupon"], "coupon").collect()
    assert {r.record: r.fault or tuple(r)[:3] for r in records} == outcomes


def test_columns_are_counted_without_copying_rows_for_each(spark, scratch, capsys):
    with open(f"{scratch}/coupon.csv", "w") as file:
        file.write("campaign,COUPON_UPC,product_id\n 7 ,9223372036854775807,NA\n7,9223372036854775807, none \n,-1,5\n")
    report = column_report(read_raw_table(spark, scratch, "coupon", "csv"), "coupon")
    assert {tuple(r)[1:] for r in report.collect()} == {
        ("coupon_upc", 3, 0, 2, 2 * (2**63 - 1) - 1), ("product_id", 3, 2, 1, 5), ("campaign", 3, 1, 1, 14)}
    report.explain()
    assert "Generate" not in capsys.readouterr().out


def test_wrong_numbers_stop_the_import(spark, scratch):
    with open(f"{scratch}/coupon.csv", "w") as file:
        file.write("coupon_upc,product_id,campaign\n1,2,1.5\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_raw_table(spark, scratch, "coupon", "csv").collect()
