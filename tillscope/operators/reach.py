"""Distinct baskets and households of any union of slices, from a stored summary.

Distinct counts of slices do not add up, since one basket may lie in several. The summary keeps
their members themselves: each basket and household has a number, and each cell of the summary
the set of its numbers as bitmaps of 32,768 bits. Sets unite by OR, so the count of any union of
cells is exact and needs no purchase line. Numbers follow the first purchase, which packs the
members of a month into few bitmaps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillscope.functions.columns import MONEY_SUM, div0, year_month
from tillscope.functions.distributed import bounded_broadcast, skew_safe_join, with_positions

BITMAP = "bitmap"


def with_numbers(members: DataFrame, id_col: str, first_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``members`` with ``number``: from 1, each different id of its group in the order of its
    smallest ``first_col``."""
    ids = members.groupBy(*group_cols, id_col).agg(F.min(first_col).alias("_first"))
    numbers = with_positions(ids, ["_first", id_col], group_cols=group_cols) \
        .select(*group_cols, id_col, (F.col("_before") + 1).alias("number"))
    return members.join(numbers, [*group_cols, id_col])


def number_set() -> Column:
    """The set of all ``number`` of one bucket."""
    return F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias(BITMAP)


def by_department(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Lines with their product's department, NULL for unknown products."""
    return fact.join(bounded_broadcast(product.select("product_id", "department")), "product_id", "left")


def reach_summary(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per kind of member (basket or household), month and department, the bitmaps of its members."""
    member = F.explode(F.array(F.struct(F.lit("basket").alias("kind"), F.col("basket_id").alias("id")),
                               F.struct(F.lit("household").alias("kind"), F.col("household_key").alias("id"))))
    members = by_department(fact, product).select(F.trunc("date", "month").alias("month_start"), "department", member.alias("m")) \
        .select("month_start", "department", "m.*").distinct()
    return with_numbers(members, "id", "month_start", ["kind"]) \
        .groupBy("kind", "month_start", "department", F.bitmap_bucket_number("number").alias("bucket")).agg(number_set())


def reach_to_date(summary: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per group of departments and month, the baskets and households since January of that year.

    Only ``summary`` is read. Months run from its first to its last; without any sale in a
    group they have 0.
    """
    spark = summary.sparkSession
    named = F.broadcast(spark.createDataFrame([(g, d) for g, ds in groups.items() for d in ds], "department_group string, department string"))
    bounds = summary.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).where("first IS NOT NULL")
    months = bounds.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("until"))
    grid = months.select("until", F.explode(F.array(*map(F.lit, groups))).alias("department_group"))
    by_month = summary.join(named, "department").groupBy("department_group", "month_start", "kind", "bucket").agg(F.bitmap_or_agg(BITMAP).alias(BITMAP))
    year_end = F.make_date(F.year("month_start"), F.lit(12), F.lit(1))
    counted = by_month.withColumn("until", F.explode(F.sequence("month_start", year_end, F.expr("interval 1 month")))) \
        .groupBy("department_group", "until", "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg(BITMAP)).alias("n")) \
        .groupBy("department_group", "until").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ("basket", "household")])
    count = lambda kind: F.coalesce(kind, F.lit(0)).cast("long").alias(f"total_{kind}s")
    return grid.join(counted, ["department_group", "until"], "left").select(
        "department_group", year_month("until").alias("year_month"), count("basket"), count("household"))


def sales_pivot(fact: DataFrame, product: DataFrame, current: DataFrame) -> DataFrame:
    """Sales measures for every period, department and current status, and all their totals.

    The log is read once, into cells per month, department and status that hold sums and the
    bitmaps of their baskets; all rows of the result are unions of cells.
    """
    baskets = by_department(fact, product).groupBy("household_key", "basket_id", F.trunc("date", "month").alias("month_start"), "department") \
        .agg(F.sum("sales_value").alias("sales"), F.count("*").alias("lines"))
    labelled = skew_safe_join(baskets, current.select("household_key", "current_status"), ["household_key"], "left")
    cells = with_numbers(labelled, "basket_id", "month_start") \
        .groupBy("month_start", "department", "current_status", F.bitmap_bucket_number("number").alias("bucket")) \
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), number_set())
    year = F.date_format("month_start", "yyyy")
    quarter = F.concat(year, F.lit("-Q"), F.quarter("month_start").cast("string"))
    names = ["period", "department", "current_status"]
    sets = [["period", *kept, "bucket"] for kept in (["department", "current_status"], ["department"], ["current_status"], [])]
    parts = cells.withColumn("period", F.explode(F.array(F.lit("all"), year, quarter, year_month("month_start")))) \
        .groupingSets([[F.col(c) for c in kept] for kept in sets], *names, "bucket") \
        .agg((F.grouping("department") == 1).alias("all_departments"), (F.grouping("current_status") == 1).alias("all_statuses"),
             F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.bitmap_count(F.bitmap_or_agg(BITMAP)).alias("baskets"))
    return parts.groupBy("period", "all_departments", "department", "all_statuses", "current_status").agg(
        F.sum("sales").cast(MONEY_SUM).alias("total_gross_sales"), F.sum("lines").alias("total_transactions"),
        F.sum("baskets").alias("total_baskets")).withColumn("average_order_value", div0("total_gross_sales", "total_baskets"))
