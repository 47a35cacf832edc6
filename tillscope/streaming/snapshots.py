"""Month-by-month maintenance of the household snapshot table.

Instead of rebuilding all history, each step adds one month from the previous
month's snapshot rows and the clean lines of the new month. Stored rows carry what
the next step needs beside the published columns: the last purchase and the spend
of the month before. Households first seen
in the new month get back-filled rows for every earlier month, exactly as the
full rebuild would give them.

Rows are stored partitioned by ``step_month``, the month whose step wrote them;
a rerun of a month overwrites only that step's partition, so it replaces the
month's rows and its back-fills and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import MONEY_SUM, zero_money
from tillscope.operators.lifecycle import SNAPSHOT_COLUMNS, snapshot_status

STEP = "step_month"


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


# Stored layout of the table: the snapshot columns, what is carried to the next
# month, and the writing step.
STORED_SCHEMA = T.StructType([
    T.StructField("household_key", T.LongType()), T.StructField("month_start", T.DateType()),
    T.StructField("month_end", T.DateType()), T.StructField("monthly_spend", MONEY_SUM),
    T.StructField("monthly_visits", T.LongType()), T.StructField("rolling_3m_spend", MONEY_SUM),
    T.StructField("lapsed_days", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("last_purchase_date", T.DateType()), T.StructField("previous_spend", MONEY_SUM),
    T.StructField(STEP, T.DateType())])


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table written so far, read with its declared schema (no inference)."""
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_month(spark: SparkSession, fact: DataFrame, path: str, month: dt.date, first_month: dt.date,
                 cfg: RetailConfig = DEFAULT_CONFIG) -> None:
    """Write the snapshot rows of ``month`` (and back-fills for its new households)."""
    month_lit = F.lit(month)
    month_end = F.last_day(month_lit)
    table = _existing(spark, path)
    previous = _add_months(month, -1)
    if table is None:
        prev = spark.createDataFrame([], "household_key long, s1 decimal(20,2), s2 decimal(20,2), last_before date")
    else:
        # All rows of the month before were written by its own step.
        prev = table.where((F.col(STEP) == F.lit(previous)) & (F.col("month_start") == F.lit(previous))).select(
            "household_key", F.col("monthly_spend").alias("s1"), F.col("previous_spend").alias("s2"),
            F.col("last_purchase_date").alias("last_before"))
    lines = fact.where(F.col("date").between(month_lit, month_end))
    if "fact_month" in fact.columns:
        lines = fact.where(F.col("fact_month") == month_lit)
    current = lines.groupBy("household_key").agg(F.sum("sales_value").cast(MONEY_SUM).alias("spend"),
                                                 F.countDistinct("basket_id").alias("visits"),
                                                 F.max("date").alias("last_in_month"))
    members = prev.join(current, "household_key", "full")
    last_any = F.coalesce("last_in_month", "last_before")
    spend = zero_money(F.col("spend"))
    lapsed = F.coalesce(F.datediff(month_end, last_any), F.lit(cfg.unknown_lapse_days)).cast("int")
    rows = members.select(
        "household_key", month_lit.alias("month_start"), month_end.alias("month_end"), spend.alias("monthly_spend"),
        F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("monthly_visits"),
        (spend + zero_money(F.col("s1")) + zero_money(F.col("s2"))).cast(MONEY_SUM).alias("rolling_3m_spend"),
        lapsed.alias("lapsed_days"), snapshot_status(lapsed, cfg).alias("status"),
        last_any.alias("last_purchase_date"), zero_money("s1").alias("previous_spend"))
    out = rows
    if month > first_month:
        new_households = current.join(prev, "household_key", "left_anti").select("household_key")
        backfill = (new_households
                    .select("household_key", F.explode(F.sequence(F.lit(first_month), F.lit(previous),
                                                                  F.expr("interval 1 month"))).alias("month_start"))
                    .select("household_key", "month_start", F.last_day("month_start").alias("month_end"),
                            F.lit(0).cast(MONEY_SUM).alias("monthly_spend"),
                            F.lit(0).cast("long").alias("monthly_visits"),
                            F.lit(0).cast(MONEY_SUM).alias("rolling_3m_spend"),
                            F.lit(cfg.unknown_lapse_days).cast("int").alias("lapsed_days"))
                    .withColumn("status", snapshot_status(F.col("lapsed_days"), cfg))
                    .withColumn("last_purchase_date", F.lit(None).cast("date"))
                    .withColumn("previous_spend", F.lit(0).cast(MONEY_SUM)))
        out = out.unionByName(backfill)
    out = out.withColumn(STEP, month_lit)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STEP).parquet(path))


def snapshot_months(fact: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last month of the fact (one aggregate row)."""
    row = fact.agg(F.min(F.trunc("date", "month")), F.max(F.trunc("date", "month"))).first()
    return row[0], row[1]


def build_snapshots_incrementally(spark: SparkSession, fact: DataFrame, path: str,
                                  cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add every month of the fact in order, one step each; return the table."""
    first, last = snapshot_months(fact)
    month = first
    while first is not None and month <= last:
        append_month(spark, fact, path, month, first, cfg)
        month = _add_months(month, 1)
    return read_snapshots(spark, path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)
