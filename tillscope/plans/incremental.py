"""Streaming and incremental jobs run over one data folder.

Each call starts from an empty work folder of its own under the session's
shared checkpoint folder, reads the folder's raw files as a stream (or month by
month) and returns the maintained table once everything available is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.plans.common import FACT_SQL_CTES, with_ctes
from tillscope.plans.star import Star
from tillscope.session import fresh_work_path
from tillscope.sources.sinks import read_table, write_table
from tillscope.streaming import jobs, snapshots


def fact_transactions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw log as a stream and append it to the fact table."""
    return jobs.fact_transactions_incremental(spark, data_dir, fresh_work_path(spark, "fact_incremental"))


def redemption_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and append redemptions as they arrive, up to the cutoff."""
    return jobs.redemption_stream(spark, data_dir, fresh_work_path(spark, "redemption_stream"))


def current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each household's current state from the streaming purchase log."""
    return jobs.current_state_stream(spark, data_dir, fresh_work_path(spark, "current_state_stream"))


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day sales totals from the streaming purchase log."""
    return jobs.daily_sales_stream(spark, data_dir, fresh_work_path(spark, "daily_sales_stream"))


def lapse_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a household becomes at risk and once when it churns, from the streaming log."""
    return jobs.lapse_alert_stream(spark, data_dir, fresh_work_path(spark, "lapse_alert_stream"))


LAPSE_ALERT_STREAM_SQL = with_ctes(FACT_SQL_CTES) + """,
visits AS (
    SELECT household_key, date, lead(date) OVER (PARTITION BY household_key ORDER BY date) AS next_day
    FROM (SELECT DISTINCT household_key, date FROM fact)
)
SELECT household_key, CAST(date + after AS DATE) AS alert_date, alert, date AS last_purchase_date
FROM visits CROSS JOIN (VALUES (15, 'At-Risk'), (31, 'Churned')) a(after, alert)
WHERE (next_day IS NULL OR next_day > date + after) AND date + after <= (SELECT max(date) FROM fact)"""


def snapshot_month_append(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the monthly snapshot table one month at a time from the clean fact.

    The fact is written once first, partitioned by month, so every monthly step
    reads only its own month's files. Lines are gathered by month before, in parts of
    bounded size, since each writing task sorts all its lines by month.
    """
    work = fresh_work_path(spark, "snapshot_month_append")
    fact = Star.load(spark, data_dir, cfg=cfg).fact.withColumn("fact_month", F.trunc("date", "month"))
    write_table(fact.hint("rebalance", "fact_month"), f"{work}/fact_transactions", partition_by=["fact_month"])
    fact = read_table(spark, f"{work}/fact_transactions")
    return snapshots.build_snapshots_incrementally(spark, fact, f"{work}/fact_monthly_snapshots", cfg)
