"""Profiling and data-quality jobs over the raw tables and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.distributed import checkpointed
from tillscope.operators import dimensions, quality as ops
from tillscope.plans.common import CALENDAR_SQL_CTES, CAMPAIGN_SQL_CTES, FACT_SQL_CTES, with_ctes
from tillscope.plans.star import Star
from tillscope.sources.schemas import RAW_TABLE_NAMES
from tillscope.sources.tables import table_path

RAW_COLUMNS_SQL = """household_key, basket_id, day, product_id, quantity, sales_value, retail_disc, coupon_disc,
       coupon_match_disc, trans_time, store_id, week_no"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored columns of each of the eight raw tables."""
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in RAW_TABLE_NAMES}
    return ops.table_inventory(tables)


TABLE_INVENTORY_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}') AS INTEGER) AS n_cols"
    for name in RAW_TABLE_NAMES)


def parse_trans_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """HHMM purchase time of every raw line as hour, minute and 'HH:MM'."""
    return ops.parse_trans_time(Star.load(spark, data_dir).raw.transaction_data)


PARSE_TRANS_TIME_SQL = """
SELECT basket_id, product_id, day, trans_time,
       CASE WHEN ok THEN h END AS hour, CASE WHEN ok THEN m END AS minute,
       CASE WHEN ok THEN lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(m AS VARCHAR), 2, '0') END
           AS time_text
FROM (SELECT *, CAST(trans_time // 100 AS INTEGER) AS h, CAST(trans_time % 100 AS INTEGER) AS m,
             coalesce(trans_time >= 0 AND trans_time // 100 <= 23 AND trans_time % 100 <= 59, false) AS ok
      FROM transaction_data)"""


def discount_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a positive retail discount, coupon discount, or either."""
    return ops.discount_anomaly_counts(Star.load(spark, data_dir).raw.transaction_data)


DISCOUNT_ANOMALY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE retail_disc > 0) AS positive_retail,
       count(*) FILTER (WHERE coupon_disc > 0) AS positive_coupon,
       count(*) FILTER (WHERE retail_disc > 0 OR coupon_disc > 0) AS either_positive
FROM transaction_data"""


def discount_anomaly_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten raw lines with a positive retail or coupon discount."""
    return ops.discount_anomaly_rows(Star.load(spark, data_dir).raw.transaction_data, n)


DISCOUNT_ANOMALY_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY basket_id, product_id, day, retail_disc NULLS FIRST,
           coupon_disc NULLS FIRST, sales_value NULLS FIRST, quantity NULLS FIRST) AS INTEGER) AS rank_no,
       {RAW_COLUMNS_SQL}
FROM transaction_data WHERE retail_disc > 0 OR coupon_disc > 0
ORDER BY rank_no LIMIT 10"""


def demographic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic rows as a percentage of distinct purchasing households."""
    raw = Star.load(spark, data_dir).raw
    return ops.demographic_coverage(raw.hh_demographic, raw.transaction_data)


DEMOGRAPHIC_COVERAGE_SQL = """
SELECT d.n AS demographic_rows, t.n AS transacting_households,
       100.0 * d.n / NULLIF(t.n, 0) AS coverage_pct
FROM (SELECT count(*) AS n FROM hh_demographic) d,
     (SELECT count(DISTINCT household_key) AS n FROM transaction_data) t"""


def demographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of age, income and household composition."""
    return ops.demographic_distribution(Star.load(spark, data_dir).raw.hh_demographic)


DEMOGRAPHIC_DISTRIBUTION_SQL = """
SELECT attribute, value, count(*) AS n FROM (
    SELECT 'age_desc' AS attribute, age_desc AS value FROM hh_demographic
    UNION ALL SELECT 'income_desc', income_desc FROM hh_demographic
    UNION ALL SELECT 'hh_comp_desc', hh_comp_desc FROM hh_demographic)
WHERE value IS NOT NULL GROUP BY attribute, value"""


def constraint_violations(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Breaches of the declared keys, required columns and ranges of the
    cleaned fact and the dimensions, one row per rule."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.constraint_violations(star.fact, star.redemptions, star.raw.product, star.raw.hh_demographic,
                                     star.raw.campaign_desc, cfg)


CONSTRAINT_VIOLATIONS_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES) + """
SELECT 'fact_dup_key' AS rule, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n
    FROM (SELECT count(*) c FROM fact GROUP BY basket_id, product_id, day)
UNION ALL SELECT 'fact_null_required',
    count(*) FILTER (WHERE quantity IS NULL OR retail_disc IS NULL OR coupon_disc IS NULL) FROM fact
UNION ALL SELECT 'fact_qty_range', count(*) FILTER (WHERE quantity < 0 OR quantity > 150) FROM fact
UNION ALL SELECT 'fact_day_range', count(*) FILTER (WHERE day < 1 OR day > 700) FROM fact
UNION ALL SELECT 'redemption_dup_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
    FROM (SELECT count(*) c FROM fact_redemptions GROUP BY household_key, coupon_upc, day)
UNION ALL SELECT 'product_dup_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
    FROM (SELECT count(*) c FROM product GROUP BY product_id)
UNION ALL SELECT 'household_dup_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
    FROM (SELECT count(*) c FROM hh_demographic GROUP BY household_key)
UNION ALL SELECT 'campaign_dup_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
    FROM (SELECT count(*) c FROM campaign_desc GROUP BY campaign)
UNION ALL SELECT 'campaign_bad_days', count(*) FILTER (WHERE end_day < start_day) FROM campaign_desc"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign keys are missing from their dimension."""
    star = Star.load(spark, data_dir)
    # One reading of the raw log for both dimensions that come from it.
    seen = checkpointed(star.raw.transaction_data.groupBy("household_key").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    calendar = dimensions.dim_calendar(seen.select(F.explode(F.array("first", "last")).alias("day")), star.cfg)
    return ops.orphan_keys(star.fact, star.raw.product, seen, star.redemptions, star.raw.campaign_desc, star.raw.campaign_table, calendar)


ORPHAN_KEYS_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, CALENDAR_SQL_CTES) + """,
hh AS (SELECT DISTINCT household_key FROM transaction_data)
SELECT 'fact_to_product' AS relationship,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product)) AS n
    FROM fact
UNION ALL SELECT 'fact_to_household', count(*) FILTER (WHERE household_key IS NULL
    OR household_key NOT IN (SELECT household_key FROM hh WHERE household_key IS NOT NULL)) FROM fact
UNION ALL SELECT 'redemption_to_campaign', count(*) FILTER (WHERE campaign IS NULL
    OR campaign NOT IN (SELECT campaign FROM campaign_desc)) FROM fact_redemptions
UNION ALL SELECT 'redemption_to_household', count(*) FILTER (WHERE household_key IS NULL
    OR household_key NOT IN (SELECT household_key FROM hh WHERE household_key IS NOT NULL)) FROM fact_redemptions
UNION ALL SELECT 'enrollment_to_campaign', count(*) FILTER (WHERE campaign IS NULL
    OR campaign NOT IN (SELECT campaign FROM campaign_desc)) FROM campaign_table
UNION ALL SELECT 'fact_to_calendar', count(*) FILTER (WHERE date IS NULL
    OR date NOT IN (SELECT date FROM dim_calendar)) FROM fact"""


def bulk_low_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a very large quantity but small sales (fuel and points)."""
    return ops.bulk_low_value_rows(Star.load(spark, data_dir).raw.transaction_data)


BULK_LOW_VALUE_ROWS_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM transaction_data WHERE quantity > 10000 AND sales_value < 5.00"""


def category_price_mix(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Points-like lines against real goods within each commodity."""
    raw = Star.load(spark, data_dir).raw
    return ops.category_price_mix(raw.transaction_data, raw.product, cfg)


CATEGORY_PRICE_MIX_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT commodity_desc, kind, count(*) AS n_rows, max(quantity) AS max_qty, max(sales_value) AS max_sales
FROM (SELECT *, CASE WHEN coalesce(sales_value > 0 AND (quantity < 0 OR sales_value < 0.05 * quantity), false)
                     THEN 'points' ELSE 'goods' END AS kind FROM raw_lines)
GROUP BY commodity_desc, kind"""


def basket_value_distortion(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average basket value before and after cleaning and the relative change."""
    raw = Star.load(spark, data_dir).raw
    return ops.basket_value_distortion(raw.transaction_data, raw.product, cfg)


BASKET_VALUE_DISTORTION_SQL = with_ctes(FACT_SQL_CTES) + """,
a AS (SELECT coalesce(CAST(sum(sales_value) AS DOUBLE) / NULLIF(count(DISTINCT basket_id), 0), 0) AS aov_raw
      FROM transaction_data),
b AS (SELECT coalesce(CAST(sum(sales_value) AS DOUBLE) / NULLIF(count(DISTINCT basket_id), 0), 0) AS aov_clean
      FROM fact)
SELECT aov_raw, aov_clean, coalesce((aov_raw - aov_clean) / NULLIF(aov_clean, 0), 0) AS distortion FROM a, b"""


def top_quantities(spark: SparkSession, data_dir: str, k: int = 5, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five largest quantities once fuel and points lines are removed."""
    raw = Star.load(spark, data_dir).raw
    return ops.top_quantities(raw.transaction_data, raw.product, k, cfg)


TOP_QUANTITIES_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, basket_id, product_id, day, sales_value) AS INTEGER)
           AS rank_no,
       household_key, basket_id, day, product_id, quantity, sales_value, commodity_desc
FROM flagged
WHERE coalesce(reason NOT IN ('fuel_keyword', 'unit_price'), true) AND quantity IS NOT NULL
ORDER BY rank_no LIMIT 5"""


def metric_summary(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Descriptive statistics of quantity, sales, discounts and time after
    removing fuel and points lines."""
    raw = Star.load(spark, data_dir).raw
    return ops.metric_summary(raw.transaction_data, raw.product, cfg)


METRIC_SUMMARY_SQL = with_ctes(FACT_SQL_CTES) + """,
kept AS (SELECT * FROM flagged WHERE coalesce(reason NOT IN ('fuel_keyword', 'unit_price'), true)),
long AS (
    SELECT 'quantity' AS metric, CAST(quantity AS DOUBLE) AS v FROM kept
    UNION ALL SELECT 'sales_value', CAST(sales_value AS DOUBLE) FROM kept
    UNION ALL SELECT 'retail_disc', CAST(retail_disc AS DOUBLE) FROM kept
    UNION ALL SELECT 'coupon_disc', CAST(coupon_disc AS DOUBLE) FROM kept
    UNION ALL SELECT 'trans_time', CAST(trans_time AS DOUBLE) FROM kept)
SELECT metric, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY metric"""
