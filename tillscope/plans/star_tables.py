"""Jobs that build and write the star schema's dimensions and facts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators import dimensions, lifecycle, rfm
from tillscope.plans.common import (CALENDAR_SQL_CTES, CAMPAIGN_SQL_CTES, FACT_SQL_CTES, default_out_dir, output_path,
                                    with_ctes, write_and_read)
from tillscope.plans.cleaning import write_audited_fact
from tillscope.plans.star import Star
from tillscope.sources.sinks import read_table, write_table


def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every household of the raw log with its demographics, gaps 'Unknown'."""
    return Star.load(spark, data_dir).households


DIM_HOUSEHOLD_SQL = """
WITH demo AS (SELECT DISTINCT * FROM hh_demographic),
hh AS (SELECT DISTINCT household_key FROM transaction_data)
SELECT hh.household_key,
    CASE WHEN d.age_desc IS NULL OR d.age_desc = 'None' THEN 'Unknown' ELSE d.age_desc END AS age_desc,
    CASE WHEN d.marital_status_code IS NULL OR d.marital_status_code = 'None' THEN 'Unknown'
         ELSE d.marital_status_code END AS marital_status_code,
    CASE WHEN d.income_desc IS NULL OR d.income_desc = 'None' THEN 'Unknown' ELSE d.income_desc END AS income_desc,
    CASE WHEN d.homeowner_desc IS NULL OR d.homeowner_desc = 'None' THEN 'Unknown'
         ELSE d.homeowner_desc END AS homeowner_desc,
    CASE WHEN d.hh_comp_desc IS NULL OR d.hh_comp_desc = 'None' THEN 'Unknown' ELSE d.hh_comp_desc END
        AS hh_comp_desc,
    CASE WHEN d.household_size_desc IS NULL OR d.household_size_desc = 'None' THEN 'Unknown'
         ELSE d.household_size_desc END AS household_size_desc,
    CASE WHEN d.kid_category_desc IS NULL OR d.kid_category_desc = 'None' THEN 'Unknown'
         ELSE d.kid_category_desc END AS kid_category_desc
FROM hh LEFT JOIN demo d ON hh.household_key = d.household_key"""


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns with type label, dates and duration."""
    return Star.load(spark, data_dir).campaigns


DIM_CAMPAIGN_SQL = with_ctes(CAMPAIGN_SQL_CTES) + "SELECT * FROM dim_campaign"


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of the raw log's day range, with calendar attributes."""
    return Star.load(spark, data_dir).calendar


DIM_CALENDAR_SQL = with_ctes(CALENDAR_SQL_CTES) + "SELECT * FROM dim_calendar"


def fact_redemptions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated redemptions up to the cutoff; written, replacing any earlier version."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "fact_redemptions")
    return write_and_read(Star.load(spark, data_dir).redemptions, spark, out_dir, "fact_redemptions")


FACT_REDEMPTIONS_SQL = with_ctes(CAMPAIGN_SQL_CTES) + "SELECT * FROM fact_redemptions"


def campaign_enrollment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Household-to-campaign bridge; written as ``fact_campaign_enrollment``."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "campaign_enrollment")
    return write_and_read(Star.load(spark, data_dir).enrollment, spark, out_dir, "fact_campaign_enrollment")


CAMPAIGN_ENROLLMENT_SQL = "SELECT DISTINCT household_key, campaign, description FROM campaign_table"


def dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the star, households with known age and calendar range."""
    star = Star.load(spark, data_dir)
    return dimensions.dimension_report(star.households, star.raw.product, star.campaigns, star.redemptions,
                                       star.calendar)


DIMENSION_REPORT_SQL = with_ctes(CALENDAR_SQL_CTES, CAMPAIGN_SQL_CTES) + """,
hh AS (SELECT h.household_key, d.age_desc
       FROM (SELECT DISTINCT household_key FROM transaction_data) h
       LEFT JOIN (SELECT DISTINCT * FROM hh_demographic) d ON h.household_key = d.household_key)
SELECT 'households' AS metric, CAST(count(*) AS VARCHAR) AS value FROM hh
UNION ALL SELECT 'households_known_age',
    CAST(count(*) FILTER (WHERE age_desc IS NOT NULL AND age_desc NOT IN ('None', 'Unknown')) AS VARCHAR) FROM hh
UNION ALL SELECT 'products', CAST(count(*) AS VARCHAR) FROM product
UNION ALL SELECT 'campaigns', CAST(count(*) AS VARCHAR) FROM dim_campaign
UNION ALL SELECT 'redemptions', CAST(count(*) AS VARCHAR) FROM fact_redemptions
UNION ALL SELECT 'calendar_days', CAST(count(*) AS VARCHAR) FROM dim_calendar
UNION ALL SELECT 'calendar_first', strftime(min(date), '%Y-%m-%d') FROM dim_calendar
UNION ALL SELECT 'calendar_last', strftime(max(date), '%Y-%m-%d') FROM dim_calendar"""

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def star_dimensions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the household, product, campaign and calendar dimensions and the
    redemption fact, each replacing its earlier version; return rows written
    per table plus the households with a known age."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "star_dimensions")
    star = Star.load(spark, data_dir, cfg=cfg)
    tables = {
        "dim_household": star.households,
        "dim_product": dimensions.dim_product(star.raw.product),
        "dim_campaign": star.campaigns,
        "dim_calendar": star.calendar,
        "fact_redemptions": star.redemptions,
    }
    counts = []
    written = {}
    for name, df in tables.items():
        written[name] = write_and_read(df, spark, out_dir, name)
        counts.append((name, written[name].count()))
    known = written["dim_household"].where(F.col("age_desc") != "Unknown").count()
    counts.append(("dim_household_known_age", known))
    return _counts(spark, counts)


STAR_DIMENSIONS_SQL = with_ctes(CALENDAR_SQL_CTES, CAMPAIGN_SQL_CTES) + """,
hh AS (SELECT h.household_key, d.age_desc
       FROM (SELECT DISTINCT household_key FROM transaction_data) h
       LEFT JOIN (SELECT DISTINCT * FROM hh_demographic) d ON h.household_key = d.household_key)
SELECT 'dim_household' AS table_name, count(*) AS n_rows FROM hh
UNION ALL SELECT 'dim_product', count(*) FROM product
UNION ALL SELECT 'dim_campaign', count(*) FROM dim_campaign
UNION ALL SELECT 'dim_calendar', count(*) FROM dim_calendar
UNION ALL SELECT 'fact_redemptions', count(*) FROM fact_redemptions
UNION ALL SELECT 'dim_household_known_age',
    count(*) FILTER (WHERE age_desc IS NOT NULL AND age_desc NOT IN ('None', 'Unknown')) FROM hh"""


def star_table_builders(star: Star, fact: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The nine tables built after the fact, in dependency order, each from
    ``fact`` (normally the written fact table) or the raw inputs."""
    cfg, raw = star.cfg, star.raw
    return [
        ("dim_household", lambda: star.households),
        ("dim_product", lambda: dimensions.dim_product(raw.product)),
        ("dim_campaign", lambda: star.campaigns),
        ("dim_calendar", lambda: star.calendar),
        ("fact_redemptions", lambda: star.redemptions),
        ("fact_campaign_enrollment", lambda: star.enrollment),
        ("dim_rfm", lambda: rfm.dim_rfm(fact, cfg)),
        ("dim_customer_current", lambda: lifecycle.dim_customer_current(fact, cfg)),
        ("fact_monthly_snapshots", lambda: lifecycle.fact_monthly_snapshots(fact, cfg)),
    ]


def write_star(star: Star, out_dir: str, verbose: bool = False) -> DataFrame:
    """Write every table of ``star`` under ``out_dir``, in dependency order, and return the
    rows written per table.

    The fact is written first and every later table is built from the written
    fact, which cuts lineage and keeps reruns cheap. Each table is replaced,
    never appended, so a rerun or a restart after a failure leaves the same ten
    tables.
    """
    fact = write_audited_fact(star.raw, out_dir, star.cfg, verbose)
    counts = [("fact_transactions", fact.count())]
    for name, build in star_table_builders(star, fact):
        counts.append((name, write_and_read(build(), star.spark, out_dir, name).count()))
    return _counts(star.spark, counts)


def lifecycle_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cfg: RetailConfig = DEFAULT_CONFIG, verbose: bool = True) -> DataFrame:
    """Run the whole batch from raw inputs to every star table and return the rows written per table."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "lifecycle_refresh")
    return write_star(Star.load(spark, data_dir, cfg=cfg), out_dir, verbose)


EXPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_written", T.LongType()),
                              T.StructField("rows_read", T.LongType()),
                              T.StructField("round_trip_ok", T.BooleanType())])


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum of all values, in one pass."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return row[0], row[1]


def star_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the ten star tables as headed CSV for desktop tools, replacing
    earlier exports, and read each back with its declared schema.

    Returns, per table, the rows written and read and whether the read-back
    table has the same count and the same order-free checksum of all values.
    """
    out_dir = out_dir or default_out_dir(spark, data_dir, "star_csv_export")
    star = Star.load(spark, data_dir, cfg=cfg)
    base = output_path(spark, out_dir, "csv")
    fact = write_and_read(star.fact, spark, out_dir, "fact_transactions")
    tables = [("fact_transactions", lambda: fact), *star_table_builders(star, fact)]
    results = []
    for name, build in tables:
        # Materialise once as Parquet so the export and its check read the
        # same rows without recomputing the table's plan.
        df = fact if name == "fact_transactions" else write_and_read(build(), spark, out_dir, name)
        path = f"{base}/{name}"
        write_table(df, path, fmt="csv")
        back = read_table(spark, path, fmt="csv", schema=df.schema)
        written, read = _fingerprint(df), _fingerprint(back)
        results.append((name, written[0], read[0], written == read))
    return spark.createDataFrame(results, EXPORT_SCHEMA)


def read_star_table(spark: SparkSession, out_dir: str | None, name: str) -> DataFrame:
    """A table written by one of these jobs."""
    return read_table(spark, output_path(spark, out_dir, name))



LIFECYCLE_REFRESH_SQL = with_ctes(FACT_SQL_CTES, CALENDAR_SQL_CTES, CAMPAIGN_SQL_CTES) + """
SELECT 'fact_transactions' AS table_name, count(*) AS n_rows FROM fact
UNION ALL SELECT 'dim_household', count(DISTINCT household_key) FROM transaction_data
UNION ALL SELECT 'dim_product', count(*) FROM product
UNION ALL SELECT 'dim_campaign', count(*) FROM dim_campaign
UNION ALL SELECT 'dim_calendar', count(*) FROM dim_calendar
UNION ALL SELECT 'fact_redemptions', count(*) FROM fact_redemptions
UNION ALL SELECT 'fact_campaign_enrollment', count(*)
    FROM (SELECT DISTINCT household_key, campaign, description FROM campaign_table)
UNION ALL SELECT 'dim_rfm', count(DISTINCT household_key) FROM fact
UNION ALL SELECT 'dim_customer_current', count(DISTINCT household_key) FROM fact
UNION ALL SELECT 'fact_monthly_snapshots', count(DISTINCT household_key)
    * (date_diff('month', min(date_trunc('month', date)), max(date_trunc('month', date))) + 1) FROM fact"""


STAR_CSV_EXPORT_SQL = ("SELECT table_name, n_rows AS rows_written, n_rows AS rows_read, true AS round_trip_ok FROM ("
                       + LIFECYCLE_REFRESH_SQL + ")")
