"""Shared pieces of the jobs: output locations and SQL building blocks.

The SQL constants restate, in plain SQL over the raw tables, what the jobs
compute; tests run them in DuckDB as an independent check of the Spark plans.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import work_path
from tillscope.sources.sinks import read_table, write_table


def default_out_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` writes its tables when no ``out_dir`` is given: a folder for this
    job and input under the session's shared folder, so no run replaces files that
    the result of another job or of another input still reads."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "tables", f"{job}-{source}")


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Where a job writes table ``name``: ``out_dir`` or the session's shared folder."""
    base = out_dir.rstrip("/") if out_dir else work_path(spark, "tables")
    return f"{base}/{name}"


def write_and_read(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str,
                   fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` with ``df`` and return the written table."""
    path = output_path(spark, out_dir, name)
    write_table(df, path, fmt)
    return read_table(spark, path, fmt)


# The clean transaction fact and the rejection reason of every raw line.
FACT_SQL_CTES = """
raw_lines AS (
    SELECT t.*, coalesce(p.commodity_desc, 'UNKNOWN') AS commodity_desc
    FROM transaction_data t LEFT JOIN product p ON t.product_id = p.product_id
),
flagged AS (
    SELECT *,
        CASE
            WHEN commodity_desc ILIKE '%FUEL%' OR commodity_desc ILIKE '%GASOLINE%' THEN 'fuel_keyword'
            WHEN coalesce(sales_value > 0 AND (quantity < 0 OR sales_value < 0.05 * quantity), false)
                THEN 'unit_price'
            WHEN coalesce(quantity > 150, false) THEN 'quantity_cap'
            WHEN NOT coalesce(retail_disc <= 0, false) THEN 'retail_discount'
            WHEN day > 700 THEN 'after_cutoff'
        END AS reason
    FROM raw_lines
),
fact AS (
    SELECT household_key, basket_id, day, product_id, quantity, sales_value, retail_disc, coupon_disc,
           coupon_match_disc, trans_time, store_id, week_no,
           CAST(DATE '2024-01-01' + (day - 1) AS DATE) AS date,
           CAST(abs(retail_disc + coupon_disc) AS DECIMAL(10,2)) AS total_discount_abs
    FROM flagged WHERE reason IS NULL
)"""

# Current state per household, measured to the latest fact date.
CURRENT_SQL_CTES = """
last_purchase AS (
    SELECT household_key, max(date) AS last_purchase_date FROM fact GROUP BY household_key
),
current_state AS (
    SELECT household_key, last_purchase_date,
           CAST(date_diff('day', last_purchase_date, (SELECT max(date) FROM fact)) AS INTEGER)
               AS current_lapsed_days
    FROM last_purchase
),
dim_customer_current AS (
    SELECT *, CASE WHEN current_lapsed_days <= 14 THEN 'Active'
                   WHEN current_lapsed_days <= 30 THEN 'At-Risk'
                   WHEN current_lapsed_days < 999 THEN 'Churned'
                   ELSE 'Unknown' END AS current_status
    FROM current_state
)"""

# The calendar: every day from the first to the last raw day.
CALENDAR_SQL_CTES = """
calendar_days AS (
    SELECT CAST(d AS INTEGER) AS day
    FROM range((SELECT min(day) FROM transaction_data), (SELECT max(day) FROM transaction_data) + 1) r(d)
),
dim_calendar AS (
    SELECT CAST(DATE '2024-01-01' + (day - 1) AS DATE) AS date, day,
           CAST(isodow(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS day_of_week,
           dayname(DATE '2024-01-01' + (day - 1)) AS day_name,
           CAST(dayofmonth(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS day_of_month,
           CAST(weekofyear(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS week_of_year,
           CAST(month(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS month,
           monthname(DATE '2024-01-01' + (day - 1)) AS month_name,
           strftime(DATE '2024-01-01' + (day - 1), '%b') AS month_short,
           CAST(quarter(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS quarter,
           'Q' || quarter(DATE '2024-01-01' + (day - 1)) AS quarter_name,
           CAST(year(DATE '2024-01-01' + (day - 1)) AS INTEGER) AS year,
           strftime(DATE '2024-01-01' + (day - 1), '%Y-%m') AS year_month,
           isodow(DATE '2024-01-01' + (day - 1)) >= 6 AS is_weekend
    FROM calendar_days
)"""

# RFM metrics and rank-based scores over all purchasing households.
RFM_SQL_CTES = """
rfm_base AS (
    SELECT household_key,
           CAST(date_diff('day', max(date), (SELECT max(date) FROM fact)) AS INTEGER) AS recency_days,
           count(DISTINCT basket_id) AS frequency,
           CAST(sum(sales_value) AS DECIMAL(20,2)) AS monetary
    FROM fact GROUP BY household_key
),
rfm_ranked AS (
    SELECT *,
           CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 14 THEN 4 WHEN recency_days <= 30 THEN 3
                WHEN recency_days <= 60 THEN 2 ELSE 1 END AS r_score,
           row_number() OVER (ORDER BY frequency, household_key) AS f_rank,
           row_number() OVER (ORDER BY monetary, household_key) AS m_rank,
           count(*) OVER () AS n
    FROM rfm_base
),
rfm_scored AS (
    SELECT household_key, recency_days, frequency, monetary, r_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
               AS f_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
               AS m_score
    FROM rfm_ranked
),
dim_rfm AS (
    SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
           CASE WHEN r_score = 5 AND f_score = 4 THEN 'Champions'
                WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalists'
                WHEN r_score >= 4 THEN 'Potential Loyal'
                WHEN r_score = 3 THEN 'At Risk (Intervention)'
                WHEN r_score = 2 THEN 'Hibernating'
                ELSE 'Lost' END AS rfm_segment,
           CASE WHEN r_score >= 4 THEN 'Active' WHEN r_score = 3 THEN 'At-Risk' ELSE 'Churned' END
               AS lifecycle_stage
    FROM rfm_scored
)"""

# Purchase intervals between distinct shopping days.
INTERVALS_SQL_CTES = """
visit_days AS (SELECT DISTINCT household_key, date FROM fact),
intervals AS (
    SELECT household_key, date, prev_date, CAST(date_diff('day', prev_date, date) AS INTEGER) AS days_between
    FROM (SELECT household_key, date,
                 lag(date) OVER (PARTITION BY household_key ORDER BY date) AS prev_date
          FROM visit_days)
    WHERE prev_date IS NOT NULL
)"""

# Dated redemptions up to the cutoff, and the campaign dimension.
CAMPAIGN_SQL_CTES = """
fact_redemptions AS (
    SELECT household_key, day, coupon_upc, campaign, CAST(DATE '2024-01-01' + (day - 1) AS DATE) AS date
    FROM coupon_redempt WHERE day <= 700
),
dim_campaign AS (
    SELECT campaign, description, start_day, end_day,
           CASE description WHEN 'TypeA' THEN 'Personalized' WHEN 'TypeB' THEN 'Targeted'
                            WHEN 'TypeC' THEN 'Mass' END AS campaign_type_label,
           CAST(DATE '2024-01-01' + (start_day - 1) AS DATE) AS start_date,
           CAST(DATE '2024-01-01' + (end_day - 1) AS DATE) AS end_date,
           CAST(end_day - start_day AS INTEGER) AS duration_days
    FROM campaign_desc
)"""


def with_ctes(*blocks: str) -> str:
    """Join CTE blocks into one ``WITH`` prefix."""
    return "WITH " + ",".join(b.strip() for b in blocks) + "\n"
