"""Customer jobs: RFM scores and segments, current state and monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators import intervals as interval_ops, lifecycle as ops, measures, rfm as rfm_ops, slicing
from tillscope.plans.common import (CURRENT_SQL_CTES, FACT_SQL_CTES, RFM_SQL_CTES, default_out_dir, with_ctes,
                                    write_and_read)
from tillscope.plans.star import Star


def dim_rfm(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every purchasing household by recency, frequency and spend, label
    its segment and stage, and write the RFM table (replacing any earlier)."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "dim_rfm")
    return write_and_read(Star.load(spark, data_dir, cfg=cfg).rfm, spark, out_dir, "dim_rfm")


DIM_RFM_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + "SELECT * FROM dim_rfm"


def dim_rfm_active_quartiles(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """RFM variant whose F and M scores are value quartiles of active households."""
    return rfm_ops.dim_rfm_active_quartiles(Star.load(spark, data_dir, cfg=cfg).fact, cfg)


ACTIVE_QUARTILES_SQL_CTES = """
active_edges AS (
    SELECT quantile_cont(frequency, 0.25) AS f1, quantile_cont(frequency, 0.5) AS f2,
           quantile_cont(frequency, 0.75) AS f3,
           quantile_cont(CAST(monetary AS DOUBLE), 0.25) AS m1, quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS m2,
           quantile_cont(CAST(monetary AS DOUBLE), 0.75) AS m3
    FROM rfm_ranked WHERE r_score >= 3
),
active_scored AS (
    SELECT household_key, recency_days, frequency, monetary, r_score,
        CAST(CASE WHEN r_score >= 3 THEN 1 + (frequency > f1)::INT + (frequency > f2)::INT + (frequency > f3)::INT
             ELSE 1 END AS INTEGER) AS f_score,
        CAST(CASE WHEN r_score >= 3 THEN 1 + (CAST(monetary AS DOUBLE) > m1)::INT
             + (CAST(monetary AS DOUBLE) > m2)::INT + (CAST(monetary AS DOUBLE) > m3)::INT
             ELSE 1 END AS INTEGER) AS m_score
    FROM rfm_ranked, active_edges
)"""

DIM_RFM_ACTIVE_QUARTILES_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES, ACTIVE_QUARTILES_SQL_CTES) + """
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       CASE WHEN r_score = 5 AND f_score = 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalists'
            WHEN r_score >= 4 THEN 'Potential Loyal'
            WHEN r_score = 3 THEN 'At Risk (Intervention)'
            WHEN r_score = 2 THEN 'Hibernating'
            ELSE 'Lost' END AS rfm_segment,
       CASE WHEN r_score >= 4 THEN 'Active' WHEN r_score = 3 THEN 'At-Risk' ELSE 'Churned' END AS lifecycle_stage
FROM active_scored"""


def segment_validation(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean inactivity per segment built on active-household frequency quartiles."""
    return rfm_ops.segment_validation(Star.load(spark, data_dir, cfg=cfg).fact, cfg)


SEGMENT_VALIDATION_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES, ACTIVE_QUARTILES_SQL_CTES) + """
SELECT segment, avg(recency_days) AS avg_days_inactive, count(*) AS households FROM (
    SELECT recency_days,
       CASE WHEN r_score = 5 AND f_score = 4 THEN 'Champion'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalist'
            WHEN r_score >= 4 THEN 'Potential Loyal'
            WHEN r_score = 3 THEN 'At Risk (Intervention)'
            WHEN r_score = 2 THEN 'Hibernating'
            ELSE 'Lost' END AS segment
    FROM active_scored)
GROUP BY segment"""


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and mean recency per RFM segment and lifecycle stage."""
    return rfm_ops.segment_distribution(Star.load(spark, data_dir).rfm)


SEGMENT_DISTRIBUTION_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT *, CAST(row_number() OVER (ORDER BY avg_recency_days, rfm_segment, lifecycle_stage) AS INTEGER) AS order_no
FROM (SELECT rfm_segment, lifecycle_stage, count(*) AS households, avg(recency_days) AS avg_recency_days
      FROM dim_rfm GROUP BY rfm_segment, lifecycle_stage)"""


def rfm_averages_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average recency, frequency and spend per segment and overall."""
    return rfm_ops.rfm_averages_by_segment(Star.load(spark, data_dir).rfm)


RFM_AVERAGES_BY_SEGMENT_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT rfm_segment, avg(recency_days) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM dim_rfm GROUP BY ROLLUP (rfm_segment)"""


def rfm_score_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the R, F and M digits shared by all its households."""
    return rfm_ops.rfm_score_display(Star.load(spark, data_dir).rfm)


RFM_SCORE_DISPLAY_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT rfm_segment,
       coalesce(CASE WHEN min(r_score) = max(r_score) THEN CAST(min(r_score) AS VARCHAR) END, '')
       || coalesce(CASE WHEN min(f_score) = max(f_score) THEN CAST(min(f_score) AS VARCHAR) END, '')
       || coalesce(CASE WHEN min(m_score) = max(m_score) THEN CAST(min(m_score) AS VARCHAR) END, '')
       AS score_display
FROM dim_rfm GROUP BY rfm_segment"""


def high_value_lapsing(spark: SparkSession, data_dir: str, min_m: int = 4) -> DataFrame:
    """At-risk and churned households in the top monetary quartile (win-back targets)."""
    return rfm_ops.high_value_lapsing(Star.load(spark, data_dir).rfm, min_m)


HIGH_VALUE_LAPSING_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT household_key, recency_days, frequency, monetary, rfm_segment, lifecycle_stage
FROM dim_rfm WHERE lifecycle_stage IN ('At-Risk', 'Churned') AND m_score >= 4"""


def threshold_sensitivity(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households each candidate churn threshold would flag now."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return interval_ops.threshold_sensitivity(star.current.withColumnRenamed("current_lapsed_days", "recency_days"), cfg)


THRESHOLD_SENSITIVITY_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT w.threshold, w.lo, w.hi, count(r.household_key) AS n
FROM (VALUES (15, 7, 15), (30, 15, 30), (90, 60, 90)) w(threshold, lo, hi)
LEFT JOIN rfm_base r ON r.recency_days BETWEEN w.lo AND w.hi
GROUP BY w.threshold, w.lo, w.hi"""


def dim_customer_current(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current lifecycle state per household; written, replacing any earlier."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "dim_customer_current")
    return write_and_read(Star.load(spark, data_dir, cfg=cfg).current, spark, out_dir, "dim_customer_current")


DIM_CUSTOMER_CURRENT_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + "SELECT * FROM dim_customer_current"


def customer_status_binary(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two-state status: churned after more than 30 days without a purchase."""
    return ops.customer_status_binary(Star.load(spark, data_dir, cfg=cfg).fact, cfg)


CUSTOMER_STATUS_BINARY_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """
SELECT household_key, last_purchase_date, current_lapsed_days AS days_since_prior,
       CASE WHEN current_lapsed_days > 30 THEN 'Churned' ELSE 'Active' END AS status
FROM current_state"""


def recency_by_household_dashboard(spark: SparkSession, data_dir: str,
                                   cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days from each household's last purchase to the last calendar date."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.recency_by_household_dashboard(star.fact, star.as_of, cfg)


RECENCY_BY_HOUSEHOLD_DASHBOARD_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """
SELECT household_key, last_purchase_date, d AS days_since_last_purchase,
       CASE WHEN d <= 14 THEN 'Active' WHEN d <= 30 THEN 'At-Risk' ELSE 'Churned' END AS lifecycle_stage
FROM (SELECT *, CAST(date_diff('day', last_purchase_date,
             (SELECT CAST(DATE '2024-01-01' + (max(day) - 1) AS DATE) FROM transaction_data)) AS INTEGER) AS d
      FROM last_purchase)"""


def current_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households now active, at risk and churned, and the churn rate."""
    return ops.current_status_counts(Star.load(spark, data_dir).current)


CURRENT_STATUS_COUNTS_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """
SELECT count(*) FILTER (WHERE current_status = 'Active') AS active_households,
       count(*) FILTER (WHERE current_status = 'At-Risk') AS at_risk_households,
       count(*) FILTER (WHERE current_status = 'Churned') AS churned_households,
       count(*) AS all_households,
       coalesce(count(*) FILTER (WHERE current_status = 'Churned') / NULLIF(count(*), 0), 0) AS churn_rate
FROM dim_customer_current"""


def at_risk_headline(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many households are at risk now and what they spent in the last
    365 days to the last calendar date: the programme's headline figure."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return measures.at_risk_headline(star.fact, star.as_of, cfg)


AS_OF_SQL = "(SELECT CAST(DATE '2024-01-01' + (max(day) - 1) AS DATE) FROM transaction_data)"

AT_RISK_HEADLINE_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + f"""
SELECT (SELECT count(*) FROM dim_customer_current WHERE current_status = 'At-Risk') AS at_risk_households,
       CAST(coalesce((SELECT sum(f.sales_value) FROM fact f
                      JOIN dim_customer_current c ON f.household_key = c.household_key
                      WHERE c.current_status = 'At-Risk'
                        AND f.date BETWEEN {AS_OF_SQL} - 364 AND {AS_OF_SQL}), 0) AS DECIMAL(20,2))
           AS at_risk_sales_ltm"""


def at_risk_drillthrough(spark: SparkSession, data_dir: str, status: str = "At-Risk") -> DataFrame:
    """Every clean purchase line of the households now in ``status``."""
    star = Star.load(spark, data_dir)
    return ops.at_risk_drillthrough(star.fact, star.current, status)


AT_RISK_DRILLTHROUGH_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """
SELECT c.household_key, c.current_lapsed_days, c.last_purchase_date, f.basket_id, f.date, f.product_id,
       f.quantity, f.sales_value
FROM fact f JOIN dim_customer_current c ON f.household_key = c.household_key
WHERE c.current_status = 'At-Risk'"""


def fact_monthly_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Household-by-month history; written, replacing any earlier version."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "fact_monthly_snapshots")
    snapshots = ops.fact_monthly_snapshots(Star.load(spark, data_dir, cfg=cfg).fact, cfg)
    return write_and_read(snapshots, spark, out_dir, "fact_monthly_snapshots")


SNAPSHOT_SQL_CTES = """
monthly AS (
    SELECT household_key, CAST(date_trunc('month', date) AS DATE) AS month_start,
           CAST(sum(sales_value) AS DECIMAL(20,2)) AS monthly_spend, count(DISTINCT basket_id) AS monthly_visits,
           max(date) AS last_in_month
    FROM fact GROUP BY 1, 2
),
months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM range((SELECT min(month_start) FROM monthly), (SELECT max(month_start) FROM monthly) + INTERVAL 1 MONTH,
               INTERVAL 1 MONTH) r(m)
),
spine AS (SELECT h.household_key, m.month_start FROM (SELECT DISTINCT household_key FROM monthly) h, months m),
snap AS (
    SELECT s.household_key, s.month_start, CAST(last_day(s.month_start) AS DATE) AS month_end,
           CAST(coalesce(mo.monthly_spend, 0) AS DECIMAL(20,2)) AS monthly_spend,
           CAST(coalesce(mo.monthly_visits, 0) AS BIGINT) AS monthly_visits,
           max(mo.last_in_month) OVER (PARTITION BY s.household_key ORDER BY s.month_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_any
    FROM spine s LEFT JOIN monthly mo ON s.household_key = mo.household_key AND s.month_start = mo.month_start
),
fact_monthly_snapshots AS (
    SELECT household_key, month_start, month_end, monthly_spend, monthly_visits,
           CAST(sum(monthly_spend) OVER (PARTITION BY household_key ORDER BY month_start
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
               AS rolling_3m_spend,
           CAST(coalesce(date_diff('day', last_any, month_end), 999) AS INTEGER) AS lapsed_days,
           CASE WHEN coalesce(date_diff('day', last_any, month_end), 999) <= 14 THEN 'Active'
                WHEN coalesce(date_diff('day', last_any, month_end), 999) <= 30 THEN 'At-Risk'
                WHEN coalesce(date_diff('day', last_any, month_end), 999) < 999 THEN 'Churned'
                ELSE 'New/Unknown' END AS status
    FROM snap
)"""

FACT_MONTHLY_SNAPSHOTS_SQL = with_ctes(FACT_SQL_CTES, SNAPSHOT_SQL_CTES) + "SELECT * FROM fact_monthly_snapshots"


def status_trend(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households per lifecycle status per month, from the monthly snapshots."""
    return ops.status_trend(ops.fact_monthly_snapshots(Star.load(spark, data_dir, cfg=cfg).fact, cfg))


STATUS_TREND_SQL = with_ctes(FACT_SQL_CTES, SNAPSHOT_SQL_CTES) + """
SELECT month_start, status, count(*) AS households FROM fact_monthly_snapshots GROUP BY month_start, status"""



def status_transitions(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households moving between snapshot statuses from one month to the next:
    the flows behind the monthly status counts (for example Active to At-Risk)."""
    snapshots = ops.fact_monthly_snapshots(Star.load(spark, data_dir, cfg=cfg).fact, cfg)
    return slicing.status_transitions(snapshots)


STATUS_TRANSITIONS_SQL = with_ctes(FACT_SQL_CTES, SNAPSHOT_SQL_CTES) + """
SELECT month_start, from_status, to_status, count(*) AS households FROM (
    SELECT month_start, status AS to_status,
           lag(status) OVER (PARTITION BY household_key ORDER BY month_start) AS from_status
    FROM fact_monthly_snapshots)
WHERE from_status IS NOT NULL GROUP BY month_start, from_status, to_status"""


def sales_kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales, lines, baskets, households and average basket value per RFM
    segment: the dashboard's cross-filter between segments and sales KPIs."""
    star = Star.load(spark, data_dir)
    return slicing.kpis_by_household_labels(star.fact, star.rfm, ["rfm_segment"])


SALES_KPIS_BY_SEGMENT_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT r.rfm_segment, CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS total_gross_sales, count(*) AS total_transactions,
       count(DISTINCT f.basket_id) AS total_baskets, count(DISTINCT f.household_key) AS households,
       coalesce(CAST(sum(f.sales_value) AS DOUBLE) / NULLIF(count(DISTINCT f.basket_id), 0), 0) AS average_order_value
FROM fact f LEFT JOIN dim_rfm r ON f.household_key = r.household_key
GROUP BY r.rfm_segment"""


def sales_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs per age band and income band of the household dimension
    (households without demographics fall in the 'Unknown' bands)."""
    star = Star.load(spark, data_dir)
    return slicing.kpis_by_household_labels(star.fact, star.households, ["age_desc", "income_desc"])


SALES_BY_DEMOGRAPHIC_SQL = with_ctes(FACT_SQL_CTES) + """,
demo AS (SELECT DISTINCT * FROM hh_demographic),
hh AS (SELECT h.household_key,
              CASE WHEN d.age_desc IS NULL OR d.age_desc = 'None' THEN 'Unknown' ELSE d.age_desc END AS age_desc,
              CASE WHEN d.income_desc IS NULL OR d.income_desc = 'None' THEN 'Unknown' ELSE d.income_desc END
                  AS income_desc
       FROM (SELECT DISTINCT household_key FROM transaction_data) h
       LEFT JOIN demo d ON h.household_key = d.household_key)
SELECT hh.age_desc, hh.income_desc, CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS total_gross_sales,
       count(*) AS total_transactions, count(DISTINCT f.basket_id) AS total_baskets,
       count(DISTINCT f.household_key) AS households,
       coalesce(CAST(sum(f.sales_value) AS DOUBLE) / NULLIF(count(DISTINCT f.basket_id), 0), 0) AS average_order_value
FROM fact f LEFT JOIN hh ON f.household_key = hh.household_key
GROUP BY hh.age_desc, hh.income_desc"""


def segment_migration(spark: SparkSession, data_dir: str, lookback_days: int = 90,
                      cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households moving between RFM segments over the last ``lookback_days``:
    each household's segment scored as of the earlier date against its segment
    now, for tracking win-back and decline."""
    return rfm_ops.segment_migration(Star.load(spark, data_dir, cfg=cfg).fact, lookback_days, cfg)


def _rfm_as_of_sql(name: str, as_of: str) -> str:
    """RFM segments scored as of the date expression ``as_of``, as CTEs ``{name}_*``."""
    return f"""
{name}_base AS (
    SELECT household_key, CAST(date_diff('day', max(date), {as_of}) AS INTEGER) AS recency_days,
           count(DISTINCT basket_id) AS frequency, sum(sales_value) AS monetary
    FROM fact WHERE date <= {as_of} GROUP BY household_key
),
{name}_ranked AS (
    SELECT *,
           CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 14 THEN 4 WHEN recency_days <= 30 THEN 3
                WHEN recency_days <= 60 THEN 2 ELSE 1 END AS r_score,
           row_number() OVER (ORDER BY frequency, household_key) AS f_rank, count(*) OVER () AS n
    FROM {name}_base
),
{name} AS (
    SELECT household_key,
           CASE WHEN r_score = 5 AND f_score = 4 THEN 'Champions'
                WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalists'
                WHEN r_score >= 4 THEN 'Potential Loyal'
                WHEN r_score = 3 THEN 'At Risk (Intervention)'
                WHEN r_score = 2 THEN 'Hibernating'
                ELSE 'Lost' END AS segment
    FROM (SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (f_rank - 1) + n - 2) // (n - 1)) END AS f_score
          FROM {name}_ranked)
)"""


SEGMENT_MIGRATION_SQL = with_ctes(
    FACT_SQL_CTES, _rfm_as_of_sql("seg_now", "(SELECT max(date) FROM fact)"),
    _rfm_as_of_sql("seg_before", "CAST((SELECT max(date) FROM fact) - INTERVAL 90 DAY AS DATE)")) + """
SELECT b.segment AS from_segment, n.segment AS to_segment, count(*) AS households
FROM seg_now n LEFT JOIN seg_before b ON n.household_key = b.household_key
GROUP BY b.segment, n.segment"""


def rfm_history(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The RFM table scored as of every month end: how each household's
    recency, frequency, spend, segment and stage evolved, month by month."""
    return rfm_ops.rfm_history(Star.load(spark, data_dir, cfg=cfg).fact, cfg)


# RFM scored as of every month end, as the CTE block ``rfm_history``.
RFM_HISTORY_SQL_CTES = """
monthly AS (SELECT household_key, CAST(date_trunc('month', date) AS DATE) AS month, sum(sales_value) AS s,
                   max(date) AS last_in_month
            FROM fact GROUP BY 1, 2),
first_seen AS (SELECT household_key, CAST(date_trunc('month', min(date)) AS DATE) AS month
               FROM fact GROUP BY household_key, basket_id),
new_baskets AS (SELECT household_key, month, count(*) AS nb FROM first_seen GROUP BY 1, 2),
months AS (SELECT CAST(m AS DATE) AS month
           FROM range((SELECT min(month) FROM monthly), (SELECT max(month) FROM monthly) + INTERVAL 1 MONTH,
                      INTERVAL 1 MONTH) r(m)),
spine AS (SELECT h.household_key, mo.month
          FROM (SELECT household_key, min(month) AS first_month FROM monthly GROUP BY 1) h
          JOIN months mo ON mo.month >= h.first_month),
cum AS (
    SELECT s.household_key, CAST(last_day(s.month) AS DATE) AS month_end,
           CAST(date_diff('day', max(m.last_in_month) OVER w, last_day(s.month)) AS INTEGER) AS recency_days,
           CAST(sum(coalesce(n.nb, 0)) OVER w AS BIGINT) AS frequency,
           CAST(sum(coalesce(m.s, 0)) OVER w AS DECIMAL(20,2)) AS monetary
    FROM spine s
    LEFT JOIN monthly m ON s.household_key = m.household_key AND s.month = m.month
    LEFT JOIN new_baskets n ON s.household_key = n.household_key AND s.month = n.month
    WINDOW w AS (PARTITION BY s.household_key ORDER BY s.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ranked AS (
    SELECT *,
           CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 14 THEN 4 WHEN recency_days <= 30 THEN 3
                WHEN recency_days <= 60 THEN 2 ELSE 1 END AS r_score,
           row_number() OVER (PARTITION BY month_end ORDER BY frequency, household_key) AS f_rank,
           row_number() OVER (PARTITION BY month_end ORDER BY monetary, household_key) AS m_rank,
           count(*) OVER (PARTITION BY month_end) AS n
    FROM cum
),
scored AS (
    SELECT household_key, month_end, recency_days, frequency, monetary, r_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
               AS f_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
               AS m_score
    FROM ranked
),
rfm_history AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       CASE WHEN r_score = 5 AND f_score = 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalists'
            WHEN r_score >= 4 THEN 'Potential Loyal'
            WHEN r_score = 3 THEN 'At Risk (Intervention)'
            WHEN r_score = 2 THEN 'Hibernating'
            ELSE 'Lost' END AS rfm_segment,
       CASE WHEN r_score >= 4 THEN 'Active' WHEN r_score = 3 THEN 'At-Risk' ELSE 'Churned' END AS lifecycle_stage
FROM scored
)"""

RFM_HISTORY_SQL = with_ctes(FACT_SQL_CTES, RFM_HISTORY_SQL_CTES) + "SELECT * FROM rfm_history"
