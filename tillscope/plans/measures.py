"""Dashboard measure jobs: sales KPIs, shares, rolling windows and slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import lifecycle_status, year_month
from tillscope.operators import measures as ops, reach, slicing
from tillscope.plans.common import (CALENDAR_SQL_CTES, CURRENT_SQL_CTES, FACT_SQL_CTES, RFM_SQL_CTES,
                                    default_out_dir, with_ctes, write_and_read)
from tillscope.plans.customers import AS_OF_SQL
from tillscope.plans.star import Star


def sales_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales, lines, baskets and average basket value per month."""
    return ops.sales_kpis_by_month(Star.load(spark, data_dir).fact)


SALES_KPIS_BY_MONTH_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT strftime(date, '%Y-%m') AS year_month, CAST(sum(sales_value) AS DECIMAL(20,2)) AS total_gross_sales,
       count(*) AS total_transactions, count(DISTINCT basket_id) AS total_baskets,
       coalesce(CAST(sum(sales_value) AS DOUBLE) / NULLIF(count(DISTINCT basket_id), 0), 0) AS average_order_value
FROM fact GROUP BY 1"""


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of total clean sales."""
    star = Star.load(spark, data_dir)
    return ops.category_sales_share(star.fact, star.raw.product)


CATEGORY_SALES_SHARE_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT department, department_sales, total_sales,
       coalesce(CAST(department_sales AS DOUBLE) / NULLIF(CAST(total_sales AS DOUBLE), 0), 0) AS share
FROM (SELECT p.department, CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS department_sales,
             CAST(sum(sum(f.sales_value)) OVER () AS DECIMAL(20,2)) AS total_sales
      FROM fact f LEFT JOIN product p ON f.product_id = p.product_id GROUP BY p.department)"""


def private_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department's sales from private-label products."""
    star = Star.load(spark, data_dir)
    return ops.private_label_share(star.fact, star.raw.product)


PRIVATE_LABEL_SHARE_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT department, private_sales, department_sales,
       coalesce(CAST(private_sales AS DOUBLE) / NULLIF(CAST(department_sales AS DOUBLE), 0), 0)
           AS private_label_share
FROM (SELECT p.department,
             CAST(coalesce(sum(f.sales_value) FILTER (WHERE p.brand = 'Private'), 0) AS DECIMAL(20,2))
                 AS private_sales,
             CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS department_sales
      FROM fact f LEFT JOIN product p ON f.product_id = p.product_id GROUP BY p.department)"""


def segment_sales_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM segment's share of sales within each department."""
    star = Star.load(spark, data_dir)
    return ops.segment_sales_contribution(star.fact, star.raw.product, star.rfm)


SEGMENT_SALES_CONTRIBUTION_SQL = with_ctes(FACT_SQL_CTES, RFM_SQL_CTES) + """
SELECT rfm_segment, department, segment_sales, department_sales,
       coalesce(CAST(segment_sales AS DOUBLE) / NULLIF(CAST(department_sales AS DOUBLE), 0), 0) AS share
FROM (SELECT r.rfm_segment, p.department, CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS segment_sales,
             CAST(sum(sum(f.sales_value)) OVER (PARTITION BY p.department) AS DECIMAL(20,2)) AS department_sales
      FROM fact f JOIN dim_rfm r ON f.household_key = r.household_key
      LEFT JOIN product p ON f.product_id = p.product_id
      GROUP BY r.rfm_segment, p.department)"""


def sales_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales against the same month a year earlier."""
    star = Star.load(spark, data_dir)
    return ops.sales_yoy_by_month(star.fact, star.calendar)


SALES_YOY_BY_MONTH_SQL = with_ctes(FACT_SQL_CTES, CALENDAR_SQL_CTES) + """,
cur AS (SELECT strftime(date, '%Y-%m') AS year_month, sum(sales_value) AS s FROM fact GROUP BY 1),
prior AS (SELECT strftime(CAST(date + INTERVAL 12 MONTH AS DATE), '%Y-%m') AS year_month, sum(sales_value) AS s
          FROM fact GROUP BY 1),
m AS (SELECT DISTINCT year_month FROM dim_calendar),
j AS (SELECT m.year_month, CAST(coalesce(cur.s, 0) AS DECIMAL(20,2)) AS sales,
             CAST(coalesce(prior.s, 0) AS DECIMAL(20,2)) AS prior_sales
      FROM m LEFT JOIN cur ON m.year_month = cur.year_month LEFT JOIN prior ON m.year_month = prior.year_month)
SELECT year_month, sales, prior_sales, CAST(sales - prior_sales AS DECIMAL(20,2)) AS sales_yoy,
       coalesce(CAST(sales - prior_sales AS DOUBLE) / NULLIF(CAST(prior_sales AS DOUBLE), 0), 0) AS sales_yoy_pct
FROM j"""


def sales_ltm_by_department(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-365-day sales to the last calendar date, per department."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.sales_ltm_by_department(star.fact, star.raw.product, star.as_of, cfg)


SALES_LTM_BY_DEPARTMENT_SQL = with_ctes(FACT_SQL_CTES) + f""",
lines AS (SELECT f.*, p.department FROM fact f LEFT JOIN product p ON f.product_id = p.product_id),
depts AS (SELECT DISTINCT department FROM product
          UNION SELECT NULL FROM lines WHERE department IS NULL)
SELECT d.department,
       CAST(coalesce((SELECT sum(l.sales_value) FROM lines l
                      WHERE l.department IS NOT DISTINCT FROM d.department
                        AND l.date BETWEEN {AS_OF_SQL} - 364 AND {AS_OF_SQL}), 0) AS DECIMAL(20,2)) AS sales_ltm
FROM depts d"""


def at_risk_sales_by_department(spark: SparkSession, data_dir: str,
                                cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-365-day sales of households now at risk, per department."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.at_risk_sales_by_department(star.fact, star.raw.product, star.current, star.as_of, cfg)


AT_RISK_SALES_BY_DEPARTMENT_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + f""",
lines AS (SELECT f.sales_value, p.department
          FROM fact f JOIN dim_customer_current c ON f.household_key = c.household_key
          LEFT JOIN product p ON f.product_id = p.product_id
          WHERE c.current_status = 'At-Risk' AND f.date BETWEEN {AS_OF_SQL} - 364 AND {AS_OF_SQL}),
depts AS (SELECT DISTINCT department FROM product
          UNION SELECT NULL FROM lines WHERE department IS NULL)
SELECT d.department,
       CAST(coalesce((SELECT sum(l.sales_value) FROM lines l
                      WHERE l.department IS NOT DISTINCT FROM d.department), 0) AS DECIMAL(20,2)) AS at_risk_sales
FROM depts d"""


def selected_date_range_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Jan 1, 2024 - Mar 31, 2024' label of each calendar quarter."""
    return ops.selected_date_range_by_quarter(Star.load(spark, data_dir).calendar)


SELECTED_DATE_RANGE_BY_QUARTER_SQL = with_ctes(CALENDAR_SQL_CTES) + """
SELECT year, quarter, strftime(min(date), '%b %-d, %Y') || ' - ' || strftime(max(date), '%b %-d, %Y') AS date_range
FROM dim_calendar GROUP BY year, quarter"""


def empty_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and month slices with no sales: the no-data message."""
    star = Star.load(spark, data_dir)
    return ops.empty_slices(star.fact, star.raw.product, star.calendar)


EMPTY_SLICES_SQL = with_ctes(FACT_SQL_CTES, CALENDAR_SQL_CTES) + """,
sold AS (SELECT DISTINCT p.department, strftime(f.date, '%Y-%m') AS year_month
         FROM fact f JOIN product p ON f.product_id = p.product_id)
SELECT d.department, m.year_month,
       CASE WHEN s.department IS NULL THEN 'No data for selected filters' END AS message
FROM (SELECT DISTINCT department FROM product) d
CROSS JOIN (SELECT DISTINCT year_month FROM dim_calendar) m
LEFT JOIN sold s ON s.department = d.department AND s.year_month = m.year_month"""


def distinct_counts_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Sketch estimates of distinct households and baskets per month, with exact
    line counts.

    HyperLogLog sketches of ``2**lg_config_k`` buckets (relative standard error
    about 0.4% at the default, exact-like for small months) are built per task
    and merged, so memory per month is bounded whatever the month's size.
    """
    fact = Star.load(spark, data_dir).fact
    return fact.groupBy(year_month(F.col("date")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("household_key", lg_config_k)).alias("households"),
        F.hll_sketch_estimate(F.hll_sketch_agg("basket_id", lg_config_k)).alias("baskets"),
        F.count(F.lit(1)).alias("lines"))


# Per-day totals that the daily sales stream maintains.
DAILY_SALES_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT date, CAST(sum(sales_value) AS DECIMAL(20,2)) AS sales, count(*) AS lines,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households
FROM fact GROUP BY date"""


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: gross sales, lines, baskets, shoppers, average basket value,
    shoppers now at risk and their share, and promotional lift of units."""
    star = Star.load(spark, data_dir)
    return slicing.store_performance(star.fact, star.raw.causal_data)


STORE_PERFORMANCE_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """,
codes AS (
    SELECT product_id, store_id, week_no, min(display) AS display, min(mailer) AS mailer
    FROM (SELECT DISTINCT product_id, store_id, week_no, display, mailer FROM causal_data)
    GROUP BY 1, 2, 3 HAVING count(*) = 1
),
units AS (
    SELECT u.store_id, sum(u.units) AS total_units,
           coalesce(sum(u.units) FILTER (WHERE c.display = '0' AND c.mailer = '0'), 0) AS base
    FROM (SELECT product_id, store_id, week_no, coalesce(sum(quantity), 0) AS units FROM fact GROUP BY 1, 2, 3) u
    LEFT JOIN codes c ON u.product_id = c.product_id AND u.store_id = c.store_id AND u.week_no = c.week_no
    GROUP BY u.store_id
),
kpis AS (
    SELECT f.store_id, CAST(sum(f.sales_value) AS DECIMAL(20,2)) AS total_gross_sales, count(*) AS total_transactions,
           count(DISTINCT f.basket_id) AS total_baskets, count(DISTINCT f.household_key) AS households,
           count(DISTINCT f.household_key) FILTER (WHERE c.current_status = 'At-Risk') AS at_risk_households
    FROM fact f LEFT JOIN dim_customer_current c ON f.household_key = c.household_key
    GROUP BY f.store_id
)
SELECT k.store_id, total_gross_sales, total_transactions, total_baskets, households,
       coalesce(CAST(total_gross_sales AS DOUBLE) / NULLIF(total_baskets, 0), 0) AS average_order_value,
       at_risk_households, coalesce(at_risk_households / NULLIF(households, 0), 0) AS at_risk_share,
       CAST(total_units AS BIGINT) AS total_units, CAST(base AS BIGINT) AS baseline_units,
       coalesce(CAST(total_units - base AS DOUBLE) / NULLIF(base, 0), 0) AS promotional_lift
FROM kpis k JOIN units u ON k.store_id IS NOT DISTINCT FROM u.store_id"""


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product categories are bought together more often than chance."""
    star = Star.load(spark, data_dir)
    return ops.basket_affinity(star.fact, star.raw.product)


# The dashboard's opening slice: fresh food and staples for segments worth keeping.
SLICE_BY = ("department", "rfm_segment")
SLICE_WHERE = {"department": ("GROCERY", "PRODUCE", "MEAT"),
               "rfm_segment": ("Champions", "Loyalists", "At Risk (Intervention)")}


def sliced_sales_measures(spark: SparkSession, data_dir: str, by: tuple[str, ...] = SLICE_BY,
                          where: dict[str, tuple[str, ...]] | None = None, year: int = 2025) -> DataFrame:
    """Sales measures of a year by any attributes of products, households (their segment and current
    status included) and the calendar, under filters on others."""
    star = Star.load(spark, data_dir)
    state = star.rfm.select("household_key", "rfm_segment", "lifecycle_stage", lifecycle_status("recency_days").alias("current_status"))
    households = star.households.join(state, "household_key", "left")
    return slicing.sliced_sales_measures(star.fact, star.raw.product, households, star.as_of, by,
                                         SLICE_WHERE if where is None else where, year, star.calendar.drop("day", "year", "year_month"))


def sales_pivot_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures for every combination of period, department and current customer status, with
    all subtotals: one table behind the dashboard's filters."""
    star = Star.load(spark, data_dir)
    return reach.sales_pivot(star.fact, star.raw.product, star.current)


SALES_PIVOT_WITH_TOTALS_SQL = with_ctes(FACT_SQL_CTES, CURRENT_SQL_CTES) + """,
labelled AS (
    SELECT f.sales_value, f.basket_id, p.department, c.current_status,
           unnest(['all', strftime(f.date, '%Y'), year(f.date) || '-Q' || quarter(f.date), strftime(f.date, '%Y-%m')]) AS period
    FROM fact f LEFT JOIN product p ON f.product_id = p.product_id
    JOIN dim_customer_current c ON f.household_key = c.household_key
)
SELECT period, grouping(department) = 1 AS all_departments, department, grouping(current_status) = 1 AS all_statuses,
       current_status, CAST(sum(sales_value) AS DECIMAL(20,2)) AS total_gross_sales, count(*) AS total_transactions,
       count(DISTINCT basket_id) AS total_baskets,
       CAST(sum(sales_value) AS DOUBLE) / count(DISTINCT basket_id) AS average_order_value
FROM labelled
GROUP BY GROUPING SETS ((period, department, current_status), (period, department), (period, current_status), (period))"""


# Groups of departments whose reach the category managers follow.
DEPARTMENT_GROUPS = {"fresh": ("PRODUCE", "MEAT", "DELI", "BAKERY"), "pantry": ("GROCERY", "FROZEN")}


def reach_to_date(spark: SparkSession, data_dir: str, groups: Mapping[str, Sequence[str]] = DEPARTMENT_GROUPS,
                  out_dir: str | None = None) -> DataFrame:
    """Distinct baskets and households that groups of departments have reached since January.

    Writes the summary per month and department, then answers from it alone;
    ``operators.reach.reach_to_date`` takes the written table and any other groups."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "reach_to_date")
    star = Star.load(spark, data_dir)
    summary = write_and_read(reach.reach_summary(star.fact, star.raw.product), spark, out_dir, "reach_summary")
    return reach.reach_to_date(summary, groups)


REACH_TO_DATE_SQL = with_ctes(FACT_SQL_CTES) + """,
months AS (
    SELECT CAST(unnest(generate_series(min(date_trunc('month', date)), max(date_trunc('month', date)), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM fact
),
department_groups AS (
    SELECT 'fresh' AS department_group, unnest(['PRODUCE', 'MEAT', 'DELI', 'BAKERY']) AS department
    UNION ALL SELECT 'pantry', unnest(['GROCERY', 'FROZEN'])
),
sold AS (
    SELECT g.department_group, f.date, f.basket_id, f.household_key
    FROM fact f JOIN product p ON f.product_id = p.product_id JOIN department_groups g ON p.department = g.department
)
SELECT g.department_group, strftime(m, '%Y-%m') AS year_month,
       count(DISTINCT s.basket_id) AS total_baskets, count(DISTINCT s.household_key) AS total_households
FROM months CROSS JOIN (SELECT DISTINCT department_group FROM department_groups) g
LEFT JOIN sold s ON s.department_group = g.department_group AND year(s.date) = year(m) AND s.date < m + INTERVAL 1 MONTH
GROUP BY 1, 2"""
