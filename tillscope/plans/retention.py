"""Jobs on how long households stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.distributed import checkpointed
from tillscope.operators import retention as ops
from tillscope.plans.common import FACT_SQL_CTES, default_out_dir, with_ctes, write_and_read
from tillscope.plans.star import Star


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new households that still shop in later months, and their sales."""
    return ops.retention_by_cohort(Star.load(spark, data_dir).fact)


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a household still returns after each length of absence."""
    star = Star.load(spark, data_dir)
    return ops.return_curve(star.fact, star.current)


def customer_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every household's lifecycle status as dated periods; written, replacing any earlier table."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "customer_status_history")
    history = ops.customer_status_history(Star.load(spark, data_dir).fact)
    return write_and_read(history, spark, out_dir, "customer_status_history")


def sales_by_prior_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's sales comes from households that were slipping away before they bought."""
    return ops.sales_by_prior_status(Star.load(spark, data_dir).fact)


SALES_BY_PRIOR_STATUS_SQL = with_ctes(FACT_SQL_CTES) + """,
visits AS (
    SELECT household_key, date, date - 1 - lag(date) OVER (PARTITION BY household_key ORDER BY date) AS lapse
    FROM (SELECT DISTINCT household_key, date FROM fact)
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
       CASE WHEN lapse IS NULL THEN 'New' WHEN lapse <= 14 THEN 'Active' WHEN lapse <= 30 THEN 'At-Risk'
            WHEN lapse < 999 THEN 'Churned' ELSE 'Unknown' END AS status_before,
       CAST(sum(sales_value) AS DECIMAL(20,2)) AS sales, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       count(DISTINCT household_key) AS households
FROM fact JOIN visits USING (household_key, date) GROUP BY 1, 2"""


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which households still shopping will be lost in the next 30 days; prints how well the
    back-test ranks them."""
    predicted = checkpointed(ops.churn_prediction(Star.load(spark, data_dir).fact))
    print("churn back-test:", ops.ranking_quality(predicted).first().asDict())
    return predicted


def household_churn_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's own churn threshold, so that a weekly shopper is flagged sooner than a monthly
    one; prints how often the thresholds of the back-test were exceeded."""
    fact = Star.load(spark, data_dir).fact
    thresholds = checkpointed(ops.household_churn_thresholds(fact))
    for row in ops.exceeded_thresholds(fact, thresholds).collect():
        print(f"churn thresholds exceeded by {row.share:.1%} of {row.households} {'rare' if row.rare else 'frequent'} shoppers")
    return thresholds
