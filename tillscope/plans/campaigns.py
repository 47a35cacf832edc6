"""Campaign jobs: cohorts, pre/post sales, difference-in-differences lift,
redemption counts and the campaign scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import lifecycle_status
from tillscope.operators import attribution as ops, measures, rfm
from tillscope.plans.common import CAMPAIGN_SQL_CTES, CURRENT_SQL_CTES, FACT_SQL_CTES, RFM_SQL_CTES, with_ctes
from tillscope.plans.customers import RFM_HISTORY_SQL_CTES
from tillscope.plans.star import Star


def _cohorts(star: Star) -> DataFrame:
    return ops.campaign_cohorts(star.campaigns, star.raw.campaign_table, star.redemptions)


def _pre_post(star: Star) -> DataFrame:
    return ops.cohort_pre_post(_cohorts(star), star.campaigns, star.fact, star.cfg)


def campaign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment (redeemed during the campaign) and control (enrolled, never
    redeemed it) households of each campaign."""
    return _cohorts(Star.load(spark, data_dir))


COHORT_SQL_CTES = """
cohorts AS (
    SELECT DISTINCT r.campaign, r.household_key, 'treatment' AS cohort
    FROM fact_redemptions r JOIN campaign_desc c ON r.campaign = c.campaign
    WHERE r.day BETWEEN c.start_day AND c.end_day
    UNION ALL
    SELECT DISTINCT e.campaign, e.household_key, 'control'
    FROM campaign_table e
    WHERE e.campaign IN (SELECT campaign FROM campaign_desc)
      AND NOT EXISTS (SELECT 1 FROM fact_redemptions r
                      WHERE r.campaign = e.campaign AND r.household_key = e.household_key)
),
daily AS (SELECT household_key, day, sum(sales_value) AS s FROM fact GROUP BY 1, 2),
pre_post AS (
    SELECT k.campaign, k.household_key, k.cohort,
           CAST(coalesce((SELECT sum(s) FROM daily d WHERE d.household_key = k.household_key
                          AND d.day BETWEEN c.start_day - 30 AND c.start_day - 1), 0) AS DECIMAL(20,2)) AS pre_sales,
           CAST(coalesce((SELECT sum(s) FROM daily d WHERE d.household_key = k.household_key
                          AND d.day BETWEEN c.end_day + 1 AND c.end_day + 30), 0) AS DECIMAL(20,2)) AS post_sales,
           (c.start_day - 30 >= (SELECT min(day) FROM fact) AND c.end_day + 30 <= (SELECT max(day) FROM fact))
               AS window_complete
    FROM cohorts k JOIN campaign_desc c ON k.campaign = c.campaign
)"""

CAMPAIGN_COHORTS_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + "SELECT * FROM cohorts"


def cohort_pre_post(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each cohort member's sales in the 30 days before and after its campaign."""
    return _pre_post(Star.load(spark, data_dir, cfg=cfg))


COHORT_PRE_POST_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + "SELECT * FROM pre_post"


def did_net_lift(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Difference-in-differences net lift on pooled totals, per campaign type."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.did_net_lift(_pre_post(star), star.campaigns)


COHORT_SUMS_SQL = """
SELECT {group}, CAST(coalesce(sum(pre_sales) FILTER (WHERE cohort = 'treatment'), 0) AS DECIMAL(20,2)) AS t_pre,
       CAST(coalesce(sum(post_sales) FILTER (WHERE cohort = 'treatment'), 0) AS DECIMAL(20,2)) AS t_post,
       CAST(coalesce(sum(pre_sales) FILTER (WHERE cohort = 'control'), 0) AS DECIMAL(20,2)) AS c_pre,
       CAST(coalesce(sum(post_sales) FILTER (WHERE cohort = 'control'), 0) AS DECIMAL(20,2)) AS c_post
FROM {source} GROUP BY {group}"""

DID_NET_LIFT_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + """
SELECT *, coalesce(CAST((t_post - t_pre) - (c_post - c_pre) AS DOUBLE) / NULLIF(CAST(c_pre AS DOUBLE), 0), 0)
           AS net_incremental_lift
FROM (""" + COHORT_SUMS_SQL.format(
    group="campaign_type_label",
    source="pre_post p LEFT JOIN dim_campaign d USING (campaign)") + ")"


def did_lift_by_type(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redeemer lift rate minus control lift rate per campaign type."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.did_lift_by_type(_pre_post(star), star.campaigns)


RATE_LIFTS_SQL = """
SELECT {group}, rl AS redeemer_lift, cl AS control_lift, rl - cl AS net_lift{extra}
FROM (SELECT *, coalesce(CAST(t_post - t_pre AS DOUBLE) / NULLIF(CAST(t_pre AS DOUBLE), 0), 0) AS rl,
                coalesce(CAST(c_post - c_pre AS DOUBLE) / NULLIF(CAST(c_pre AS DOUBLE), 0), 0) AS cl
      FROM ({sums}))"""

DID_LIFT_BY_TYPE_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + RATE_LIFTS_SQL.format(
    group="campaign_type_label", extra="",
    sums=COHORT_SUMS_SQL.format(group="campaign_type_label",
                                source="pre_post p LEFT JOIN dim_campaign d USING (campaign)"))


def cannibalizing_campaigns(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-campaign net lift of redeemers over control; negative is flagged."""
    return ops.cannibalizing_campaigns(_pre_post(Star.load(spark, data_dir, cfg=cfg)))


CANNIBALIZING_CAMPAIGNS_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + RATE_LIFTS_SQL.format(
    group="campaign", extra=", rl - cl < 0 AS is_cannibalizing",
    sums=COHORT_SUMS_SQL.format(group="campaign", source="pre_post"))


def promoted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coupon codes redeemed per campaign (store labour proxy)."""
    return ops.promoted_skus(Star.load(spark, data_dir).redemptions)


PROMOTED_SKUS_SQL = with_ctes(CAMPAIGN_SQL_CTES) + """
SELECT campaign, count(DISTINCT coupon_upc) AS promoted_skus FROM fact_redemptions GROUP BY campaign"""


def redeemer_lift_by_campaign(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redeemers' sales 30 days before and after each campaign and their lift."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.redeemer_lift_by_campaign(star.campaigns, star.redemptions, star.fact, cfg)


REDEEMER_LIFT_BY_CAMPAIGN_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES) + """,
daily AS (SELECT household_key, day, sum(sales_value) AS s FROM fact GROUP BY 1, 2),
red AS (SELECT DISTINCT campaign, household_key FROM fact_redemptions),
per AS (
    SELECT c.campaign, count(r.household_key) AS redeemers,
           CAST(coalesce(sum((SELECT sum(s) FROM daily d WHERE d.household_key = r.household_key
                AND d.day BETWEEN c.start_day - 30 AND c.start_day - 1)), 0) AS DECIMAL(20,2)) AS pre_sales,
           CAST(coalesce(sum((SELECT sum(s) FROM daily d WHERE d.household_key = r.household_key
                AND d.day BETWEEN c.end_day + 1 AND c.end_day + 30)), 0) AS DECIMAL(20,2)) AS post_sales
    FROM campaign_desc c LEFT JOIN red r ON r.campaign = c.campaign
    GROUP BY c.campaign)
SELECT *, coalesce(CAST(post_sales - pre_sales AS DOUBLE) / NULLIF(CAST(pre_sales AS DOUBLE), 0), 0)
           AS redeemer_lift
FROM per"""


def campaign_scorecard(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One review row per campaign: type, dates, reach, redemptions, coupons, lift."""
    star = Star.load(spark, data_dir, cfg=cfg)
    cohorts = _cohorts(star)
    pre_post = ops.cohort_pre_post(cohorts, star.campaigns, star.fact, cfg)
    return ops.campaign_scorecard(star.campaigns, star.raw.campaign_table, star.redemptions, cohorts, pre_post)


CAMPAIGN_SCORECARD_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + """,
lift AS (""" + RATE_LIFTS_SQL.format(
    group="campaign", extra=", rl - cl < 0 AS is_cannibalizing",
    sums=COHORT_SUMS_SQL.format(group="campaign", source="pre_post")) + """)
SELECT d.campaign, d.campaign_type_label, d.start_date, d.end_date,
       (SELECT count(DISTINCT household_key) FROM campaign_table e WHERE e.campaign = d.campaign) AS enrolled,
       (SELECT count(*) FROM fact_redemptions r WHERE r.campaign = d.campaign) AS redemptions,
       coalesce((SELECT count(*) FROM fact_redemptions r WHERE r.campaign = d.campaign)
                / NULLIF((SELECT count(*) FROM campaign_table e WHERE e.campaign = d.campaign), 0), 0)
           AS redemption_rate,
       (SELECT count(DISTINCT coupon_upc) FROM fact_redemptions r WHERE r.campaign = d.campaign) AS promoted_skus,
       (SELECT count(*) FROM cohorts k WHERE k.campaign = d.campaign AND cohort = 'treatment')
           AS treatment_households,
       (SELECT count(*) FROM cohorts k WHERE k.campaign = d.campaign AND cohort = 'control') AS control_households,
       l.net_lift, l.is_cannibalizing
FROM dim_campaign d LEFT JOIN lift l ON d.campaign = l.campaign"""


def campaign_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, coupons sent and redeemed and redemption rate per type."""
    star = Star.load(spark, data_dir)
    return measures.campaign_counts_by_type(star.campaigns, star.raw.campaign_table, star.redemptions)


CAMPAIGN_COUNTS_BY_TYPE_SQL = with_ctes(CAMPAIGN_SQL_CTES) + """
SELECT campaign_type_label, count(DISTINCT d.campaign) AS total_campaigns,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS coupons_sent, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS coupons_redeemed,
       coalesce(coalesce(sum(r.n), 0) / NULLIF(coalesce(sum(s.n), 0), 0), 0) AS redemption_rate
FROM dim_campaign d
LEFT JOIN (SELECT campaign, count(*) AS n FROM campaign_table GROUP BY campaign) s ON s.campaign = d.campaign
LEFT JOIN (SELECT campaign, count(*) AS n FROM fact_redemptions GROUP BY campaign) r ON r.campaign = d.campaign
GROUP BY campaign_type_label"""


def household_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide targeting row per household: demographics, RFM scores, current
    state and lifetime campaign activity. Every source is reduced to one row
    per household before the joins."""
    star = Star.load(spark, data_dir)
    enrolled = star.raw.campaign_table.groupBy("household_key").agg(
        F.countDistinct("campaign").alias("campaigns_enrolled"))
    redeemed = star.redemptions.groupBy("household_key").agg(F.count(F.lit(1)).alias("redemptions"))
    zero = F.lit(0).cast("long")
    # Recency is measured to the same date as the current state.
    scores = star.rfm.select("household_key", "rfm_segment", "r_score", "f_score", "m_score", "monetary",
                             lifecycle_status("recency_days", star.cfg).alias("current_status"),
                             F.col("recency_days").alias("current_lapsed_days"))
    return (star.households.select("household_key", "age_desc", "income_desc")
            .join(scores, "household_key", "left")
            .join(enrolled, "household_key", "left").join(redeemed, "household_key", "left")
            .select("household_key", "age_desc", "income_desc", "rfm_segment", "r_score", "f_score", "m_score",
                    "monetary", "current_status", "current_lapsed_days",
                    F.coalesce(F.col("campaigns_enrolled"), zero).alias("campaigns_enrolled"),
                    F.coalesce(F.col("redemptions"), zero).alias("redemptions")))


HOUSEHOLD_360_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, CURRENT_SQL_CTES, RFM_SQL_CTES) + """,
hh AS (SELECT DISTINCT household_key FROM transaction_data),
demo AS (SELECT DISTINCT * FROM hh_demographic)
SELECT hh.household_key,
       CASE WHEN d.age_desc IS NULL OR d.age_desc = 'None' THEN 'Unknown' ELSE d.age_desc END AS age_desc,
       CASE WHEN d.income_desc IS NULL OR d.income_desc = 'None' THEN 'Unknown' ELSE d.income_desc END
           AS income_desc,
       r.rfm_segment, r.r_score, r.f_score, r.m_score, r.monetary, c.current_status, c.current_lapsed_days,
       (SELECT count(DISTINCT campaign) FROM campaign_table e WHERE e.household_key = hh.household_key)
           AS campaigns_enrolled,
       (SELECT count(*) FROM fact_redemptions x WHERE x.household_key = hh.household_key) AS redemptions
FROM hh LEFT JOIN demo d ON hh.household_key = d.household_key
LEFT JOIN dim_rfm r ON hh.household_key = r.household_key
LEFT JOIN dim_customer_current c ON hh.household_key = c.household_key"""


def campaign_response_by_segment(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which RFM segments respond to each campaign: cohort sizes, response rate
    and difference-in-differences lifts per campaign and segment at its start."""
    star = Star.load(spark, data_dir, cfg=cfg)
    trips = rfm.household_trips(star.fact)
    pre_post = ops.cohort_pre_post(_cohorts(star), star.campaigns, trips, cfg)
    return ops.campaign_response_by_segment(pre_post, star.campaigns, rfm.rfm_history(trips, cfg))


CAMPAIGN_RESPONSE_BY_SEGMENT_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES,
                                             RFM_HISTORY_SQL_CTES) + """,
labelled AS (
    SELECT p.*, h.rfm_segment
    FROM pre_post p JOIN dim_campaign d ON p.campaign = d.campaign
    LEFT JOIN rfm_history h ON h.household_key = p.household_key
        AND h.month_end = CAST(last_day(d.start_date - INTERVAL 1 MONTH) AS DATE)
),
sums AS (
    SELECT campaign, rfm_segment,
           count(*) FILTER (WHERE cohort = 'treatment') AS treatment_households,
           count(*) FILTER (WHERE cohort = 'control') AS control_households,
           coalesce(sum(pre_sales) FILTER (WHERE cohort = 'treatment'), 0) AS t_pre,
           coalesce(sum(post_sales) FILTER (WHERE cohort = 'treatment'), 0) AS t_post,
           coalesce(sum(pre_sales) FILTER (WHERE cohort = 'control'), 0) AS c_pre,
           coalesce(sum(post_sales) FILTER (WHERE cohort = 'control'), 0) AS c_post
    FROM labelled GROUP BY campaign, rfm_segment
)
SELECT campaign, rfm_segment, treatment_households, control_households,
       coalesce(treatment_households / NULLIF(treatment_households + control_households, 0), 0) AS response_rate,
       rl AS redeemer_lift, cl AS control_lift, rl - cl AS net_lift
FROM (SELECT *, coalesce(CAST(t_post - t_pre AS DOUBLE) / NULLIF(CAST(t_pre AS DOUBLE), 0), 0) AS rl,
                coalesce(CAST(c_post - c_pre AS DOUBLE) / NULLIF(CAST(c_pre AS DOUBLE), 0), 0) AS cl
      FROM sums)"""


def coupon_product_uplift(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign: treatment households' sales of its couponed products and of
    their other products before and after it, and the lift of each."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.coupon_product_uplift(_cohorts(star), star.campaigns, star.raw.coupon, star.fact, cfg)


COUPON_PRODUCT_UPLIFT_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + """,
members AS (SELECT campaign, household_key FROM cohorts WHERE cohort = 'treatment'),
couponed AS (SELECT DISTINCT campaign, product_id FROM coupon),
lines AS (
    SELECT m.campaign, f.sales_value, f.day < c.start_day AS pre, cp.product_id IS NOT NULL AS is_coupon
    FROM members m JOIN campaign_desc c ON m.campaign = c.campaign
    JOIN fact f ON f.household_key = m.household_key
         AND (f.day BETWEEN c.start_day - 30 AND c.start_day - 1 OR f.day BETWEEN c.end_day + 1 AND c.end_day + 30)
    LEFT JOIN couponed cp ON cp.campaign = m.campaign AND cp.product_id = f.product_id
),
sums AS (
    SELECT campaign,
           sum(sales_value) FILTER (WHERE is_coupon AND pre) AS coupon_pre,
           sum(sales_value) FILTER (WHERE is_coupon AND NOT pre) AS coupon_post,
           sum(sales_value) FILTER (WHERE NOT is_coupon AND pre) AS other_pre,
           sum(sales_value) FILTER (WHERE NOT is_coupon AND NOT pre) AS other_post
    FROM lines GROUP BY campaign
),
base AS (
    SELECT c.campaign, (SELECT count(*) FROM members m WHERE m.campaign = c.campaign) AS treatment_households,
           CAST(coalesce(s.coupon_pre, 0) AS DECIMAL(20,2)) AS coupon_pre,
           CAST(coalesce(s.coupon_post, 0) AS DECIMAL(20,2)) AS coupon_post,
           CAST(coalesce(s.other_pre, 0) AS DECIMAL(20,2)) AS other_pre,
           CAST(coalesce(s.other_post, 0) AS DECIMAL(20,2)) AS other_post
    FROM campaign_desc c LEFT JOIN sums s ON s.campaign = c.campaign
)
SELECT campaign, treatment_households, coupon_pre, coupon_post, other_pre, other_post,
       cl AS coupon_lift, ol AS other_lift, cl - ol AS relative_lift
FROM (SELECT *, coalesce(CAST(coupon_post - coupon_pre AS DOUBLE) / NULLIF(CAST(coupon_pre AS DOUBLE), 0), 0) AS cl,
                coalesce(CAST(other_post - other_pre AS DOUBLE) / NULLIF(CAST(other_pre AS DOUBLE), 0), 0) AS ol
      FROM base)"""


def campaign_effect_significance(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which campaigns changed redeemers' sales beyond chance."""
    return ops.campaign_effect_significance(_pre_post(Star.load(spark, data_dir, cfg=cfg)))


def redeemer_lift_by_start_quarter(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales lift of redeemers over all campaigns that start in a quarter, taken together."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.redeemer_lift_by_start_quarter(star.campaigns, star.redemptions, star.fact, cfg)


def win_back_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three valid coupons that suit each at-risk household best."""
    star = Star.load(spark, data_dir)
    return ops.win_back_coupons(star.fact, star.current, star.campaigns, star.raw.coupon)


def matched_campaign_effect(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaign effect against control households that spent alike before it, since redeemers are
    more engaged than others to begin with."""
    star = Star.load(spark, data_dir, cfg=cfg)
    return ops.matched_campaign_effect(_pre_post(star), star.campaigns, star.fact)


MATCHED_CAMPAIGN_EFFECT_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + """,
members AS (
    SELECT p.campaign, p.household_key, p.cohort, p.post_sales - p.pre_sales AS change,
           coalesce(sum(f.sales_value), 0) AS past
    FROM pre_post p JOIN dim_campaign c ON p.campaign = c.campaign
    LEFT JOIN fact f ON f.household_key = p.household_key AND f.day BETWEEN c.start_day - 90 AND c.start_day - 1
    WHERE p.window_complete GROUP BY ALL
),
matched AS (
    SELECT t.campaign, t.household_key, any_value(t.change) AS change, avg(CAST(c.change AS DOUBLE)) AS control_change
    FROM members t LEFT JOIN members c
      ON c.cohort = 'control' AND c.campaign = t.campaign AND 10 * abs(c.past - t.past) <= abs(t.past)
    WHERE t.cohort = 'treatment' GROUP BY t.campaign, t.household_key
)
SELECT campaign, count(control_change) AS matched_households, count(*) - count(control_change) AS unmatched_households,
       avg(CAST(change AS DOUBLE)) FILTER (WHERE control_change IS NOT NULL) AS treatment_change,
       avg(control_change) AS control_change,
       avg(CAST(change AS DOUBLE)) FILTER (WHERE control_change IS NOT NULL) - avg(control_change) AS effect
FROM matched GROUP BY campaign HAVING count(control_change) > 0"""


def campaign_effect_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-week effect of each campaign up to half a year after it, to see whether it lasts and
    whether both groups moved alike before."""
    star = Star.load(spark, data_dir)
    cohorts = ops.campaign_cohorts(star.campaigns, star.raw.campaign_table, star.redemptions)
    return ops.campaign_effect_over_time(cohorts, star.campaigns, star.fact)


CAMPAIGN_EFFECT_OVER_TIME_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES, COHORT_SQL_CTES) + """,
sizes AS (
    SELECT campaign, count(*) FILTER (WHERE cohort = 'treatment') AS t, count(*) FILTER (WHERE cohort = 'control') AS c
    FROM cohorts GROUP BY campaign HAVING t > 0 AND c > 0
),
weeks AS (
    SELECT s.*, w.week, CASE WHEN w.week < 0 THEN d.start_day + 7 * w.week ELSE d.end_day + 7 * w.week - 6 END AS first_day
    FROM sizes s JOIN dim_campaign d USING (campaign) CROSS JOIN (SELECT CAST(unnest(range(-4, 27)) AS INTEGER) AS week) w WHERE w.week != 0
),
means AS (
    SELECT w.campaign, w.week,
           coalesce(CAST(sum(f.sales_value) FILTER (WHERE m.cohort = 'treatment') AS DOUBLE), 0) / any_value(w.t) AS treatment_sales,
           coalesce(CAST(sum(f.sales_value) FILTER (WHERE m.cohort = 'control') AS DOUBLE), 0) / any_value(w.c) AS control_sales
    FROM weeks w JOIN cohorts m ON w.campaign = m.campaign
    LEFT JOIN fact f ON f.household_key = m.household_key AND f.day BETWEEN w.first_day AND w.first_day + 6
    WHERE w.first_day >= (SELECT min(day) FROM fact) AND w.first_day + 6 <= (SELECT max(day) FROM fact)
    GROUP BY w.campaign, w.week
)
SELECT campaign, week, treatment_sales, control_sales, treatment_sales - control_sales
       - CASE WHEN count(*) FILTER (WHERE week < 0) OVER (PARTITION BY campaign) = 4
              THEN avg(treatment_sales - control_sales) FILTER (WHERE week < 0) OVER (PARTITION BY campaign) END AS effect
FROM means"""


def subsidised_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each campaign's coupons paid for products the household was buying anyway."""
    star = Star.load(spark, data_dir)
    return ops.subsidised_redemptions(star.redemptions, star.raw.coupon, star.fact)


SUBSIDISED_REDEMPTIONS_SQL = with_ctes(FACT_SQL_CTES, CAMPAIGN_SQL_CTES) + """,
redeemed AS (SELECT *, row_number() OVER () AS id FROM fact_redemptions),
last_bought AS (
    SELECT r.id, any_value(r.campaign) AS campaign, count(c.product_id) > 0 AS listed, any_value(r.day) - max(f.day) AS since
    FROM redeemed r LEFT JOIN coupon c ON c.coupon_upc = r.coupon_upc AND c.campaign = r.campaign
    LEFT JOIN fact f ON f.household_key = r.household_key AND f.product_id = c.product_id AND f.day < r.day
    GROUP BY r.id
)
SELECT campaign, count(*) AS redemptions, count(*) FILTER (WHERE since <= 90) AS habit, count(*) FILTER (WHERE since > 90) AS returned,
       count(*) FILTER (WHERE listed AND since IS NULL) AS new_buyer, count(*) FILTER (WHERE NOT listed) AS unlisted,
       CAST(count(*) FILTER (WHERE since <= 90) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE listed), 0) AS subsidised_share
FROM last_bought GROUP BY campaign"""
