"""Promotion lift jobs from the display and mailer flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import promotions as ops
from tillscope.plans.common import FACT_SQL_CTES, with_ctes
from tillscope.plans.star import Star


def promo_lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average units per product-store-week for each display and mailer pair,
    and lift over no promotion."""
    star = Star.load(spark, data_dir)
    return ops.promo_lift_matrix(star.fact, star.raw.causal_data)


PROMO_SQL_CTES = """
codes AS (
    SELECT product_id, store_id, week_no, min(display) AS display, min(mailer) AS mailer
    FROM (SELECT DISTINCT product_id, store_id, week_no, display, mailer FROM causal_data)
    GROUP BY 1, 2, 3 HAVING count(*) = 1
),
units AS (
    SELECT product_id, store_id, week_no, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
    FROM fact GROUP BY 1, 2, 3
),
matrix AS (
    SELECT c.display, c.mailer, count(*) AS n_keys, avg(CAST(u.units AS DOUBLE)) AS avg_units
    FROM units u JOIN codes c USING (product_id, store_id, week_no)
    GROUP BY c.display, c.mailer
),
lift_matrix AS (
    SELECT *, CASE WHEN coalesce(b, 0) = 0 THEN 0.0 ELSE avg_units / b - 1 END AS lift
    FROM matrix, (SELECT max(avg_units) FILTER (WHERE display = '0' AND mailer = '0') AS b FROM matrix)
)"""

PROMO_LIFT_MATRIX_SQL = with_ctes(FACT_SQL_CTES, PROMO_SQL_CTES) + """
SELECT display, mailer, n_keys, avg_units, lift FROM lift_matrix"""


def promo_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra lift of display with mailer beyond the sum of each alone."""
    star = Star.load(spark, data_dir)
    return ops.promo_synergy(ops.promo_lift_matrix(star.fact, star.raw.causal_data))


PROMO_SYNERGY_SQL = with_ctes(FACT_SQL_CTES, PROMO_SQL_CTES) + """
SELECT m.display, m.mailer, m.lift AS combined_lift, d.lift + x.lift AS additive_lift,
       m.lift - (d.lift + x.lift) AS synergy
FROM lift_matrix m
LEFT JOIN lift_matrix d ON d.display = m.display AND d.mailer = '0'
LEFT JOIN lift_matrix x ON x.display = '0' AND x.mailer = m.mailer
WHERE m.display <> '0' AND m.mailer <> '0'"""


def promotional_lift_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units without any promotion and the lift of all units over them, per department."""
    star = Star.load(spark, data_dir)
    return ops.promotional_lift_by_department(star.fact, star.raw.causal_data, star.raw.product)


PROMOTIONAL_LIFT_BY_DEPARTMENT_SQL = with_ctes(FACT_SQL_CTES, PROMO_SQL_CTES) + """
SELECT p.department, CAST(coalesce(sum(u.units), 0) AS BIGINT) AS total_units,
       CAST(coalesce(sum(u.units) FILTER (WHERE c.display = '0' AND c.mailer = '0'), 0) AS BIGINT) AS baseline_units,
       coalesce(CAST(coalesce(sum(u.units), 0) - coalesce(sum(u.units) FILTER (WHERE c.display = '0'
                AND c.mailer = '0'), 0) AS DOUBLE)
                / NULLIF(coalesce(sum(u.units) FILTER (WHERE c.display = '0' AND c.mailer = '0'), 0), 0), 0)
           AS promotional_lift
FROM units u LEFT JOIN codes c USING (product_id, store_id, week_no)
LEFT JOIN product p ON u.product_id = p.product_id
GROUP BY p.department"""
