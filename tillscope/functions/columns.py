"""Column expressions: dates, money, safe ratios and lifecycle bands.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F, types as T

from tillscope.config import DEFAULT_CONFIG, RetailConfig

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_to_date(day, anchor: dt.date = DEFAULT_CONFIG.anchor_date) -> Column:
    """Calendar date of a day number; day 1 is the anchor date."""
    return F.date_add(F.lit(anchor), col_(day) - F.lit(1))


def div0(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, 0 when undefined."""
    return F.coalesce(F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double")),
                      F.lit(0.0))


def div_or_null(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def money_sum(c) -> Column:
    """Exact decimal sum, ``decimal(20,2)``; NULL over no rows."""
    return F.sum(col_(c)).cast(MONEY_SUM)


def zero_money(c) -> Column:
    """Replace a missing sum by 0.00."""
    return F.coalesce(col_(c), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def lifecycle_status(days, cfg: RetailConfig = DEFAULT_CONFIG, unknown: str = "Unknown") -> Column:
    """Bands on days since the last purchase: Active, At-Risk, Churned, or ``unknown``."""
    d = col_(days)
    return (F.when(d <= cfg.active_max_days, "Active")
            .when(d <= cfg.at_risk_max_days, "At-Risk")
            .when(d < cfg.unknown_lapse_days, "Churned")
            .otherwise(unknown))


def dashboard_stage(days, cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    """Three-band stage used by dashboard measures; NULL when there is no purchase."""
    d = col_(days)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d <= cfg.active_max_days, "Active")
            .when(d <= cfg.at_risk_max_days, "At-Risk")
            .otherwise("Churned"))


def recency_score(days, cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    """R score 5..1 from days since the last purchase."""
    d = col_(days)
    e1, e2, e3, e4 = cfg.recency_score_edges
    return (F.when(d <= e1, 5).when(d <= e2, 4).when(d <= e3, 3).when(d <= e4, 2)
            .otherwise(1).cast("int"))


def year_month(date) -> Column:
    return F.date_format(col_(date), "yyyy-MM")


def month_start(date) -> Column:
    return F.trunc(col_(date), "month")
