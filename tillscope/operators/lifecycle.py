"""Customer state: current status, dashboard recency and monthly snapshots.

Windows here are partitioned by household and run over at most one row per
household-month, so a household's window is bounded by the number of months
whatever its share of lines; lines are aggregated to household-month first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.distributed import BROADCAST_BYTES, checkpointed, skew_safe_join
from tillscope.functions.columns import (MONEY_SUM, dashboard_stage, day_to_date, lifecycle_status,
                                         month_start, zero_money)


def last_purchases(fact: DataFrame) -> DataFrame:
    """Per household: date of its latest clean line."""
    return fact.groupBy("household_key").agg(F.max("date").alias("last_purchase_date"))


def dim_customer_current(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last purchase, days lapsed at the latest fact date and status per household.

    The household table is materialised, as it is read for the latest date and
    for the rows; the fact is read once."""
    return current_state_from_last(checkpointed(last_purchases(fact)), cfg)


def current_state_from_last(last: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current state from a table of ``(household_key, last_purchase_date)``."""
    latest = last.agg(F.max("last_purchase_date")).scalar()
    lapsed = F.datediff(latest, F.col("last_purchase_date")).cast("int")
    return last.select("household_key", "last_purchase_date", lapsed.alias("current_lapsed_days"),
                       lifecycle_status(lapsed, cfg, "Unknown").alias("current_status"))


def customer_status_binary(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two-state status: Churned after more than the churn threshold, else Active."""
    last = last_purchases(fact)
    latest = last.agg(F.max("last_purchase_date")).scalar()
    days = F.datediff(latest, F.col("last_purchase_date")).cast("int")
    return last.select("household_key", "last_purchase_date", days.alias("days_since_prior"),
                       F.when(days > cfg.churn_threshold_days, "Churned").otherwise("Active").alias("status"))


def calendar_as_of(trans: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG):
    """Last calendar date: the date of the largest raw day (a scalar column)."""
    return trans.agg(day_to_date(F.max("day"), cfg.anchor_date)).scalar()


def recency_by_household_dashboard(fact: DataFrame, as_of, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days from each household's last purchase to ``as_of`` and its stage."""
    days = F.datediff(as_of, F.col("last_purchase_date")).cast("int")
    return last_purchases(fact).select("household_key", "last_purchase_date",
                                       days.alias("days_since_last_purchase"),
                                       dashboard_stage(days, cfg).alias("lifecycle_stage"))


def alert_days(cfg: RetailConfig = DEFAULT_CONFIG) -> tuple[int, int]:
    """Days after a purchase on which a household becomes At-Risk and Churned."""
    return cfg.active_max_days + 1, cfg.at_risk_max_days + 1


def lapse_alerts(days: DataFrame, now: Column, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert for each date up to ``now`` on which a household became At-Risk or Churned, from its
    shopping days: those at least so long after a purchase and before the next."""
    next_day = F.lead("date").over(Window.partitionBy("household_key").orderBy("date"))
    due = F.array(*[F.struct(F.date_add("date", after).alias("alert_date"), lifecycle_status(F.lit(after), cfg).alias("alert"))
                    for after in alert_days(cfg)])
    return days.withColumn("next_day", next_day).select("household_key", "date", "next_day", F.inline(due)) \
        .where((F.col("alert_date") <= now) & (F.col("next_day").isNull() | (F.col("next_day") > F.col("alert_date")))) \
        .select("household_key", "alert_date", "alert", F.col("date").alias("last_purchase_date"))


def current_status_counts(current: DataFrame) -> DataFrame:
    status = F.col("current_status")
    return (current.agg(F.count_if(status == "Active").alias("active_households"),
                        F.count_if(status == "At-Risk").alias("at_risk_households"),
                        F.count_if(status == "Churned").alias("churned_households"),
                        F.count(F.lit(1)).alias("all_households"))
            .withColumn("churn_rate", F.coalesce(F.try_divide(F.col("churned_households").cast("double"),
                                                              F.col("all_households").cast("double")),
                                                 F.lit(0.0))))


def monthly_activity(fact: DataFrame) -> DataFrame:
    """Per household-month: spend, distinct baskets and last purchase date."""
    return fact.groupBy("household_key", month_start(F.col("date")).alias("month_start")).agg(
        F.sum("sales_value").cast(MONEY_SUM).alias("monthly_spend"),
        F.countDistinct("basket_id").alias("monthly_visits"),
        F.max("date").alias("last_in_month"))


def snapshot_status(lapsed, cfg: RetailConfig = DEFAULT_CONFIG):
    return lifecycle_status(lapsed, cfg, "New/Unknown")


SNAPSHOT_COLUMNS = ("household_key", "month_start", "month_end", "monthly_spend", "monthly_visits",
                    "rolling_3m_spend", "lapsed_days", "status")


def fact_monthly_snapshots(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every household x every month of the fact's range, with spend, visits,
    rolling three-month spend, days lapsed at month end and status.

    The spine is generated per household with ``sequence`` over the global
    month range (read as scalars), so no cross join is planned; household
    months are then completed by one window per household.
    """
    monthly = checkpointed(monthly_activity(fact))  # read for the range, the households and the rows
    bounds = monthly.agg(F.struct(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))).scalar()
    first, last = bounds.getField("lo"), bounds.getField("hi")
    spine = (monthly.select("household_key").distinct()
             .select("household_key", F.explode(F.sequence(first, last, F.expr("interval 1 month")))
                     .alias("month_start")))
    rows = spine.join(monthly, ["household_key", "month_start"], "left")
    by_hh = Window.partitionBy("household_key").orderBy("month_start")
    month_end = F.last_day(F.col("month_start"))
    last_any = F.max("last_in_month").over(by_hh.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spend = zero_money(F.col("monthly_spend"))
    lapsed = F.coalesce(F.datediff(month_end, last_any), F.lit(cfg.unknown_lapse_days)).cast("int")
    out = rows.select(
        "household_key", "month_start", month_end.alias("month_end"), spend.alias("monthly_spend"),
        F.coalesce(F.col("monthly_visits"), F.lit(0)).cast("long").alias("monthly_visits"),
        F.sum(spend).over(by_hh.rowsBetween(-2, Window.currentRow)).cast(MONEY_SUM).alias("rolling_3m_spend"),
        lapsed.alias("lapsed_days"))
    return out.withColumn("status", snapshot_status(F.col("lapsed_days"), cfg))


def status_trend(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("month_start", "status").agg(F.count(F.lit(1)).alias("households"))


def at_risk_drillthrough(fact: DataFrame, current: DataFrame, status: str = "At-Risk",
                         max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Every clean line of the households now in ``status``, with their state.

    Beyond the broadcast bound the join is salted, so a household with many
    lines spreads out."""
    members = current.where(F.col("current_status") == status).select(
        "household_key", "current_lapsed_days", "last_purchase_date")
    return skew_safe_join(fact, members, ["household_key"], "inner", max_broadcast_bytes).select(
        "household_key", "current_lapsed_days", "last_purchase_date", "basket_id", "date", "product_id",
        "quantity", "sales_value")
