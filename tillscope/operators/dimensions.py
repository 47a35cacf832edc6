"""Star-schema dimensions and the redemption and enrollment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import day_to_date

DEMOGRAPHIC_COLUMNS = ("age_desc", "marital_status_code", "income_desc", "homeowner_desc",
                       "hh_comp_desc", "household_size_desc", "kid_category_desc")


def dim_household(trans: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per household of the raw log with its seven attributes.

    NULL, the text ``None`` and a missing demographic row all become
    ``Unknown``; other values are kept byte for byte. Repeated demographic rows
    collapse to one.
    """
    households = trans.select("household_key").distinct()
    demo = demographics.select("household_key", *DEMOGRAPHIC_COLUMNS).distinct()
    attrs = [F.when(F.col(c).isNull() | (F.col(c) == "None"), F.lit("Unknown")).otherwise(F.col(c)).alias(c)
             for c in DEMOGRAPHIC_COLUMNS]
    return households.join(demo, "household_key", "left").select("household_key", *attrs)


def dim_product(product: DataFrame) -> DataFrame:
    """The catalog, passed through."""
    return product


def campaign_type_label(description, cfg: RetailConfig = DEFAULT_CONFIG):
    """Exact-match label of a campaign description code; NULL otherwise."""
    expr = None
    for code, label in cfg.campaign_type_labels.items():
        expr = (F.when(description == code, label) if expr is None
                else expr.when(description == code, label))
    return expr


def dim_campaign(campaign_desc: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Campaigns with type label, start and end dates and ``end - start`` days."""
    return campaign_desc.select(
        "campaign", "description", "start_day", "end_day",
        campaign_type_label(F.col("description"), cfg).alias("campaign_type_label"),
        day_to_date(F.col("start_day"), cfg.anchor_date).alias("start_date"),
        day_to_date(F.col("end_day"), cfg.anchor_date).alias("end_date"),
        (F.col("end_day") - F.col("start_day")).cast("int").alias("duration_days"))


def calendar_attributes(date_col: str = "date") -> list:
    """The calendar's descriptive columns of a date (Monday = 1, ISO week)."""
    d = F.col(date_col)
    dow = (F.weekday(d) + 1).cast("int")
    return [
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (dow >= 6).alias("is_weekend"),
    ]


def dim_calendar(trans: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day from the first to the last raw day (cutoff not applied).

    The day range is one aggregate row; the days are generated from it with
    ``sequence`` and ``explode``, a bounded set (one row per calendar day).
    """
    bounds = trans.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("day")))
    return (days.select(day_to_date(F.col("day"), cfg.anchor_date).alias("date"), F.col("day").cast("int"))
            .select("date", "day", *calendar_attributes("date")))


def fact_redemptions(redemptions: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redemptions up to the cutoff, dated; repeats and unmatched rows kept."""
    return (redemptions.where(F.col("day") <= cfg.cutoff_day)
            .select("household_key", "day", "coupon_upc", "campaign",
                    day_to_date(F.col("day"), cfg.anchor_date).alias("date")))


def campaign_enrollment(campaign_table: DataFrame) -> DataFrame:
    """Household-to-campaign bridge: distinct enrollment rows."""
    return campaign_table.select("household_key", "campaign", "description").distinct()


def dimension_report(dim_hh: DataFrame, product: DataFrame, dim_camp: DataFrame,
                     redemptions_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Row counts of the star, households with a known age and calendar range,
    one ``(metric, value)`` row each, values as text."""
    hh = dim_hh.agg(F.count(F.lit(1)).alias("households"),
                    F.count_if(F.col("age_desc") != "Unknown").alias("households_known_age"))
    cal = calendar.agg(F.count(F.lit(1)).alias("calendar_days"),
                       F.date_format(F.min("date"), "yyyy-MM-dd").alias("calendar_first"),
                       F.date_format(F.max("date"), "yyyy-MM-dd").alias("calendar_last"))
    row = hh.select(
        "households", "households_known_age",
        product.agg(F.count(F.lit(1))).scalar().alias("products"),
        dim_camp.agg(F.count(F.lit(1))).scalar().alias("campaigns"),
        redemptions_fact.agg(F.count(F.lit(1))).scalar().alias("redemptions"),
        cal.select("calendar_days").scalar().alias("calendar_days"),
        cal.select("calendar_first").scalar().alias("calendar_first"),
        cal.select("calendar_last").scalar().alias("calendar_last"))
    metrics = ["households", "households_known_age", "products", "campaigns", "redemptions",
               "calendar_days", "calendar_first", "calendar_last"]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics
    ])).alias("kv")).select("kv.metric", "kv.value")
