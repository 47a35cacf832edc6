"""Profiling and data-quality checks of the raw log and the built star."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import div0
from tillscope.functions.distributed import checkpointed, exact_quantiles
from tillscope.operators.cleaning import (fails_unit_price, non_merchandise_filter, rejection_reason, with_commodity,
                                         with_fuel_flag)
from tillscope.sources.schemas import RAW_TRANSACTION_COLUMNS


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and stored columns of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_trans_time(trans: DataFrame) -> DataFrame:
    """Hour, minute and 'HH:MM' of the HHMM purchase time; NULL when no time of day."""
    t = F.col("trans_time")
    hour, minute = F.floor(t / 100).cast("int"), (t % 100).cast("int")
    valid = t.isNotNull() & (t >= 0) & (hour <= 23) & (minute <= 59)
    return trans.select(
        "basket_id", "product_id", "day", "trans_time",
        F.when(valid, hour).alias("hour"), F.when(valid, minute).alias("minute"),
        F.when(valid, F.format_string("%02d:%02d", hour, minute)).alias("time_text"))


def _positive(c: str):
    return F.coalesce(F.col(c) > 0, F.lit(False))


def discount_anomaly_counts(trans: DataFrame) -> DataFrame:
    return trans.agg(F.count_if(_positive("retail_disc")).alias("positive_retail"),
                     F.count_if(_positive("coupon_disc")).alias("positive_coupon"),
                     F.count_if(_positive("retail_disc") | _positive("coupon_disc")).alias("either_positive"))


def discount_anomaly_rows(trans: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw lines with a positive retail or coupon discount.

    A top-n: each partition keeps its own first ``n`` rows before the merge.
    """
    order = ["basket_id", "product_id", "day", "retail_disc", "coupon_disc", "sales_value", "quantity",
             "household_key", "coupon_match_disc", "trans_time", "store_id", "week_no"]
    first = (trans.where(_positive("retail_disc") | _positive("coupon_disc"))
             .orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n))
    rank = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    return first.select(rank.cast("int").alias("rank_no"), *RAW_TRANSACTION_COLUMNS)


def demographic_coverage(demographics: DataFrame, trans: DataFrame) -> DataFrame:
    """Demographic rows / distinct purchasing households x 100 (no key match)."""
    households = trans.agg(F.countDistinct("household_key")).scalar()
    return demographics.agg(F.count(F.lit(1)).alias("demographic_rows")).select(
        "demographic_rows", households.alias("transacting_households"),
        (F.lit(100.0) * F.try_divide(F.col("demographic_rows").cast("double"), households.cast("double")))
        .alias("coverage_pct"))


def demographic_distribution(demographics: DataFrame,
                             attributes: tuple[str, ...] = ("age_desc", "income_desc", "hh_comp_desc")) -> DataFrame:
    """Value counts of each attribute; NULLs skipped, text compared exactly."""
    long = demographics.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("kv"))
    return (long.select("kv.attribute", "kv.value").where(F.col("value").isNotNull())
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n")))


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per repeated key, as a one-row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n")))


def constraint_violations(fact: DataFrame, redemptions: DataFrame, product: DataFrame, demographics: DataFrame,
                          campaign_desc: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Offending rows per declared key, required column and range rule."""
    q = F.col("quantity")
    fact_rules = fact.agg(
        F.count_if(q.isNull() | F.col("retail_disc").isNull() | F.col("coupon_disc").isNull())
        .alias("fact_null_required"),
        F.count_if((q < 0) | (q > cfg.quantity_cap)).alias("fact_qty_range"),
        F.count_if((F.col("day") < 1) | (F.col("day") > cfg.cutoff_day)).alias("fact_day_range"))
    rules = {
        "fact_dup_key": duplicate_rows(fact, ["basket_id", "product_id", "day"]),
        "redemption_dup_key": duplicate_rows(redemptions, ["household_key", "coupon_upc", "day"]),
        "product_dup_key": duplicate_rows(product, ["product_id"]),
        "household_dup_key": duplicate_rows(demographics, ["household_key"]),
        "campaign_dup_key": duplicate_rows(campaign_desc, ["campaign"]),
        "campaign_bad_days": campaign_desc.agg(
            F.count_if(F.col("end_day") < F.col("start_day")).alias("n")),
    }
    out = fact_rules.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n"))
        for r in ("fact_null_required", "fact_qty_range", "fact_day_range")])).alias("kv")).select("kv.*")
    for name, df in rules.items():
        out = out.unionByName(df.select(F.lit(name).alias("rule"), F.col("n").cast("long")))
    return out


def _key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per value of each key column, counted in one reading: ``key``, ``value``, ``c``."""
    pairs = F.inline(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in keys]))
    return checkpointed(rows.select(pairs).groupBy("key", "value").agg(F.count(F.lit(1)).alias("c")))


def _orphans(name: str, counts: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Rows whose key is missing from the dimension (NULL keys included)."""
    keys = dim.select(F.col(key).cast("string").alias("value")).distinct()
    return (counts.where(F.col("key") == key).join(keys, "value", "left_anti")
            .agg(F.lit(name).alias("relationship"), F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n")))


def orphan_keys(fact: DataFrame, product: DataFrame, dim_hh: DataFrame, redemptions: DataFrame,
                campaign_desc: DataFrame, campaign_table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows whose foreign key its dimension lacks, per relationship. Each table of rows is read once."""
    lines = _key_counts(fact, ["product_id", "household_key", "date"])
    redeemed = _key_counts(redemptions, ["campaign", "household_key"])
    enrolled = _key_counts(campaign_table, ["campaign"])
    return reduce(DataFrame.unionByName, [
        _orphans("fact_to_product", lines, "product_id", product),
        _orphans("fact_to_household", lines, "household_key", dim_hh),
        _orphans("redemption_to_campaign", redeemed, "campaign", campaign_desc),
        _orphans("redemption_to_household", redeemed, "household_key", dim_hh),
        _orphans("enrollment_to_campaign", enrolled, "campaign", campaign_desc),
        _orphans("fact_to_calendar", lines, "date", calendar),
    ])


def bulk_low_value_rows(trans: DataFrame, min_qty: int = 10_000, max_sales: Decimal = Decimal("5.00")) -> DataFrame:
    """Raw lines with a very large quantity and small sales."""
    return trans.where((F.col("quantity") > min_qty) & (F.col("sales_value") < F.lit(max_sales)))


def category_price_mix(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commodity, points-like lines (failing the unit-price rule) against goods.

    Lines are first summarised per product and kind; only that product-grain
    table meets the catalog.
    """
    kind = F.when(fails_unit_price(cfg), "points").otherwise("goods")
    per_product = trans.groupBy("product_id", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.max("quantity").alias("q"), F.max("sales_value").alias("s"))
    return (with_commodity(per_product, product).groupBy("commodity_desc", "kind")
            .agg(F.sum("n").alias("n_rows"), F.max("q").alias("max_qty"), F.max("s").alias("max_sales")))


def basket_value_distortion(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average basket value of the raw log and of the clean fact, in one pass."""
    lines = with_fuel_flag(trans, product, cfg).withColumn("_kept", rejection_reason(cfg).isNull())
    agg = lines.agg(F.sum("sales_value").alias("s_raw"), F.countDistinct("basket_id").alias("b_raw"),
                    F.sum(F.when(F.col("_kept"), F.col("sales_value"))).alias("s_clean"),
                    F.countDistinct(F.when(F.col("_kept"), F.col("basket_id"))).alias("b_clean"))
    aov_raw, aov_clean = div0(F.col("s_raw"), F.col("b_raw")), div0(F.col("s_clean"), F.col("b_clean"))
    return agg.select(aov_raw.alias("aov_raw"), aov_clean.alias("aov_clean"),
                      div0(aov_raw - aov_clean, aov_clean).alias("distortion"))


def top_quantities(trans: DataFrame, product: DataFrame, k: int = 5, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``k`` largest quantities after the fuel and price rules (a top-k);
    the commodity is looked up for those ``k`` lines only."""
    lines = with_fuel_flag(trans, product, cfg).where(non_merchandise_filter(cfg) & F.col("quantity").isNotNull())
    keys = [F.col("quantity").desc(), F.col("basket_id").asc(), F.col("product_id").asc(), F.col("day").asc(),
            F.col("sales_value").asc(), F.col("household_key").asc()]
    top = lines.orderBy(*keys).limit(k)
    ranked = with_commodity(top, product)
    order = [*keys, F.col("commodity_desc").asc()]
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                         "household_key", "basket_id", "day", "product_id", "quantity", "sales_value",
                         "commodity_desc")


SUMMARY_METRICS = ("quantity", "sales_value", "retail_disc", "coupon_disc", "trans_time")


def metric_summary(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """n, mean, sample std, min, quartiles and max per metric, after the fuel
    and price rules, with exact interpolated quartiles."""
    lines = with_fuel_flag(trans, product, cfg).where(non_merchandise_filter(cfg))
    long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in SUMMARY_METRICS
    ])).alias("kv")).select("kv.metric", "kv.v").where(F.col("v").isNotNull())
    basic = long.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                       F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                       F.max("v").alias("max"))
    q = exact_quantiles(long, "v", (0.25, 0.5, 0.75), ["metric"])
    return (basic.join(q, "metric")
            .select("metric", "n", "mean", "std", "min", F.col("p_0").alias("p25"), F.col("p_1").alias("p50"),
                    F.col("p_2").alias("p75"), "max"))
