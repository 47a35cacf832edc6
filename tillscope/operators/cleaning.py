"""Cleaning the raw purchase log into the transaction fact.

A raw line is dropped by the first of five rules it fails, in this order:

1. ``fuel_keyword``    - its product's commodity contains FUEL or GASOLINE in any
   case (an unknown product has commodity ``UNKNOWN`` and stays);
2. ``unit_price``      - positive sales and a negative quantity or a unit price
   under 0.05, tested exactly in decimals as ``sales < 0.05 * quantity`` so
   that 0.15 for 3 units stays and a NULL quantity never triggers it;
3. ``quantity_cap``    - quantity above 150 (NULL stays);
4. ``retail_discount`` - retail discount not ``<= 0`` (NULL is dropped);
5. ``after_cutoff``    - day after the reporting cutoff.

Kept lines gain ``date`` and ``total_discount_abs``; nothing is deduplicated.
Only the fuel product ids (a small part of the catalog) meet the log, as a
broadcast after a size check, so the log is never shuffled for cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import MONEY, MONEY_SUM, day_to_date, div_or_null
from tillscope.functions.distributed import bounded_broadcast
from tillscope.sources.schemas import RAW_TRANSACTION_COLUMNS

# Reasons, in rule order, recorded for lines the cleaning rejects.
REASONS = ("fuel_keyword", "unit_price", "quantity_cap", "retail_discount", "after_cutoff")

def is_fuel(commodity: Column, cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(commodity.rlike("(?i)" + cfg.fuel_pattern), F.lit(False))


def fuel_product_ids(product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids of catalog products whose commodity marks them as fuel."""
    return product.where(is_fuel(F.col("commodity_desc"), cfg)).select("product_id").distinct()


def with_fuel_flag(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines plus ``is_fuel``. Only the fuel ids are broadcast (after a size
    check), so the log is read once and never shuffled for the flag."""
    ids = bounded_broadcast(fuel_product_ids(product, cfg).withColumn("is_fuel", F.lit(True)))
    return (trans.join(ids, "product_id", "left")
            .select(*RAW_TRANSACTION_COLUMNS, F.coalesce(F.col("is_fuel"), F.lit(False)).alias("is_fuel")))


def commodity_lookup(product: DataFrame) -> DataFrame:
    """``product_id -> commodity_desc``; joined to product-grain or top-k rows only."""
    return product.select("product_id", "commodity_desc")


def with_commodity(rows: DataFrame, product: DataFrame) -> DataFrame:
    """Attach each row's commodity; unknown products get ``UNKNOWN``."""
    return (rows.join(commodity_lookup(product), "product_id", "left")
            .withColumn("commodity_desc", F.coalesce(F.col("commodity_desc"), F.lit("UNKNOWN"))))


def fails_unit_price(cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    sales, qty = F.col("sales_value"), F.col("quantity")
    floor = F.lit(cfg.min_unit_price).cast("decimal(4,2)")
    return F.coalesce((sales > 0) & ((qty < 0) | (sales < floor * qty)), F.lit(False))


def fails_quantity_cap(cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("quantity") > cfg.quantity_cap, F.lit(False))


def fails_retail_discount() -> Column:
    return ~F.coalesce(F.col("retail_disc") <= 0, F.lit(False))


def fails_cutoff(cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    return ~F.coalesce(F.col("day") <= cfg.cutoff_day, F.lit(False))


def rejection_reason(cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    """First failed rule of a line carrying ``is_fuel``; NULL when kept."""
    return (F.when(F.col("is_fuel"), REASONS[0])
            .when(fails_unit_price(cfg), REASONS[1])
            .when(fails_quantity_cap(cfg), REASONS[2])
            .when(fails_retail_discount(), REASONS[3])
            .when(fails_cutoff(cfg), REASONS[4]))


def with_reason(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines with ``is_fuel`` and ``reason`` (NULL for kept lines)."""
    return with_fuel_flag(trans, product, cfg).withColumn("reason", rejection_reason(cfg))


def non_merchandise_filter(cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    """True for lines (carrying ``is_fuel``) that survive rules 1 and 2."""
    return ~F.col("is_fuel") & ~fails_unit_price(cfg)


def fact_columns(cfg: RetailConfig = DEFAULT_CONFIG) -> list[Column]:
    return [*(F.col(c) for c in RAW_TRANSACTION_COLUMNS),
            day_to_date(F.col("day"), cfg.anchor_date).alias("date"),
            F.abs(F.col("retail_disc") + F.col("coupon_disc")).cast(MONEY).alias("total_discount_abs")]


def clean_transactions(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The transaction fact: kept raw lines plus ``date`` and ``total_discount_abs``.

    The cutoff and discount rules are stated on stored columns so Parquet can
    skip row groups; the fuel rule is a broadcast anti join with the fuel ids.
    """
    fuel_ids = bounded_broadcast(fuel_product_ids(product, cfg))
    kept = (trans
            .where(F.col("day") <= cfg.cutoff_day)
            .where(F.col("retail_disc") <= 0)
            .where(~fails_unit_price(cfg))
            .where(~fails_quantity_cap(cfg))
            .join(fuel_ids, "product_id", "left_anti"))
    return kept.select(*fact_columns(cfg))


def quarantine(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected raw lines with the first rule each failed, as ``reason``."""
    return (with_reason(trans, product, cfg).where(F.col("reason").isNotNull())
            .select(*RAW_TRANSACTION_COLUMNS, "reason"))


def _audit_columns() -> list[Column]:
    """Rows in, removed per rule, rows out and revenue, over lines that carry ``reason``."""
    reason = F.col("reason")
    removed = [F.count_if(reason == r).alias(f"removed_{name}") for r, name in zip(
        REASONS, ("keyword", "price", "cap", "discount", "cutoff"))]
    return [F.count(F.lit(1)).alias("rows_in"), *removed, F.count_if(reason.isNull()).alias("rows_out"),
            F.coalesce(F.sum("sales_value"), F.lit(0)).cast(MONEY_SUM).alias("revenue_in"),
            F.coalesce(F.sum(F.when(reason.isNull(), F.col("sales_value"))), F.lit(0)).cast(MONEY_SUM).alias("revenue_out")]


def cleaning_report(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row audit: rows in, removed per rule, rows out and revenue kept."""
    return with_reason(trans, product, cfg).agg(*_audit_columns()).withColumn(
        "revenue_kept_pct", F.lit(100.0) * div_or_null(F.col("revenue_out"), F.col("revenue_in")))


def audited_transactions(trans: DataFrame, product: DataFrame, audit: Observation,
                         cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The transaction fact, whose ``audit`` holds the figures of ``cleaning_report`` once the fact has
    been written: both come from one reading of the log."""
    lines = with_reason(trans, product, cfg).observe(audit, *_audit_columns())
    return lines.where(F.col("reason").isNull()).select(*fact_columns(cfg))


def audit_figures(audit: Observation) -> dict:
    """The row of ``cleaning_report`` from the ``audit`` of a written fact."""
    figures = audit.get
    revenue_in = float(figures["revenue_in"])
    return {**figures, "revenue_kept_pct": 100.0 * (float(figures["revenue_out"]) / revenue_in) if revenue_in else None}


def outlier_impact(trans: DataFrame, product: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row count and largest quantity before and after the fuel and price rules."""
    lines = with_fuel_flag(trans, product, cfg)
    keep = non_merchandise_filter(cfg)
    return (lines.agg(F.count(F.lit(1)).alias("rows_before"),
                      F.max("quantity").alias("max_qty_before"),
                      F.count_if(keep).alias("rows_after"),
                      F.max(F.when(keep, F.col("quantity"))).alias("max_qty_after"))
            .select("rows_before", "max_qty_before", "rows_after", "max_qty_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))
