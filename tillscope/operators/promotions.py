"""Promotion lift from in-store display and mailer flags.

Promotion flags exist per product, store and week. Exactly repeated flag rows
count once; a product-store-week with two different codes is ambiguous and is
treated as unmatched. Lines are summed to product-store-week before they meet
the flags, so the join runs at that grain, never at line grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.functions.columns import div0
from tillscope.functions.distributed import checkpointed
from tillscope.operators.measures import by_department

PSW = ["product_id", "store_id", "week_no"]


def promotion_codes(causal: DataFrame) -> DataFrame:
    """One unambiguous ``(display, mailer)`` per product-store-week."""
    return (causal.select(*PSW, "display", "mailer").distinct()
            .groupBy(*PSW).agg(F.count(F.lit(1)).alias("_codes"), F.min("display").alias("display"),
                               F.min("mailer").alias("mailer"))
            .where(F.col("_codes") == 1).drop("_codes"))


def units_per_key(fact: DataFrame) -> DataFrame:
    """Units sold per product-store-week with at least one line."""
    return fact.groupBy(*PSW).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))


def promo_lift_matrix(fact: DataFrame, causal: DataFrame) -> DataFrame:
    """Average units per key for each display x mailer pair and lift over none."""
    keyed = units_per_key(fact).join(promotion_codes(causal), PSW)
    matrix = keyed.groupBy("display", "mailer").agg(F.count(F.lit(1)).alias("n_keys"),
                                                    F.avg(F.col("units").cast("double")).alias("avg_units"))
    # The matrix has one row per code pair; its baseline is read over that small table.
    base = F.max(F.when((F.col("display") == "0") & (F.col("mailer") == "0"), F.col("avg_units"))).over(
        Window.partitionBy())
    lift = F.when(F.coalesce(base, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("avg_units") / base - 1)
    return matrix.withColumn("lift", lift)


def promo_synergy(matrix: DataFrame) -> DataFrame:
    """Combined lift of display with mailer minus the sum of each alone.

    The matrix (one row per code pair) is materialised once, since the result
    reads it three times.
    """
    matrix = checkpointed(matrix)
    both = matrix.where((F.col("display") != "0") & (F.col("mailer") != "0")).select(
        "display", "mailer", F.col("lift").alias("combined_lift"))
    display_only = matrix.where(F.col("mailer") == "0").select("display", F.col("lift").alias("d_lift"))
    mailer_only = matrix.where(F.col("display") == "0").select("mailer", F.col("lift").alias("m_lift"))
    additive = F.col("d_lift") + F.col("m_lift")
    return (both.join(display_only, "display", "left").join(mailer_only, "mailer", "left")
            .select("display", "mailer", "combined_lift", additive.alias("additive_lift"),
                    (F.col("combined_lift") - additive).alias("synergy")))


def promotional_lift_by_department(fact: DataFrame, causal: DataFrame, product: DataFrame) -> DataFrame:
    """Units without any promotion and the lift of all units over them, per department."""
    keyed = units_per_key(fact).join(promotion_codes(causal), PSW, "left")
    baseline = (F.col("display") == "0") & (F.col("mailer") == "0")
    per_product = keyed.groupBy("product_id").agg(F.sum("units").alias("units"),
                                                  F.sum(F.when(baseline, F.col("units"))).alias("base"))
    out = by_department(per_product, product).groupBy("department").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum("base"), F.lit(0)).cast("long").alias("baseline_units"))
    lift = div0(F.col("total_units") - F.col("baseline_units"), F.col("baseline_units"))
    return out.withColumn("promotional_lift", lift)
