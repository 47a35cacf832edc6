"""Purchase intervals and the churn threshold analysis.

Intervals are taken between distinct shopping days of a household, so each
household's window holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.distributed import exact_quantiles

INTERVAL_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def visit_days(fact: DataFrame) -> DataFrame:
    """Distinct (household, date): several baskets on one day are one visit."""
    return fact.select("household_key", "date").distinct()


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Days since the household's previous visit; first visits are dropped."""
    by_hh = Window.partitionBy("household_key").orderBy("date")
    return (visit_days(fact).withColumn("prev_date", F.lag("date").over(by_hh))
            .where(F.col("prev_date").isNotNull())
            .select("household_key", "date", "prev_date",
                    F.datediff("date", "prev_date").cast("int").alias("days_between")))


def interval_stats(intervals: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, max and exact interpolated percentiles."""
    d = F.col("days_between")
    basic = intervals.agg(F.count(d).alias("n_intervals"), F.avg(d.cast("double")).alias("mean"),
                          F.stddev_samp(d.cast("double")).alias("std"),
                          F.min(d).alias("min"), F.max(d).alias("max"))
    q = exact_quantiles(intervals, "days_between", INTERVAL_PROBS).first()
    names = ["p25", "p50", "p75", "p90", "p95", "p99"]
    return basic.select("n_intervals", "mean", "std", "min", "max",
                        *[F.lit(q[f"p_{i}"]).cast("double").alias(n) for i, n in enumerate(names)])


def interval_histogram(intervals: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts in equal bins on [low, high]; the top edge goes to the last bin,
    longer gaps are left out; empty bins appear with 0."""
    spark = intervals.sparkSession
    bins, lo, hi = cfg.histogram_bins, cfg.histogram_low, cfg.histogram_high
    width = (hi - lo) / bins
    d = F.col("days_between")
    binned = (intervals.where((d >= lo) & (d <= hi))
              .select(F.least(F.floor((d - lo) / F.lit(width)) + 1, F.lit(bins)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    all_bins = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).cast("int").alias("bin_lo"),
        (F.lit(lo) + F.col("id") * F.lit(width)).cast("int").alias("bin_hi"))
    return (all_bins.join(F.broadcast(binned), "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def churn_fence(intervals: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q1, median, Q3, IQR, the outlier fence and threshold / median."""
    q = exact_quantiles(intervals, "days_between", (0.25, 0.5, 0.75))
    q1, med, q3 = F.col("p_0"), F.col("p_1"), F.col("p_2")
    iqr = q3 - q1
    return q.select(q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
                    (q3 + F.lit(1.5) * iqr).alias("fence"),
                    F.lit(cfg.churn_threshold_days).cast("int").alias("threshold"),
                    F.try_divide(F.lit(float(cfg.churn_threshold_days)), med).alias("threshold_to_median"))


def threshold_coverage(intervals: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of intervals at or under each candidate threshold."""
    d = F.col("days_between")
    counts = intervals.agg(F.count(F.lit(1)).alias("total"),
                           *[F.count_if(d <= t).alias(f"t{t}") for t in cfg.coverage_thresholds])
    rows = counts.select("total", F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"t{t}").alias("n_at_or_under"))
        for t in cfg.coverage_thresholds])).alias("r"))
    return rows.select("r.threshold", "r.n_at_or_under",
                       F.coalesce(F.try_divide(F.col("r.n_at_or_under").cast("double"),
                                               F.col("total").cast("double")), F.lit(0.0)).alias("share"))


def threshold_sensitivity(recency: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households whose recency lies in each candidate window, ends inclusive."""
    r = F.col("recency_days")
    counts = recency.agg(*[F.count_if(r.between(lo, hi)).alias(f"w{i}")
                           for i, (_, lo, hi) in enumerate(cfg.sensitivity_windows)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("threshold"), F.lit(lo).cast("int").alias("lo"),
                 F.lit(hi).cast("int").alias("hi"), F.col(f"w{i}").alias("n"))
        for i, (t, lo, hi) in enumerate(cfg.sensitivity_windows)])).alias("r")).select("r.*")


def interval_quantiles_approx(intervals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from mergeable sketches: relative rank error
    about ``1 / accuracy``, each result an observed interval."""
    d = F.col("days_between")
    probs = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    q = F.percentile_approx(d, probs, accuracy)
    return intervals.agg(F.count(F.lit(1)).alias("n_intervals"), q.alias("q")).select(
        "n_intervals", *[F.col("q")[i].cast("int").alias(n) for i, n in
                         enumerate(["p25", "p50", "p75", "p90", "p95", "p99"])])
