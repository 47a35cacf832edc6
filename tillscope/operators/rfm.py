"""Recency, frequency and monetary (RFM) scoring and segmentation.

The household aggregate (last purchase, distinct baskets, total spend) is one
grouped pass over the fact; Spark combines partial aggregates map-side, and
the distinct basket count is first shuffled on (household, basket), so a
household holding a large share of all lines does not land in one task.

F and M scores come from each household's exact rank among all households
(value ascending, ties by household key) through the distributed positions in
``tillscope.functions.distributed`` - never a window without partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import MONEY_SUM, recency_score
from tillscope.functions.distributed import checkpointed, exact_quantiles, rank_scores

RFM_COLUMNS = ("household_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
               "rfm_score", "rfm_segment", "lifecycle_stage")


def household_activity(fact: DataFrame) -> DataFrame:
    """Per household: last purchase date, distinct baskets and total sales."""
    return fact.groupBy("household_key").agg(
        F.max("date").alias("last_purchase_date"),
        F.countDistinct("basket_id").alias("frequency"),
        F.sum("sales_value").cast(MONEY_SUM).alias("monetary"))


def household_trips(fact: DataFrame) -> DataFrame:
    """Sales per household, basket and day, materialised: all that RFM scores and
    sales windows need of the fact, for jobs that read it several times."""
    return checkpointed(fact.groupBy("household_key", "basket_id", "date", "day").agg(
        F.sum("sales_value").alias("sales_value")))


def rfm_metrics(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Household aggregate plus ``recency_days`` to ``as_of`` (default: the
    latest fact date).

    Materialised with ``checkpoint`` because the scores read it several times;
    it has one row per household, far smaller than the fact.
    """
    activity = checkpointed(household_activity(fact))
    latest = activity.agg(F.max("last_purchase_date")).scalar() if as_of is None else as_of
    return activity.withColumn("recency_days", F.datediff(latest, F.col("last_purchase_date")).cast("int"))


def segment(r: Column, f: Column, labels: tuple[str, str] = ("Champions", "Loyalists")) -> Column:
    """First matching segment of an R and F score; M is not used."""
    champion, loyalist = labels
    return (F.when((r == 5) & (f == 4), champion)
            .when((r >= 4) & (f >= 3), loyalist)
            .when(r >= 4, "Potential Loyal")
            .when(r == 3, "At Risk (Intervention)")
            .when(r == 2, "Hibernating")
            .otherwise("Lost"))


def lifecycle_stage(r: Column) -> Column:
    return F.when(r >= 4, "Active").when(r == 3, "At-Risk").otherwise("Churned")


def _finish(scored: DataFrame, leading: list[str] | None = None) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "household_key", *(leading or []), "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment(r, f).alias("rfm_segment"),
        lifecycle_stage(r).alias("lifecycle_stage"))


def dim_rfm(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG, as_of: Column | None = None) -> DataFrame:
    """RFM table with F and M scores from ranks over all households.

    With ``as_of`` the table is scored as of that date: only lines up to it
    count and recency is measured to it.
    """
    if as_of is not None:
        fact = fact.where(F.col("date") <= as_of)
    metrics = rfm_metrics(fact, as_of).withColumn("r_score", recency_score(F.col("recency_days"), cfg))
    scored = rank_scores(metrics, "household_key", {"frequency": "f_score", "monetary": "m_score"})
    return _finish(scored)


def active_quartile_score(value: Column, q1: Column, q2: Column, q3: Column, active: Column) -> Column:
    """1 + [v > q1] + [v > q2] + [v > q3] for active households, else 1."""
    above = sum((F.coalesce(value.cast("double") > q, F.lit(False))).cast("int") for q in (q1, q2, q3))
    return F.when(active, F.lit(1) + above).otherwise(F.lit(1)).cast("int")


def active_quartile_edges(metrics: DataFrame, value_cols: list[str]) -> DataFrame:
    """Interpolated quartiles of each value over active households (R >= 3),
    one row, columns ``{value}_q1..q3``."""
    active = metrics.where(F.col("r_score") >= 3)
    long = active.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in value_cols
    ])).alias("kv")).select("kv.metric", "kv.v")
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["metric"], prefix="q")
    return q.agg(*[F.max(F.when(F.col("metric") == c, F.col(f"q_{i}"))).alias(f"{c}_q{i + 1}")
                   for c in value_cols for i in range(3)])


def _edge_values(edges, value_col: str) -> list[Column]:
    """The three quartile edges of one value, from the one-row edge table."""
    return [F.lit(edges[f"{value_col}_q{i}"]).cast("double") for i in (1, 2, 3)]


def dim_rfm_active_quartiles(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """RFM table whose F and M scores are value quartiles of active households."""
    metrics = rfm_metrics(fact).withColumn("r_score", recency_score(F.col("recency_days"), cfg))
    edges = active_quartile_edges(metrics, ["frequency", "monetary"]).first()
    active = F.col("r_score") >= 3
    scored = metrics.select(
        "*",
        active_quartile_score(F.col("frequency"), *_edge_values(edges, "frequency"), active).alias("f_score"),
        active_quartile_score(F.col("monetary"), *_edge_values(edges, "monetary"), active).alias("m_score"))
    return _finish(scored)


def segment_validation(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Segments from active-household frequency quartiles, with mean recency,
    to check that segments order by inactivity."""
    metrics = rfm_metrics(fact).withColumn("r_score", recency_score(F.col("recency_days"), cfg))
    edges = active_quartile_edges(metrics, ["frequency"]).first()
    f = active_quartile_score(F.col("frequency"), *_edge_values(edges, "frequency"), F.col("r_score") >= 3)
    labelled = metrics.select("recency_days", segment(F.col("r_score"), f, ("Champion", "Loyalist")).alias("segment"))
    return labelled.groupBy("segment").agg(F.avg("recency_days").alias("avg_days_inactive"),
                                          F.count(F.lit(1)).alias("households"))


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Households and mean recency per (segment, stage), numbered by mean recency.

    The numbering window runs over the grouped result, at most one row per
    segment and stage pair."""
    grouped = rfm.groupBy("rfm_segment", "lifecycle_stage").agg(
        F.count(F.lit(1)).alias("households"), F.avg("recency_days").alias("avg_recency_days"))
    order = Window.orderBy("avg_recency_days", "rfm_segment", "lifecycle_stage")
    return grouped.withColumn("order_no", F.row_number().over(order).cast("int"))


def rfm_averages_by_segment(rfm: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per segment, plus an all-households
    row with a NULL segment (a rollup)."""
    return rfm.rollup("rfm_segment").agg(
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        (F.sum(F.col("monetary")).cast("double") / F.count(F.lit(1))).alias("avg_monetary"))


def rfm_score_display(rfm: DataFrame) -> DataFrame:
    """Per segment, the digits of R, F and M that are single-valued in it."""
    aggs = []
    for s in ("r_score", "f_score", "m_score"):
        aggs += [F.min(s).alias(f"min_{s}"), F.max(s).alias(f"max_{s}")]
    grouped = rfm.groupBy("rfm_segment").agg(*aggs)
    parts = [F.when(F.col(f"min_{s}") == F.col(f"max_{s}"), F.col(f"min_{s}").cast("string"))
             for s in ("r_score", "f_score", "m_score")]
    return grouped.select("rfm_segment", F.concat_ws("", *parts).alias("score_display"))


def high_value_lapsing(rfm: DataFrame, min_m: int = 4) -> DataFrame:
    """At-risk and churned households with a top monetary score."""
    return (rfm.where(F.col("lifecycle_stage").isin("At-Risk", "Churned") & (F.col("m_score") >= min_m))
            .select("household_key", "recency_days", "frequency", "monetary", "rfm_segment", "lifecycle_stage"))


def segment_migration(fact: DataFrame, lookback_days: int = 90, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households per (segment ``lookback_days`` before the latest fact date,
    segment at that date). Households without lines by the earlier date have
    a NULL earlier segment; both scorings rank all households of their date.
    """
    fact = household_trips(fact)
    earlier = F.date_sub(fact.agg(F.max("date")).scalar(), lookback_days)
    now = dim_rfm(fact, cfg).select("household_key", F.col("rfm_segment").alias("to_segment"))
    before = dim_rfm(fact, cfg, earlier).select("household_key", F.col("rfm_segment").alias("from_segment"))
    return (now.join(before, "household_key", "left")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("households")))


def rfm_history(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The RFM table scored as of every month end, from the first to the last
    month of the fact, for households with a line on or before that month end.

    As of month end ``e``: recency is ``e`` minus the last purchase, frequency
    the distinct baskets and monetary the sales of lines up to ``e``; F and M
    are rank scores among that month's households. Lines are reduced to
    household-month sums and to each basket's first month, accumulated by one
    window per household (at most one row per month), and all months are
    ranked in one grouped pass.
    """
    month = F.trunc("date", "month")
    monthly = fact.groupBy("household_key", month.alias("month")).agg(
        F.sum("sales_value").alias("s"), F.max("date").alias("last_in_month"))
    new_baskets = (fact.groupBy("household_key", "basket_id").agg(F.min("date").alias("first_date"))
                   .groupBy("household_key", F.trunc("first_date", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("nb")))
    last_month = monthly.agg(F.max("month")).scalar()
    spine = (monthly.groupBy("household_key").agg(F.min("month").alias("first_month"))
             .select("household_key", F.explode(F.sequence(F.col("first_month"), last_month,
                                                           F.expr("interval 1 month"))).alias("month")))
    by_hh = Window.partitionBy("household_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    month_end = F.last_day("month")
    cumulative = (spine.join(monthly, ["household_key", "month"], "left")
                  .join(new_baskets, ["household_key", "month"], "left")
                  .select("household_key", month_end.alias("month_end"),
                          F.datediff(month_end, F.max("last_in_month").over(by_hh)).cast("int").alias("recency_days"),
                          F.sum(F.coalesce(F.col("nb"), F.lit(0))).over(by_hh).cast("long").alias("frequency"),
                          F.sum(F.coalesce(F.col("s"), F.lit(0))).over(by_hh).cast(MONEY_SUM).alias("monetary")))
    metrics = checkpointed(cumulative).withColumn("r_score", recency_score(F.col("recency_days"), cfg))
    scored = rank_scores(metrics, "household_key", {"frequency": "f_score", "monetary": "m_score"},
                         group_cols=["month_end"])
    return _finish(scored, ["month_end"])
