"""Slicing the fact by household attributes, and status flows between months.

Dashboard cross-filters ask for sales measures by attributes that live on the
household (demographics, RFM segment, current status). Lines are first reduced
to one row per household and basket - which keeps sales, line counts and
basket identity exact - and only those rows meet the household labels,
through a broadcast or a salted join, so a household holding a large share of
baskets never lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.functions.columns import MONEY_SUM, div0
from tillscope.functions.distributed import BROADCAST_BYTES, checkpointed, skew_safe_join
from tillscope.operators.lifecycle import current_state_from_last
from tillscope.operators.promotions import promotion_codes, units_per_key


def star_slice(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str]], by: Sequence[str] = (),
               where: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Restrict ``fact`` by predicates on dimension attributes and label it
    with the ``by`` attributes.

    ``dimensions`` pairs each dimension with its key in the fact (one row per
    key). ``where`` maps an attribute to a predicate on it. Attributes are
    attached by joins that spread a key with very many lines; keys missing from
    a dimension have NULL attributes and pass no predicate on them.
    """
    where = dict(where or {})
    out = fact
    for dim, key in dimensions:
        needed = [c for c in dim.columns if c != key and (c in by or c in where)]
        if needed:
            out = skew_safe_join(out, dim.select(key, *needed), [key], "left")
    missing = [c for c in [*by, *where] if c not in out.columns]
    if missing:
        raise ValueError(f"no dimension has the attributes {missing}")
    if where:
        out = out.where(reduce(lambda a, b: a & b, [pred(F.col(c)) for c, pred in where.items()]))
    return out.drop(*[c for c in where if c not in by and c not in fact.columns])


def sliced_sales_measures(fact: DataFrame, product: DataFrame, households: DataFrame, as_of: Column, by: Sequence[str],
                          where: dict[str, Sequence[str]], year: int, calendar: DataFrame | None = None) -> DataFrame:
    """Sales measures of one year for every combination of the attributes ``by``.

    ``by`` and ``where`` (allowed values by attribute) name columns of ``product``,
    ``households`` or ``calendar``, which has a row per ``date`` and attributes that
    recur every year. A measure against a wider total gives up only the filter
    it speaks of: ``category_share`` is taken of all products, ``segment_share``
    of all households, and ``sales_yoy`` compares with the dates one year before
    those that ``year`` has up to ``as_of``.
    """
    of_date = [c for c in calendar.columns if c != "date"] if calendar is not None else []
    of_product = [c for c in product.columns if c != "product_id"]
    of_household = [c for c in households.columns if c != "household_key"]
    names = list(dict.fromkeys([*by, *where]))
    lines = star_slice(fact.select("household_key", "product_id", "basket_id", "date", "sales_value"),
                       [(product, "product_id"), (households, "household_key"), *([(calendar, "date")] if of_date else [])], by=list(dict.fromkeys([*names, "brand"])))
    passes = lambda attributes: reduce(lambda a, b: a & b, [F.coalesce(F.col(c).isin(list(v)), F.lit(False))
                                                            for c, v in where.items() if c in attributes], F.lit(True))
    products, members = passes(of_product), passes(of_household)
    now = passes(of_date) & (F.year("date") == year)
    before = passes(of_date) & (F.year("date") == year - 1) & (F.col("date") <= F.add_months(as_of, -12))
    chosen = products & members
    sales = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("sales_value"))), F.lit(0))
    cells = lines.groupBy(*by).agg(
        sales(chosen & now).alias("s"), F.count_if(chosen & now).alias("total_transactions"),
        F.countDistinct(F.when(chosen & now, F.col("basket_id"))).alias("total_baskets"),
        sales(chosen & now & (F.col("brand") == "Private")).alias("private"), sales(chosen & before).alias("prior"),
        sales(members & now).alias("any_product"), sales(products & now).alias("any_household"))
    # One row per combination from here on.
    over = lambda attributes: Window.partitionBy(*[c for c in by if c in attributes])
    return cells.withColumn("all_products", F.sum("any_product").over(over(of_household + of_date))) \
        .withColumn("all_households", F.sum("any_household").over(over(of_product + of_date))) \
        .where("total_transactions > 0") \
        .select(*by, F.col("s").cast(MONEY_SUM).alias("total_gross_sales"), "total_transactions", "total_baskets",
                div0("s", "total_baskets").alias("average_order_value"), div0("s", "all_products").alias("category_share"),
                div0("s", "all_households").alias("segment_share"), div0("private", "s").alias("private_label_share"),
                (F.col("s") - F.col("prior")).cast(MONEY_SUM).alias("sales_yoy"))


def household_baskets(fact: DataFrame) -> DataFrame:
    """One row per (household, basket): its sales and line count."""
    return fact.groupBy("household_key", "basket_id").agg(F.sum("sales_value").alias("s"),
                                                         F.count(F.lit(1)).alias("n"))


def kpis_by_household_labels(fact: DataFrame, labels: DataFrame, by: list[str],
                             max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Gross sales, lines, distinct baskets, households and average basket value
    per combination of household label columns ``by``.

    ``labels`` holds one row per household with the ``by`` columns; households
    without a label row form a NULL group. The basket rows meet the labels
    through a broadcast or, for many households, a join salted by basket, so a
    household with a large share of baskets is spread over many tasks.
    """
    joined = skew_safe_join(household_baskets(fact), labels.select("household_key", *by), ["household_key"],
                            "left", max_broadcast_bytes, spread_by=["basket_id"])
    return (joined.groupBy(*by)
            .agg(F.sum("s").cast(MONEY_SUM).alias("total_gross_sales"),
                 F.sum("n").alias("total_transactions"),
                 F.countDistinct("basket_id").alias("total_baskets"),
                 F.countDistinct("household_key").alias("households"))
            .withColumn("average_order_value", div0(F.col("total_gross_sales"), F.col("total_baskets"))))


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Households moving from each status to each status, month over month.

    One window per household over at most one row per month; the first month
    of the spine has no earlier status and is left out.
    """
    by_hh = Window.partitionBy("household_key").orderBy("month_start")
    moves = snapshots.select("household_key", "month_start", F.col("status").alias("to_status"),
                             F.lag("status").over(by_hh).alias("from_status"))
    return (moves.where(F.col("from_status").isNotNull())
            .groupBy("month_start", "from_status", "to_status").agg(F.count(F.lit(1)).alias("households")))


def store_performance(fact: DataFrame, causal: DataFrame) -> DataFrame:
    """Per store (lines without a store form a NULL store): sales KPIs, the
    share of its shoppers now at risk, and the promotional lift of its units.

    Lines are reduced once to (store, household, basket), which gives sales,
    baskets and every household's last purchase. The household state is joined
    at (store, household) grain - at most one row per store a household visits.
    Promotion units come from product-store-week sums, a second reading.
    """
    baskets = checkpointed(fact.groupBy("store_id", "household_key", "basket_id").agg(
        F.sum("sales_value").alias("s"), F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date")))
    last = baskets.groupBy("household_key").agg(F.max("last_date").alias("last_purchase_date"))
    current = current_state_from_last(last)
    shoppers = (baskets.groupBy("store_id", "household_key").agg(F.sum("s").alias("s"), F.sum("n").alias("n"),
                                                                 F.count(F.lit(1)).alias("b"))
                .join(current.select("household_key", "current_status"), "household_key", "left"))
    kpis = shoppers.groupBy("store_id").agg(
        F.sum("s").cast(MONEY_SUM).alias("total_gross_sales"), F.sum("n").alias("total_transactions"),
        F.count(F.lit(1)).alias("households"),
        F.count_if(F.col("current_status") == "At-Risk").alias("at_risk_households"))
    distinct_baskets = baskets.groupBy("store_id").agg(F.countDistinct("basket_id").alias("total_baskets"))
    keyed = units_per_key(fact).join(promotion_codes(causal), ["product_id", "store_id", "week_no"], "left")
    base = (F.col("display") == "0") & (F.col("mailer") == "0")
    units = keyed.groupBy("store_id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("total_units"),
                                          F.coalesce(F.sum(F.when(base, F.col("units"))), F.lit(0)).alias("base"))
    # One row per store on each side; stores are joined null-safely so lines
    # without a store keep their own row.
    out = (kpis.alias("k").join(distinct_baskets.alias("d"), F.col("k.store_id").eqNullSafe(F.col("d.store_id")))
           .join(units.alias("u"), F.col("k.store_id").eqNullSafe(F.col("u.store_id"))))
    return out.select(
        F.col("k.store_id").alias("store_id"), "total_gross_sales", "total_transactions", "total_baskets",
        "households", div0(F.col("total_gross_sales"), F.col("total_baskets")).alias("average_order_value"),
        "at_risk_households", div0(F.col("at_risk_households"), F.col("households")).alias("at_risk_share"),
        F.col("total_units").cast("long").alias("total_units"), F.col("base").cast("long").alias("baseline_units"),
        div0(F.col("total_units") - F.col("base"), F.col("base")).alias("promotional_lift"))
