"""Products that a household has never bought and may buy next.

Products are ranked by how many households bought them, weighted by the household's taste: the
share of each department in its products, against the share that department has everywhere. How
far taste counts is learned from the month before, in which one can see what was bought.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.functions.distributed import bounded_broadcast, checkpointed

#: Each household's best-selling new products among which its taste decides.
SHELF = 50
#: Powers of the taste that are tried, and products of average taste added to each household's own.
TASTES, AVERAGE_PRODUCTS = (0.0, 0.5, 1.0), 20


def first_purchases(fact: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(household_key, product_id, first_date, last_0, ...): when each household first bought each
    of its products, and last bought it up to each of ``dates``. One reading of the log."""
    last = [F.max(F.when(F.col("date") <= date, F.col("date"))).alias(f"last_{i}") for i, date in enumerate(dates)]
    return fact.groupBy("household_key", "product_id").agg(F.min("date").alias("first_date"), *last)


def _shelves(bought: DataFrame, product: DataFrame, i: int, as_of: dt.date, horizon: int, active_days: int) -> DataFrame:
    """(household_key, product_id, buyers, taste, hit): for each household that shopped in the
    ``active_days`` before ``as_of``, its best-selling new products, and whether it bought them
    in the next ``horizon`` days.

    What a household bought is a list of at most all products of the catalog, and so is the
    order of the catalog by buyers."""
    known = bought.where(F.col("first_date") <= as_of)
    buyers = known.groupBy("product_id").agg(F.count("*").alias("buyers"))
    catalog = checkpointed(product.select("product_id", "department").join(buyers, "product_id", "left").fillna(0, ["buyers"]))
    order = catalog.agg(F.array_sort(F.collect_list(F.struct((-F.col("buyers")).alias("place"), "product_id"))).alias("p")) \
        .select(F.col("p.product_id")).scalar()
    held = known.groupBy("household_key").agg(F.collect_list("product_id").alias("held"), F.max(f"last_{i}").alias("last")) \
        .where(F.col("last") >= as_of - dt.timedelta(days=active_days))
    # The first n + SHELF products hold at least SHELF that are new to a household with n products.
    new = F.slice(F.array_except(F.slice(order, F.lit(1), F.size("held") + SHELF), "held"), 1, SHELF)
    shelf = held.select("household_key", F.size("held").alias("n_held"), F.explode(new).alias("product_id"))
    by_department = known.join(bounded_broadcast(catalog.select("product_id", "department")), "product_id") \
        .groupBy("household_key", "department").agg(F.count("*").alias("n"))
    usual = catalog.groupBy("department").agg(F.sum("buyers").alias("n_usual"))
    total = catalog.agg(F.sum("buyers")).scalar()
    share = F.try_divide("n_usual", total)
    # Nobody has bought from some departments; no taste can favour those.
    taste = F.try_divide((F.coalesce("n", F.lit(0)) + AVERAGE_PRODUCTS * share) / (F.col("n_held") + AVERAGE_PRODUCTS), share)
    next_bought = bought.where((F.col("first_date") > as_of) & (F.col("first_date") <= as_of + dt.timedelta(days=horizon))) \
        .select("household_key", "product_id", F.lit(True).alias("hit"))
    return shelf.join(bounded_broadcast(catalog.join(usual, "department")), "product_id") \
        .join(by_department, ["household_key", "department"], "left").join(next_bought, ["household_key", "product_id"], "left") \
        .select("household_key", "product_id", "buyers", F.coalesce(taste, F.lit(1.0)).alias("taste"), F.coalesce("hit", F.lit(False)).alias("hit"))


def _ranked(shelves: DataFrame, n: int) -> DataFrame:
    """The best ``n`` of each household for its ``power`` of taste."""
    best = Window.partitionBy("household_key", "power").orderBy(F.desc(F.col("buyers") * F.pow("taste", "power")), "product_id")
    return shelves.withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= n)


def new_product_recommendations(fact: DataFrame, product: DataFrame, n: int = 10, horizon: int = 30, active_days: int = 14) -> DataFrame:
    """The ``n`` products that each active household is likely to buy first, at the latest date (a
    forecast) and ``horizon`` days before it (a back-test that says which it ``bought`` since).

    Fewer than ``n`` only where a household has bought all but fewer. Nothing after a date
    has a part in its recommendations.
    """
    latest = fact.agg(F.max("date")).first()[0]
    if latest is None:
        return fact.sparkSession.createDataFrame([], "as_of date, household_key long, product_rank int, product_id long, bought boolean")
    dates = [latest - dt.timedelta(days=horizon * steps) for steps in (2, 1, 0)]
    bought = checkpointed(first_purchases(fact, dates))
    shelves = [checkpointed(_shelves(bought, product, i, date, horizon, active_days)) for i, date in enumerate(dates)]
    results = []
    for past, present, as_of in zip(shelves, shelves[1:], dates[1:]):
        tried = _ranked(past.withColumn("power", F.explode(F.array(*map(F.lit, TASTES)))), n)
        right = dict(tried.groupBy("power").agg(F.count_if("hit")).collect())
        power = max(TASTES, key=lambda p: (right.get(p, 0), -p))
        hit = F.col("hit") if as_of < latest else F.lit(None).cast("boolean")
        results.append(_ranked(present.withColumn("power", F.lit(power)), n).select(
            F.lit(as_of).alias("as_of"), "household_key", "product_rank", "product_id", hit.alias("bought")))
    return results[0].union(results[1])
