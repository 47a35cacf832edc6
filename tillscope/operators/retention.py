"""How long households stay: retention of cohorts, return after absences, dated status
periods and predicted churn. Lines are first reduced to household-days or
household-months, so a household's window is bounded by the length of the log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import MONEY_SUM, lifecycle_status, zero_money
from tillscope.functions.distributed import checkpointed
from tillscope.functions.periods import with_period_value
from tillscope.operators.intervals import purchase_intervals, visit_days


def retention_by_cohort(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and each month since: households that still shop, and their sales."""
    monthly = fact.groupBy("household_key", F.trunc("date", "month").alias("activity_month")) \
        .agg(F.sum("sales_value").alias("s"))
    cohorts = monthly.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("household_key")))
    cells = checkpointed(cohorts.groupBy("cohort_month", "activity_month").agg(F.count("*").alias("n"), F.sum("s").alias("s")))
    last = cells.agg(F.max("activity_month")).scalar()
    grid = cells.where("cohort_month = activity_month").select(
        "cohort_month", F.col("n").alias("cohort_households"),
        F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("activity_month"))
    active = F.coalesce("n", F.lit(0))
    return grid.join(cells, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"), "cohort_households",
        active.alias("active_households"), (active / F.col("cohort_households")).alias("retention"), zero_money("s").alias("sales"))


def return_curve(fact: DataFrame, current: DataFrame, within: int = 30) -> DataFrame:
    """The share of absences that outlast each length (a Kaplan-Meier curve), where households'
    present absences count as unfinished, and the chance to return in the days after."""
    finished = purchase_intervals(fact).groupBy(F.col("days_between").alias("days_away")).agg(F.count("*").alias("returned"))
    open_ = current.groupBy(F.col("current_lapsed_days").alias("days_away")).agg(F.count("*").alias("still_away"))
    # One row per length in days from here on.
    lengths = finished.join(open_, "days_away", "full").fillna(0)
    longer = Window.orderBy(F.desc("days_away")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days_away").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    soon = Window.orderBy("days_away").rangeBetween(0, within)
    return lengths.withColumn("reached", F.sum(F.col("returned") + F.col("still_away")).over(longer)) \
        .where("returned > 0").withColumn("share_away", F.product(1 - F.col("returned") / F.col("reached")).over(shorter)) \
        .withColumn("return_within_30", 1 - F.try_divide(F.last("share_away").over(soon), F.col("share_away"))) \
        .select("days_away", "reached", "returned", "share_away", "return_within_30")


def customer_status_history(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each household's status as periods without gaps, from its first purchase to the latest date.

    Every visit opens up to four periods by the days since it; those that the next
    visit cuts off are shortened or dropped, and neighbours of one status are joined.
    """
    days = checkpointed(visit_days(fact))
    latest = days.agg(F.max("date")).scalar()
    by_date = Window.partitionBy("household_key").orderBy("date")
    starts = (0, cfg.active_max_days + 1, cfg.at_risk_max_days + 1, cfg.unknown_lapse_days)
    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), latest)
    opened = days.withColumn("until", until).select("household_key", "until", F.explode(F.array(*[
        F.struct(F.date_add("date", a).alias("valid_from"), (F.date_add("date", b - 1) if b else F.col("until")).alias("to"),
                 lifecycle_status(F.lit(a), cfg).alias("status")) for a, b in zip(starts, [*starts[1:], None])])).alias("p")) \
        .select("household_key", "p.valid_from", F.least("p.to", "until").alias("valid_to"), "p.status") \
        .where("valid_from <= valid_to")
    by_start = Window.partitionBy("household_key").orderBy("valid_from")
    changed = F.coalesce(F.col("status") != F.lag("status").over(by_start), F.lit(True)).cast("int")
    return opened.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_start)) \
        .groupBy("household_key", "period", "status").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")) \
        .select("household_key", "valid_from", "valid_to", "status", (F.col("valid_to") == latest).alias("is_current"))


def sales_by_prior_status(fact: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly sales by the status each household had on the day before it bought, ``New`` on the
    day of its first purchase."""
    baskets = checkpointed(fact.groupBy("household_key", "date", "basket_id").agg(
        F.sum("sales_value").alias("s"), F.count("*").alias("n")).withColumn("day_before", F.date_sub("date", 1)))
    labelled = with_period_value(baskets, customer_status_history(baskets, cfg), "household_key", "day_before", "status")
    return labelled.groupBy(F.trunc("date", "month").alias("month_start"), F.coalesce("status", F.lit("New")).alias("status_before")).agg(
        F.sum("s").cast(MONEY_SUM).alias("sales"), F.sum("n").alias("lines"),
        F.countDistinct("basket_id").alias("baskets"), F.countDistinct("household_key").alias("households"))


FEATURES = ("lapse", "usual_gap", "lapse_in_gaps", "visits_30", "visits_90", "visits", "sales_90", "age")


def _known_at(days: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """What is known at ``as_of`` of each household that shopped in the ``horizon`` days up to
    it, and whether it stayed away in the ``horizon`` days after."""
    known = F.col("date") <= as_of
    count = lambda n: F.log1p(F.count_if(known & (F.col("date") > F.date_sub(as_of, n)))).alias(f"visits_{n}")
    seen = days.where(F.col("date") <= F.date_add(as_of, horizon)).groupBy("household_key").agg(
        F.datediff(as_of, F.max(F.when(known, F.col("date")))).cast("double").alias("lapse"), F.count_if(known).alias("n"),
        F.datediff(as_of, F.min(F.when(known, F.col("date")))).alias("since"), count(30), count(90),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(known & (F.col("date") > F.date_sub(as_of, 90)), F.col("s"))), F.lit(0)), F.lit(0))
                .cast("double")).alias("sales_90"), (F.count_if(~known) == 0).alias("churned"))
    gap = (F.col("since") + 1) / F.col("n")
    return seen.where(F.col("lapse") <= horizon).select(
        "household_key", as_of.alias("as_of"), "churned", "lapse", F.log(gap).alias("usual_gap"),
        F.log1p(F.col("lapse") / gap).alias("lapse_in_gaps"), "visits_30", "visits_90", F.log1p("n").alias("visits"), "sales_90",
        F.log1p("since").alias("age"))


def churn_prediction(fact: DataFrame, horizon: int = 30, periods: int = 4) -> DataFrame:
    """Chance that a household which still shops stays away for the next ``horizon`` days, at the
    latest date (a forecast) and ``horizon`` days before it (a back-test with the outcome).

    Each date has its own logistic regression, fitted on ``periods`` earlier dates whose
    outcomes were known by then. Without both outcomes to learn from, the smoothed share
    of churned households is given to all.
    """
    days = checkpointed(fact.groupBy("household_key", "date").agg(F.sum("sales_value").alias("s")))
    latest = days.agg(F.max("date")).first()[0]
    at = lambda steps: F.date_sub(F.lit(latest), horizon * steps)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    results = []
    for steps in (1, 0):
        past = _known_at(days, at(steps + 1), horizon)
        for earlier in range(steps + 2, steps + 1 + periods):
            past = past.union(_known_at(days, at(earlier), horizon))
        past = assemble.transform(checkpointed(past.withColumn("label", F.col("churned").cast("double"))))
        lost, n = past.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
        rows = _known_at(days, at(steps), horizon)
        if 0 < lost < n:
            model = LogisticRegression(regParam=0.001, maxIter=50).fit(past)
            rows = model.transform(assemble.transform(rows)).withColumn("p", vector_to_array("probability")[1])
        else:
            rows = rows.withColumn("p", F.lit((lost + 1) / (n + 2)))
        outcome = F.col("churned") if steps else F.lit(None).cast("boolean")
        results.append(rows.select("as_of", "household_key", F.col("p").alias("churn_probability"), outcome.alias("churned")))
    return results[0].union(results[1])


def ranking_quality(predicted: DataFrame) -> DataFrame:
    """Of the back-test: households, their churned share, the mean probability, and how often a
    churned household has a higher one than a kept one (equal ones count half)."""
    known = predicted.where("churned is not null").groupBy("churn_probability").agg(
        F.count_if("churned").alias("lost"), F.count_if(~F.col("churned")).alias("kept"))
    binned = known.groupBy(F.floor(F.col("churn_probability") * 10_000).alias("bin")).agg(
        F.sum("lost").alias("lost"), F.sum("kept").alias("kept"), F.sum(F.col("churn_probability") * (F.col("lost") + F.col("kept"))).alias("p"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)  # at most 10,001 rows
    wins = F.col("lost") * (F.coalesce(F.sum("kept").over(below), F.lit(0)) + F.col("kept") / 2)
    return binned.withColumn("wins", wins).agg(
        F.sum(F.col("lost") + F.col("kept")).alias("households"), (F.sum("lost") / F.sum(F.col("lost") + F.col("kept"))).alias("churned_share"),
        (F.sum("p") / F.sum(F.col("lost") + F.col("kept"))).alias("mean_probability"),
        F.try_divide(F.sum("wins"), F.sum("lost") * F.sum("kept")).alias("right_order"))


# How many absences of an average household each household's own count is joined by.
SHARED_ABSENCES = 2
# Up to here a household counts as a rare shopper: purchase days in the last 90 days.
RARE_DAYS = 4


def _known_absences(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per household that has shopped by ``as_of``: its last day, whether it shops rarely, and the length
    that ``one in ten`` of its absences exceed if they end at a constant rate of its own."""
    seen = days.where(F.col("date") <= F.lit(as_of)).groupBy("household_key").agg(
        F.max("date").alias("last"), F.datediff(F.lit(as_of), F.min("date")).alias("watched"), (F.count("*") - 1).alias("ended"),
        (F.count_if(F.col("date") > F.date_sub(F.lit(as_of), 90)) <= RARE_DAYS).alias("rare"))
    seen = checkpointed(seen)
    watched, ended = seen.agg(F.sum("watched"), F.sum("ended")).first()
    usual = (watched or 0) / max(ended or 0, 1) or 1.0
    # With a gamma prior worth SHARED_ABSENCES usual ones, an absence outlasts t with chance (b / (b + t)) ** a.
    a, b = F.col("ended") + SHARED_ABSENCES, F.col("watched") + SHARED_ABSENCES * usual
    return seen.select("household_key", "last", "rare", (b * (F.pow(F.lit(0.1), -1 / a) - 1)).alias("length"))


def next_absences(days: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """Per household that shops after ``after``: how long it then stays away, as far as ``until``."""
    later = days.where((F.col("date") > F.lit(after)) & (F.col("date") <= F.lit(until))).groupBy("household_key") \
        .agg(F.slice(F.sort_array(F.collect_set("date")), 1, 2).alias("d"))  # at most one date for each day of the log
    return later.select("household_key", F.datediff(F.coalesce(F.try_element_at("d", F.lit(2)), F.lit(until)), F.element_at("d", 1)).alias("absence"))


def household_churn_thresholds(fact: DataFrame, horizon: int = 180) -> DataFrame:
    """The length of absence that each household exceeds one time in ten, at the latest date and
    ``horizon`` days before it, and whether it is overdue then.

    A household's own rate of return is drawn towards that of all, the more so the fewer absences it
    has ended. Real absences vary more than a constant rate allows, so lengths are stretched by what
    held for rare and for other shoppers over the ``horizon`` days before each date.
    """
    days = checkpointed(visit_days(fact))
    latest = days.agg(F.max("date")).first()[0]
    results = [days.select(F.col("date").alias("as_of"), "household_key", F.lit(0.0).alias("threshold_days"),
                           F.lit(0).alias("lapsed_days"), F.lit(False).alias("is_overdue")).limit(0)]
    for as_of in [latest - dt.timedelta(horizon), latest] if latest else []:
        before = as_of - dt.timedelta(horizon)
        tried = _known_absences(days, before).join(next_absences(days, before, as_of), "household_key")
        stretch = tried.groupBy("rare").agg(F.percentile_approx(F.col("absence") / F.col("length"), 0.9, 10_000).alias("stretch"))
        threshold = F.col("length") * F.when(F.col("stretch") > 0, F.col("stretch")).otherwise(1.0)
        lapsed = F.datediff(F.lit(as_of), "last")
        results.append(_known_absences(days, as_of).join(F.broadcast(stretch), "rare", "left").select(
            F.lit(as_of).alias("as_of"), "household_key", threshold.alias("threshold_days"), lapsed.alias("lapsed_days"), (lapsed > threshold).alias("is_overdue")))
    return reduce(DataFrame.union, results)


def exceeded_thresholds(fact: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Of households that shop again after the first ``as_of``, the share that then stays away longer
    than its threshold; for rare shoppers and others. It should be near one in ten."""
    days = checkpointed(visit_days(fact))
    as_of, latest = thresholds.agg(F.min("as_of")).first()[0], days.agg(F.max("date")).first()[0]
    recent = F.count_if(F.col("date") > F.date_sub(F.lit(as_of), 90))
    rare = days.where(F.col("date") <= F.lit(as_of)).groupBy("household_key").agg((recent <= RARE_DAYS).alias("rare"))
    return thresholds.where(F.col("as_of") == F.lit(as_of)).join(next_absences(days, as_of, latest), "household_key").join(rare, "household_key") \
        .groupBy("rare").agg(F.count("*").alias("households"), F.avg((F.col("absence") > F.col("threshold_days")).cast("int")).alias("share"))
