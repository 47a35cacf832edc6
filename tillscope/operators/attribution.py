"""Campaign cohorts and difference-in-differences lift.

Treatment households redeemed a campaign's coupon within its days; control
households were enrolled and never redeemed it. Each member's sales are
compared over the ``campaign_window_days`` before the start and after the end
(campaign days excluded). Sales are first summed per household and day; each
cohort row is expanded into its window days and equi-joined on
(household, day), so the join never pairs a cohort row with lines outside its
windows and a household in many campaigns adds at most 2 x window rows per
campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.columns import MONEY_SUM, div0, div_or_null, zero_money
from tillscope.functions.distributed import checkpointed, skew_safe_join, with_running_totals
from tillscope.functions.periods import with_period_value


def campaign_cohorts(campaigns: DataFrame, campaign_table: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Distinct ``(campaign, household_key, cohort)`` for each campaign."""
    days = campaigns.select("campaign", "start_day", "end_day")
    treatment = (redemptions.join(days, "campaign")
                 .where(F.col("day").between(F.col("start_day"), F.col("end_day")))
                 .select("campaign", "household_key").distinct()
                 .withColumn("cohort", F.lit("treatment")))
    redeemed_any = redemptions.select("campaign", "household_key").distinct()
    control = (campaign_table.select("campaign", "household_key").distinct()
               .join(days.select("campaign"), "campaign", "left_semi")
               .join(redeemed_any, ["campaign", "household_key"], "left_anti")
               .withColumn("cohort", F.lit("control")))
    return treatment.unionByName(control)


def household_day_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("household_key", "day").agg(F.sum("sales_value").alias("s"))


def window_sales(members: DataFrame, campaigns: DataFrame, fact: DataFrame, keys: list[str],
                 cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum members' sales before and after their campaign, grouped by ``keys``.

    ``members`` has ``campaign``, ``household_key`` and the other ``keys``; the
    result has ``keys`` plus ``pre_sales`` and ``post_sales`` for groups with
    any such sale.
    """
    w = cfg.campaign_window_days
    carried = list(dict.fromkeys([*keys, "household_key"]))
    days = (members.join(campaigns.select("campaign", "start_day", "end_day"), "campaign")
            .select(*carried, "start_day", "end_day", F.explode(F.sequence(F.lit(1), F.lit(w))).alias("k"))
            .select(*carried, F.explode(F.array(
                F.struct((F.col("start_day") - F.col("k")).alias("day"), F.lit(True).alias("pre")),
                F.struct((F.col("end_day") + F.col("k")).alias("day"), F.lit(False).alias("pre")))).alias("d"))
            .select(*carried, "d.day", "d.pre"))
    return (days.join(household_day_sales(fact), ["household_key", "day"])
            .groupBy(*keys).agg(F.sum(F.when(F.col("pre"), F.col("s"))).alias("pre_sales"),
                                F.sum(F.when(~F.col("pre"), F.col("s"))).alias("post_sales")))


def cohort_pre_post(cohorts: DataFrame, campaigns: DataFrame, fact: DataFrame,
                    cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each cohort member's window sales (0.00 without lines) and whether both
    windows lie inside the fact's day range."""
    w = cfg.campaign_window_days
    keys = ["campaign", "household_key", "cohort"]
    sums = window_sales(cohorts, campaigns, fact, keys, cfg)
    # One subquery over the household-day sums the join already needs.
    bounds = household_day_sales(fact).agg(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    first_day, last_day = bounds.getField("lo"), bounds.getField("hi")
    complete = campaigns.select(
        "campaign",
        F.coalesce((F.col("start_day") - w >= first_day) & (F.col("end_day") + w <= last_day),
                   F.lit(False)).alias("window_complete"))
    return (cohorts.join(sums, keys, "left").join(complete, "campaign", "left")
            .select(*keys, zero_money(F.col("pre_sales")).alias("pre_sales"),
                    zero_money(F.col("post_sales")).alias("post_sales"),
                    F.coalesce(F.col("window_complete"), F.lit(False)).alias("window_complete")))


def _lift(post: Column, pre: Column) -> Column:
    return div0(post - pre, pre)


def _cohort_sums(pre_post: DataFrame, group_cols: list[str], extra: list[Column] | None = None) -> DataFrame:
    t = F.col("cohort") == "treatment"
    c = F.col("cohort") == "control"
    return pre_post.groupBy(*group_cols).agg(
        *(extra or []),
        zero_money(F.sum(F.when(t, F.col("pre_sales")))).alias("t_pre"),
        zero_money(F.sum(F.when(t, F.col("post_sales")))).alias("t_post"),
        zero_money(F.sum(F.when(c, F.col("pre_sales")))).alias("c_pre"),
        zero_money(F.sum(F.when(c, F.col("post_sales")))).alias("c_post"))


def did_net_lift(pre_post: DataFrame, campaigns: DataFrame) -> DataFrame:
    """((t_post - t_pre) - (c_post - c_pre)) / c_pre on pooled totals per type."""
    labelled = pre_post.join(campaigns.select("campaign", "campaign_type_label"), "campaign", "left")
    sums = _cohort_sums(labelled, ["campaign_type_label"])
    net = div0((F.col("t_post") - F.col("t_pre")) - (F.col("c_post") - F.col("c_pre")), F.col("c_pre"))
    return sums.withColumn("net_incremental_lift", net)


def _rate_lifts(sums: DataFrame) -> DataFrame:
    return (sums.withColumn("redeemer_lift", _lift(F.col("t_post"), F.col("t_pre")))
            .withColumn("control_lift", _lift(F.col("c_post"), F.col("c_pre")))
            .withColumn("net_lift", F.col("redeemer_lift") - F.col("control_lift")))


def did_lift_by_type(pre_post: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Redeemer lift rate minus control lift rate per campaign type."""
    labelled = pre_post.join(campaigns.select("campaign", "campaign_type_label"), "campaign", "left")
    return _rate_lifts(_cohort_sums(labelled, ["campaign_type_label"])).select(
        "campaign_type_label", "redeemer_lift", "control_lift", "net_lift")


def cannibalizing_campaigns(pre_post: DataFrame) -> DataFrame:
    """Per-campaign net lift; negative net lift flags a cannibalizing campaign."""
    return (_rate_lifts(_cohort_sums(pre_post, ["campaign"]))
            .select("campaign", "redeemer_lift", "control_lift", "net_lift",
                    (F.col("net_lift") < 0).alias("is_cannibalizing")))


def promoted_skus(redemptions: DataFrame) -> DataFrame:
    """Distinct coupon codes redeemed per campaign."""
    return redemptions.groupBy("campaign").agg(F.countDistinct("coupon_upc").alias("promoted_skus"))


def redeemer_lift_by_campaign(campaigns: DataFrame, redemptions: DataFrame, fact: DataFrame,
                              cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redeemers' sales before and after each campaign and their lift."""
    redeemers = (redemptions.select("campaign", "household_key").distinct()
                 .join(campaigns.select("campaign"), "campaign", "left_semi"))
    counts = redeemers.groupBy("campaign").agg(F.count(F.lit(1)).alias("redeemers"))
    sums = window_sales(redeemers, campaigns, fact, ["campaign"], cfg)
    out = (campaigns.select("campaign").join(counts, "campaign", "left").join(sums, "campaign", "left")
           .select("campaign", F.coalesce(F.col("redeemers"), F.lit(0)).cast("long").alias("redeemers"),
                   zero_money(F.col("pre_sales")).alias("pre_sales"),
                   zero_money(F.col("post_sales")).alias("post_sales")))
    return out.withColumn("redeemer_lift", _lift(F.col("post_sales"), F.col("pre_sales")))


def campaign_scorecard(campaigns: DataFrame, campaign_table: DataFrame, redemptions: DataFrame,
                       cohorts: DataFrame, pre_post: DataFrame) -> DataFrame:
    """One review row per campaign: dates, reach, redemptions, coupons and lift."""
    enrolled = campaign_table.groupBy("campaign").agg(F.countDistinct("household_key").alias("enrolled"),
                                                      F.count(F.lit(1)).alias("_sent"))
    redeemed = redemptions.groupBy("campaign").agg(F.count(F.lit(1)).alias("redemptions"))
    cohort_counts = cohorts.groupBy("campaign").agg(
        F.count_if(F.col("cohort") == "treatment").alias("treatment_households"),
        F.count_if(F.col("cohort") == "control").alias("control_households"))
    lift = cannibalizing_campaigns(pre_post).select("campaign", "net_lift", "is_cannibalizing")
    out = (campaigns.select("campaign", "campaign_type_label", "start_date", "end_date")
           .join(enrolled, "campaign", "left").join(redeemed, "campaign", "left")
           .join(promoted_skus(redemptions), "campaign", "left")
           .join(cohort_counts, "campaign", "left").join(lift, "campaign", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "campaign", "campaign_type_label", "start_date", "end_date",
        F.coalesce(F.col("enrolled"), zero).alias("enrolled"),
        F.coalesce(F.col("redemptions"), zero).alias("redemptions"),
        div0(F.coalesce(F.col("redemptions"), zero), F.col("_sent")).alias("redemption_rate"),
        F.coalesce(F.col("promoted_skus"), zero).alias("promoted_skus"),
        F.coalesce(F.col("treatment_households"), zero).alias("treatment_households"),
        F.coalesce(F.col("control_households"), zero).alias("control_households"),
        "net_lift", "is_cannibalizing")


def campaign_response_by_segment(pre_post: DataFrame, campaigns: DataFrame, history: DataFrame) -> DataFrame:
    """Cohort response per campaign and RFM segment at the campaign's start.

    Each cohort member takes its segment from the RFM history at the last month
    end before the campaign starts (NULL when it had no purchase by then). Per
    (campaign, segment): treatment and control households, the response rate
    (treatment share of the cohort) and the redeemer, control and net lift
    rates from pooled pre/post sales. All inputs are household or campaign
    grain, so the joins are bounded per household.
    """
    anchor = campaigns.select("campaign", F.last_day(F.add_months("start_date", -1)).alias("month_end"))
    labels = history.select("household_key", "month_end", "rfm_segment")
    labelled = (pre_post.join(anchor, "campaign")
                .join(labels, ["household_key", "month_end"], "left"))
    t = F.col("cohort") == "treatment"
    sums = _cohort_sums(labelled, ["campaign", "rfm_segment"],
                        [F.count_if(t).alias("treatment_households"), F.count_if(~t).alias("control_households")])
    return (_rate_lifts(sums)
            .select("campaign", "rfm_segment", "treatment_households", "control_households",
                    div0(F.col("treatment_households"),
                         F.col("treatment_households") + F.col("control_households")).alias("response_rate"),
                    "redeemer_lift", "control_lift", "net_lift"))


def coupon_product_uplift(cohorts: DataFrame, campaigns: DataFrame, coupon: DataFrame, fact: DataFrame,
                          cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether coupons move their own products: per campaign, its treatment
    households' sales of the campaign's couponed products and of all other
    products in the windows before and after it, and the lift of each.

    Sales are summed per household, day and product; each treatment member is
    expanded into its window days and joined on (household, day); the
    campaign's coupon products (a distinct catalog-sized list) then mark each
    product as couponed or not.
    """
    w = cfg.campaign_window_days
    members = cohorts.where(F.col("cohort") == "treatment").select("campaign", "household_key")
    days = (members.join(campaigns.select("campaign", "start_day", "end_day"), "campaign")
            .select("campaign", "household_key", "start_day", "end_day",
                    F.explode(F.sequence(F.lit(1), F.lit(w))).alias("k"))
            .select("campaign", "household_key", F.explode(F.array(
                F.struct((F.col("start_day") - F.col("k")).alias("day"), F.lit(True).alias("pre")),
                F.struct((F.col("end_day") + F.col("k")).alias("day"), F.lit(False).alias("pre")))).alias("d"))
            .select("campaign", "household_key", "d.day", "d.pre"))
    per_product = fact.groupBy("household_key", "day", "product_id").agg(F.sum("sales_value").alias("s"))
    couponed = coupon.select("campaign", "product_id").distinct().withColumn("is_coupon", F.lit(True))
    lines = (days.join(per_product, ["household_key", "day"])
             .join(couponed, ["campaign", "product_id"], "left"))
    c = F.coalesce(F.col("is_coupon"), F.lit(False))
    pre = F.col("pre")
    sums = lines.groupBy("campaign").agg(
        F.sum(F.when(c & pre, F.col("s"))).alias("coupon_pre"), F.sum(F.when(c & ~pre, F.col("s"))).alias("coupon_post"),
        F.sum(F.when(~c & pre, F.col("s"))).alias("other_pre"), F.sum(F.when(~c & ~pre, F.col("s"))).alias("other_post"))
    counts = members.groupBy("campaign").agg(F.count(F.lit(1)).alias("treatment_households"))
    out = (campaigns.select("campaign").join(counts, "campaign", "left").join(sums, "campaign", "left")
           .select("campaign", F.coalesce(F.col("treatment_households"), F.lit(0)).cast("long")
                   .alias("treatment_households"),
                   *[zero_money(F.col(x)).alias(x) for x in ("coupon_pre", "coupon_post", "other_pre", "other_post")]))
    return (out.withColumn("coupon_lift", _lift(F.col("coupon_post"), F.col("coupon_pre")))
            .withColumn("other_lift", _lift(F.col("other_post"), F.col("other_pre")))
            .withColumn("relative_lift", F.col("coupon_lift") - F.col("other_lift")))


def campaign_effect_significance(pre_post: DataFrame) -> DataFrame:
    """Mean sales change per treatment household against control households, with its standard
    error, for campaigns with two of each and complete windows."""
    change = (F.col("post_sales") - F.col("pre_sales")).cast("double")
    of = lambda cohort: F.when(F.col("cohort") == cohort, change)
    sums = pre_post.where("window_complete").groupBy("campaign").agg(*[
        f(of(cohort)).alias(f"{cohort}_{name}") for cohort in ("treatment", "control")
        for name, f in (("households", F.count), ("change", F.avg), ("variance", F.var_samp))])
    error = F.sqrt(F.col("treatment_variance") / F.col("treatment_households")
                   + F.col("control_variance") / F.col("control_households"))
    return (sums.where("treatment_households >= 2 and control_households >= 2")
            .withColumn("effect", F.col("treatment_change") - F.col("control_change")).withColumn("standard_error", error)
            .withColumn("z_score", F.try_divide("effect", "standard_error"))
            .select("campaign", "treatment_households", "control_households", "treatment_change", "control_change", "effect",
                    "standard_error", "z_score", F.coalesce(F.abs("z_score") > 1.96, F.lit(False)).alias("is_significant")))


def redeemer_lift_by_start_quarter(campaigns: DataFrame, redemptions: DataFrame, fact: DataFrame,
                                   cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redeemers' sales before the first start and after the last end of all campaigns that
    start in a quarter; a household that redeemed several of them counts once."""
    quarter = F.concat(F.year("start_date"), F.lit("-Q"), F.quarter("start_date"))
    placed = campaigns.withColumn("start_quarter", quarter)
    spans = placed.groupBy("start_quarter").agg(
        F.count("*").alias("campaigns"), F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"),
        F.min("start_day").alias("start_day"), F.max("end_day").alias("end_day"))
    redeemers = redemptions.join(placed.select("campaign", "start_quarter"), "campaign") \
        .select("start_quarter", "household_key").distinct()
    counts = redeemers.groupBy("start_quarter").agg(F.count("*").alias("redeemers"))
    # A quarter's campaigns are one long campaign for the sales windows.
    sums = window_sales(redeemers.withColumnRenamed("start_quarter", "campaign"),
                        spans.withColumnRenamed("campaigns", "n").withColumnRenamed("start_quarter", "campaign"),
                        fact, ["campaign"], cfg).withColumnRenamed("campaign", "start_quarter")
    out = spans.join(counts, "start_quarter", "left").join(sums, "start_quarter", "left").select(
        "start_quarter", "campaigns", "first_start", "last_end", F.coalesce("redeemers", F.lit(0)).cast("long").alias("redeemers"),
        zero_money("pre_sales").alias("pre_sales"), zero_money("post_sales").alias("post_sales"))
    return out.withColumn("redeemer_lift", _lift(F.col("post_sales"), F.col("pre_sales")))


def win_back_coupons(fact: DataFrame, current: DataFrame, campaigns: DataFrame, coupon: DataFrame, best: int = 3) -> DataFrame:
    """For each at-risk household, the valid coupons that cover most of its past sales."""
    latest = current.agg(F.max("last_purchase_date")).scalar()
    covered = coupon.join(campaigns.where(F.col("end_date") >= latest).select("campaign"), "campaign", "left_semi") \
        .select("coupon_upc", "product_id").distinct()
    members = current.where("current_status = 'At-Risk'").select("household_key")
    bought = skew_safe_join(fact.groupBy("household_key", "product_id").agg(F.sum("sales_value").alias("s")),
                            members, ["household_key"])
    ranked = Window.partitionBy("household_key").orderBy(F.desc("past_sales"), "coupon_upc")  # at most one row per coupon
    return (bought.join(covered, "product_id").groupBy("household_key", "coupon_upc")
            .agg(F.sum("s").cast(MONEY_SUM).alias("past_sales"), F.count("*").alias("products_bought"))
            .where("past_sales > 0").withColumn("coupon_rank", F.row_number().over(ranked)).where(F.col("coupon_rank") <= best)
            .select("household_key", "coupon_rank", "coupon_upc", "past_sales", "products_bought"))


def sales_up_to(asked: DataFrame, fact: DataFrame) -> DataFrame:
    """``asked`` (with ``household_key`` and ``day``) and ``sales_to_date``, the household's sales from
    the start of the log to that day; NULL before its first line."""
    by_day = Window.partitionBy("household_key").orderBy("day")  # at most one row for each day of the log
    running = household_day_sales(fact).select(
        "household_key", "day", F.sum("s").over(by_day).cast(MONEY_SUM).alias("sales_to_date"),
        F.coalesce(F.lead("day").over(by_day) - 1, F.lit(2 ** 31 - 1)).alias("until"))
    return with_period_value(asked, running, "household_key", "day", "sales_to_date", "day", "until")


def matched_campaign_effect(pre_post: DataFrame, campaigns: DataFrame, fact: DataFrame, days: int = 90,
                            tolerance: int = 10) -> DataFrame:
    """Per campaign, the change of treatment households against that of control households which
    spent alike before it.

    A household's past is its sales in the ``days`` before the campaign. It is matched with every
    control household whose past differs from its own by at most one part in ``tolerance``. No pairs
    are formed: controls are put in the order of their past with running totals of their changes,
    and the totals at both ends of a household's range give the mean of its matches.
    """
    cents = lambda amount: (amount * 100).cast("long")
    members = pre_post.where("window_complete").join(F.broadcast(campaigns.select("campaign", "start_day")), "campaign") \
        .withColumn("change", cents(F.col("post_sales") - F.col("pre_sales")))
    asked = members.withColumn("end", F.explode(F.array(F.lit(1), F.lit(days + 1)))).withColumn("day", F.col("start_day") - F.col("end"))
    to_date = zero_money("sales_to_date")
    known = sales_up_to(asked, fact).groupBy("campaign", "household_key", "cohort", "change").agg(
        cents(F.sum(F.when(F.col("end") == 1, to_date).otherwise(-to_date))).alias("past"))
    # In units of a tolerance-th of a cent, so that the ends of a range are whole numbers.
    past, treated = F.col("past") * tolerance, F.col("cohort") == "treatment"
    place = lambda at, kind: F.struct(at.alias("at"), F.lit(kind).alias("kind"))
    places = F.when(treated, F.array(place(past - F.abs("past"), 0), place(past + F.abs("past"), 2))).otherwise(F.array(place(past, 1)))
    ranked = with_running_totals(known.select("*", F.inline(places)).withColumns({
        "n": F.when(treated, 0).otherwise(1), "changes": F.when(treated, 0).otherwise(F.col("change"))}),
        ["at", "kind"], ["n", "changes"], ["campaign"])
    between = lambda c: F.sum(F.when(F.col("kind") == 2, F.col(c)).otherwise(-F.col(c)))
    matched = ranked.where(treated).groupBy("campaign", "household_key", "change").agg(
        between("n_before").alias("n"), between("changes_before").alias("changes"))
    found = F.col("n") > 0
    mean = lambda value: F.avg(F.when(found, value / 100))
    return matched.groupBy("campaign").agg(
        F.count_if(found).alias("matched_households"), F.count_if(~found).alias("unmatched_households"),
        mean(F.col("change")).alias("treatment_change"), mean(F.try_divide("changes", "n")).alias("control_change")) \
        .where("matched_households > 0").withColumn("effect", F.col("treatment_change") - F.col("control_change"))


def campaign_effect_over_time(cohorts: DataFrame, campaigns: DataFrame, fact: DataFrame, before: int = 4, after: int = 26) -> DataFrame:
    """Per campaign and week, mean sales of treatment and control households, and how far the gap between
    them lies from its mean over the ``before`` weeks ahead of the campaign.

    Week -1 ends on the day before the start, week 1 begins on the day after the end. Only weeks wholly
    within the days of the fact have a row, and only campaigns with households in both groups.
    """
    daily = checkpointed(household_day_sales(fact))
    sizes = cohorts.groupBy("campaign").agg(*[F.count_if(F.col("cohort") == c).alias(c) for c in ("treatment", "control")]) \
        .where("treatment > 0 AND control > 0").join(campaigns.select("campaign", "start_day", "end_day"), "campaign")
    sizes = checkpointed(sizes)
    starts = F.when(F.col("week") < 0, F.col("start_day") + 7 * F.col("week")).otherwise(F.col("end_day") + 7 * F.col("week") - 6)
    weeks = sizes.withColumn("week", F.explode(F.array(*map(F.lit, [*range(-before, 0), *range(1, after + 1)])))).withColumn("first", starts)
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = weeks.join(F.broadcast(span), (F.col("first") >= F.col("lo")) & (F.col("first") + 6 <= F.col("hi")))
    day = F.col("day")
    week = F.when(day < F.col("start_day"), -F.ceil((F.col("start_day") - day) / 7)).when(day > F.col("end_day"), F.ceil((day - F.col("end_day")) / 7))
    members = cohorts.join(F.broadcast(sizes.select("campaign", "start_day", "end_day")), "campaign")
    sums = members.join(daily, "household_key").withColumn("week", week.cast("int")) \
        .where(F.col("week").between(-before, after)).groupBy("campaign", "week") \
        .agg(*[F.sum(F.when(F.col("cohort") == c, F.col("s"))).alias(f"{c}_sum") for c in ("treatment", "control")])
    mean = lambda c: div0(F.coalesce(f"{c}_sum", F.lit(0)), c).alias(f"{c}_sales")
    rows = grid.join(sums, ["campaign", "week"], "left").select("campaign", "week", mean("treatment"), mean("control")) \
        .withColumn("gap", F.col("treatment_sales") - F.col("control_sales"))
    ahead = F.when(F.col("week") < 0, F.col("gap"))
    whole = Window.partitionBy("campaign")  # at most one row for each week
    usual = F.when(F.count(ahead).over(whole) == before, F.avg(ahead).over(whole))
    return rows.select("campaign", "week", "treatment_sales", "control_sales", (F.col("gap") - usual).alias("effect"))


def subsidised_redemptions(redemptions: DataFrame, coupon: DataFrame, fact: DataFrame, habit_days: int = 90) -> DataFrame:
    """Per campaign, its redemptions by when the household had last bought a product that the coupon covers:
    up to ``habit_days`` before (a habit), earlier, or never; and those of coupons without products."""
    redeemed = redemptions.groupBy("campaign", "household_key", "coupon_upc", "day").agg(F.count("*").alias("n"))
    covered = redeemed.join(coupon.select("coupon_upc", "campaign", "product_id").distinct(), ["coupon_upc", "campaign"], "left")
    bought = fact.groupBy("household_key", "product_id").agg(F.collect_set("day").alias("days"))  # bounded by the days of the log
    last = F.array_max(F.filter("days", lambda d: d < F.col("day")))
    found = covered.join(bought, ["household_key", "product_id"], "left").groupBy("campaign", "household_key", "coupon_upc", "day", "n") \
        .agg((F.col("day") - F.max(last)).alias("since"), (F.count("product_id") > 0).alias("listed"))
    kinds = {"habit": F.col("since") <= habit_days, "returned": F.col("since") > habit_days,
             "new_buyer": F.col("listed") & F.col("since").isNull(), "unlisted": ~F.col("listed")}
    return found.groupBy("campaign").agg(F.sum("n").alias("redemptions"), *[
        F.coalesce(F.sum(F.when(is_kind, F.col("n"))), F.lit(0)).alias(kind) for kind, is_kind in kinds.items()]) \
        .withColumn("subsidised_share", div_or_null("habit", F.col("redemptions") - F.col("unlisted")))
