"""Dashboard measures as grouped aggregations.

Each measure is evaluated for every cell of a grouping in one job. Measures
that ignore one filter of the slice (a share of a total, a window of dates
ending on ``as_of``) compute that term at its own grain and join it back on
the remaining keys. Totals over a grouped result (departments, months, segment
by department) run over that small result, never over lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.distributed import bounded_broadcast, checkpointed
from tillscope.functions.columns import MONEY_SUM, div0, lifecycle_status, year_month, zero_money

def household_department_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales per (household, department), NULL for products missing from the catalog.

    Ids and departments of a retail catalog are small enough to be broadcast, so
    lines collapse map-side; a catalog beyond the broadcast bound is joined by a
    shuffle, whose skewed partitions Spark splits.
    """
    return (fact.join(bounded_broadcast(department_lookup(product)), "product_id", "left")
            .groupBy("household_key", "department").agg(F.sum("sales_value").alias("s")))


def department_lookup(product: DataFrame, *extra: str) -> DataFrame:
    """``product_id -> department`` (and ``extra`` columns). It is joined only to
    lines through a checked broadcast, or to data already reduced to product
    grain, where Spark's size statistics choose the join."""
    return product.select("product_id", "department", *extra)


def by_department(per_product: DataFrame, product: DataFrame, *extra: str) -> DataFrame:
    """Product-grain rows with their department (NULL for unknown products)."""
    return per_product.join(department_lookup(product, *extra), "product_id", "left")


def ltm_filter(as_of: Column, cfg: RetailConfig = DEFAULT_CONFIG) -> Column:
    """Dates in the ``ltm_days`` days ending on ``as_of``, both ends inclusive."""
    return F.col("date").between(F.date_sub(as_of, cfg.ltm_days - 1), as_of)


def product_departments(product: DataFrame) -> DataFrame:
    return product.select("department").distinct()


def per_department(sums: DataFrame, product: DataFrame, value_col: str) -> DataFrame:
    """Every department of the catalog plus any other department of ``sums``
    (the NULL department of unknown products), missing sums as 0.00."""
    return (sums.join(product_departments(product), "department", "full")
            .select("department", zero_money(F.col(value_col)).alias(value_col)))


def at_risk_members(current: DataFrame, status: str = "At-Risk") -> DataFrame:
    return current.where(F.col("current_status") == status).select("household_key")


def at_risk_headline(fact: DataFrame, as_of: Column, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Households now at risk and their sales in the window ending on ``as_of``.

    One household aggregate carries both the last purchase (for the current
    status, measured to the latest fact date) and the window sales, so the fact
    is read once; the at-risk filter then runs over one row per household.
    """
    per_hh = fact.groupBy("household_key").agg(
        F.max("date").alias("last_purchase_date"),
        F.sum(F.when(ltm_filter(as_of, cfg), F.col("sales_value"))).alias("ltm_sales"))
    latest = per_hh.agg(F.max("last_purchase_date")).scalar()
    at_risk = lifecycle_status(F.datediff(latest, F.col("last_purchase_date")), cfg) == "At-Risk"
    return per_hh.agg(F.count_if(at_risk).alias("at_risk_households"),
                      zero_money(F.sum(F.when(at_risk, F.col("ltm_sales")))).alias("at_risk_sales_ltm"))


def at_risk_sales_by_department(fact: DataFrame, product: DataFrame, current: DataFrame, as_of: Column,
                                cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """At-risk households' window sales per department.

    Window lines are summed per household and department before
    the join with the at-risk set, so a household adds a bounded number of rows
    to that join however many lines it has.
    """
    per_hh = household_department_sales(fact.where(ltm_filter(as_of, cfg)), product)
    sums = (per_hh.join(at_risk_members(current), "household_key").groupBy("department")
            .agg(F.sum("s").cast(MONEY_SUM).alias("at_risk_sales")))
    return per_department(sums, product, "at_risk_sales")


def sales_ltm_by_department(fact: DataFrame, product: DataFrame, as_of: Column,
                            cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Window sales per department; the NULL department appears when the fact
    has lines of unknown products."""
    per_product = fact.groupBy("product_id").agg(
        F.sum(F.when(ltm_filter(as_of, cfg), F.col("sales_value"))).alias("s"))
    sums = (by_department(per_product, product).groupBy("department")
            .agg(F.sum("s").cast(MONEY_SUM).alias("sales_ltm")))
    return per_department(sums, product, "sales_ltm")


def sales_kpis_by_month(fact: DataFrame) -> DataFrame:
    """Gross sales, lines, distinct baskets and average basket value per month."""
    return (fact.groupBy(year_month(F.col("date")).alias("year_month"))
            .agg(F.sum("sales_value").cast(MONEY_SUM).alias("total_gross_sales"),
                 F.count(F.lit(1)).alias("total_transactions"),
                 F.countDistinct("basket_id").alias("total_baskets"))
            .withColumn("average_order_value", div0(F.col("total_gross_sales"), F.col("total_baskets"))))


def _product_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(F.sum("sales_value").alias("s"))


def category_sales_share(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Each department's share of all clean sales."""
    dept = (by_department(_product_sales(fact), product).groupBy("department")
            .agg(F.sum("s").cast(MONEY_SUM).alias("department_sales")))
    # One row per department: the grand total is read over that small table.
    total = F.sum("department_sales").over(Window.partitionBy()).cast(MONEY_SUM)
    return (dept.withColumn("total_sales", total)
            .withColumn("share", div0(F.col("department_sales"), F.col("total_sales"))))


def private_label_share(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Share of each department's sales from private-label products."""
    lines = by_department(_product_sales(fact), product, "brand")
    return (lines.groupBy("department").agg(
        zero_money(F.sum(F.when(F.col("brand") == "Private", F.col("s")))).alias("private_sales"),
        F.sum("s").cast(MONEY_SUM).alias("department_sales"))
        .withColumn("private_label_share", div0(F.col("private_sales"), F.col("department_sales"))))


def segment_sales_contribution(fact: DataFrame, product: DataFrame, rfm: DataFrame) -> DataFrame:
    """Each RFM segment's share of sales within each department.

    Lines are summed per household and department before they
    are labelled with the household's segment, so that join is bounded per
    household; departments' totals are read over the small grouped result.
    """
    labelled = household_department_sales(fact, product).join(rfm.select("household_key", "rfm_segment"), "household_key")
    seg = labelled.groupBy("rfm_segment", "department").agg(F.sum("s").cast(MONEY_SUM).alias("segment_sales"))
    dept_total = F.sum("segment_sales").over(Window.partitionBy("department")).cast(MONEY_SUM)
    return (seg.withColumn("department_sales", dept_total)
            .withColumn("share", div0(F.col("segment_sales"), F.col("department_sales"))))


def sales_yoy_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales against the same month a year earlier.

    Daily totals are shifted forward a year with ``add_months`` (29 February
    lands on 28 February) instead of lagging rows, so a missing month on either
    side is simply 0.
    """
    daily = fact.groupBy("date").agg(F.sum("sales_value").alias("s"))
    current = daily.groupBy(year_month(F.col("date")).alias("year_month")).agg(F.sum("s").alias("sales"))
    prior = (daily.groupBy(year_month(F.add_months(F.col("date"), 12)).alias("year_month"))
             .agg(F.sum("s").alias("prior_sales")))
    months = calendar.select("year_month").distinct()
    out = (months.join(current, "year_month", "left").join(prior, "year_month", "left")
           .select("year_month", zero_money(F.col("sales")).alias("sales"),
                   zero_money(F.col("prior_sales")).alias("prior_sales")))
    return (out.withColumn("sales_yoy", (F.col("sales") - F.col("prior_sales")).cast(MONEY_SUM))
            .withColumn("sales_yoy_pct", div0(F.col("sales_yoy"), F.col("prior_sales"))))


def selected_date_range_by_quarter(calendar: DataFrame) -> DataFrame:
    """'MMM d, yyyy - MMM d, yyyy' label of each quarter's calendar dates."""
    fmt = "MMM d, yyyy"
    return (calendar.groupBy("year", "quarter").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .select("year", "quarter",
                    F.concat(F.date_format("lo", fmt), F.lit(" - "), F.date_format("hi", fmt)).alias("date_range")))


NO_DATA_MESSAGE = "No data for selected filters"


def empty_slices(fact: DataFrame, product: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flag (department, month) slices of the dashboard with no clean line.

    The grid is every catalog department with every calendar month; months are
    a bounded list (one per calendar month) expanded per department, so no
    cross join is planned.
    """
    months = calendar.agg(F.array_sort(F.collect_set("year_month"))).scalar()
    grid = product_departments(product).select("department", F.explode(months).alias("year_month"))
    sold_products = fact.select("product_id", year_month(F.col("date")).alias("year_month")).distinct()
    sold = (by_department(sold_products, product).where(F.col("department").isNotNull())
            .select("department", "year_month").distinct().withColumn("has_lines", F.lit(True)))
    return (grid.join(sold, ["department", "year_month"], "left")
            .select("department", "year_month",
                    F.when(F.col("has_lines").isNull(), F.lit(NO_DATA_MESSAGE)).alias("message")))


def campaign_counts_by_type(campaigns: DataFrame, campaign_table: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Campaigns, enrollments, redemptions and redemption rate per type label.

    Enrollments and redemptions are counted per campaign first; only campaigns
    of the campaign table count.
    """
    sent = campaign_table.groupBy("campaign").agg(F.count(F.lit(1)).alias("sent"))
    redeemed = redemptions.groupBy("campaign").agg(F.count(F.lit(1)).alias("redeemed"))
    per_campaign = (campaigns.select("campaign", "campaign_type_label")
                    .join(sent, "campaign", "left").join(redeemed, "campaign", "left"))
    return (per_campaign.groupBy("campaign_type_label").agg(
        F.countDistinct("campaign").alias("total_campaigns"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("coupons_sent"),
        F.coalesce(F.sum("redeemed"), F.lit(0)).cast("long").alias("coupons_redeemed"))
        .withColumn("redemption_rate", div0(F.col("coupons_redeemed"), F.col("coupons_sent"))))


def basket_affinity(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Pairs of commodities bought together: support, confidence both ways and lift.

    A basket holds a commodity once, so its list is bounded by the catalog's
    commodities; its pairs are counted map-side before the shuffle.
    """
    names = product.select("product_id", F.upper(F.trim("commodity_desc")).alias("commodity"))
    held = fact.select("basket_id", "product_id").join(bounded_broadcast(names), "product_id")
    baskets = checkpointed(held.groupBy("basket_id").agg(F.array_sort(F.collect_set("commodity")).alias("held")))
    single = baskets.select(F.explode("held").alias("commodity")).groupBy("commodity").agg(F.count("*").alias("n"))
    after = lambda i: F.slice("held", i + 2, F.greatest(F.size("held") - i - 1, F.lit(0)))
    pairs = baskets.select(F.explode(F.flatten(F.transform("held", lambda a, i: F.transform(
        after(i), lambda b: F.struct(a.alias("commodity_a"), b.alias("commodity_b")))))).alias("p")) \
        .groupBy("p.commodity_a", "p.commodity_b").agg(F.count("*").alias("baskets_both"))
    count = lambda side: single.select(F.col("commodity").alias(f"commodity_{side}"), F.col("n").alias(f"baskets_{side}"))
    every = baskets.agg(F.count("*")).scalar()
    both, a, b = F.col("baskets_both"), F.col("baskets_a"), F.col("baskets_b")
    return pairs.join(count("a"), "commodity_a").join(count("b"), "commodity_b").select(
        "commodity_a", "commodity_b", "baskets_a", "baskets_b", "baskets_both", (both / every).alias("support"),
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both / a / (b / every)).alias("lift"))
