"""Streaming and incremental jobs equal their batch counterparts, whatever the
batching, late arrivals, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff
from rows import products, transactions
from tillscope.operators import cleaning, dimensions, lifecycle, retention
from tillscope.plans import incremental
from tillscope.sources.schemas import RAW_SCHEMAS
from tillscope.sources.tables import read_raw_table
from tillscope.streaming import jobs, snapshots


def _land(spark, source, landing, name, parts, first_wave):
    """Split a raw table into ``parts`` files under ``landing``; write only the
    first ``first_wave`` now and return a function that lands the rest."""
    df = source.withColumn("_part", F.abs(F.hash(*source.columns)) % parts)
    def write(lo, hi):
        for p in range(lo, hi):
            (df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite")
             .parquet(f"{landing}/staging-{name}-{p}"))
            files = [f for f in os.listdir(f"{landing}/staging-{name}-{p}") if f.endswith(".parquet")]
            os.replace(f"{landing}/staging-{name}-{p}/{files[0]}", f"{landing}/{name}-{p:03d}.parquet")
    write(0, first_wave)
    return lambda: write(first_wave, parts)


def test_incremental_fact_survives_restarts(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    raw = read_raw_table(spark, data_dir, "transaction_data")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rest = _land(spark, raw, landing, "transaction_data", 6, 2)
    kwargs = dict(catalog_dir=data_dir, glob="transaction_data-*.parquet", max_files_per_trigger=1)
    first = jobs.fact_transactions_incremental(spark, landing, work, **kwargs).count()
    rest()
    jobs.fact_transactions_incremental(spark, landing, work, **kwargs)
    again = jobs.fact_transactions_incremental(spark, landing, work, **kwargs)
    batch = cleaning.clean_transactions(raw, read_raw_table(spark, data_dir, "product"))
    assert 0 < first < batch.count()
    assert diff(again.collect(), batch.collect(), batch.columns) is None


def test_current_state_and_daily_sales_streams(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    raw = read_raw_table(spark, data_dir, "transaction_data")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rest = _land(spark, raw, landing, "transaction_data", 5, 3)
    kwargs = dict(catalog_dir=data_dir, glob="transaction_data-*.parquet", max_files_per_trigger=2)
    jobs.current_state_stream(spark, landing, work, **kwargs)
    jobs.daily_sales_stream(spark, landing, work, **kwargs)
    rest()
    state = jobs.current_state_stream(spark, landing, work, **kwargs)
    daily = jobs.daily_sales_stream(spark, landing, work, **kwargs)
    fact = cleaning.clean_transactions(raw, read_raw_table(spark, data_dir, "product"))
    want_state = lifecycle.dim_customer_current(fact)
    assert diff(state.collect(), want_state.collect(), state.columns) is None
    want_daily = fact.groupBy("date").agg(F.sum("sales_value").alias("sales"), F.count(F.lit(1)).alias("lines"),
                                          F.countDistinct("basket_id").alias("baskets"),
                                          F.countDistinct("household_key").alias("households"))
    assert diff(daily.collect(), want_daily.select(*daily.columns).collect(), daily.columns) is None


def test_redemption_stream_keeps_repeats(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    raw = read_raw_table(spark, data_dir, "coupon_redempt")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    rest = _land(spark, raw, landing, "coupon_redempt", 3, 1)
    jobs.redemption_stream(spark, landing, work, glob="coupon_redempt-*.parquet")
    rest()
    out = jobs.redemption_stream(spark, landing, work, glob="coupon_redempt-*.parquet")
    assert diff(out.collect(), dimensions.fact_redemptions(raw).collect(), out.columns) is None


def test_month_append_equals_full_rebuild_and_reruns_cleanly(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    fact = cleaning.clean_transactions(read_raw_table(spark, data_dir, "transaction_data"),
                                       read_raw_table(spark, data_dir, "product")).checkpoint()
    path = f"{scratch}/snapshots"
    built = snapshots.build_snapshots_incrementally(spark, fact, path)
    full = lifecycle.fact_monthly_snapshots(fact)
    assert diff(built.collect(), full.collect(), full.columns) is None
    first, _ = snapshots.snapshot_months(fact)
    snapshots.append_month(spark, fact, path, dt.date(first.year + (first.month + 2) // 12,
                                                      (first.month + 2) % 12 + 1, 1), first)
    assert diff(snapshots.read_snapshots(spark, path).collect(), full.collect(), full.columns) is None


def test_month_append_gathers_lines_by_month(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "fresh_work_path", lambda *args: f"{scratch}/work")
    lines = transactions(spark, [dict(household_key=h, day=d, basket_id=100 * h + d) for h in range(40) for d in (1, 40)])
    lines.repartition(4).write.parquet(f"{scratch}/transaction_data.parquet")
    products(spark, [dict(product_id=1, commodity_desc="MILK")]).write.parquet(f"{scratch}/product.parquet")
    assert incremental.snapshot_month_append(spark, scratch).count() == 80
    assert len(spark.read.parquet(f"{scratch}/work/fact_transactions").inputFiles()) == 2


def test_versioned_table_upserts_and_replays(spark, scratch):
    from tillscope.streaming.tables import VersionedTable
    def rows(data):
        return spark.createDataFrame(data, "k long, v long")
    table = VersionedTable(spark, f"{scratch}/state", ["k"], rows([]).schema, compact_every=2)
    assert table.latest().count() == 0
    table.upsert(rows([(i, 0) for i in range(20)]), 0)
    table.upsert(rows([(1, 1), (2, 1), (25, 1)]), 1)
    table.upsert(rows([(1, 1), (2, 1), (25, 1)]), 1)
    table.upsert(rows([(2, 2)]), 2)
    assert {r.k: r.v for r in table.latest(before=1).collect()} == {i: 0 for i in range(20)}
    got = {r.k: r.v for r in table.latest().collect()}
    assert got == {**{i: 0 for i in range(20)}, 1: 1, 2: 2, 25: 1}
    # Each batch wrote only what it brought, and a replayed one nothing more.
    written = {r.version: r["count"] for r in spark.read.parquet(f"{scratch}/state/changes").groupBy("version").count().collect()}
    assert written == {0: 20, 1: 3, 2: 1}


def test_month_append_keeps_very_long_lapses(spark, scratch):
    # A household that comes back once after 999 days is dated from its last purchase, not taken for new.
    lines = [(1, 1, dt.date(2021, 1, 5)), (2, 2, dt.date(2023, 10, 1)), (1, 3, dt.date(2023, 10, 31))]
    fact = spark.createDataFrame([(h, b, d) for h, b, d in lines + [(3, 9, dt.date(2021, 1, 4))]],
                                 "household_key long, basket_id long, date date").withColumn("sales_value", F.lit(2).cast("decimal(10,2)"))
    built = snapshots.build_snapshots_incrementally(spark, fact, f"{scratch}/long").collect()
    full = lifecycle.fact_monthly_snapshots(fact)
    assert diff(built, full.collect(), full.columns) is None
    assert {r.lapsed_days for r in built if r.household_key == 3 and r.month_start >= dt.date(2023, 9, 1)} == {999, 1030}


def test_lapse_alerts_follow_the_clock_and_late_lines(spark, scratch):
    made_up = [[(1, 1), (2, 1)], [(2, 10)], [(2, 20)], [(3, 40)], [(1, 16)], [(4, 50)], [(1, 60), (2, 60)]]
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    products(spark, [dict(product_id=1, commodity_desc="MILK")]).write.parquet(f"{scratch}/product.parquet")
    os.makedirs(landing)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)
    seen = []
    for batch, lines in enumerate(made_up):
        transactions(spark, [dict(household_key=h, day=d, basket_id=100 * h + d) for h, d in lines]).coalesce(1).write.parquet(f"{scratch}/part-{batch}")
        file = next(f for f in os.listdir(f"{scratch}/part-{batch}") if f.endswith(".parquet"))
        os.replace(f"{scratch}/part-{batch}/{file}", f"{landing}/lines-{batch}.parquet")
        alerts = jobs.lapse_alert_stream(spark, landing, work, catalog_dir=scratch, glob="lines-*.parquet")  # restarts each time
        seen += lines
        fact = spark.createDataFrame([(h, day(d)) for h, d in seen], "household_key long, date date")
        periods = retention.customer_status_history(fact).where("status != 'Active'").select("household_key", "valid_from", "status")
        assert {tuple(r)[:3] for r in alerts.collect()} == {tuple(r) for r in periods.collect()}, batch
    log = [tuple(r) for r in spark.read.parquet(f"{work}/lapse_alerts/changes").collect()]
    # Household 1 seemed at risk from day 16 on until its late line of that day came in.
    first = [r for r in log if r[:3] == (1, day(16), "At-Risk")]
    assert sorted(r[4] for r in first) == [False, True]
    assert len({r[:3] + (r[4],) for r in log}) == len(log)  # nothing is raised or withdrawn twice


def test_streams_read_tables_of_several_files(spark, scratch):
    lines = transactions(spark, [dict(household_key=h, day=d, basket_id=10 * h + d) for h in (1, 2) for d in (1, 20, 701)])
    lines.repartition(3).write.parquet(f"{scratch}/transaction_data.parquet")
    products(spark, [dict(product_id=1, commodity_desc="MILK")]).write.parquet(f"{scratch}/product.parquet")
    fact = jobs.fact_transactions_incremental(spark, scratch, f"{scratch}/fact")
    assert sorted((r.household_key, r.day) for r in fact.collect()) == [(1, 1), (1, 20), (2, 1), (2, 20)]
    assert jobs.current_state_stream(spark, scratch, f"{scratch}/state").count() == 2
    assert [r.lines for r in jobs.daily_sales_stream(spark, scratch, f"{scratch}/daily").collect()] == [2, 2]
    assert jobs.lapse_alert_stream(spark, scratch, f"{scratch}/alerts").count() == 2


def test_redemptions_come_in_several_files_or_not_at_all(spark, scratch):
    made_up = spark.createDataFrame([(1, d, 7, 2) for d in (5, 5, 701)], "household_key long, day int, coupon_upc long, campaign int")
    for folder, rows in (("some", made_up.repartition(3)), ("none", made_up.limit(0))):
        rows.write.parquet(f"{scratch}/{folder}/coupon_redempt.parquet")
    days = lambda folder: [r.day for r in jobs.redemption_stream(spark, f"{scratch}/{folder}", f"{scratch}/work-{folder}").collect()]
    assert days("some") == [5, 5] and days("none") == []


def test_streams_of_an_empty_log(spark, scratch):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.current_state_stream, jobs.daily_sales_stream, jobs.lapse_alert_stream):
        assert job(spark, scratch, f"{scratch}/{job.__name__}").count() == 0
