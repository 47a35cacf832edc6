"""Streaming jobs over the raw purchase log and redemptions.

Each job takes the folder the raw files land in and a work folder for its
checkpoint and output, runs on everything available and returns the table it
maintains. Running it again on the same work folder resumes from the last
committed offset: files already processed are not read again and no row is
written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.functions.distributed import checkpointed
from tillscope.operators.cleaning import clean_transactions
from tillscope.operators.dimensions import fact_redemptions
from tillscope.operators.lifecycle import alert_days, current_state_from_last, lapse_alerts
from tillscope.session import use_rocksdb_state
from tillscope.sources.tables import read_raw_table
from tillscope.streaming.tables import VersionedTable, raw_stream, read_if_written, run_to_end

ALERTS = T.StructType([T.StructField("household_key", T.LongType()), T.StructField("alert_date", T.DateType()),
                       T.StructField("alert", T.StringType()), T.StructField("last_purchase_date", T.DateType()),
                       T.StructField("active", T.BooleanType())])


def _clean_stream(spark: SparkSession, source_dir: str, catalog_dir: str, glob: str | None,
                  max_files: int | None, cfg: RetailConfig) -> DataFrame:
    lines = raw_stream(spark, source_dir, "transaction_data", glob, max_files)
    return clean_transactions(lines, read_raw_table(spark, catalog_dir, "product"), cfg)


def fact_transactions_incremental(spark: SparkSession, source_dir: str, work_dir: str,
                                  catalog_dir: str | None = None, glob: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean raw lines as they arrive and append them to the fact table.

    The file sink records each committed micro-batch, so a restart neither
    loses nor doubles rows; the result equals the batch fact of all lines read.
    """
    fact = _clean_stream(spark, source_dir, catalog_dir or source_dir, glob, max_files_per_trigger, cfg)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{work_dir}/checkpoints/fact_transactions")
              .option("path", f"{work_dir}/fact_transactions"))
    run_to_end(writer, "fact_transactions_incremental")
    return read_if_written(spark, f"{work_dir}/fact_transactions", fact.schema)


def redemption_stream(spark: SparkSession, source_dir: str, work_dir: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date arriving redemptions, drop those after the cutoff, append the rest."""
    rows = fact_redemptions(raw_stream(spark, source_dir, "coupon_redempt", glob, max_files_per_trigger), cfg)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{work_dir}/checkpoints/fact_redemptions")
              .option("path", f"{work_dir}/fact_redemptions"))
    run_to_end(writer, "redemption_stream")
    return read_if_written(spark, f"{work_dir}/fact_redemptions", rows.schema)


def current_state_stream(spark: SparkSession, source_dir: str, work_dir: str, catalog_dir: str | None = None,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep each household's last purchase in a state table, upserted per batch.

    The state store holds one running maximum per household, so a late line
    with an older day never moves a last purchase back. Lapse and status are
    measured when the table is read, to the latest purchase date overall.
    """
    use_rocksdb_state(spark)
    fact = _clean_stream(spark, source_dir, catalog_dir or source_dir, glob, max_files_per_trigger, cfg)
    last = fact.groupBy("household_key").agg(F.max("date").alias("last_purchase_date"))
    table = VersionedTable(spark, f"{work_dir}/household_state", ["household_key"], last.schema)
    writer = (last.writeStream.outputMode("update")
              .option("checkpointLocation", f"{work_dir}/checkpoints/household_state")
              .foreachBatch(lambda rows, batch_id: table.upsert(rows, batch_id)))
    run_to_end(writer, "current_state_stream")
    return current_state_from_last(table.latest(), cfg)


def daily_sales_stream(spark: SparkSession, source_dir: str, work_dir: str, catalog_dir: str | None = None,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running per-day sales, lines, distinct baskets and distinct households.

    Late lines update their own date; none are dropped (no watermark). Sums and
    line counts are one streaming aggregate; distinct baskets and households
    are counted after a streaming de-duplication of (date, kind, id) pairs, so
    the state holds one small row per distinct pair rather than sets per day. That
    state grows with the baskets: exact counts with lines of any lateness need it.
    """
    use_rocksdb_state(spark)
    catalog = catalog_dir or source_dir
    totals = (_clean_stream(spark, source_dir, catalog, glob, max_files_per_trigger, cfg)
              .groupBy("date").agg(F.sum("sales_value").cast("decimal(20,2)").alias("sales"),
                                   F.count(F.lit(1)).alias("lines")))
    fact = _clean_stream(spark, source_dir, catalog, glob, max_files_per_trigger, cfg)
    pairs = (fact.select("date", F.lit("b").alias("kind"), F.col("basket_id").alias("id"))
             .unionByName(fact.select("date", F.lit("h").alias("kind"), F.col("household_key").alias("id")))
             .dropDuplicates(["date", "kind", "id"]))
    distinct = pairs.groupBy("date").agg(F.count_if(F.col("kind") == "b").alias("baskets"),
                                         F.count_if(F.col("kind") == "h").alias("households"))
    totals_table = VersionedTable(spark, f"{work_dir}/daily_totals", ["date"], totals.schema)
    distinct_table = VersionedTable(spark, f"{work_dir}/daily_distinct", ["date"], distinct.schema)
    for name, stream, table in (("daily_totals", totals, totals_table),
                                ("daily_distinct", distinct, distinct_table)):
        writer = (stream.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
                  .foreachBatch(lambda rows, batch_id, t=table: t.upsert(rows, batch_id)))
        run_to_end(writer, name)
    return (totals_table.latest().join(distinct_table.latest(), "date")
            .select("date", "sales", "lines", "baskets", "households"))


def lapse_alert_stream(spark: SparkSession, source_dir: str, work_dir: str, catalog_dir: str | None = None,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert once when a household becomes at risk and once when it churns, as the log streams in.

    The clock is the latest purchase date seen. When it moves on, households whose last purchase
    has just come of age are alerted without sending any line. A late line withdraws alerts it
    disproves and raises those it causes. Each batch writes only the alerts it raises or withdraws
    (``active`` false), worked out from the tables as they were before it: replayed after a stop, it
    writes the same ones again in their place. Returns the alerts in force.
    """
    lines = _clean_stream(spark, source_dir, catalog_dir or source_dir, glob, max_files_per_trigger, cfg)
    days = lines.select("household_key", "date")
    visits = VersionedTable(spark, f"{work_dir}/visit_days", ["household_key", "date"], days.schema)
    alerts = VersionedTable(spark, f"{work_dir}/lapse_alerts", ["household_key", "alert_date", "alert"], ALERTS)

    def raise_alerts(rows: DataFrame, batch_id: int) -> None:
        visits.upsert(rows.distinct(), batch_id)
        known = checkpointed(visits.latest())
        clock = lambda table: table.agg(F.max("date")).first()[0]
        then, now = clock(visits.latest(batch_id)), clock(known)
        if now is None:
            return
        came_of_age = [F.date_add("last", after).between(F.date_add(F.lit(then), 1), F.lit(now)) for after in alert_days(cfg)]
        due = known.groupBy("household_key").agg(F.max("date").alias("last")).where(F.coalesce(reduce(Column.__or__, came_of_age), F.lit(False)))
        touched = visits.changes(batch_id).select("household_key").union(due.select("household_key")).distinct()
        right = lapse_alerts(known.join(touched, "household_key", "left_semi"), F.lit(now), cfg)
        old = alerts.latest(batch_id).where("active").drop("active").join(touched, "household_key", "left_semi")
        alerts.upsert(right.exceptAll(old).withColumn("active", F.lit(True))
                      .union(old.join(right, alerts.keys, "left_anti").select(right.columns).withColumn("active", F.lit(False))), batch_id)

    writer = (days.writeStream.outputMode("append").option("checkpointLocation", f"{work_dir}/checkpoints/lapse_alerts")
              .foreachBatch(raise_alerts))
    run_to_end(writer, "lapse_alert_stream")
    return alerts.latest().where("active").drop("active")
