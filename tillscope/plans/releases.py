"""Jobs that keep a published star right: corrected days of its log, and what a new release changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators.changes import row_changes
from tillscope.operators.cleaning import clean_transactions
from tillscope.plans.common import write_and_read
from tillscope.plans.star import Star
from tillscope.plans.star_tables import star_table_builders
from tillscope.sources.deliveries import add_delivery, current_lines
from tillscope.sources.sinks import read_table
from tillscope.sources.tables import RawTables

#: The star's tables and what identifies their rows; lines and redemptions have no key.
STAR_KEYS = {
    "fact_transactions": (),
    "dim_household": ("household_key",),
    "dim_product": ("product_id",),
    "dim_campaign": ("campaign",),
    "dim_calendar": ("date",),
    "fact_redemptions": (),
    "fact_campaign_enrollment": ("household_key", "campaign", "description"),
    "dim_rfm": ("household_key",),
    "dim_customer_current": ("household_key",),
    "fact_monthly_snapshots": ("household_key", "month_start"),
}
#: Tables built from other inputs than the purchase log.
WITHOUT_LOG = ("dim_product", "dim_campaign", "fact_redemptions", "fact_campaign_enrollment")


def load_delivery(raw: RawTables, star_dir: str, delivery: str, lines: DataFrame, days: tuple[int, int] | None = None,
                  cfg: RetailConfig = DEFAULT_CONFIG) -> Star:
    """Take a delivery of the purchase log into the star under ``star_dir`` and return the star.

    With ``days`` (first and last) the ``lines`` replace all earlier ones of those days, also
    days for which none came; without them they are the whole log. Only they are cleaned and
    written. Every table that depends on the log is then built again from the corrected fact and
    replaced, so a run that stopped can be started again, and the same delivery changes nothing.
    """
    spark = raw.spark
    add_delivery(spark, star_dir, delivery, {"transaction_data": lines, "fact_transactions": clean_transactions(lines, raw.product, cfg)}, days)
    corrected = replace(raw)
    corrected.transaction_data = current_lines(spark, star_dir, "transaction_data")
    star = Star(corrected, cfg)
    star.fact = current_lines(spark, star_dir, "fact_transactions")
    for name, build in star_table_builders(star, star.fact):
        if days is None or name not in WITHOUT_LOG:
            write_and_read(build(), spark, star_dir, name)
    return star


def compare_releases(spark: SparkSession, old_dir: str, new_dir: str, out_dir: str) -> DataFrame:
    """Rows of each star table that are new, gone, changed or the same in the release under
    ``new_dir``, against the one under ``old_dir``.

    The rows that differ are written with their old and new values to ``<table>_changes`` under ``out_dir``.
    """
    report = []
    for name, keys in STAR_KEYS.items():
        old, new = (read_table(spark, f"{folder}/{name}") for folder in (old_dir, new_dir))
        changes = write_and_read(row_changes(old, new, keys, None if keys else "day"), spark, out_dir, f"{name}_changes")
        n = dict(changes.groupBy("change").agg(F.sum("copies")).collect())
        changed, removed, added = (n.get(change, 0) for change in ("changed", "removed", "added"))
        rows_old = old.count()
        report.append((name, rows_old, new.count(), rows_old - changed - removed, changed, removed, added))
    return spark.createDataFrame(report, "table_name string, rows_old long, rows_new long, unchanged long, changed long, removed long, added long")
