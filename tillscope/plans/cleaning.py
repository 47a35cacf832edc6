"""Jobs that clean the raw purchase log and audit the cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators import cleaning as ops
from tillscope.plans.common import FACT_SQL_CTES, default_out_dir, output_path, with_ctes, write_and_read
from tillscope.sources.sinks import read_table, write_table
from tillscope.sources.tables import RawTables, read_raw_tables


def fact_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cfg: RetailConfig = DEFAULT_CONFIG, verbose: bool = True) -> DataFrame:
    """Clean the raw log into the transaction fact and write it, replacing any
    earlier version; returns the written fact.

    The raw log and catalog are read with their declared schemas (ids as 64-bit
    integers). The cleaning audit (rows in, removed per rule, rows out, revenue
    kept) is taken while the fact is written, and printed unless ``verbose`` is off.
    """
    raw = read_raw_tables(spark, data_dir)
    out_dir = out_dir or default_out_dir(spark, data_dir, "fact_transactions")
    return write_audited_fact(raw, out_dir, cfg, verbose)


def write_audited_fact(raw: RawTables, out_dir: str | None, cfg: RetailConfig = DEFAULT_CONFIG, verbose: bool = True) -> DataFrame:
    """Write the transaction fact and print its cleaning audit, in one reading of the log."""
    if not verbose:
        return write_and_read(ops.clean_transactions(raw.transaction_data, raw.product, cfg), raw.spark, out_dir, "fact_transactions")
    audit = Observation("cleaning")
    fact = write_and_read(ops.audited_transactions(raw.transaction_data, raw.product, audit, cfg), raw.spark, out_dir, "fact_transactions")
    print("cleaning report: " + ", ".join(f"{k}={v}" for k, v in ops.audit_figures(audit).items()))
    return fact


FACT_TRANSACTIONS_SQL = with_ctes(FACT_SQL_CTES) + "SELECT * FROM fact"


def cleaning_report(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows in, rows removed by each rule (first failing rule), rows out and
    percent of revenue kept: the audit trail of the cleaning."""
    raw = read_raw_tables(spark, data_dir)
    return ops.cleaning_report(raw.transaction_data, raw.product, cfg)


CLEANING_REPORT_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE reason = 'fuel_keyword') AS removed_keyword,
       count(*) FILTER (WHERE reason = 'unit_price') AS removed_price,
       count(*) FILTER (WHERE reason = 'quantity_cap') AS removed_cap,
       count(*) FILTER (WHERE reason = 'retail_discount') AS removed_discount,
       count(*) FILTER (WHERE reason = 'after_cutoff') AS removed_cutoff,
       count(*) FILTER (WHERE reason IS NULL) AS rows_out,
       CAST(coalesce(sum(sales_value), 0) AS DECIMAL(20,2)) AS revenue_in,
       CAST(coalesce(sum(sales_value) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(20,2)) AS revenue_out,
       100.0 * CAST(coalesce(sum(sales_value) FILTER (WHERE reason IS NULL), 0) AS DOUBLE)
             / NULLIF(CAST(sum(sales_value) AS DOUBLE), 0) AS revenue_kept_pct
FROM flagged"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split the raw log into the clean fact and a quarantine of rejected lines,
    each with the first rule it failed; write both and check that together they
    hold every raw line exactly once. Returns the quarantine table."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "quarantine_bad_lines")
    raw = read_raw_tables(spark, data_dir)
    fact = write_and_read(ops.clean_transactions(raw.transaction_data, raw.product, cfg), spark, out_dir,
                          "fact_transactions")
    path = output_path(spark, out_dir, "quarantine_lines")
    write_table(ops.quarantine(raw.transaction_data, raw.product, cfg), path)
    bad = read_table(spark, path)
    rows_in = raw.transaction_data.count()
    kept, rejected = fact.count(), bad.count()
    if kept + rejected != rows_in:
        raise RuntimeError(f"cleaning lost lines: {kept} kept + {rejected} quarantined != {rows_in} read")
    return bad


QUARANTINE_BAD_LINES_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT household_key, basket_id, day, product_id, quantity, sales_value, retail_disc, coupon_disc,
       coupon_match_disc, trans_time, store_id, week_no, reason
FROM flagged WHERE reason IS NOT NULL"""


def outlier_impact(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the fuel and unit-price rules alone change row count and the
    largest quantity."""
    raw = read_raw_tables(spark, data_dir)
    return ops.outlier_impact(raw.transaction_data, raw.product, cfg)


OUTLIER_IMPACT_SQL = with_ctes(FACT_SQL_CTES) + """
SELECT count(*) AS rows_before, max(quantity) AS max_qty_before,
       count(*) FILTER (WHERE coalesce(reason NOT IN ('fuel_keyword', 'unit_price'), true)) AS rows_after,
       max(quantity) FILTER (WHERE coalesce(reason NOT IN ('fuel_keyword', 'unit_price'), true)) AS max_qty_after,
       count(*) - count(*) FILTER (WHERE coalesce(reason NOT IN ('fuel_keyword', 'unit_price'), true))
           AS rows_removed
FROM flagged"""
