"""The star schema of one data folder, built lazily from the raw tables.

``Star`` hands out the fact and dimensions as lazy DataFrames; nothing runs
until a job asks for a result. Jobs that need the same derived table more
than once get one DataFrame object, so Spark can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillscope.config import DEFAULT_CONFIG, RetailConfig
from tillscope.operators import cleaning, dimensions, lifecycle, rfm
from tillscope.sources.tables import RawTables, read_raw_tables


class Star:
    def __init__(self, raw: RawTables, cfg: RetailConfig = DEFAULT_CONFIG):
        self.raw = raw
        self.cfg = cfg

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, fmt: str | None = None,
             cfg: RetailConfig = DEFAULT_CONFIG) -> "Star":
        return cls(read_raw_tables(spark, data_dir, fmt), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def fact(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw.transaction_data, self.raw.product, self.cfg)

    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.dim_calendar(self.raw.transaction_data, self.cfg)

    @cached_property
    def as_of(self) -> Column:
        """Last calendar date: the dashboard's 'today'."""
        return lifecycle.calendar_as_of(self.raw.transaction_data, self.cfg)

    @cached_property
    def households(self) -> DataFrame:
        return dimensions.dim_household(self.raw.transaction_data, self.raw.hh_demographic)

    @cached_property
    def campaigns(self) -> DataFrame:
        return dimensions.dim_campaign(self.raw.campaign_desc, self.cfg)

    @cached_property
    def redemptions(self) -> DataFrame:
        return dimensions.fact_redemptions(self.raw.coupon_redempt, self.cfg)

    @cached_property
    def enrollment(self) -> DataFrame:
        return dimensions.campaign_enrollment(self.raw.campaign_table)

    @cached_property
    def current(self) -> DataFrame:
        return lifecycle.dim_customer_current(self.fact, self.cfg)

    @cached_property
    def rfm(self) -> DataFrame:
        return rfm.dim_rfm(self.fact, self.cfg)
