"""Readers of the raw tables.

A raw table is a Parquet file or folder (or a headed CSV) named after the table
under one data folder. Every reader applies the declared schema: columns are
selected by name and cast to their declared types, so ids arrive as 64-bit
integers whatever the producer wrote, and a column pruned by a later
``select`` is never read from Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tillscope.sources.schemas import RAW_SCHEMAS
from tillscope.sources.sinks import CSV_READ_OPTIONS

# Cell texts that mean a missing value in columns other than text. In text
# columns they are kept: there the word 'None' is a value that cleaning rules read.
CSV_NULL_TOKENS = ("", "NA", "NONE", "NULL")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType, name: str = "the table") -> DataFrame:
    """Select the declared columns in order, found by name in any case, cast to the
    declared types. A column that ``df`` lacks is an error."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{name} lacks the column(s) {', '.join(missing)}")
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, name: str = "the table",
                 multi_line: bool = False) -> DataFrame:
    """A headed CSV under its declared schema. ``multi_line`` admits line breaks inside
    quoted text, at the price of one task for each file."""
    raw = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(path)
    numbers = {f.name.lower(): f.dataType for f in schema.fields if not isinstance(f.dataType, T.StringType)}

    def typed(column: str) -> Column:
        cell = F.col(f"`{column}`")
        if not (kind := numbers.get(column.lower())):
            return cell
        # Only what is no number is looked at again: a missing value, or an error.
        return F.coalesce(cell.try_cast(kind), F.when(~F.upper(F.trim(cell)).isin(*CSV_NULL_TOKENS), F.trim(cell)).cast(kind)).alias(column)

    return conform(raw.select(*[typed(c) for c in raw.columns]), schema, name)


def read_raw_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema. Without ``fmt`` it is read as
    Parquet if the folder has it so, else as CSV."""
    schema = RAW_SCHEMAS[name]
    if fmt not in (None, "parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    if fmt != "csv":
        try:
            return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)
        except AnalysisException as error:
            if fmt or error.getCondition() != "PATH_NOT_FOUND":
                raise
    text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)  # only text can hold line breaks
    return read_raw_csv(spark, table_path(data_dir, name, "csv"), schema, name, multi_line=text)


@dataclass
class RawTables:
    """The eight raw inputs of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str
    fmt: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def transaction_data(self) -> DataFrame:
        return self.table("transaction_data")

    @cached_property
    def product(self) -> DataFrame:
        return self.table("product")

    @cached_property
    def hh_demographic(self) -> DataFrame:
        return self.table("hh_demographic")

    @cached_property
    def campaign_desc(self) -> DataFrame:
        return self.table("campaign_desc")

    @cached_property
    def campaign_table(self) -> DataFrame:
        return self.table("campaign_table")

    @cached_property
    def coupon(self) -> DataFrame:
        return self.table("coupon")

    @cached_property
    def coupon_redempt(self) -> DataFrame:
        return self.table("coupon_redempt")

    @cached_property
    def causal_data(self) -> DataFrame:
        return self.table("causal_data")


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str | None = None) -> RawTables:
    return RawTables(spark, data_dir, fmt)
