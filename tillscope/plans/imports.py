"""Import of the raw tables from headed CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from tillscope.functions.distributed import checkpointed
from tillscope.plans.common import default_out_dir, output_path, write_and_read
from tillscope.sources.records import FAULTS, read_csv_records
from tillscope.sources.schemas import RAW_SCHEMAS
from tillscope.sources.sinks import read_table, write_table
from tillscope.sources.tables import read_raw_table, table_path


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Per column: rows, NULLs, distinct values and, for numbers, their exact total. Each column
    is read alone and its values are counted under their own type before they are compared, so
    equal ones leave a task as one row."""
    def report(field: T.StructField) -> DataFrame:
        values = table.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count("*").alias("n"))
        count = lambda n: F.coalesce(n, F.lit(0)).cast("long")  # also of an empty table
        total = F.coalesce(F.sum(F.col("value").cast("decimal(21,2)") * F.col("n")), F.lit(0)) if isinstance(field.dataType, T.NumericType) else F.lit(None)
        return values.agg(count(F.sum("n")).alias("n_rows"), count(F.sum(F.when(F.col("value").isNull(), F.col("n")))).alias("n_null"),
                          F.count("value").alias("n_distinct"), total.cast("decimal(38,2)").alias("total")) \
            .select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")
    return reduce(DataFrame.union, [report(field) for field in table.schema.fields])


def import_raw_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight raw tables, delivered as CSV, as typed tables that every other job can
    read, replacing earlier ones, and report on their columns."""
    out_dir = out_dir or default_out_dir(spark, data_dir, "import_raw_csv")
    tables = {name: read_raw_table(spark, data_dir, name, "csv") for name in RAW_SCHEMAS}  # headers are checked first
    reports = []
    for name, table in tables.items():
        path = f"{output_path(spark, out_dir, name)}.parquet"
        write_table(table, path)
        reports.append(column_report(read_table(spark, path), name))
    return reduce(DataFrame.union, reports)


def import_damaged_csv(spark: SparkSession, data_dir: str, names: Sequence[str] = ("transaction_data", "product"),
                       out_dir: str | None = None) -> DataFrame:
    """Load the sound records of raw tables delivered as CSV, and file the broken ones.

    Each table is written with its declared types, and beside it ``<name>_rejects`` with the text
    of every broken record and its fault. Returns records, line breaks within text and total sales
    per table and outcome. Raises an error if a record is in neither table.
    """
    out_dir = out_dir or default_out_dir(spark, data_dir, "import_damaged_csv")
    records = {name: read_csv_records(spark, table_path(data_dir, name, "csv"), RAW_SCHEMAS[name], name) for name in names}
    reports = []
    for name, delivered in records.items():
        seen, columns = Observation(f"{name} records"), [f.name for f in RAW_SCHEMAS[name].fields]
        # Counted before they are filtered, also for the rejects: a filter moved below this would check each number several times.
        delivered = delivered.observe(seen, F.count(F.lit(1)).alias("n"))
        write_table(delivered.where("fault IS NULL").select(columns), path := f"{output_path(spark, out_dir, name)}.parquet")
        loaded = read_table(spark, path)
        rejects = write_and_read(delivered.where("fault IS NOT NULL").select("fault", "record"), spark, out_dir, f"{name}_rejects")
        text = [c for c, kind in loaded.dtypes if kind == "string"]
        feeds = sum((F.coalesce(F.regexp_count(F.col(c), F.lit("\n")), F.lit(0)) for c in text), F.lit(0))
        sales = F.coalesce(F.sum("sales_value"), F.lit(0)) if "sales_value" in columns else F.lit(None)
        sound = loaded.agg(F.lit("loaded").alias("outcome"), F.count("*").alias("n_records"),
                           F.coalesce(F.sum(feeds), F.lit(0)).cast("long").alias("n_line_feeds"), sales.cast("decimal(38,2)").alias("total_sales"))
        faults = [F.struct(F.lit(fault).alias("outcome"), F.count_if(F.col("fault") == fault).alias("n_records")) for fault in FAULTS]
        report = checkpointed(sound.unionByName(rejects.agg(F.inline(F.array(*faults))), allowMissingColumns=True))
        if (kept := report.agg(F.sum("n_records")).first()[0]) != seen.get["n"]:
            raise RuntimeError(f"{name}: {seen.get['n']} records delivered, {kept} filed")
        reports.append(report.where("outcome != 'extra_field' OR n_records > 0").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)
