"""Writers of output tables.

Every batch table is written with ``overwrite``: a rerun, or a restart after a
failed run, replaces the table instead of adding to it. Parquet is the default
format; CSV with a header is available for hand-off to desktop tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


# Headed CSV that keeps text byte for byte: blanks at either end are data
# (some catalog and demographic values carry a trailing blank), quotes in text
# are doubled, and empty text is quoted while NULL is not.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The reader tells NULL from empty text only if its mark for NULL is no empty text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}

#: Files with line breaks inside text are read by one task each, so none may grow with the table.
CSV_FILE_ROWS = 1_000_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                dynamic_partitions: bool = False) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced, which makes a per-partition rerun idempotent.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        text = schema is None or any(isinstance(f.dataType, T.StringType) for f in schema.fields)  # only text can hold line breaks
        reader = reader.options(**CSV_READ_OPTIONS, multiLine=text)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
