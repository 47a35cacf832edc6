"""A log that comes in deliveries, of which later ones replace days of earlier ones.

Every delivery is kept as it came, in a folder of its own, and counts from the moment it is
entered in a register. So a correction writes only its own lines, a run that stops before the
entry leaves the log as it was, and one that is started again does the same work once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from tillscope.sources.sinks import read_table, write_table

REGISTER = "number int, delivery string, first_day int, last_day int"


def registered(spark: SparkSession, folder: str) -> list[Row]:
    """The deliveries in their order: one short row each."""
    try:
        return spark.read.schema(REGISTER).parquet(f"{folder}/register").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def add_delivery(spark: SparkSession, folder: str, delivery: str, tables: Mapping[str, DataFrame],
                 days: tuple[int, int] | None = None) -> None:
    """Add the lines of each table, which have a ``day``, in place of all earlier lines of the
    ``days`` from first to last; without ``days`` they replace everything. A delivery that is
    registered already is left alone: its name stands for its content."""
    known = registered(spark, folder)
    if any(row.delivery == delivery for row in known):
        return
    for name, lines in tables.items():
        write_table(lines.where(F.col("day").between(*days)) if days else lines, f"{folder}/{name}/{delivery}")
    entry = [(len(known) + 1, delivery, *(days or (None, None)))]
    spark.createDataFrame(entry, REGISTER).coalesce(1).write.mode("append").parquet(f"{folder}/register")


def current_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The lines of a table that no later delivery has replaced. Replaced days are filters on
    the stored ``day``, so files without other days are skipped."""
    parts, replaced = [], F.lit(False)
    for row in reversed(registered(spark, folder)):
        parts.append(read_table(spark, f"{folder}/{name}/{row.delivery}").where(~replaced))
        if row.first_day is None:
            break
        replaced = replaced | F.coalesce(F.col("day").between(row.first_day, row.last_day), F.lit(False))
    if not parts:
        raise ValueError(f"no delivery in {folder}")
    return reduce(DataFrame.union, parts)
