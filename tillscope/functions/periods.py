"""Joining dated rows to periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.functions.distributed import bounded_broadcast, checkpointed


def with_period_value(rows: DataFrame, periods: DataFrame, key: str, date_col: str, value: str,
                      since: str = "valid_from", until: str = "valid_to") -> DataFrame:
    """``rows`` with ``value`` of the period of their ``key`` that holds their ``date_col``, NULL outside all.

    The periods of a key do not overlap; both their dates are inclusive. Only the different
    dates of a key are sorted among its periods, so its part of a window is bounded by the
    length of the calendar however many rows it has. The result, nearly as long as the rows
    where these are few for each date, then meets them by key and date without being copied;
    Spark splits the part of a key with very many rows.
    """
    period = F.struct(F.col(until).alias("until"), F.col(value).alias("value"))
    events = periods.select(key, F.col(since).alias(date_col), F.lit(0).alias("asks"), period.alias("period")).unionByName(
        rows.select(key, date_col).distinct().withColumn("asks", F.lit(1)), allowMissingColumns=True)
    latest = F.last("period", ignorenulls=True).over(Window.partitionBy(key).orderBy(date_col, "asks"))
    found = events.withColumn("period", latest).where("asks = 1") \
        .select(key, date_col, F.when(F.col("period.until") >= F.col(date_col), F.col("period.value")).alias(value))
    return rows.join(bounded_broadcast(checkpointed(found)), [key, date_col], "left")
