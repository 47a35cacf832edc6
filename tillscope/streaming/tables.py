"""Stream sources and the versioned upsert table used by stateful jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tillscope.sources.schemas import RAW_SCHEMAS

VERSION = "version"


def raw_stream(spark: SparkSession, source_dir: str, name: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a stream of the Parquet files in ``source_dir``
    whose names match ``glob`` (default: the table's own), or that lie in folders so named."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces the name is a pattern, which Spark takes for a file as well as for a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{glob or f'{name}.parquet'}}}")


def run_to_end(writer, name: str):
    """Start a stream on everything available now and wait for it to finish."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A keyed table maintained by upserts that write only the rows they bring.

    ``upsert(rows, batch_id)`` writes ``rows`` as the changes of that batch. Doing so
    again replaces them, so a micro-batch replayed after a restart changes nothing.
    Readers take each key's newest row. Every ``compact_every`` batches those rows are
    also written together as a base; reading then starts from the newest base, and
    changes before it are no longer opened. ``schema`` is that of the rows, which a table
    without any upsert has as well.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, compact_every: int = 50):
        self.spark, self.path, self.keys, self.schema, self.compact_every = spark, path, keys, schema, compact_every

    def _part(self, name: str) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/{name}", T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())]))

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn(VERSION, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION)
         .parquet(f"{self.path}/{name}"))

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that one batch has brought."""
        return self._part("changes").where(F.col(VERSION) == batch_id).drop(VERSION)

    def latest(self, before: int | None = None) -> DataFrame:
        """Each key's newest row, now or as it was before batch ``before``."""
        changes, bases = self._part("changes"), self._part("bases")
        if before is not None:
            changes, bases = (part.where(F.col(VERSION) < before) for part in (changes, bases))
        start = bases.agg(F.max(VERSION)).first()[0]
        every = changes if start is None else \
            bases.where(F.col(VERSION) == start).unionByName(changes.where(F.col(VERSION) > start))
        newest = every.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.fieldNames()), VERSION).alias("row"))
        return newest.select("row.*")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows.select(self.schema.fieldNames()), "changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            older = self.latest(batch_id)  # a base of this batch, from a replayed try, is not read while it is replaced
            newer = self.changes(batch_id)
            self._write(older.join(newer.select(self.keys), self.keys, "left_anti").unionByName(newer), "bases", batch_id)
