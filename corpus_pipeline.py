"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the one before it kept and is written as Parquet
before the next one reads it, so a lost executor or a failed stage costs no more than
that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.llm import byte_bpe, near_duplicates, secret_scan, source_mixing, toxicity
from tillscope.session import fresh_work_path

#: Above the rows of any one file.
FILE_ROWS = 1 << 33


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.learned_from(spark, data_dir, docs)
    return docs.where(toxicity.toxicity_score(model) < toxicity.THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their sources' weights ask, each at least once. They are written in the
    order to train in: files by their numbers, rows as they stand. Copies of a document stand apart."""
    mix = source_mixing.mix_sources(docs)
    return mix.repartitionByRange("place").sortWithinPartitions("place").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers, and its place
    in the order to train in: the number of its file, then its row there."""
    place = F.monotonically_increasing_id()
    if docs.inputFiles():
        number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        place = F.coalesce(number.try_cast("long"), F.lit(0)) * FILE_ROWS + F.col("_metadata.row_index")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.with_encoding(docs.withColumn("place", place), ranks).select(
        "doc_id", "lang", "source", "place", (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
        F.col("encoded.ids").alias("ids"), F.col("encoded.ends").alias("ends"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("secrets", without_secrets),
    ("source_mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
