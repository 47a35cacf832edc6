"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.functions.distributed import bounded_broadcast, checkpointed


def _both_sides(old: DataFrame, new: DataFrame) -> DataFrame:
    side = lambda df, before, after: df.select(*old.columns, F.lit(before).alias("_before"), F.lit(after).alias("_after"))
    return side(old, 1, 0).union(side(new, 0, 1))


def _unlike_parts(both: DataFrame, columns: Sequence[str], part: str) -> DataFrame:
    """The values of ``part`` whose rows before and after differ in number or in the sum of their 128-bit hashes."""
    sign = F.col("_after") - F.col("_before")
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])  # hashes pass over NULLs
    hashes = [F.xxhash64(F.lit(seed), gaps, *columns) for seed in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]  # their sums fit a long
    sums = both.groupBy(F.col(part).alias("_part")).agg(F.sum(sign).alias("s"), *[F.sum(sign * h).alias(f"s{i}") for i, h in enumerate(halves)])
    return sums.where(reduce(Column.__or__, [F.col(c) != 0 for c in sums.columns[1:]])).select("_part")


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str] = (), part: str | None = None) -> DataFrame:
    """(change, copies, old, new): every row that the two tables do not share, ``removed``,
    ``added`` or ``changed``, with its values before and after.

    Rows match as a whole, each as often as both tables hold it, and NULL equals NULL. Of the
    rest, rows with equal ``keys`` are one changed row; without keys none is. Both tables are
    counted by row before the shuffle, and only rows that differ go on from there. ``part`` names
    a column, such as the day, by which large tables are first compared in sums: rows of the
    values for which these are equal are not shuffled.
    """
    both = _both_sides(old, new)
    if part:
        unlike = bounded_broadcast(checkpointed(_unlike_parts(both, old.columns, part)))
        both = both.join(unlike, F.col(part).eqNullSafe(F.col("_part")), "left_semi")
    counted = both.groupBy(*old.columns).agg(
        (F.sum("_after") - F.sum("_before")).alias("_more")).where("_more != 0")
    rows = counted.select(F.struct(*old.columns).alias("row"), (F.col("_more") > 0).alias("is_new"), F.abs("_more").alias("copies"))
    before, after = F.when(~F.col("is_new"), F.col("row")), F.when(F.col("is_new"), F.col("row"))
    if not keys:
        return rows.select(F.when(F.col("is_new"), "added").otherwise("removed").alias("change"), "copies",
                           before.alias("old"), after.alias("new"))
    key = [F.col(f"row.{k}").alias(f"key_{i}") for i, k in enumerate(keys)]
    names = [f"key_{i}" for i in range(len(keys))]
    alike = Window.partitionBy(*names, "is_new").orderBy("row")  # one row, unless a key is repeated
    single = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row", "is_new", *key) \
        .withColumn("number", F.row_number().over(alike))
    pairs = single.groupBy(*names, "number").agg(F.max(before).alias("old"), F.max(after).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select(change.alias("change"), F.lit(1).cast("long").alias("copies"), "old", "new")
