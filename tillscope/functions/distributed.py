"""Exact order statistics without funnelling data into one task.

Global ranks and interpolated quantiles need the position of a row in a total
order. A window without ``partitionBy`` would sort everything in a single task,
so positions are computed in three distributed steps instead:

1. range-partition the rows on the order keys (sampled boundaries) and tag each
   row with its partition id; materialise this once with ``checkpoint`` so
   every later pass sees the same boundaries;
2. total the weight of each partition (one row per partition and group, a
   bounded table) and turn the totals into running offsets;
3. add each row's running weight inside its own partition to its offset.

Rows must be unique on ``group_cols + order_cols`` for positions to be
deterministic; callers add a tie-breaker (for ranks, the household key) or
pre-aggregate to one row per value with a weight (for quantiles).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.session import checkpoint_root


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    The columns are re-aliased so the result carries new attribute ids; a later
    join with another table derived from the same source then never sees two
    sides with the same ids.
    """
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])


def with_running_totals(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                        group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add, for each whole-number column ``v`` of ``value_cols``, ``v_before`` (its sum over all rows
    ordered before this one in its group) and ``v_all`` (its sum over the group)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = checkpointed(df.repartitionByRange(parts, *_cols([*group_cols, *order_cols]))
                          .withColumn("_pid", F.spark_partition_id()))
    # One row per (partition, group): range partitioning keeps each group's
    # rows in consecutive partitions, so this has at most parts + groups rows.
    totals = staged.groupBy("_pid", *group_cols).agg(*[F.sum(v).alias(f"_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_pid", *group_cols, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"{v}_off") for v in value_cols],
                           *[F.sum(f"_{v}").over(Window.partitionBy(*group_cols)).alias(f"{v}_all") for v in value_cols])
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*_cols(order_cols)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = {f"{v}_before": F.col(f"{v}_off") + F.sum(v).over(inside) - F.col(v) for v in value_cols}
    return staged.join(F.broadcast(totals), ["_pid", *group_cols]).withColumns(before) \
        .drop("_pid", *[f"{v}_off" for v in value_cols])


def with_positions(df: DataFrame, order_cols: Sequence[str], weight_col: str | None = None,
                   group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``_before`` (weight of all rows ordered before this one in its group),
    ``_w`` (this row's weight) and ``_n`` (the group's total weight)."""
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    return with_running_totals(df.withColumn("_w", weight), order_cols, ["_w"], group_cols, num_partitions) \
        .withColumnsRenamed({"_w_before": "_before", "_w_all": "_n"})


def quartile_rank_score(position_before: Column, n: Column) -> Column:
    """Score 1..4 for the row at 1-based rank ``r = position_before + 1`` of ``n``:
    ``max(1, floor((4(r-1) + n - 2) / (n - 1)))``, and 1 when ``n`` is 1."""
    raw = F.floor((F.lit(4) * position_before + n - F.lit(2)) / (n - F.lit(1)))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def rank_scores(df: DataFrame, key_col: str, value_cols: dict[str, str],
                group_cols: Sequence[str] = ()) -> DataFrame:
    """For each ``value -> score`` pair, score every row 1..4 from its rank among
    the rows of its group ordered by value ascending, ties by ``key_col``
    ascending. All groups are ranked in one distributed pass."""
    out = df
    ids = [*group_cols, key_col]
    for value_col, score_col in value_cols.items():
        ranked = with_positions(out.select(*ids, value_col), [value_col, key_col], group_cols=group_cols)
        scored = ranked.select(*ids, quartile_rank_score(F.col("_before"), F.col("_n")).alias(score_col))
        out = out.join(scored, ids)
    return out


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), prefix: str = "p") -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    The value at fraction ``q`` is at 0-based position ``(n - 1) q`` of the
    ascending non-NULL values, interpolated between its two neighbours. The
    values are first counted per distinct value (a map-side combined
    aggregate), then positioned with ``with_positions``; each distinct value
    checks arithmetically whether a wanted position falls inside its run, so no
    join or collect is needed. Output: group columns plus ``{prefix}_{i}`` for
    the i-th probability, NULL for an empty group.
    """
    v = F.col(value_col).cast("double")
    hist = (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, v.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt")))
    pos = with_positions(hist, ["_v"], "_cnt", group_cols)
    aggs = []
    for i, q in enumerate(probs):
        target = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(target)
        hi = F.ceil(target)
        hit_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_w"))
        hit_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_w"))
        aggs += [F.max(F.when(hit_lo, F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(hit_hi, F.col("_v"))).alias(f"_hi{i}"),
                 F.max(target - lo).alias(f"_fr{i}")]
    out = pos.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols]
    for i in range(len(probs)):
        lo_v, hi_v, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        cols.append((lo_v + fr * (hi_v - lo_v)).alias(f"{prefix}_{i}"))
    return out.select(*cols)


# Tables up to this size are sent to every executor.
BROADCAST_BYTES = 64 * 1024 ** 2


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` takes at most ``max_bytes``, taking 24 bytes for a text
    and 8 for any other value. Counting stops beyond that."""
    row_bytes = 8 + sum({"string": 24}.get(kind, 8) for _, kind in df.dtypes)
    max_rows = max_bytes // row_bytes
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when it takes at most ``max_bytes``, else leave the join strategy
    to Spark, which splits skewed partitions of a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def skew_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   max_broadcast_bytes: int = BROADCAST_BYTES, salts: int = 32,
                   spread_by: Sequence[str] | None = None) -> DataFrame:
    """Join a large table to a keyed table where one key may hold a large share
    of the large side's rows.

    ``small`` is materialised once, so that counting it does not run its plan
    twice. Up to ``max_broadcast_bytes`` it is broadcast, and the large side is
    not shuffled at all. Otherwise the join is salted: each
    large-side row gets one of ``salts`` salt values from a hash of
    ``spread_by`` (default: all its non-key columns) and the keyed side is
    repeated once per salt, so a hot key's rows spread over ``salts`` tasks.
    ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    small = checkpointed(small)
    if fits_broadcast(small, max_broadcast_bytes):
        return big.join(F.broadcast(small), list(keys), how)
    spread = list(spread_by or [c for c in big.columns if c not in keys])
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
