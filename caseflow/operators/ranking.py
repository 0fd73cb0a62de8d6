"""Distributed running totals over sorted values: exact quantiles, mid-ranks, ROC.

A running total over a whole column would normally be a window with no
partition key, which moves every row into one task. Here the column is first
reduced to one row per distinct value (so a value held by a third of the rows
is one row), then range-partitioned by group and value. Each range is summed on
its own, the totals of the ranges before give its offset, and a window *within* each range adds the local running total. The
ranges are checkpointed, so recomputation after a lost executor gives the same
answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                   count_cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group with value <= this value.

    ``counts`` must hold one row per (group, value). ``ranges`` is the number of
    partitions to sort into; by default the session's number of shuffle partitions.
    """
    from caseflow.session import checkpoint_dir

    group_cols = list(group_cols)
    checkpoint_dir(counts.sparkSession)
    spread = counts.repartitionByRange(*([ranges] if ranges else []), *group_cols, value_col)
    # Range limits are drawn from a sample, so the split is stored before it is used twice.
    tagged = spread.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    totals = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in count_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in count_cols])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0)
    out = tagged.join(offsets, group_cols + ["_bucket"], "inner")
    for c in count_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_off_{c}" for c in count_cols])


def value_counts_of(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """One row per (group, non-NULL value) with its row count ``c``."""
    return (df.filter(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("c")))


def distinct_value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str,
                          materialize: bool = True) -> DataFrame:
    """Reduce a column to one row per (group, distinct value) with its count ``c``.

    This is the only pass over the raw rows; every quantile, moment and
    outlier count downstream reads the reduced table. It is checkpointed to
    the session's reliable checkpoint folder so the several consumers do not
    rescan the source and lineage stays short.
    """
    from caseflow.session import checkpoint_dir

    counts = value_counts_of(df, group_cols, value_col).withColumn(value_col, F.col(value_col).cast("double"))
    counts = counts.groupBy(*group_cols, value_col).agg(F.sum("c").alias("c"))
    if materialize:
        checkpoint_dir(df.sparkSession)
        counts = counts.checkpoint(eager=True)
    return counts


def quantiles_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                          probs: Sequence[float], ranges: int | None = None) -> DataFrame:
    """Exact interpolated quantiles from a (group, value, c) table; one row per group, ``q_<i>`` per p."""
    group_cols = list(group_cols)
    cum = running_totals(counts, group_cols, value_col, ["c"], ranges)
    sizes = counts.groupBy(*group_cols).agg(F.sum("c").alias("_n"))
    targets = sizes.select(*group_cols, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), (F.lit(p) * (F.col("_n") - 1)).alias("h"))
        for i, p in enumerate(probs)])).alias("_t")).select(*group_cols, "_t.qi", "_t.h")
    targets = targets.select(*group_cols, "qi", "h", F.floor("h").cast("bigint").alias("lo"),
                             F.ceil("h").cast("bigint").alias("hi"))
    ranks = targets.select(*group_cols, "qi", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo").alias("r")),
        F.struct(F.lit("hi").alias("side"), F.col("hi").alias("r")))).alias("_s")) \
        .select(*group_cols, "qi", "_s.side", "_s.r")
    # Rank r (0-based) falls in the value whose cumulative range [cum - c, cum) holds it.
    ranks = ranks.select(*[F.col(g).alias(f"_k_{i}") for i, g in enumerate(group_cols)], "qi", "side", "r")
    spans = cum.select(*[F.col(g).alias(f"_s_{i}") for i, g in enumerate(group_cols)],
                       (F.col("cum_c") - F.col("c")).alias("_from"), F.col("cum_c").alias("_to"),
                       F.col(value_col).alias("v"))
    cond = [F.col(f"_k_{i}") == F.col(f"_s_{i}") for i in range(len(group_cols))] + [
        F.col("r") >= F.col("_from"), F.col("r") < F.col("_to")]
    hits = ranks.join(spans, cond, "inner").select(
        *[F.col(f"_k_{i}").alias(g) for i, g in enumerate(group_cols)], "qi", "side", "v")
    picked = hits.groupBy(*group_cols, "qi").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"))
    q = (picked.join(targets.select(*group_cols, "qi", "h", "lo"), group_cols + ["qi"])
         .select(*group_cols, "qi", (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
                 .alias("q")))
    cols = [F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q_{i}") for i in range(len(probs))]
    return q.groupBy(*group_cols).agg(*cols) if group_cols else q.agg(*cols)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], ranges: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position p x (n - 1), per group.

    Returns one row per group with a column ``q_<i>`` per probability (in order).
    """
    counts = distinct_value_counts(df, group_cols, value_col)
    return quantiles_from_counts(counts, group_cols, value_col, probs, ranges)


def moments_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """count, mean, sample std, min and max per group from a (group, value, c) table."""
    group_cols = list(group_cols)
    v = F.col(value_col)
    first = counts.groupBy(*group_cols).agg(
        F.sum("c").alias("count"), (F.sum(v * F.col("c")) / F.sum("c")).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    spread = counts.join(first.select(*group_cols, "mean"), group_cols) if group_cols else \
        counts.crossJoin(first.select("mean"))
    ss = spread.groupBy(*group_cols).agg(F.sum(F.col("c") * (v - F.col("mean")) ** 2).alias("_ss"))
    out = first.join(ss, group_cols) if group_cols else first.crossJoin(ss)
    return out.withColumn("std", F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1)))) \
        .drop("_ss")


def mid_ranks(counts: DataFrame, group_cols: Sequence[str], value_col: str,
              ranges: int | None = None) -> DataFrame:
    """Average 1-based rank of each distinct value (ties share the mean of their ranks).

    ``counts`` holds one row per (group, value) with its count ``c``.
    """
    cum = running_totals(counts, group_cols, value_col, ["c"], ranges)
    return cum.withColumn("mid_rank", F.col("cum_c") - (F.col("c") - 1) / 2.0)


_LOCAL_BITS = 33


def number_rows(df: DataFrame, order_cols: Sequence, name: str = "row_no", start: int = 1) -> DataFrame:
    """Give each row its 1-based position in a total order, without a one-task window.

    The rows are range-partitioned and sorted by ``order_cols`` (which must
    break all ties), tagged with their partition and position, and written to
    the session's reliable checkpoint folder so the numbering cannot change if
    a task is recomputed. Per-partition counts (one row per partition, a
    bound set by the partition count) become offsets.
    """
    from caseflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_nr_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_nr_part", F.shiftright("_nr_mid", _LOCAL_BITS)) \
        .withColumn("_nr_pos", F.col("_nr_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_n"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_nr_part", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_off"))
    return (tagged.join(F.broadcast(offsets), "_nr_part")
            .withColumn(name, F.col("_nr_off") + F.col("_nr_pos") + F.lit(start))
            .drop("_nr_mid", "_nr_part", "_nr_pos", "_nr_off"))


def rank_within(df: DataFrame, key: str, order_cols: Sequence, name: str = "pos") -> DataFrame:
    """0-based position of each row within its ``key`` group in ``order_cols`` order.

    Uses the distributed global numbering (sorted by key, then order) and
    subtracts each key's first position, so a key holding a large share of the
    rows is spread over many tasks instead of one window partition.
    """
    numbered = number_rows(df, [F.col(key)] + list(order_cols), "_rw_global", start=0)
    starts = numbered.groupBy(key).agg(F.min("_rw_global").alias("_rw_start"))
    return (numbered.join(starts, key).withColumn(name, F.col("_rw_global") - F.col("_rw_start"))
            .drop("_rw_global", "_rw_start"))


def with_neighbours(df: DataFrame, key: str, order_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``pos`` within its ``key`` and the rows around it, ``previous`` and ``following``.

    Both are structs of ``columns``, NULL at the ends. The rows are sorted into
    ranges, so a key with a large share of them is spread over several. Windows
    stay within one range; a key that goes on in another one hands over its rows
    at the edges. At most two such parts lie in each range, whatever the table's size.
    """
    from caseflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranges = df.where(F.col(key).isNotNull()).repartitionByRange(key, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    value, order, part = F.struct(*columns), F.struct(*order_cols), [key, "_range"]
    parts = ranges.groupBy(*part).agg(F.count("*").alias("_n")).withColumn("_parts", F.count("*").over(Window.partitionBy(key))).where("_parts > 1")
    ends = (ranges.join(F.broadcast(parts), part).groupBy(*part, "_n")
            .agg(F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last")))
    along = Window.partitionBy(key).orderBy("_range")
    edges = ends.select(*part, F.lag("_last").over(along).alias("_before"), F.lead("_first").over(along).alias("_after"),
                        F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    within = Window.partitionBy(*part).orderBy(*order_cols)
    placed = ranges.withColumns({"previous": F.lag(value).over(within), "following": F.lead(value).over(within), "pos": F.row_number().over(within) - 1})
    return placed.join(F.broadcast(edges), part, "left").withColumns({
        "previous": F.coalesce("previous", "_before"), "following": F.coalesce("following", "_after"),
        "pos": F.col("pos") + F.coalesce("_offset", F.lit(0))}).drop("_range", "_before", "_after", "_offset")
