"""Earliest/latest whole row per key, and the most frequent category per key.

Both are single hash aggregates (``min_by`` / ``max_by`` over a struct), so a
hot key is reduced map-side before the shuffle instead of being sorted whole
inside one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.tables import Tables


def edge_record(df: DataFrame, key: str | list[str], order_by: list[str], last: bool = False) -> DataFrame:
    """The whole earliest (or latest) row per key, ordered by ``order_by`` (unique tie-break last)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by(row, order) if last else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


ALLOCATION_COLUMNS = ["donation_id", "allocation_id", "safehouse_id", "program_area", "amount_allocated",
                      "allocation_date"]


def first_allocation(allocations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each gift's allocation with the lowest allocation_id.

    ``columns`` narrows the carried fields, so the scan reads only what the caller uses.
    """
    cols = ALLOCATION_COLUMNS if columns is None else \
        ["donation_id", "allocation_id"] + [c for c in columns if c not in ("donation_id", "allocation_id")]
    return edge_record(allocations.select(*cols), "donation_id", ["allocation_id"]).select(*cols)


FIRST_ALLOCATION_SQL = """
SELECT donation_id, allocation_id, safehouse_id, program_area, amount_allocated, allocation_date FROM (
  SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY allocation_id) AS rn FROM donation_allocations)
WHERE rn = 1
"""


def top_category(df: DataFrame, key: str, category: str, count_name: str = "n") -> DataFrame:
    """Most frequent ``category`` per ``key``; ties go to the smallest value by code point."""
    counts = df.groupBy(key, category).agg(F.count(F.lit(1)).alias(count_name))
    best = F.min_by(F.struct(F.col(category), F.col(count_name)),
                    F.struct((-F.col(count_name)).alias("neg"), F.col(category)))
    return counts.groupBy(key).agg(best.alias("_b")).select(key, F.col(f"_b.{category}").alias(category),
                                                            F.col(f"_b.{count_name}").alias(count_name))


def top_program(donations: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each supporter's most frequent program by allocation count (ties alphabetical)."""
    gifts = donations.filter(F.col("supporter_id").isNotNull()).select("donation_id", "supporter_id")
    allocs = allocations.filter(F.col("program_area").isNotNull() & (F.rtrim("program_area") != "")) \
        .select("donation_id", "program_area")
    best = top_category(allocs.join(gifts, "donation_id"), "supporter_id", "program_area", "allocations")
    return best.select("supporter_id", F.col("program_area").alias("top_program"), "allocations")


TOP_PROGRAM_SQL = """
WITH c AS (SELECT d.supporter_id, a.program_area, count(*) AS n
           FROM donation_allocations a JOIN donations d USING (donation_id)
           WHERE d.supporter_id IS NOT NULL AND a.program_area IS NOT NULL AND rtrim(a.program_area) <> ''
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY supporter_id ORDER BY n DESC, program_area) AS rn FROM c)
SELECT supporter_id, program_area AS top_program, n AS allocations FROM r WHERE rn = 1
"""


def first_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return first_allocation(Tables(spark, root).donation_allocations)


def top_program_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_program(t.donations, t.donation_allocations)
