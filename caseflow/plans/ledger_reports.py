"""Page figures built on the caseload and contribution views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import ws_trim
from caseflow.plans.views import caseload_profiles, contribution_ledger, supporter_directory
from caseflow.sources.tables import Tables

MONEY0 = "decimal(18,2)"


def caseload_kpis(caseload: DataFrame) -> DataFrame:
    return caseload.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("display_status") == "Active Care").alias("active_care"),
        F.count_if(F.col("display_status") == "Reintegration").alias("reintegration"),
        F.count_if(F.col("risk_level") == "Critical").alias("critical"),
    )


def contribution_kpis(ledger: DataFrame, directory: DataFrame) -> DataFrame:
    money = ledger.agg(
        F.coalesce(F.sum(F.when(F.col("contribution_type") == "Monetary",
                                F.coalesce(F.col("amount"), F.lit(0).cast(MONEY0)))),
                   F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_monetary"),
        F.count_if(F.col("contribution_type") != "Monetary").alias("other_count"),
    )
    active = directory.agg(F.count_if(F.col("status") == "Active").alias("active_supporters"))
    return money.crossJoin(active)


def allocation_shares(ledger: DataFrame) -> DataFrame:
    """Monetary giving credited to first program, else safehouse, else 'Unallocated'."""
    label = (F.when(F.col("allocation_program") != "", F.col("allocation_program"))
             .when(F.col("allocation_safehouse") != "", F.col("allocation_safehouse"))
             .otherwise(F.lit("Unallocated")))
    per = (ledger.filter(F.col("contribution_type") == "Monetary")
           .groupBy(label.alias("label"))
           .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast(MONEY0))).alias("amount")))
    total = per.agg(F.sum("amount").alias("grand"))
    # ``total`` is a one-row aggregate, so this cross join adds one column, not rows.
    return (per.crossJoin(total)
            .select("label", "amount",
                    F.when(F.col("grand") != 0,
                           F.floor(F.col("amount").cast("double") / F.col("grand").cast("double") * 100 + 0.5))
                    .cast("int").alias("pct"))
            .orderBy(F.col("amount").desc(), "label"))


def supporter_totals(ledger: DataFrame, supporters: DataFrame) -> DataFrame:
    per = ledger.filter(F.col("supporter_id").isNotNull()).groupBy("supporter_id").agg(
        F.sum(F.when(F.col("contribution_type") == "Monetary",
                     F.coalesce(F.col("amount"), F.lit(0).cast(MONEY0)))).alias("total_monetary"),
        F.count(F.lit(1)).alias("contributions"))
    return (supporters.select("supporter_id").join(per, "supporter_id", "left")
            .select("supporter_id",
                    F.coalesce("total_monetary", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
                    .alias("total_monetary"),
                    F.coalesce("contributions", F.lit(0)).cast("bigint").alias("contributions")))


def caseload_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return caseload_kpis(caseload_profiles(t.residents, t.safehouses))


def _ledger(t: Tables) -> DataFrame:
    return contribution_ledger(t.donations, t.supporters, t.donation_allocations, t.safehouses, ordered=False)


def contribution_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contribution_kpis(_ledger(t), supporter_directory(t.supporters))


def allocation_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return allocation_shares(_ledger(Tables(spark, root)))


def supporter_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return supporter_totals(_ledger(t), t.supporters)


def donor_cohorts(donations: DataFrame) -> DataFrame:
    """For donors by quarter of their first gift: how many give in each later quarter, and how much."""
    quarter = F.trunc("donation_date", "quarter")
    gifts = (donations.where(F.col("supporter_id").isNotNull() & quarter.isNotNull())
             .groupBy("supporter_id", quarter.alias("quarter")).agg(F.sum("amount").alias("given")))
    firsts = gifts.groupBy("supporter_id").agg(F.min("quarter").alias("cohort"))
    active = gifts.join(firsts, "supporter_id").groupBy("cohort", "quarter").agg(
        F.count("*").alias("active_donors"), F.sum("given").alias("given"))
    # The latest quarter is a one-row aggregate, so this cross join adds one column.
    grid = firsts.groupBy("cohort").agg(F.count("*").alias("donors")).crossJoin(gifts.agg(F.max("quarter").alias("latest"))).select(
        "cohort", "donors", F.explode(F.sequence("cohort", "latest", F.expr("interval 3 months"))).alias("quarter"))
    givers = F.coalesce("active_donors", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "quarter"], "left").select(
        "cohort", "quarter", "donors", givers.alias("active_donors"), (givers / F.col("donors")).alias("retention"),
        F.coalesce("given", F.lit(0)).cast("decimal(28,2)").alias("total_given"))


DONOR_COHORTS_SQL = """
WITH g AS (SELECT supporter_id, date_trunc('quarter', donation_date)::DATE AS q, amount FROM donations
           WHERE supporter_id IS NOT NULL AND donation_date IS NOT NULL),
f AS (SELECT supporter_id, min(q) AS cohort FROM g GROUP BY 1),
s AS (SELECT cohort, count(*) AS donors FROM f GROUP BY 1),
c AS (SELECT cohort, donors, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(q) FROM g)::TIMESTAMP, INTERVAL 3 MONTH))::DATE AS quarter FROM s)
SELECT c.cohort, c.quarter, c.donors, count(DISTINCT x.supporter_id) AS active_donors,
       count(DISTINCT x.supporter_id) / c.donors AS retention, coalesce(sum(x.amount), 0)::DECIMAL(28,2) AS total_given
FROM c LEFT JOIN (SELECT * FROM g JOIN f USING (supporter_id)) x ON x.cohort = c.cohort AND x.q = c.quarter GROUP BY 1, 2, 3
"""


def reintegration_cost(t: Tables) -> DataFrame:
    """Monetary gifts allocated per completed reintegration, for each safehouse and (NULL) for all."""
    gifts = t.donations.where(F.lower(ws_trim("donation_type")) == "monetary").select("donation_id")
    money = (t.donation_allocations.join(gifts, "donation_id", "left_semi").groupBy("safehouse_id")
             .agg(F.sum("amount_allocated").alias("allocated")))
    done = (t.residents.where(F.lower(ws_trim("reintegration_status")) == "completed").groupBy("safehouse_id")
            .agg(F.count("*").alias("completed")))
    rows = t.safehouses.select("safehouse_id").join(money, "safehouse_id", "left").join(done, "safehouse_id", "left")
    totals = rows.rollup("safehouse_id").agg(
        F.coalesce(F.sum("allocated"), F.lit(0)).cast("decimal(28,2)").alias("allocated"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed"))
    return totals.withColumn("cost", F.try_divide(F.col("allocated").cast("double"), F.col("completed")))


REINTEGRATION_COST_SQL = """
WITH r AS (
  SELECT s.safehouse_id,
    (SELECT coalesce(sum(amount_allocated), 0) FROM donation_allocations a WHERE a.safehouse_id = s.safehouse_id AND donation_id IN
       (SELECT donation_id FROM donations WHERE lower(regexp_replace(donation_type, '^\\s+|\\s+$', '', 'g')) = 'monetary')) AS allocated,
    (SELECT count(*) FROM residents x WHERE x.safehouse_id = s.safehouse_id
       AND lower(regexp_replace(reintegration_status, '^\\s+|\\s+$', '', 'g')) = 'completed') AS completed
  FROM safehouses s)
SELECT safehouse_id, sum(allocated)::DECIMAL(28,2) AS allocated, sum(completed)::BIGINT AS completed,
       sum(allocated)::DOUBLE / nullif(sum(completed), 0) AS cost
FROM r GROUP BY ROLLUP (safehouse_id)
"""


def donor_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_cohorts(Tables(spark, root).donations)


def reintegration_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return reintegration_cost(Tables(spark, root))
