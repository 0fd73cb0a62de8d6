"""What giving and care achieve: campaigns, donors' lifetime value, completed plans, and risk by length of stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import ws_trim
from caseflow.sources.tables import Tables, distinct_rows

RISK_LEVELS = {"low": 1, "medium": 2, "high": 3, "critical": 4}

#: Years and months stayed, either of which may be absent.
STAY = r"(?i)^\s*(?:([0-9]+)\s*years?)?\s*(?:([0-9]+)\s*months?)?\s*$"


def _same(c: str, value: str) -> Column:
    """Whether text equals ``value`` apart from case and outer white space; NULL doesn't."""
    return F.coalesce(F.lower(ws_trim(c)) == value, F.lit(False))


def campaign_impact(t: Tables) -> DataFrame:
    """Per campaign and quarter: money raised, residents of the houses it supported, and their progress then and a quarter later.

    Residents are first counted per quarter and set of houses they lived in, so campaigns
    meet a few such counts instead of every resident.
    """
    quarter = F.trunc("donation_date", "quarter")
    gifts = (distinct_rows(t.donations, "donation_id").select("donation_id", "supporter_id", "amount", F.lower(ws_trim("campaign_name")).alias("campaign"), quarter.alias("quarter"))
             .where("campaign != '' and quarter is not null"))
    raised = gifts.groupBy("campaign", "quarter").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("raised"), F.count_distinct("supporter_id").alias("donors"))
    supported = (gifts.select("donation_id", "campaign", "quarter")
                 .join(t.donation_allocations.where("safehouse_id is not null").select("donation_id", "safehouse_id"), "donation_id")
                 .groupBy("campaign", "quarter").agg(F.collect_set("safehouse_id").alias("supported")))
    # The span of gifts is a one-row aggregate, so this cross join adds two columns.
    span = raised.agg(F.min("quarter").alias("first"), F.max("quarter").alias("last"))
    begin = F.greatest(F.trunc("date_of_admission", "quarter"), "first")
    end = F.least(F.trunc("date_closed", "quarter"), "last")
    nothing = F.lit(None).cast("double")
    stays = (t.residents.where("date_of_admission is not null and safehouse_id is not null").crossJoin(span).where(begin <= end)
             .select("resident_id", F.explode(F.sequence(begin, end, F.expr("interval 3 months"))).alias("quarter"), "safehouse_id",
                     nothing.alias("during"), nothing.alias("after")))
    recorded = F.trunc("record_date", "quarter")
    progress = (distinct_rows(t.education_records, "education_record_id").where("progress_percent is not null and record_date is not null")
                .select("resident_id", F.inline(F.array(
                    F.struct(recorded.alias("quarter"), F.col("progress_percent").alias("during"), nothing.alias("after")),
                    F.struct(F.add_months(recorded, -3).alias("quarter"), nothing.alias("during"), F.col("progress_percent").alias("after")))))
                .select("resident_id", "quarter", F.lit(None).cast("bigint").alias("safehouse_id"), "during", "after"))
    measures = [F.sum("during").alias("during"), F.count("during").alias("n_during"), F.sum("after").alias("after"), F.count("after").alias("n_after")]
    girls = (stays.unionByName(progress).groupBy("resident_id", "quarter").agg(F.array_sort(F.collect_set("safehouse_id")).alias("houses"), *measures)
             .where(F.size("houses") > 0).groupBy("quarter", "houses")
             .agg(F.count("*").alias("girls"), *[F.sum(c).alias(c) for c in ("during", "n_during", "after", "n_after")]))
    reached = (supported.join(girls, "quarter").where(F.arrays_overlap("supported", "houses")).groupBy("campaign", "quarter")
               .agg(F.sum("girls").alias("girls"), F.try_divide(F.sum("during"), F.sum("n_during")).alias("progress_during"),
                    F.try_divide(F.sum("after"), F.sum("n_after")).alias("progress_after")))
    return raised.join(reached, ["campaign", "quarter"], "left").select(
        "campaign", "quarter", "raised", "donors", F.coalesce("girls", F.lit(0)).cast("bigint").alias("girls_supported"), "progress_during", "progress_after")


CAMPAIGN_IMPACT_SQL = """
WITH g AS (SELECT *, lower(regexp_replace(campaign_name, '^\\s+|\\s+$', '', 'g')) AS campaign, date_trunc('quarter', donation_date)::DATE AS quarter
           FROM (SELECT DISTINCT * FROM donations)),
k AS (SELECT campaign, quarter, coalesce(sum(amount), 0)::DECIMAL(28,2) AS raised, count(DISTINCT supporter_id) AS donors
      FROM g WHERE campaign <> '' AND quarter IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT campaign, quarter, resident_id FROM g JOIN donation_allocations a USING (donation_id) JOIN residents s ON s.safehouse_id = a.safehouse_id
      WHERE date_of_admission < quarter + INTERVAL 3 MONTH AND (date_closed IS NULL OR date_closed >= quarter)),
e AS (SELECT resident_id, date_trunc('quarter', record_date)::DATE AS q, progress_percent AS p FROM (SELECT DISTINCT * FROM education_records))
SELECT k.campaign, k.quarter, raised, donors, count(DISTINCT r.resident_id) AS girls_supported,
       avg(p) FILTER (q = k.quarter) AS progress_during, avg(p) FILTER (q > k.quarter) AS progress_after
FROM k LEFT JOIN r USING (campaign, quarter) LEFT JOIN e ON e.resident_id = r.resident_id AND q IN (k.quarter, (k.quarter + INTERVAL 3 MONTH)::DATE)
GROUP BY ALL
"""


def donor_lifetime_value(supporters: DataFrame, donations: DataFrame) -> DataFrame:
    """Per acquisition channel: donors, how many gave on several dates, and what a donor gave in all."""
    donors = donations.where(_same("donation_type", "monetary")).groupBy("supporter_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("value"), F.date_diff(F.max("donation_date"), F.min("donation_date")).alias("days"),
        F.coalesce(F.bool_or("is_recurring"), F.lit(False)).alias("recurring"))
    channel = ws_trim("acquisition_channel")
    known = supporters.select("supporter_id", F.when(channel != "", channel).otherwise("Unknown").alias("channel")).dropDuplicates(["supporter_id"])
    return known.join(donors, "supporter_id").groupBy("channel").agg(
        F.count("*").alias("donors"), F.avg((F.col("days") > 0).cast("double")).alias("repeat_share"), F.avg("value").alias("avg_lifetime_value"),
        F.avg("days").alias("avg_active_days"), F.avg(F.when(F.col("recurring"), F.col("value"))).alias("avg_value_recurring"),
        F.avg(F.when(~F.col("recurring"), F.col("value"))).alias("avg_value_other"))


DONOR_LIFETIME_VALUE_SQL = """
WITH d AS (SELECT supporter_id, coalesce(sum(amount), 0)::DOUBLE AS v, max(donation_date) - min(donation_date) AS days, count(DISTINCT donation_date) AS dates,
                  count(*) FILTER (is_recurring) > 0 AS r
           FROM donations WHERE lower(regexp_replace(donation_type, '^\\s+|\\s+$', '', 'g')) = 'monetary' GROUP BY 1)
SELECT coalesce(nullif(regexp_replace(acquisition_channel, '^\\s+|\\s+$', '', 'g'), ''), 'Unknown') AS channel, count(*) AS donors,
       count(*) FILTER (dates > 1) / count(*) AS repeat_share, avg(v) AS avg_lifetime_value, avg(days) AS avg_active_days,
       avg(v) FILTER (r) AS avg_value_recurring, avg(v) FILTER (NOT r) AS avg_value_other
FROM (SELECT DISTINCT supporter_id, acquisition_channel FROM supporters) JOIN d USING (supporter_id) GROUP BY 1
"""


def plan_completion_outcomes(t: Tables) -> DataFrame:
    """Latest health score and school progress of residents with and without a completed plan."""
    residents = (t.intervention_plans.where("resident_id is not null").groupBy("resident_id")
                 .agg(F.bool_or(_same("status", "achieved")).alias("completed_plan")))

    def latest(records: DataFrame, key: str, value: str) -> DataFrame:
        return records.where(F.col(value).isNotNull()).groupBy("resident_id").agg(F.max_by(value, F.struct("record_date", key)).alias(value))
    known = (residents.join(latest(t.health_wellbeing_records, "health_record_id", "general_health_score"), "resident_id", "left")
             .join(latest(t.education_records, "education_record_id", "progress_percent"), "resident_id", "left"))

    def group(completed: bool) -> Column:
        inside = F.col("completed_plan") == completed
        return F.struct(F.lit(completed).alias("completed_plan"), F.count_if(inside).alias("residents"),
                        F.avg(F.when(inside, F.col("general_health_score"))).alias("avg_health"),
                        F.avg(F.when(inside, F.col("progress_percent"))).alias("avg_progress"))
    # One row without a grouping key, so that a group without residents has a row too.
    return known.agg(F.array(group(True), group(False)).alias("groups")).select(F.inline("groups"))


PLAN_COMPLETION_OUTCOMES_SQL = """
WITH p AS (SELECT resident_id, count(*) FILTER (lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'achieved') > 0 AS done
           FROM intervention_plans WHERE resident_id IS NOT NULL GROUP BY 1),
h AS (SELECT DISTINCT ON (resident_id) resident_id, general_health_score AS v FROM health_wellbeing_records WHERE general_health_score IS NOT NULL
      ORDER BY resident_id, record_date DESC, health_record_id DESC),
e AS (SELECT DISTINCT ON (resident_id) resident_id, progress_percent AS v FROM education_records WHERE progress_percent IS NOT NULL
      ORDER BY resident_id, record_date DESC, education_record_id DESC)
SELECT g.c AS completed_plan, count(p.resident_id) AS residents, avg(h.v) AS avg_health, avg(e.v) AS avg_progress
FROM (VALUES (true), (false)) g(c) LEFT JOIN p ON p.done = g.c LEFT JOIN h USING (resident_id) LEFT JOIN e USING (resident_id) GROUP BY 1
"""


def risk_reduction_by_stay(residents: DataFrame) -> DataFrame:
    """How far risk fell between admission and now, per number of full years stayed."""
    def level(c: str) -> Column:
        levels = F.create_map(*[F.lit(x) for pair in RISK_LEVELS.items() for x in pair])
        return F.try_element_at(levels, F.lower(ws_trim(c)))
    years, months = (F.coalesce(F.regexp_extract("length_of_stay", STAY, i).try_cast("bigint"), F.lit(0)) for i in (1, 2))
    known = residents.where(F.col("length_of_stay").rlike(STAY) & F.col("length_of_stay").rlike("[0-9]")).select(
        (years + F.floor(months / 12)).cast("int").alias("stay_years"), (level("initial_risk_level") - level("current_risk_level")).alias("fall"))
    return known.where("fall is not null").groupBy("stay_years").agg(
        F.count("*").alias("residents"), F.avg("fall").alias("mean_reduction"), F.avg((F.col("fall") > 0).cast("double")).alias("lowered_share"))


RISK_REDUCTION_BY_STAY_SQL = """
WITH l(name, n) AS (VALUES ('low', 1), ('medium', 2), ('high', 3), ('critical', 4)),
r AS (SELECT lower(regexp_replace(length_of_stay, '\\s', '', 'g')) AS s, a.n - b.n AS fall FROM residents
      JOIN l a ON a.name = lower(regexp_replace(initial_risk_level, '^\\s+|\\s+$', '', 'g'))
      JOIN l b ON b.name = lower(regexp_replace(current_risk_level, '^\\s+|\\s+$', '', 'g'))
      WHERE regexp_matches(s, '^([0-9]+years?)?([0-9]+months?)?$') AND s <> '')
SELECT ((12 * coalesce(nullif(regexp_extract(s, '([0-9]+)year', 1), ''), '0')::INT + coalesce(nullif(regexp_extract(s, '([0-9]+)month', 1), ''), '0')::INT) // 12)::INT
         AS stay_years, count(*) AS residents, avg(fall) AS mean_reduction, count(*) FILTER (fall > 0) / count(*) AS lowered_share
FROM r GROUP BY 1
"""


def campaign_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_impact(Tables(spark, root))


def donor_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return donor_lifetime_value(t.supporters, t.donations)


def plan_completion_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_completion_outcomes(Tables(spark, root))


def risk_reduction_by_stay_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_reduction_by_stay(Tables(spark, root).residents)
