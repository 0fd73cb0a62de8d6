"""Operational and annual reports over the donor, case and service tables.

Each report is a grouped or global aggregate. Year filters are written as
half-open date ranges on bare columns, so Parquet min/max statistics skip row
groups outside the year. Aggregation always happens before any join, so joins
only ever see one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import exact_in, is_blank, loose_in, ws_trim
from caseflow.sources.tables import Tables

MONEY = "decimal(18,2)"
def zero_money():
    return F.lit(0).cast(MONEY)


def in_year(c, year: int):
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def _money_or_zero(c: str):
    return F.coalesce(F.col(c), zero_money())


# ---------------------------------------------------------------- annual report parts

def monthly_donation_trend(donations: DataFrame, year: int) -> DataFrame:
    """Total gift amount per month of ``year`` (all gift types, NULL amount as 0)."""
    return (
        donations.filter(in_year("donation_date", year))
        .groupBy(F.month("donation_date").cast("int").alias("month_no"))
        .agg(F.sum(_money_or_zero("amount")).alias("amount"))
        .select(
            "month_no",
            F.date_format(F.make_date(F.lit(year), F.col("month_no"), F.lit(1)), "MMM").alias("month"),
            "amount",
        )
    )


MONTHLY_DONATION_TREND_SQL = """
SELECT CAST(month(donation_date) AS INTEGER) AS month_no,
       strftime(min(donation_date), '%b') AS month,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS amount
FROM donations
WHERE donation_date >= DATE '2024-01-01' AND donation_date < DATE '2025-01-01'
GROUP BY 1
"""


def safehouse_performance(safehouses: DataFrame, residents: DataFrame, year: int) -> DataFrame:
    """Per safehouse name: admitted in ``year``, currently active, graduated."""
    per_house = residents.groupBy("safehouse_id").agg(
        F.count_if(in_year("date_of_admission", year)).alias("admitted"),
        F.count_if(loose_in("case_status", "Active", "Active Care", "Assessment", "Intake")).alias("active"),
        F.count_if(loose_in("case_status", "Graduated", "Closed")).alias("graduated"),
    )
    return (
        safehouses.select("safehouse_id", "name")
        .join(per_house, "safehouse_id", "left")
        .groupBy("name")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in ("admitted", "active", "graduated")])
    )


SAFEHOUSE_PERFORMANCE_SQL = """
WITH r AS (
  SELECT safehouse_id,
         count(*) FILTER (WHERE date_of_admission >= DATE '2024-01-01' AND date_of_admission < DATE '2025-01-01') AS admitted,
         count(*) FILTER (WHERE lower(rtrim(case_status)) IN ('active','active care','assessment','intake')) AS active,
         count(*) FILTER (WHERE lower(rtrim(case_status)) IN ('graduated','closed')) AS graduated
  FROM residents GROUP BY safehouse_id)
SELECT s.name, CAST(coalesce(sum(admitted),0) AS INTEGER) AS admitted,
       CAST(coalesce(sum(active),0) AS INTEGER) AS active,
       CAST(coalesce(sum(graduated),0) AS INTEGER) AS graduated
FROM safehouses s LEFT JOIN r USING (safehouse_id) GROUP BY s.name
"""


def reintegration_outcomes(residents: DataFrame, year: int) -> DataFrame:
    """Completed reintegrations dated (closing, else admission) in ``year``, by type."""
    label = F.when(is_blank("reintegration_type"), F.lit("Other")).otherwise(F.col("reintegration_type"))
    dated = F.coalesce(F.col("date_closed"), F.col("date_of_admission"))
    return (
        residents.filter(loose_in("reintegration_status", "Completed") & in_year(dated, year))
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).cast("int").alias("value"))
    )


REINTEGRATION_OUTCOMES_SQL = """
SELECT CASE WHEN trim(coalesce(reintegration_type,'')) = '' THEN 'Other' ELSE reintegration_type END AS label,
       CAST(count(*) AS INTEGER) AS value
FROM residents
WHERE lower(rtrim(reintegration_status)) = 'completed'
  AND year(coalesce(date_closed, date_of_admission)) = 2024
GROUP BY 1
"""


def services_by_quarter(home_visitations: DataFrame, process_recordings: DataFrame,
                        intervention_plans: DataFrame, year: int) -> DataFrame:
    """Caring (visits), healing (sessions), teaching (plans) per quarter, Q1..Q4 zero-filled."""
    plan_date = F.coalesce(F.col("case_conference_date"), F.to_date("created_at"))
    events = (
        home_visitations.filter(in_year("visit_date", year))
        .select(F.quarter("visit_date").alias("q"), F.lit("caring").alias("pillar"))
        .unionByName(process_recordings.filter(in_year("session_date", year))
                     .select(F.quarter("session_date").alias("q"), F.lit("healing").alias("pillar")))
        .unionByName(intervention_plans.select(plan_date.alias("d")).filter(in_year("d", year))
                     .select(F.quarter("d").alias("q"), F.lit("teaching").alias("pillar")))
    )
    counts = events.groupBy("q").agg(
        *[F.count_if(F.col("pillar") == p).alias(p) for p in ("caring", "healing", "teaching")])
    spine = home_visitations.sparkSession.range(1, 5).select(F.col("id").cast("int").alias("q"))
    return (
        spine.join(counts, "q", "left")
        .select(
            F.concat(F.lit("Q"), F.col("q").cast("string")).alias("quarter"),
            *[F.coalesce(F.col(p), F.lit(0)).cast("int").alias(p) for p in ("caring", "healing", "teaching")],
        )
    )


SERVICES_BY_QUARTER_SQL = """
WITH q AS (SELECT unnest([1,2,3,4]) AS q),
v AS (SELECT quarter(visit_date) AS q, count(*) AS n FROM home_visitations
      WHERE visit_date >= DATE '2024-01-01' AND visit_date < DATE '2025-01-01' GROUP BY 1),
s AS (SELECT quarter(session_date) AS q, count(*) AS n FROM process_recordings
      WHERE session_date >= DATE '2024-01-01' AND session_date < DATE '2025-01-01' GROUP BY 1),
p AS (SELECT quarter(d) AS q, count(*) AS n FROM
        (SELECT coalesce(case_conference_date, CAST(created_at AS DATE)) AS d FROM intervention_plans)
      WHERE d >= DATE '2024-01-01' AND d < DATE '2025-01-01' GROUP BY 1)
SELECT 'Q' || q.q AS quarter, CAST(coalesce(v.n,0) AS INTEGER) AS caring,
       CAST(coalesce(s.n,0) AS INTEGER) AS healing, CAST(coalesce(p.n,0) AS INTEGER) AS teaching
FROM q LEFT JOIN v USING (q) LEFT JOIN s USING (q) LEFT JOIN p USING (q)
"""


def case_categories(residents: DataFrame, year: int) -> DataFrame:
    """Admissions of ``year`` by case category ('Unknown' when blank)."""
    label = F.when(is_blank("case_category"), F.lit("Unknown")).otherwise(F.col("case_category"))
    return (
        residents.filter(in_year("date_of_admission", year))
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).cast("int").alias("value"))
    )


CASE_CATEGORIES_SQL = """
SELECT CASE WHEN trim(coalesce(case_category,'')) = '' THEN 'Unknown' ELSE case_category END AS label,
       CAST(count(*) AS INTEGER) AS value
FROM residents
WHERE date_of_admission >= DATE '2024-01-01' AND date_of_admission < DATE '2025-01-01'
GROUP BY 1
"""


def outcome_indicators(health: DataFrame, education: DataFrame, residents: DataFrame,
                       incidents: DataFrame, year: int) -> DataFrame:
    """Five integer outcome percentages for ``year`` (0 when the base is empty)."""
    wellbeing = health.filter(in_year("record_date", year)).agg(
        (F.avg("general_health_score") * 20).alias("v"))
    schooling = education.filter(in_year("record_date", year)).agg(
        (F.avg("attendance_rate") * 100).alias("v"))
    admitted = residents.filter(in_year("date_of_admission", year)).agg(
        F.try_divide(100.0 * F.count_if(loose_in("case_status", "Reintegration", "Graduated", "Closed")),
                     F.count(F.lit(1))).alias("livelihood"),
        F.try_divide(100.0 * F.count_if(loose_in("reintegration_status", "In Progress", "Completed")),
                     F.count(F.lit(1))).alias("family"),
    )
    legal = incidents.filter(in_year("incident_date", year)).agg(
        F.try_divide(100.0 * F.count_if(F.coalesce(F.col("resolved"), F.lit(False))), F.count(F.lit(1))).alias("v"))
    # Four one-row aggregates: the cross joins below are 1 x 1 x 1 x 1.
    one = (wellbeing.select(F.col("v").alias("wellbeing"))
           .crossJoin(schooling.select(F.col("v").alias("schooling")))
           .crossJoin(admitted)
           .crossJoin(legal.select(F.col("v").alias("legal"))))

    def pct(c):
        return F.coalesce(F.round(F.col(c)), F.lit(0.0)).cast("int")

    return one.select(F.explode(F.array(
        F.struct(F.lit("Psychosocial Wellbeing").alias("label"), pct("wellbeing").alias("pct")),
        F.struct(F.lit("Educational Continuity").alias("label"), pct("schooling").alias("pct")),
        F.struct(F.lit("Livelihood Readiness").alias("label"), pct("livelihood").alias("pct")),
        F.struct(F.lit("Family Reintegration Readiness").alias("label"), pct("family").alias("pct")),
        F.struct(F.lit("Legal Matters Resolved").alias("label"), pct("legal").alias("pct")),
    )).alias("r")).select("r.label", "r.pct")


OUTCOME_INDICATORS_SQL = """
WITH h AS (SELECT avg(general_health_score) * 20 AS v FROM health_wellbeing_records
           WHERE record_date >= DATE '2024-01-01' AND record_date < DATE '2025-01-01'),
e AS (SELECT avg(attendance_rate) * 100 AS v FROM education_records
      WHERE record_date >= DATE '2024-01-01' AND record_date < DATE '2025-01-01'),
r AS (SELECT 100.0 * count(*) FILTER (WHERE lower(rtrim(case_status)) IN ('reintegration','graduated','closed')) / nullif(count(*),0) AS l,
             100.0 * count(*) FILTER (WHERE lower(rtrim(reintegration_status)) IN ('in progress','completed')) / nullif(count(*),0) AS f
      FROM residents WHERE date_of_admission >= DATE '2024-01-01' AND date_of_admission < DATE '2025-01-01'),
i AS (SELECT 100.0 * count(*) FILTER (WHERE resolved) / nullif(count(*),0) AS v FROM incident_reports
      WHERE incident_date >= DATE '2024-01-01' AND incident_date < DATE '2025-01-01')
SELECT 'Psychosocial Wellbeing' AS label, CAST(coalesce(round(h.v),0) AS INTEGER) AS pct FROM h
UNION ALL SELECT 'Educational Continuity', CAST(coalesce(round(e.v),0) AS INTEGER) FROM e
UNION ALL SELECT 'Livelihood Readiness', CAST(coalesce(round(r.l),0) AS INTEGER) FROM r
UNION ALL SELECT 'Family Reintegration Readiness', CAST(coalesce(round(r.f),0) AS INTEGER) FROM r
UNION ALL SELECT 'Legal Matters Resolved', CAST(coalesce(round(i.v),0) AS INTEGER) FROM i
"""


def annual_totals(donations: DataFrame, residents: DataFrame, home_visitations: DataFrame,
                  process_recordings: DataFrame, intervention_plans: DataFrame, year: int) -> DataFrame:
    """One row: donations, admissions, completed reintegrations and the service pillars."""
    money = monthly_donation_trend(donations, year).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_donations"))
    admissions = case_categories(residents, year).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("admissions"))
    reint = reintegration_outcomes(residents, year).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("reintegrations"))
    services = services_by_quarter(home_visitations, process_recordings, intervention_plans, year).agg(
        *[F.sum(p).cast("bigint").alias(p) for p in ("caring", "healing", "teaching")])
    return (money.crossJoin(admissions).crossJoin(reint).crossJoin(services)
            .withColumn("total_services", F.col("caring") + F.col("healing") + F.col("teaching")))


ANNUAL_TOTALS_SQL = """
WITH m AS (""" + MONTHLY_DONATION_TREND_SQL + """),
c AS (""" + CASE_CATEGORIES_SQL + """),
r AS (""" + REINTEGRATION_OUTCOMES_SQL + """),
s AS (""" + SERVICES_BY_QUARTER_SQL + """)
SELECT CAST(coalesce((SELECT sum(amount) FROM m), 0) AS DECIMAL(28,2)) AS total_donations,
       CAST(coalesce((SELECT sum(value) FROM c), 0) AS BIGINT) AS admissions,
       CAST(coalesce((SELECT sum(value) FROM r), 0) AS BIGINT) AS reintegrations,
       CAST((SELECT sum(caring) FROM s) AS BIGINT) AS caring,
       CAST((SELECT sum(healing) FROM s) AS BIGINT) AS healing,
       CAST((SELECT sum(teaching) FROM s) AS BIGINT) AS teaching,
       CAST((SELECT sum(caring) + sum(healing) + sum(teaching) FROM s) AS BIGINT) AS total_services
"""


def annual_report(t: Tables, year: int) -> dict[str, DataFrame]:
    """All parts of the year report, as lazy DataFrames keyed by part name."""
    return {
        "monthly_donation_trend": monthly_donation_trend(t.donations, year),
        "safehouse_performance": safehouse_performance(t.safehouses, t.residents, year),
        "reintegration_outcomes": reintegration_outcomes(t.residents, year),
        "services_by_quarter": services_by_quarter(t.home_visitations, t.process_recordings,
                                                   t.intervention_plans, year),
        "case_categories": case_categories(t.residents, year),
        "outcome_indicators": outcome_indicators(t.health_wellbeing_records, t.education_records,
                                                 t.residents, t.incident_reports, year),
        "annual_totals": annual_totals(t.donations, t.residents, t.home_visitations,
                                       t.process_recordings, t.intervention_plans, year),
    }


def annual_report_long(t: Tables, year: int) -> DataFrame:
    """The whole year report as one long table: (part, row_no, field, value).

    Each part is small (at most a few hundred rows) but is computed by its own
    distributed aggregate; the long form lets one action materialise all parts.
    """
    frames = []
    for part, df in annual_report(t, year).items():
        payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        frames.append(df.select(F.lit(part).alias("part"), payload.alias("row_json")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- public and dashboard figures

def impact_counts(residents: DataFrame, safehouses: DataFrame) -> DataFrame:
    return residents.agg(F.count(F.lit(1)).alias("residents_served")).crossJoin(
        safehouses.agg(F.count(F.lit(1)).alias("safehouses")))


IMPACT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM residents) AS residents_served, (SELECT count(*) FROM safehouses) AS safehouses
"""


def money_flow(allocations: DataFrame) -> DataFrame:
    """Programs / operations / administration split of allocated money, half-even to 0.1."""
    sums = allocations.agg(
        F.sum(F.when(loose_in("program_area", "Education", "Wellbeing", "Outreach", "Transport"),
                     F.col("amount_allocated"))).alias("programs"),
        F.sum(F.when(loose_in("program_area", "Operations"), F.col("amount_allocated"))).alias("operations"),
        F.sum("amount_allocated").alias("total"),
    )
    fallback = F.col("total").isNull() | (F.col("total") <= 0)

    def pct(c):
        return F.bround(F.coalesce(F.col(c), F.lit(0)) * 100 / F.col("total"), 1)

    d51 = "decimal(5,1)"
    return sums.select(
        F.when(fallback, F.lit(85.0)).otherwise(pct("programs")).cast(d51).alias("programs_pct"),
        F.when(fallback, F.lit(10.0)).otherwise(pct("operations")).cast(d51).alias("operations_pct"),
        F.when(fallback, F.lit(5.0)).otherwise(
            F.greatest(F.bround(F.lit(100) - pct("programs") - pct("operations"), 1), F.lit(0))
        ).cast(d51).alias("administration_pct"),
        fallback.alias("is_fallback"),
    )


MONEY_FLOW_SQL = """
WITH s AS (SELECT
  sum(CASE WHEN lower(rtrim(program_area)) IN ('education','wellbeing','outreach','transport') THEN amount_allocated END) AS p,
  sum(CASE WHEN lower(rtrim(program_area)) = 'operations' THEN amount_allocated END) AS o,
  sum(amount_allocated) AS t FROM donation_allocations),
r AS (SELECT t, round_even(CAST(coalesce(p,0) AS DOUBLE) * 100 / CAST(t AS DOUBLE), 1) AS pp,
             round_even(CAST(coalesce(o,0) AS DOUBLE) * 100 / CAST(t AS DOUBLE), 1) AS op FROM s)
SELECT CAST(CASE WHEN t IS NULL OR t <= 0 THEN 85.0 ELSE pp END AS DECIMAL(5,1)) AS programs_pct,
       CAST(CASE WHEN t IS NULL OR t <= 0 THEN 10.0 ELSE op END AS DECIMAL(5,1)) AS operations_pct,
       CAST(CASE WHEN t IS NULL OR t <= 0 THEN 5.0 ELSE greatest(round_even(100 - pp - op, 1), 0) END AS DECIMAL(5,1)) AS administration_pct,
       (t IS NULL OR t <= 0) AS is_fallback
FROM r
"""


def newest_donations(donations: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest gifts (date, then id, descending): a top-k, not a sort."""
    return donations.orderBy(F.col("donation_date").desc(), F.col("donation_id").desc()).limit(n)


def dashboard_kpis(residents: DataFrame, donations: DataFrame, safehouses: DataFrame) -> DataFrame:
    res = residents.agg(
        F.count_if(F.coalesce(F.col("case_status"), F.lit("Active")) == "Active").alias("active_residents"),
        F.count_if(exact_in("case_status", "Assessment", "Active Care")).alias("pending_reviews"),
    )
    recent = newest_donations(donations.select("donation_id", "donation_date", "amount"), 30).agg(
        F.coalesce(F.sum(_money_or_zero("amount")), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)").alias("recent_donations"))
    houses = safehouses.agg(
        F.count_if(F.coalesce(F.col("status"), F.lit("Active")) == "Active").alias("active_safehouses"),
        F.count(F.lit(1)).alias("total_safehouses"),
    )
    return res.crossJoin(recent).crossJoin(houses).select(
        "active_residents", "recent_donations", "pending_reviews", "active_safehouses", "total_safehouses")


DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM residents WHERE coalesce(case_status,'Active') = 'Active') AS active_residents,
       (SELECT CAST(coalesce(sum(coalesce(amount,0)),0) AS DECIMAL(28,2)) FROM
           (SELECT amount FROM donations ORDER BY donation_date DESC, donation_id DESC LIMIT 30)) AS recent_donations,
       (SELECT count(*) FROM residents WHERE case_status IN ('Assessment','Active Care')) AS pending_reviews,
       (SELECT count(*) FROM safehouses WHERE coalesce(status,'Active') = 'Active') AS active_safehouses,
       (SELECT count(*) FROM safehouses) AS total_safehouses
"""


def trailing_month_totals(donations: DataFrame, months: int = 12) -> DataFrame:
    """Totals of the latest ``months`` calendar months that have gifts, labelled 'Mar 25'."""
    per_month = donations.groupBy(F.trunc("donation_date", "month").alias("month_start")).agg(
        F.sum(_money_or_zero("amount")).alias("amount"))
    return (per_month.orderBy(F.col("month_start").desc()).limit(months)
            .select("month_start", F.date_format("month_start", "MMM yy").alias("label"), "amount"))


TRAILING_MONTH_TOTALS_SQL = """
SELECT month_start, strftime(month_start, '%b %y') AS label, amount FROM (
  SELECT date_trunc('month', donation_date)::DATE AS month_start,
         CAST(sum(coalesce(amount,0)) AS DECIMAL(28,2)) AS amount
  FROM donations GROUP BY 1 ORDER BY 1 DESC LIMIT 12)
"""


def occupancy(safehouses: DataFrame) -> DataFrame:
    cap, occ = F.col("capacity_girls"), F.col("current_occupancy")
    return safehouses.select(
        "safehouse_id",
        cap.alias("capacity"),
        occ.alias("occupancy"),
        F.when(cap != 0, occ.cast("double") / cap * 100).alias("utilisation_pct"),
        F.when(cap > 0, F.floor(F.coalesce(occ, F.lit(0)).cast("double") / cap * 100 + 0.5))
        .otherwise(0).cast("int").alias("display_pct"),
    )


OCCUPANCY_SQL = """
SELECT safehouse_id, capacity_girls AS capacity, current_occupancy AS occupancy,
       CASE WHEN capacity_girls <> 0 THEN CAST(current_occupancy AS DOUBLE) / capacity_girls * 100 END AS utilisation_pct,
       CAST(CASE WHEN capacity_girls > 0 THEN floor(CAST(coalesce(current_occupancy,0) AS DOUBLE) / capacity_girls * 100 + 0.5) ELSE 0 END AS INTEGER) AS display_pct
FROM safehouses
"""


# ---------------------------------------------------------------- donor reports

def donor_impact(donations: DataFrame, unit_cost: int = 150) -> DataFrame:
    """Per donor: total given, people supported at ``unit_cost`` each, sorted campaigns."""
    campaign = ws_trim("campaign_name")

    def by_case_then_code(a, b):
        return (F.when(F.lower(a) < F.lower(b), -1).when(F.lower(a) > F.lower(b), 1)
                .when(a < b, -1).when(a > b, 1).otherwise(0))

    agg = donations.filter(F.col("supporter_id").isNotNull()).groupBy("supporter_id").agg(
        F.sum(_money_or_zero("amount")).alias("total_donated"),
        F.collect_set(F.when(campaign != "", campaign)).alias("campaigns"),
    )
    return agg.select(
        "supporter_id",
        "total_donated",
        F.floor(F.col("total_donated") / unit_cost).cast("bigint").alias("people_supported"),
        F.array_sort("campaigns", by_case_then_code).alias("campaigns"),
    )


DONOR_IMPACT_SQL = """
WITH t AS (SELECT supporter_id, CAST(sum(coalesce(amount,0)) AS DECIMAL(28,2)) AS total_donated
           FROM donations WHERE supporter_id IS NOT NULL GROUP BY 1),
c AS (SELECT supporter_id, list(c ORDER BY lower(c), c) AS campaigns FROM
        (SELECT DISTINCT supporter_id, regexp_replace(campaign_name, '^\\s+|\\s+$', '', 'g') AS c
         FROM donations WHERE supporter_id IS NOT NULL)
      WHERE c <> '' GROUP BY 1)
SELECT t.supporter_id, t.total_donated, CAST(floor(t.total_donated / 150) AS BIGINT) AS people_supported,
       coalesce(c.campaigns, []) AS campaigns
FROM t LEFT JOIN c USING (supporter_id)
"""


def campaign_breakdown(donations: DataFrame) -> DataFrame:
    campaign = F.when(F.trim(F.coalesce(F.col("campaign_name"), F.lit(""))) == "", F.lit("General Fund")) \
        .otherwise(F.col("campaign_name"))
    return (donations.filter(F.col("supporter_id").isNotNull())
            .groupBy("supporter_id", campaign.alias("campaign"))
            .agg(F.sum(_money_or_zero("amount")).alias("amount")))


CAMPAIGN_BREAKDOWN_SQL = """
SELECT supporter_id,
       CASE WHEN trim(coalesce(campaign_name,'')) = '' THEN 'General Fund' ELSE campaign_name END AS campaign,
       CAST(sum(coalesce(amount,0)) AS DECIMAL(28,2)) AS amount
FROM donations WHERE supporter_id IS NOT NULL GROUP BY 1, 2
"""


def monthly_monetary_stats(donations: DataFrame) -> DataFrame:
    """Sum, count and mean of monetary gifts per calendar month over all years."""
    return (
        donations.filter(F.col("donation_type") == "Monetary")
        .groupBy(F.trunc("donation_date", "month").alias("month"))
        .agg(F.sum("amount").alias("s"), F.count("amount").alias("gift_count"))
        .select(
            "month",
            F.coalesce(F.col("s"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total"),
            "gift_count",
            F.when(F.col("gift_count") > 0, F.col("s").cast("double") / F.col("gift_count")).alias("mean_amount"),
        )
    )


MONTHLY_MONETARY_STATS_SQL = """
SELECT date_trunc('month', donation_date)::DATE AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
       count(amount) AS gift_count,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS mean_amount
FROM donations WHERE donation_type = 'Monetary' GROUP BY 1
"""


def program_allocation_stats(allocations: DataFrame) -> DataFrame:
    return (
        allocations.filter(F.col("program_area").isNotNull())
        .groupBy("program_area")
        .agg(F.sum("amount_allocated").alias("total"), F.count(F.lit(1)).alias("allocations"))
        .withColumn("mean_amount", F.col("total").cast("double") / F.col("allocations"))
        .orderBy(F.col("total").desc(), F.col("program_area"))
    )


PROGRAM_ALLOCATION_STATS_SQL = """
SELECT program_area, CAST(sum(amount_allocated) AS DECIMAL(28,2)) AS total, count(*) AS allocations,
       CAST(sum(amount_allocated) AS DOUBLE) / count(*) AS mean_amount
FROM donation_allocations WHERE program_area IS NOT NULL GROUP BY 1
"""


def top_donors(donations: DataFrame, k: int = 10) -> DataFrame:
    per = (
        donations.filter((F.col("donation_type") == "Monetary") & F.col("supporter_id").isNotNull())
        .groupBy("supporter_id")
        .agg(F.sum("amount").alias("lifetime_total"), F.count("amount").alias("num_donations"))
        .withColumn("avg_donation", F.when(F.col("num_donations") > 0,
                                           F.col("lifetime_total").cast("double") / F.col("num_donations")))
    )
    return per.orderBy(F.col("lifetime_total").desc_nulls_last(), F.col("supporter_id")).limit(k)


TOP_DONORS_SQL = """
SELECT supporter_id, CAST(sum(amount) AS DECIMAL(28,2)) AS lifetime_total, count(amount) AS num_donations,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_donation
FROM donations WHERE donation_type = 'Monetary' AND supporter_id IS NOT NULL
GROUP BY 1 ORDER BY lifetime_total DESC NULLS LAST, supporter_id LIMIT 10
"""


# ---------------------------------------------------------------- case reports

SCORE_COLUMNS = ("general_health_score", "nutrition_score", "sleep_quality_score", "energy_level_score")


def monthly_health_scores(health: DataFrame, last: int = 6) -> DataFrame:
    """Mean health scores per month for the last ``last`` months of the record span, gaps kept."""
    bounds = health.agg(F.trunc(F.min("record_date"), "month").alias("lo"),
                        F.trunc(F.max("record_date"), "month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(
        F.greatest(F.col("lo"), F.add_months(F.col("hi"), -(last - 1))), F.col("hi"),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    means = (health.select(F.trunc("record_date", "month").alias("month"), *SCORE_COLUMNS)
             .join(spine.hint("broadcast"), "month", "left_semi")
             .groupBy("month").agg(*[F.avg(c).alias(c) for c in SCORE_COLUMNS]))
    return (spine.join(means, "month", "left")
            .select(F.last_day("month").alias("month_end"), *SCORE_COLUMNS))


MONTHLY_HEALTH_SCORES_SQL = """
WITH b AS (SELECT date_trunc('month', min(record_date)) AS lo, date_trunc('month', max(record_date)) AS hi
           FROM health_wellbeing_records),
sp AS (SELECT CAST(unnest(generate_series(greatest(lo, hi - INTERVAL 5 MONTH), hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
a AS (SELECT date_trunc('month', record_date)::DATE AS m, avg(general_health_score) AS g, avg(nutrition_score) AS n,
             avg(sleep_quality_score) AS s, avg(energy_level_score) AS e
      FROM health_wellbeing_records GROUP BY 1)
SELECT last_day(sp.m) AS month_end, a.g AS general_health_score, a.n AS nutrition_score,
       a.s AS sleep_quality_score, a.e AS energy_level_score
FROM sp LEFT JOIN a USING (m)
"""


def incidents_by_safehouse(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy("safehouse_id")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.coalesce(F.col("resolved"), F.lit(False))).alias("resolved"))
            .select("safehouse_id", "incidents",
                    (100.0 * F.col("resolved") / F.col("incidents")).alias("resolved_pct"))
            .orderBy(F.col("incidents").desc(), "safehouse_id"))


INCIDENTS_BY_SAFEHOUSE_SQL = """
SELECT safehouse_id, count(*) AS incidents, 100.0 * count(*) FILTER (WHERE resolved) / count(*) AS resolved_pct
FROM incident_reports GROUP BY 1
"""


# ---------------------------------------------------------------- outreach reports

def post_attribution(posts: DataFrame, donations: DataFrame) -> DataFrame:
    """Per post: referred gifts, their summed estimated value, first gift date."""
    gifts = (donations.filter(F.col("referral_post_id").isNotNull())
             .groupBy(F.col("referral_post_id").alias("post_id"))
             .agg(F.count(F.lit(1)).alias("referred_gifts"),
                  F.sum(_money_or_zero("estimated_value")).alias("referred_value"),
                  F.min("donation_date").alias("first_gift_date")))
    return (posts.select("post_id").distinct()
            .join(gifts, "post_id", "left")
            .select("post_id",
                    F.coalesce("referred_gifts", F.lit(0)).cast("bigint").alias("referred_gifts"),
                    F.coalesce("referred_value", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
                    .alias("referred_value"),
                    "first_gift_date",
                    (F.coalesce("referred_gifts", F.lit(0)) > 0).alias("has_referred_gift")))


POST_ATTRIBUTION_SQL = """
WITH g AS (SELECT referral_post_id AS post_id, count(*) AS n, sum(coalesce(estimated_value,0)) AS v,
                  min(donation_date) AS d
           FROM donations WHERE referral_post_id IS NOT NULL GROUP BY 1)
SELECT p.post_id, CAST(coalesce(g.n,0) AS BIGINT) AS referred_gifts,
       CAST(coalesce(g.v,0) AS DECIMAL(28,2)) AS referred_value, g.d AS first_gift_date,
       coalesce(g.n,0) > 0 AS has_referred_gift
FROM (SELECT DISTINCT post_id FROM social_media_posts) p LEFT JOIN g USING (post_id)
"""


def referrals_by_call_to_action(posts: DataFrame) -> DataFrame:
    return (posts.filter(F.col("has_call_to_action").isNotNull())
            .groupBy("has_call_to_action")
            .agg(F.avg("donation_referrals").alias("mean_referrals"),
                 F.count("donation_referrals").alias("posts")))


REFERRALS_BY_CALL_TO_ACTION_SQL = """
SELECT has_call_to_action, avg(donation_referrals) AS mean_referrals, count(donation_referrals) AS posts
FROM social_media_posts WHERE has_call_to_action IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- jobs: (spark, root) -> DataFrame

REPORT_YEAR = 2024


def monthly_donation_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_donation_trend(Tables(spark, root).donations, REPORT_YEAR)


def safehouse_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return safehouse_performance(t.safehouses, t.residents, REPORT_YEAR)


def reintegration_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return reintegration_outcomes(Tables(spark, root).residents, REPORT_YEAR)


def services_by_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return services_by_quarter(t.home_visitations, t.process_recordings, t.intervention_plans, REPORT_YEAR)


def case_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return case_categories(Tables(spark, root).residents, REPORT_YEAR)


def outcome_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outcome_indicators(t.health_wellbeing_records, t.education_records, t.residents,
                              t.incident_reports, REPORT_YEAR)


def annual_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return annual_totals(t.donations, t.residents, t.home_visitations, t.process_recordings,
                         t.intervention_plans, REPORT_YEAR)


def annual_report_job(spark: SparkSession, root: str) -> DataFrame:
    return annual_report_long(Tables(spark, root), REPORT_YEAR)


def impact_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return impact_counts(t.residents, t.safehouses)


def money_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return money_flow(Tables(spark, root).donation_allocations)


def dashboard_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard_kpis(t.residents, t.donations, t.safehouses)


def trailing_month_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return trailing_month_totals(Tables(spark, root).donations)


def occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    return occupancy(Tables(spark, root).safehouses)


def donor_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return donor_impact(Tables(spark, root).donations)


def campaign_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_breakdown(Tables(spark, root).donations)


def monthly_monetary_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_monetary_stats(Tables(spark, root).donations)


def program_allocation_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return program_allocation_stats(Tables(spark, root).donation_allocations)


def top_donors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_donors(Tables(spark, root).donations)


def monthly_health_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_health_scores(Tables(spark, root).health_wellbeing_records)


def incidents_by_safehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_by_safehouse(Tables(spark, root).incident_reports)


def post_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return post_attribution(t.social_media_posts, t.donations)


def referrals_by_call_to_action_job(spark: SparkSession, root: str) -> DataFrame:
    return referrals_by_call_to_action(Tables(spark, root).social_media_posts)

