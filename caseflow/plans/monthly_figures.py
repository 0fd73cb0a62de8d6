"""The safehouses' monthly figures: built from case records, and what the houses' own reports show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.text import ws_trim
from caseflow.plans.statistics import correlation_matrix, correlation_p_value
from caseflow.session import lasting_path
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables

MEASURES = ["active_residents", "avg_education_progress", "avg_health_score", "process_recording_count",
            "home_visitation_count", "incident_count"]

#: Programs and the monthly figure that their money should move.
PROGRAM_OUTCOMES = {"Education": "avg_education_progress", "Wellbeing": "avg_health_score",
                    "Operations": "incident_count", "Transport": "home_visitation_count"}


def latest_reports(metrics: DataFrame) -> DataFrame:
    """One row per safehouse and month: the report with the highest metric_id."""
    return (metrics.groupBy(F.col("safehouse_id").alias("_house"), F.col("month_start").alias("_month"))
            .agg(F.max_by(F.struct(*metrics.columns), "metric_id").alias("_row")).select("_row.*"))


def average_monthly_occupancy(safehouses: DataFrame, metrics: DataFrame) -> DataFrame:
    """Mean share of its present capacity that each reporting house filled, in percent."""
    months = latest_reports(metrics).groupBy("safehouse_id").agg(
        F.count("active_residents").alias("months"), F.avg("active_residents").alias("_mean"))
    return safehouses.select("safehouse_id", "capacity_girls").join(months, "safehouse_id").select(
        "safehouse_id", "months",
        F.when(F.col("capacity_girls") != 0, F.col("_mean") / F.col("capacity_girls") * 100).alias("avg_occupancy_pct"))


AVERAGE_MONTHLY_OCCUPANCY_SQL = """
WITH m AS (SELECT * FROM safehouse_monthly_metrics
           QUALIFY row_number() OVER (PARTITION BY safehouse_id, month_start ORDER BY metric_id DESC) = 1)
SELECT s.safehouse_id, count(m.active_residents) AS months,
       avg(CASE WHEN capacity_girls <> 0 THEN m.active_residents * 100.0::DOUBLE / capacity_girls END) AS avg_occupancy_pct
FROM safehouses s JOIN m USING (safehouse_id) GROUP BY s.safehouse_id
"""


def program_funding_outcomes(allocations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per program, how a month's money to a house and the house's outcome in the next month correlate."""
    spark = metrics.sparkSession
    program = F.lower(ws_trim("program_area"))
    funds = (allocations.where(F.col("safehouse_id").isNotNull() & program.isin([p.lower() for p in PROGRAM_OUTCOMES]))
             .groupBy("safehouse_id", F.add_months(F.trunc("allocation_date", "month"), 1).alias("month_start"), program.alias("program"))
             .agg(F.sum("amount_allocated").alias("funds")))
    outcomes = F.array(*[F.struct(F.lit(p.lower()).alias("program"), F.col(c).cast("double").alias("y"))
                         for p, c in PROGRAM_OUTCOMES.items()])
    observed = (latest_reports(metrics).select("safehouse_id", "month_start", F.explode(outcomes).alias("o"))
                .select("safehouse_id", "month_start", "o.*").where("y is not null")
                .join(funds, ["safehouse_id", "month_start", "program"], "left")
                .withColumn("funds", F.coalesce("funds", F.lit(0))).withColumn("x", F.col("funds").cast("double")))
    varied = (F.count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    result = observed.groupBy("program").agg(
        F.count("*").alias("observations"), F.sum("funds").alias("total_funds"), F.when(varied, F.corr("x", "y")).alias("r"))
    programs = spark.createDataFrame([(p.lower(), p, c) for p, c in PROGRAM_OUTCOMES.items()], "program string, program_area string, outcome string")
    return programs.join(result, "program", "left").select(
        "program_area", "outcome", F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
        F.coalesce("total_funds", F.lit(0)).cast("decimal(28,2)").alias("total_funds"), "r")


_OUTCOME_ROWS = " UNION ALL ".join(
    f"SELECT safehouse_id, month_start, '{p}' AS program_area, '{c}' AS outcome, {c}::DOUBLE AS y FROM m" for p, c in PROGRAM_OUTCOMES.items())

PROGRAM_FUNDING_OUTCOMES_SQL = f"""
WITH m AS (SELECT * FROM safehouse_monthly_metrics
           QUALIFY row_number() OVER (PARTITION BY safehouse_id, month_start ORDER BY metric_id DESC) = 1),
o AS (SELECT * FROM ({_OUTCOME_ROWS}) WHERE y IS NOT NULL),
f AS (SELECT o.*, coalesce((SELECT sum(amount_allocated) FROM donation_allocations a
        WHERE a.safehouse_id = o.safehouse_id AND lower(regexp_replace(a.program_area, '^\\s+|\\s+$', '', 'g')) = lower(o.program_area)
          AND date_trunc('month', a.allocation_date) + INTERVAL 1 MONTH = o.month_start), 0) AS funds FROM o)
SELECT program_area, outcome, count(*) AS observations, sum(funds)::DECIMAL(28,2) AS total_funds,
       CASE WHEN count(*) >= 3 AND min(funds) < max(funds) AND min(y) < max(y) THEN corr(funds::DOUBLE, y) END AS r
FROM f GROUP BY 1, 2
"""


def monthly_metrics_correlations(metrics: DataFrame, more_than: int = 10) -> DataFrame:
    """Correlation of every pair of measures over the reports that hold all of them, with p-values."""
    complete = latest_reports(metrics).dropna(subset=MEASURES)
    pairs = correlation_matrix(complete, MEASURES, more_than + 1)
    own = F.col("col_a") == F.col("col_b")
    return pairs.withColumn("r", F.when(own & F.col("r").isNotNull(), 1.0).otherwise(F.col("r"))).select(
        "col_a", "col_b", "n", "r", F.when(~own, correlation_p_value(F.col("r"), F.col("n"))).alias("p_value"))


def monthly_figures(t: Tables) -> DataFrame:
    """Every safehouse's figures for each month from the first to the last case record.

    Residents are counted by adding one in the month of admission and taking one off
    after the month of closure, so nobody is repeated for each month of a stay.
    """
    houses = t.safehouses.select("safehouse_id").distinct()
    residents = t.residents.select("resident_id", "safehouse_id", "date_of_admission", "date_closed").distinct().join(houses, "safehouse_id", "left_semi")
    homes = residents.select("resident_id", "safehouse_id")

    def records(table: str, key: str, date: str, kind: str, value: str | None = None) -> DataFrame:
        rows = t.get(table).select(key, "safehouse_id" if kind == "incident" else "resident_id", F.trunc(date, "month").alias("month_start"),
                                   (F.col(value).cast("double") if value else F.lit(1.0)).alias("value")).distinct()
        rows = rows.join(houses, "safehouse_id", "left_semi") if kind == "incident" else rows.join(homes, "resident_id")
        return rows.where("month_start is not null and value is not null").select("safehouse_id", "month_start", F.lit(kind).alias("kind"), "value")

    events = (records("education_records", "education_record_id", "record_date", "progress", "progress_percent")
              .unionAll(records("health_wellbeing_records", "health_record_id", "record_date", "health", "general_health_score"))
              .unionAll(records("process_recordings", "recording_id", "session_date", "session"))
              .unionAll(records("home_visitations", "visitation_id", "visit_date", "visit"))
              .unionAll(records("incident_reports", "incident_id", "incident_date", "incident")))
    figures = events.groupBy("safehouse_id", "month_start").agg(
        F.avg(F.when(F.col("kind") == "progress", F.col("value"))).alias("avg_education_progress"),
        F.avg(F.when(F.col("kind") == "health", F.col("value"))).alias("avg_health_score"),
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in
          (("session", "process_recording_count"), ("visit", "home_visitation_count"), ("incident", "incident_count"))]).persist()
    span = figures.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    grid = houses.crossJoin(span).select("safehouse_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    arrived, left = F.trunc("date_of_admission", "month"), F.add_months(F.trunc("date_closed", "month"), 1)
    stays = residents.where(arrived.isNotNull() & (left.isNull() | (left > arrived))).crossJoin(span)
    changes = (stays.select("safehouse_id", F.greatest(arrived, "first").alias("month_start"), F.lit(1).alias("change"))
               .unionAll(stays.where(left.isNotNull()).select("safehouse_id", F.greatest(left, "first"), F.lit(-1)))
               .groupBy("safehouse_id", "month_start").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("safehouse_id").orderBy("month_start")
    return (grid.join(changes, ["safehouse_id", "month_start"], "left").join(figures, ["safehouse_id", "month_start"], "left")
            .select("safehouse_id", "month_start", F.last_day("month_start").alias("month_end"),
                    F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("active_residents"),
                    "avg_education_progress", "avg_health_score",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in MEASURES[3:]]))


MONTHLY_FIGURES_SQL = """
WITH r AS (SELECT DISTINCT resident_id, safehouse_id, date_of_admission, date_closed FROM residents
           WHERE safehouse_id IN (SELECT safehouse_id FROM safehouses)),
e AS (SELECT safehouse_id, date_trunc('month', record_date) AS m, 'e' AS k, progress_percent AS v
        FROM (SELECT DISTINCT education_record_id, resident_id, record_date, progress_percent FROM education_records) JOIN r USING (resident_id)
      UNION ALL SELECT safehouse_id, date_trunc('month', record_date), 'h', general_health_score
        FROM (SELECT DISTINCT health_record_id, resident_id, record_date, general_health_score FROM health_wellbeing_records) JOIN r USING (resident_id)
      UNION ALL SELECT safehouse_id, date_trunc('month', session_date), 's', 1
        FROM (SELECT DISTINCT recording_id, resident_id, session_date FROM process_recordings) JOIN r USING (resident_id)
      UNION ALL SELECT safehouse_id, date_trunc('month', visit_date), 'v', 1
        FROM (SELECT DISTINCT visitation_id, resident_id, visit_date FROM home_visitations) JOIN r USING (resident_id)
      UNION ALL SELECT safehouse_id, date_trunc('month', incident_date), 'i', 1
        FROM (SELECT DISTINCT incident_id, safehouse_id, incident_date FROM incident_reports)
        WHERE safehouse_id IN (SELECT safehouse_id FROM safehouses)),
c AS (SELECT * FROM e WHERE v IS NOT NULL AND m IS NOT NULL),
g AS (SELECT safehouse_id, unnest(generate_series((SELECT min(m) FROM c)::TIMESTAMP, (SELECT max(m) FROM c)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start
      FROM safehouses)
SELECT g.safehouse_id, g.month_start, last_day(g.month_start) AS month_end,
  (SELECT count(*) FROM r WHERE r.safehouse_id = g.safehouse_id AND date_of_admission <= last_day(g.month_start)
     AND (date_closed IS NULL OR (date_closed >= g.month_start AND date_trunc('month', date_closed) >= date_trunc('month', date_of_admission)))) AS active_residents,
  avg(v) FILTER (k = 'e') AS avg_education_progress, avg(v) FILTER (k = 'h') AS avg_health_score,
  count(*) FILTER (k = 's') AS process_recording_count, count(*) FILTER (k = 'v') AS home_visitation_count,
  count(*) FILTER (k = 'i') AS incident_count
FROM g LEFT JOIN c ON c.safehouse_id = g.safehouse_id AND c.m = g.month_start GROUP BY 1, 2, 3
"""


def impact_figures(metrics: DataFrame, donations: DataFrame) -> DataFrame:
    """One row per reported month: residents, plain means over the houses' reports, and all money given in it."""
    houses = latest_reports(metrics).groupBy("month_start").agg(
        F.coalesce(F.sum("active_residents"), F.lit(0)).cast("bigint").alias("total_residents"),
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("avg_health_score", "avg_education_progress")])
    given = donations.groupBy(F.trunc("donation_date", "month").alias("_month")).agg(F.sum("amount").alias("_given"))
    return houses.join(given, F.trunc("month_start", "month") == F.col("_month"), "left").select(
        F.col("month_start").alias("snapshot_date"), "total_residents", "avg_health_score", "avg_education_progress",
        F.coalesce("_given", F.lit(0)).cast("decimal(28,2)").alias("donations_total_for_month"))


PUBLISH_IMPACT_SNAPSHOTS_SQL = """
WITH m AS (SELECT * FROM safehouse_monthly_metrics
           QUALIFY row_number() OVER (PARTITION BY safehouse_id, month_start ORDER BY metric_id DESC) = 1)
SELECT month_start AS snapshot_date, coalesce(sum(active_residents), 0)::BIGINT AS total_residents,
       coalesce(avg(avg_health_score), 0) AS avg_health_score, coalesce(avg(avg_education_progress), 0) AS avg_education_progress,
       coalesce((SELECT sum(amount) FROM donations WHERE date_trunc('month', donation_date) = date_trunc('month', month_start)), 0)::DECIMAL(28,2)
         AS donations_total_for_month
FROM m GROUP BY month_start
"""


def snapshot_texts(figures: DataFrame) -> DataFrame:
    """Public snapshots: headline, summary and a JSON payload of each month's figures, averages rounded to two decimals."""
    rounded = [F.round(c, 2).alias(c) if c.startswith("avg_") else F.col(c) for c in figures.columns]
    month = F.date_format("snapshot_date", "MMMM yyyy")
    number = F.format_number("total_residents", 0)
    summary = F.concat(number, F.lit(" residents were in care. Their mean health score was "), F.format_number("avg_health_score", 2),
                       F.lit(" of 5 and their mean school progress "), F.format_number("avg_education_progress", 2), F.lit(" %. Donors gave PHP "),
                       F.format_number("donations_total_for_month", 2), F.lit("."))
    return figures.select(*rounded).select(
        "snapshot_date", F.concat(F.lit("Our impact in "), month).alias("headline"), summary.alias("summary_text"),
        F.to_json(F.struct(*figures.columns)).alias("metric_payload_json"))


def publish_impact_snapshots(store: SnapshotStore, figures: DataFrame) -> str:
    """Commit the snapshots of the given months beside those published before; a month published again replaces its snapshot."""
    fresh = snapshot_texts(figures)
    if store.latest_version() is not None:
        fresh = fresh.unionByName(store.read("public_impact_snapshots").join(fresh.select("snapshot_date"), "snapshot_date", "left_anti"))
    return store.commit({"public_impact_snapshots": fresh})


def average_monthly_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return average_monthly_occupancy(t.safehouses, t.safehouse_monthly_metrics)


def program_funding_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return program_funding_outcomes(t.donation_allocations, t.safehouse_monthly_metrics)


def monthly_metrics_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_metrics_correlations(Tables(spark, root).safehouse_monthly_metrics)


def build_monthly_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the monthly figures, commit them in place of the last build, and return them."""
    store = SnapshotStore(spark, lasting_path(spark, root, "monthly-figures"))
    return store.read("monthly_figures", store.commit({"monthly_figures": monthly_figures(Tables(spark, root))}))


def publish_impact_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish a snapshot of every reported month and return the figures."""
    t = Tables(spark, root)
    figures = impact_figures(t.safehouse_monthly_metrics, t.donations)
    publish_impact_snapshots(SnapshotStore(spark, lasting_path(spark, root, "impact-snapshots")), figures)
    return figures
