"""Feature tables for the donor, resident, check-in and post models.

Child tables are always aggregated to one row per key (or per key and day)
before they are joined, so joins never fan out and a busy key is reduced
map-side. Point-in-time history uses a union of anchors and daily event
aggregates with a range window per resident, instead of a per-resident
cartesian product.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.text import ws_trim
from caseflow.operators.edge import edge_record, top_program
from caseflow.operators.ranking import exact_quantiles, with_neighbours
from caseflow.sources.tables import Tables, unique_rows

SNAPSHOT = dt.date(2025, 8, 1)
AS_OF = dt.date(2026, 1, 1)
RETAINED_WITHIN_DAYS = 365

SUBCATEGORY_FLAGS = ["sub_cat_orphaned", "sub_cat_trafficked", "sub_cat_child_labor", "sub_cat_physical_abuse",
                     "sub_cat_sexual_abuse", "sub_cat_osaec", "sub_cat_cicl", "sub_cat_at_risk",
                     "sub_cat_street_child", "sub_cat_child_with_hiv"]
FAMILY_FLAGS = ["family_is_4ps", "family_solo_parent", "family_indigenous", "family_parent_pwd",
                "family_informal_settler"]
HEALTH_SCORES = ["general_health_score", "nutrition_score", "sleep_quality_score", "energy_level_score",
                 "height_cm", "weight_kg", "bmi"]
HEALTH_CHECKS = ["medical_checkup_done", "dental_checkup_done", "psychological_checkup_done"]

#: Features of the education progress model (one row per resident).
PROGRESS_NUMERIC = (["present_age_years", "length_stay_years", "age_upon_admission_years"] + SUBCATEGORY_FLAGS
                    + ["is_pwd", "has_special_needs"] + FAMILY_FLAGS
                    + [f"hw_mean_{c}" for c in HEALTH_SCORES] + [f"hw_rate_{c}" for c in HEALTH_CHECKS]
                    + ["n_intervention_plans", "n_home_visitations", "edu_earliest_progress",
                       "edu_earliest_attendance_rate"])
PROGRESS_CATEGORICAL = ["case_status", "sex", "birth_status", "case_category", "referral_source",
                        "assigned_social_worker", "reintegration_type", "reintegration_status",
                        "initial_risk_level", "current_risk_level", "pwd_type", "special_needs_diagnosis",
                        "edu_earliest_education_level", "region", "province", "status"]

#: Features of the next-check-in trajectory model (one row per check-in).
TRAJECTORY_NUMERIC = ["current_progress", "days_since_admission", "present_age_years", "age_upon_admission_years",
                      "has_special_needs", "family_parent_pwd", "hw_mean_nutrition_score",
                      "hw_mean_energy_level_score", "hw_mean_sleep_quality_score", "hw_mean_general_health_score",
                      "hw_mean_bmi", "hw_rate_psychological_checkup_done", "n_incidents", "incident_high_rate",
                      "incident_unresolved_rate", "n_home_visitations", "safety_concern_rate",
                      "followup_needed_rate", "n_process_sessions", "concerns_flagged_rate", "referral_made_rate",
                      "n_intervention_plans", "occupancy_ratio"]
TRAJECTORY_CATEGORICAL = ["case_status", "case_category", "initial_risk_level", "current_risk_level",
                          "referral_source", "reintegration_status", "edu_education_level", "region", "province"]

#: Features of the giving model.
GIVING_NUMERIC = ["recency_days", "frequency", "social_referral_count", "is_recurring_donor", "donor_tenure_days"]
GIVING_CATEGORICAL = ["top_program_interest", "supporter_type", "relationship_type", "region",
                      "acquisition_channel", "status"]

#: Features of the retention model (recency is never used: it defines the label).
RETENTION_NUMERIC = ["frequency", "avg_monetary_value", "social_referral_count", "is_recurring_donor"]
RETENTION_CATEGORICAL = ["top_program_interest"]

POST_CATEGORICAL = ["platform", "post_type", "media_type", "content_topic", "sentiment_tone",
                    "call_to_action_type", "post_dow"]
ENGAGEMENT_NUMERIC = ["caption_length", "num_hashtags", "follower_count_at_post", "boost_budget_php",
                      "post_hour", "has_call_to_action", "is_boosted"]
REFERRAL_EXTRA = ["impressions", "reach", "likes", "comments", "shares", "saves"]
CAUSAL_NUMERIC = ["caption_length", "num_hashtags", "follower_count_at_post", "post_hour", "has_call_to_action",
                  "boost_budget_php"]
CAUSAL_CATEGORICAL = ["platform", "post_type", "media_type", "content_topic", "sentiment_tone", "post_dow",
                      "call_to_action_type"]


def clean_category(c, blank_as: str = "Unknown") -> Column:
    """Trim; NULL, empty or 'nan' become ``blank_as``."""
    t = ws_trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "nan"), F.lit(blank_as)).otherwise(t)


def as_flag(c: str) -> Column:
    return F.coalesce(F.col(c).cast("int"), F.lit(0))


def floor_zero(c: Column) -> Column:
    """Floor at 0 while keeping NULL as NULL."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0)))


# ---------------------------------------------------------------- donors

def _gift_stats(donations: DataFrame) -> DataFrame:
    return donations.filter(F.col("supporter_id").isNotNull()).groupBy("supporter_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.sum(F.coalesce(F.col("estimated_value"), F.lit(0))).cast("double").alias("total_value"),
        F.count("referral_post_id").alias("referrals"),
        F.max(F.col("is_recurring").cast("int")).alias("recurring"),
        F.max("donation_date").alias("latest"),
        F.min("donation_date").alias("earliest"),
    )


def _tenure(as_of: dt.date) -> Column:
    anchor = F.coalesce(F.to_date("created_at"), F.col("first_donation_date"), F.col("earliest"))
    return F.coalesce(F.greatest(F.datediff(F.lit(as_of), anchor), F.lit(0)), F.lit(0))


def donor_features(supporters: DataFrame, donations: DataFrame, allocations: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Scoring features per supporter as of ``as_of`` (all gifts count, future-dated included)."""
    stats = _gift_stats(donations)
    top = top_program(donations, allocations).select("supporter_id", F.col("top_program").alias("top_program_interest"))
    return (supporters.join(stats, "supporter_id", "left").join(top, "supporter_id", "left").select(
        "supporter_id",
        F.coalesce("gifts", F.lit(0)).cast("int").alias("frequency"),
        F.col("avg_amount").alias("avg_monetary_value"),
        F.coalesce("referrals", F.lit(0)).cast("int").alias("social_referral_count"),
        F.coalesce("recurring", F.lit(0)).cast("int").alias("is_recurring_donor"),
        "top_program_interest",
        floor_zero(F.datediff(F.lit(as_of), F.col("latest"))).cast("int").alias("recency_days"),
        _tenure(as_of).cast("int").alias("donor_tenure_days"),
        "supporter_type", "relationship_type", "region", "acquisition_channel", "status",
    ))


def donor_training_frame(supporters: DataFrame, donations: DataFrame, allocations: DataFrame,
                         snapshot: dt.date) -> DataFrame:
    """Retention and giving training table: history up to ``snapshot`` and the retained label."""
    past = donations.filter(F.col("donation_date") <= F.lit(snapshot))
    stats = _gift_stats(past)
    top = top_program(past, allocations).select("supporter_id", F.col("top_program").alias("top_program_interest"))
    cutoff = F.date_sub(F.lit(snapshot), RETAINED_WITHIN_DAYS)
    return (supporters.join(stats, "supporter_id", "left").join(top, "supporter_id", "left").select(
        "supporter_id",
        F.coalesce("gifts", F.lit(0)).cast("double").alias("frequency"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_monetary_value"),
        F.when(F.col("gifts") > 0, F.col("total_value") / F.col("gifts")).alias("avg_monetary_value"),
        F.datediff(F.lit(snapshot), F.col("latest")).cast("double").alias("recency_days"),
        F.coalesce((F.col("latest") >= cutoff).cast("int"), F.lit(0)).alias("is_retained"),
        F.coalesce("referrals", F.lit(0)).cast("double").alias("social_referral_count"),
        F.coalesce("recurring", F.lit(0)).cast("int").alias("is_recurring_donor"),
        "top_program_interest",
        _tenure(snapshot).cast("double").alias("donor_tenure_days"),
        "supporter_type", "relationship_type", "region", "acquisition_channel", "status",
    ))


def gift_variability(donations: DataFrame) -> DataFrame:
    ev = F.col("estimated_value").cast("double")
    return donations.filter(F.col("supporter_id").isNotNull()).groupBy("supporter_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count(ev).alias("_n"), F.stddev_samp(ev).alias("_sd"), F.avg(ev).alias("_mean"),
        F.count_distinct("donation_type").alias("gift_types"),
    ).select("supporter_id", "gifts",
             F.when((F.col("_n") >= 2) & (F.col("_mean") != 0), F.col("_sd") / F.col("_mean"))
             .otherwise(F.lit(0.0)).alias("value_cv"), "gift_types")


def clean_giving_features(frame: DataFrame, highest_recency: float | None = None) -> DataFrame:
    """Fill the giving model's features: highest recency, zeros, 'Unknown'.

    For training the highest recency is that of ``frame``; for scoring it is passed on
    from the training table, and the target column is left out.
    """
    if highest_recency is None:
        # One-row aggregate: the cross join only adds a column.
        out = frame.crossJoin(frame.agg(F.coalesce(F.max("recency_days"), F.lit(0.0)).alias("_max_recency")))
    else:
        out = frame.withColumn("_max_recency", F.lit(highest_recency))
    return out.select(
        "supporter_id",
        F.coalesce("recency_days", "_max_recency").alias("recency_days"),
        "frequency",
        F.coalesce("social_referral_count", F.lit(0.0)).alias("social_referral_count"),
        "is_recurring_donor",
        F.coalesce("donor_tenure_days", F.lit(0.0)).alias("donor_tenure_days"),
        *[clean_category(c, "Unknown").alias(c) for c in GIVING_CATEGORICAL],
        *(["total_monetary_value"] if highest_recency is None else []),
    )


def collapse_rare(df: DataFrame, column: str, min_count: int = 5, other: str = "Other") -> DataFrame:
    """Values held by fewer than ``min_count`` rows become ``other`` (NULL stays NULL)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_holders"))
    return (df.join(counts, column, "left")
            .withColumn(column, F.when(F.col(column).isNull(), F.lit(None).cast("string"))
                        .when(F.col("_holders") < min_count, F.lit(other)).otherwise(F.col(column)))
            .drop("_holders"))


def collapse_rare_programs(donations: DataFrame, allocations: DataFrame, min_count: int = 5) -> DataFrame:
    top = top_program(donations, allocations).select("supporter_id",
                                                     F.col("top_program").alias("top_program_interest"))
    return collapse_rare(top, "top_program_interest", min_count).select("supporter_id", "top_program_interest")


# ---------------------------------------------------------------- residents

YEARS_MONTHS = r"^(\d+)\s*[Yy]ears?\s*(\d+)\s*[Mm]onths?"
YEARS_ONLY = r"^(\d+)\s*[Yy]ears?"


def parse_duration(c) -> Column:
    """'15 Years 9 months' -> 15.75, '2 years' -> 2.0, anything else -> NULL."""
    t = ws_trim(F.col(c) if isinstance(c, str) else c)
    return (F.when(t.rlike(YEARS_MONTHS),
                   F.regexp_extract(t, YEARS_MONTHS, 1).cast("double")
                   + F.regexp_extract(t, YEARS_MONTHS, 2).cast("double") / 12.0)
            .when(t.rlike(YEARS_ONLY), F.regexp_extract(t, YEARS_ONLY, 1).cast("double")))


def parse_durations(residents: DataFrame) -> DataFrame:
    return residents.select(
        "resident_id",
        parse_duration("age_upon_admission").alias("age_upon_admission_years"),
        parse_duration("present_age").alias("present_age_years"),
        parse_duration("length_of_stay").alias("length_of_stay_years"),
    )


def _resident_base(residents: DataFrame, safehouses: DataFrame) -> DataFrame:
    houses = safehouses.select(
        "safehouse_id", "region", "province", "status",
        F.when(F.col("capacity_girls") != 0, F.col("current_occupancy") / F.col("capacity_girls"))
        .alias("occupancy_ratio"))
    return (residents.drop("notes_restricted", "initial_case_assessment", "referring_agency_person")
            .join(houses, "safehouse_id", "left")
            .withColumn("present_age_years", parse_duration("present_age"))
            .withColumn("length_stay_years", parse_duration("length_of_stay"))
            .withColumn("age_upon_admission_years", parse_duration("age_upon_admission")))


def _health_means(health: DataFrame) -> DataFrame:
    return health.groupBy("resident_id").agg(
        *[F.avg(c).alias(f"hw_mean_{c}") for c in HEALTH_SCORES],
        *[F.avg(F.col(c).cast("double")).alias(f"hw_rate_{c}") for c in HEALTH_CHECKS])


def _count_by_resident(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("resident_id").agg(F.count(F.lit(1)).alias(name))


def _earliest_education(education: DataFrame) -> DataFrame:
    first = edge_record(education.select("resident_id", "record_date", "education_record_id", "progress_percent",
                                         "education_level", "attendance_rate"),
                        "resident_id", ["record_date", "education_record_id"])
    return first.select("resident_id", F.col("progress_percent").alias("edu_earliest_progress"),
                        F.col("education_level").alias("edu_earliest_education_level"),
                        F.col("attendance_rate").alias("edu_earliest_attendance_rate"))


def progress_frame(t: Tables, variant: str = "deployed") -> DataFrame:
    """Training row per resident with education records; target ``mean_progress``.

    ``deployed`` matches the production model's 34 numeric + 16 categorical
    features; ``exploratory`` targets the latest progress and adds check-up,
    record-count, visit-rate and days-to-first-record features.
    """
    education = t.education_records
    base = _resident_base(t.residents, t.safehouses)
    target = (education.groupBy("resident_id").agg(F.avg("progress_percent").alias("mean_progress"))
              .filter(F.col("mean_progress").isNotNull()))
    frame = (base.join(target, "resident_id", "inner")
             .join(_earliest_education(education), "resident_id", "left")
             .join(_health_means(t.health_wellbeing_records), "resident_id", "left")
             .join(_count_by_resident(t.intervention_plans, "n_intervention_plans"), "resident_id", "left")
             .join(_count_by_resident(t.home_visitations, "n_home_visitations"), "resident_id", "left"))
    numeric = []
    for c in PROGRESS_NUMERIC:
        if c in SUBCATEGORY_FLAGS + FAMILY_FLAGS + ["is_pwd", "has_special_needs"]:
            numeric.append(as_flag(c).cast("double").alias(c))
        elif c in ("n_intervention_plans", "n_home_visitations"):
            numeric.append(F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c))
        else:
            numeric.append(F.col(c).cast("double").alias(c))
    cats = [clean_category(c).alias(c) for c in PROGRESS_CATEGORICAL]
    out = frame.select("resident_id", *numeric, *cats, F.col("mean_progress").cast("double").alias("mean_progress"))
    if variant == "exploratory":
        latest = edge_record(education.select("resident_id", "record_date", "education_record_id", "progress_percent"),
                             "resident_id", ["record_date", "education_record_id"], last=True)
        extra = education.groupBy("resident_id").agg(F.count(F.lit(1)).alias("edu_record_count"),
                                                      F.min("record_date").alias("_first_record"))
        out = (out.join(latest.select("resident_id", F.col("progress_percent").alias("latest_progress")),
                        "resident_id", "left")
               .join(extra, "resident_id", "left")
               .join(t.residents.select("resident_id", "date_of_admission"), "resident_id", "left")
               .withColumn("hw_mean_checkup_rate", (F.col("hw_rate_medical_checkup_done")
                                                    + F.col("hw_rate_dental_checkup_done")
                                                    + F.col("hw_rate_psychological_checkup_done")) / 3)
               .withColumn("visits_per_year", F.col("n_home_visitations")
                           / F.greatest(F.coalesce(F.col("length_stay_years"), F.lit(1.0)), F.lit(0.5)))
               .withColumn("days_to_first_record",
                           F.datediff("_first_record", "date_of_admission").cast("double"))
               .drop("_first_record", "date_of_admission"))
    return out


def resident_features(t: Tables, as_of: dt.date) -> DataFrame:
    """Scoring row per resident as of ``as_of``: events after ``as_of`` are ignored.

    Carries the progress model's features plus date-based ages and stay, and
    incident, session and visit counts and rates (0 without events).
    """
    cut = F.lit(as_of)
    base = _resident_base(t.residents, t.safehouses)
    education = t.education_records.filter(F.col("record_date") <= cut)
    health = t.health_wellbeing_records.filter(F.col("record_date") <= cut)
    visits = t.home_visitations.filter(F.col("visit_date") <= cut).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("n_home_visitations"),
        F.avg(as_flag("safety_concerns_noted")).alias("safety_concern_rate"),
        F.avg(as_flag("follow_up_needed")).alias("followup_needed_rate"))
    sessions = t.process_recordings.filter(F.col("session_date") <= cut).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("n_process_sessions"),
        F.avg(as_flag("concerns_flagged")).alias("concerns_flagged_rate"),
        F.avg(as_flag("referral_made")).alias("referral_made_rate"))
    incidents = t.incident_reports.filter(F.col("incident_date") <= cut).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.avg(F.lower(F.col("severity")).isin("high", "critical", "severe").cast("int")).alias("incident_high_rate"),
        F.avg(1 - as_flag("resolved")).alias("incident_unresolved_rate"))
    plans = _count_by_resident(t.intervention_plans.filter(
        F.coalesce(F.to_date("updated_at"), F.to_date("created_at")) <= cut), "n_intervention_plans")
    edu = education.groupBy("resident_id").agg(F.avg("attendance_rate").alias("edu_mean_attendance_rate"),
                                                F.count(F.lit(1)).alias("n_education_records"))
    frame = (base.join(_earliest_education(education), "resident_id", "left")
             .join(_health_means(health), "resident_id", "left")
             .join(visits, "resident_id", "left").join(sessions, "resident_id", "left")
             .join(incidents, "resident_id", "left").join(plans, "resident_id", "left")
             .join(edu, "resident_id", "left"))
    zero_filled = ["n_home_visitations", "safety_concern_rate", "followup_needed_rate", "n_process_sessions",
                   "concerns_flagged_rate", "referral_made_rate", "n_incidents", "incident_high_rate",
                   "incident_unresolved_rate", "n_intervention_plans", "n_education_records"]
    numeric = []
    for c in PROGRESS_NUMERIC:
        if c in SUBCATEGORY_FLAGS + FAMILY_FLAGS + ["is_pwd", "has_special_needs"]:
            numeric.append(as_flag(c).cast("double").alias(c))
        elif c in zero_filled:
            continue
        else:
            numeric.append(F.col(c).cast("double").alias(c))
    return frame.select(
        "resident_id", "safehouse_id", *numeric,
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in zero_filled],
        "occupancy_ratio", "edu_mean_attendance_rate",
        (F.datediff(cut, "date_of_birth") / 365.25).alias("age_years"),
        (F.datediff(F.least(F.coalesce(F.col("date_closed"), cut), cut), F.col("date_of_admission")) / 365.25)
        .alias("stay_years"),
        (F.datediff("date_of_admission", "date_of_birth") / 365.25).alias("age_at_admission_years"),
        *[clean_category(c).alias(c) for c in PROGRESS_CATEGORICAL],
    )


# ---------------------------------------------------------------- check-ins

def checkin_attendance_history(education: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per row of ``checkins``, the resident's mean attendance up to and including that day.

    Records are summed per resident and day first, so the window holds one row per day.
    """
    days = (unique_rows(education, "education_records").where("progress_percent is not null and record_date is not null")
            .groupBy("resident_id", "record_date").agg(F.sum("attendance_rate").alias("total"), F.count("attendance_rate").alias("n")))
    so_far = Window.partitionBy("resident_id").orderBy("record_date")
    means = days.select("resident_id", "record_date", F.try_divide(F.sum("total").over(so_far), F.sum("n").over(so_far)).alias("windowed_attendance_rate"))
    return checkins.join(means, ["resident_id", "record_date"]).select("education_record_id", "windowed_attendance_rate")


CHECKIN_ATTENDANCE_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (education_record_id) * FROM education_records
           WHERE progress_percent IS NOT NULL AND record_date IS NOT NULL AND resident_id IS NOT NULL)
SELECT education_record_id,
       avg(attendance_rate) OVER (PARTITION BY resident_id ORDER BY record_date RANGE UNBOUNDED PRECEDING) AS windowed_attendance_rate
FROM e QUALIFY lead(education_record_id) OVER (PARTITION BY resident_id ORDER BY record_date, education_record_id) IS NOT NULL
"""


def checkin_attendance_history_job(spark: SparkSession, root: str) -> DataFrame:
    education = Tables(spark, root).education_records
    return checkin_attendance_history(education, education_checkin_pairs(education))


def education_checkin_pairs(education: DataFrame) -> DataFrame:
    """Consecutive check-ins per resident; each row's target is the next check-in's progress.

    Check-ins are sorted into ranges that pass on their edges, so no resident's
    history has to fit in one task.
    """
    rows = unique_rows(education, "education_records").filter(
        F.col("record_date").isNotNull() & F.col("progress_percent").isNotNull()).select(
        "resident_id", "education_record_id", "record_date", "education_level", "progress_percent")
    placed = with_neighbours(rows, "resident_id", ["record_date", "education_record_id"], ["progress_percent"])
    return placed.where("following is not null").select(
        "resident_id", "education_record_id", "record_date", "education_level", F.col("progress_percent").alias("current_progress"),
        F.col("following.progress_percent").alias("next_progress"),
        (F.col("progress_percent") - F.col("previous.progress_percent")).alias("change"), F.col("pos").cast("int").alias("prior_checkins"))


HISTORY_SUMS = ["n_inc", "n_high", "n_unres", "n_visit", "n_safety", "n_follow", "n_sess", "n_concern", "n_ref",
                "n_plan"] + [f"hs_{c}" for c in HEALTH_SCORES] + [f"hc_{c}" for c in HEALTH_SCORES] + \
    [f"hk_{c}" for c in HEALTH_CHECKS] + [f"hkn_{c}" for c in HEALTH_CHECKS]


def checkin_history(anchors: DataFrame, t: Tables) -> DataFrame:
    """Point-in-time history per anchor (resident_id, record_date, education_record_id).

    Events of the resident dated on or before the anchor date count; plans
    count from the first midnight at or after their ``updated_at``. Each
    table is first reduced to one row per resident and day, then anchors and
    events are unioned and summed with a range frame ordered by day number, so
    same-day events are included and two anchors on one date see the same
    history (each event once).
    """
    zero = {c: F.lit(0.0) for c in HISTORY_SUMS}

    def shape(df: DataFrame, date_col: Column, sums: dict[str, Column]) -> DataFrame:
        agg = df.groupBy("resident_id", date_col.alias("d")).agg(*[v.alias(k) for k, v in sums.items()])
        return agg.select("resident_id", "d", F.lit(None).cast("bigint").alias("education_record_id"),
                          *[(F.col(c).cast("double") if c in sums else zero[c]).alias(c) for c in HISTORY_SUMS])

    one = F.lit(1)
    incidents = shape(t.incident_reports, F.col("incident_date"), {
        "n_inc": F.count(one), "n_high": F.sum(F.lower(F.col("severity")).isin("high", "critical", "severe")
                                               .cast("int")),
        "n_unres": F.sum(1 - as_flag("resolved"))})
    visits = shape(t.home_visitations, F.col("visit_date"), {
        "n_visit": F.count(one), "n_safety": F.sum(as_flag("safety_concerns_noted")),
        "n_follow": F.sum(as_flag("follow_up_needed"))})
    sessions = shape(t.process_recordings, F.col("session_date"), {
        "n_sess": F.count(one), "n_concern": F.sum(as_flag("concerns_flagged")),
        "n_ref": F.sum(as_flag("referral_made"))})
    upd = F.col("updated_at")
    plan_day = F.when(upd == F.date_trunc("day", upd).cast("timestamp_ntz"), F.to_date(upd)) \
        .otherwise(F.date_add(F.to_date(upd), 1))
    plans = shape(t.intervention_plans.filter(upd.isNotNull()), plan_day, {"n_plan": F.count(one)})
    health_sums = {}
    for c in HEALTH_SCORES:
        health_sums[f"hs_{c}"] = F.sum(c)
        health_sums[f"hc_{c}"] = F.count(c)
    for c in HEALTH_CHECKS:
        health_sums[f"hk_{c}"] = F.sum(F.col(c).cast("int"))
        health_sums[f"hkn_{c}"] = F.count(c)
    health = shape(t.health_wellbeing_records, F.col("record_date"), health_sums)
    anchor_days = anchors.select("resident_id", F.col("record_date").alias("d")).distinct().select(
        "resident_id", "d", F.lit(None).cast("bigint").alias("education_record_id"),
        *[zero[c].alias(c) for c in HISTORY_SUMS])
    events = anchor_days.unionByName(incidents).unionByName(visits).unionByName(sessions).unionByName(plans) \
        .unionByName(health).filter(F.col("d").isNotNull())
    # One row per resident and day: a window partition holds at most one row per calendar day.
    daily = events.groupBy("resident_id", "d").agg(*[F.sum(c).alias(c) for c in HISTORY_SUMS])
    day = F.unix_date("d")
    upto = Window.partitionBy("resident_id").orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    last90 = Window.partitionBy("resident_id").orderBy(day).rangeBetween(-90, 0)
    cum = daily.select("resident_id", "d", *[F.sum(c).over(upto).alias(c) for c in HISTORY_SUMS],
                       F.sum("n_inc").over(last90).alias("incidents_90d"))
    acc = anchors.select("resident_id", F.col("record_date").alias("d"), "education_record_id") \
        .join(cum, ["resident_id", "d"], "inner")

    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return acc.select(
        "education_record_id",
        F.col("n_inc").alias("n_incidents"), rate("n_high", "n_inc").alias("incident_high_rate"),
        rate("n_unres", "n_inc").alias("incident_unresolved_rate"), "incidents_90d",
        F.col("n_visit").alias("n_home_visitations"), rate("n_safety", "n_visit").alias("safety_concern_rate"),
        rate("n_follow", "n_visit").alias("followup_needed_rate"),
        F.col("n_sess").alias("n_process_sessions"), rate("n_concern", "n_sess").alias("concerns_flagged_rate"),
        rate("n_ref", "n_sess").alias("referral_made_rate"),
        F.col("n_plan").alias("n_intervention_plans"),
        *[F.when(F.col(f"hc_{c}") > 0, F.col(f"hs_{c}") / F.col(f"hc_{c}")).alias(f"hw_mean_{c}")
          for c in HEALTH_SCORES],
        *[F.when(F.col(f"hkn_{c}") > 0, F.col(f"hk_{c}") / F.col(f"hkn_{c}")).alias(f"hw_rate_{c}")
          for c in HEALTH_CHECKS],
    )


CHECKIN_HISTORY_COLUMNS = ["education_record_id", "n_incidents", "incident_high_rate", "incident_unresolved_rate",
                           "incidents_90d", "n_home_visitations", "safety_concern_rate", "followup_needed_rate",
                           "n_process_sessions", "concerns_flagged_rate", "referral_made_rate",
                           "n_intervention_plans", "hw_mean_general_health_score"]


def checkin_history_features(t: Tables) -> DataFrame:
    pairs = education_checkin_pairs(t.education_records)
    return checkin_history(pairs.select("resident_id", "record_date", "education_record_id"), t) \
        .select(*CHECKIN_HISTORY_COLUMNS)


def trajectory_frame(t: Tables, variant: str = "deployed", anchors: DataFrame | None = None) -> DataFrame:
    """Training row per check-in: pair, history, resident and safehouse context.

    ``deployed`` gives the 23 numeric + 9 categorical production features and
    the ``next_progress`` target. ``exploratory`` adds 90-day incidents,
    momentum, attendance and season, and drops the mutable case statuses.
    ``anchors`` (resident_id, record_date, education_record_id,
    current_progress, education_level[, next_progress]) replaces the pairs,
    e.g. each resident's latest check-in for scoring.
    """
    pairs = education_checkin_pairs(t.education_records) if anchors is None else anchors
    if "next_progress" not in pairs.columns:
        pairs = pairs.withColumn("next_progress", F.lit(None).cast("double"))
    history = checkin_history(pairs.select("resident_id", "record_date", "education_record_id"), t)
    base = _resident_base(t.residents, t.safehouses).select(
        "resident_id", "date_of_admission", "present_age_years", "age_upon_admission_years",
        as_flag("has_special_needs").cast("double").alias("has_special_needs"),
        as_flag("family_parent_pwd").cast("double").alias("family_parent_pwd"),
        "case_status", "case_category", "initial_risk_level", "current_risk_level", "referral_source",
        "reintegration_status", "region", "province", "occupancy_ratio")
    frame = (pairs.join(history, "education_record_id", "left").join(base, "resident_id", "left")
             .withColumn("days_since_admission",
                         floor_zero(F.datediff("record_date", "date_of_admission")).cast("double"))
             .withColumn("edu_education_level", F.col("education_level")))
    numeric = [F.col(c).cast("double").alias(c) for c in TRAJECTORY_NUMERIC]
    cats = [clean_category(c).alias(c) for c in TRAJECTORY_CATEGORICAL]
    keys = ["education_record_id", "resident_id", "record_date"]
    if variant == "exploratory":
        frame = frame.join(checkin_attendance_history(t.education_records, pairs), "education_record_id", "left")
        extra = [F.col("incidents_90d").cast("double").alias("incidents_90d"), "windowed_attendance_rate",
                 F.coalesce(F.col("change"), F.lit(0.0)).alias("momentum") if "change" in frame.columns
                 else F.lit(0.0).alias("momentum"),
                 F.sin(2 * math.pi * F.month("record_date") / 12).alias("season_sin"),
                 F.cos(2 * math.pi * F.month("record_date") / 12).alias("season_cos")]
        cats = [clean_category(c).alias(c) for c in TRAJECTORY_CATEGORICAL
                if c not in ("case_status", "reintegration_status", "current_risk_level", "initial_risk_level")]
        return frame.select(*keys, *numeric, *extra, *cats, "next_progress")
    return frame.select(*keys, *numeric, *cats, "next_progress")


# ---------------------------------------------------------------- posts

def post_calendar(created_at: str = "created_at") -> list[Column]:
    ts = F.col(created_at)
    m = F.month(ts)
    return [F.coalesce(F.hour(ts), F.lit(0)).cast("int").alias("post_hour"),
            F.coalesce(F.date_format(ts, "EEEE"), F.lit("Unknown")).alias("post_dow"),
            F.sin(2 * math.pi * m / 12).alias("month_sin"),
            F.cos(2 * math.pi * m / 12).alias("month_cos")]


def post_calendar_features(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", *post_calendar())


def engagement_frame(posts: DataFrame) -> DataFrame:
    """Pre-publication features and the engagement-rate target, one row per post."""
    p = unique_rows(posts, "social_media_posts").filter(F.col("engagement_rate").isNotNull())
    # Hour and weekday come from created_at; the stored post_hour is not trusted.
    p = p.drop("post_hour").select("*", *post_calendar())
    return p.select(
        "post_id",
        F.col("caption_length").cast("double").alias("caption_length"),
        F.col("num_hashtags").cast("double").alias("num_hashtags"),
        F.col("follower_count_at_post").cast("double").alias("follower_count_at_post"),
        F.greatest(F.coalesce(F.col("boost_budget_php").cast("double"), F.lit(0.0)), F.lit(0.0))
        .alias("boost_budget_php"),
        "post_hour",
        as_flag("has_call_to_action").alias("has_call_to_action"),
        as_flag("is_boosted").alias("is_boosted"),
        *[clean_category(c).alias(c) for c in POST_CATEGORICAL],
        "engagement_rate",
    )


def referral_frame(posts: DataFrame, donations: DataFrame) -> DataFrame:
    """Engagement features plus post-publication counts and referred-gift figures."""
    from caseflow.plans.reports import post_attribution
    base = engagement_frame(posts.filter(F.col("donation_referrals").isNotNull()).withColumn(
        "engagement_rate", F.coalesce(F.col("engagement_rate"), F.lit(0.0))))
    extra = unique_rows(posts, "social_media_posts").select(
        "post_id", *[F.col(c).cast("double").alias(c) for c in REFERRAL_EXTRA],
        F.col("donation_referrals").cast("double").alias("donation_referrals"))
    attribution = post_attribution(posts, donations).select(
        "post_id", F.col("referred_gifts").cast("double").alias("referred_gifts"),
        F.col("referred_value").cast("double").alias("referred_value"),
        F.col("has_referred_gift").cast("int").alias("has_referred_gift"))
    return base.join(extra, "post_id").join(attribution, "post_id", "left")


def causal_frame(posts: DataFrame) -> DataFrame:
    """Boost study frame: one row per post with known treatment; NULL numbers get the column median."""
    p = unique_rows(posts, "social_media_posts").filter(F.col("is_boosted").isNotNull())
    p = p.drop("post_hour").select("*", *post_calendar())
    raw = p.select(
        "post_id", F.col("is_boosted").cast("int").alias("is_boosted"),
        (F.coalesce(F.col("donation_referrals"), F.lit(0)) > 0).cast("int").alias("has_referred_gift"),
        F.col("caption_length").cast("double").alias("caption_length"),
        F.col("num_hashtags").cast("double").alias("num_hashtags"),
        F.col("follower_count_at_post").cast("double").alias("follower_count_at_post"),
        F.col("post_hour").cast("double").alias("post_hour"),
        as_flag("has_call_to_action").cast("double").alias("has_call_to_action"),
        F.coalesce(F.col("boost_budget_php").cast("double"), F.lit(0.0)).alias("boost_budget_php"),
        *[clean_category(c, "None" if c == "call_to_action_type" else "Unknown").alias(c)
          for c in CAUSAL_CATEGORICAL])
    return fill_with_medians(raw, CAUSAL_NUMERIC)


def column_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the exact median of each column (NULLs ignored)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(F.explode(pairs).alias("_p")).select("_p.k", "_p.v")
    med = exact_quantiles(long, ["k"], "v", [0.5])
    return med.agg(*[F.max(F.when(F.col("k") == c, F.col("q_0"))).alias(f"_med_{c}") for c in columns])


def fill_with_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    meds = column_medians(df, columns)
    # ``meds`` is a one-row global aggregate.
    out = df.crossJoin(meds)
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(0.0)))
    return out.drop(*[f"_med_{c}" for c in columns])


# ---------------------------------------------------------------- jobs

def donor_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return donor_features(t.supporters, t.donations, t.donation_allocations, AS_OF)


def donor_training_frame_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return donor_training_frame(t.supporters, t.donations, t.donation_allocations, SNAPSHOT)


def gift_variability_job(spark: SparkSession, root: str) -> DataFrame:
    return gift_variability(Tables(spark, root).donations)


def clean_giving_features_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_giving_features(donor_training_frame_job(spark, root))


def collapse_rare_programs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collapse_rare_programs(t.donations, t.donation_allocations)


def parse_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_durations(Tables(spark, root).residents)


def resident_features_job(spark: SparkSession, root: str) -> DataFrame:
    return resident_features(Tables(spark, root), AS_OF)


def progress_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return progress_frame(Tables(spark, root), "deployed")


def education_checkin_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return education_checkin_pairs(Tables(spark, root).education_records)


def checkin_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    return checkin_history_features(Tables(spark, root))


def trajectory_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return trajectory_frame(Tables(spark, root), "deployed")


def post_calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    return post_calendar_features(Tables(spark, root).social_media_posts)


def engagement_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_frame(Tables(spark, root).social_media_posts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRIM_SQL = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"


def _clean_sql(c: str, blank: str = "Unknown") -> str:
    t = _TRIM_SQL.format(c)
    return f"CASE WHEN {t} IS NULL OR {t} = '' OR lower({t}) = 'nan' THEN '{blank}' ELSE {t} END"


_TOP_PROGRAM_CTE = """
tp AS (SELECT supporter_id, program_area AS top_program_interest FROM (
  SELECT *, row_number() OVER (PARTITION BY supporter_id ORDER BY n DESC, program_area) AS rn FROM (
    SELECT d.supporter_id, a.program_area, count(*) AS n
    FROM donation_allocations a JOIN {gifts} d USING (donation_id)
    WHERE d.supporter_id IS NOT NULL AND a.program_area IS NOT NULL AND rtrim(a.program_area) <> ''
    GROUP BY 1, 2)) WHERE rn = 1)"""

_GIFT_STATS_CTE = """
gs AS (SELECT supporter_id, count(*) AS gifts, avg(amount) AS avg_amount,
              sum(coalesce(estimated_value, 0)) AS total_value, count(referral_post_id) AS referrals,
              max(CAST(is_recurring AS INTEGER)) AS recurring, max(donation_date) AS latest,
              min(donation_date) AS earliest
       FROM {gifts} WHERE supporter_id IS NOT NULL GROUP BY 1)"""


def _tenure_sql(day: str) -> str:
    return (f"coalesce(greatest(date_diff('day', coalesce(CAST(s.created_at AS DATE), s.first_donation_date, "
            f"gs.earliest), DATE '{day}'), 0), 0)")


DONOR_FEATURES_SQL = "WITH" + _GIFT_STATS_CTE.format(gifts="donations") + "," + \
    _TOP_PROGRAM_CTE.format(gifts="donations") + f"""
SELECT s.supporter_id, CAST(coalesce(gs.gifts, 0) AS INTEGER) AS frequency,
       CAST(gs.avg_amount AS DOUBLE) AS avg_monetary_value,
       CAST(coalesce(gs.referrals, 0) AS INTEGER) AS social_referral_count,
       CAST(coalesce(gs.recurring, 0) AS INTEGER) AS is_recurring_donor, tp.top_program_interest,
       CAST(CASE WHEN gs.latest IS NOT NULL THEN greatest(date_diff('day', gs.latest, DATE '2026-01-01'), 0) END
            AS INTEGER) AS recency_days,
       CAST({_tenure_sql('2026-01-01')} AS INTEGER) AS donor_tenure_days,
       s.supporter_type, s.relationship_type, s.region, s.acquisition_channel, s.status
FROM supporters s LEFT JOIN gs USING (supporter_id) LEFT JOIN tp USING (supporter_id)
"""

DONOR_TRAINING_FRAME_SQL = "WITH past AS (SELECT * FROM donations WHERE donation_date <= DATE '2025-08-01')," + \
    _GIFT_STATS_CTE.format(gifts="past") + "," + _TOP_PROGRAM_CTE.format(gifts="past") + f"""
SELECT s.supporter_id, CAST(coalesce(gs.gifts, 0) AS DOUBLE) AS frequency,
       CAST(coalesce(gs.total_value, 0) AS DOUBLE) AS total_monetary_value,
       CASE WHEN gs.gifts > 0 THEN CAST(gs.total_value AS DOUBLE) / gs.gifts END AS avg_monetary_value,
       CAST(date_diff('day', gs.latest, DATE '2025-08-01') AS DOUBLE) AS recency_days,
       CASE WHEN gs.latest >= DATE '2025-08-01' - INTERVAL 365 DAY THEN 1 ELSE 0 END AS is_retained,
       CAST(coalesce(gs.referrals, 0) AS DOUBLE) AS social_referral_count,
       CAST(coalesce(gs.recurring, 0) AS INTEGER) AS is_recurring_donor, tp.top_program_interest,
       CAST({_tenure_sql('2025-08-01')} AS DOUBLE) AS donor_tenure_days,
       s.supporter_type, s.relationship_type, s.region, s.acquisition_channel, s.status
FROM supporters s LEFT JOIN gs USING (supporter_id) LEFT JOIN tp USING (supporter_id)
"""

GIFT_VARIABILITY_SQL = """
SELECT supporter_id, count(*) AS gifts,
       CASE WHEN count(estimated_value) >= 2 AND avg(CAST(estimated_value AS DOUBLE)) <> 0
            THEN stddev_samp(CAST(estimated_value AS DOUBLE)) / avg(CAST(estimated_value AS DOUBLE)) ELSE 0.0 END
         AS value_cv,
       count(DISTINCT donation_type) AS gift_types
FROM donations WHERE supporter_id IS NOT NULL GROUP BY 1
"""

CLEAN_GIVING_FEATURES_SQL = "WITH f AS (" + DONOR_TRAINING_FRAME_SQL + f""")
SELECT supporter_id, coalesce(recency_days, (SELECT coalesce(max(recency_days), 0.0) FROM f)) AS recency_days,
       frequency, coalesce(social_referral_count, 0.0) AS social_referral_count, is_recurring_donor,
       coalesce(donor_tenure_days, 0.0) AS donor_tenure_days,
       {', '.join(_clean_sql(c) + ' AS ' + c for c in GIVING_CATEGORICAL)}, total_monetary_value
FROM f
"""

COLLAPSE_RARE_PROGRAMS_SQL = "WITH" + _TOP_PROGRAM_CTE.format(gifts="donations") + """,
c AS (SELECT top_program_interest, count(*) AS n FROM tp GROUP BY 1)
SELECT tp.supporter_id, CASE WHEN c.n < 5 THEN 'Other' ELSE tp.top_program_interest END AS top_program_interest
FROM tp JOIN c USING (top_program_interest)
"""


def _duration_sql(c: str) -> str:
    t = _TRIM_SQL.format(c)
    ym = r"^(\d+)\s*[Yy]ears?\s*(\d+)\s*[Mm]onths?"
    y = r"^(\d+)\s*[Yy]ears?"
    return (f"CASE WHEN regexp_matches({t}, '{ym}') THEN CAST(regexp_extract({t}, '{ym}', 1) AS DOUBLE) + "
            f"CAST(regexp_extract({t}, '{ym}', 2) AS DOUBLE) / 12.0 "
            f"WHEN regexp_matches({t}, '{y}') THEN CAST(regexp_extract({t}, '{y}', 1) AS DOUBLE) END")


PARSE_DURATIONS_SQL = f"""
SELECT resident_id, {_duration_sql('age_upon_admission')} AS age_upon_admission_years,
       {_duration_sql('present_age')} AS present_age_years, {_duration_sql('length_of_stay')} AS length_of_stay_years
FROM residents
"""

_PAIRS_CTE = """
e AS (SELECT DISTINCT ON (education_record_id) * FROM education_records),
pairs AS (SELECT * FROM (
  SELECT resident_id, education_record_id, record_date, education_level, progress_percent AS current_progress,
         lead(progress_percent) OVER w AS next_progress, progress_percent - lag(progress_percent) OVER w AS change,
         CAST(row_number() OVER w - 1 AS INTEGER) AS prior_checkins
  FROM e WHERE record_date IS NOT NULL AND progress_percent IS NOT NULL
  WINDOW w AS (PARTITION BY resident_id ORDER BY record_date, education_record_id))
  WHERE next_progress IS NOT NULL)"""

EDUCATION_CHECKIN_PAIRS_SQL = "WITH" + _PAIRS_CTE + "\nSELECT * FROM pairs"

CHECKIN_HISTORY_FEATURES_SQL = "WITH" + _PAIRS_CTE + """,
inc AS (SELECT p.education_record_id, count(*) AS n,
               avg(CASE WHEN lower(i.severity) IN ('high', 'critical', 'severe') THEN 1.0 ELSE 0.0 END) AS hr,
               avg(CASE WHEN coalesce(i.resolved, false) THEN 0.0 ELSE 1.0 END) AS ur,
               count(*) FILTER (WHERE date_diff('day', i.incident_date, p.record_date) <= 90) AS n90
        FROM pairs p JOIN incident_reports i ON i.resident_id = p.resident_id AND i.incident_date <= p.record_date
        GROUP BY 1),
vis AS (SELECT p.education_record_id, count(*) AS n,
               avg(CASE WHEN coalesce(v.safety_concerns_noted, false) THEN 1.0 ELSE 0.0 END) AS sr,
               avg(CASE WHEN coalesce(v.follow_up_needed, false) THEN 1.0 ELSE 0.0 END) AS fr
        FROM pairs p JOIN home_visitations v ON v.resident_id = p.resident_id AND v.visit_date <= p.record_date
        GROUP BY 1),
ses AS (SELECT p.education_record_id, count(*) AS n,
               avg(CASE WHEN coalesce(s.concerns_flagged, false) THEN 1.0 ELSE 0.0 END) AS cr,
               avg(CASE WHEN coalesce(s.referral_made, false) THEN 1.0 ELSE 0.0 END) AS rr
        FROM pairs p JOIN process_recordings s ON s.resident_id = p.resident_id AND s.session_date <= p.record_date
        GROUP BY 1),
pl AS (SELECT p.education_record_id, count(*) AS n
       FROM pairs p JOIN intervention_plans x ON x.resident_id = p.resident_id
        AND x.updated_at <= CAST(p.record_date AS TIMESTAMP) GROUP BY 1),
hw AS (SELECT p.education_record_id, avg(h.general_health_score) AS g
       FROM pairs p JOIN health_wellbeing_records h ON h.resident_id = p.resident_id AND h.record_date <= p.record_date
       GROUP BY 1)
SELECT p.education_record_id, CAST(coalesce(inc.n, 0) AS DOUBLE) AS n_incidents,
       coalesce(inc.hr, 0.0) AS incident_high_rate, coalesce(inc.ur, 0.0) AS incident_unresolved_rate,
       CAST(coalesce(inc.n90, 0) AS DOUBLE) AS incidents_90d, CAST(coalesce(vis.n, 0) AS DOUBLE) AS n_home_visitations,
       coalesce(vis.sr, 0.0) AS safety_concern_rate, coalesce(vis.fr, 0.0) AS followup_needed_rate,
       CAST(coalesce(ses.n, 0) AS DOUBLE) AS n_process_sessions, coalesce(ses.cr, 0.0) AS concerns_flagged_rate,
       coalesce(ses.rr, 0.0) AS referral_made_rate, CAST(coalesce(pl.n, 0) AS DOUBLE) AS n_intervention_plans,
       hw.g AS hw_mean_general_health_score
FROM pairs p LEFT JOIN inc USING (education_record_id) LEFT JOIN vis USING (education_record_id)
LEFT JOIN ses USING (education_record_id) LEFT JOIN pl USING (education_record_id)
LEFT JOIN hw USING (education_record_id)
"""

POST_CALENDAR_FEATURES_SQL = """
SELECT post_id, CAST(coalesce(hour(created_at), 0) AS INTEGER) AS post_hour,
       coalesce(dayname(created_at), 'Unknown') AS post_dow,
       sin(2 * pi() * month(created_at) / 12) AS month_sin, cos(2 * pi() * month(created_at) / 12) AS month_cos
FROM social_media_posts
"""

ENGAGEMENT_FRAME_SQL = f"""
SELECT post_id, CAST(caption_length AS DOUBLE) AS caption_length, CAST(num_hashtags AS DOUBLE) AS num_hashtags,
       CAST(follower_count_at_post AS DOUBLE) AS follower_count_at_post,
       greatest(coalesce(CAST(boost_budget_php AS DOUBLE), 0.0), 0.0) AS boost_budget_php,
       CAST(coalesce(hour(created_at), 0) AS INTEGER) AS post_hour,
       coalesce(CAST(has_call_to_action AS INTEGER), 0) AS has_call_to_action,
       coalesce(CAST(is_boosted AS INTEGER), 0) AS is_boosted,
       {', '.join(_clean_sql(c) + ' AS ' + c for c in POST_CATEGORICAL if c != 'post_dow')},
       {_clean_sql("coalesce(dayname(created_at), 'Unknown')")} AS post_dow, engagement_rate
FROM (SELECT DISTINCT ON (post_id) * FROM social_media_posts) WHERE engagement_rate IS NOT NULL
"""


# ---------------------------------------------------------------- frame checks

def check_feature_frame(name: str, frame: DataFrame, features: list[str], target: str,
                        base: DataFrame | None = None) -> DataFrame:
    """Violations of a training frame: absent columns, NULLs left, target used as a feature, row count drift.

    One row per (check, column) with the number of violations (0 means the check passes).
    """
    present = [c for c in features if c in frame.columns]
    nulls = frame.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(present)])
    rows = [F.struct(F.lit("remaining_nulls").alias("check"), F.lit(c).alias("column"),
                     F.col(f"n_{i}").cast("bigint").alias("violations")) for i, c in enumerate(present)]
    rows += [F.struct(F.lit("absent_column").alias("check"), F.lit(c).alias("column"),
                      F.lit(1).cast("bigint").alias("violations")) for c in features if c not in frame.columns]
    rows.append(F.struct(F.lit("target_is_feature").alias("check"), F.lit(target).alias("column"),
                         F.lit(int(target in features)).cast("bigint").alias("violations")))
    out = nulls
    if base is not None:
        out = out.crossJoin(base.agg(F.count(F.lit(1)).alias("_base")))
        rows.append(F.struct(F.lit("row_count_changed").alias("check"), F.lit("*").alias("column"),
                             F.abs(F.col("_rows") - F.col("_base")).cast("bigint").alias("violations")))
    return out.select(F.explode(F.array(*rows)).alias("r")).select(F.lit(name).alias("frame"), "r.*")


def feature_frame_checks(t: Tables) -> DataFrame:
    """Checks of the giving, engagement, progress and trajectory frames after cleaning.

    Only columns the frame itself fills are checked for NULLs; numeric gaps
    left for the model's median imputation are expected.
    """
    giving = clean_giving_features(donor_training_frame(t.supporters, t.donations, t.donation_allocations,
                                                        SNAPSHOT))
    checks = [
        check_feature_frame("giving", giving, GIVING_NUMERIC + GIVING_CATEGORICAL, "total_monetary_value",
                            base=t.supporters),
        check_feature_frame("engagement", engagement_frame(t.social_media_posts),
                            ["boost_budget_php", "post_hour", "has_call_to_action", "is_boosted"] + POST_CATEGORICAL,
                            "engagement_rate"),
        check_feature_frame("progress", progress_frame(t, "deployed"), PROGRESS_CATEGORICAL, "mean_progress"),
        check_feature_frame("trajectory", trajectory_frame(t, "deployed"), TRAJECTORY_CATEGORICAL, "next_progress",
                            base=education_checkin_pairs(t.education_records)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def feature_frame_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_frame_checks(Tables(spark, root))
