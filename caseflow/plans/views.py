"""Directory, log and list views over residents, supporters and gifts.

Views are projections with small dimension lookups. Joins to ``safehouses``
(a fixed list of houses) are left to adaptive execution, which broadcasts it
after measuring its size. Top-k lists take their k rows before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import (empty_if_null, first_upper_rest_lower, humanize, is_ws_blank, title_words,
                                     ws_nonblank_or_null, ws_trim)
from caseflow.operators.edge import first_allocation
from caseflow.operators.ranking import rank_within
from caseflow.sources.tables import Tables

#: Resident sub-category flags and their display labels, in display order.
SUBCATEGORY_LABELS = (
    ("sub_cat_orphaned", "Orphaned"),
    ("sub_cat_trafficked", "Trafficked"),
    ("sub_cat_child_labor", "Child Labor"),
    ("sub_cat_physical_abuse", "Physical Abuse"),
    ("sub_cat_sexual_abuse", "Sexual Abuse"),
    ("sub_cat_osaec", "OSAEC"),
    ("sub_cat_cicl", "CICL"),
    ("sub_cat_at_risk", "At Risk"),
    ("sub_cat_street_child", "Street Child"),
    ("sub_cat_child_with_hiv", "Child with HIV"),
)

#: Stored supporter type codes and their display labels.
SUPPORTER_TYPE_LABELS = {
    "MonetaryDonor": "Monetary Donor",
    "InKindDonor": "In-Kind Donor",
    "SocialMediaAdvocate": "Social Media Advocate",
    "PartnerOrganization": "Corporate Partner",
    "Volunteer": "Volunteer",
    "SkillsContributor": "Skills Contributor",
}

#: Gift type codes and their ledger labels; anything else is monetary.
CONTRIBUTION_TYPES = {
    "Monetary": "Monetary",
    "InKind": "In-Kind",
    "Time": "Time / Volunteer",
    "Skills": "Skills",
    "SocialMedia": "Social Media",
}


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


# ---------------------------------------------------------------- residents

def resident_status(residents: DataFrame) -> DataFrame:
    code = F.coalesce(F.when(F.trim("internal_code") != "", F.trim("internal_code")),
                      F.when(F.trim("case_control_no") != "", F.trim("case_control_no")),
                      F.col("resident_id").cast("string"))
    risk = F.trim(F.coalesce(F.when(F.trim("current_risk_level") != "", F.col("current_risk_level")),
                             F.when(F.trim("initial_risk_level") != "", F.col("initial_risk_level")),
                             F.lit("Low")))
    return residents.select(
        "resident_id",
        F.when(F.col("date_closed").isNull(), "Active").otherwise("Closed").alias("status"),
        empty_if_null("case_status").alias("case_status"),
        code.alias("resident_code"),
        first_upper_rest_lower(risk).alias("risk_level"),
    ).orderBy("resident_id")


RESIDENT_STATUS_SQL = """
SELECT resident_id, CASE WHEN date_closed IS NULL THEN 'Active' ELSE 'Closed' END AS status,
       coalesce(case_status, '') AS case_status,
       coalesce(nullif(trim(internal_code), ''), nullif(trim(case_control_no), ''), CAST(resident_id AS VARCHAR)) AS resident_code,
       upper(substr(r, 1, 1)) || lower(substr(r, 2)) AS risk_level
FROM (SELECT *, trim(coalesce(nullif(trim(current_risk_level), ''), nullif(trim(initial_risk_level), ''), 'Low')) AS r
      FROM residents)
"""


def resident_directory(residents: DataFrame, safehouses: DataFrame) -> DataFrame:
    return (
        residents.join(safehouses.select("safehouse_id", F.col("name").alias("safehouse_name")),
                       "safehouse_id", "left")
        .select(
            "resident_id",
            F.coalesce("case_status", F.lit("Active")).alias("status"),
            F.coalesce(F.col("internal_code"),
                       F.concat(F.lit("RES-"), F.col("resident_id").cast("string"))).alias("resident_code"),
            F.coalesce("current_risk_level", "initial_risk_level", F.lit("Low")).alias("risk_level"),
            empty_if_null("case_category").alias("case_category"),
            empty_if_null("safehouse_name").alias("safehouse_name"),
            F.col("date_of_admission").alias("admission_date"),
        )
        .orderBy(F.col("resident_id").desc())
    )


RESIDENT_DIRECTORY_SQL = """
SELECT r.resident_id, coalesce(r.case_status, 'Active') AS status,
       coalesce(r.internal_code, 'RES-' || r.resident_id) AS resident_code,
       coalesce(r.current_risk_level, r.initial_risk_level, 'Low') AS risk_level,
       coalesce(r.case_category, '') AS case_category, coalesce(s.name, '') AS safehouse_name,
       r.date_of_admission AS admission_date
FROM residents r LEFT JOIN safehouses s USING (safehouse_id)
"""


def subcategory_labels_column() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(label)) for flag, label in SUBCATEGORY_LABELS]))


def labels_to_flags(labels: Column) -> list[Column]:
    """One boolean per sub-category: any label, trimmed and case-folded, equals it."""
    folded = F.transform(labels, lambda x: F.lower(ws_trim(x)))
    return [F.array_contains(folded, label.lower()).alias(flag) for flag, label in SUBCATEGORY_LABELS]


def subcategory_labels(residents: DataFrame) -> DataFrame:
    """Flags to the ordered label list, and a check that the list converts back to the flags."""
    with_labels = residents.select("resident_id", *[f for f, _ in SUBCATEGORY_LABELS],
                                   subcategory_labels_column().alias("labels"))
    back = labels_to_flags(F.col("labels"))
    same = F.lit(True)
    for (flag, _), b in zip(SUBCATEGORY_LABELS, back):
        same = same & (F.coalesce(F.col(flag), F.lit(False)) == b)
    return with_labels.select("resident_id", "labels", F.size("labels").cast("int").alias("label_count"),
                              same.alias("round_trip_ok"))


def caseload_profiles(residents: DataFrame, safehouses: DataFrame) -> DataFrame:
    """Full case profile per resident (restricted notes are never selected)."""
    risk = F.coalesce(F.col("current_risk_level"), F.col("initial_risk_level"))
    a = empty_if_null(ws_trim("initial_case_assessment"))
    t = empty_if_null(ws_trim("reintegration_type"))
    status = ws_trim("case_status")
    return (
        residents.join(safehouses.select("safehouse_id", F.col("name").alias("house")), "safehouse_id", "left")
        .select(
            "resident_id",
            F.coalesce(ws_nonblank_or_null("internal_code"), ws_nonblank_or_null("case_control_no"),
                       F.col("resident_id").cast("string")).alias("resident_code"),
            subcategory_labels_column().alias("labels"),
            F.when(is_ws_blank(risk), F.lit("Low")).otherwise(first_upper_rest_lower(ws_trim(risk)))
            .alias("risk_level"),
            (F.coalesce("is_pwd", F.lit(False)) | F.coalesce("has_special_needs", F.lit(False)))
            .alias("has_disability"),
            F.coalesce(F.when(F.col("is_pwd"), ws_nonblank_or_null("pwd_type")),
                       F.when(F.col("has_special_needs"), ws_nonblank_or_null("special_needs_diagnosis")),
                       F.lit("")).alias("disability_type"),
            F.when(t == "", a)
            .when(a == "", F.concat(F.lit("Reintegration type: "), t))
            .otherwise(F.concat(a, F.lit("\n\nReintegration type: "), t)).alias("reintegration_plan"),
            F.when(is_ws_blank("case_status") | (status == "Active"), F.lit("Active Care"))
            .when(status.isin("Closed", "Transferred"), status)
            .otherwise(title_words(status)).alias("display_status"),
            empty_if_null(ws_trim("house")).alias("safehouse_name"),
        )
    )


def cases_needing_attention(residents: DataFrame, n: int = 8) -> DataFrame:
    status = F.coalesce(F.col("case_status"), F.lit("Active"))
    risk = F.coalesce("current_risk_level", "initial_risk_level", F.lit("Low"))
    case_status = empty_if_null("case_status")
    return (
        residents.select("resident_id", status.alias("status"), risk.alias("risk_level"),
                         case_status.alias("case_status"))
        .filter((F.col("status") == "Active")
                & (F.col("risk_level").isin("High", "Critical") | (F.col("case_status") == "Assessment")))
        .orderBy(F.col("resident_id").desc())
        .limit(n)
    )


CASES_NEEDING_ATTENTION_SQL = """
SELECT * FROM (
  SELECT resident_id, coalesce(case_status, 'Active') AS status,
         coalesce(current_risk_level, initial_risk_level, 'Low') AS risk_level,
         coalesce(case_status, '') AS case_status FROM residents)
WHERE status = 'Active' AND (risk_level IN ('High', 'Critical') OR case_status = 'Assessment')
ORDER BY resident_id DESC LIMIT 8
"""


def conference_schedule(plans: DataFrame, as_of: dt.date) -> DataFrame:
    dated = plans.filter(F.col("case_conference_date").isNotNull()).select(
        "plan_id", "resident_id", "case_conference_date")
    ranked = rank_within(dated, "resident_id", [F.col("case_conference_date").desc(), F.col("plan_id").desc()])
    return ranked.select("plan_id", "resident_id", "case_conference_date",
                         (F.col("case_conference_date") > F.lit(as_of)).alias("upcoming"),
                         (F.col("pos") + 1).cast("int").alias("rank_in_resident"))


CONFERENCE_SCHEDULE_SQL = """
SELECT plan_id, resident_id, case_conference_date, case_conference_date > DATE '2026-01-01' AS upcoming,
       CAST(row_number() OVER (PARTITION BY resident_id ORDER BY case_conference_date DESC, plan_id DESC) AS INTEGER)
         AS rank_in_resident
FROM intervention_plans WHERE case_conference_date IS NOT NULL
"""


def session_log(sessions: DataFrame, resident_id: int | None = None) -> DataFrame:
    df = sessions if resident_id is None else sessions.filter(F.col("resident_id") == resident_id)
    folded = F.when(F.lower(F.rtrim("session_type")) == "group", "group").otherwise("individual")
    return df.select(
        "recording_id", "resident_id", "session_date",
        empty_if_null("social_worker").alias("social_worker"),
        folded.alias("session_type"),
        F.coalesce("session_duration_minutes", F.lit(0)).alias("session_duration_minutes"),
        empty_if_null("emotional_state_observed").alias("emotional_state_observed"),
        empty_if_null("emotional_state_end").alias("emotional_state_end"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("progress_noted", "concerns_flagged", "referral_made")],
    ).orderBy(F.col("session_date").desc(), F.col("recording_id").desc())


SESSION_LOG_SQL = """
SELECT recording_id, resident_id, session_date, coalesce(social_worker, '') AS social_worker,
       CASE WHEN lower(rtrim(session_type)) = 'group' THEN 'group' ELSE 'individual' END AS session_type,
       coalesce(session_duration_minutes, 0) AS session_duration_minutes,
       coalesce(emotional_state_observed, '') AS emotional_state_observed,
       coalesce(emotional_state_end, '') AS emotional_state_end,
       coalesce(progress_noted, false) AS progress_noted, coalesce(concerns_flagged, false) AS concerns_flagged,
       coalesce(referral_made, false) AS referral_made
FROM process_recordings
"""


def visit_log(visits: DataFrame, resident_id: int | None = None, limit: int | None = None) -> DataFrame:
    df = visits if resident_id is None else visits.filter(F.col("resident_id") == resident_id)
    out = df.select(
        "visitation_id", "resident_id", "visit_date",
        empty_if_null("social_worker").alias("social_worker"),
        F.coalesce("visit_type", F.lit("Routine Follow-up")).alias("visit_type"),
        F.coalesce("family_cooperation_level", F.lit("Cooperative")).alias("family_cooperation_level"),
        F.coalesce("safety_concerns_noted", F.lit(False)).alias("safety_concerns_noted"),
        F.coalesce("follow_up_needed", F.lit(False)).alias("follow_up_needed"),
        empty_if_null("visit_outcome").alias("visit_outcome"),
    ).orderBy(F.col("visit_date").desc(), F.col("visitation_id").desc())
    return out.limit(limit) if limit else out


VISIT_LOG_SQL = """
SELECT visitation_id, resident_id, visit_date, coalesce(social_worker, '') AS social_worker,
       coalesce(visit_type, 'Routine Follow-up') AS visit_type,
       coalesce(family_cooperation_level, 'Cooperative') AS family_cooperation_level,
       coalesce(safety_concerns_noted, false) AS safety_concerns_noted,
       coalesce(follow_up_needed, false) AS follow_up_needed, coalesce(visit_outcome, '') AS visit_outcome
FROM home_visitations
"""


# ---------------------------------------------------------------- safehouses and supporters

def safehouse_directory(safehouses: DataFrame) -> DataFrame:
    city, prov = F.col("city"), F.col("province")
    location = F.trim(F.concat(empty_if_null(city),
                               F.when(city.isNotNull() & prov.isNotNull(), F.lit(", ")).otherwise(F.lit("")),
                               empty_if_null(prov)))
    return safehouses.select(
        "safehouse_id",
        F.coalesce(F.col("name"), F.concat(F.lit("Safehouse "), F.col("safehouse_id").cast("string"))).alias("name"),
        location.alias("location"),
        F.coalesce("status", F.lit("Active")).alias("status"),
        F.coalesce("capacity_girls", F.lit(0)).alias("capacity"),
        F.coalesce("current_occupancy", F.lit(0)).alias("occupancy"),
    ).orderBy("safehouse_id")


SAFEHOUSE_DIRECTORY_SQL = """
SELECT safehouse_id, coalesce(name, 'Safehouse ' || safehouse_id) AS name,
       trim(coalesce(city, '') || CASE WHEN city IS NOT NULL AND province IS NOT NULL THEN ', ' ELSE '' END
            || coalesce(province, '')) AS location,
       coalesce(status, 'Active') AS status, coalesce(capacity_girls, 0) AS capacity,
       coalesce(current_occupancy, 0) AS occupancy
FROM safehouses
"""


def supporter_profile_name(prefix: str = "Supporter ") -> Column:
    """Profile naming: display name, person name, organisation, else '<prefix><id>'."""
    person = F.trim(F.concat(ws_trim(empty_if_null("first_name")), F.lit(" "), ws_trim(empty_if_null("last_name"))))
    return F.coalesce(ws_nonblank_or_null("display_name"),
                      F.when(person != "", person),
                      ws_nonblank_or_null("organization_name"),
                      F.concat(F.lit(prefix), F.col("supporter_id").cast("string")))


def supporter_directory(supporters: DataFrame) -> DataFrame:
    raw_type = F.col("supporter_type")
    type_label = F.when(is_ws_blank(raw_type), F.lit("Monetary Donor")).otherwise(
        F.coalesce(_map_lookup(SUPPORTER_TYPE_LABELS, ws_trim(raw_type)), humanize(raw_type)))
    st = ws_trim("status")
    status_label = (F.when(is_ws_blank("status"), F.lit("Active"))
                    .when(F.lower(st).isin("inactive", "prospect", "active"), first_upper_rest_lower(F.lower(st)))
                    .otherwise(humanize(st)))
    name = supporter_profile_name()
    return supporters.select(
        "supporter_id",
        name.alias("name"),
        empty_if_null("email").alias("email"),
        empty_if_null("phone").alias("phone"),
        type_label.alias("supporter_type"),
        status_label.alias("status"),
        (F.lower(name).contains("anonymous") | (is_ws_blank("email") & is_ws_blank("phone"))).alias("is_anonymous"),
        F.coalesce(F.to_date("created_at"), F.col("first_donation_date")).alias("joined"),
    )


def faceted_search(df: DataFrame, text: str, text_columns: list[str], facets: dict[str, str]) -> DataFrame:
    """Case-insensitive substring over any text column AND exact match on each non-empty facet."""
    cond = F.lit(True)
    if text:
        needle = text.lower()
        any_hit = F.lit(False)
        for c in text_columns:
            any_hit = any_hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = cond & any_hit
    for c, v in facets.items():
        if v:
            cond = cond & F.coalesce(F.col(c) == v, F.lit(False))
    return df.filter(cond)


SUPPORTER_SEARCH_COLUMNS = ["display_name", "organization_name", "first_name", "last_name", "email"]

FACETED_SEARCH_SQL = """
SELECT supporter_id, display_name, email FROM supporters
WHERE (coalesce(contains(lower(display_name), 'santos'), false) OR coalesce(contains(lower(organization_name), 'santos'), false)
       OR coalesce(contains(lower(first_name), 'santos'), false) OR coalesce(contains(lower(last_name), 'santos'), false)
       OR coalesce(contains(lower(email), 'santos'), false))
  AND supporter_type = 'MonetaryDonor' AND status = 'Active'
"""


# ---------------------------------------------------------------- gifts

def listing_name() -> Column:
    """Listing naming: display, organisation, 'first last'; else guest or 'Supporter #<id>'."""
    person = F.concat(empty_if_null("first_name"), F.lit(" "), empty_if_null("last_name"))
    pick = F.coalesce(F.when(F.trim("display_name") != "", F.col("display_name")),
                      F.when(F.trim("organization_name") != "", F.col("organization_name")),
                      F.when(F.trim(person) != "", person))
    fallback = F.when(F.col("supporter_id").isNull(), F.lit("Guest donor")).otherwise(
        F.concat(F.lit("Supporter #"), F.col("supporter_id").cast("string")))
    return F.trim(F.coalesce(pick, fallback))


def _enrich_gifts(gifts: DataFrame, supporters: DataFrame, allocations: DataFrame) -> DataFrame:
    sup = supporters.select("supporter_id", "display_name", "organization_name", "first_name", "last_name", "email")
    # Only the listed gifts' allocations are aggregated.
    relevant = allocations.join(gifts.select("donation_id"), "donation_id", "left_semi")
    first = first_allocation(relevant, ["program_area"]).select("donation_id", "program_area")
    return (gifts.select("donation_id", "donation_date", "amount", "supporter_id")
            .join(sup, "supporter_id", "left")
            .join(first, "donation_id", "left")
            .select("donation_id", "donation_date", "amount", listing_name().alias("supporter_name"),
                    "email", "program_area"))


def recent_donations(donations: DataFrame, supporters: DataFrame, allocations: DataFrame,
                     n: int = 500) -> DataFrame:
    if not 1 <= n <= 500:
        raise ValueError("n must be between 1 and 500")
    top = (donations.select("donation_id", "donation_date", "amount", "supporter_id")
           .orderBy(F.col("donation_date").desc(), F.col("donation_id").desc()).limit(n))
    return (_enrich_gifts(top, supporters, allocations)
            .orderBy(F.col("donation_date").desc(), F.col("donation_id").desc()))


_ENRICH_SQL = """
SELECT d.donation_id, d.donation_date, d.amount,
       trim(coalesce(nullif(trim(s.display_name), '') , NULL,
                     CASE WHEN trim(s.organization_name) <> '' THEN s.organization_name END,
                     CASE WHEN trim(coalesce(s.first_name,'') || ' ' || coalesce(s.last_name,'')) <> ''
                          THEN coalesce(s.first_name,'') || ' ' || coalesce(s.last_name,'') END,
                     CASE WHEN d.supporter_id IS NULL THEN 'Guest donor' ELSE 'Supporter #' || d.supporter_id END))
         AS supporter_name,
       s.email, fa.program_area
FROM d LEFT JOIN supporters s USING (supporter_id)
LEFT JOIN (SELECT donation_id, program_area FROM (SELECT donation_id, program_area,
             row_number() OVER (PARTITION BY donation_id ORDER BY allocation_id) AS rn FROM donation_allocations)
           WHERE rn = 1) fa USING (donation_id)
"""

RECENT_DONATIONS_SQL = """
WITH d AS (SELECT donation_id, donation_date, amount, supporter_id FROM donations
           ORDER BY donation_date DESC, donation_id DESC LIMIT 500)
""" + _ENRICH_SQL.replace("nullif(trim(s.display_name), '') , NULL,",
                          "CASE WHEN trim(s.display_name) <> '' THEN s.display_name END,")


def donations_between(donations: DataFrame, supporters: DataFrame, allocations: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    gifts = donations.filter(F.col("donation_date").between(F.lit(start), F.lit(end)))
    return (_enrich_gifts(gifts, supporters, allocations)
            .orderBy("donation_date", "donation_id"))


DONATIONS_BETWEEN_SQL = """
WITH d AS (SELECT donation_id, donation_date, amount, supporter_id FROM donations
           WHERE donation_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
""" + _ENRICH_SQL.replace("nullif(trim(s.display_name), '') , NULL,",
                          "CASE WHEN trim(s.display_name) <> '' THEN s.display_name END,")


def contribution_ledger(donations: DataFrame, supporters: DataFrame, allocations: DataFrame,
                        safehouses: DataFrame, ordered: bool = True) -> DataFrame:
    """Every gift reshaped by contribution type, newest first (unsorted when feeding aggregates)."""
    names = supporter_directory(supporters).select("supporter_id", F.col("name").alias("dir_name"))
    houses = safehouses.select("safehouse_id", F.col("name").alias("house"))
    first = first_allocation(allocations.join(houses.select("safehouse_id"), "safehouse_id", "left_semi"),
                             ["safehouse_id", "program_area"])
    first = first.join(houses, "safehouse_id", "left").select(
        "donation_id", F.col("program_area").alias("fa_program"), "house")
    ctype = F.coalesce(_map_lookup(CONTRIBUTION_TYPES, ws_trim("donation_type")), F.lit("Monetary"))
    est = F.coalesce(F.col("estimated_value"), F.lit(0).cast("decimal(18,2)"))
    zero = F.lit(0).cast("decimal(18,2)")
    unit = ws_trim("impact_unit")
    g = (donations.join(names, "supporter_id", "left").join(first, "donation_id", "left")
         .withColumn("ctype", ctype))
    out = g.select(
        "donation_id", "supporter_id", "donation_date",
        F.when(F.col("supporter_id").isNull(), F.lit("Guest donor"))
        .otherwise(F.coalesce(F.col("dir_name"), F.concat(F.lit("Supporter "), F.col("supporter_id").cast("string"))))
        .alias("supporter_name"),
        F.col("ctype").alias("contribution_type"),
        F.when(F.col("ctype") == "Monetary", F.col("amount")).otherwise(zero).alias("amount"),
        F.when(F.col("ctype") == "In-Kind", F.when(est > 0, est).otherwise(F.col("amount")))
        .otherwise(zero).alias("estimated_value"),
        F.when(F.col("ctype").isin("Time / Volunteer", "Skills"), est).otherwise(zero).alias("hours"),
        F.when(F.col("ctype") == "Social Media",
               F.concat(est.cast("string"),
                        F.when(~is_ws_blank("impact_unit"), F.concat(F.lit(" "), unit)).otherwise(F.lit(""))))
        .otherwise(F.lit("")).alias("reach"),
        F.when(is_ws_blank("currency_code"), F.lit("PHP")).otherwise(F.col("currency_code")).alias("currency"),
        empty_if_null(ws_trim("fa_program")).alias("allocation_program"),
        empty_if_null(ws_trim("house")).alias("allocation_safehouse"),
    )
    if ordered:
        out = out.orderBy(F.col("donation_date").desc(), F.col("donation_id").desc())
    return out.drop("donation_date")


def donor_history(supporters: DataFrame, donations: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each distinct normalised email's gifts (via its lowest supporter id), newest first."""
    owners = (supporters.select(F.lower(ws_trim("email")).alias("email"), "supporter_id")
              .filter(F.col("email").isNotNull() & (F.col("email") != ""))
              .groupBy("email").agg(F.min("supporter_id").alias("supporter_id")))
    first = first_allocation(allocations, ["program_area"]).select("donation_id", "program_area")
    return (owners.join(donations.select("supporter_id", "donation_id", "donation_date", "amount"), "supporter_id")
            .join(first, "donation_id", "left")
            .select("email", "supporter_id", "donation_id", "donation_date", "amount", "program_area")
            .orderBy("email", F.col("donation_date").desc(), F.col("donation_id").desc()))


DONOR_HISTORY_SQL = """
WITH o AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, min(supporter_id) AS supporter_id
           FROM supporters WHERE email IS NOT NULL AND regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1)
SELECT o.email, o.supporter_id, d.donation_id, d.donation_date, d.amount, fa.program_area
FROM o JOIN donations d USING (supporter_id)
LEFT JOIN (SELECT donation_id, program_area FROM (SELECT donation_id, program_area,
             row_number() OVER (PARTITION BY donation_id ORDER BY allocation_id) AS rn FROM donation_allocations)
           WHERE rn = 1) fa USING (donation_id)
"""


def lookup_values(safehouses: DataFrame, allocations: DataFrame, donations: DataFrame) -> DataFrame:
    houses = safehouses.select(F.lit("safehouse").alias("kind"), F.col("safehouse_id").alias("id"),
                               F.col("name").alias("value"))
    programs = (allocations.select(ws_trim("program_area").alias("value")).filter(F.col("value") != "")
                .distinct().select(F.lit("program").alias("kind"), F.lit(None).cast("bigint").alias("id"), "value"))
    campaigns = (donations.select(ws_trim("campaign_name").alias("value")).filter(F.col("value") != "")
                 .distinct().select(F.lit("campaign").alias("kind"), F.lit(None).cast("bigint").alias("id"), "value"))
    return houses.unionByName(programs).unionByName(campaigns)


LOOKUP_VALUES_SQL = """
SELECT 'safehouse' AS kind, safehouse_id AS id, name AS value FROM safehouses
UNION ALL SELECT DISTINCT 'program', CAST(NULL AS BIGINT), v FROM
  (SELECT regexp_replace(program_area, '^\\s+|\\s+$', '', 'g') AS v FROM donation_allocations) WHERE v <> ''
UNION ALL SELECT DISTINCT 'campaign', CAST(NULL AS BIGINT), v FROM
  (SELECT regexp_replace(campaign_name, '^\\s+|\\s+$', '', 'g') AS v FROM donations) WHERE v <> ''
"""


def activity_feed(donations: DataFrame, visits: DataFrame, incidents: DataFrame, sessions: DataFrame,
                  n: int = 80, symbol: str = "₱") -> DataFrame:
    """The ``n`` newest events of four kinds in one shape (a top-k over a union)."""
    amount_text = F.format_number(F.round(F.col("amount"), 0), 0)
    gifts = donations.select(
        F.concat(F.lit("donation-"), F.col("donation_id").cast("string")).alias("event_id"),
        F.lit("Donation").alias("kind"),
        F.concat(F.lit("Donation received: " + symbol), empty_if_null(amount_text)).alias("description"),
        F.col("donation_date").alias("event_date"),
        F.lit("Website").alias("performed_by"))
    home = visits.select(
        F.concat(F.lit("visit-"), F.col("visitation_id").cast("string")).alias("event_id"),
        F.lit("HomeVisit").alias("kind"),
        F.concat(F.lit("Home visit by "), F.coalesce("social_worker", F.lit("staff"))).alias("description"),
        F.col("visit_date").alias("event_date"),
        F.col("social_worker").alias("performed_by"))
    inc = incidents.select(
        F.concat(F.lit("incident-"), F.col("incident_id").cast("string")).alias("event_id"),
        F.lit("Incident").alias("kind"),
        F.concat(F.lit("Incident reported: "), F.coalesce("incident_type", F.lit("General"))).alias("description"),
        F.col("incident_date").alias("event_date"),
        F.col("reported_by").alias("performed_by"))
    sess = sessions.select(
        F.concat(F.lit("recording-"), F.col("recording_id").cast("string")).alias("event_id"),
        F.lit("Counseling").alias("kind"),
        F.concat(F.lit("Session logged by "), F.coalesce("social_worker", F.lit("staff"))).alias("description"),
        F.col("session_date").alias("event_date"),
        F.col("social_worker").alias("performed_by"))
    return (gifts.unionByName(home).unionByName(inc).unionByName(sess)
            .orderBy(F.col("event_date").desc(), F.col("event_id").desc()).limit(n))


# ---------------------------------------------------------------- jobs

AS_OF = dt.date(2026, 1, 1)


def resident_status_job(spark: SparkSession, root: str) -> DataFrame:
    return resident_status(Tables(spark, root).residents)


def resident_directory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resident_directory(t.residents, t.safehouses)


def subcategory_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return subcategory_labels(Tables(spark, root).residents)


def caseload_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return caseload_profiles(t.residents, t.safehouses)


def cases_needing_attention_job(spark: SparkSession, root: str) -> DataFrame:
    return cases_needing_attention(Tables(spark, root).residents)


def conference_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return conference_schedule(Tables(spark, root).intervention_plans, AS_OF)


def session_log_job(spark: SparkSession, root: str) -> DataFrame:
    return session_log(Tables(spark, root).process_recordings)


def visit_log_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_log(Tables(spark, root).home_visitations)


def safehouse_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return safehouse_directory(Tables(spark, root).safehouses)


def supporter_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return supporter_directory(Tables(spark, root).supporters)


def faceted_search_job(spark: SparkSession, root: str) -> DataFrame:
    found = faceted_search(Tables(spark, root).supporters, "santos", SUPPORTER_SEARCH_COLUMNS,
                           {"supporter_type": "MonetaryDonor", "status": "Active"})
    return found.select("supporter_id", "display_name", "email")


def recent_donations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recent_donations(t.donations, t.supporters, t.donation_allocations, 500)


def donations_between_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return donations_between(t.donations, t.supporters, t.donation_allocations,
                             dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def contribution_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contribution_ledger(t.donations, t.supporters, t.donation_allocations, t.safehouses)


def donor_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return donor_history(t.supporters, t.donations, t.donation_allocations)


def lookup_values_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookup_values(t.safehouses, t.donation_allocations, t.donations)


def activity_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity_feed(t.donations, t.home_visitations, t.incident_reports, t.process_recordings)
