"""Table maintenance as DataFrame changes: keyed appends, updates, upserts, deletes.

Each operator takes the current table and a DataFrame of changes and returns
the rows of the new snapshot (or the changed rows); writing goes through
``SnapshotStore`` so related tables commit together. Keys are assigned as
``max(existing) + position``, where the position comes from a distributed
numbering (``number_rows``), never from a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import is_ws_blank, ws_trim
from caseflow.operators.edge import edge_record
from caseflow.operators.ranking import number_rows
from caseflow.session import checkpoint_dir, lasting_path
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables


def _max_key(df: DataFrame, key: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_max_key"))


def append_with_keys(target: DataFrame, rows: DataFrame, key: str, order_by: list) -> DataFrame:
    """New rows keyed ``max(target key) + n``, n = 1, 2, ... in ``order_by`` order (1 when empty)."""
    numbered = number_rows(rows, order_by, "_n")
    # ``_max_key`` is a one-row aggregate.
    return (numbered.crossJoin(_max_key(target, key))
            .withColumn(key, F.col("_max_key") + F.col("_n")).drop("_max_key", "_n"))


def update_by_key(target: DataFrame, changes: DataFrame, key: str, columns: list[str],
                  order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``columns`` (NULLs included) from the last change per key.

    Returns (new snapshot with a boolean ``changed`` column, unknown keys).
    """
    last = edge_record(changes.select(key, *columns, *[c for c in order_by if c not in columns and c != key]),
                       key, order_by, last=True).select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    marked = last.withColumn("_hit", F.lit(True))
    snap = target.join(marked, key, "left")
    for c in columns:
        snap = snap.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    snap = snap.withColumn("changed", F.coalesce(F.col("_hit"), F.lit(False))) \
        .drop("_hit", *[f"_new_{c}" for c in columns])
    unknown = last.join(target.select(key), key, "left_anti").select(key)
    return snap, unknown


def upsert_allocations(allocations: DataFrame, edits: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Give each edited gift exactly one allocation with the new program and amount.

    ``edits`` holds (donation_id, program_area, amount); rows with a NULL amount
    are skipped. A gift with allocations keeps its lowest-id row, rewritten;
    its other rows go. A gift without one gets a new row dated ``as_of``.
    Returns (new allocations snapshot, the edited gifts' rows with ``inserted``).
    """
    edits = edits.filter(F.col("amount").isNotNull()).dropDuplicates(["donation_id"])
    first_ids = allocations.groupBy("donation_id").agg(F.min("allocation_id").alias("_keep"))
    touched = allocations.join(edits.select("donation_id"), "donation_id", "left_semi")
    kept = (touched.join(first_ids, "donation_id").filter(F.col("allocation_id") == F.col("_keep")).drop("_keep")
            .join(edits.select("donation_id", F.col("program_area").alias("_p"), F.col("amount").alias("_a")),
                  "donation_id")
            .withColumn("program_area", F.col("_p"))
            .withColumn("amount_allocated", F.col("_a").cast("decimal(18,2)")).drop("_p", "_a")
            .withColumn("inserted", F.lit(False)))
    missing = edits.join(allocations.select("donation_id"), "donation_id", "left_anti")
    new_rows = append_with_keys(
        allocations, missing.select("donation_id", "program_area", F.col("amount").cast("decimal(18,2)")
                                    .alias("amount_allocated")), "allocation_id", ["donation_id"])
    new_rows = new_rows.select(
        "allocation_id", "donation_id", F.lit(None).cast("bigint").alias("safehouse_id"), "program_area",
        "amount_allocated", F.lit(as_of).alias("allocation_date"), F.lit(True).alias("inserted"))
    changed = kept.unionByName(new_rows, allowMissingColumns=True)
    untouched = allocations.join(edits.select("donation_id"), "donation_id", "left_anti")
    snapshot = untouched.unionByName(changed.drop("inserted"), allowMissingColumns=True)
    return snapshot, changed.select(*new_rows.columns)


def delete_cascade(supporters: DataFrame, donations: DataFrame, allocations: DataFrame,
                   supporter_keys: DataFrame) -> dict[str, DataFrame]:
    """Remove supporters, their donations and those donations' allocations."""
    keys = supporter_keys.select("supporter_id").distinct()
    gone_gifts = donations.join(keys, "supporter_id", "left_semi").select("donation_id")
    return {
        "supporters": supporters.join(keys, "supporter_id", "left_anti"),
        "donations": donations.join(keys, "supporter_id", "left_anti"),
        "donation_allocations": allocations.join(gone_gifts, "donation_id", "left_anti"),
    }


#: Tables whose rows belong to a resident.
RESIDENT_TABLES = ("education_records", "health_wellbeing_records", "process_recordings", "home_visitations",
                   "incident_reports", "intervention_plans")


def delete_residents(tables: dict[str, DataFrame], resident_keys: DataFrame) -> dict[str, DataFrame]:
    """``tables`` (residents and the tables of their records) without the listed residents' rows."""
    keys = resident_keys.select("resident_id").distinct()
    return {name: df.join(keys, "resident_id", "left_anti").select(*df.columns) for name, df in tables.items()}


def double_gifts(donations: DataFrame) -> DataFrame:
    """Gifts equal to an earlier one in all but their id: (donation_id, kept_donation_id). NULLs are equal."""
    rest = [c for c in donations.columns if c != "donation_id"]
    groups = donations.groupBy(*[F.col(c).alias(f"_{c}") for c in rest]).agg(
        F.min("donation_id").alias("kept_donation_id"), F.max("donation_id").alias("_last")).where("kept_donation_id < _last")
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rest]
    return (donations.join(groups, equal).where(F.col("donation_id") > F.col("kept_donation_id"))
            .select("donation_id", "kept_donation_id").distinct())


def remove_gifts(donations: DataFrame, allocations: DataFrame, gift_keys: DataFrame) -> dict[str, DataFrame]:
    """Both tables without the listed gifts and their allocations."""
    keys = gift_keys.select("donation_id").distinct()
    return {name: df.join(keys, "donation_id", "left_anti").select(*df.columns)
            for name, df in (("donations", donations), ("donation_allocations", allocations))}


def remove_double_gifts_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete gifts that were submitted twice with their allocations; one row per deleted gift."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    doubles = double_gifts(t.donations).checkpoint()
    SnapshotStore(spark, lasting_path(spark, root, "single-gifts")).commit(remove_gifts(t.donations, t.donation_allocations, doubles))
    lost = (t.donation_allocations.join(doubles, "donation_id", "left_semi").groupBy("donation_id")
            .agg(F.count("*").alias("allocations_deleted")))
    return doubles.join(lost, "donation_id", "left").select(
        "donation_id", "kept_donation_id", F.coalesce("allocations_deleted", F.lit(0)).cast("bigint").alias("allocations_deleted"))


INTAKE_FIELDS = ("full_name", "date_of_birth", "case_status", "case_category", "risk_level", "admission_date", "safehouse_id",
                 "assigned_social_worker")


def validate_resident_intake(forms: DataFrame, safehouses: DataFrame) -> DataFrame:
    """Add ``error``, the first fault of each intake form (text fields), NULL when it can be stored."""
    house = ws_trim("safehouse_id").try_cast("bigint")
    known = safehouses.select(F.col("safehouse_id").alias("_known")).distinct()
    faults = [(is_ws_blank(c), f"{c} is required.") for c in INTAKE_FIELDS]
    faults += [(~F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$") | F.try_to_date(c, "yyyy-MM-dd").isNull(), f"{c} is not a date (yyyy-MM-dd).")
               for c in ("date_of_birth", "admission_date")]
    faults += [(house.isNull(), "safehouse_id is not a number."), (F.col("_known").isNull(), "safehouse_id does not exist.")]
    first = F.coalesce(*[F.when(fault, F.lit(message)) for fault, message in faults])
    return forms.join(known, house == F.col("_known"), "left").withColumn("error", first).drop("_known")


def normalized_email(c: str = "email") -> Column:
    """Trimmed, lower-cased email; NULL when blank."""
    e = F.lower(ws_trim(c))
    return F.when(e != "", e)


def duplicate_supporters(supporters: DataFrame) -> DataFrame:
    """Supporters whose email a supporter with a smaller id has as well: (supporter_id, merged_into)."""
    known = supporters.select("supporter_id", normalized_email().alias("_email")).where("_email is not null")
    stays = known.groupBy("_email").agg(F.min("supporter_id").alias("merged_into"), F.max("supporter_id").alias("_last")).where("merged_into < _last")
    return known.join(stays, "_email").where("supporter_id > merged_into").select("supporter_id", "merged_into").distinct()


def merge_supporters(supporters: DataFrame, donations: DataFrame, merged: DataFrame) -> dict[str, DataFrame]:
    """Both tables after the supporters in ``merged`` (supporter_id, merged_into) went and their gifts moved."""
    moved = donations.join(merged, "supporter_id", "left").withColumn("supporter_id", F.coalesce("merged_into", "supporter_id"))
    return {"supporters": supporters.join(merged, "supporter_id", "left_anti").select(*supporters.columns), "donations": moved.select(*donations.columns)}


def merge_duplicate_supporters_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge supporters who share an email into the one with the smallest id; one row per supporter merged away."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    merged = duplicate_supporters(t.supporters).checkpoint()
    SnapshotStore(spark, lasting_path(spark, root, "merged-supporters")).commit(merge_supporters(t.supporters, t.donations, merged))
    gifts = t.donations.join(merged, "supporter_id", "left_semi").groupBy("supporter_id").agg(F.count("*").alias("gifts_moved"))
    return merged.join(gifts, "supporter_id", "left").select("supporter_id", "merged_into", F.coalesce("gifts_moved", F.lit(0)).cast("bigint").alias("gifts_moved"))


MERGE_DUPLICATE_SUPPORTERS_SQL = r"""
WITH e AS (SELECT supporter_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM supporters),
m AS (SELECT DISTINCT supporter_id, min(supporter_id) OVER (PARTITION BY email) AS merged_into FROM e WHERE email <> '')
SELECT supporter_id, merged_into, (SELECT count(*) FROM donations d WHERE d.supporter_id = m.supporter_id) AS gifts_moved
FROM m WHERE supporter_id <> merged_into
"""


def recount_occupancy(safehouses: DataFrame, residents: DataFrame) -> DataFrame:
    """``safehouses`` with ``counted``, the number of residents whose stay there hasn't ended."""
    living = residents.where("date_closed is null").groupBy("safehouse_id").agg(F.count("*").alias("counted"))
    return safehouses.join(living, "safehouse_id", "left").withColumn("counted", F.coalesce("counted", F.lit(0)).cast("bigint"))


def reconcile_occupancy(store: SnapshotStore, safehouses: DataFrame, residents: DataFrame) -> DataFrame:
    """Commit ``safehouses`` with the occupancy that the case records show; return what was off and which houses are nearly full."""
    counted = recount_occupancy(safehouses, residents)
    corrected = F.col("counted").cast("int").alias("current_occupancy")
    store.commit({"safehouses": counted.select(*[corrected if c == "current_occupancy" else F.col(c) for c in safehouses.columns])})
    return counted.select(
        "safehouse_id", F.col("current_occupancy").alias("recorded"), "counted", (F.col("counted") - F.col("current_occupancy")).alias("difference"),
        F.coalesce(10 * F.col("counted") > 9 * F.col("capacity_girls"), F.lit(False)).alias("nearly_full"))


def reconcile_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_occupancy(SnapshotStore(spark, lasting_path(spark, root, "recounted-safehouses")), t.safehouses, t.residents)


RECONCILE_OCCUPANCY_SQL = """
SELECT safehouse_id, current_occupancy AS recorded, n AS counted, n - current_occupancy AS difference, coalesce(n > 0.9 * capacity_girls, false) AS nearly_full
FROM (SELECT *, (SELECT count(*) FROM residents r WHERE r.safehouse_id = s.safehouse_id AND date_closed IS NULL) AS n FROM safehouses s)
"""


SUPPORTER_RULES = ("name_required", "email_unique", "email_length", "name_length", "created_in_future")


def validate_supporters(supporters: DataFrame, as_of: dt.datetime, max_email: int = 254,
                        max_name: int = 200) -> DataFrame:
    """Name the first intake rule each supporter row fails (NULL when all pass)."""
    email = normalized_email()
    holders = (supporters.select(email.alias("_e")).filter(F.col("_e").isNotNull())
               .groupBy("_e").agg(F.count(F.lit(1)).alias("_holders")))
    df = supporters.withColumn("_e", email).join(holders, "_e", "left")
    no_name = (is_ws_blank("display_name") & is_ws_blank("organization_name")
               & is_ws_blank("first_name") & is_ws_blank("last_name"))
    rule = (F.when(no_name, F.lit("name_required"))
            .when(F.col("_e").isNotNull() & (F.col("_holders") > 1), F.lit("email_unique"))
            .when(F.length(ws_trim("email")) > max_email, F.lit("email_length"))
            .when(F.length("display_name") > max_name, F.lit("name_length"))
            .when(F.col("created_at") > F.lit(as_of), F.lit("created_in_future")))
    return df.withColumn("failed_rule", rule).drop("_e", "_holders")


#: Display labels of supporter types and the codes they are stored as.
SUPPORTER_TYPE_CODES = {
    "Monetary Donor": "MonetaryDonor",
    "Volunteer": "Volunteer",
    "Skills Contributor": "SkillsContributor",
    "In-Kind Donor": "InKindDonor",
    "Corporate Partner": "PartnerOrganization",
    "Social Media Advocate": "SocialMediaAdvocate",
}


def normalize_supporter_intake(forms: DataFrame) -> DataFrame:
    """Intake form (name, is_anonymous, type label, status, email, phone) to stored values."""
    pairs = []
    for k, v in SUPPORTER_TYPE_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    code = F.coalesce(F.try_element_at(F.create_map(*pairs), ws_trim("supporter_type")), F.lit("MonetaryDonor"))
    return forms.select(
        "supporter_id",
        F.when(F.col("is_anonymous"), F.lit("Anonymous Donor")).otherwise(ws_trim("name")).alias("display_name"),
        code.alias("supporter_type"),
        F.when(is_ws_blank("status"), F.lit("Active")).otherwise(ws_trim("status")).alias("status"),
        F.when(~is_ws_blank("email"), ws_trim("email")).alias("email"),
        F.when(~is_ws_blank("phone"), ws_trim("phone")).alias("phone"),
    )


def normalize_resident_intake(forms: DataFrame, labels_col: str = "labels") -> DataFrame:
    """Intake form to stored resident row.

    Text is trimmed; the internal code defaults to the name, which is stored
    as ``case_control_no``; the disability type is kept only when flagged;
    one risk value fills both the initial and the current level; the label
    list becomes the ten sub-category flags.
    """
    from caseflow.plans.views import labels_to_flags

    name = ws_trim("name")
    risk = F.when(~is_ws_blank("risk_level"), ws_trim("risk_level"))
    return forms.select(
        "resident_id",
        name.alias("case_control_no"),
        F.coalesce(F.when(~is_ws_blank("internal_code"), ws_trim("internal_code")), name).alias("internal_code"),
        "safehouse_id",
        F.when(~is_ws_blank("case_status"), ws_trim("case_status")).alias("case_status"),
        F.when(~is_ws_blank("case_category"), ws_trim("case_category")).alias("case_category"),
        F.coalesce(F.col("is_pwd"), F.lit(False)).alias("is_pwd"),
        F.when(F.coalesce(F.col("is_pwd"), F.lit(False)) & ~is_ws_blank("pwd_type"), ws_trim("pwd_type"))
        .alias("pwd_type"),
        F.coalesce(F.col("has_special_needs"), F.lit(False)).alias("has_special_needs"),
        F.when(F.coalesce(F.col("has_special_needs"), F.lit(False)) & ~is_ws_blank("special_needs_diagnosis"),
               ws_trim("special_needs_diagnosis")).alias("special_needs_diagnosis"),
        risk.alias("initial_risk_level"),
        risk.alias("current_risk_level"),
        F.to_date(ws_trim(F.col("admission_text"))).alias("date_of_admission")
        if "admission_text" in forms.columns else F.col("date_of_admission"),
        *labels_to_flags(F.coalesce(F.col(labels_col), F.array().cast("array<string>"))),
    )


def register_supporters(target: DataFrame, emails: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Insert one active monetary donor per newly seen normalised email."""
    seen = target.select(normalized_email().alias("email")).filter(F.col("email").isNotNull()).distinct()
    fresh = (emails.select(normalized_email().alias("email")).filter(F.col("email").isNotNull()).distinct()
             .join(seen, "email", "left_anti"))
    added = append_with_keys(target, fresh, "supporter_id", ["email"])
    return added.select("supporter_id", "email", F.lit("MonetaryDonor").alias("supporter_type"),
                        F.lit("Active").alias("status"), F.lit("Website").alias("acquisition_channel"),
                        F.lit(created_at).cast("timestamp_ntz").alias("created_at"))


def erase_emails(supporters: DataFrame, emails: DataFrame) -> DataFrame:
    """NULL the email of every supporter whose normalised email is listed; adds ``erased``."""
    listed = emails.select(normalized_email().alias("_e")).filter(F.col("_e").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    out = supporters.withColumn("_e", normalized_email()).join(listed, "_e", "left")
    return (out.withColumn("erased", F.coalesce(F.col("_hit"), F.lit(False)))
            .withColumn("email", F.when(F.col("erased"), F.lit(None).cast("string")).otherwise(F.col("email")))
            .drop("_e", "_hit"))


def record_manual_donations(donations: DataFrame, allocations: DataFrame,
                            entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append manually entered gifts, and one full allocation for entries naming a program.

    ``entries``: entry_id, supporter_id, amount, donation_date, donation_type,
    campaign_name, notes, program. Returns (new gifts, new allocations), both
    carrying ``entry_id``.
    """
    gifts = append_with_keys(donations, entries, "donation_id", ["entry_id"]).select(
        "entry_id", "donation_id", "supporter_id", "donation_type", "donation_date",
        F.lit(False).alias("is_recurring"), "campaign_name", F.lit("Manual Entry").alias("channel_source"),
        F.lit("PHP").alias("currency_code"), F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("amount").cast("decimal(18,2)").alias("estimated_value"), "notes", "program")
    with_program = gifts.filter(~is_ws_blank("program"))
    allocs = append_with_keys(allocations, with_program, "allocation_id", ["entry_id"]).select(
        "entry_id", "allocation_id", "donation_id", F.lit(None).cast("bigint").alias("safehouse_id"),
        F.col("program").alias("program_area"), F.col("amount").alias("amount_allocated"),
        F.col("donation_date").alias("allocation_date"))
    return gifts, allocs


#: Programs an online gift can be allocated to.
ONLINE_PROGRAMS = ["Education", "Transport", "Wellbeing", "Operations", "Outreach", "Maintenance"]


def seeded_unit(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) from md5(seed:key): same on every run and partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(16 ** 8)


def ingest_online_donations(donations: DataFrame, supporters: DataFrame, safehouses: DataFrame,
                            allocations: DataFrame, requests: DataFrame, seed: int = 42,
                            max_amount: int = 1_000_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Admit online gifts, link them to supporters by email, allocate each to a safehouse and program.

    ``requests``: request_id, email, amount, request_date. Returns (gifts,
    allocations, refused requests with a reason). Safehouses are a fixed,
    small list: they are numbered 0..n-1 and a seeded hash picks one.
    """
    if safehouses.limit(1).count() == 0:
        raise ValueError("no safehouse to allocate online gifts to")
    amount_ok = F.col("amount").isNotNull() & (F.col("amount") > 0) & (F.col("amount") <= max_amount)
    refused = requests.filter(~amount_ok | F.col("amount").isNull()).withColumn(
        "reason", F.when(F.col("amount").isNull(), F.lit("amount_missing"))
        .when(F.col("amount") <= 0, F.lit("amount_not_positive")).otherwise(F.lit("amount_too_large")))
    admitted = requests.filter(amount_ok)
    owners = (supporters.select(normalized_email().alias("_e"), "supporter_id").filter(F.col("_e").isNotNull())
              .groupBy("_e").agg(F.min("supporter_id").alias("supporter_id")))
    linked = admitted.withColumn("_e", normalized_email()).join(owners, "_e", "left").drop("_e")
    houses = number_rows(safehouses.select("safehouse_id"), ["safehouse_id"], "_slot", start=0)
    n_houses = houses.agg(F.count(F.lit(1)).alias("_houses"))
    programs = F.array(*[F.lit(p) for p in ONLINE_PROGRAMS])
    picked = (linked.crossJoin(n_houses)
              .withColumn("_slot", F.floor(seeded_unit(seed, F.col("request_id")) * F.col("_houses")).cast("bigint"))
              .join(F.broadcast(houses), "_slot").drop("_slot", "_houses")
              .withColumn("program_area", F.element_at(
                  programs, (F.floor(seeded_unit(seed + 1, F.col("request_id")) * len(ONLINE_PROGRAMS)) + 1)
                  .cast("int"))))
    gifts = append_with_keys(donations, picked, "donation_id", ["request_id"]).select(
        "request_id", "donation_id", "supporter_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("amount").cast("decimal(18,2)").alias("estimated_value"), F.lit("Monetary").alias("donation_type"),
        F.lit("Website").alias("campaign_name"), F.lit("Website").alias("channel_source"),
        F.lit("PHP").alias("currency_code"), F.lit(False).alias("is_recurring"), "safehouse_id", "program_area",
        F.col("request_date").alias("donation_date"))
    allocs = append_with_keys(allocations, gifts, "allocation_id", ["request_id"]).select(
        "allocation_id", "donation_id", "safehouse_id", "program_area",
        F.col("amount").alias("amount_allocated"), F.col("donation_date").alias("allocation_date"))
    return gifts, allocs, refused
