"""Checked loads: typed tables in, loaded tables plus a quarantine of rejected rows out.

Per table: exact repeated rows are reduced to one copy (whole rows are compared
only where a key repeats); remaining rows are
rejected (first failing rule kept) when a required column is NULL, when two
different rows share a key, or when a reference does not resolve. Children
are checked against the parents actually loaded. All loaded tables and the
quarantine are committed together as one snapshot version.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import lasting_path
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import KEYS, Tables, row_fingerprint

#: Columns that must never be NULL, per table (the tables' NOT NULL constraints).
REQUIRED = {
    "safehouses": ["name", "safehouse_code", "safehouse_id"],
    "supporters": ["supporter_id"],
    "donations": ["donation_date", "donation_id", "is_recurring"],
    "donation_allocations": ["allocation_date", "allocation_id", "amount_allocated", "donation_id"],
    "residents": ["family_indigenous", "family_informal_settler", "family_is_4ps", "family_parent_pwd",
                  "family_solo_parent", "has_special_needs", "is_pwd", "resident_id", "safehouse_id",
                  "sub_cat_at_risk", "sub_cat_child_labor", "sub_cat_child_with_hiv", "sub_cat_cicl",
                  "sub_cat_orphaned", "sub_cat_osaec", "sub_cat_physical_abuse", "sub_cat_sexual_abuse",
                  "sub_cat_street_child", "sub_cat_trafficked"],
    "education_records": ["education_record_id", "record_date", "resident_id"],
    "health_wellbeing_records": ["dental_checkup_done", "health_record_id", "medical_checkup_done",
                                 "psychological_checkup_done", "record_date", "resident_id"],
    "process_recordings": ["concerns_flagged", "progress_noted", "recording_id", "referral_made", "resident_id",
                           "session_date"],
    "home_visitations": ["follow_up_needed", "resident_id", "safety_concerns_noted", "visit_date",
                         "visitation_id"],
    "incident_reports": ["follow_up_required", "incident_date", "incident_id", "resident_id", "resolved",
                         "safehouse_id"],
    "intervention_plans": ["plan_id", "resident_id"],
    "social_media_posts": ["created_at", "post_id"],
    "safehouse_monthly_metrics": ["metric_id", "month_end", "month_start", "safehouse_id"],
}

CASE_CHILDREN = ["education_records", "health_wellbeing_records", "process_recordings", "home_visitations",
                 "incident_reports", "intervention_plans"]


def check_rows(df: DataFrame, table: str, references: list[tuple[str, DataFrame, str]],
               required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Reduce exact copies, then tag each row with its first failing rule.

    ``references`` lists (column, parent keys frame, rule name); a non-NULL
    value missing from the parent keys fails the rule. Returns (distinct
    rows with ``_rule``, one-row frame with rows_read and duplicates_dropped).
    """
    key = KEYS[table]
    required = REQUIRED[table] if required is None else required
    repeated = (df.select(key, row_fingerprint(df).alias("_row")).groupBy(key).agg(
        F.count("*").alias("_copies"), (F.min("_row") != F.max("_row")).alias("_shared")).where("_copies > 1").drop("_copies"))
    known = df.join(repeated, key, "left")
    once = F.col("_shared").isNull() & F.col(key).isNotNull()
    tagged = known.where(once).unionAll(known.where(~once).dropDuplicates())
    rule: Column = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in required]
    checks.append((F.coalesce(F.col("_shared"), F.lit(False)), "duplicate_key"))
    for i, (col, parent, name) in enumerate(references):
        hits = parent.select(F.col(parent.columns[0]).alias(f"_ref{i}")).distinct()
        # Rows without a reference match nothing. They are dealt by their own key, as one task would get all of them otherwise.
        tagged = tagged.join(hits, (F.coalesce(col, key) == F.col(f"_ref{i}")) & F.col(col).isNotNull(), "left")
        checks.append((F.col(col).isNotNull() & F.col(f"_ref{i}").isNull(), name))
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    tagged = tagged.withColumn("_rule", rule).drop("_shared", *[f"_ref{i}" for i in range(len(references))])
    # Both are one-row aggregates.
    counts = df.agg(F.count("*").alias("rows_read")).crossJoin(tagged.agg(F.count("*").alias("_distinct"))).select(
        "rows_read", (F.col("rows_read") - F.col("_distinct")).alias("duplicates_dropped"))
    return tagged, counts


def _quarantine(table: str, tagged: DataFrame) -> DataFrame:
    rejected = tagged.filter(F.col("_rule").isNotNull())
    key = KEYS[table]
    return rejected.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                           F.col("_rule").alias("failed_rule"),
                           F.to_json(F.struct(*[F.col(c) for c in rejected.columns if c != "_rule"])).alias("row"))


def _load(spark: SparkSession, staged: list[tuple[str, DataFrame, DataFrame]], out: str) -> tuple[str, DataFrame]:
    """Commit loaded tables and the quarantine together; return (version, report).

    Checked rows are kept on disk meanwhile: the loaded table, the quarantine, the
    counts and the checks of other tables' references all read them.
    """
    store = SnapshotStore(spark, out)
    for _, tagged, _ in staged:
        tagged.persist(StorageLevel.DISK_ONLY)
    try:
        frames = {name: tagged.filter(F.col("_rule").isNull()).drop("_rule") for name, tagged, _ in staged}
        frames["quarantine"] = reduce(DataFrame.unionByName, [_quarantine(name, tagged) for name, tagged, _ in staged])
        version = store.commit(frames, {"kind": "load"})
        read = {name: counts.first() for name, _, counts in staged}
    finally:
        for _, tagged, _ in staged:
            tagged.unpersist()
    rejected = {r.table_name: r.n for r in store.read("quarantine", version).groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    rows = [(name, read[name].rows_read, store.read(name, version).count(), rejected.get(name, 0), read[name].duplicates_dropped) for name in read]
    return version, spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, duplicates_dropped bigint")


def load_case_records(spark: SparkSession, t: Tables, out: str) -> tuple[str, DataFrame]:
    """Residents first (checked against safehouses), then the six case tables against loaded residents."""
    houses = t.safehouses.select("safehouse_id")
    res_tagged, res_counts = check_rows(t.residents, "residents", [("safehouse_id", houses, "unknown_safehouse")])
    loaded_residents = res_tagged.filter(F.col("_rule").isNull()).select("resident_id")
    staged = [("residents", res_tagged, res_counts)]
    for child in CASE_CHILDREN:
        refs = [("resident_id", loaded_residents, "unknown_resident")]
        if child == "incident_reports":
            refs.append(("safehouse_id", houses, "unknown_safehouse"))
        tagged, counts = check_rows(t.get(child), child, refs)
        staged.append((child, tagged, counts))
    return _load(spark, staged, out)


def load_donor_records(spark: SparkSession, t: Tables, out: str) -> tuple[str, DataFrame]:
    """Supporters, then donations (supporter and post references), then allocations."""
    sup_tagged, sup_counts = check_rows(t.supporters, "supporters", [])
    loaded_sup = sup_tagged.filter(F.col("_rule").isNull()).select("supporter_id")
    posts = t.social_media_posts.select("post_id")
    don_tagged, don_counts = check_rows(t.donations, "donations", [
        ("supporter_id", loaded_sup, "unknown_supporter"), ("referral_post_id", posts, "unknown_post")])
    loaded_gifts = don_tagged.filter(F.col("_rule").isNull()).select("donation_id")
    alloc_tagged, alloc_counts = check_rows(t.donation_allocations, "donation_allocations", [
        ("donation_id", loaded_gifts, "unknown_donation"),
        ("safehouse_id", t.safehouses.select("safehouse_id"), "unknown_safehouse")])
    return _load(spark, [("supporters", sup_tagged, sup_counts), ("donations", don_tagged, don_counts),
                         ("donation_allocations", alloc_tagged, alloc_counts)], out)


def load_social_posts(spark: SparkSession, t: Tables, out: str) -> tuple[str, DataFrame]:
    tagged, counts = check_rows(t.social_media_posts, "social_media_posts", [])
    return _load(spark, [("social_media_posts", tagged, counts)], out)


def ingest_case_records_job(spark: SparkSession, root: str) -> DataFrame:
    _, report = load_case_records(spark, Tables(spark, root), lasting_path(spark, root, "case-load"))
    return report


def ingest_donor_records_job(spark: SparkSession, root: str) -> DataFrame:
    _, report = load_donor_records(spark, Tables(spark, root), lasting_path(spark, root, "donor-load"))
    return report


def ingest_social_posts_job(spark: SparkSession, root: str) -> DataFrame:
    out = lasting_path(spark, root, "post-load")
    version, _ = load_social_posts(spark, Tables(spark, root), out)
    posts = SnapshotStore(spark, out).read("social_media_posts", version)
    return posts.select("post_id", "created_at", "platform", "is_boosted", "engagement_rate", "donation_referrals")


def dataset_manifest(spark: SparkSession, root: str, expected: list[str]) -> DataFrame:
    """Row count per expected table; absent tables are marked and counted as NULL."""
    from caseflow.sources.tables import read_table

    rows = None
    for name in expected:
        try:
            df = read_table(spark, root, name)
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            part = spark.createDataFrame([(name, False, None)], "table_name string, present boolean, row_count bigint")
        rows = part if rows is None else rows.unionByName(part)
    return rows


EXPECTED_TABLES = ["safehouses", "supporters", "donations", "donation_allocations", "residents",
                   "education_records", "health_wellbeing_records", "process_recordings", "home_visitations",
                   "incident_reports", "intervention_plans", "social_media_posts", "in_kind_donation_items",
                   "safehouse_monthly_metrics", "partners", "partner_assignments", "public_impact_snapshots"]


def dataset_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_manifest(spark, root, EXPECTED_TABLES)
