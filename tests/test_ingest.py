from collections import Counter

from pyspark.sql import functions as F

from caseflow.sources import ingest
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables


def test_case_load_accounts_for_every_row(spark, odd_root):
    report = {r.table_name: r for r in ingest.ingest_case_records_job(spark, odd_root).collect()}
    assert set(report) == {"residents"} | set(ingest.CASE_CHILDREN)
    t = Tables(spark, odd_root)
    for name, r in report.items():
        assert r.rows_read == t.get(name).count()
        assert r.rows_read == r.rows_loaded + r.rows_rejected + r.duplicates_dropped


def test_donor_load_rejects_broken_references(spark, odd_root, tmp_path):
    t = Tables(spark, odd_root)
    version, report = ingest.load_donor_records(spark, t, str(tmp_path / "load"))
    rows = {r.table_name: r for r in report.collect()}
    for r in rows.values():
        assert r.rows_read == r.rows_loaded + r.rows_rejected + r.duplicates_dropped
    store = SnapshotStore(spark, str(tmp_path / "load"))
    gifts = store.read("donations", version)
    sups = store.read("supporters", version)
    orphans = gifts.filter("supporter_id is not null").join(sups, "supporter_id", "left_anti").count()
    assert orphans == 0
    allocs = store.read("donation_allocations", version)
    assert allocs.join(gifts, "donation_id", "left_anti").count() == 0


def test_rerun_commits_identical_tables(spark, odd_root, tmp_path):
    t = Tables(spark, odd_root)
    out = str(tmp_path / "posts")
    v1, _ = ingest.load_social_posts(spark, t, out)
    v2, _ = ingest.load_social_posts(spark, t, out)
    store = SnapshotStore(spark, out)
    assert store.latest_version() == v2 and v2 > v1
    a = store.read("social_media_posts", v1)
    b = store.read("social_media_posts", v2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_posts_load_keeps_one_copy_and_drops_conflicting_keys(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, ts, "A"), (1, ts, "A"), (2, ts, "B"), (2, ts, "C"), (3, None, "D")]
    df = spark.createDataFrame(rows, "post_id long, created_at timestamp_ntz, platform string")
    tagged, counts = ingest.check_rows(df, "social_media_posts", [])
    got = {(r.post_id, r.platform): r._rule for r in tagged.collect()}
    assert got == {(1, "A"): None, (2, "B"): "duplicate_key", (2, "C"): "duplicate_key",
                   (3, "D"): "missing_created_at"}
    c = counts.collect()[0]
    assert (c.rows_read, c.duplicates_dropped) == (5, 1)


def test_rows_without_a_reference_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Row 7 refers to itself as a post, row 8 to an unknown one; the others to none.
        gifts = spark.range(400).select(F.col("id").alias("donation_id"), F.when(F.col("id").isin(7, 8), F.col("id")).alias("post_id"))
        tagged, _ = ingest.check_rows(gifts, "donations", [("post_id", spark.createDataFrame([(7,), (9,)], "post_id long"), "unknown_post")], [])
        rows = tagged.select("donation_id", "post_id", "_rule", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.donation_id for r in rows if r._rule} == {8} and len(rows) == 400 and tagged.columns == ["donation_id", "post_id", "_rule"]
    assert max(Counter(r.part for r in rows).values()) < 200


def test_manifest_marks_absent_tables(spark, root):
    rows = {r.table_name: r for r in ingest.dataset_manifest_job(spark, root).collect()}
    assert len(rows) == 17
    assert rows["partners"].present is False and rows["partners"].row_count is None
    assert rows["donations"].present is True and rows["donations"].row_count > 0
