import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from caseflow.operators import maintenance
from caseflow.plans import monthly_figures
from caseflow.session import lasting_path
from caseflow.sources import donor_copies
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables
from tests.oracle import assert_matches

CASES = [(maintenance.merge_duplicate_supporters_job, maintenance.MERGE_DUPLICATE_SUPPORTERS_SQL),
         (monthly_figures.publish_impact_snapshots_job, monthly_figures.PUBLISH_IMPACT_SNAPSHOTS_SQL),
         (maintenance.reconcile_occupancy_job, maintenance.RECONCILE_OCCUPANCY_SQL), (donor_copies.export_donor_data_job, donor_copies.EXPORT_DONOR_DATA_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["merge", "snapshots", "occupancy", "copies"])
def test_results_match_sql(spark, root, odd_root, job, sql):
    assert_matches(job(spark, root), sql, root)
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_merged_tables_keep_all_gifts_and_merge_once(spark, root):
    maintenance.merge_duplicate_supporters_job(spark, root)
    store, t = SnapshotStore(spark, lasting_path(spark, root, "merged-supporters")), Tables(spark, root)
    supporters, donations = store.read("supporters"), store.read("donations")
    assert maintenance.duplicate_supporters(supporters).isEmpty() and not maintenance.duplicate_supporters(t.supporters).isEmpty()
    sums = [F.count("*"), F.sum("amount"), F.count("supporter_id")]
    assert donations.agg(*sums).collect() == t.donations.agg(*sums).collect()
    kept = t.supporters.join(supporters.select("supporter_id"), "supporter_id", "left_semi").select(*supporters.columns)
    assert kept.exceptAll(supporters).isEmpty() and supporters.exceptAll(kept).isEmpty()
    gone = t.supporters.join(supporters, "supporter_id", "left_anti")
    assert donations.join(gone, "supporter_id", "left_semi").isEmpty()


def test_month_published_again_replaces_its_snapshot(spark, tmp_path):
    def figures(*rows):
        return spark.createDataFrame(rows, "snapshot_date date, total_residents bigint, avg_health_score double, avg_education_progress double, "
                                           "donations_total_for_month decimal(28,2)")
    store = SnapshotStore(spark, str(tmp_path))
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    monthly_figures.publish_impact_snapshots(store, figures((may, 1200, 3.456, 50.0, None), (june, 7, 0.0, 0.0, None)).fillna({"total_residents": 0})
                                             .withColumn("donations_total_for_month", F.lit(5).cast("decimal(28,2)")))
    monthly_figures.publish_impact_snapshots(store, figures((june, 8, 4.125, 61.239, None)).withColumn("donations_total_for_month", F.lit(1234.5).cast("decimal(28,2)")))
    rows = {row["snapshot_date"]: row for row in store.read("public_impact_snapshots").collect()}
    assert set(rows) == {may, june} and rows[may]["headline"] == "Our impact in May 2024"
    assert rows[may]["summary_text"].startswith("1,200 residents")
    payload = json.loads(rows[june]["metric_payload_json"])
    assert payload == {"snapshot_date": "2024-06-01", "total_residents": 8, "avg_health_score": 4.13, "avg_education_progress": 61.24, "donations_total_for_month": 1234.5}


def test_second_recount_finds_nothing_off(spark, root, tmp_path):
    store, t = SnapshotStore(spark, str(tmp_path)), Tables(spark, root)
    maintenance.reconcile_occupancy(store, t.safehouses, t.residents)
    corrected = store.read("safehouses")
    assert corrected.schema == t.safehouses.schema
    assert corrected.drop("current_occupancy").exceptAll(t.safehouses.drop("current_occupancy")).isEmpty()
    again = maintenance.reconcile_occupancy(store, corrected, t.residents)
    assert again.where("difference is null or difference != 0").isEmpty() and again.count() == t.safehouses.count()


def test_copies_hold_whole_rows_of_their_owner(spark, tmp_path):
    # Made-up supporters and gifts.
    supporters = spark.createDataFrame([(1, " Ana@x.org ", None), (2, "ana@X.org", "A"), (3, " ", "B"), (4, "bo@x.org", "C")], "supporter_id long, email string, name string")
    donations = spark.createDataFrame([(10, 1, 5), (11, 2, None), (12, 3, 7), (13, None, 9)], "donation_id long, supporter_id long, amount int")
    allocations = spark.createDataFrame([(100, 10), (101, 10), (102, 12), (103, 13)], "allocation_id long, donation_id long")
    folder, report = donor_copies.export_donor_copies(donor_copies.rows_by_email(supporters, donations, allocations), str(tmp_path))
    assert {tuple(row) for row in report.collect()} == {("ana@x.org", 2, 2, 2), ("bo@x.org", 1, 0, 0)}
    lines = [json.loads(row.value) for row in spark.read.text([f"{folder}/supporters", f"{folder}/donations"]).collect()]
    assert {"email": "ana@x.org", "table": "supporters", "row": {"supporter_id": 1, "email": " Ana@x.org ", "name": None}} in lines
    assert {"email": "ana@x.org", "table": "donations", "row": {"donation_id": 11, "supporter_id": 2, "amount": None}} in lines
