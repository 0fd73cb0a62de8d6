"""Reports and measures on empty, one-sided and perfectly correlated input."""

import datetime as dt

import pytest

from caseflow.operators import evaluation, maintenance
from caseflow.plans import reports, statistics
from caseflow.sources.snapshots import SnapshotStore
from caseflow.sources.tables import Tables


def test_outcomes_of_a_year_without_rows_are_zero(spark, root):
    t = Tables(spark, root)
    rows = reports.outcome_indicators(t.health_wellbeing_records, t.education_records, t.residents, t.incident_reports, 1990).collect()
    assert [row["pct"] for row in rows] == [0] * 5


def test_summary_of_empty_sides_is_zero(spark):
    donors = spark.createDataFrame([], "lapse boolean, predicted_giving double")
    residents = spark.createDataFrame([], "predicted_progress double, risk_label string")
    assert set(evaluation.prediction_summary(donors, residents).first()) == {0}


@pytest.mark.parametrize("sign", [1, -1])
def test_perfect_correlation(spark, sign):
    row = statistics.pearson(spark.createDataFrame([(float(i), float(sign * i)) for i in range(5)], "x double, y double"), "x", "y").first()
    assert tuple(row) == (5, sign, 0.0)


def test_edited_allocations_keep_their_other_columns(spark, root):
    allocations = Tables(spark, root).donation_allocations
    before = {row["allocation_id"]: row for row in allocations.where("allocation_notes is not null and donation_id is not null").collect()}
    edits = allocations.select("donation_id").distinct().selectExpr("donation_id", "'Education' as program_area", "5.0 as amount")
    after, _ = maintenance.upsert_allocations(allocations, edits, dt.date(2026, 1, 1))
    kept = [row for row in after.collect() if row["allocation_id"] in before]
    assert kept and all(row["allocation_notes"] == before[row["allocation_id"]]["allocation_notes"] for row in kept)


def test_store_without_commits_has_no_version(spark, tmp_path):
    assert SnapshotStore(spark, str(tmp_path / "none")).latest_version() is None


def test_groups_without_values_keep_their_row(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 5.0)], "level string, x double")
    found = {row["level"]: (row["mean"], row["median"], row["count"]) for row in statistics.grouped_stats(rows, "level", "x").collect()}
    assert found == {"a": (2.0, 2.0, 2), "b": (None, None, 0)}
    posts = spark.createDataFrame([("A", "p", None, None), ("B", "p", None, 0.5)], "platform string, post_type string, content_topic string, engagement_rate double")
    found = {(row["dimension"], row["value"]): row["posts"] for row in statistics.engagement_by_platform(posts).collect()}
    assert found == {("platform", "A"): 0, ("platform", "B"): 1, ("post_type", "p"): 1}


def test_independence_test_of_no_rows_has_a_row(spark):
    assert [tuple(row) for row in statistics.chi_squared(spark.createDataFrame([], "a string, b string"), "a", "b").collect()] == [(0.0, 0, None)]


def test_classes_that_never_occur_are_reported(spark):
    predictions = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    rows = {row["row_label"]: row for row in evaluation.classification_report(predictions, classes=["0", "1"]).collect()}
    assert (rows["1"]["support"], rows["1"]["tp"], rows["1"]["f1"]) == (0, 0, 0.0)
    assert (rows["macro avg"]["f1"], rows["weighted avg"]["f1"], rows["accuracy"]["f1"]) == (0.5, 1.0, 1.0)


def test_each_table_is_read_once_for_reference_checks(spark, root):
    plan = statistics.key_integrity_job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    tables = {table for pair in statistics.KEY_PAIRS for table in (pair[0], pair[2])}
    assert plan.count("Relation [") == len(tables)
