import datetime as dt

import pytest

from caseflow.plans import features as FT
from caseflow.sources.tables import Tables
from tests.oracle import assert_matches

CASES = [
    (FT.donor_features_job, FT.DONOR_FEATURES_SQL),
    (FT.donor_training_frame_job, FT.DONOR_TRAINING_FRAME_SQL),
    (FT.gift_variability_job, FT.GIFT_VARIABILITY_SQL),
    (FT.clean_giving_features_job, FT.CLEAN_GIVING_FEATURES_SQL),
    (FT.collapse_rare_programs_job, FT.COLLAPSE_RARE_PROGRAMS_SQL),
    (FT.parse_durations_job, FT.PARSE_DURATIONS_SQL),
    (FT.education_checkin_pairs_job, FT.EDUCATION_CHECKIN_PAIRS_SQL),
    (FT.checkin_history_features_job, FT.CHECKIN_HISTORY_FEATURES_SQL),
    (FT.post_calendar_features_job, FT.POST_CALENDAR_FEATURES_SQL),
    (FT.engagement_frame_job, FT.ENGAGEMENT_FRAME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_parse_duration_rules(spark):
    texts = ["15 Years 9 months", "2 years", "9 months", "about 2 Years", None, " 3 Years 1 month extra",
             "4years2months", "7 YEARS", "1 Year"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(FT.parse_duration("t")).collect()]
    assert got == [15.75, 2.0, None, None, None, 3 + 1 / 12, 4 + 2 / 12, None, 1.0]


def test_future_events_never_change_history(spark, root):
    t = Tables(spark, root)
    full = {r.education_record_id: r for r in FT.checkin_history_features(t).collect()}

    class Cut:
        """The same tables with every event dated after 2023-06-30 removed."""

        def __init__(self, base):
            self.base = base

        def get(self, name):
            return getattr(self, name)

        def __getattr__(self, name):
            df = getattr(self.base, name)
            date_col = {"incident_reports": "incident_date", "home_visitations": "visit_date",
                        "process_recordings": "session_date", "health_wellbeing_records": "record_date"}.get(name)
            if date_col:
                return df.filter(f"{date_col} <= date'2023-06-30'")
            if name == "intervention_plans":
                return df.filter("updated_at <= timestamp_ntz'2023-06-30 00:00:00'")
            return df

    pairs = FT.education_checkin_pairs(t.education_records).filter("record_date <= date'2023-06-30'")
    cut = {r.education_record_id: r for r in
           FT.checkin_history(pairs.select("resident_id", "record_date", "education_record_id"), Cut(t))
           .select(*FT.CHECKIN_HISTORY_COLUMNS).collect()}
    assert cut
    for k, row in cut.items():
        assert row == full[k]


def test_trajectory_frame_has_all_features(spark, root):
    df = FT.trajectory_frame_job(spark, root)
    assert len(FT.TRAJECTORY_NUMERIC) == 23 and len(FT.TRAJECTORY_CATEGORICAL) == 9
    assert set(FT.TRAJECTORY_NUMERIC + FT.TRAJECTORY_CATEGORICAL + ["next_progress"]) <= set(df.columns)
    assert df.count() == FT.education_checkin_pairs_job(spark, root).count()


def test_progress_frame_has_all_features(spark, root):
    df = FT.progress_frame_job(spark, root)
    assert len(FT.PROGRESS_NUMERIC) == 34 and len(FT.PROGRESS_CATEGORICAL) == 16
    assert df.filter("mean_progress is null").count() == 0
    assert df.select("resident_id").distinct().count() == df.count()


def test_resident_features_one_row_per_resident(spark, odd_root):
    t = Tables(spark, odd_root)
    df = FT.resident_features(t, dt.date(2026, 1, 1))
    assert df.count() == t.residents.count()


def test_causal_frame_fills_numbers_with_medians(spark, odd_root):
    df = FT.causal_frame(Tables(spark, odd_root).social_media_posts)
    for c in FT.CAUSAL_NUMERIC:
        assert df.filter(f"{c} is null").count() == 0
    assert df.filter("trim(call_to_action_type) = '' or call_to_action_type is null").count() == 0


def test_exploratory_trajectory_has_attendance(spark, odd_root):
    t = Tables(spark, odd_root)
    found = {r.education_record_id: r.windowed_attendance_rate for r in FT.trajectory_frame(t, "exploratory").collect()}
    known = FT.checkin_attendance_history(t.education_records, FT.education_checkin_pairs(t.education_records)).collect()
    assert found and found == {r.education_record_id: r.windowed_attendance_rate for r in known}
