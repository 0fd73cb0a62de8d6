import math
import threading

import pytest
from pyspark.sql import functions as F
from caseflow.plans import statistics as S
from caseflow.plans import training as T
from caseflow.sources.export import export_json
from caseflow.sources.tables import Tables


def test_engagement_leaderboard_laws(spark, root):
    board = T.retrain_engagement_job(spark, root).collect()
    assert {r.candidate for r in board} == {"ridge", "forest", "boosting"}
    assert all(r.folds == 5 for r in board)
    assert sum(r.selected for r in board) == 1
    best = [r for r in board if r.selected][0]
    assert best.score_mean == min(r.score_mean for r in board)


def test_saved_engagement_model_scores_identically_twice(spark, root):
    path = T.ensure_model(spark, root, "engagement")
    frame = T.engagement_training_frame(Tables(spark, root))
    a = T.score(spark, path, frame).select("post_id", "prediction").collect()
    b = T.score(spark, path, frame).select("post_id", "prediction").collect()
    assert sorted(a) == sorted(b) and len(a) == frame.count()


def test_target_correlations_match_numpy(spark, root):
    import numpy as np
    from caseflow.plans.features import PROGRESS_NUMERIC, progress_frame
    frame = progress_frame(Tables(spark, root), "deployed").toPandas()
    got = {r.feature: r for r in S.target_correlations_job(spark, root).collect()}
    for f, r in got.items():
        both = frame[[f, "mean_progress"]].dropna()
        assert len(both) == r.n >= 30
        assert math.isclose(r.r, np.corrcoef(both[f], both["mean_progress"])[0, 1], rel_tol=1e-6)
    assert len(got) <= 10 and set(got) <= set(PROGRESS_NUMERIC)


def test_json_export_omits_nulls_and_reads_back(spark, tmp_path):
    import datetime as dt
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 2)), (2, "x", None)], "a int, b string, d date")
    folder, report = export_json({"part": df}, str(tmp_path / "out"))
    r = report.collect()[0]
    assert r.rows_written == r.rows_read_back == 2
    lines = sorted(spark.read.text(f"{folder}/part").collect())
    assert lines[0].value == '{"a":1,"d":"2024-01-02"}' and lines[1].value == '{"a":2,"b":"x"}'


def test_feature_frames_have_no_violations(spark, root):
    from caseflow.plans.features import feature_frame_checks_job
    rows = feature_frame_checks_job(spark, root).collect()
    assert rows and all(r.violations == 0 for r in rows)


def test_donor_scores_obey_their_laws(spark, root):
    rows = T.score_donors_job(spark, root).collect()
    assert len(rows) == Tables(spark, root).supporters.count()
    assert len({r.supporter_id for r in rows}) == len(rows)
    for r in rows:
        assert None not in (r.p_retained, r.p_lapsed, r.predicted_class, r.predicted_giving)
        assert 0 <= r.p_retained <= 1 and math.isclose(r.p_retained + r.p_lapsed, 1.0)
        assert r.predicted_class == ("retained" if r.p_retained >= 0.5 else "lapsed")
    again = T.score_donors_job(spark, root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_missing_models_are_trained_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(T, "ensure_model", lambda spark, root, name: both.wait() and name or name)
    assert T.ensure_models(spark, "anywhere", "retention", "giving") == ["retention", "giving"]


def test_overfit_check_refits_only_candidates_that_were_not_selected(spark, root, monkeypatch):
    saved = {name: T.load_bundle(spark, T.ensure_model(spark, root, name)) for name in ("retention", "giving")}
    refitted = []

    def fit(spec, candidate, data):
        refitted.append((spec.name, candidate))
        return saved[spec.name][0]
    monkeypatch.setattr(T, "fit_pipeline", fit)
    rows = T.overfit_gap_scores(spark, root).collect()
    every = {(name, candidate) for name in saved for candidate in T.SPECS[name].candidates}
    assert {(r.model, r.candidate) for r in rows} == every and len(rows) == 6
    assert sorted(refitted) == sorted(every - {(name, manifest["candidate"]) for name, (_, manifest) in saved.items()})


def test_overfit_rating_rules(spark):
    from caseflow.operators.evaluation import overfit_gap
    rows = [("retention", "a", "accuracy", 0.95, 0.80), ("retention", "b", "accuracy", 0.85, 0.80),
            ("retention", "c", "accuracy", 0.81, 0.80), ("giving", "d", "mae", 600.0, 1000.0),
            ("giving", "e", "mae", 800.0, 1100.0), ("giving", "f", "mae", 900.0, 1000.0)]
    df = spark.createDataFrame(rows, "model string, candidate string, metric string, train_score double, "
                                     "held_out_score double")
    got = {r.candidate: (round(r.gap, 6), r.rating) for r in overfit_gap(df).collect()}
    assert got == {"a": (0.15, "high"), "b": (0.05, "moderate"), "c": (0.01, "low"),
                   "d": (400.0, "high"), "e": (300.0, "moderate"), "f": (100.0, "low")}
