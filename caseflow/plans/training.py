"""The seven models: their frames, candidates, retraining jobs and batch scoring.

Candidate settings follow the production trainers (trees / depth / rate /
subsample / minimum leaf). Saved models live under the session's shared
checkpoint folder, one folder per table root and model, each a series of
committed versions.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.edge import edge_record
from caseflow.operators.evaluation import prediction_summary, seeded_unit
from caseflow.operators.ranking import exact_quantiles
from caseflow.plans import features as FT
from caseflow.plans.models import (ModelSpec, _predict, _prepare, bundle_exists, fit_pipeline, fold_scores,
                                   held_out_predictions, latest_bundle, load_bundle, macro_f1, one_hot, score, stored_rows,
                                   train_and_save)
from caseflow.session import lasting_path
from caseflow.sources.tables import Tables, unique_rows

AS_OF = dt.date(2026, 1, 1)

RETENTION = ModelSpec(
    "retention", FT.RETENTION_NUMERIC, FT.RETENTION_CATEGORICAL, "is_retained", "classification", "supporter_id",
    stratify=True, candidates={
        "logistic": {"kind": "logistic", "C": 1.0},
        "forest": {"kind": "forest", "trees": 150, "depth": 6, "min_leaf": 2},
        "boosting": {"kind": "boosting", "trees": 150, "depth": 4, "rate": 0.08},
    })

GIVING = ModelSpec(
    "giving", FT.GIVING_NUMERIC, FT.GIVING_CATEGORICAL, "total_monetary_value", "regression", "supporter_id",
    candidates={
        "ridge": {"kind": "ridge", "alpha": 5.0},
        "forest": {"kind": "forest", "trees": 200, "depth": 5, "min_leaf": 4},
        "boosting": {"kind": "boosting", "trees": 120, "depth": 3, "rate": 0.08, "subsample": 0.9},
    })

_POST_REGRESSORS = {
    "ridge": {"kind": "ridge", "alpha": 1.0},
    "forest": {"kind": "forest", "trees": 200, "depth": 6, "min_leaf": 5},
    "boosting": {"kind": "boosting", "trees": 80, "depth": 3, "rate": 0.08, "subsample": 0.8, "min_leaf": 5},
}

ENGAGEMENT = ModelSpec("engagement", FT.ENGAGEMENT_NUMERIC, FT.POST_CATEGORICAL, "engagement_rate", "regression",
                       "post_id", candidates=_POST_REGRESSORS)

REFERRAL_COUNT = ModelSpec(
    "referral_count", FT.ENGAGEMENT_NUMERIC + FT.REFERRAL_EXTRA + ["referred_gifts", "referred_value"],
    FT.POST_CATEGORICAL, "donation_referrals", "regression", "post_id", candidates=_POST_REGRESSORS)

REFERRED_GIFT = ModelSpec(
    "referred_gift", FT.ENGAGEMENT_NUMERIC + FT.REFERRAL_EXTRA, FT.POST_CATEGORICAL, "has_referred_gift",
    "classification", "post_id", stratify=True, candidates={
        "logistic": {"kind": "logistic", "C": 1.0},
        "forest": {"kind": "forest", "trees": 200, "depth": 4, "min_leaf": 5},
        "boosting": {"kind": "boosting", "trees": 150, "depth": 4, "rate": 0.08, "min_leaf": 5},
    })

PROGRESS = ModelSpec(
    "progress", FT.PROGRESS_NUMERIC, FT.PROGRESS_CATEGORICAL, "mean_progress", "regression", "resident_id",
    candidates={
        "ridge": {"kind": "ridge", "alpha": 200.0},
        "forest": {"kind": "forest", "trees": 200, "depth": 3, "min_leaf": 8, "features": "sqrt", "rows": 0.8},
        "boosting": {"kind": "boosting", "trees": 60, "depth": 2, "rate": 0.05, "subsample": 0.7, "min_leaf": 8,
                     "features": "0.4"},
    })

TRAJECTORY = ModelSpec(
    "trajectory", FT.TRAJECTORY_NUMERIC, FT.TRAJECTORY_CATEGORICAL, "next_progress", "regression",
    "education_record_id", group="resident_id", candidates={
        "ridge": {"kind": "ridge", "alpha": 10.0},
        "forest": {"kind": "forest", "trees": 300, "depth": 3, "min_leaf": 5},
        "boosting": {"kind": "boosting", "trees": 100, "depth": 2, "rate": 0.05, "subsample": 0.8, "min_leaf": 5},
    })

SPECS = {s.name: s for s in (RETENTION, GIVING, ENGAGEMENT, REFERRAL_COUNT, REFERRED_GIFT, PROGRESS, TRAJECTORY)}


# ---------------------------------------------------------------- training frames

def retention_frame(t: Tables) -> DataFrame:
    frame = FT.donor_training_frame(t.supporters, t.donations, t.donation_allocations, FT.SNAPSHOT)
    return frame.withColumn("avg_monetary_value", F.when(F.col("frequency") == 0, F.lit(0.0))
                            .otherwise(F.col("avg_monetary_value"))) \
        .withColumn("top_program_interest", FT.clean_category("top_program_interest"))


def giving_frame(t: Tables) -> DataFrame:
    return FT.clean_giving_features(
        FT.donor_training_frame(t.supporters, t.donations, t.donation_allocations, FT.SNAPSHOT))


def engagement_training_frame(t: Tables) -> DataFrame:
    return FT.engagement_frame(t.social_media_posts)


def referral_training_frame(t: Tables) -> DataFrame:
    return FT.referral_frame(t.social_media_posts, t.donations)


def progress_training_frame(t: Tables) -> DataFrame:
    return FT.progress_frame(t, "deployed")


def trajectory_training_frame(t: Tables) -> DataFrame:
    return FT.trajectory_frame(t, "deployed")


FRAMES = {"retention": retention_frame, "giving": giving_frame, "engagement": engagement_training_frame,
          "referral_count": referral_training_frame, "referred_gift": referral_training_frame,
          "progress": progress_training_frame, "trajectory": trajectory_training_frame}


def model_path(spark: SparkSession, root: str, name: str) -> str:
    return lasting_path(spark, root, f"models/{name}")


def _trajectory_threshold(held_out: DataFrame) -> dict:
    """First quartile of per-resident mean out-of-fold predictions: the at-risk threshold."""
    per = held_out.groupBy("resident_id").agg(F.avg("prediction").alias("m"))
    q = exact_quantiles(per, [], "m", [0.25]).collect()[0]["q_0"]
    return {"threshold": q}


def retrain(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Cross-validate the candidates, refit the winner, save, reload and verify; return the leaderboard."""
    t = Tables(spark, root)
    spec = SPECS[name]
    frame = FRAMES[name](t)
    extra_fn = None
    if name == "trajectory":
        extra_fn = _trajectory_threshold
    elif name == "giving":
        # Supporters without gifts count as the longest absent, when scored as well.
        def extra_fn(_held_out: DataFrame) -> dict:
            return {"highest_recency": frame.agg(F.max("recency_days").cast("double")).collect()[0][0]}
    return train_and_save(spec, frame, model_path(spark, root, name), extra_fn)


def ensure_model(spark: SparkSession, root: str, name: str) -> str:
    path = model_path(spark, root, name)
    if not bundle_exists(spark, path):
        retrain(spark, root, name)
    return path


def ensure_models(spark: SparkSession, root: str, *names: str) -> list[str]:
    """Paths of several models. Missing ones are trained two at a time: the short jobs of one leave cores to the other."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        return list(pool.map(lambda name: ensure_model(spark, root, name), names))


def retrain_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "retention")


def retrain_giving_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "giving")


def retrain_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "engagement")


def retrain_referral_count_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "referral_count")


def retrain_referred_gift_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "referred_gift")


def retrain_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "progress")


def retrain_trajectory_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root, "trajectory")


# ---------------------------------------------------------------- scoring

def score_donors(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Retention probabilities and predicted giving for every supporter as of ``as_of``."""
    t = Tables(spark, root)
    retention_model, giving_model = ensure_models(spark, root, "retention", "giving")
    feats = FT.donor_features(t.supporters, t.donations, t.donation_allocations, as_of)
    ret_in = feats.select(
        "supporter_id", F.col("frequency").cast("double").alias("frequency"),
        F.when(F.col("frequency") == 0, F.lit(0.0)).otherwise(F.col("avg_monetary_value")).alias("avg_monetary_value"),
        "social_referral_count", "is_recurring_donor",
        FT.clean_category("top_program_interest").alias("top_program_interest"))
    ret = score(spark, retention_model, ret_in).select(
        "supporter_id", F.col("p1").alias("p_retained"))
    _, manifest = load_bundle(spark, giving_model)
    giv_in = FT.clean_giving_features(feats, manifest["highest_recency"])
    giv = score(spark, giving_model, giv_in).select(
        "supporter_id", F.col("prediction").alias("predicted_giving"))
    return ret.join(giv, "supporter_id").select(
        "supporter_id", "p_retained", (1 - F.col("p_retained")).alias("p_lapsed"),
        F.when(F.col("p_retained") >= 0.5, "retained").otherwise("lapsed").alias("predicted_class"),
        "predicted_giving")


def latest_checkins(education: DataFrame) -> DataFrame:
    rows = unique_rows(education, "education_records").filter(
        F.col("record_date").isNotNull() & F.col("progress_percent").isNotNull())
    last = edge_record(rows.select("resident_id", "record_date", "education_record_id", "progress_percent",
                                   "education_level"), "resident_id", ["record_date", "education_record_id"],
                       last=True)
    return last.select("resident_id", "record_date", "education_record_id",
                       F.col("progress_percent").alias("current_progress"), "education_level")


def score_residents(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Predicted progress for every resident, and next-check-in progress with a risk label."""
    t = Tables(spark, root)
    progress_model, traj_path = ensure_models(spark, root, "progress", "trajectory")
    feats = FT.resident_features(t, as_of)
    prog = score(spark, progress_model, feats).select(
        "resident_id", F.col("prediction").alias("predicted_progress"))
    _, manifest = load_bundle(spark, traj_path)
    anchors = latest_checkins(t.education_records.filter(F.col("record_date") <= F.lit(as_of)))
    traj_in = FT.trajectory_frame(t, "deployed", anchors=anchors)
    traj = score(spark, traj_path, traj_in).join(
        traj_in.select("education_record_id", "resident_id"), "education_record_id").select(
        "resident_id", F.col("prediction").alias("predicted_next_progress"))
    threshold = manifest.get("threshold")
    thr = F.lit(threshold).cast("double")
    return (t.residents.select("resident_id").join(prog, "resident_id", "left").join(traj, "resident_id", "left")
            .withColumn("risk_label", F.when(F.col("predicted_next_progress").isNull() | thr.isNull(), F.lit(None))
                        .when(F.col("predicted_next_progress") <= thr, "At Risk").otherwise("On Track")))


def score_and_summarize(spark: SparkSession, root: str) -> DataFrame:
    ensure_models(spark, root, "retention", "giving", "progress", "trajectory")
    donors = score_donors(spark, root).select((F.col("predicted_class") == "lapsed").alias("lapse"),
                                              "predicted_giving")
    residents = score_residents(spark, root).select("predicted_progress", "risk_label")
    return prediction_summary(donors, residents)


def score_donors_job(spark: SparkSession, root: str) -> DataFrame:
    return score_donors(spark, root)


def score_residents_job(spark: SparkSession, root: str) -> DataFrame:
    return score_residents(spark, root)


def score_and_summarize_job(spark: SparkSession, root: str) -> DataFrame:
    return score_and_summarize(spark, root)


# ---------------------------------------------------------------- model inspection

def feature_importances(spark: SparkSession, path: str) -> DataFrame:
    """Tree importances, or absolute coefficients, per encoded feature name.

    A category has one for each value, or one in all where trees learnt from a large table.
    """
    model, manifest = load_bundle(spark, path)
    est = model.stages[-1]
    names = _encoded_names(model, manifest)
    if hasattr(est, "featureImportances"):
        values = est.featureImportances.toArray().tolist()
        kind = "importance"
    else:
        values = [abs(v) for v in est.coefficients.toArray().tolist()]
        kind = "abs_coefficient"
    rows = [(manifest["name"], manifest.get("candidate"), n, float(v), kind) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "model string, candidate string, feature string, importance double, "
                                       "measure string")


def _encoded_names(model, manifest) -> list[str]:
    names = list(manifest["numeric"])
    if not one_hot(model.stages):
        return names + manifest["categorical"]
    for stage in model.stages:
        if type(stage).__name__ == "StringIndexerModel":
            for col, labels in zip(manifest["categorical"], stage.labelsArray):
                names += [f"{col}={v}" for v in labels]
    return names


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    retention, giving = (feature_importances(spark, path) for path in ensure_models(spark, root, "retention", "giving"))
    return retention.unionByName(giving)


def permutation_importance(spark: SparkSession, path: str, frame: DataFrame, repeats: int = 30, seed: int = 42,
                           rows_per_bucket: int = 50_000) -> DataFrame:
    """Mean and spread of the macro-F1 drop when one raw feature is shuffled.

    A shuffle is a cyclic shift of the column's values within random hash
    buckets (each bucket an independent random order), so it is a true
    permutation computed with bounded, per-bucket windows. All features and
    repeats are stacked and scored in one pass.
    """
    model, manifest = load_bundle(spark, path)
    spec = ModelSpec(manifest["name"], manifest["numeric"], manifest["categorical"], manifest["target"],
                     manifest["task"], manifest["key"])
    base = _prepare(frame, spec).persist()
    key = spec.key
    full = macro_f1(model.transform(base), []).collect()[0]["macro_f1"]
    buckets = math.ceil(base.count() / rows_per_bucket)
    stacked = None
    for col in spec.numeric + spec.categorical:
        reps = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_rep"))
        reps = reps.withColumn("_b", F.floor(seeded_unit(seed, F.lit(col), "_rep", key) * buckets)) \
            .withColumn("_o", seeded_unit(seed + 1, F.lit(col), "_rep", key))
        w = Window.partitionBy("_rep", "_b").orderBy("_o", key)
        previous = F.lag(F.col(col)).over(w)
        last_in_bucket = F.last(F.col(col)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        shifted = F.when(F.row_number().over(w) == 1, last_in_bucket).otherwise(previous)
        shuffled = reps.withColumn(col, shifted).withColumn("_feature", F.lit(col))
        shuffled = shuffled.drop("_b", "_o")
        stacked = shuffled if stacked is None else stacked.unionByName(shuffled)
    scored = macro_f1(model.transform(stacked), ["_feature", "_rep"])
    return scored.groupBy(F.col("_feature").alias("feature")).agg(
        (F.lit(full) - F.avg("macro_f1")).alias("mean_drop"), F.stddev_pop("macro_f1").alias("std_drop"),
        F.count(F.lit(1)).alias("repeats")).withColumn("full_macro_f1", F.lit(full))


def permutation_importance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return permutation_importance(spark, ensure_model(spark, root, "retention"), retention_frame(t))


def feature_ablation(spark: SparkSession, root: str, name: str = "retention") -> DataFrame:
    """Cross-validated score of the selected candidate without each feature, against the full model."""
    t = Tables(spark, root)
    spec = SPECS[name]
    _, manifest = load_bundle(spark, ensure_model(spark, root, name))
    chosen = manifest["candidate"]
    columns = spec.numeric + spec.categorical
    only = {chosen: spec.candidates[chosen]}
    specs = [replace(spec, numeric=[c for c in spec.numeric if c != dropped], candidates=only,
                     categorical=[c for c in spec.categorical if c != dropped]) for dropped in [None, *columns]]
    found = held_out_predictions(specs, stored_rows(spec, FRAMES[name](t)))
    stacked = reduce(DataFrame.unionByName, [p.withColumn("variant", F.lit(i)) for i, p in enumerate(found)])
    scores = {i: [] for i in range(len(specs))}
    for r in fold_scores(stacked, spec.task, ["variant", "fold"]).orderBy("variant", "fold").collect():
        scores[r["variant"]].append(r["score"])
    full, *without = [sum(s) / len(s) for s in scores.values()]
    rows = [(col, chosen, float(s), float(full), float(s - full)) for col, s in zip(columns, without, strict=True)]
    return spark.createDataFrame(rows, "dropped_feature string, candidate string, score_mean double, "
                                       "full_score_mean double, difference double")


def feature_ablation_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_ablation(spark, root, "retention")


def overfit_gap_scores(spark: SparkSession, root: str) -> DataFrame:
    """Training (refit on all rows, in-sample) and held-out (mean over folds) scores per candidate.

    Held-out scores come from the out-of-fold predictions saved with each model, and
    the selected candidate's refit is the saved model itself. Only the other candidates
    are refitted, all at once.
    """
    t = Tables(spark, root)
    measures = {"retention": ("accuracy", F.avg((F.col("label") == F.col("prediction")).cast("double"))),
                "giving": ("mae", F.avg(F.abs(F.col("label") - F.col("prediction"))))}
    folders = {name: latest_bundle(spark, path) for name, path in zip(measures, ensure_models(spark, root, *measures), strict=True)}
    saved = {name: load_bundle(spark, folder) for name, folder in folders.items()}
    data = {name: stored_rows(SPECS[name], FRAMES[name](t), folds=False) for name in measures}

    def in_sample(job: tuple[str, str]) -> float:
        name, candidate = job
        model, manifest = saved[name]
        if candidate != manifest["candidate"]:
            model = fit_pipeline(SPECS[name], candidate, data[name])
        return _predict(model, data[name], SPECS[name].task).agg(measures[name][1]).collect()[0][0]

    jobs = [(name, candidate) for name in measures for candidate in SPECS[name].candidates]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        train_scores = list(pool.map(in_sample, jobs))
    held_out = {}
    for name, (_, measure) in measures.items():
        per_fold = spark.read.parquet(f"{folders[name]}/held_out").groupBy("candidate", "fold").agg(measure.alias("s"))
        held_out |= {(name, r.candidate): r.s for r in per_fold.groupBy("candidate").agg(F.avg("s").alias("s")).collect()}
    rows = [(*job, measures[job[0]][0], float(train), float(held_out[job])) for job, train in zip(jobs, train_scores, strict=True)]
    return spark.createDataFrame(rows, "model string, candidate string, metric string, train_score double, "
                                       "held_out_score double")


def overfit_gap_job(spark: SparkSession, root: str) -> DataFrame:
    from caseflow.operators.evaluation import overfit_gap
    return overfit_gap(overfit_gap_scores(spark, root))

