"""Model evaluation on prediction tables: metrics, curves, folds, baselines, rosters.

Every metric is one or two aggregates over the predictions; curves and
quantiles use distributed running totals. Nothing here needs a fitted model,
so each operator can be checked exactly on formula-based predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.ranking import exact_quantiles, number_rows, running_totals


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = F.abs(a - p)
    base = pred.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    agg = base.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.sqrt(F.avg((a - p) ** 2)).alias("rmse"),
        F.sum((a - p) ** 2).alias("_ssr"), (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"), F.avg(a).alias("_mean"),
        (100 * F.avg(err / F.greatest(F.abs(a), F.lit(1e-8)))).alias("mape"),
        *[F.avg((err <= m).cast("double")).alias(name)
          for m, name in ((0.01, "within_001"), (0.02, "within_002"), (0.05, "within_005"))])
    return agg.select(
        "n", "mae", "rmse", F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst")).alias("r2"),
        F.when(F.col("_mean") != 0, 100 * F.col("mae") / F.col("_mean")).alias("mae_pct_of_mean"),
        "mape", "within_001", "within_002", "within_005")


def _safe_div(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame, actual: str = "actual", predicted: str = "predicted", classes: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1, support and confusion counts, then accuracy, macro and weighted rows.

    ``classes`` have a row even if they never occur.
    """
    cells = pred.groupBy(F.col(actual).cast("string").alias("a"), F.col(predicted).cast("string").alias("p")) \
        .agg(F.count(F.lit(1)).alias("k"))
    hit = F.col("a") == F.col("p")
    zero = F.lit(0).cast("long")
    # Each confusion cell credits its actual class (tp or fn) and, when wrong, its predicted class (fp).
    contrib = cells.select(F.explode(F.array(
        F.struct(F.col("a").alias("c"), F.when(hit, F.col("k")).otherwise(zero).alias("tp"), zero.alias("fp"),
                 F.when(hit, zero).otherwise(F.col("k")).alias("fn")),
        F.struct(F.col("p").alias("c"), zero.alias("tp"), F.when(hit, zero).otherwise(F.col("k")).alias("fp"),
                 zero.alias("fn")))).alias("x")).select("x.*")
    never = pred.sparkSession.createDataFrame([(c, 0, 0, 0) for c in classes], "c string, tp bigint, fp bigint, fn bigint")
    per = contrib.unionByName(never).groupBy("c").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    per = per.withColumn("support", F.col("tp") + F.col("fn")) \
        .withColumn("precision", _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))) \
        .withColumn("recall", _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))) \
        .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    totals = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("correct"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
                     _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
                     _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    null_long = F.lit(None).cast("bigint")
    rows = per.select(F.col("c").alias("row_label"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"), F.col("tp").cast("bigint").alias("tp"),
                      F.col("fp").cast("bigint").alias("fp"), F.col("fn").cast("bigint").alias("fn"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _safe_div(F.col("correct"), F.col("n")).alias("f1")),
        F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1")))).alias("s"), "n").select(
        "s.row_label", "s.precision", "s.recall", "s.f1", F.col("n").cast("bigint").alias("support"),
        null_long.alias("tp"), null_long.alias("fp"), null_long.alias("fn"))
    return rows.unionByName(summary)


def roc(pred: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points at every distinct score and the AUC (ties count one half)."""
    counts = pred.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).cast("double").alias("threshold")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) != 1).cast("long")).alias("neg"))
    cum = running_totals(counts, [], "threshold", ["pos", "neg"])
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.crossJoin(tot).select(
        "threshold",
        F.when(F.col("P") > 0, (F.col("P") - F.col("cum_pos") + F.col("pos")) / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, (F.col("N") - F.col("cum_neg") + F.col("neg")) / F.col("N")).alias("fpr"),
        (F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_wins"), "P", "N")
    auc = pts.groupBy("P", "N").agg(F.sum("_wins").alias("_w")).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N"))).alias("auc"))
    return pts.select("threshold", "tpr", "fpr").crossJoin(auc)


def auc_of(pred: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return roc(pred, score, label).agg(F.max("auc").alias("auc"))


def seeded_unit(seed: int, *keys) -> F.Column:
    """Uniform [0, 1) from a 64-bit hash of (seed, keys): independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, stratify: str | None = None,
                 group: str | None = None) -> DataFrame:
    """Add ``fold`` (0..k-1).

    * plain: rows in seeded-hash order dealt round-robin (fold sizes differ by at most one);
    * ``stratify``: the same within each class, so per-class fold sizes differ by at most one;
    * ``group``: whole groups dealt round-robin, so no group spans two folds.
    Positions come from a distributed numbering, never a one-task window.
    """
    if group:
        units = df.select(group).distinct().withColumn("_h", seeded_unit(seed, group))
        dealt = number_rows(units, ["_h", group], "_pos", start=0)
        return df.join(dealt.select(group, (F.col("_pos") % k).cast("int").alias("fold")), group)
    tagged = df.withColumn("_h", seeded_unit(seed, key))
    if not stratify:
        dealt = number_rows(tagged, ["_h", key], "_pos", start=0)
        return dealt.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")
    dealt = number_rows(tagged, [stratify, "_h", key], "_pos", start=0)
    sizes = tagged.groupBy(stratify).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(stratify).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(stratify, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # ``offsets`` has one row per class.
    return (dealt.join(F.broadcast(offsets), stratify)
            .withColumn("fold", ((F.col("_pos") - F.col("_off")) % k).cast("int")).drop("_h", "_pos", "_off"))


def naive_baseline(df: DataFrame, target: str, fold: str = "fold", kind: str = "mean") -> DataFrame:
    """Out-of-fold baseline: the other folds' mean (``mean``) or majority class (``majority``, ties to 0)."""
    if kind == "mean":
        per = df.groupBy(fold).agg(F.sum(target).alias("_s"), F.count(target).alias("_n"))
        tot = per.agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
        preds = per.crossJoin(tot).select(fold, ((F.col("_ts") - F.col("_s")) / (F.col("_tn") - F.col("_n")))
                                          .alias("prediction"))
    else:
        per = df.groupBy(fold).agg(F.sum((F.col(target) == 1).cast("long")).alias("_ones"),
                                   F.sum((F.col(target) == 0).cast("long")).alias("_zeros"))
        tot = per.agg(F.sum("_ones").alias("_to"), F.sum("_zeros").alias("_tz"))
        preds = per.crossJoin(tot).select(
            fold, F.when(F.col("_to") - F.col("_ones") > F.col("_tz") - F.col("_zeros"), 1.0).otherwise(0.0)
            .alias("prediction"))
    # ``preds`` has one row per fold.
    return df.join(F.broadcast(preds), fold)


def largest_errors(pred: DataFrame, key: str, k: int = 8, actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    return (pred.withColumn("abs_error", F.abs(F.col(actual) - F.col(predicted)))
            .orderBy(F.col("abs_error").desc_nulls_last(), F.col(key)).limit(k))


def overfit_gap(scores: DataFrame) -> DataFrame:
    """scores: model, candidate, metric ('accuracy' or 'mae'), train_score, held_out_score."""
    acc = F.col("metric") == "accuracy"
    gap = F.when(acc, F.col("train_score") - F.col("held_out_score")).otherwise(
        F.col("held_out_score") - F.col("train_score"))
    rating = (F.when(acc & (F.col("gap") > 0.08), "high").when(acc & (F.col("gap") > 0.03), "moderate")
              .when(acc, "low")
              .when(F.col("train_score") < 0.7 * F.col("held_out_score"), "high")
              .when(F.col("gap") > 200, "moderate").otherwise("low"))
    return scores.withColumn("gap", gap).withColumn("rating", rating).select(
        "model", "candidate", "train_score", "held_out_score", "gap", "rating")


def median_split_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted",
                         inclusive: bool = True) -> DataFrame:
    """Cut actual and predicted at the median actual, then classification quality of class 1."""
    base = pred.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    med = exact_quantiles(base, [], actual, [0.5]).select(F.col("q_0").alias("median"))
    cut = (lambda c: F.col(c) >= F.col("median")) if inclusive else (lambda c: F.col(c) > F.col("median"))
    cls = base.crossJoin(med).select("median", cut(actual).alias("a"), cut(predicted).alias("p"))
    agg = cls.groupBy("median").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("a") & F.col("p")).alias("tp1"),
        F.count_if(~F.col("a") & F.col("p")).alias("fp1"), F.count_if(F.col("a") & ~F.col("p")).alias("fn1"),
        F.count_if(~F.col("a") & ~F.col("p")).alias("tn1"))
    p1 = _safe_div(F.col("tp1"), F.col("tp1") + F.col("fp1"))
    r1 = _safe_div(F.col("tp1"), F.col("tp1") + F.col("fn1"))
    p0 = _safe_div(F.col("tn1"), F.col("tn1") + F.col("fn1"))
    r0 = _safe_div(F.col("tn1"), F.col("tn1") + F.col("fp1"))
    return agg.select(
        "median", _safe_div(F.col("tp1") + F.col("tn1"), F.col("n")).alias("accuracy"),
        p1.alias("precision_1"), r1.alias("recall_1"), _safe_div(2 * p1 * r1, p1 + r1).alias("f1_1"),
        ((_safe_div(2 * p1 * r1, p1 + r1) + _safe_div(2 * p0 * r0, p0 + r0)) / 2).alias("macro_f1"), "n")


def rank_tasks(metrics: DataFrame) -> DataFrame:
    """metrics: task, metric_name ('r2' or 'auc'), metric. One common 0..1 strength, best flagged."""
    strength = F.when(F.col("metric_name") == "auc", F.greatest(F.lit(0.0), 2 * F.coalesce("metric", F.lit(0.5)) - 1)) \
        .otherwise(F.greatest(F.lit(0.0), F.coalesce("metric", F.lit(0.0))))
    scored = metrics.withColumn("strength", strength)
    best = scored.agg(F.min_by("task", F.struct((-F.col("strength")).alias("s"), F.col("task"))).alias("_best"))
    # ``best`` is one row.
    return scored.crossJoin(best).withColumn("best", F.col("task") == F.col("_best")).drop("_best")


def risk_roster(pred: DataFrame, key: str = "resident_id", q: float = 0.25) -> DataFrame:
    """Per key: mean predicted and actual, count, and At Risk when mean predicted <= the q-quantile."""
    per = pred.groupBy(key).agg(F.avg("predicted").alias("mean_predicted"), F.avg("actual").alias("mean_actual"),
                                F.count(F.lit(1)).alias("checkins"))
    thr = exact_quantiles(per, [], "mean_predicted", [q]).select(F.col("q_0").alias("threshold"))
    return per.crossJoin(thr).withColumn(
        "risk_label", F.when(F.col("mean_predicted") <= F.col("threshold"), "At Risk").otherwise("On Track"))


def prediction_summary(donors: DataFrame, residents: DataFrame) -> DataFrame:
    """donors: lapse (bool), predicted_giving; residents: predicted_progress, risk_label."""
    d = donors.agg(F.count(F.lit(1)).alias("donors"),
                   F.coalesce(F.try_divide(100.0 * F.count_if(F.col("lapse")), F.count(F.lit(1))), F.lit(0.0)).alias("lapse_pct"),
                   F.coalesce(F.avg("predicted_giving"), F.lit(0.0)).alias("mean_predicted_giving"))
    r = residents.agg(F.count(F.lit(1)).alias("residents"),
                      F.coalesce(F.avg("predicted_progress"), F.lit(0.0)).alias("mean_predicted_progress"),
                      F.count_if(F.col("risk_label") == "At Risk").alias("at_risk"))
    return d.crossJoin(r)


def top_k(df: DataFrame, score: str, key: str, k: int, nulls_high: bool = False) -> DataFrame:
    """The k rows with the highest ``score`` (ties by smaller key), ranked 1..k."""
    order = F.col(score).desc_nulls_first() if nulls_high else F.col(score).desc_nulls_last()
    top = df.orderBy(order, F.col(key)).limit(k)
    # At most k rows remain, so ranking them needs no partitioning.
    w = Window.orderBy(order, F.col(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def priority_list(scores: DataFrame, k: int = 20) -> DataFrame:
    """scores: supporter_id, lapse_score (NULL = larger than any), giving_score."""
    lapse = top_k(scores, "lapse_score", "supporter_id", k, nulls_high=True).select(
        F.lit("lapse").alias("list"), "rank", "supporter_id", F.col("lapse_score").cast("double").alias("score"))
    give = top_k(scores, "giving_score", "supporter_id", k).select(
        F.lit("giving").alias("list"), "rank", "supporter_id", F.col("giving_score").cast("double").alias("score"))
    return lapse.unionByName(give)
