"""Treatment effect with model uncertainty: both arms' outcome models refitted on every resample.

A resample isn't a copy of the rows. Every row has a Poisson(1) weight per resample,
drawn from a hash of its key, so one stored table serves all of them. The models are
ridge-penalised logistic regressions, fitted by Newton's method for all resamples at
once: a step is one pass over the table in which each task adds up gradients and
curvatures, and one small system to solve per model. Only coefficients reach the
driver, a few numbers per resample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import scratch_path

#: Chance that a Poisson(1) draw is at most 0, 1, 2, ...
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])

MOST_STEPS, CLOSE = 30, 1e-6

#: Rows times resamples handled at once.
BLOCK = 1 << 20


def resample_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each row (a 64-bit hash of its key) occurs in each resample; the same on every run."""
    mixed = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_POISSON, uniform, side="right").astype(np.float64)


def _blocks(batches: Iterator[pa.RecordBatch], replicates: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Features with a leading 1, treated, outcome and weights, some rows at a time."""
    rows = max(1, BLOCK // replicates)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            x = np.stack(part["features"].to_numpy(zero_copy_only=False))
            flags = [part[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("treated", "outcome")]
            yield np.hstack([np.ones((len(x), 1)), x]), *flags, resample_weights(part["hash"].to_numpy(), replicates)


def _chances(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ coefficients.T, -500, 500)))


def _newton_step(rows: DataFrame, coefficients: np.ndarray, open_models: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients (arm, resample, feature) after one step of the models still open."""
    replicates, size = coefficients.shape[1:]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros((2, replicates, size)), np.zeros((2, replicates, size, size))
        for x, treated, outcome, weights in _blocks(batches, replicates):
            for arm, members in enumerate((~treated, treated)):
                own, w = x[members], weights[members]
                chance = _chances(own, coefficients[arm])
                slope[arm] += (w * (outcome[members, None] - chance)).T @ own
                spread = w * chance * (1 - chance)
                for r in np.flatnonzero(open_models[arm]):
                    curve[arm, r] += (own * spread[:, r, None]).T @ own
        arms, models = np.nonzero(open_models)
        yield pa.RecordBatch.from_arrays([
            pa.array(arms.astype(np.int32)), pa.array(models.astype(np.int32)),
            pa.array([slope[a, r].tobytes() for a, r in zip(arms, models, strict=True)], pa.binary()),
            pa.array([curve[a, r].tobytes() for a, r in zip(arms, models, strict=True)], pa.binary())], ["arm", "replicate", "slope", "curve"])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        arm, r = int(parts["arm"].iloc[0]), int(parts["replicate"].iloc[0])
        slope, curve = (sum(np.frombuffer(x) for x in parts[c]) for c in ("slope", "curve"))
        shrink = np.full(size, penalty)
        shrink[0] = 1e-9  # the constant isn't shrunk, only kept from running away where all outcomes are equal
        step = np.linalg.solve(curve.reshape(size, size) + np.diag(shrink), slope - shrink * coefficients[arm, r])
        # A long step may overshoot; shorter ones still arrive, as the penalised likelihood has one peak.
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        return pd.DataFrame({"arm": [arm], "replicate": [r], "next": [(coefficients[arm, r] + step).tolist()]})

    sums = rows.mapInArrow(add_up, "arm int, replicate int, slope binary, curve binary")
    solved = sums.groupBy("arm", "replicate").applyInPandas(solve, "arm int, replicate int, next array<double>")
    moved = coefficients.copy()
    for arm, r, values in solved.collect():
        moved[arm, r] = values
    return moved


def _summed(rows: DataFrame, replicates: int, measure, names: list[str]) -> np.ndarray:
    """Sums of ``measure`` (block to one row of numbers per name) over all rows: (name, resample)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), replicates))
        for block in _blocks(batches, replicates):
            total += measure(*block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates, dtype=np.int32)), *map(pa.array, total)], ["replicate", *names])
    parts = rows.mapInArrow(add_up, "replicate int, " + ", ".join(f"{name} double" for name in names))
    found = parts.groupBy("replicate").agg(*[F.sum(name) for name in names]).collect()
    result = np.zeros((len(names), replicates))
    for r, *values in found:
        result[:, r] = values
    return result


def resample_effects(rows: DataFrame, replicates: int, seed: int = 42, min_arm: int = 5, penalty: float = 1.0) -> list[float]:
    """Mean effect in each resample that has ``min_arm`` rows in both arms.

    ``rows``: post_id, treated, outcome (booleans) and features (an array of doubles, equally long everywhere).
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "refit-rows")
    rows.select("treated", "outcome", "features", F.xxhash64(F.lit(seed), "post_id").alias("hash")).write.parquet(path)
    stored = spark.read.parquet(path)
    first = stored.select(F.size("features")).first()
    if first is None:
        return []
    arms = _summed(stored, replicates, lambda x, treated, outcome, w: np.stack([w[~treated].sum(axis=0), w[treated].sum(axis=0)]), ["control", "treated"])
    used = (arms >= min_arm).all(axis=0)
    coefficients = np.zeros((2, replicates, first[0] + 1))
    open_models = np.repeat(used[None, :], 2, axis=0)
    for _ in range(MOST_STEPS):
        if not open_models.any():
            break
        moved = _newton_step(stored, coefficients, open_models, penalty)
        open_models &= np.abs(moved - coefficients).max(axis=2) > CLOSE
        coefficients = moved
    gain, weight = _summed(stored, replicates, lambda x, treated, outcome, w: np.stack(
        [(w * (_chances(x, coefficients[1]) - _chances(x, coefficients[0]))).sum(axis=0), w.sum(axis=0)]), ["gain", "weight"])
    return (gain[used] / weight[used]).tolist()


def bootstrap_effect_refit(rows: DataFrame, replicates: int = 500, seed: int = 42, min_arm: int = 5, alpha: float = 0.05) -> DataFrame:
    """One row: resamples used, mean effect, its percentile interval and a verdict; NULLs where no resample could be used."""
    effects = resample_effects(rows, replicates, seed, min_arm)
    low, high = np.quantile(effects, [alpha / 2, 1 - alpha / 2]).tolist() if effects else (None, None)
    verdict = "inconclusive" if low is None or low <= 0 <= high else "positive" if low > 0 else "negative"
    return rows.sparkSession.createDataFrame(
        [(len(effects), float(np.mean(effects)) if effects else None, low, high, verdict)],
        "replicates_used int, mean_effect double, ci_low double, ci_high double, verdict string")
