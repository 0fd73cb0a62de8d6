import numpy as np

from caseflow.operators import refits

ROWS = "post_id bigint, treated boolean, outcome boolean, features array<double>"


def made_posts(effect, n=400):
    """Made-up posts whose outcome depends on one feature and, by ``effect``, on the treatment."""
    rng = np.random.default_rng(4)
    x, treated = rng.normal(size=(n, 2)), rng.random(n) < 0.4
    outcome = rng.random(n) < np.clip(0.4 + 0.15 * x[:, 0] + effect * treated, 0, 1)
    return [(i, bool(t), bool(y), v.tolist()) for i, (t, y, v) in enumerate(zip(treated, outcome, x, strict=True))]


def plain_effect(rows, weights):
    """The effect in one resample, from gradient ascent on copies of its rows."""
    copies = [row for row, n in zip(rows, weights, strict=True) for _ in range(int(n))]
    x = np.array([[1.0, *row[3]] for row in copies])
    treated, outcome = (np.array([row[i] for row in copies]) for i in (1, 2))
    chance = []
    for arm in (False, True):
        own, y, beta = x[treated == arm], outcome[treated == arm], np.zeros(3)
        for _ in range(20000):
            beta += 0.01 * (own.T @ (y - 1 / (1 + np.exp(-own @ beta))) - np.array([0, 1, 1]) * beta)
        chance.append(1 / (1 + np.exp(-x @ beta)))
    return (chance[1] - chance[0]).mean()


def test_refits_equal_fits_on_copied_rows(spark):
    rows = made_posts(0.3)
    table = spark.createDataFrame(rows, ROWS)
    effects = refits.resample_effects(table.repartition(3), 3)
    hashes = [row[0] for row in table.selectExpr("xxhash64(42, post_id)").collect()]
    weights = refits.resample_weights(np.array(hashes), 3)
    assert np.allclose(effects, [plain_effect(rows, weights[:, r]) for r in range(3)], atol=1e-5)


def test_weights_are_poisson_and_independent():
    weights = refits.resample_weights(np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 4000), 50)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.08


def test_verdicts_and_small_arms(spark):
    for effect, verdict in ((0.4, "positive"), (-0.39, "negative"), (0.0, "inconclusive")):
        row = refits.bootstrap_effect_refit(spark.createDataFrame(made_posts(effect), ROWS), 100).first()
        assert (row["replicates_used"], row["verdict"]) == (100, verdict)
        assert row["ci_low"] < row["mean_effect"] < row["ci_high"]
    few = [(i, i < 5, i % 2 == 0, [1.0]) for i in range(40)]
    assert 20 < refits.bootstrap_effect_refit(spark.createDataFrame(few, ROWS), 100).first()["replicates_used"] < 90
    none = refits.bootstrap_effect_refit(spark.createDataFrame([], ROWS), 10).first()
    assert (none["replicates_used"], none["mean_effect"], none["verdict"]) == (0, None, "inconclusive")
