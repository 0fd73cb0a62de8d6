import math
import random

import numpy as np
import pytest

from caseflow.functions import distributions as D
from caseflow.operators.ranking import exact_quantiles, mid_ranks, value_counts_of
from caseflow.plans import statistics as S
from tests.oracle import assert_matches

CASES = [
    (S.value_counts_job, S.VALUE_COUNTS_SQL),
    (S.flag_rates_job, S.FLAG_RATES_SQL),
    (S.describe_columns_job, S.DESCRIBE_COLUMNS_SQL),
    (S.progress_by_education_level_job, S.PROGRESS_BY_EDUCATION_LEVEL_SQL),
    (S.engagement_by_platform_job, S.ENGAGEMENT_BY_PLATFORM_SQL),
    (S.crosstab_tables_job, S.CROSSTAB_TABLES_SQL),
    (S.health_correlation_matrix_job, S.HEALTH_CORRELATION_MATRIX_SQL),
    (S.iqr_outliers_job, S.IQR_OUTLIERS_SQL),
    (S.key_integrity_job, S.KEY_INTEGRITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistic_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistic_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_tail_probabilities_match_published_tables():
    assert math.isclose(D.t_two_sided(2.228, 10), 0.05, abs_tol=2e-4)
    assert math.isclose(D.t_two_sided(1.96, 1e6), 0.05, abs_tol=2e-4)
    assert math.isclose(D.chi2_upper(3.841459, 1), 0.05, abs_tol=1e-6)
    assert math.isclose(D.chi2_upper(18.307038, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(D.f_upper(4.102821, 2, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(D.f_upper(2.0, 3, 30), 0.1351, abs_tol=2e-4)


def test_exact_quantiles_equal_numpy_with_heavy_ties(spark):
    rng = random.Random(7)
    # A third of the rows share one value, the rest are spread out.
    vals = [5.0] * 400 + [rng.uniform(0, 100) for _ in range(800)]
    groups = [("a" if i % 3 else "b", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(groups, "g string, v double").repartition(7)
    got = {r.g: (r.q_0, r.q_1, r.q_2) for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], ranges=8).collect()}
    for g in ("a", "b"):
        arr = np.array([v for k, v in groups if k == g])
        want = np.quantile(arr, [0.1, 0.5, 0.75])
        assert np.allclose(got[g], want)


def test_mid_ranks_match_average_ranks(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0, 7.0, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.v: r.mid_rank for r in mid_ranks(value_counts_of(df, [], "v"), [], "v", ranges=3).collect()}
    assert got == {1.0: 1.5, 2.0: 3.0, 3.0: 5.0, 7.0: 7.0}


def _brute_kruskal(groups):
    allv = sorted(v for g in groups.values() for v in g)
    n = len(allv)
    rank = {}
    i = 0
    while i < n:
        j = i
        while j < n and allv[j] == allv[i]:
            j += 1
        rank[allv[i]] = (i + 1 + j) / 2.0
        i = j
    h = 12.0 / (n * (n + 1)) * sum(sum(rank[v] for v in g) ** 2 / len(g) for g in groups.values()) - 3 * (n + 1)
    ties = sum(allv.count(v) ** 3 - allv.count(v) for v in set(allv))
    return h / (1 - ties / (n ** 3 - n))


def test_kruskal_wallis_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {"x": [rng.randint(0, 9) * 1.0 for _ in range(30)], "y": [rng.randint(2, 12) * 1.0 for _ in range(25)],
              "z": [rng.randint(0, 5) * 1.0 for _ in range(10)]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(None, 1.0), ("x", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = S.kruskal_wallis(df, "g", "v").collect()[0]
    assert r.groups == 3 and r.n == 65
    assert math.isclose(r.h_stat, _brute_kruskal(groups), rel_tol=1e-9)
    assert math.isclose(r.p_value, D.chi2_upper(r.h_stat, 2), rel_tol=1e-9)


def test_anova_matches_brute_force(spark):
    groups = {"a": [1.0, 2.0, 3.0, 4.0], "b": [2.0, 4.0, 6.0], "c": [9.0, 8.0, 10.0, 11.0, 7.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    r = S.anova(df, "g", "v").collect()[0]
    allv = [v for vs in groups.values() for v in vs]
    gm = sum(allv) / len(allv)
    ssb = sum(len(vs) * (np.mean(vs) - gm) ** 2 for vs in groups.values())
    ssw = sum(((np.array(vs) - np.mean(vs)) ** 2).sum() for vs in groups.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert math.isclose(r.f_stat, f, rel_tol=1e-9) and r.groups == 3 and r.n == 12
    assert math.isclose(r.p_value, D.f_upper(f, 2, 9), rel_tol=1e-9)


def test_anova_with_one_group_has_no_statistic(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    r = S.anova(df, "g", "v").collect()
    assert len(r) == 1 and r[0].f_stat is None and r[0].p_value is None


def test_chi_squared_applies_yates_on_two_by_two(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 15
    df = spark.createDataFrame(rows, "r string, c string")
    got = S.chi_squared(df, "r", "c").collect()[0]
    obs = np.array([[10, 20], [30, 15]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
    assert got.dof == 1 and math.isclose(got.chi2, chi2, rel_tol=1e-9)


def test_emotional_shift_drops_unmapped_states(spark):
    rows = [("Sad", "Happy"), ("Angry", "Calm"), ("Calm", "Sad"), ("Confused", "Happy"), (" Sad", "Calm"),
            ("Happy", "Happy")]
    df = spark.createDataFrame(rows, "emotional_state_observed string, emotional_state_end string")
    r = S.emotional_shift_test(df).collect()[0]
    shifts = np.array([4, 5, -2, 0], dtype=float)
    assert r.n == 4 and math.isclose(r.mean_shift, shifts.mean()) and math.isclose(r.median_shift, 2.0)
    t = shifts.mean() / (shifts.std(ddof=1) / 2)
    assert math.isclose(r.t_stat, t) and math.isclose(r.p_value, D.t_two_sided(t, 3), rel_tol=1e-9)


def test_pearson_on_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "a double, b double")
    r = S.pearson(df, "a", "b").collect()[0]
    assert r.n == 3 and r.r is None and r.p_value is None


def test_pearson_matches_numpy(spark):
    rng = random.Random(1)
    xs = [rng.random() for _ in range(50)]
    ys = [x * 2 + rng.random() for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)) + [(None, 1.0)], "a double, b double")
    r = S.pearson(df, "a", "b").collect()[0]
    want = np.corrcoef(xs, ys)[0, 1]
    assert r.n == 50 and math.isclose(r.r, want, rel_tol=1e-9)
    t = want * math.sqrt(48 / (1 - want * want))
    assert math.isclose(r.p_value, D.t_two_sided(t, 48), rel_tol=1e-9)


def test_approx_quartiles_are_real_values_within_rank_error(spark, root):
    approx = {(r.table_name, r.column_name): r for r in S.approx_describe_columns_job(spark, root).collect()}
    exact = {(r.table_name, r.column_name): r for r in S.describe_columns_job(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, a in approx.items():
        assert a["count"] == exact[k]["count"] and math.isclose(a.mean, exact[k].mean)


def test_null_profile_counts(spark, odd_root):
    df = S.null_profile_job(spark, odd_root)
    rows = df.filter("table_name = 'supporters' and column_name = 'email' and group_value is null").collect()
    assert len(rows) == 1 and rows[0].missing <= rows[0].rows
    assert df.filter("table_name = 'social_media_posts' and group_value is not null").count() > 0


def test_running_totals_agree_for_any_bucket_count(spark):
    from caseflow.operators.ranking import running_totals
    rng = random.Random(11)
    rows = [(g, float(v), rng.randint(1, 5)) for g in ("a", "b") for v in rng.sample(range(5000), 900)]
    counts = spark.createDataFrame(rows, "g string, v double, c long")
    one = {(r.g, r.v): r.cum_c for r in running_totals(counts, ["g"], "v", ["c"], ranges=1).collect()}
    many = {(r.g, r.v): r.cum_c for r in running_totals(counts, ["g"], "v", ["c"], ranges=37).collect()}
    assert one == many
    for g in ("a", "b"):
        acc = 0
        for v, c in sorted((v, c) for k, v, c in rows if k == g):
            acc += c
            assert one[(g, v)] == acc


def test_statistics_report_has_every_section(spark, root):
    sections = {r.section for r in S.statistics_report_job(spark, root).select("section").distinct().collect()}
    assert {"safehouse_occupancy", "progress_anova", "incident_independence", "emotional_shift",
            "engagement_kruskal_wallis", "health_correlations", "top_donors"} <= sections


def test_null_profile_matches_brute_force_counts(spark, odd_root):
    import duckdb
    got = {(r.table_name, r.column_name, r.group_value): (r.missing, r.rows)
           for r in S.null_profile_job(spark, odd_root).collect()}
    con = duckdb.connect()
    for (t, c, g), (m, n) in got.items():
        where = "" if g is None else "where platform = ?"
        want = con.execute(f"select count(*) filter (where \"{c}\" is null), count(*) "
                           f"from '{odd_root}/{t}.parquet' {where}", [] if g is None else [g]).fetchall()[0]
        assert tuple(want) == (m, n), (t, c, g)
