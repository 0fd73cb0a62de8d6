import math

import pytest

from caseflow.functions.distributions import chi2_upper, f_upper, t_two_sided
from caseflow.plans import ledger_reports as L
from caseflow.plans import monthly_figures as M
from tests.oracle import assert_matches

CASES = [
    (M.average_monthly_occupancy_job, M.AVERAGE_MONTHLY_OCCUPANCY_SQL),
    (M.program_funding_outcomes_job, M.PROGRAM_FUNDING_OUTCOMES_SQL),
    (M.build_monthly_metrics_job, M.MONTHLY_FIGURES_SQL),
    (L.donor_cohorts_job, L.DONOR_COHORTS_SQL),
    (L.reintegration_cost_job, L.REINTEGRATION_COST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


def test_correlations_are_symmetric_and_certain_only_with_themselves(spark, root):
    rows = {(r.col_a, r.col_b): r for r in M.monthly_metrics_correlations_job(spark, root).collect()}
    assert len(rows) == 36
    for (a, b), row in rows.items():
        assert (row.r, row.p_value) == (rows[b, a].r, rows[b, a].p_value)
        assert (row.r == 1 and row.p_value is None) if a == b else 0 <= row.p_value <= 1


def test_tail_probabilities_hold_for_any_size():
    assert math.isclose(chi2_upper(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(t_two_sided(2.2281388519649385, 10), 0.05, rel_tol=1e-9)
    assert abs(chi2_upper(1e6, 1e6) - 0.5) < 1e-3
    assert abs(f_upper(1.0, 1e7, 1e7) - 0.5) < 1e-3
