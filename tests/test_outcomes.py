import pytest

from caseflow.plans import outcomes as O
from tests.oracle import assert_matches

CASES = [
    (O.campaign_impact_job, O.CAMPAIGN_IMPACT_SQL),
    (O.donor_lifetime_value_job, O.DONOR_LIFETIME_VALUE_SQL),
    (O.plan_completion_outcomes_job, O.PLAN_COMPLETION_OUTCOMES_SQL),
    (O.risk_reduction_by_stay_job, O.RISK_REDUCTION_BY_STAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_outcomes_match_sql(spark, root, odd_root, job, sql):
    assert_matches(job(spark, root), sql, root)
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_stay_texts(spark):
    texts = {"15 Years 9 months": 15, "1year13MONTH": 2, " 11 months ": 0, "24 months": 2, "about 2 Years": None, "9 months 2 years": None, "": None, "7": None}
    rows = [(text, "High", " low ") for text in texts] + [("2 years", "High", "unheard of"), (None, "High", "Low")]
    found = O.risk_reduction_by_stay(spark.createDataFrame(rows, "length_of_stay string, initial_risk_level string, current_risk_level string"))
    assert {(r.stay_years, r.residents, r.mean_reduction, r.lowered_share) for r in found.collect()} == {(15, 1, 2, 1), (2, 2, 2, 1), (0, 1, 2, 1)}


def test_plan_groups_have_rows_without_residents(spark, odd_root):
    tables = O.Tables(spark, odd_root)
    tables._cache["intervention_plans"] = tables.intervention_plans.limit(0)
    assert {tuple(r) for r in O.plan_completion_outcomes(tables).collect()} == {(True, 0, None, None), (False, 0, None, None)}
