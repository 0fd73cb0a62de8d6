import pytest

from caseflow.plans import reports as R
from tests.oracle import assert_matches

CASES = [
    (R.monthly_donation_trend_job, R.MONTHLY_DONATION_TREND_SQL),
    (R.safehouse_performance_job, R.SAFEHOUSE_PERFORMANCE_SQL),
    (R.reintegration_outcomes_job, R.REINTEGRATION_OUTCOMES_SQL),
    (R.services_by_quarter_job, R.SERVICES_BY_QUARTER_SQL),
    (R.case_categories_job, R.CASE_CATEGORIES_SQL),
    (R.outcome_indicators_job, R.OUTCOME_INDICATORS_SQL),
    (R.annual_totals_job, R.ANNUAL_TOTALS_SQL),
    (R.impact_counts_job, R.IMPACT_COUNTS_SQL),
    (R.money_flow_job, R.MONEY_FLOW_SQL),
    (R.dashboard_kpis_job, R.DASHBOARD_KPIS_SQL),
    (R.trailing_month_totals_job, R.TRAILING_MONTH_TOTALS_SQL),
    (R.occupancy_job, R.OCCUPANCY_SQL),
    (R.donor_impact_job, R.DONOR_IMPACT_SQL),
    (R.campaign_breakdown_job, R.CAMPAIGN_BREAKDOWN_SQL),
    (R.monthly_monetary_stats_job, R.MONTHLY_MONETARY_STATS_SQL),
    (R.program_allocation_stats_job, R.PROGRAM_ALLOCATION_STATS_SQL),
    (R.top_donors_job, R.TOP_DONORS_SQL),
    (R.monthly_health_scores_job, R.MONTHLY_HEALTH_SCORES_SQL),
    (R.incidents_by_safehouse_job, R.INCIDENTS_BY_SAFEHOUSE_SQL),
    (R.post_attribution_job, R.POST_ATTRIBUTION_SQL),
    (R.referrals_by_call_to_action_job, R.REFERRALS_BY_CALL_TO_ACTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root)


def test_annual_report_has_every_part(spark, root):
    parts = {r["part"] for r in R.annual_report_job(spark, root).select("part").distinct().collect()}
    assert parts == {"monthly_donation_trend", "safehouse_performance", "reintegration_outcomes",
                     "services_by_quarter", "case_categories", "outcome_indicators", "annual_totals"}


def test_money_flow_falls_back_without_money(spark):
    df = spark.createDataFrame([], "program_area string, amount_allocated decimal(18,2)")
    row = R.money_flow(df).collect()[0]
    assert (float(row.programs_pct), float(row.operations_pct), float(row.administration_pct)) == (85.0, 10.0, 5.0)
    assert row.is_fallback is True
