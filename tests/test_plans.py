"""Physical-plan checks: no cartesian products and no row-at-a-time Python in any library job."""

import pytest

from caseflow.operators import edge
from caseflow.plans import features, ledger_reports, reports, statistics, views

MODULES = [reports, views, statistics, features, ledger_reports, edge]
JOBS = [getattr(m, n) for m in MODULES for n in sorted(dir(m)) if n.endswith("_job")]


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_cartesian_product_or_row_udf(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
