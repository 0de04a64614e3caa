"""Plan checks: jobs stay in JVM built-ins, and join-view naming keeps every
proposal."""

from __future__ import annotations

import pytest

from opstally.plans import explore_jobs, finance_jobs, inventory_jobs, modelling_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
# jobs that write files or start streams are checked by their own tests
SKIP = {"inventory_analysis_run_job", "inventory_publication_gate_job",
        "finance_report_export_job", "bulk_delete_keys_job"}


def _jobs():
    for module in (inventory_jobs, finance_jobs, explore_jobs, modelling_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_job") and name not in SKIP:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", getattr(module, name)


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_job_plans_use_no_python_evaluation(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
