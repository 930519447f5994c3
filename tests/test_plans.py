"""Physical-plan checks: native jobs stay in the JVM, the name similarity join is an equi-join."""

import pytest

from inciforge.plans import catalogue, curation, registry, warehouse

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [registry.registry_etl_job, catalogue.normalize_prices_job,
                                 curation.price_per_ingredient_job,
                                 warehouse.search_job,
                                 curation.dedup_merge_job, catalogue.map_headers_job])
def test_native_jobs_have_no_python_stage(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_name_similarity_join_is_not_all_pairs(spark, sf0001):
    plan = _plan(curation.fuzzy_pairs_job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" in plan
