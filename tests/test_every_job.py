"""Checks common to all jobs: correct results, scalable query plans and support for empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom.jobs import JOBS
from loanloom.plain_sql import has_plain_sql
from loanloom.scratch import materialize
from tests.plans import JOB_NAME, find_forbidden_operators, recorded_plans
from tests.rows import write_warehouse

EXACT_JOBS = [name for name in JOBS if has_plain_sql(name)]

# Reports that emit a fixed set of rows regardless of the input data.
FIXED_ROW_COUNTS = {
    "bucket_distribution": 65,
    "dashboard_dimensions": 365,
    "dashboard_tables_ru": 69,
    "source_quality_report": 22,
}


def run_selected_jobs(request, spark, source):
    """Run the selected jobs and return futures of (DataFrame, Arrow table), keyed by job name.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """

    def run_job(name):
        spark.sparkContext.setLocalProperty(JOB_NAME, name)
        result = JOBS[name](spark, source)
        return result, result.toArrow()

    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(names)}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as plans_by_job:
        yield plans_by_job


@pytest.fixture(scope="module")
def on_hostile(request, cluster, hostile, plans):
    return run_selected_jobs(request, cluster, hostile)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_warehouse(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_and_python_workers(on_hostile, plans, name):
    on_hostile[name].result()
    assert any("Exchange" in plan or "FileScan" in plan for plan in plans[name])
    assert not find_forbidden_operators(plans[name])


def test_detects_cross_join_upstream_of_materialization(cluster):
    with recorded_plans() as plans:
        materialize(
            cluster.range(2).crossJoin(cluster.range(2).toDF("other"))
        ).toArrow()
    assert find_forbidden_operators(plans[None]) == {"CartesianProduct"}


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(on_nothing, name):
    _, arrow_table = on_nothing[name].result()
    assert arrow_table.num_rows == FIXED_ROW_COUNTS.get(name, 0)
