"""Every job, compared value by value with its DuckDB statement on three sets of tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom import catalog
from loanloom.operators.slices import WHOLE_GROUP_SETTING
from loanloom.risk.jobs import active_loan_cap
from tests.helpers import assert_matches_sql, write_extracts

JOBS = catalog.jobs()

# Plan nodes that pair all rows with all, or call Python row by row.
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoop|BatchEvalPython"

# Generated keys, of which SQL can say nothing but that they must be unique.
SURROGATE_KEYS = {
    "etl_full_run": "transaction_key",
    "dim_user_scd2": "user_key",
    "dim_product_upsert": "product_key",
    "loan_origination": "loan_id",
}


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """The outcome for each selected job. Small jobs leave cores idle, so several run at once."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    if request.param == "empty":
        folder = write_extracts(tmp_path_factory.mktemp("empty"))
    else:
        folder = request.getfixturevalue(f"{request.param}_dir")

    def compare(job) -> None:
        result = job(spark, folder)
        sql = catalog.load_expected_sql(job)
        rows = (
            result.count() if sql is None else assert_matches_sql(result, sql, folder)
        )
        assert rows > 0 or request.param == "empty"
        assert not re.search(
            UNSCALABLE_PLAN_PATTERN,
            result._jdf.queryExecution().executedPlan().toString(),
        )
        if rows and (key := SURROGATE_KEYS.get(job.__name__)):
            given, distinct = result.selectExpr(
                f"count({key})", f"count(DISTINCT {key})"
            ).first()
            assert given == distinct > 0

    if request.param == "hostile":
        spark.conf.set(WHOLE_GROUP_SETTING, "4")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {
                name: pool.submit(compare, JOBS[name])
                for name in JOBS
                if name in selected
            }
    finally:
        spark.conf.unset(WHOLE_GROUP_SETTING)
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", JOBS)
def test_job_gives_what_its_sql_states(comparisons, name):
    comparisons[name].result()


def test_the_comparison_notices_a_difference(spark, sample_dir):
    other_answer = active_loan_cap(spark, sample_dir, cap=4)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            other_answer, catalog.load_expected_sql(active_loan_cap), sample_dir
        )
