"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from terrace.jobs import all_jobs
from tests.support import assert_rows_equal

# SQL constants that do not follow the <JOB_NAME>_SQL naming convention.
STATEMENT_NAMES = {
    "silver_clean_sql": "CLEAN_BOOKED_TRIPS_SQL",
    "gold_metrics_sql": "BOOKED_ZONE_METRICS_SQL",
    "run_user_sql": "VENDOR_SHARES_SQL",
}

# Jobs that return rows, or take a separate code path, on empty input.
JOBS_WITHOUT_INPUT = (
    "medallion_full_refresh",
    "medallion_restart_after_stop",
    "medallion_merge_run",
    "gold_zone_metrics",
    "expectation_metrics",
    "source_column_profile",
    "high_water_mark",
    "compact_table",
    "gold_export_by_zone",
)


def get_job_sql(job):
    module_name = f"{job.__module__}_sql"
    constants = (
        vars(importlib.import_module(module_name))
        if importlib.util.find_spec(module_name)
        else {}
    )
    return constants.get(
        STATEMENT_NAMES.get(job.__name__, f"{job.__name__.upper()}_SQL")
    )


def assert_job_equals_statement(spark, inputs, name):
    job = all_jobs()[name]
    with duckdb.connect() as connection:
        for path in Path(inputs.path).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(get_job_sql(job)).to_arrow_table()
    actual = job(spark, inputs.path)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single job on so few rows leaves most cores idle."""
    cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:

        def submit_comparison(inputs, name):
            return pool.submit(
                assert_job_equals_statement,
                spark.newSession(),
                request.getfixturevalue(inputs),
                name,
            )

        yield {case: submit_comparison(*case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("inputs", "name"),
    [
        *(("city", name) for name, job in all_jobs().items() if get_job_sql(job)),
        *(("no_rows", name) for name in JOBS_WITHOUT_INPUT),
    ],
)
def test_job_matches_reference_sql(comparisons, inputs, name):
    comparisons[inputs, name].result()
