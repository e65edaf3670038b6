"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

import pytest
from support import assert_matches_sql

from roadbeat.catalog import get_all_jobs, get_expected_sql

JOBS = {name: job for name, job in get_all_jobs().items() if get_expected_sql(job)}

# Edge-case data for the remaining jobs is covered in their own test modules.
ANALYSIS_MODULES = (
    ".plans.links",
    ".plans.reports",
    ".plans.stores",
    ".plans.traffic",
    ".plans.trips",
)
ANALYSIS_JOBS = [
    name
    for name, job in JOBS.items()
    if any(module in job.__module__ for module in ANALYSIS_MODULES)
]
CONSUMER_JOBS = [
    "consumer_lag",
    "consume_topic_resume",
    "hand_over_consumer_group",
    "compact_live_stores",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_recorded_traffic(spark, data, name):
    assert_matches_sql(JOBS[name](spark, data), get_expected_sql(JOBS[name]), data)


@pytest.mark.parametrize("name", [*ANALYSIS_JOBS, *CONSUMER_JOBS])
def test_matches_sql_on_edge_cases(spark, awkward_data, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), get_expected_sql(JOBS[name]), awkward_data
    )
