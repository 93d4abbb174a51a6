"""Tests for every query on sample, edge-case and empty tables, against its SQL spec if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.catalog import QUERIES
from playtally.operators.joins import MAX_BROADCAST_SETTING
from playtally.operators.skew import HOT_GROUP_ROWS_SETTING
from playtally.runtime import session_settings
from playtally.specs import spec_files, spec_sql
from tests.helpers import assert_same_rows, run_sql

DATA_SETS = {
    "tiny_dir": {},
    "empty_dir": {},
    # Split skewed groups and disable broadcasts to mimic a cluster. Also use a non-UTC time zone.
    "odd_dir": {
        HOT_GROUP_ROWS_SETTING: "2",
        MAX_BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}


@pytest.fixture(scope="module", params=DATA_SETS)
def runs(request, spark):
    """Run the selected queries concurrently and return the data directory and a future per query."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, DATA_SETS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in reversed(query_names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    assert len(set(result.column_names)) == result.num_columns
    if name in spec_files():
        assert_same_rows(result, run_sql(spec_sql(name), data_dir))
