"""Verify that each job with a SQL equivalent matches its reference query's result."""

import pytest

from eddyline.cli import JOBS
from eddyline.sources.feeds import SCHEMAS
from tests.jobs import JOBS_WITH_SQL, expected_sql, run_concurrently
from tests.support import (
    LARGE_INPUT_CONF,
    add_file,
    assert_results_equal,
    settings,
    sql,
)


@pytest.fixture(scope="module")
def on_stored_feeds(request, spark, data_dir):
    return run_concurrently(
        request, test_on_stored_feeds, lambda name: JOBS[name](spark, data_dir)
    )


@pytest.fixture(scope="module")
def on_odd_feeds(request, spark, odd_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return run_concurrently(
            request, test_on_odd_feeds, lambda name: JOBS[name](spark, odd_dir)
        )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("empty")
    for feed in SCHEMAS:
        add_file(feeds_dir, feed, [])
    return str(feeds_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir):
    return run_concurrently(
        request, test_on_no_rows, lambda name: JOBS[name](spark, empty_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_stored_feeds(on_stored_feeds, data_dir, name):
    expected = sql(data_dir, expected_sql(name))
    assert expected.num_rows > 0
    assert_results_equal(on_stored_feeds[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_odd_feeds(on_odd_feeds, odd_dir, name):
    expected = sql(odd_dir, expected_sql(name))
    assert expected.num_rows > 0
    assert_results_equal(on_odd_feeds[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_no_rows(on_no_rows, empty_dir, name):
    assert_results_equal(on_no_rows[name].result(), sql(empty_dir, expected_sql(name)))
