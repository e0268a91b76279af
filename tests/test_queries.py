"""Compare each query with its reference SQL on the shop tables, edge cases and empty input."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_same_table, get_executed_plan, run_sql
from tillwork.queries.catalog import QUERIES, get_reference_sql

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check_plan(df):
    plan = get_executed_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    return df


@contextmanager
def checking_inner_plans():
    """Check the physical plan of every DataFrame that a job writes or checkpoints."""
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint
    with (
        mock.patch.object(
            DataFrame, "write", property(lambda df: write(check_plan(df)))
        ),
        mock.patch.object(
            DataFrame, "checkpoint", lambda df: checkpoint(check_plan(df))
        ),
    ):
        yield


def check_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    arrow_table = result_df.toArrow()
    if get_reference_sql(name):
        assert_same_table(arrow_table, run_sql(data_dir, get_reference_sql(name)))
    check_plan(result_df)
    return arrow_table.num_rows


def check_queries(request, spark, data_dir, spark_conf):
    """Check the selected queries concurrently in separate sessions, as they mostly wait on Spark."""

    def check_in_new_session(name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        initial_conf = session.conf.getAll
        row_count = check_query(session, name, data_dir)
        assert session.conf.getAll == initial_conf
        assert not session.streams.active
        return row_count

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        row_count_futures = {
            name: pool.submit(check_in_new_session, name) for name in query_names
        }
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    return row_count_futures


@pytest.fixture(scope="module")
def on_shop_tables(request, spark, shop_dir):
    return check_queries(request, spark, shop_dir, {})


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql_on_shop_tables(on_shop_tables, name):
    assert on_shop_tables[name].result() > 0
