"""Queries with reference SQL must match its rows exactly on edge-case, sample and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from propmart.catalog import all_queries
from propmart.expected_sql import has_expected_sql
from tests.support import assert_declared_types, assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {name: name for name in QUERIES if has_expected_sql(name)} | {
    "clean_flat_rows": "clean_rows",
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_forbidden_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def inspected_steps(spark) -> Iterator[None]:
    """Check the physical plan of every write and checkpoint, where most of a job's work runs."""
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def check_and_write(writer, *args, **kwargs):
        assert_no_forbidden_operators(writer._df)
        return original_write(writer, *args, **kwargs)

    def check_and_checkpoint(df):
        assert_no_forbidden_operators(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        patch.setattr(dataframe_cls, "checkpoint", check_and_checkpoint)
        yield


@pytest.fixture(scope="module")
def checks(
    request, inspected_steps, spark, strained, small_dir, awkward_dir, empty_dir
) -> Iterator[dict]:
    """Start the selected checks concurrently, since one query on small data leaves cores idle."""
    setups = {
        "awkward": (strained, awkward_dir),
        "sample": (spark, small_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(dataset: str, name: str) -> None:
        session, data_dir = setups[dataset]
        result_df = QUERIES[name](session, data_dir)
        assert_declared_types(result_df, name)
        assert_no_forbidden_operators(result_df)
        if name in STATEMENTS:
            assert_matches_sql(result_df.drop("id_fait"), STATEMENTS[name], data_dir)

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_matches_declared_types(
    checks: dict[tuple, Future], data: str, name: str
):
    checks[data, name].result()
