"""Helpers to build small test datasets and compare DataFrames with reference SQL results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propmart.expected_sql import expected_sql
from propmart.schema import FLAT_SCHEMA, TABLES
from propmart.sources.dataset import STORED_NAMES

SCHEMAS = {
    "mutation_rows": to_arrow_schema(FLAT_SCHEMA),
    "csv_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    **{
        stored_name: to_arrow_schema(TABLES[name].schema)
        for name, stored_name in STORED_NAMES.items()
    },
}


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write dict rows as Parquet tables. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.pop(name, ())), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=200)
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame from ``rows`` to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_records(query_name: str, data_dir: str) -> list[dict]:
    """Run the reference SQL for ``query_name`` and return its rows as dicts."""
    columns, rows = run_sql(expected_sql(query_name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the jobs in a block: rows ``read`` from files and rows ``shuffled``.

    Also total task result size (``returned_bytes``) and max shuffle-read rows (``largest_task``).
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(returned_bytes=stage.resultSize())
            if stage.shuffleReadRecords() > metrics["largest_task"]:
                summary = context.statusStore().taskSummary(
                    stage_id, stage.attemptId(), quantiles
                )
                max_records = summary.get().shuffleReadMetrics().readRecords().head()
                metrics["largest_task"] = max(metrics["largest_task"], int(max_records))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert rows_match, f"\n     got {row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_declared_types(df: DataFrame, query_name: str) -> None:
    """Require the column names and exact types that ``query_types.txt`` lists for ``query``."""
    lines = Path(__file__).with_name("query_types.txt").read_text("utf-8").splitlines()
    expected_schemas = dict(line.split(": ") for line in lines)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        == expected_schemas[query_name]
    )


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the reference SQL for ``query_name``."""
    columns, expected = run_sql(expected_sql(query_name), data_dir)
    assert df.columns == columns
    assert_same_rows(map(tuple, df.collect()), expected)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
