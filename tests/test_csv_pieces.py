"""Test that large multiline CSV files are split across tasks and match an unsplit read."""

import gzip
import random

import pytest
from pyspark.sql import SparkSession

from propmart.sources.csv_files import scan_csv
from tests.support import collect_sorted

SPLIT_BYTES = 1000
HEADER = "id,street,price"


@pytest.fixture(scope="module")
def short_splits(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    return session


def sales(count: int) -> str:
    return (
        HEADER
        + "\n"
        + "".join(f'{n},"RUE\nDU ""{n}"",\nBAS",{n}\n' for n in range(count))
    )


def get_max_records_read_per_task(spark: SparkSession, stage_ids: range) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    optional_summaries = (
        context.statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    )
    task_summaries = (
        summary.get() for summary in optional_summaries if summary.nonEmpty()
    )
    return max(
        int(summary.inputMetrics().recordsRead().head()) for summary in task_summaries
    )


def assert_split_read_matches_unsplit(
    spark: SparkSession, short_splits: SparkSession, path
) -> None:
    unsplit_df, split_df = (
        scan_csv(session, str(path), multi_line=True)
        for session in (spark, short_splits)
    )
    assert split_df.dtypes == unsplit_df.dtypes
    assert collect_sorted(split_df) == collect_sorted(unsplit_df)


def test_large_multiline_file_is_split_across_tasks(short_splits, tmp_path):
    (tmp_path / "sales.csv").write_text(sales(600))
    scheduler = short_splits.sparkContext._jsc.sc().dagScheduler()
    first_stage_id = scheduler.nextStageId()
    df = scan_csv(short_splits, str(tmp_path / "sales.csv"), multi_line=True)
    stage_ids = range(first_stage_id, scheduler.nextStageId())
    assert 0 < get_max_records_read_per_task(short_splits, stage_ids) < 150
    expected = [(n + 1, str(n), f'RUE\nDU "{n}",\nBAS', str(n)) for n in range(600)]
    assert collect_sorted(df.select("row_order", "id", "street", "price")) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_malformed_record_boundaries_match_unsplit_read(
    spark, short_splits, tmp_path, ending
):
    # Synthetic, deliberately corrupted text: quotes, commas and line breaks in random order.
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        " ",
        "a",
        "é",
        ending,
        ending,
        "\n",
        "\r",
    ]
    text = (
        HEADER + ending + "".join(random.Random(0).choices(tokens, k=15_000)) + ending
    )
    (tmp_path / "sales.csv").write_bytes(text.encode())
    assert_split_read_matches_unsplit(spark, short_splits, tmp_path)


def test_mixed_file_sizes_preserve_row_order_and_partition_columns(
    spark, short_splits, tmp_path
):
    unquoted_lines = "1,RUE,2\n" * 400
    contents = {
        "year=2024/a.csv": sales(3).encode(),
        "year=2024/b 100%+é.csv": (
            "\N{ZERO WIDTH NO-BREAK SPACE}" + sales(120)[:-1]
        ).encode(),
        "year=2024/c.csv.gz": gzip.compress(sales(120).encode(), compresslevel=0),
        "year=2025/a.csv": f'\n{HEADER}\n{unquoted_lines}3,"{unquoted_lines}",4\n{unquoted_lines}'.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert_split_read_matches_unsplit(spark, short_splits, tmp_path)
