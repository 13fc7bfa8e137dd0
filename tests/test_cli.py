"""Test the CLI end to end, from CSV input to reports."""

import csv

import pytest

from propmart.catalog import all_queries
from propmart.cli import main
from propmart.schema import SOURCE_COLUMNS
from propmart.sources.dataset import read_flat_rows


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    """Return a directory with the sample CSV and the model, star schema and pages built from it."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    rows = (
        read_flat_rows(spark, small_dir)
        .orderBy("row_order")
        .select(*SOURCE_COLUMNS)
        .collect()
    )
    (warehouse_dir / "delivered").mkdir()
    with open(
        warehouse_dir / "delivered/sales.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([SOURCE_COLUMNS, *rows])
    relative_paths = ("delivered/sales.csv", "model", "star", "pages")
    main(
        [
            "run-all",
            *(f"{warehouse_dir}/{path}" for path in relative_paths),
            "--multi-line",
        ]
    )
    return warehouse_dir


@pytest.mark.parametrize(
    "command, shown",
    [
        ("audit-folder {warehouse}/delivered", "sales.csv"),
        ("publish {warehouse}/model {target}", "2023"),
        ("merge {flat} {warehouse}/model {warehouse}/star {target}", "unchanged"),
        ("stream {flat}* {warehouse}/model {target} --job load-rows", "accepted"),
    ],
)
def test_commands_print_results(warehouse, small_dir, tmp_path, capsys, command, shown):
    flat_path = f"{small_dir}/mutation_rows.parquet"
    main(
        [
            arg.format(warehouse=warehouse, target=tmp_path, flat=flat_path)
            for arg in command.split()
        ]
    )
    assert shown in capsys.readouterr().out


def test_audit_folder_writes_all_rows_to_target(spark, tmp_path):
    for index in range(250):
        (tmp_path / f"{index}.csv").write_text("id_mutation\n" * (index % 50 == 0))
    main(["audit-folder", str(tmp_path), "--target", f"{tmp_path}-audit"])
    assert spark.read.parquet(f"{tmp_path}-audit/file_audit").count() == 250


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_queries())
