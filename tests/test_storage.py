"""Test namespaces, batched tables, scratch space and the SQL database."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import DateType, StructType, VarcharType

from propmart.concurrency import run_concurrently
from propmart.operators.constraints import TableSpec
from propmart.schema import COORDINATE_TYPE
from propmart.sources import files, scratch
from propmart.sources.batched import AppendTable, KeyedTable
from propmart.sources.namespace import insert_select, rebuild_tables
from tests.support import create_df, collect_sorted

ID_LABEL_SCHEMA = "id INT, label STRING"
PLACES_SPEC = TableSpec(
    "places",
    {
        "code": VarcharType(3),
        "label": VarcharType(5),
        "seen": DateType(),
        "latitude": COORDINATE_TYPE,
    },
    key=("code",),
)


def places(spark, rows):
    return create_df(
        spark, "code STRING, label STRING, seen DATE, latitude DECIMAL(15, 10)", rows
    )


def test_rebuild_overwrites_registered_tables(spark, namespace):
    rebuild_tables(
        {"pairs": create_df(spark, ID_LABEL_SCHEMA, [(1, "old"), (2, "old")])},
        namespace,
    )
    namespace.register("reporting")
    rebuild_tables(
        {"pairs": create_df(spark, ID_LABEL_SCHEMA, [(3, "new")])}, namespace
    )
    assert collect_sorted(spark.table("reporting.pairs")) == [(3, "new")]


def test_insert_select_matches_columns_by_name(spark, namespace):
    namespace.write(
        "wide", create_df(spark, "label STRING, extra INT, id BIGINT", [("a", 1, 1)])
    )
    insert_select(
        create_df(spark, ID_LABEL_SCHEMA, [(2, "b")]),
        namespace,
        "wide",
        ["id", "label"],
    )
    assert collect_sorted(namespace.read("wide")) == [("a", 1, 1), ("b", None, 2)]
    with pytest.raises(ValueError, match="other"):
        insert_select(
            create_df(spark, "other INT", [(1,)]), namespace, "wide", ["other"]
        )


def test_write_skips_committed_batch_and_overwrites_uncommitted_batch(spark, namespace):
    table = AppendTable(namespace, "log", StructType.fromDDL(ID_LABEL_SCHEMA))
    assert collect_sorted(table.read()) == []
    table.write(create_df(spark, ID_LABEL_SCHEMA, [(1, "kept")]), 0)
    table.write(create_df(spark, ID_LABEL_SCHEMA, [(1, "repeated")]), 0)

    uncommitted_writer = create_df(spark, ID_LABEL_SCHEMA, [(2, "half written")]).write
    uncommitted_writer = uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(namespace.path("log/batch=1"))
    assert collect_sorted(table.read()) == [(1, "kept")]
    table.write(create_df(spark, ID_LABEL_SCHEMA, [(2, "redone")]), table.next_batch())
    assert collect_sorted(table.read()) == [(1, "kept"), (2, "redone")]


def test_keyed_table_preserves_history_across_snapshots(spark, namespace):
    table = KeyedTable(
        namespace,
        "state",
        StructType.fromDDL(ID_LABEL_SCHEMA),
        ["id"],
        snapshot_every=2,
    )
    states = [{}]
    for batch, keys in enumerate([(1, 2), (2, 3), (), (1,), (3, 4), (1, 4)]):
        upserts = dict.fromkeys(keys, f"batch {batch}")
        table.write(create_df(spark, ID_LABEL_SCHEMA, upserts.items()), batch)
        states.append(states[-1] | upserts)
    assert [
        dict(table.read(before_batch).collect()) for before_batch in range(len(states))
    ] == states
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert str(tmp_path) in scratch.create_scratch_folder(session, "trial")
    assert scratch.materialize(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*"))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def input_files_exist(df):
        return all(files.exists(spark, file) for file in df.inputFiles())

    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df = run_concurrently(
            spark, {"job": lambda: scratch.stage(unscoped_df)}
        )["job"]
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)
    scratch.release_staged(unscoped_df)
    assert not input_files_exist(unscoped_df)


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
