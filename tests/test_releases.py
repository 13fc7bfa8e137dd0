"""Test multi-release processing. Incremental merges must match a full merge of all releases."""

from datetime import timedelta

import pytest

from propmart.plans.dashboard.queries import sales_volume
from propmart.plans.quality.queries import repeated_flat_rows
from propmart.plans.star.tables import dim_location
from propmart.session import limit_broadcast_size
from propmart.sources.batched import AppendTable
from tests.awkward import RELEASES
from tests.support import collect_sorted, write_data_folder


def inject_failure_after_write(patch, table_name):
    original_store = AppendTable._store

    def store_and_crash(table, df, batch_id):
        original_store(table, df, batch_id)
        if table.name == table_name:
            raise OSError("crash made up for the test")

    patch.setattr(AppendTable, "_store", store_and_crash)


@pytest.mark.parametrize(
    ("limit", "inside"), [("10MB", "32768"), ("16k", "16k"), ("-1", "-1")]
)
def test_broadcast_threshold_is_only_lowered_and_then_restored(spark, limit, inside):
    session = spark.newSession()
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(conf_key, limit)
    with limit_broadcast_size(session):
        assert session.conf.get(conf_key) == inside
    assert session.conf.get(conf_key) == limit


@pytest.mark.parametrize("releases", [1, 65])
def test_duplicate_row_report_counts_distinct_releases(spark, tmp_path, releases):
    rows = [
        {"row_order": i, "date_publication": RELEASES[0] + timedelta(i % releases)}
        for i in range(200)
    ]
    duplicates_df = repeated_flat_rows(
        spark, write_data_folder(tmp_path, mutation_rows=rows)
    )
    assert collect_sorted(duplicates_df) == [(0, 199, None, 200, releases)]
