"""Test that streaming jobs recover from a crash right after a write and handle late data."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from propmart.sources.batched import AppendTable
from propmart.sources.dataset import read_flat_rows, read_stored_model
from propmart.streaming.ingest import FirstSales, RowLoader
from propmart.streaming.signals import ParcelBursts, PriceAlerts
from propmart.streaming.totals import MonthlyTotals
from tests.awkward import RELEASES
from tests.support import (
    assert_matches_sql,
    collect_sorted,
    work_done,
    write_data_folder,
)

JOBS = {
    "stream_load_rows": lambda target, model: RowLoader(target, model.communes),
    "stream_first_sales": lambda target, model: FirstSales(target),
    "stream_monthly_totals": lambda target, model: MonthlyTotals(target),
    "stream_price_alerts": PriceAlerts,
    "stream_parcel_bursts": lambda target, model: ParcelBursts(target),
}


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox, tmp_path_factory):
    """Provide a helper that appends rows to the input folder, runs a job and returns its result."""

    def run_job(job, rows):
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("delivery"), mutation_rows=rows
        )
        read_flat_rows(spark, data_dir).write.mode("append").parquet(inbox)
        job.start(inbox).awaitTermination()
        return collect_sorted(job.result())

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_write_preserves_exactly_once_output(
    spark, awkward_dir, namespace, inbox, monkeypatch, name
):
    model = read_stored_model(spark, awkward_dir)
    read_flat_rows(spark, awkward_dir).repartition(3).write.parquet(inbox)
    original_write = AppendTable.write

    def write_and_crash(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id == 1:
            raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(AppendTable, "write", write_and_crash)
        JOBS[name](namespace, model).start(inbox, max_batch_bytes=1).awaitTermination()

    restarted_job = JOBS[name](namespace, model)
    restarted_job.start(inbox, max_batch_bytes=1).awaitTermination()
    assert_matches_sql(restarted_job.result(), name, awkward_dir)


@pytest.mark.parametrize("name", [*JOBS][2:])
def test_small_batch_does_not_rescan_earlier_batches(
    spark, namespace, inbox, deliver, tmp_path, name
):
    history_dir = write_data_folder(
        tmp_path / "history",
        rel_mutation=[
            {"id_mutation": "S", "id_parcelle": "P", "valeur_fonciere": Decimal(1)}
        ],
        rel_parcelle=[{"id_parcelle": "P", "code_commune": "C"}],
        rel_commune=[{"code_commune": "C", "code_departement": "01"}],
    )
    job = JOBS[name](namespace, read_stored_model(spark, history_dir))

    def build_sales(prefix, count, release=RELEASES[0]):
        base_row = {
            "date_mutation": "2021-01-05",
            "code_departement": "01",
            "valeur_fonciere": "9",
        }
        base_row |= {"row_order": 1, "date_publication": release}
        sale_ids = (f"{prefix}{i}" for i in range(count))
        return [
            base_row | {"id_mutation": sale_id, "id_parcelle": sale_id}
            for sale_id in sale_ids
        ]

    for prefix, count in (("small", 5), ("large", 500), ("larger", 600)):
        deliver(job, build_sales(prefix, count))
    revised_dir = write_data_folder(
        tmp_path / "last", mutation_rows=build_sales("small", 8, RELEASES[1])
    )
    read_flat_rows(spark, revised_dir).write.mode("append").parquet(inbox)
    with work_done(spark) as metrics:
        job.start(inbox).awaitTermination()
    assert 8 <= metrics["read"] < 100


def test_monthly_totals_apply_revisions_and_ignore_stale_releases(namespace, deliver):
    def build_sale(release_index, sale_date, department, price):
        return {
            "row_order": release_index,
            "date_publication": RELEASES[release_index],
            "id_mutation": "S1",
            "date_mutation": sale_date,
            "code_departement": department,
            "valeur_fonciere": price,
        }

    job = MonthlyTotals(namespace)
    initial = ("01", 2021, 1, 1, Decimal(100), 100.0)
    revised = ("2A", 2021, 3, 1, None, None)
    assert deliver(job, [build_sale(1, "2021-01-05", "01", "100")]) == [initial]
    assert deliver(job, [build_sale(2, "2021-03-05", "2A", None)]) == [revised]
    assert deliver(job, [build_sale(0, "2020-12-05", "01", "50")]) == [revised]


def test_late_sale_merges_two_bursts(namespace, deliver):
    def to_date(offset):
        return date(2021, 1, 1) + timedelta(offset)

    def build_sales(*day_offsets):
        return [
            {
                "id_parcelle": "P",
                "id_mutation": f"S{offset}",
                "date_mutation": str(to_date(offset)),
            }
            for offset in day_offsets
        ]

    job = ParcelBursts(namespace)
    separate_bursts = [
        ("P", to_date(0), to_date(20), 3),
        ("P", to_date(200), to_date(220), 3),
    ]
    assert deliver(job, build_sales(0, 10, 20, 200, 210, 220, 311)) == separate_bursts
    assert deliver(job, build_sales(110)) == [("P", to_date(0), to_date(220), 7)]
