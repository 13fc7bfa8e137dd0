"""Test CSV parsing and line ordering. The malformed lines are synthetic."""

import csv
from itertools import product

import pytest

from propmart.functions.csv_fields import parse_csv_fields
from propmart.plans.ingest import deliveries
from propmart.schema import REQUIRED_COLUMNS
from propmart.sources.csv_files import (
    CORRUPT_RECORD,
    read_lines,
    scan_csv,
    split_malformed_records,
    write_lines,
)
from tests.support import create_df, collect_sorted


def parse_csv_with_spark(spark, lines):
    df = create_df(spark, "line STRING", [(line,) for line in lines])
    return dict(df.selectExpr("line", parse_csv_fields("line")).collect())


def parse_csv_strict(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def test_parser_matches_strict_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"\\', repeat=length)
    ]
    assert parse_csv_with_spark(spark, lines) == {
        line: parse_csv_strict(line) for line in lines
    }


def test_parses_very_long_fields_and_lines(spark):
    line = '"' + 'é,""' * 50_000 + '"' + ",x" * 20_000
    parsed = parse_csv_with_spark(spark, [line, line + ',"'])
    assert parsed[line] == ['é,"' * 50_000] + ["x"] * 20_000
    assert parsed[line + ',"'] is None


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path):
    line_counts = {"b +é%20.csv": 3000, "a.csv": 5, "B.csv": 700}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\r\n" for n in range(1, count + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    positions = [
        (name, n)
        for name in sorted(line_counts)
        for n in range(1, line_counts[name] + 1)
    ]
    assert collect_sorted(read_lines(session, str(tmp_path))) == [
        (name, n, f"{name} {n}", order)
        for order, (name, n) in enumerate(positions, start=1)
    ]


def test_lines_round_trip_through_multiple_part_files(strained, tmp_path):
    lines = [("big", n, "" if n % 7 == 0 else f"line {n}") for n in range(1, 701)] + [
        ("", 1, "x")
    ]
    archive_df = create_df(
        strained, "file_name STRING, line_no BIGINT, line_text STRING", lines[::-1]
    )
    write_lines(archive_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/file_name=big/part-*"))) > 1
    assert collect_sorted(
        read_lines(strained, str(tmp_path / "files")).drop("row_order")
    ) == sorted(lines)


def test_scan_preserves_raw_strings_and_flags_wrong_field_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'code,label\n007,NA\n 1 ,"a ""b"", c\\"\n"",\n1,2,3\n4\n'
    )
    df = scan_csv(spark, str(tmp_path)).select(
        "row_order", "code", "label", CORRUPT_RECORD
    )
    assert collect_sorted(df) == [
        (1, "007", "NA", None),
        (2, " 1 ", 'a "b", c\\', None),
        (3, None, None, None),
        (4, "1", "2", "1,2,3"),
        (5, "4", None, "4"),
    ]


def test_ingest_records_rejected_files_and_malformed_lines(namespace, tmp_path):
    source_dir = tmp_path / "delivered"
    source_dir.mkdir()
    header = ",".join(REQUIRED_COLUMNS)
    (source_dir / "good.csv").write_text(f'{header}\nS1\n"S2\n\nS3{"," * 28}\nS4\n')
    (source_dir / "lots.csv").write_text(f"{header},lot3_numero\nS5\n")
    (source_dir / "_hidden.csv").write_text(f"{header}\nS6\n")
    (source_dir / "empty.csv").write_text("")

    landing_df = deliveries.ingest_to_landing(str(source_dir), namespace)
    assert collect_sorted(landing_df.select("line_no", "id_mutation")) == [
        (2, "S1"),
        (6, "S4"),
    ]
    assert [
        line[1] for line in collect_sorted(namespace.read(deliveries.MALFORMED_LINES))
    ] == [3, 5]
    all_required_columns = ",".join(sorted(REQUIRED_COLUMNS))
    assert collect_sorted(namespace.read(deliveries.REJECTED_FILES)) == [
        ("_hidden.csv", all_required_columns, False),
        ("empty.csv", all_required_columns, False),
        ("lots.csv", "lot3_surface_carrez,numero_volume", True),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_quarantines_records_with_possibly_misaligned_fields(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text(
        'a,b,c\r\n1,"A\nB",x\r\n2,"y,z",x,x\r\n3,"short"\r\n4,5",x\r\n'
    )
    valid_df, malformed_df = split_malformed_records(
        scan_csv(spark, str(tmp_path), multi_line)
    )
    multiline_rows = [("1", "A\nB", "x")]
    fragments = [('1,"A', "broken_quoting"), ('B",x', "broken_quoting")]
    valid_rows = [("3", "short", None), ("4", '5"', "x")]
    assert (
        collect_sorted(valid_df.drop("row_order"))
        == multiline_rows * multi_line + valid_rows
    )
    too_wide = [('2,"y,z",x,x', "too_wide")]
    assert [row[1:] for row in collect_sorted(malformed_df)] == fragments * (
        not multi_line
    ) + too_wide
