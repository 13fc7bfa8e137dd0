"""Test value cleaning and type coercion. All inputs, including corrupted ones, are synthetic."""

import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    VarcharType,
)

from propmart.functions.cleaning import WHITE_SPACE, FormattedDate
from propmart.operators.cleaning import blank_to_null, coerce_to_schema
from propmart.schema import AMOUNT_TYPE
from tests.support import create_df, collect_sorted

INVALID = "<invalid>"


def clean_values(spark, data_type, raw_values):
    """Coerce each raw value to ``data_type``, returning ``INVALID`` for those flagged invalid."""
    df = create_df(spark, "position INT, value STRING", enumerate(raw_values))
    rows = collect_sorted(coerce_to_schema(df, {"value": data_type}, invalid="lost"))
    return [INVALID if invalid else value for _, value, invalid in rows]


def assert_cleaned_values(spark, data_type, cases):
    assert dict(zip(cases, clean_values(spark, data_type, cases))) == cases


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_strings_are_trimmed_and_null_markers_are_case_sensitive(spark):
    unchanged = {text: text for text in ("null", "NA", "-", "é", "a  b", "\x00x")}
    nulled = dict.fromkeys([None, "", " ", "nan", "NaN", "NULL", " None ", WHITE_SPACE])
    padded = {"\t01 ": "01", f"{WHITE_SPACE}é{WHITE_SPACE}": "é", "à\xa0": "à"}
    assert_cleaned_values(spark, StringType(), unchanged | nulled | padded)
    assert_cleaned_values(spark, VarcharType(50), unchanged | nulled | padded)


def test_varchar_is_truncated_by_code_points_after_trimming(spark):
    cases = {
        "97123": "971",
        "ab cd": "ab ",
        "  🏠🏠🏠🏠": "🏠🏠🏠",
        "nancy": "nan",
        "ééé": "ééé",
    }
    assert_cleaned_values(spark, VarcharType(3), cases)


def test_parses_decimals(spark):
    numbers = {
        "1 234,565": "1234.57",
        "1\xa0234.56": "1234.56",
        "1,234": "1.23",
        "-1.005": "-1.01",
        "1e3": "1000",
        "+.5": "0.5",
        "5.\n": "5",
        "0e99": "0",
        "1e-999999999": "0",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999999999999.994": "9999999999999.99",
    }
    unparseable = [
        "-",
        "abc",
        "1,234.5",
        "1d",
        "0x1p3",
        "1_000",
        "inf",
        "1e400",
        "١٢",
        "1\t2",
        ".",
        "1e",
    ]
    out_of_range = ["1e14", "9999999999999.995", "-1e300"]
    cases = {text: Decimal(value) for text, value in numbers.items()}
    assert_cleaned_values(
        spark,
        AMOUNT_TYPE,
        cases | dict.fromkeys(unparseable) | dict.fromkeys(out_of_range, INVALID),
    )


def test_parses_integers(spark):
    numbers = {"000001": 1, "1 200": 1200, "3.9": 3, "-3.9": -3, "1e2": 100, "-0.5": 0}
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0.99999999999999999999": 0,
    }
    unparseable = dict.fromkeys(["1,5", "-", "NAN", "inf", "\x015"])
    out_of_range = dict.fromkeys(["2147483648", "-2147483649", "1e30"], INVALID)
    assert_cleaned_values(
        spark, IntegerType(), numbers | boundary_cases | unparseable | out_of_range
    )


def test_integer_coercion_truncates_long_fractions_without_rounding(spark):
    nines = "9" * 60
    cases = {f"2.{nines}": 2, f"2147483647.{nines}": 2**31 - 1, f"-1.{nines}e2": -199}
    assert_cleaned_values(
        spark, IntegerType(), cases | {f"{nines}e-59": 9, f".{nines}E+0": 0, "7e-3": 0}
    )


def test_parses_dates_with_custom_format(spark):
    cases = {" 29/02/2024": date(2024, 2, 29), "01/01/0001": date.min, "NULL": None}
    invalid_dates = dict.fromkeys(
        ["30/02/2023", "2024-02-29", "1/2/2024", "01/01/0000"], INVALID
    )
    assert_cleaned_values(spark, FormattedDate("dd/MM/yyyy"), cases | invalid_dates)
    assert clean_values(
        spark, FormattedDate("MM.ddyyyy"), ["02.012024", "02x012024"]
    ) == [
        date(2024, 2, 1),
        INVALID,
    ]
    with pytest.raises(ValueError, match="dd/MM/yy"):
        FormattedDate("dd/MM/yy")


def test_parses_iso_dates(spark):
    valid_dates = {
        " 2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    invalid_dates = [
        "2023-02-29",
        "2024",
        "2024-1-5",
        "0000-01-01",
        "2024-01-05 10:00",
        "-",
        "05/01/2024",
    ]
    missing = dict.fromkeys(["NULL", "", None, "   NULL   "])
    assert_cleaned_values(
        spark, DateType(), valid_dates | missing | dict.fromkeys(invalid_dates, INVALID)
    )


@given(st.lists(st.decimals(-(10**12), 10**12, places=4), min_size=30, max_size=60))
def test_french_number_format_round_trips(spark, numbers):
    formatted = [
        f"{number:,f}".replace(",", " ").replace(".", ",") for number in numbers
    ]
    rounded = [number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in numbers]
    assert clean_values(spark, AMOUNT_TYPE, formatted) == rounded


def test_blank_to_null_only_replaces_empty_strings(spark):
    df = create_df(spark, "n INT, `odd.name` STRING", [(1, ""), (2, " ")])
    assert collect_sorted(blank_to_null(df)) == [(1, None), (2, " ")]


def test_rejects_unknown_columns_and_unsupported_types(spark):
    df = create_df(spark, "value STRING", [("1",)])
    with pytest.raises(ValueError, match="absent"):
        coerce_to_schema(df, {"absent": AMOUNT_TYPE})
    with pytest.raises(TypeError, match="boolean"):
        coerce_to_schema(df, {"value": BooleanType()})
