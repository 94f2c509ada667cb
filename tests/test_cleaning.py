"""Tests for cleaning expressions, column selection rules and table specs."""

import hashlib
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from registry_lake import ESTABLISHMENTS, Dataset, Run, TableSpec
from registry_lake.functions.cleaning import (
    compact_date,
    decode_codes,
    digits_only,
    normalize_text,
    plain_letters,
    row_hash,
    to_number,
)
from registry_lake.functions.cnpj import check_digits, format_cnpj
from registry_lake.functions.dates import month_index, month_name
from registry_lake.operators.standardize import (
    apply_rules,
    by_name,
    by_prefix,
    by_type,
    derive,
)
from registry_lake.sources.literals import create_literal_df
from tests.compare import assert_same_rows, to_records, to_sorted_tuples

BAD_DATES = [
    "20230229",
    "0",
    "00000000",
    "2024011",
    "2024011 ",
    " 20240101",
    "2024-1-1",
    "",
    None,
]

CASES = {
    "compact_date": (
        compact_date,
        {"20240229": date(2024, 2, 29), "99991231": date.max}
        | dict.fromkeys(BAD_DATES),
    ),
    "digits_only": (
        digits_only,
        {"12.345-678": "12345678", "007": "007", "n/a": "", "٣": ""},
    ),
    "to_number": (
        to_number,
        {"0042": 42, " 42\t": 42, "-7": -7}
        | dict.fromkeys(["x", "4.5", "", "9" * 19, "4\x01"]),
    ),
    "normalize_text": (
        normalize_text,
        {
            " são  paulo ": "SÃO  PAULO",
            "\ta\xa0": "\tA\xa0",
            "straße": "STRASSE",
            None: None,
        },
    ),
    "plain_letters": (plain_letters, {"SÃO  JOÃO D'OESTE 2": "SAOJOAODOESTE2"}),
    "decode_codes": (
        lambda code: decode_codes(code, {"02": "yes"}, "no"),
        {"02": "yes", "2": "no", " 02": "no", None: "no"},
    ),
    "month_before": (
        lambda month: month_name(month_index(month) - 1),
        {"2026-01": "2025-12", "2026-12": "2026-11"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_returns_expected_values(spark, case):
    expression, expected = CASES[case]
    input_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(to_sorted_tuples(input_df.withColumn("result", expression(F.col("text")))))
        == expected
    )


def test_cnpj_formatting_and_check_digits(spark):
    parts = [
        ("11222333", "0001", "81"),
        ("123", "1", "9"),
        (None, "0001", "81"),
        ("", "", ""),
    ]
    root, branch, checksum = map(F.col, "abc")
    ids_df = create_literal_df(spark, parts, "a string, b string, c string")
    assert ids_df.select(
        format_cnpj(root, branch, checksum), check_digits(root, branch)
    ).collect() == [
        ("11.222.333/0001-81", "81"),
        ("12.3./1-9", None),
        (None, None),
        ("../-", None),
    ]


def test_row_hash_skips_nulls_but_not_empty_strings(spark):
    values = [("A", None, "B"), ("A", "B", None), ("A", "", "B")]
    df = create_literal_df(spark, values, "a string, b string, c string")
    assert [row[0] for row in df.select(row_hash(df.columns)).collect()] == [
        hashlib.sha256(text).hexdigest() for text in (b"A||B", b"A||B", b"A||||B")
    ]


def test_rules_select_columns_and_apply_sequentially(spark):
    df = create_literal_df(
        spark, [("1", "2", "x", "4")], "n_a string, n_b string, c string, n_d string"
    )
    rules = [
        by_prefix("n_", to_number),
        by_type(LongType(), lambda number: number * 10),
        by_name(["c", "absent"], F.upper),
        derive("total", lambda a, b: a + b, "n_a", "n_b"),
    ]
    assert to_records(apply_rules(df, rules, carry=["n_d"])) == [
        {"n_a": 10, "n_b": 20, "c": "X", "n_d": "4", "total": 30}
    ]


def test_columns_declared_normalized_are_unchanged_by_normalization(spark, folder):
    dataset = Dataset(spark, folder("awkward"))
    assert_same_rows(
        dataset.silver(), dataset.silver(replace(ESTABLISHMENTS, normalized=()))
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"key": ()},
        {"key": ("c",)},
        {"columns": ("a", "A")},
        {"columns": ("a", "b c")},
        {"separator": ";;"},
    ],
)
def test_rejects_invalid_table_specs(fault):
    with pytest.raises(ValueError):
        replace(TableSpec("things", "Things", ("a", "b"), ("a",)), **fault)


def test_run_derives_timestamp_and_fallback_months():
    run = Run.of_month("2026-01")
    assert run.time == datetime(2026, 1, 5, 8, tzinfo=UTC)
    assert run.months_back(2) == ["2026-01", "2025-12", "2025-11"]
    assert Run.of_month().month == f"{datetime.now(UTC):%Y-%m}"
    with pytest.raises(ValueError, match="YYYY-MM"):
        Run.of_month("2026-13")
