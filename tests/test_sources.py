"""Tests for landing folders, archive extraction and delimited text parsing."""

import random
import zipfile
from dataclasses import replace
from pathlib import Path

import pytest

from registry_lake import ESTABLISHMENTS, Dataset, TableSpec
from registry_lake.plans.text import parse_lenient, parse_strict
from registry_lake.sources.archives import (
    BLOCK_CHARS,
    check_shards,
    partition_by_size,
    unpack_readable,
)
from registry_lake.sources.delimited import read_delimited, merge_multiline_records
from registry_lake.sources.landing import LandingFolder
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize
from registry_lake.sources.shards import find_shards, classify_files
from tests import by_hand, samples
from tests.compare import (
    assert_same_rows,
    to_records,
    parametrize_jobs,
    to_sorted_tuples,
)

THINGS = TableSpec("things", "Things", ("a", "b", "c"), ("a",))


def make_lines_df(spark, **files):
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return create_literal_df(
        spark, rows, "file_path string, line_no bigint, line string"
    )


def test_partition_by_size_balances_bytes_across_tasks(spark):
    sizes = [1000] * 8 + list(range(1, 65))
    random.Random(3).shuffle(sizes)
    rows = [(f"{number}.zip", size) for number, size in enumerate(sizes)]
    files = create_literal_df(spark, rows, "file_path string, size bigint").coalesce(1)
    assignments = (
        partition_by_size(files, 8)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in assignments) == sorted(rows)
    assert {
        sum(row.size for row in assignments if row.task == task) for task in range(8)
    } == {1260}


def test_unsafe_download_paths_stay_inside_landing_folder_and_are_listed(
    spark, tmp_path
):
    names = [
        "2026-01/a.zip",
        "../escape",
        "/absolute",
        "2026-01",
        "",
        "_hidden/é ?",
        "x" * 400,
    ]
    landing = LandingFolder(spark, str(tmp_path / "landing folder"))
    downloads = [(name, name.encode() or None) for name in names]
    landing.receive(
        create_literal_df(spark, downloads, "file_path string, content binary")
    ).count()
    assert dict(to_sorted_tuples(landing.files(), "file_path", "size")) == {
        name: len(name.encode()) for name in names
    }
    assert list(tmp_path.iterdir()) == [Path(landing.path)]


def test_classify_files_uses_longest_prefix_match(spark):
    long_prefix_spec = replace(THINGS, name="more", file_prefix="Things2")
    files = create_literal_df(
        spark, [("2026-01/Things1.zip",), ("2026-01/Things21.zip",)], "p string"
    )
    classified_df = classify_files(files.toDF("file_path"), [THINGS, long_prefix_spec])
    assert to_sorted_tuples(classified_df, "table_name", "shard_number") == [
        ("more", 1),
        ("things", 1),
    ]


def test_unpacking_multi_block_member_preserves_lines_and_line_numbers(spark, tmp_path):
    rng = random.Random(3)
    suffixes = ["\n", "\r\n", "\r", "\n\n", " \n", "\x85ç"]
    text = "".join(
        rng.randbytes(150).hex() + rng.choice(suffixes) for _ in range(12_000)
    )
    # Synthetic cases: a line longer than a block, a CRLF at a block boundary, and a bad checksum.
    files = {
        "big.zip": samples.make_archive(text + "x" * (2 * BLOCK_CHARS) + "\nlast"),
        "edge.zip": samples.make_archive(
            "y" * (BLOCK_CHARS - 1) + "\r\nz", method=zipfile.ZIP_BZIP2
        ),
        "damaged.zip": samples.make_bad_checksum_archive("row\n" * 300_000),
    }
    landing = LandingFolder(spark, samples.write_files(tmp_path, files))
    assert_same_rows(
        unpack_readable(landing, landing.files()),
        [
            {"file_path": name, "line_no": line_no, "line": line}
            for name in ("big.zip", "edge.zip")
            for line_no, line in by_hand.unzip(files[name]).items()
        ],
    )


def test_missing_file_fails_job_instead_of_being_skipped(spark, tmp_path):
    name = "2026-01/Things.zip"
    landing = LandingFolder(
        spark, samples.write_files(tmp_path, {name: samples.make_csv_archive("abc")})
    )
    shards = materialize(find_shards(landing.files(), [THINGS]))
    (tmp_path / name).unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        check_shards(landing, shards, [THINGS]).collect()


def test_parse_strict_matches_reference_parser(spark, lake):
    rng = random.Random(5)
    tokens = ['"', '"', ";", '";"', "\\", '\\"', "\\\\", "a", "é", " ", "#", "\x00"]
    # Fuzz with random lines to cover both valid and malformed quoting.
    lines = ["a;b;c"] + [
        rng.choice(["{}", '"{}"']).format(
            "".join(rng.choices(tokens, k=rng.randint(1, 7)))
        )
        for _ in range(6000)
    ]
    fields = {
        n: by_hand.split(line) for n, line in enumerate(lines, 1) if line.strip(" \x00")
    }
    parsed_df = parse_strict(lake, make_lines_df(spark, f=lines), THINGS)
    assert {
        row[0]: list(row[1:])
        for row in to_sorted_tuples(parsed_df, "line_no", *THINGS.columns)
    } == {
        line_no: [value or None for value in (*values, "", "")[:3]]
        for line_no, values in fields.items()
        if values
    }
    assert dict(
        to_sorted_tuples(
            lake.table("quarantine", "things_lines").read(), "line_no", "line"
        )
    ) == {
        line_no: lines[line_no - 1] for line_no, values in fields.items() if not values
    }


def test_files_with_wrong_column_count_are_quarantined(spark, lake):
    lines = make_lines_df(
        spark, good=['"', "1;2;3"], wide=["1;2;3;4", "1;2;3"], none=["", '"']
    )
    assert to_sorted_tuples(
        parse_strict(lake, lines, THINGS), "file_path", "line_no"
    ) == [("good", 2)]
    assert to_sorted_tuples(lake.table("quarantine", "things_files").read()) == [
        ("none", None),
        ("wide", 4),
    ]


def test_parse_lenient_keeps_and_flags_lines_with_malformed_quotes(spark):
    lines = [
        '"1";"São; x";""',
        '"2";"a""b";"c"',
        r'"3";"end\";"c"',
        '"4"',
        "5;a;b;extra",
        " ",
    ]
    assert to_sorted_tuples(
        parse_lenient(make_lines_df(spark, f=lines), THINGS), *"abc", "n_fields"
    ) == [
        ("1", "São; x", None, 3),
        ("2", '"a""b"', "c", None),
        ("3", '"end";"c"', None, None),
        ("4", None, None, 1),
        ("5", "a", "b", 4),
    ]


@parametrize_jobs("lenient_quote_scan")
def test_parse_lenient_matches_spark_csv_reader(
    spark, tmp_path, tables, result, folder
):
    lines = to_records(Dataset(spark, folder(tables)).read("shard_lines"))
    file = tmp_path / "export.csv"
    file.write_bytes(b"\n".join(row["line_bytes"] for row in lines))
    expected_df = read_delimited(spark, [str(file)], ESTABLISHMENTS)
    assert_same_rows(result.select(ESTABLISHMENTS.columns), expected_df)


def test_table_spec_supports_custom_csv_dialect(spark):
    spec = replace(THINGS, separator="|", csv_options={"escape": '"'})
    parsed_df = parse_lenient(make_lines_df(spark, f=['1;2|"a""b"|c']), spec)
    assert to_sorted_tuples(parsed_df, *spec.columns) == [("1;2", 'a"b', "c")]


@pytest.mark.parametrize("stretch_lines", [1, 3, 100])
def test_multiline_records_are_merged_across_chunk_boundaries(spark, stretch_lines):
    lines = make_lines_df(
        spark, f=["a", '"b', "", '""', 'c"', "", '"d', 'e"', '"f', "g"], h=["i"]
    )
    assert to_sorted_tuples(merge_multiline_records(lines, stretch_lines)) == [
        ("f", 1, 1, "a", True),
        ("f", 2, 4, '"b\n\n""\nc"', True),
        ("f", 7, 2, '"d\ne"', True),
        ("f", 9, 2, '"f\ng', False),
        ("h", 1, 1, "i", True),
    ]
