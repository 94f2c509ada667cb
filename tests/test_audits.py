"""Tests for audits and lookups, using small synthetic snapshots and hard-coded expected rows."""

from datetime import date, timedelta

import pytest

from registry_lake import Dataset
from registry_lake.jobs import JOBS
from registry_lake.reports.invoices import check_issuers
from registry_lake.sources.literals import create_literal_df
from tests import samples
from tests.compare import to_sorted_tuples
from tests.samples import make_establishment as site

DAYS = JANUARY, FEBRUARY, MARCH = [date(2026, month, 5) for month in (1, 2, 3)]


@pytest.fixture
def deliver(tmp_path):
    """Return a writer for monthly establishment snapshots and a shared municipality table."""

    def write_snapshots(*snapshots, cities=(("7107", "SAO PAULO"),)):
        return samples.write_tables(
            tmp_path,
            establishments=[
                samples.with_delivery_metadata(row, day)
                for day, rows in zip(DAYS, snapshots)
                for row in rows
            ],
            municipalities=[
                {"idmunicipio": code, "txtmunicipio": name, "snapshot_date": JANUARY}
                for code, name in cities
            ],
        )

    return write_snapshots


def test_reports_stale_values_not_overwritten_by_null(spark, deliver):
    set_to_null = site("1", email="a@example.com"), site("1")
    set_to_empty = site("2", bairro="centro"), site("2", bairro="")
    hash_collision = site("3", complemento="x"), site("3", bairro="x")
    january_rows, february_rows = zip(set_to_null, set_to_empty, hash_collision)
    result_df = JOBS["stale_gold_values"](
        spark, deliver([*january_rows, site("4", fax="1")], february_rows)
    )
    assert to_sorted_tuples(
        result_df, "cnpj_basico", "column_name", "gold_value", "last_snapshot"
    ) == [
        ("1", "email", "A@EXAMPLE.COM", FEBRUARY),
        ("3", "complemento", "X", FEBRUARY),
    ]


def test_reports_hash_collisions_from_shifted_values_and_embedded_separators(
    spark, deliver
):
    shifted = site("1", complemento="x"), site("1", bairro="x")
    concatenated = site("2", complemento="a", bairro="b"), site("2", complemento="a||b")
    changed = site("3", bairro="a"), site("3", bairro="b")
    result_df = JOBS["fingerprint_blind_spots"](
        spark, deliver(*zip(shifted, concatenated, changed))
    )
    assert to_sorted_tuples(
        result_df, "cnpj_basico", "n_variants", "differing_columns"
    ) == [
        ("1", 2, "complemento,bairro"),
        ("2", 2, "complemento,bairro"),
    ]


def test_reports_revert_only_when_next_change_restores_value(spark, deliver):
    districts = {"1": ("a", "b", "a"), "2": ("a", "b", "c"), "3": (None, "b", None)}
    snapshots = zip(
        *([site(root, bairro=x) for x in values] for root, values in districts.items())
    )
    result_df = JOBS["reverted_changes"](spark, deliver(*snapshots))
    columns = "cnpj_basico column_name changed_on reverted_on restored_value interim_value".split()
    assert to_sorted_tuples(result_df, *columns) == [
        ("1", "bairro", FEBRUARY, MARCH, "A", "B"),
        ("3", "bairro", FEBRUARY, MARCH, None, "B"),
    ]


def test_reconciliation_splits_gold_counts_by_retention_reason(spark, deliver):
    common_rows = [
        site("1"),
        site(None),
        site("5", situacao_cadastral="08"),
        site("6", idmunicipio="1"),
    ]
    january_rows = [*common_rows, site("2"), site("3")]
    february_rows = [*common_rows, site("2", identificador_matriz_filial="2")]
    result_df = JOBS["office_counts_reconciliation"](
        spark, deliver(january_rows, february_rows)
    )
    assert result_df.columns[2:] == [
        "n_listed",
        "n_flag_changed",
        "n_vanished",
        "n_incomplete_key",
    ]
    assert to_sorted_tuples(result_df) == [
        ("NAO", 1, 1, 0, 0, 0),
        ("SIM", 5, 1, 1, 1, 2),
    ]


def test_counts_duplicate_municipality_names_and_accent_variants(spark, deliver):
    cities = [("1", "Sao Jose"), ("2", "SAO JOSE"), ("3", "São José"), ("4", "Other")]
    result_df = JOBS["municipality_namesakes"](
        spark, deliver([site(idmunicipio="2")], cities=cities)
    )
    counts = to_sorted_tuples(result_df, "idmunicipio", "n_namesakes", "n_variants")
    assert counts == [(1, 1, 1), (2, 1, 1), (3, 0, 2)]


def test_imputes_most_frequent_municipality_of_nearest_postal_code(spark, deliver):
    matched = [
        ("01000000", "2"),
        ("01000000", "02"),
        ("01000000", "1"),
        ("03000000", "2"),
        ("03000000", "1"),
    ]
    unmatched = [
        ("01000000", "x"),
        ("02000000", None),
        ("02000001", "99"),
        ("00000000", "x"),
    ]
    rows = [
        site(str(n), cep=cep, idmunicipio=code)
        for n, (cep, code) in enumerate(matched + unmatched)
    ]
    result_df = JOBS["municipality_from_postal_code"](
        spark, deliver(rows, cities=["1A", "2B"])
    )
    assert to_sorted_tuples(result_df, *result_df.columns[-6:]) == [
        ("00000000", None, None, None, None, None),
        ("01000000", "01000000", 2, 2, "B", 0),
        ("02000000", "01000000", 2, 2, "B", 1_000_000),
        ("02000001", "03000000", 1, 1, "A", 999_999),
    ]


def test_checks_issuer_status_as_of_invoice_date(spark, deliver):
    dataset = Dataset(
        spark, deliver([site()], [site("2")], [site(situacao_cadastral="08")])
    )
    issuer = "11.222.333/0001-81"
    one_day = timedelta(days=1)
    expected = [
        (issuer, JANUARY - one_day, None, "unknown"),
        (issuer, JANUARY, JANUARY, "active"),
        (issuer, JANUARY, JANUARY, "active"),
        (issuer, FEBRUARY - one_day, JANUARY, "active"),
        (issuer, FEBRUARY, JANUARY, "delisted"),
        (issuer, MARCH + one_day, MARCH, "not_active"),
        (issuer, None, None, "unknown"),
        (None, MARCH, None, "unknown"),
    ]
    invoices_df = create_literal_df(
        spark, [row[:2] for row in expected], "seller string, issued date"
    )
    result_df = check_issuers(
        invoices_df, dataset.silver(), dataset.snapshots(), "seller", "issued"
    )
    actual = to_sorted_tuples(
        result_df, "seller", "issued", "record_snapshot", "verdict"
    )
    assert actual == sorted(expected, key=repr)
