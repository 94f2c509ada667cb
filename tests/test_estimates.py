"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from functools import cache

import pytest

from tests import by_hand
from tests.compare import query_expected, to_records, parametrize_jobs

SCALES = ["sf0.1", "awkward", "empty"]


@cache
def silver_rows(data_dir):
    return query_expected("silver_establishments", data_dir).to_pylist()


@pytest.fixture
def silver(tables, folder):
    return silver_rows(folder(tables))


def is_close(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


@parametrize_jobs("approx_companies_by_city", on=SCALES)
def test_company_counts_by_city_within_error_bounds(result, silver):
    companies = defaultdict(list)
    for row in silver:
        if row["situacao_cadastral"] == "ATIVA" and row["cnpj_basico"]:
            city = by_hand.number(row["idmunicipio"])
            companies[row["snapshot_date"], city].append(row["cnpj_basico"])
    n_close = 0
    for row in to_records(result):
        company_ids = companies.pop((row["snapshot_date"], row["idmunicipio"]))
        assert row["n_rows"] == len(company_ids)
        assert is_close(row["approx_companies"], len(set(company_ids)), 0.15, 3)
        n_close += is_close(row["approx_companies"], len(set(company_ids)), 0.05, 2)
    assert not companies
    assert n_close >= 0.95 * len(result)


@parametrize_jobs("approx_registry_growth", on=SCALES)
def test_registry_growth_within_error_bounds(result, silver):
    assert len(result) == len({row["snapshot_date"] for row in silver})
    for actual in to_records(result):
        cumulative_rows = [
            row for row in silver if row["snapshot_date"] <= actual["snapshot_date"]
        ]
        snapshot_rows = [
            row
            for row in cumulative_rows
            if row["snapshot_date"] == actual["snapshot_date"]
        ]
        assert actual["n_rows"] == len(snapshot_rows)
        for metric, rows, column in [
            ("approx_ids", snapshot_rows, "cnpj_completo"),
            ("approx_ids_to_date", cumulative_rows, "cnpj_completo"),
            ("approx_versions_to_date", cumulative_rows, "sys_vlrhash"),
        ]:
            assert is_close(
                actual[metric], len({row[column] for row in rows} - {None}), 0.03, 3
            )


@parametrize_jobs("approx_age_quantiles", on=SCALES)
def test_age_quantiles_within_error_bounds(result, silver):
    groups = defaultdict(list)
    for row in silver:
        day = row["snapshot_date"]
        opened_on = row["data_inicio_atividade"]
        if row["situacao_cadastral"] == "ATIVA" and opened_on and opened_on <= day:
            groups[day, row["uf"]].append((day - opened_on).days)
    for row in to_records(result):
        ages = groups.pop((row["snapshot_date"], row["uf"]))
        assert row["n_rows"] == len(ages)
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}_days"]
            assert estimate in ages
            assert 100 * sum(age <= estimate for age in ages) >= (percentile - 1) * len(
                ages
            )
            assert 100 * sum(age < estimate for age in ages) <= (percentile + 1) * len(
                ages
            )
    assert not groups


@parametrize_jobs("frequent_emails", on=SCALES)
def test_frequent_emails_within_error_bounds(result, silver):
    emails = [
        (row["snapshot_date"], row["email"])
        for row in silver
        if "@" in (row["email"] or "")
    ]
    counts = Counter(emails)
    totals = Counter(day for day, _ in emails)
    for row in to_records(result):
        n_rows, total = (
            counts.pop((row["snapshot_date"], row["email"])),
            row["snapshot_rows"],
        )
        assert total == totals[row["snapshot_date"]]
        assert n_rows >= total / 400
        assert abs(row["approx_rows"] - n_rows) <= total / 1000
    assert all(n_rows < totals[day] / 200 for (day, _), n_rows in counts.items())
