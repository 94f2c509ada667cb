"""Row-by-row Python reference implementation of the monthly load, used to verify the Spark jobs."""

import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from itertools import count, takewhile

import pyarrow.parquet as pq

from registry_lake import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY, TableSpec
from registry_lake.registry import STATUS_NAMES


def read_downloads(data_dir: str) -> dict[str, bytes | None]:
    rows = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return {row["file_path"]: row["content"] for row in rows}


def unzip(content: bytes | None) -> dict[int, str] | None:
    """Return the non-blank lines keyed by line number, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        text = archive.read(archive.infolist()[0]).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error, IndexError, EOFError):
        return None
    lines = enumerate(re.split("\r\n|\r|\n", text), 1)
    return {
        line_number: line
        for line_number, line in lines
        if any(char > " " for char in line)
    }


def split(line: str) -> list[str] | None:
    """Split a delimited line into fields, or return None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "escape":
            fields[-1] += char if char in '"\\' else "\\" + char
            state = "quoted"
        elif state == "quoted":
            state = {'"': "closed", "\\": "escape"}.get(char, state)
            fields[-1] += char * (state == "quoted")
        elif char == ";":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state in ("quoted", "escape") else fields


def status(content: bytes | None, spec: TableSpec) -> str:
    lines = unzip(content)
    if not lines:
        return "unreadable" if lines is None else "empty"
    first_valid_row = next(filter(None, map(split, lines.values())), [])
    return "ok" if len(first_valid_row) == len(spec.columns) else "wrong_width"


def parse(content: bytes, spec: TableSpec) -> list[dict]:
    return [
        dict.fromkeys(spec.columns)
        | {name: value or None for name, value in zip(spec.columns, split(line))}
        for line in unzip(content).values()
    ]


def find_shards(files: dict, spec: TableSpec) -> list[str]:
    pattern = rf"(?!0000)\d{{4}}-(0[1-9]|1[0-2])/{spec.file_prefix}(0|[1-9]\d*)?\.zip"
    return [path for path in files if re.fullmatch(pattern, path)]


def select_shards(files: dict, month: str, spec: TableSpec) -> list[str]:
    numbered = (
        f"{month}/{spec.file_prefix}{shard_number}.zip" for shard_number in count()
    )
    unnumbered = {f"{month}/{spec.file_prefix}.zip"} & files.keys()
    return [*takewhile(files.__contains__, numbered), *unnumbered]


def number(text: str | None) -> int | None:
    is_integer = re.fullmatch(r"\s*[+-]?\d+\s*", text or "", re.ASCII)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def clean(raw_row: dict, spec: TableSpec, run_time: datetime) -> dict:
    row = {
        name: _parse_date(value) if name.startswith("data") else value
        for name, value in raw_row.items()
    }
    if spec.name == MUNICIPALITIES.name:
        row["idmunicipio"] = number(row["idmunicipio"])
    if spec.name == ESTABLISHMENTS.name:
        for name in (*spec.key[:3], "cep", "telefone_1", "telefone_2", "fax"):
            row[name] = row[name] and re.sub("[^0-9]", "", row[name])
        root, branch, check_digits, head_office_flag = (row[name] for name in spec.key)
        row["identificador_matriz_filial"] = "SIM" if head_office_flag == "1" else "NAO"
        row["situacao_cadastral"] = STATUS_NAMES.get(
            row["situacao_cadastral"], "DESCONHECIDO"
        )
        row["cnpj_completo"] = None
        if None not in (root, branch, check_digits):
            row["cnpj_completo"] = (
                f"{root[:2]}.{root[2:5]}.{root[5:8]}/{branch}-{check_digits}"
            )
    row |= {
        name: text.upper().strip(" ")
        for name, text in row.items()
        if isinstance(text, str)
    }
    hash_input = "||".join(str(value) for value in row.values() if value is not None)
    return row | {
        "sys_datimportacao": run_time,
        "sys_datatualizacao": None,
        "sys_vlrhash": hashlib.sha256(hash_input.encode()).hexdigest(),
    }


def upsert(
    gold: list[dict], silver: list[dict], key: tuple[str, ...]
) -> tuple[int, int]:
    """Upsert ``silver`` into ``gold`` in place and return the inserted and updated row counts."""

    def index_by_key(rows: list[dict]) -> dict[tuple, dict]:
        return {tuple(row[column] for column in key): row for row in rows}

    existing = index_by_key(gold)
    n_new = 0
    n_updated = 0
    for row_key, row in index_by_key(
        sorted(silver, key=lambda row: row["sys_vlrhash"])
    ).items():
        if None in row_key or row_key not in existing:
            gold.append(dict(row))
            n_new += 1
        elif existing[row_key]["sys_vlrhash"] != row["sys_vlrhash"]:
            existing[row_key] |= {
                name: value for name, value in row.items() if value is not None
            }
            existing[row_key]["sys_datatualizacao"] = row["sys_datimportacao"]
            n_updated += 1
    return n_new, n_updated


@dataclass
class ExpectedResult:
    bronze: dict[str, list[dict]]
    gold: dict[str, list[dict]]
    summary: list[dict] = field(default_factory=list)


def refresh(
    files: dict, months: list[str], specs=REGISTRY, months_back: int = 2
) -> ExpectedResult:
    """Simulate loading ``months`` into an empty lake. January and February are not supported."""
    expected = ExpectedResult(
        {spec.name: [] for spec in specs}, {spec.name: [] for spec in specs}
    )
    for month in months:
        run_time = datetime(int(month[:4]), int(month[5:]), 5, 8, tzinfo=UTC)
        candidates = (
            f"{month[:4]}-{run_time.month - n:02}" for n in range(months_back + 1)
        )
        available_months = [
            m for m in candidates if any(select_shards(files, m, s) for s in specs)
        ]
        for spec in specs if available_months else ():
            paths = select_shards(files, available_months[0], spec)
            valid_paths = [path for path in paths if status(files[path], spec) == "ok"]
            if valid_paths:
                expected.bronze[spec.name] = [
                    row for path in valid_paths for row in parse(files[path], spec)
                ]
            silver = [clean(row, spec, run_time) for row in expected.bronze[spec.name]]
            n_new, n_updated = upsert(expected.gold[spec.name], silver, spec.key)
            expected.summary.append(
                {
                    "requested_month": month,
                    "table_name": spec.name,
                    "chosen_month": available_months[0],
                    "shards_loaded": len(valid_paths),
                    "shards_failed": len(paths) - len(valid_paths),
                    "bronze_rows": len(silver),
                    "n_new": n_new,
                    "n_updated": n_updated,
                    "gold_rows": len(expected.gold[spec.name]),
                }
            )
    return expected


def ingest_summary(files: dict) -> list[dict]:
    """Return the expected shard and row counts per month and table once all files have arrived."""
    summary = []
    for spec in REGISTRY:
        for month, n_shards in Counter(
            path[:7] for path in find_shards(files, spec)
        ).items():
            selected_shards = [
                files[path] for path in select_shards(files, month, spec)
            ]
            valid_shards = [
                content for content in selected_shards if status(content, spec) == "ok"
            ]
            summary.append(
                {
                    "month": month,
                    "table_name": spec.name,
                    "shards_loaded": len(valid_shards),
                    "shards_failed": len(selected_shards) - len(valid_shards),
                    "shards_waiting": n_shards - len(selected_shards),
                    "n_rows": sum(len(unzip(content)) for content in valid_shards),
                }
            )
    return summary


def _parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None
