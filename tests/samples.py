"""Builders for small test datasets. All IDs, names, addresses and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from registry_lake import ESTABLISHMENTS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    "establishments": pa.schema(
        [(name, pa.string()) for name in ESTABLISHMENTS.columns]
        + [
            ("snapshot_date", pa.date32()),
            ("source_file", pa.string()),
            ("received_at", UTC_TIMESTAMP),
        ]
    ),
    "municipalities": pa.schema(
        {
            "idmunicipio": pa.string(),
            "txtmunicipio": pa.string(),
            "snapshot_date": pa.date32(),
        }
    ),
    "landing_files": pa.schema(
        {"file_path": pa.string(), "landed_at": UTC_TIMESTAMP, "content": pa.binary()}
    ),
    "shard_lines": pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64(), "line_bytes": pa.binary()}
    ),
}

# Irregular snapshot dates: not exactly one per month, and not always on the fifth.
DAYS = [date(2025, 11, 5), date(2025, 12, 5), date(2025, 12, 31), date(2026, 3, 5)]

DATES = [
    "20200229",
    "20150601",
    "20251120",
    "20230229",
    "0",
    "2024011",
    " 20240101",
    "20991231",
]
CODES = ["1000001", "1000002", "2000001", "0300001", "4700001"]
TEXTS = [
    "rua",
    " RUA ",
    "praça",
    "straße",
    "a\tb",
    "\xa0x",
    "x\x85",
    'a"b;c',
    "a||b",
    "ÿµ",
    " ",
]

# Candidate values for each column, in addition to null and the empty string.
VALUES = {
    "nome_fantasia": [
        "padaria sol",
        "PADARIA SOL",
        "padaria sul",
        "padaría  sol",
        "oficina",
        "x",
    ],
    "situacao_cadastral": ["02"] * 12
    + ["08"] * 4
    + ["04", "04", "03", "01", "05", "2", " 02"],
    "data_situacao_cadastral": DATES,
    "data_inicio_atividade": DATES
    + DATES[:3] * 3
    + ["15821010", "00010101", "20200229\n"],
    "cnae_fiscal_principal": CODES * 3
    + ["1000-0/01", "1000001,1000002", "1000001\x85"],
    "cnae_fiscal_secundaria": [
        ",".join(CODES),
        ",".join(CODES[:3]),
        " 2000001 ,,2000001,12345678",
    ],
    "tipo_logradouro": TEXTS,
    "logradouro": TEXTS,
    "numero": ["1"] * 6 + [" 1 ", "2a", "s/n"],
    "complemento": [*TEXTS, "sala 1 " * 700],
    "cep": ["01000-000"] * 6 + ["01000000", "00000000", "123", "n/a", "٠١٢"],
    "uf": ["SP"] * 4 + ["sp ", "RJ", "RJ", "S", "S/P", "SP\n"],
    "idmunicipio": ["7107"] * 5
    + ["07107", " 42", "+42", "43", "44", "99", "4.5", "x", "9" * 20],
    "ddd_1": ["11", "11", "(11)"],
    "telefone_1": [f"5550-01{n:02}" for n in range(90)]
    + ["00000000", "555", "n/a"] * 9,
    "telefone_2": ["5550-0199"],
    "email": [f"Shop{n}@example.com" for n in range(150)] + ["none"] * 60,
    "data_situacao_especial": ["20240101", "00000000"],
}


def make_establishment(
    cnpj_root: str | None = "11222333", **overrides: str | None
) -> dict[str, str | None]:
    """Build a raw row for an active head office in São Paulo, with optional field overrides."""
    return dict.fromkeys(ESTABLISHMENTS.columns) | {
        "cnpj_basico": cnpj_root,
        "cnpj_ordem": "0001",
        "cnpj_dv": "81",
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "02",
        "uf": "SP",
        "idmunicipio": "7107",
        **overrides,
    }


def with_delivery_metadata(
    row: dict, day: date, hour: float = 1, source_file: str = "Estabelecimentos0.zip"
) -> dict:
    """Return the raw row with delivery metadata for the snapshot dated ``day``."""
    received_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        hours=hour
    )
    return row | {
        "snapshot_date": day,
        "source_file": source_file,
        "received_at": received_at,
    }


def make_csv_line(fields) -> str:
    """Serialize fields as a well-formed, quoted CSV line restricted to Latin-1."""
    escaped = (
        (field or "").replace("\\", "\\\\").replace('"', '\\"') for field in fields
    )
    text = ";".join(f'"{field}"' for field in escaped).replace("\n", " ")
    return text.encode("latin-1", "replace").decode("latin-1")


def make_archive(*members: str, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive of Latin-1 files whose archive order differs from their name order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"{9 - index}.csv", text.encode("latin-1"))
    return buffer.getvalue()


def make_csv_archive(*rows) -> bytes:
    """Build a zipped CSV file from rows given as dictionaries or sequences of fields."""
    fields = (row.values() if isinstance(row, dict) else row for row in rows)
    return make_archive("".join(make_csv_line(values) + "\n" for values in fields))


def make_bad_checksum_archive(text: str) -> bytes:
    """Build an archive with a CRC mismatch, which is only detected after a full read."""
    return make_archive(text + "tail", method=zipfile.ZIP_STORED).replace(
        b"tail", b"TAIL"
    )


def write_files(landing_dir: Path, files: dict[str, bytes]) -> str:
    """Put files into a landing folder."""
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of the given source table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to Parquet; omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate a few hundred rows with frequent nulls, duplicates, malformed values and updates."""
    establishments = _make_edge_case_establishments(random.Random(7))
    # Archives mix snapshots, so rows with swapped phone and fax values would tie nondeterministically.
    archive_rows = (row | {"telefone_2": None, "fax": None} for row in establishments)
    lines = [
        make_csv_line(row[name] for name in ESTABLISHMENTS.columns)
        for row in archive_rows
    ]
    return {
        "establishments": establishments,
        "municipalities": _make_edge_case_municipalities(),
        "landing_files": _make_edge_case_downloads(lines),
        "shard_lines": _make_edge_case_lines(lines),
    }


def _make_edge_case_establishments(rng: random.Random) -> list[dict]:
    def sample_values(columns) -> dict:
        return {name: rng.choice([*VALUES[name], None, ""]) for name in columns}

    ids = [
        (f"{n:08}", f"{branch:04}", "81")
        for n in range(50)
        for branch in range(1, n % 4 + 2)
    ]
    ids += [
        ("11.222.333", "0001", "81"),
        ("123", "1", "9"),
        ("abc", "0001", "00"),
        ("", "", ""),
    ]
    ids += [(None, "0001", "81"), ("00000001", None, "81"), (None, None, None)] * 2
    rows = []
    for root, branch, check_digits in ids:
        office_flag = rng.choice(
            ["1"] * 9 + [None] if branch == "0001" else ["2"] * 9 + ["1"]
        )
        row = make_establishment(
            root,
            cnpj_ordem=branch,
            cnpj_dv=check_digits,
            identificador_matriz_filial=office_flag,
        )
        row = initial_row = row | sample_values(VALUES)
        for day in DAYS:
            row = rng.choice(
                [row, row, initial_row]
                + [row | sample_values(rng.sample(sorted(VALUES), 5))] * 3
                + [row | {"telefone_2": row["fax"], "fax": row["telefone_2"]}]
                + [row | {"identificador_matriz_filial": rng.choice("12")}]
            )
            conflicting_row = row | {"bairro": rng.choice(["centro", "norte"])}
            for record in rng.choice(
                [[row]] * 5 + [[], [row, row], [row, conflicting_row]]
            ):
                hour = rng.choice([1, 1.5, 2, 8, 8.25, 24 * 40])
                rows.append(
                    with_delivery_metadata(
                        record, day, hour, rng.choice(["a.zip", "b.zip"])
                    )
                )
    rng.shuffle(rows)
    return rows


def _make_edge_case_municipalities() -> list[dict]:
    common_rows = [
        ("7107", " Sao Paulo "),
        ("7107", "SAO PAULO"),
        ("x", "lost"),
        (None, None),
    ]
    rows_by_snapshot = [
        [("42", "Vila Nova"), ("43", "São Paulo"), ("45", "gone")],
        [("0042", None), ("43", "São Paulo"), ("44", "one"), ("44", "two")],
        [("42", "Sao Paulo"), ("46", None), ("47", "Sao-Paulo")],
    ]
    return [
        {"idmunicipio": code, "txtmunicipio": name, "snapshot_date": day}
        for day, snapshot_rows in zip(
            [DAYS[0], DAYS[1], DAYS[3]], rows_by_snapshot, strict=True
        )
        for code, name in common_rows + snapshot_rows
    ]


def _make_edge_case_downloads(lines: list[str]) -> list[dict]:
    def join_lines(start: int, newline: str = "\n") -> str:
        return newline.join(lines[start : start + 40])

    files = {
        "2026-03/Estabelecimentos0.zip": None,
        "2026-03/Estabelecimentos1.zip": make_archive(
            join_lines(0) + "\n\n \t\n1;2\n", join_lines(400)
        ),
        "2026-03/Estabelecimentos2.zip": make_archive(
            join_lines(40, "\r\n") + "\r\n" + lines[0] + ";extra"
        ),
        "2026-03/Estabelecimentos3.zip": make_bad_checksum_archive(join_lines(80)),
        "2026-03/Estabelecimentos5.zip": make_archive(join_lines(120)),
        "2026-03/Municipios.zip": make_csv_archive(
            ("7107", "Sao Paulo"), ("42", "Vila"), ("x", "lost")
        ),
        "2026-03/Regimes0.zip": make_csv_archive(
            ("1.1", "s", "20200101", "0"), (None, "N", "", "")
        ),
        "2026-04/Municipios0.zip": make_csv_archive(
            ("07107", "SAO PAULO"), ("42", " sao paulo"), ("43",)
        ),
        "2026-04/Municipios1.zip": make_csv_archive(("44", "wide", "row")),
        "2026-05/Estabelecimentos.zip": make_archive(join_lines(20, "\r")),
        "2026-05/Estabelecimentos0.zip": make_archive(join_lines(160))[:-30],
        "2026-05/Estabelecimentos1.zip": make_archive("\n\n" + join_lines(200)),
        "2026-05/Estabelecimentos2.zip": make_archive(),
        "2026-05/Estabelecimentos3.zip": make_archive(" \n\x00\n"),
        "2026-05/Estabelecimentos4.zip": make_archive('"never closed\n'),
        "2026-05/Estabelecimentos5.zip": b"<html>not found</html>",
        "2026-05/Estabelecimentos6.zip": make_archive(
            join_lines(240), method=zipfile.ZIP_STORED
        ),
        "2026-05/Estabelecimentos07.zip": make_archive(join_lines(280)),
        "2026-05/Regimes.zip": make_csv_archive(
            ("1.1", "n", "", "20210101"), (None, "N", "", "")
        ),
        "2026-06/Estabelecimentos1.zip": make_archive(join_lines(320)),
        "2026-06/Estabelecimentos0.zip\n": make_archive("1"),
        "2026-13/Municipios.zip": make_archive("2"),
        "0000-01/Municipios.zip": make_archive("3"),
        "2026-05/old/Municipios.zip": make_archive("4"),
        "../Municipios [1]%20é.zip": make_archive("5"),
        "2026-05/.hidden": make_archive("6"),
        "2026-05": make_archive("7"),
    }
    landed_at = datetime(2026, 7, 1, tzinfo=UTC)
    return [
        {"file_path": path, "landed_at": landed_at, "content": content}
        for path, content in files.items()
    ]


def _make_edge_case_lines(lines: list[str]) -> list[dict]:
    regular = [
        "1;2",
        lines[0] + ";more",
        ";",
        '""',
        r'"a\"b";"c\\";"d\e";f\g; h ;#',
        "#1;\x85",
    ]
    regular += [r'"\\\"";"\\\\";a\\b;"\;"', 'a\x00b;"\x00";\t;" "']
    irregular = ['"a""b";"c"', r'"end\";"c"', 'x"y', ' "a";"b"', '"a" ;"b"']
    files = {
        "good": [irregular[0], "", *lines[:5], lines[0], " \t", *regular, *irregular],
        "split": [
            lines[5],
            '"1";"first',
            "",
            "second",
            'third";"x"',
            "",
            '"cut',
            "off",
            "",
        ],
        "narrow": ["1;2", lines[6]],
        "blank": ["", " "],
        "utf8": [make_csv_line(["ação"] * 30).encode().decode("latin-1")],
    }
    return [
        {
            "file_path": path,
            "line_no": index * 30_000,
            "line_bytes": text.encode("latin-1"),
        }
        for path, file_lines in files.items()
        for index, text in reversed(list(enumerate(file_lines, 1)))
    ]
