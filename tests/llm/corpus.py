"""Sample texts and table helpers shared by the operator tests. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string"}),
}

SYLLABLES = {
    "en": "th the ing er on an wh st ly ed tion".split(),
    "de": "sch ung ei keit ver ge ü ß lich pf zu".split(),
    "ru": "ст но по ов ра ть ко ен ли ми да".split(),
}


def generate_text(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(5, 14), n_words)
        words = (
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
        )
        sentences.append(
            " ".join(map("".join, words)).capitalize() + rng.choice([". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "  a b c a b c a b\nc d\n\na b\na b\n \n \n",
    "ÀÉ İı ẞß ΟΔΟΣ e\u0301 J\u030c \u00a0no\u00a0break\u2028line \x85 \x1c\x1f nul\x00nul ▁mark",
    "日本語のテキスト 😀😀 𝔘𝔫𝔦 \U00011de0\u088f ١٢٣ 12345 ½",
    "it's we'll I'M 'tis <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "aaaaaaa "
    + "a" * 1001
    + " "
    + "ab" * 300
    + " "
    + "=" * 257
    + "\n" * 9
    + " " * 40
    + "0" * 33,
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def write_table(
    data_dir: Path, table_name: str, rows: list[tuple], n_files: int = 3
) -> str:
    """Write rows to Parquet files, padding short rows with nulls, and return ``data_dir``."""
    schema = SCHEMAS[table_name]
    (data_dir / f"{table_name}.parquet").mkdir(parents=True)
    for part in range(n_files):
        records = [dict(zip(schema.names, row)) for row in rows[part::n_files]]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            data_dir / f"{table_name}.parquet/{part}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
