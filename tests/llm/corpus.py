"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.builders import frame
from touchline.definitions import load_sql_definition

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "dropped",
    "hash",
    "score",
    "spans",
    "ids",
    "size",
    "node",
    "words",
    "held_out",
    "item",
)
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\x0b\x0c\r",
    "x",
    "  two  spaces   and trailing ones  ",
    "ÉCOLE École école İi ß ẞ Σς K",
    "no break space\u0085next line\x1c",
    "literal ▁ marks▁▁here ▁",
    "﻿mark, nul \x00, emoji 🥅, cuneiform 𒀀𒀁 and ｆｕｌｌ　ｗｉｄｔｈ ½ ㍿",
    "é ́ it's <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>",
    "日本語のテキスト и русский текст 12345",
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` tuples, with the conflicting columns populated."""
    records = (dict(zip(("doc_id", "text", "lang"), row)) for row in rows)
    return frame(
        (
            {**dict.fromkeys(CONFLICTING_COLUMNS, "extra"), **record}
            for record in records
        ),
        SCHEMA,
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_texts(dataset_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{dataset_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(
    name: str, dataset_dir: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against ``dataset_dir`` and any ``extra_tables``."""
    base_tables = {
        table: pq.read_table(f"{dataset_dir}/{table}.parquet")
        for table in ("documents", "embeddings")
    }
    with duckdb.connect() as connection:
        for table, data in (base_tables | extra_tables).items():
            connection.register(table, data)
        return connection.sql(load_sql_definition(name)).to_arrow_table()
