"""Helpers for building small document tables in tests. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  leading and trailing  ",
    "I'm sure they'll've it's 'quoted' !'s ''s 'r 'l",
    "<|endoftext|>a<|endoftext|> <|endof <|startoftext|>. <s></s><unk><0x41>",
    "Ünïcödé é J̌ ΣΟΦΟΣ İ ﬁ   \u0085 日本語のテキスト 🙂👩‍💻 \U0010ffff � ▁▁x",
    "nul\x00byte 12345 67.89,0 ½ ²",
    "line\r\nline\r\n\n\nline\n  indented\n" + " " * 70 + "far",
    "a" * 3001,
    " " + "ab" * 700 + "=" * 333,
]

# Characters and special tokens that exercise every tokenizer rule.
EDGE_CASE_ALPHABET = [
    *"aest'rvlmd  \n\t.,!1AT",
    "é",
    "́",
    "日",
    "🙂",
    " ",
    "▁",
    "<|endoftext|>",
    "<|",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne tu ra si po de va gu fe"
) -> str:
    """Generate sentences of synthetic words, distinct for each seed."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(statement: str, documents: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
