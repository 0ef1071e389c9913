"""Helpers for building small test corpora. All words, insults and identifiers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger import specs

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_id size score features probability prediction label fold shard version class_id"
    " leader rows host failed copies stratum spans length offset sequence_id listed_id list bound"
).split()

_SYLLABLES = "ka lo mi ren tu sa vel dor ni qua pé zu fen ol bri ña".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholder words."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "a" * 5_000,
    "ab " * 700,
    generate_text(1, 60),
    generate_text(1, 60),
    f"  {generate_text(2, 9)}\n\n{generate_text(2, 9)}\n \n \n{generate_text(2, 9)} \r\n",
    "Éß İ 😀 日本語 no-break   em　 \u0085 x\x00y\x1c z it's. <|endoftext|>, #$% |<>&*",
    generate_text(3, 40_000),
]


def table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    rows = spark.createDataFrame(table(table_name, rows)).repartition(3)
    return rows.withColumns(
        {column: F.lit("extra") for column in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str]:
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def stated(corpus_dir: str, spec_name: str, **extra_tables: pa.Table) -> list[tuple]:
    """Run the named SQL spec on DuckDB and return the result rows."""
    connection = duckdb.connect()
    for view, rows in {
        "documents": pq.read_table(f"{corpus_dir}/documents.parquet"),
        **extra_tables,
    }.items():
        connection.register(view, rows)
    return connection.sql(specs.load(spec_name)).fetchall()
