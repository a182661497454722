"""Helpers for building small test corpora. All words, names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillprint.llm.corpus import SCHEMAS
from tillprint.runtime.bounded import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\n\nÄ ä İ K 日本語 😀\n",
    "a\x00b " * 3,
    "y" * 70_000,
]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]


def words(rng: random.Random, n_words: int, max_syllables: int = 3) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    """Return a copy of the tokens with random substitutions, deletions and insertions."""
    edited = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet, filling omitted trailing columns with nulls."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows), "a document has several rows"
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
