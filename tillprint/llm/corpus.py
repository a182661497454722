"""Corpus table schemas and the conventions shared by all text operators.

A document consists of a ``doc_id`` and a ``text``. Every operator follows these rules:

- Null texts are treated as empty, and texts are never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one with the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that return
  documents pass them through, unless documented to write a column of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from tillprint.functions.expressions import literal, named_exprs, quote_identifier
from tillprint.operators.joins import join_low_skew, join_dimension
from tillprint.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Words are delimited by ASCII whitespace, unless an operator specifies otherwise.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet file or directory ``<name>.parquet`` in ``directory``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(directory, name))


def regex_find_all(text: str, pattern: str) -> str:
    """Return an expression that extracts all leftmost, non-overlapping matches of a regular expression."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def lower_ascii(text: str) -> str:
    """Return an expression that lowercases only A to Z, so the result is independent of the Unicode version."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def pack_documents(df: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, a non-null ``text``, and all input columns in the ``given`` struct."""
    documents = df.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(text), '') AS text",
        "struct(*) AS given",
    )
    duplicate_ids = documents.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return documents
    with_counts = join_dimension(documents, duplicate_ids, "doc_id", "left")
    deduplicated = (
        with_counts.filter("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *named_exprs(
                text="max(text)", given="max_by(given, struct(text, to_json(given)))"
            )
        )
    )
    return with_counts.filter("count IS NULL").drop("count").unionByName(deduplicated)


def select_texts(df: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and a non-null ``text``.

    Also sets a small Arrow batch size unless the session has configured one, because executors
    hold several off-heap copies of each batch sent to Python.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
    return pack_documents(df.select("doc_id", "text")).drop("given")


def unpack_documents(documents: DataFrame, **overrides: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_documents`, adding or replacing those in ``overrides``."""
    names = [
        name.lower() if name.lower() in overrides else name
        for name in documents.schema["given"].dataType.names
    ]
    return documents.select(
        *named_exprs(
            **{name: f"given.{quote_identifier(name)}" for name in names} | overrides
        )
    )


def exclude_documents(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    return unpack_documents(
        join_low_skew(
            pack_documents(df), rejected.select("doc_id"), "doc_id", "left_anti"
        )
    )
