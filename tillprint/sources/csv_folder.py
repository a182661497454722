"""Load a folder of CSV exports, one subfolder per export, preserving every value exactly."""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillprint.functions.expressions import literal
from tillprint.operators.reshape import union_all
from tillprint.runtime import files
from tillprint.runtime.bounded import collect_bounded
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.sources.headers import RAW_COLUMNS, locate_columns, missing_columns
from tillprint.sources.store import CSV_OPTIONS, OutputStore
from tillprint.sources.tables import MissingInputError

CSV_TABLE = "csv_lines"
# A subfolder's name is either the plain export name, or this prefix followed by the percent-encoded name.
PARTITION_PREFIX = "source_sheet="
MAX_FILES = 5_000_000

# Captures the first non-blank record, which may contain quoted newlines, and its line ending.
_HEADER_PATTERN = re.compile(
    rb'[\r\n]*+((?:"[^"]*+"(?:"[^"]*+")*+|(?!")[^,\r\n]++|,)++)(\r\n|\n|\r)'
)


class _CsvLayout(NamedTuple):
    """The headers and line ending that files must share to be read in a single scan."""

    headers: tuple[str, ...]
    line_ending: str


def _extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's header and line ending, given its lines in order. Both are empty if a quote is unclosed."""
    buffers: dict[str, bytes] = {}
    for batch in batches:
        for path in batch["path"].unique().to_pylist():
            lines = iter(batch["line"].filter(pc.equal(batch["path"], path)))
            while (
                not _HEADER_PATTERN.match(buffers.setdefault(path, b""))
                and (line := next(lines, None)) is not None
            ):
                buffers[path] += line.as_py() + b"\n"
    for path, buffer in buffers.items():
        if buffer.strip(b"\r\n"):
            header, line_ending = (
                match.groups()
                if (match := _HEADER_PATTERN.match(buffer))
                else (b"", b"")
            )
            yield pa.record_batch(
                {"path": [path], "header": [header], "ending": [line_ending.decode()]}
            )


def _group_files_by_layout(
    spark: SparkSession, export_dirs: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    """Group non-empty files by layout, which the executors detect from the start of each file."""
    lines_df = spark.read.text(
        list(map(files.escape_glob, export_dirs)), lineSep="\n"
    ).filter("_metadata.file_block_start = 0")
    headers_df = lines_df.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS line"
    ).mapInArrow(_extract_headers, "path string, header binary, ending string")
    paths_by_layout: dict[_CsvLayout, list[str]] = {}
    for file_uri, header, line_ending in sorted(
        collect_bounded(headers_df, "CSV files", MAX_FILES)
    ):
        headers = next(
            csv.reader(
                io.StringIO(header.decode("utf-8-sig", errors="replace"), newline="")
            ),
            [],
        )
        if missing := missing_columns(headers):
            raise ValueError(
                f"The CSV file {unquote(file_uri)} lacks {', '.join(missing)}; it has {headers}"
            )
        paths_by_layout.setdefault(_CsvLayout(tuple(headers), line_ending), []).append(
            unquote(file_uri)
        )
    return paths_by_layout


def _export_name_expr() -> str:
    def url_decode(expr: str) -> str:
        return f"try_url_decode(replace({expr}, '+', '%2B'))"

    subfolder = url_decode("split_part(_metadata.file_path, '/', -2)")
    partition_value = url_decode(f"substring({subfolder}, {len(PARTITION_PREFIX) + 1})")
    return f"coalesce(if(startswith({subfolder}, {literal(PARTITION_PREFIX)}), {partition_value}, NULL), {subfolder})"


def _read_files(
    spark: SparkSession, layout: _CsvLayout, paths: Sequence[str]
) -> DataFrame:
    positions = locate_columns(layout.headers)
    column_names = [f"column_{i}" for i in range(len(layout.headers))]
    column_types = {
        positions[column]: data_type for column, (data_type, _) in RAW_COLUMNS.items()
    }
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        list(map(files.escape_glob, paths)),
        schema=", ".join(
            f"{name} {column_types.get(i, 'string')}"
            for i, name in enumerate(column_names)
        ),
        mode="FAILFAST",
        multiLine=True,
        # Set explicitly, because auto-detection would also normalise line endings inside quoted values.
        lineSep=layout.line_ending,
        # Use a sentinel that matches no value, so only unquoted empty fields are null and "" stays an empty string.
        nullValue=uuid.uuid4().hex,
    )
    return raw_df.selectExpr(
        f"{_export_name_expr()} AS source_sheet",
        *(f"{column_names[i]} AS {column}" for column, i in positions.items()),
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports into one DataFrame with a ``source_sheet`` column.

    Headers and line endings may differ between files. The load fails if a value cannot be parsed as its column type.
    """
    export_dirs = [
        files.join(folder, name)
        for name in files.list_subfolders(spark, folder)
        if not name.startswith(("_", "."))
    ]
    paths_by_layout = _group_files_by_layout(spark, export_dirs) if export_dirs else {}
    if not paths_by_layout:
        raise MissingInputError(
            f"No CSV exports at {folder}: expected one subfolder of files for each"
        )
    return union_all(
        _read_files(spark, layout, paths) for layout, paths in paths_by_layout.items()
    )


def ingest_csv_folder(store: OutputStore, folder: str) -> DataFrame:
    """Read a folder of CSV exports and write it to the store as a single typed table."""
    return store.write(CSV_TABLE, read_csv_folder(store.spark, folder))


register_pickle_by_value(__name__)
