"""Exact deduplication using Patricia tries, which compare full texts rather than hashes.

Each task first deduplicates its partition in a local trie, so a text is shuffled once per task
instead of once per copy. Spilled entries are shuffled by length and content hash into a second trie,
whose terminal nodes hold each text's canonical document. Documents are joined to it through task-local
handles, so not even the ids of a large duplicate group are concentrated in one partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillprint.llm.corpus import select_texts, exclude_documents
from tillprint.llm.counting import Batches
from tillprint.llm.trie import PatriciaTrie
from tillprint.runtime.parallel import register_pickle_by_value
from tillprint.runtime.scratch import cleans_up_scratch, materialize

TRIE_BYTES = 64 << 20

_HEADER_BYTES = 12
_BATCH_BYTES = 4 << 20
_MEMBERS_PER_HANDLE = 128

# Each row is either a text with its canonical candidate and its copies' handles, or a document with its handle.
_CANDIDATE_SCHEMA = "route binary, body binary, n_chars int, doc_id bigint, n_copies bigint, handles array<bigint>"
_CANONICAL_SCHEMA = (
    "handle bigint, doc_id bigint, group_size bigint, text_sha256 string"
)


def remove_whitespace(text: bytes) -> bytes:
    return text.translate(None, b" \t\n\x0b\x0c\r")


@dataclass
class _CanonicalRecord:
    """A trie value: a text's canonical document (longest original, then smallest id) and handles to all its copies."""

    n_chars: int
    doc_id: int
    n_copies: int
    handles: list[int]

    def admit(self, n_chars: int, doc_id: int, n_copies: int) -> None:
        if (-n_chars, doc_id) < (-self.n_chars, self.doc_id):
            self.n_chars, self.doc_id = n_chars, doc_id
        self.n_copies += n_copies


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 256 + sum(len(value) for value in row if isinstance(value, bytes))
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _deduplicate_partition(
    documents: Iterator[tuple], normalise: Callable[[bytes], bytes], trie_bytes: int
) -> Iterator[tuple]:
    """Yield each document with its handle (the id of a local copy), and the distinct texts as the trie spills them."""
    trie = PatriciaTrie()

    def spill(target_bytes: int) -> Iterator[tuple]:
        for key, record in trie.spill(target_bytes):
            yield key[:_HEADER_BYTES], key[
                _HEADER_BYTES:
            ], record.n_chars, record.doc_id, record.n_copies, record.handles

    for doc_id, text, n_chars in documents:
        body = normalise(text)
        record = trie.insert(
            xxhash.xxh64_digest(body) + len(body).to_bytes(4) + body,
            _CanonicalRecord(n_chars, doc_id, 0, []),
        )
        if record.n_copies % _MEMBERS_PER_HANDLE == 0:
            record.handles.append(doc_id)
        record.admit(n_chars, doc_id, 1)
        yield doc_id.to_bytes(8, signed=True), None, None, doc_id, None, record.handles[
            -1:
        ]
        yield from spill(trie_bytes)
    yield from spill(0)


def _merge_candidates(candidates: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    """Resolve each handle to its canonical document. Input is sorted by ``route``, so spilling is safe when it changes."""
    trie, current_key = PatriciaTrie(), None

    def spill(target_bytes: int) -> Iterator[tuple]:
        for key, record in trie.spill(target_bytes):
            digest = hashlib.sha256(key[_HEADER_BYTES:]).hexdigest()
            yield from (
                (handle, record.doc_id, record.n_copies, digest)
                for handle in record.handles
            )

    for shuffle_key, body, n_chars, doc_id, n_copies, handles in candidates:
        if body is None:
            yield handles[0], doc_id, None, None
            continue
        if shuffle_key != current_key:
            yield from spill(trie_bytes)
            current_key = shuffle_key
        record = trie.insert(
            shuffle_key + body, _CanonicalRecord(n_chars, doc_id, 0, [])
        )
        record.admit(n_chars, doc_id, n_copies)
        record.handles += handles
    yield from spill(0)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_iter_rows(batches)), arrow_schema),
        schema,
    )


@cleans_up_scratch
def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[bytes], bytes] = remove_whitespace,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id`` (its canonical copy), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if their UTF-8 bytes are equal after ``normalise``, and the digest is computed
    from the normalised bytes. The canonical copy has the most code points before normalisation, as it
    is the best formatted; ties go to the smallest id. Null and empty texts form one group, which by
    default includes whitespace-only texts. A trie spills subtrees when it exceeds ``trie_bytes``, even
    for a single oversized text, without affecting the result. See :mod:`~tillprint.llm.corpus` for
    duplicate rows and extra columns.
    """
    texts = select_texts(documents).selectExpr(
        "doc_id", "binary(text) AS text", "length(text) AS n_chars"
    )
    # Sort so that a retried task assigns the same handles.
    texts = texts.sortWithinPartitions("doc_id")
    candidates = _map_rows(
        texts,
        partial(_deduplicate_partition, normalise=normalise, trie_bytes=trie_bytes),
        _CANDIDATE_SCHEMA,
    )
    shuffled = candidates.repartition("route").sortWithinPartitions("route")
    merged = materialize(
        _map_rows(
            shuffled,
            partial(_merge_candidates, trie_bytes=trie_bytes),
            _CANONICAL_SCHEMA,
        )
    )
    members = merged.where("group_size IS NULL").select("doc_id", "handle")
    canonical = merged.where("group_size IS NOT NULL").withColumnRenamed(
        "doc_id", "keep_id"
    )
    return members.join(canonical, "handle").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


@cleans_up_scratch
def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep only the canonical document for each distinct text, preserving all columns."""
    return exclude_documents(
        documents, find_exact_duplicates(documents).where("NOT kept")
    )


register_pickle_by_value(__name__)
