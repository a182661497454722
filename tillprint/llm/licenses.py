"""Licence text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined on its hash to the template n-grams. Each match votes
for a diagonal: its position in the document minus its position in the template. An exact copy puts
all votes on one diagonal, while an inserted or deleted word shifts the rest to an adjacent one.
Nearby diagonals are merged into a span, which is scored against the template by edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillprint.functions.expressions import literal, named_exprs
from tillprint.llm.corpus import lower_ascii, regex_find_all, select_texts
from tillprint.llm.license_texts import TEMPLATES, Template
from tillprint.runtime.bounded import create_local_df

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_DRIFT = 4
MAX_TEMPLATE_WORDS = 20_000
MAX_WORDS_OF_ALL_TEMPLATES = 400_000

# For word-level edit distance, each distinct template word is encoded as one character from this code point up.
_BASE_CODE_POINT = 0x4E00


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    rows = []
    for template_no, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not 1 <= len(words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Template {template.name!r} must have from 1 to {MAX_TEMPLATE_WORDS:,} words"
            )
        word_to_char = {
            word: chr(_BASE_CODE_POINT + position)
            for position, word in enumerate(words)
        }
        encoded, k = "".join(map(word_to_char.get, words)), min(ngram_size, len(words))
        rows.append(
            (
                template_no,
                template.name,
                template.label,
                template.min_similarity,
                k,
                words,
                encoded,
            )
        )
    if sum(len(encoded) for *_, encoded in rows) > MAX_WORDS_OF_ALL_TEMPLATES:
        raise ValueError(
            f"Templates are broadcast, and may have {MAX_WORDS_OF_ALL_TEMPLATES:,} words together"
        )
    schema = """template_no int, template string, label string, min_similarity double, k int,
        words array<string>, spelling string"""
    return create_local_df(spark, rows, schema)


def _ngram_hash(widths: Sequence[int]) -> str:
    """Return SQL that hashes ``k`` elements of ``words`` starting at ``place``, for each ``k`` in ``widths``."""
    hash_args = {
        k: ", ".join(f"words[place + {offset}]" for offset in range(k)) for k in widths
    }
    return f"CASE k {' '.join(f'WHEN {k} THEN xxhash64({args})' for k, args in hash_args.items())} END"


def _match_ngrams_by_diagonal(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Collect the matched template positions and document n-grams per document, template and ``diagonal``."""
    (stats,) = templates_df.agg(*named_exprs(widths="collect_set(k)")).collect()
    widths = sorted(stats.widths) or [1]
    template_ngrams = templates_df.selectExpr(
        "*", "explode(sequence(0, size(words) - k)) AS place"
    ).selectExpr(
        f"{_ngram_hash(widths)} AS gram",
        "template_no",
        "place AS template_place",
        "min_similarity < 1 AS may_drift",
    )
    document_ngrams = (
        texts.selectExpr(
            "doc_id", f"{regex_find_all(lower_ascii('text'), WORD_PATTERN)} AS words"
        )
        .selectExpr("*", f"explode({literal(widths)}) AS k")
        .selectExpr(
            "*",
            "explode(if(size(words) >= k, sequence(0, size(words) - k), NULL)) AS place",
        )
        .selectExpr("*", f"{_ngram_hash(widths)} AS gram")
    )
    return (
        document_ngrams.join(F.broadcast(template_ngrams), "gram")
        .groupBy(
            "doc_id",
            "template_no",
            "may_drift",
            *named_exprs(diagonal="place - template_place"),
        )
        .agg(
            *named_exprs(
                template_places="collect_list(template_place)",
                grams="collect_list(struct(place, slice(words, place + 1, k) AS words))",
            )
        )
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals that match disjoint parts of a template into spans.

    Diagonals that match the same part are separate occurrences, regardless of their distance.
    The output column ``seen`` maps document positions to matched words.
    """
    window = "OVER (PARTITION BY doc_id, template_no ORDER BY diagonal)"
    continues_span = f"""may_drift AND diagonal - lag(diagonal) {window} <= {max_drift}
        AND NOT arrays_overlap(template_places, lag(template_places) {window})"""
    word_entries = "transform(grams, gram -> transform(gram.words, (word, step) -> struct(gram.place + step, word)))"
    return (
        diagonals.selectExpr("*", f"if({continues_span}, 0, 1) AS begins")
        .selectExpr("*", f"sum(begins) {window} AS span_no")
        .groupBy("doc_id", "template_no", "span_no")
        .agg(*named_exprs(grams="flatten(collect_list(grams))"))
        .selectExpr(
            "*",
            "size(grams) AS votes",
            f"map_from_entries(array_distinct(flatten({word_entries}))) AS seen",
        )
        .selectExpr(
            "*",
            "array_min(map_keys(seen)) AS first_word",
            "array_max(map_keys(seen)) + 1 AS stop_word",
        )
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return every span that meets a template's minimum similarity.

    The output columns are ``doc_id``, ``template``, ``label``, ``first_word`` (zero-based),
    ``stop_word`` (exclusive), ``votes`` and ``similarity``. Similarity is 1 minus the word-level
    edit distance divided by the word count of the longer side. A word not covered by any matched
    n-gram counts as an edit. Spans of different templates may overlap, and all are returned. Null
    and empty texts produce no rows. See :mod:`~tillprint.llm.corpus` for how duplicate rows and
    extra columns are handled.
    """
    templates_df = _build_template_table(documents.sparkSession, templates, ngram_size)
    spans = _merge_diagonals(
        _match_ngrams_by_diagonal(select_texts(documents), templates_df), max_drift
    ).join(F.broadcast(templates_df), "template_no")
    encoded_word = "coalesce(substr(spelling, int(nullif(array_position(words, try_element_at(seen, place)), 0)), 1), '?')"
    encoded_span = f"array_join(transform(sequence(first_word, stop_word - 1), place -> {encoded_word}), '')"
    max_length = "greatest(size(words), stop_word - first_word)"
    similarity = f"""CASE WHEN size(seen) / size(words) >= min_similarity
        THEN ({max_length} - levenshtein({encoded_span}, spelling)) / {max_length} END"""
    return (
        spans.selectExpr("*", f"{similarity} AS similarity")
        .filter("similarity >= min_similarity")
        .select(
            "doc_id",
            "template",
            "label",
            "first_word",
            "stop_word",
            "votes",
            "similarity",
        )
    )
