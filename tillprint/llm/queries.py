"""Queries that run each text operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.functions.expressions import is_in, literal, named_exprs
from tillprint.llm import licenses, pii
from tillprint.llm.classifier import Classifier
from tillprint.llm.corpus import read_table, select_texts
from tillprint.llm.decontamination import find_benchmark_leaks
from tillprint.llm.exact_dedup import find_exact_duplicates
from tillprint.llm.license_texts import MARKERS
from tillprint.llm.line_dedup import remove_duplicate_lines
from tillprint.llm.mixing import MixtureConfig, plan_mixture
from tillprint.llm.quality import train_quality
from tillprint.llm.simhash import find_near_duplicates
from tillprint.llm.substring_dedup import remove_repeated_spans
from tillprint.llm.toxicity import THRESHOLD, train_toxicity

# Labels matching these filters are held out from training and used to evaluate the classifiers.
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
QUALITY_THRESHOLD = 0.3

_SOURCE_IDS_BY_DOMAIN = {
    "web": range(10),
    "reference": range(10, 16),
    "forums": range(16, 20),
}
MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCE_IDS_BY_DOMAIN.items()
        for source_id in source_ids
    },
    domain_weights={"web": 10, "reference": 7, "forums": 3},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    source_weights={"src0": 3},
    max_epochs=2,
)


def _predict_with_holdout_flag(
    model: Classifier, documents: DataFrame, holdout_filter: str, threshold: float
) -> DataFrame:
    return model.score(documents).select(
        "doc_id",
        *named_exprs(held_out=holdout_filter),
        "score",
        *named_exprs(predicted=f"int(score >= {literal(threshold)})"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({QUALITY_HOLDOUT_FILTER})"
    )
    return _predict_with_holdout_flag(
        train_quality(documents, labels),
        documents,
        QUALITY_HOLDOUT_FILTER,
        QUALITY_THRESHOLD,
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> Classifier:
    """Train a toxicity classifier on ``documents`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        f"NOT ({TOXICITY_HOLDOUT_FILTER})"
    )
    return train_toxicity(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    return _predict_with_holdout_flag(
        train_toxicity_model(documents, data_dir),
        documents,
        TOXICITY_HOLDOUT_FILTER,
        THRESHOLD,
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum item coverage."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_benchmark_leaks(documents, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        *named_exprs(
            n="count(*)",
            ids="sort_array(collect_set(item_id))",
            share="max(n_covered / n_tokens)",
        )
    )
    return (
        select_texts(documents)
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            *named_exprs(
                contaminated="n IS NOT NULL",
                n_items="coalesce(n, 0)",
                items="coalesce(array_join(cast(ids AS array<string>), ','), '')",
                coverage="coalesce(share, 0)",
            ),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three marker phrases, license labels and maximum similarity."""
    documents = read_table(spark, data_dir, "documents")
    marker_filter = (
        f"FILTER (WHERE {is_in('template', (marker.name for marker in MARKERS))})"
    )
    license_stats = (
        licenses.find_licenses(documents)
        .groupBy("doc_id")
        .agg(
            *named_exprs(
                n_base=f"count(*) {marker_filter}",
                first_word=f"bigint(min(first_word) {marker_filter})",
                last_word=f"bigint(max(first_word) {marker_filter})",
                base_labels=f"array_join(sort_array(collect_set(label) {marker_filter}), ',')",
                labels="array_join(sort_array(collect_set(label)), ',')",
                score="max(similarity)",
            )
        )
    )
    word_counts = select_texts(documents).selectExpr(
        "doc_id",
        f"bigint(regexp_count(text, {literal(licenses.WORD_PATTERN)})) AS n_words",
    )
    return word_counts.join(license_stats, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in repeated 35-word windows and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}+|[\x09-\x0D]', ' '))"
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_exprs(kept_sha256=f"sha2({normalized_text}, 256)"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for the four core PII types, plus all detected spans."""
    documents = read_table(spark, data_dir, "documents")
    kinds = list(dict.fromkeys(recogniser.kind for recogniser in pii.RECOGNISERS))
    is_core = is_in(
        "recogniser", (recogniser.name for recogniser in pii.CORE_RECOGNISERS)
    )
    count_exprs = {
        f"n_{recogniser.kind}": f"count_if(recogniser = {literal(recogniser.name)})"
        for recogniser in pii.CORE_RECOGNISERS
    }

    def build_span_list_expr(condition: str) -> str:
        span = f"struct(array_position({literal(kinds)}, kind), start, concat_ws(':', kind, start, end) AS shown)"
        return f"array_join(sort_array(collect_list({span}) FILTER (WHERE {condition})).shown, ',')"

    spans = select_texts(documents).join(pii.find_pii(documents), "doc_id", "left")
    return spans.groupBy("doc_id").agg(
        *named_exprs(
            **count_exprs,
            base_sha256=f"sha2({build_span_list_expr(is_core)}, 256)",
            spans=build_span_list_expr("kind IS NOT NULL"),
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, up to whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, plus its original and removed line counts."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture that follows :data:`MIXTURE_CONFIG`."""
    return plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE_CONFIG)
