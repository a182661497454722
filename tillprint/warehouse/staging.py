"""Type casting, validation and deduplication of raw lines for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillprint.functions.expressions import (
    array,
    case_when_label,
    is_in,
    literal,
    named_exprs,
    struct,
)
from tillprint.operators.buckets import SkewAwareBuckets
from tillprint.operators.codes import DictionaryEncoder
from tillprint.operators.joins import join_null_safe, split_by_bloom_filter
from tillprint.operators.reshape import union_all
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.bounded import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    materialize_lookup_table,
)
from tillprint.runtime.scratch import materialize

# Deduplication key: lines are duplicates if they match on all of these columns (null-safe).
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

# A product code is five digits and up to two letters; other codes are fees, vouchers or entry errors.
PRODUCT_CODE = r"\A[0-9]{5}[A-Z]{0,2}\z"

MAX_DUPLICATES_PER_TASK = 2_000_000

_ROW_HASH = f"xxhash64({', '.join(BUSINESS_COLUMNS)})"
_SAMPLES_PER_HOT_KEY = 200
# These columns are usually constant within an invoice, so they compress well in a shuffle when adjacent.
_INVOICE_HEADER_COLUMNS = ("invoice_ts", "customer_id", "invoice_no", "country")
_LINE_AMOUNT = "try_cast(quantity * unit_price AS decimal(18, 3)) AS line_amount"
_IS_CANCEL = "startswith(invoice_no, 'C') AS is_cancel"

# Row-level validation rules. The first match is reported as the exclusion reason.
_EXCLUSION_RULES = {
    "non_product_code": "NOT is_product",
    "adjustment_invoice": "is_adjustment",
    "non_positive_price": "NOT coalesce(unit_price > 0, false)",
    "non_positive_qty_sale": "NOT is_cancel AND quantity <= 0",
    "non_negative_qty_cancel": "is_cancel AND quantity >= 0",
}

# Evaluates to null rather than false when a line's only problem is a missing price or quantity.
_IS_VALID = """is_product AND NOT is_adjustment AND unit_price > 0
    AND if(is_cancel, quantity < 0, quantity > 0)"""


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Normalize text, cast prices to decimal and add row-level flags to every raw line."""
    normalized = raw.selectExpr(
        "raw_row_id",
        "source_sheet",
        "upper(trim(invoice)) AS invoice_no",
        "upper(trim(stock_code)) AS stock_code",
        "upper(nullif(trim(description), '')) AS description",
        "try_cast(quantity AS int) AS quantity",
        "invoice_date AS invoice_ts",
        "try_cast(price AS decimal(18, 3)) AS unit_price",
        "customer_id",
        "nullif(trim(country), '') AS country",
    )
    return _with_flags(normalized)


def _with_flags(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        _LINE_AMOUNT,
        _IS_CANCEL,
        "startswith(invoice_no, 'A') AS is_adjustment",
        f"stock_code RLIKE {literal(PRODUCT_CODE)} AS is_product",
        "customer_id IS NOT NULL AS has_customer",
    )


def _build_skew_predicate(raw: DataFrame) -> str:
    """Build a predicate for lines with too many duplicates for one task. It affects execution, not results."""
    sample = raw.filter(
        f"{uniform_expr(0, 'raw_row_id')} < {_SAMPLES_PER_HOT_KEY} / {MAX_DUPLICATES_PER_TASK}"
    )
    key_counts = (
        normalize_lines(sample).groupBy(*named_exprs(fingerprint=_ROW_HASH)).count()
    )
    hot_keys = collect_bounded(
        key_counts.filter(f"count > {_SAMPLES_PER_HOT_KEY // 2}"),
        "crowds of copies",
        MAX_BROADCAST_ROWS,
    )
    return is_in(_ROW_HASH, (row.fingerprint for row in hot_keys))


def stage_lines(raw: DataFrame) -> DataFrame:
    """Return every raw line, typed and flagged with its exclusion reason, if any.

    One shuffle co-locates duplicates and keeps each invoice in one partition unless it is very large.
    Lines with millions of duplicates skip that shuffle: their first occurrence is found by
    aggregation and joined back as a lookup table.
    """
    normalized = normalize_lines(raw)
    is_skewed = _build_skew_predicate(raw)
    invoice_buckets = SkewAwareBuckets.plan(normalized, "invoice_no", "raw_row_id")
    partition_key_expr = (
        f"if({invoice_buckets.is_crowded}, {_ROW_HASH}, xxhash64(invoice_no)) AS share"
    )
    first_id_expr = f"min(raw_row_id) OVER (PARTITION BY {', '.join(BUSINESS_COLUMNS)}, share) AS first_id"
    with_first_id = _with_flags(
        normalized.filter(f"NOT {is_skewed}")
        .selectExpr("raw_row_id", "source_sheet", *BUSINESS_COLUMNS, partition_key_expr)
        .repartition(invoice_buckets.n, "share")
        .selectExpr("* EXCEPT (share)", first_id_expr)
    )
    if is_skewed != "false":
        skewed_lines = normalized.filter(is_skewed)
        first_ids = materialize_lookup_table(
            skewed_lines.groupBy(*BUSINESS_COLUMNS).agg(
                *named_exprs(first_id="min(raw_row_id)")
            )
        )
        with_first_id = with_first_id.unionByName(
            join_null_safe(skewed_lines, first_ids, BUSINESS_COLUMNS)
        )
    return _with_exclusion_columns(
        with_first_id.selectExpr(
            *normalized.columns, "raw_row_id > first_id AS is_exact_dup"
        )
    )


def count_staged_lines(raw: DataFrame) -> DataFrame:
    """Return the flags of :func:`stage_lines` with line counts, pre-aggregating duplicates before the shuffle.

    Each row represents ``n_lines`` raw lines: either a first occurrence or all of its duplicates.
    """
    count_structs = array(
        [
            struct(is_exact_dup="false", n_lines="1L"),
            struct(is_exact_dup="true", n_lines="count - 1"),
        ]
    )
    line_counts = (
        normalize_lines(raw)
        .groupBy(*BUSINESS_COLUMNS)
        .count()
        .selectExpr("*", f"inline({count_structs})")
    )
    return _with_exclusion_columns(_with_flags(line_counts.filter("n_lines > 0")))


def _with_exclusion_columns(lines: DataFrame) -> DataFrame:
    reason = case_when_label(
        {"exact_duplicate": "is_exact_dup", **_EXCLUSION_RULES}, "included"
    )
    return lines.select(
        "*",
        *named_exprs(
            exclusion_reason=reason, include_in_core=f"NOT is_exact_dup AND {_IS_VALID}"
        ),
    )


def _select_clean_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "raw_row_id AS line_id",
        *BUSINESS_COLUMNS,
        "date(invoice_ts) AS invoice_date",
        _LINE_AMOUNT,
        _IS_CANCEL,
    )


def select_clean_lines(staged: DataFrame) -> DataFrame:
    """Select the clean lines from a staging table."""
    return _select_clean_columns(staged.filter("include_in_core"))


def select_duplicate_candidates(staged: DataFrame) -> DataFrame:
    """Select all staged duplicates and their first occurrences, plus any Bloom filter false positives."""
    return split_by_bloom_filter(
        staged, staged.filter("is_exact_dup"), BUSINESS_COLUMNS
    )[0]


def build_product_codebook(
    raw: DataFrame, sample_fraction: float
) -> DictionaryEncoder | None:
    """Fit a dictionary encoder on product strings that recur in a sample. It affects shuffle size, not results."""
    sample = raw.filter(f"{uniform_expr(0, 'raw_row_id')} < {literal(sample_fraction)}")
    return DictionaryEncoder.learn(
        normalize_lines(sample), ("stock_code", "description")
    )


def deduplicate_lines(
    normalized: DataFrame,
    deal: Callable[[DataFrame], DataFrame] | None = None,
    encoder: DictionaryEncoder | None = None,
) -> DataFrame:
    """Deduplicate normalized lines and drop invalid ones in a single shuffle.

    ``deal`` optionally supplies the repartitioning and must co-locate duplicates. Invalid lines get a
    null ID and are dropped after the aggregation, because an earlier filter would be pushed down
    below the normalization and every string and price would be converted twice.
    """
    detail_columns = (
        name for name in BUSINESS_COLUMNS if name not in _INVOICE_HEADER_COLUMNS
    )
    lines = normalized.selectExpr(
        *_INVOICE_HEADER_COLUMNS,
        f"if({_IS_VALID}, raw_row_id, NULL) AS raw_row_id",
        *detail_columns,
    )
    lines = encoder.encode(lines) if encoder else lines
    key_columns = (name for name in lines.columns if name != "raw_row_id")
    deduplicated = (
        (deal(lines) if deal else lines)
        .groupBy(*key_columns)
        .agg(*named_exprs(raw_row_id="min(raw_row_id)"))
    )
    valid_lines = deduplicated.filter("raw_row_id IS NOT NULL")
    return _select_clean_columns(
        encoder.decode(valid_lines) if encoder else valid_lines
    )


def _build_clean_parts(
    raw: DataFrame, encoder: DictionaryEncoder | None = None
) -> tuple[SkewAwareBuckets, list[DataFrame]]:
    normalized = normalize_lines(raw)
    invoice_buckets = SkewAwareBuckets.plan(normalized, "invoice_no", "raw_row_id")
    non_skewed_lines, *skewed_parts = invoice_buckets.separate(normalized)
    return invoice_buckets, [
        deduplicate_lines(non_skewed_lines, invoice_buckets.deal, encoder),
        *map(deduplicate_lines, skewed_parts),
    ]


def build_clean_lines(
    raw: DataFrame, encoder: DictionaryEncoder | None = None
) -> DataFrame:
    """Build the valid, deduplicated lines directly from raw lines in a single shuffle.

    Lines are co-located by invoice, which improves compression and downstream map-side aggregation.
    """
    return union_all(_build_clean_parts(raw, encoder)[1])


def stored_clean_lines(raw: DataFrame) -> DataFrame:
    """Materialize :func:`build_clean_lines` as a scratch table. Grouping by invoice needs no shuffle unless one is skewed."""
    invoice_buckets, parts = _build_clean_parts(raw)
    return (
        materialize(union_all(parts))
        if invoice_buckets.crowds
        else invoice_buckets.keep(parts)
    )


def select_valid_lines(raw: DataFrame) -> DataFrame:
    """Select the valid lines without deduplicating them, which avoids a shuffle.

    Suitable for aggregates that duplicates do not affect, such as distinct counts, min and max.
    """
    return _select_clean_columns(normalize_lines(raw).filter(_IS_VALID))


def select_invalid_lines(raw: DataFrame) -> DataFrame:
    """Select the lines that fail row-level validation, each with its exclusion reason."""
    return (
        normalize_lines(raw)
        .filter(f"({_IS_VALID}) IS NOT TRUE")
        .selectExpr(
            "raw_row_id",
            "source_sheet",
            *BUSINESS_COLUMNS,
            f"{case_when_label(_EXCLUSION_RULES, 'missing_quantity')} AS exclusion_reason",
        )
    )
