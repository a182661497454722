"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.runtime import files

SCHEMAS = {
    "raw_transactions": """raw_row_id bigint, source_sheet string, invoice string,
        stock_code string, description string, quantity bigint, invoice_date timestamp_ntz,
        price double, customer_id bigint, country string""",
    "workbook_sheets": "sheet_id bigint, sheet_name string, headers array<string>",
    "sheet_rows": "row_id bigint, sheet_id bigint, cells array<string>",
    "score_log": """score_id bigint, model_name string, scoring_cutoff date, customer_id bigint,
        score double""",
    "profile_requests": "request_id bigint, requested_at timestamp_ntz, customer_key string",
    "product_keywords": "keyword string, product_group string, priority int",
    "feature_catalog": """feature string, feature_no int, family string, label string,
        display_kind string, profile_layer string, is_skewed boolean, for_segments boolean""",
    "saved_trees": """node_id bigint, tree_no int, node_no int, is_leaf boolean, feature string,
        threshold double, null_goes_left boolean, leaf_value double, cover bigint""",
    "saved_scaling": """feature string, low double, high double, fill double, mean double,
        std double""",
    "saved_centres": """centre_id bigint, segment_no int, segment_name string, feature string,
        coordinate double""",
}


class MissingInputError(FileNotFoundError):
    """Raised when an input that a job requires is missing."""


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``folder`` with its declared schema."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"Input table {name} is missing: nothing at {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_transactions")
