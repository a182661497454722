"""Pipeline that builds a training mixture from raw documents.

Toxicity filtering runs first so that deduplication never keeps a toxic copy. Line deduplication
runs before near-duplicate detection so that shared boilerplate does not inflate document similarity.
Mixing runs last because its budgets must be based on the token counts after filtering.

Each stage consumes the previous stage's output. All stages follow the :mod:`tillprint.llm.corpus` rules
for nulls, duplicate rows and empty tables, pass extra columns through, and preserve null text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillprint.llm.corpus import read_table
from tillprint.llm.decontamination import drop_contaminated
from tillprint.llm.line_dedup import remove_duplicate_lines_and_drop_emptied
from tillprint.llm.mixing import mix_sources
from tillprint.llm.queries import MIXTURE_CONFIG, train_toxicity_model
from tillprint.llm.simhash import drop_near_duplicates
from tillprint.llm.toxicity import drop_toxic
from tillprint.runtime.scratch import cleans_up_scratch, keep_only, materialize
from tillprint.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those predicted toxic. Drops none if there are no toxic examples."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier lines, and drop documents that lose all their words as a result."""
    return remove_duplicate_lines_and_drop_emptied(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Documents without words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, units or names."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the configured weights; ``epoch`` distinguishes repeats of a document."""
    return mix_sources(docs, MIXTURE_CONFIG)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_documents),
]


@cleans_up_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        keep_only(docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "inputs", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mixture, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
