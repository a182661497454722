"""End-to-end pipeline runs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillprint.runtime.scratch import cleans_up_scratch
from tillprint.sources.store import OutputStore
