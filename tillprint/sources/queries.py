"""Queries that load the workbook tables from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillprint.runtime.scratch import cleans_up_scratch
from tillprint.sources.store import OutputStore
from tillprint.sources.tables import read_table
