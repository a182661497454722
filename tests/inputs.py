"""Small test datasets. All invoice lines, customers and texts here are synthetic."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillprint.operators.blocks import BlockDataset, matrix_to_arrow
from tillprint.runtime.bounded import create_local_df
from tillprint.sources.tables import SCHEMAS


def make_raw_line(
    invoice: str = "1", when: str = "2011-01-10 09:00", **overrides
) -> dict:
    """Build a valid raw invoice line without a row id, then apply any field overrides."""
    return {
        "source_sheet": "first",
        "invoice": invoice,
        "stock_code": "10001",
        "description": "RED KITE",
        "quantity": 2,
        "invoice_date": dt.datetime.fromisoformat(when),
        "price": 1.5,
        "customer_id": 7,
        "country": "United Kingdom",
        **overrides,
    }


def make_raw_df(spark: SparkSession, lines: list[dict], first_id: int = 1) -> DataFrame:
    rows = [(row_id, *line.values()) for row_id, line in enumerate(lines, first_id)]
    return create_local_df(spark, rows, SCHEMAS["raw_transactions"])


EDGE_CASE_LINES = [
    # Numeric values that are null, invalid or exceed the range or precision of their types.
    *(
        make_raw_line("900001", price=price)
        for price in (None, float("nan"), float("inf"), 1e20, 0.0004, 0.0005, 1.0005)
    ),
    *(
        make_raw_line("900002", quantity=quantity)
        for quantity in (None, 0, -3, 2**31, 2**31 - 1)
    ),
    *(make_raw_line("c900003", quantity=quantity) for quantity in (None, 0, 3, -3)),
    make_raw_line(
        "900017",
        stock_code="10005",
        description="GOLD TIARA",
        quantity=10**6,
        price=1e12,
    ),
    # Strings that are padded, empty or narrowly miss the product code format.
    *(
        make_raw_line("900004", stock_code=code)
        for code in ("", " 10002a ", "10002ABC", "10002\n", "\t10002", "１０００２")
    ),
    *(make_raw_line(invoice) for invoice in ("", " a900005", "X900006", "900007\n")),
    *(
        make_raw_line("900008", stock_code="10003", description=text)
        for text in (None, "", "  ")
    ),
    *(
        make_raw_line("900009", stock_code="10004", description=text)
        for text in ("é-rug", "RUG_PAD")
    ),
    # An invoice that spans a cutoff and has two customer ids, and a timestamp in a daylight saving gap.
    make_raw_line("900010", "2011-02-28 23:59", customer_id=8),
    make_raw_line("900010", "2011-03-01 00:00", customer_id=9),
    make_raw_line("900011", "2010-10-17 00:30", customer_id=10),
    # Customers with only a cancellation, a null country, tied countries, and extreme ids.
    make_raw_line("C900012", quantity=-1, customer_id=11),
    make_raw_line("900013", customer_id=12, country=None),
    *(
        make_raw_line("900014", customer_id=13, country=country)
        for country in (None, "Zeal", "Åby", "united kingdom")
    ),
    make_raw_line("900015", customer_id=2**63 - 1),
    make_raw_line("900016", customer_id=-5),
    # Evenly spaced orders whose amounts are too close to fall into different value bands.
    *(
        make_raw_line(
            f"90002{i}",
            f"2011-01-{10 + 2 * i} 15:00",
            price=5000 + i / 1000,
            customer_id=14,
        )
        for i in range(6)
    ),
]


def copy_input_tables(source_dir: str, target_dir: Path, **overrides: pa.Table) -> str:
    """Copy the input tables to ``target_dir``, replacing those in ``overrides``, and return its path."""
    for name in SCHEMAS:
        if name in overrides:
            pq.write_table(
                overrides[name], target_dir / f"{name}.parquet", row_group_size=2000
            )
        else:
            shutil.copyfile(
                Path(source_dir, f"{name}.parquet"), target_dir / f"{name}.parquet"
            )
    return str(target_dir)


def create_edge_case_inputs(source_dir: str, target_dir: Path) -> str:
    raw_table = pq.read_table(Path(source_dir, "raw_transactions.parquet"))
    duplicates = [
        make_raw_line("900099", source_sheet=f"copy {i % 2}")
        for i in range(raw_table.num_rows // 2)
    ]
    extra_rows = [
        {"raw_row_id": 2**40 + 3 * i, **line}
        for i, line in enumerate(EDGE_CASE_LINES + duplicates)
    ]
    combined = pa.concat_tables(
        [pa.Table.from_pylist(extra_rows, raw_table.schema), raw_table]
    )
    return copy_input_tables(source_dir, target_dir, raw_transactions=combined)


def make_blobs(
    sizes: list[int], n_features: int = 4, spread: float = 0.5, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate well-separated Gaussian clusters and return the points and their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centres = 6 * np.eye(len(sizes), n_features) + np.arange(len(sizes))[:, None]
    return centres[labels] + rng.normal(0, spread, (len(labels), n_features)), labels


def make_points_df(spark: SparkSession, points: np.ndarray, **columns) -> DataFrame:
    table = pa.table(
        {
            "customer_id": np.arange(len(points)),
            "point": matrix_to_arrow(points),
            **columns,
        }
    )
    return spark.createDataFrame(table)


def make_point_blocks(
    spark: SparkSession, points: np.ndarray, **columns
) -> BlockDataset:
    return BlockDataset(make_points_df(spark, points, **columns), "customer_id")


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC-AUC by comparing every positive (buyer) with every negative (non-buyer)."""
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
