"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillprint.runtime.bounded import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from tillprint.runtime.scratch import materialize_with_metrics

_MAX_ENTRY_BYTES = 200


@dataclass(frozen=True)
class DictionaryEncoder:
    """Losslessly maps combinations of strings to integer codes. Rows not in the dictionary keep their strings.

    Two rows are equal after :meth:`encode` if and only if they were equal before.
    """

    columns: Sequence[str]
    entries: DataFrame

    @classmethod
    def learn(
        cls, sample_df: DataFrame, columns: Sequence[str]
    ) -> DictionaryEncoder | None:
        """Build a dictionary of short, repeated, null-free combinations. Return None if empty or too large to broadcast."""
        size_expr = " + ".join(f"octet_length({name})" for name in columns)
        repeated_df = (
            sample_df.groupBy(*columns)
            .count()
            .filter(f"count > 1 AND {size_expr} <= {_MAX_ENTRY_BYTES}")
        )
        entries, metrics = materialize_with_metrics(
            repeated_df.selectExpr(*columns, "monotonically_increasing_id() AS _code"),
            n="count(*)",
            bytes=f"sum({size_expr})",
        )
        is_usable = (
            0 < metrics.n <= MAX_BROADCAST_ROWS and metrics.bytes <= MAX_BROADCAST_BYTES
        )
        return cls(columns, entries) if is_usable else None

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the other columns, then ``_code``, then the string columns, which are null for rows with a code."""
        return df.join(
            F.broadcast(self.entries), list(self.columns), "left"
        ).selectExpr(
            *(name for name in df.columns if name not in self.columns),
            "_code",
            *(f"if(_code IS NULL, {name}, NULL) AS {name}" for name in self.columns),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original strings of encoded rows."""
        entries = self.entries.withColumnsRenamed(
            {name: f"_coded_{name}" for name in self.columns}
        )
        return df.join(F.broadcast(entries), "_code", "left").selectExpr(
            *(name for name in df.columns if name not in (*self.columns, "_code")),
            *(f"coalesce({name}, _coded_{name}) AS {name}" for name in self.columns),
        )
