"""Bucket rows by a key once, so that later aggregations and joins on that key need no shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillprint.functions.expressions import is_in, named_exprs
from tillprint.operators.reshape import union_all
from tillprint.operators.sampling import uniform_expr
from tillprint.runtime.bounded import collect_bounded
from tillprint.runtime.scratch import materialize_bucketed

ROWS_PER_BUCKET = 700_000
_SAMPLES_PER_BUCKET = 200


@dataclass(frozen=True)
class SkewAwareBuckets:
    """``n`` hash buckets of bounded size, each holding all rows of its keys.

    A key that would fill half a bucket on its own is a *hot key*; ``crowds`` holds the hashes of these keys.
    Their rows are split off and left to partial aggregation, which spreads them over any number of tasks.
    ``n_full`` is the estimated number of buckets that the whole input would fill.
    """

    key: str
    n: int
    crowds: Sequence[int]
    n_full: int

    @classmethod
    def plan(cls, df: DataFrame, key: str, row_id: str) -> SkewAwareBuckets:
        """Choose the bucket count and detect hot keys from a sample. Sampling only affects where rows are processed."""
        sample_df = df.filter(
            f"{uniform_expr(0, row_id)} < {_SAMPLES_PER_BUCKET} / {ROWS_PER_BUCKET}"
        )
        hot_key_hash = named_exprs(
            crowd=f"if(count > {_SAMPLES_PER_BUCKET // 2}, xxhash64({key}), NULL)"
        )
        row_counts = dict(
            collect_bounded(
                sample_df.groupBy(key).count().groupBy(*hot_key_hash).sum("count"),
                "crowded keys",
            )
        )
        n_full = math.ceil(sum(row_counts.values()) / _SAMPLES_PER_BUCKET)
        n_buckets = max(n_full, df.sparkSession.sparkContext.defaultParallelism)
        return cls(key, n_buckets, sorted(row_counts.keys() - {None}), n_full)

    @property
    def is_crowded(self) -> str:
        return is_in(f"xxhash64({self.key})", self.crowds)

    def separate(self, df: DataFrame) -> list[DataFrame]:
        """Return the rows of regular keys, followed by the rows of hot keys if there are any."""
        return (
            [df.filter(f"NOT {self.is_crowded}"), df.filter(self.is_crowded)]
            if self.crowds
            else [df]
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.n, self.key)

    def divide(self, df: DataFrame) -> list[DataFrame]:
        """Split the rows with :meth:`separate` and repartition those of regular keys into buckets."""
        regular_df, *hot_dfs = self.separate(df)
        return [self.deal(regular_df), *hot_dfs]

    def keep(self, parts: Iterable[DataFrame]) -> DataFrame:
        """Union the results derived from :meth:`divide` and materialize them as one bucketed scratch table."""
        return materialize_bucketed(union_all(parts), self.key, self.n)

    def join(
        self, left: DataFrame, right: DataFrame, secondary_key: str, how: str
    ) -> DataFrame:
        """Join on the bucket key and on a secondary key that has few values per bucket key.

        The secondary key uses a range predicate: with two equality predicates, Spark would shuffle both sides on both keys.
        """
        keys = (self.key, secondary_key)
        condition = F.expr(
            f"{self.key} = _{self.key} AND {secondary_key} >= _{secondary_key} AND {secondary_key} <= _{secondary_key}"
        )
        joined = left.join(
            right.withColumnsRenamed({key: f"_{key}" for key in keys}), condition, how
        )
        return joined.selectExpr(
            *(
                f"coalesce({key}, _{key}) AS {key}" if how == "full" else key
                for key in keys
            ),
            *(name for name in [*left.columns, *right.columns] if name not in keys),
        )
