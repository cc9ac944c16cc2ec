"""Running sums, row numbers, ranks and medians over groups of any size.

A plain window sorts each group in a single task. These operators range-partition the rows by the
sort key, run the window within each partition, and add the preceding partitions' total as an offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemarisk.cluster import materialize
from hemarisk.operators.lookup import join_skewed_lookup


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by the `order` columns, which must uniquely identify a row."""

    ranged: DataFrame
    order: tuple[str, ...]
    n_ranges: int
    # Whether Spark already knows that the data is partitioned by `_range`.
    placed: bool = False

    @classmethod
    def by(cls, df: DataFrame, *order: str) -> RangePartitionedRows:
        # Range bounds are sampled, so materialize to fix them before anything depends on them.
        partitioned_df = materialize(
            df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
        )
        return cls(partitioned_df, order, max(1, partitioned_df.rdd.getNumPartitions()))

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def running_sums(
        self,
        sum_exprs: Mapping[str, str],
        within: Sequence[str] = (),
        reverse: bool = False,
    ) -> RangePartitionedRows:
        """Add a cumulative sum column for each name and SQL expression in `sum_exprs`.

        Sums restart for each value of `within`, which must be a prefix of the sort columns.
        With `reverse`, they cover the current and all following rows. Nulls count as zero.
        """
        if tuple(within) != self.order[: len(within)]:
            raise ValueError(f"{within} are not the leading columns of {self.order}")
        direction = F.desc if reverse else F.asc
        window = (
            Window.partitionBy("_range", *within)
            .orderBy(*map(direction, self.order[len(within) :]))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals = {
            name: F.expr(f"sum(coalesce({expr}, 0))")
            for name, expr in sum_exprs.items()
        }
        df = (
            self.ranged
            if self.placed
            else self.ranged.repartitionById(self.n_ranges, "_range")
        )
        df = df.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
        if self.n_ranges > 1:
            offsets = F.broadcast(self._carries(totals, within, direction("_range")))
            global_sums = {
                name: F.expr(f"{name} + coalesce(_carry.{name}, 0)")
                for name in sum_exprs
            }
            df = df.join(offsets, F.struct("_range", *within) == F.col("_part"), "left")
            df = df.withColumns(global_sums).drop("_part", "_carry")
        return replace(self, ranged=df, placed=True)

    def _carries(
        self, totals: Mapping[str, Column], within: Sequence[str], order: Column
    ) -> DataFrame:
        """Compute each group's offset per range: its total over all preceding ranges.

        At most one group spans each range boundary, so the result has fewer rows than there are
        ranges.
        """
        window = Window.partitionBy(*within).orderBy(order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        offset = F.struct(*(F.sum(name).over(preceding).alias(name) for name in totals))
        return (
            self.ranged.groupBy("_range", *within)
            .agg(*(total.alias(name) for name, total in totals.items()))
            .select(F.struct("_range", *within).alias("_part"), offset.alias("_carry"))
            .where(F.isnotnull(f"_carry.{next(iter(totals))}"))
        )

    def running_log_sum(
        self, name: str, log_expr: str, reverse: bool = False
    ) -> RangePartitionedRows:
        """Add the cumulative log-sum-exp of an SQL expression, like `running_sums` in log space.

        Numerically stable for terms of any magnitude. Nulls are ignored, and an empty sum is -inf.
        """

        def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            log_sums = [-np.inf]
            for batch in batches:
                log_sums = np.logaddexp.accumulate(
                    np.r_[log_sums[-1], batch[name].to_numpy()]
                )
                yield batch.set_column(
                    batch.column_names.index(name), name, pa.array(log_sums[1:])
                )

        df = self.ranged.withColumn(
            name, F.expr(f"coalesce(double({log_expr}), double('-inf'))")
        )
        df = df.repartitionById(self.n_ranges, "_range")
        df = df.sortWithinPartitions(*map(F.desc if reverse else F.asc, self.order))
        df = materialize(df.mapInArrow(accumulate, df.schema))
        totals = dict(df.groupBy("_range").agg(F.max(name)).collect())
        step = -1 if reverse else 1
        ordered_totals = [
            totals.get(range_id, -np.inf) for range_id in range(self.n_ranges)[::step]
        ]
        offsets = np.logaddexp.accumulate([-np.inf, *ordered_totals[:-1]])[::step]
        offset = F.get(F.lit(offsets), "_range")
        high = F.greatest(name, offset)
        low = F.least(name, offset)
        total = F.when(low > -np.inf, high + F.log1p(F.exp(low - high))).otherwise(high)
        return replace(self, ranged=df.withColumn(name, total), placed=False)

    def numbered(self, name: str, within: Sequence[str] = ()) -> DataFrame:
        """Return the rows with a 1-based row number in sort order."""
        return self.running_sums({name: "1"}, within).rows


def with_mean_ranks(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each patient's ascending, 1-based `mean_rank`, giving ties their average rank.

    Only distinct values are sorted, so a value shared by most patients reduces to a single row.
    """
    keys = [*group_cols, value_col]
    counts = RangePartitionedRows.by(
        df.groupBy(keys).agg(F.count("*").alias("n_uses")), *keys
    )
    ranks = counts.running_sums({"_last": "n_uses"}, group_cols).rows
    ranks = ranks.selectExpr(*keys, "n_uses", "_last - (n_uses - 1) / 2 AS mean_rank")
    return join_skewed_lookup(df, ranks, keys, usage=counts.rows)


def compute_exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's `median`, ignoring nulls. Even counts average the two middle values."""
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    return (
        RangePartitionedRows.by(counts, *group_cols, value_col)
        .running_sums({"up_to": "n"}, group_cols)
        .running_sums({"from_here": "n"}, group_cols, reverse=True)
        .rows.where("abs(up_to - from_here) <= n")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
