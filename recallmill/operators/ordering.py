"""Row numbers, running totals and lag/lead values within groups of any size.

A plain window sends an entire group to one task. These operators first range-partition the rows
into slices of similar size and evaluate windows within each slice. Values carried over from a
group's other slices come from a summary with at most one row per slice boundary.

Group keys must be non-null, and the sort columns must define a total order within each group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recallmill.operators.joins import hot_key_hashes
from recallmill.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with its group keys and the sort order within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_sliced: bool = False

    def sliced(self, when: bool = True) -> "OrderedGroups":
        """Range-partition the rows into slices. Pass ``when=False`` if no group can be large."""
        if not when:
            return self
        sort_cols = [*self.keys, *self.order]
        partitioned = (
            self.rows.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_at": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable downstream.
        return OrderedGroups(
            materialize(partitioned), self.keys, ["_at"], is_sliced=True
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def as_one_group(self) -> "OrderedGroups":
        """Treat all rows as one group, ordered by the original keys and then the sort columns."""
        return replace(self, keys=[], order=[*self.keys, *self.order])

    def with_running_total(self, output_col: str, weight: Column) -> "OrderedGroups":
        """Add the cumulative sum of ``weight`` within each group, including the current row."""
        start = Window.unboundedPreceding
        return self._with_column(
            output_col,
            inside=F.sum(weight).over(self._window().rowsBetween(start, 0)),
            summary=F.sum(weight),
            carry=lambda slice_sum, window: F.sum(slice_sum).over(
                window.rowsBetween(start, -1)
            ),
            combine=lambda inside, offset: inside + F.coalesce(offset, F.lit(0)),
        )

    def with_previous(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the previous row's ``value`` (lag), or null for a group's first row."""
        return self._with_neighbour(output_col, value, F.lag, F.max_by)

    def with_next(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the next row's ``value`` (lead), or null for a group's last row."""
        return self._with_neighbour(output_col, value, F.lead, F.min_by)

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal ones."""
        return self.rows.drop("_slice", "_at")

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, "_slice"] if self.is_sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        groups = self._with_column(
            output_col,
            inside=offset_fn(wrapped).over(self._window()),
            summary=boundary_agg(wrapped, "_at"),
            carry=lambda boundary_value, window: offset_fn(boundary_value).over(window),
            combine=F.coalesce,
        )
        return replace(
            groups, rows=groups.rows.withColumn(output_col, F.col(output_col)["value"])
        )

    def _with_column(
        self,
        output_col: str,
        inside: Column,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumn(output_col, inside))
        slice_keys = [*self.keys, "_slice"]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carryover = (
            self.rows.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys,
                carry(F.col("_summary"), cross_slice_window).alias("_carried"),
            )
            .where(F.col("_carried").isNotNull())
        )
        # Safe to broadcast: at most one group spans each boundary, so it has fewer rows than slices.
        df = self.rows.join(F.broadcast(carryover), slice_keys, "left")
        df = df.withColumn(output_col, combine(inside, F.col("_carried"))).drop(
            "_carried"
        )
        return replace(self, rows=df)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, using slice offsets instead of a row-level window."""
    partitioned = OrderedGroups(df, keys, order).sliced().rows
    slice_keys = [*keys, "_slice"]
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    # Materialize the offsets so Spark knows their size and broadcasts them if there are few groups.
    offsets = materialize(
        partitioned.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"), F.max("_at").alias("_last"))
        .select(*slice_keys, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    numbered = partitioned.join(offsets, slice_keys).withColumn(
        output_col, F.col("_at") + F.col("_shift")
    )
    return numbered.select(*df.columns, output_col)


def rank_summary(
    summary: DataFrame, order: Sequence[Column | str], top_n: int | None = None
) -> DataFrame:
    """Sort a summary and add its ``ordinal``. Without ``top_n``, the summary must be small."""
    if top_n is not None:
        summary = summary.orderBy(*order).limit(top_n)
    return summary.withColumn("ordinal", F.row_number().over(Window.orderBy(*order)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], shares: int = 0
) -> DataFrame:
    """Return the latest row per key by ``order``, with partial aggregation before the shuffle.

    If ``shares`` is set, the same shuffle also assigns each key to the partition whose ID is its
    ``xxhash64`` modulo ``shares``. In that case, only hot keys are deduplicated beforehand.
    """
    if shares:
        key_hash = F.xxhash64(*keys)
        if hot_hashes := hot_key_hashes(df, keys):
            latest_hot_rows = latest_per_key(
                df.where(key_hash.isin(hot_hashes)), keys, order
            )
            df = df.where(~key_hash.isin(hot_hashes)).unionByName(latest_hot_rows)
        with_partition_id = df.withColumn(
            "_share", F.pmod(key_hash, F.lit(shares)).cast("int")
        )
        partitioned = with_partition_id.repartitionById(shares, "_share")
        return latest_per_key(partitioned, [*keys, "_share"], order).drop("_share")
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
