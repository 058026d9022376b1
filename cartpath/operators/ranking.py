"""Exact ranks, ntiles and order statistics for tables of any size.

An unpartitioned window sorts all rows in one task. Here the rows are range-partitioned instead, each partition
is numbered independently, and only the per-partition totals are combined. The partitions are materialized
first: range boundaries are sampled, so recomputing them could give a different partitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from cartpath.functions.numbers import ColumnOrName
from cartpath.operators.joins import salted_join
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import materialize


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Sort by `order_by` and return the first `limit` rows, or all rows if `limit` is None."""
    ordered = df.orderBy(*order_by)
    return ordered if limit is None else ordered.limit(limit)


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, name: str = "place"
) -> DataFrame:
    """Return the first `limit` rows with a 1-based row number. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn(name, row_number)


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> tuple[DataFrame, int]:
    """Return `df` with a global 1-based row number, and its row count. `order_by` must not have ties."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = list(accumulate((size for _, _, size in partition_stats), initial=0))
    id_shifts = create_local_dataframe(
        df.sparkSession,
        (
            (partition_id, offset + 1 - min_id)
            for (partition_id, min_id, _), offset in zip(partition_stats, offsets)
        ),
        "_range int, _shift bigint",
    )
    joined = partitioned.join(broadcast(id_shifts), "_range")
    return (
        joined.select(*df.columns, (col("_serial") + col("_shift")).alias(name)),
        offsets[-1],
    )


def add_rank(
    df: DataFrame,
    measure: str,
    *,
    descending: bool,
    name: str,
    **cumulative_sums: Column,
) -> DataFrame:
    """Rank all rows by one column. Ties share a rank and leave gaps; nulls come last.

    Each extra keyword argument adds the cumulative sum of an expression over all rows of equal or better rank.
    Tied rows are salted across all tasks. `df` is read more than once, so it should be materialized.
    """
    order_by = desc_nulls_last("_level") if descending else asc_nulls_last("_level")
    sums = {"_reached": lit(1), **cumulative_sums}
    value_totals = df.groupBy(col(measure).alias("_level")).agg(
        count("*").alias("_tied"),
        *(F.sum(expr).alias(sum_col) for sum_col, expr in sums.items()),
    )
    value_totals = materialize(
        value_totals.repartitionByRange(order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = value_totals.groupBy("_range").agg(
        *(
            F.sum(F.sum(sum_col))
            .over(preceding_partitions)
            .alias(f"_carried_{sum_col}")
            for sum_col in sums
        )
    )
    running_window = Window.partitionBy("_range").orderBy(order_by)
    running_totals = value_totals.join(broadcast(offsets), "_range").withColumns(
        {
            sum_col: F.sum(sum_col).over(running_window)
            + coalesce(f"_carried_{sum_col}", lit(0))
            for sum_col in sums
        }
    )
    rank = col("_reached") - col("_tied") + 1
    joined = salted_join(
        df.withColumn("_level", col(measure)),
        running_totals,
        ["_level"],
        struct(*df.columns),
    )
    return joined.select(*df.columns, rank.alias(name), *cumulative_sums)


class Distribution:
    """Exact ascending order statistics for several numeric columns, computed with one shared sort.

    The columns must not contain nulls. Ties are broken by `unique_col`.
    """

    def __init__(self, df: DataFrame, measures: Sequence[str], unique_col: str):
        self._columns = df.columns
        self._measures = list(measures)
        values = array(*(col(measure).cast("double") for measure in measures))
        exploded = df.select("*", posexplode(values).alias("_measure", "_value"))
        exploded, n_exploded = add_row_number(
            exploded, ("_measure", "_value", unique_col), "_position"
        )
        self.size = n_exploded // len(measures)
        offset = col("_measure").cast("bigint") * self.size
        self._copies = exploded.withColumn("_position", col("_position") - offset)

    @property
    def rows(self) -> DataFrame:
        """The input rows, read back without recomputing them."""
        return self._copies.filter(col("_measure") == 0).select(*self._columns)

    def value_at(self, measure: str, position: int) -> Column:
        """Return the value of `measure` at a 1-based position, or null if there are fewer rows."""
        return (
            self._copies.filter(self._is(measure) & (col("_position") == position))
            .select(measure)
            .scalar()
        )

    def with_tiles(self, n_tiles: int, **measures: str) -> DataFrame:
        """Add a 1-based `ntile` column for each `name=measure` keyword argument. Larger buckets come first."""
        tile = ntile_for_position(col("_position"), self.size, n_tiles)
        if len(measures) == 1:
            ((name, measure),) = measures.items()
            return self._copies.filter(self._is(measure)).select(
                *self._columns, tile.alias(name)
            )
        tiles = (
            F.max(when(self._is(measure), tile)).alias(name)
            for name, measure in measures.items()
        )
        return self._copies.groupBy(*self._columns).agg(*tiles)

    def _is(self, measure: str) -> Column:
        return col("_measure") == self._measures.index(measure)


def ntile_for_position(position: Column, n_rows: int, n_tiles: int) -> Column:
    """Return the `ntile` bucket of the row at 1-based `position` out of `n_rows`."""
    base_size, remainder = divmod(n_rows, n_tiles)
    tile_ends = (tile * base_size + min(tile, remainder) for tile in range(1, n_tiles))
    return sum(
        ((position > end).cast("bigint") for end in tile_ends), lit(1).cast("bigint")
    )
