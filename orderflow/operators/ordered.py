"""Order-dependent calculations over groups of any size.

A window function sorts each group in a single task, or the whole table if there is no grouping. This module
range-partitions rows evenly by group and sort key, so a large group spans many partitions. Windows run
within each partition, and only boundary state is carried between partitions.

Throughout, ``group_cols`` must be non-null and ``order_by`` must uniquely identify a row within its group.
Aggregate any ties first.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderflow.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 50
SortOrder = Sequence[Column | str]


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<col>`` and the total ``group_<col>`` for each non-null value column."""
    partitioned, partition_count = _range_partition(df, [*group_cols, *order_by])
    repartitioned = partitioned.repartitionById(partition_count, _SLICE_COLUMN)
    return _add_running_sums(
        repartitioned,
        _compute_carryover_sums(partitioned, group_cols, value_cols),
        group_cols,
        order_by,
        value_cols,
    ).drop(_SLICE_COLUMN)


def with_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add global row numbers starting at 1, using a single shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These ids are consecutive within a partition, so one offset per partition turns them into row numbers.
    materialized = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    last_row_number = F.sum(count("*")).over(Window.orderBy(_SLICE_COLUMN))
    offsets = materialized.groupBy(_SLICE_COLUMN).agg(
        (last_row_number - F.max(output_col)).alias("_offset")
    )
    with_offsets = materialized.join(broadcast(offsets), _SLICE_COLUMN)
    return with_offsets.select(
        *df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )


def sort_with_row_numbers(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Sort ascending by the unique ``key_col`` and number rows from 1, with one shuffle and no materialization.

    Partition boundaries and sizes need extra scans of the key column, so ``df`` should be materialized.
    """
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        df.select(key_col)
        .orderBy(xxhash64(key_col))
        .limit(partition_count * _SAMPLES_PER_SLICE)
    )
    boundaries = sample.agg(sort_array(collect_list(key_col))).first()[0][
        _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
    ]
    boundary_array = lit(boundaries).cast(ArrayType(df.schema[key_col].dataType))
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= col(key_col), index + step
        ).otherwise(index)

    partitioned = df.withColumn(
        _SLICE_COLUMN, aggregate(steps, lit(0), binary_search_step)
    )
    partition_sizes = dict(partitioned.groupBy(_SLICE_COLUMN).count().collect())
    offsets = lit(
        [
            0,
            *accumulate(
                partition_sizes.get(partition_id, 0)
                for partition_id in range(len(boundaries))
            ),
        ]
    ).cast("array<long>")
    row_number = offsets[col(_SLICE_COLUMN)] + F.row_number().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(key_col)
    )
    numbered = partitioned.repartitionById(
        len(boundaries) + 1, _SLICE_COLUMN
    ).withColumn(output_col, row_number)
    return numbered.sortWithinPartitions(_SLICE_COLUMN, key_col).drop(_SLICE_COLUMN)


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous_<col>``, the value from the group's previous row, sorted ascending by ``order_by``."""
    return _range_partition_with_lag(df, group_cols, order_by, value_cols).drop(
        _SLICE_COLUMN
    )


def with_run_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Number each group's runs of consecutive equal ``value_col`` from 1, sorted ascending by ``order_by``."""
    has_changed = ~col(value_col).eqNullSafe(col(f"previous_{value_col}"))
    partitioned = _range_partition_with_lag(
        df, group_cols, order_by, [value_col]
    ).withColumn("changes", has_changed.cast("int"))
    change_counts = _add_running_sums(
        partitioned,
        _compute_carryover_sums(partitioned, group_cols, ["changes"]),
        group_cols,
        order_by,
        ["changes"],
    )
    return change_counts.select(*df.columns, col("running_changes").alias(output_col))


def summarize_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact percentiles of a non-null column for each group.

    Percentile ``p`` of ``n`` values is at zero-based position ``p / 100 * (n - 1)``. Each named percentile
    is a struct of the ``lower`` and ``upper`` values and the interpolation ``fraction`` between them.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("rows"))
    cumulative_histogram = with_running_sums(
        histogram, group_cols, [value_col], ["rows"]
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_rows") > position, col(value_col)))

    def compute_bounds(percentile: int) -> Column:
        scaled_position = f"({percentile} * (group_rows - 1))"
        return struct(
            value_at(expr(f"{scaled_position} div 100")).alias("lower"),
            value_at(expr(f"({scaled_position} + 99) div 100")).alias("upper"),
            F.max(expr(f"{scaled_position} % 100 / 100")).alias("fraction"),
        )

    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("rows").alias("count"),
        (F.sum(col(value_col) * col("rows")) / F.sum("rows")).alias("mean"),
        *(
            compute_bounds(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def interpolate_percentile(bounds: Column) -> Column:
    """Linearly interpolate a percentile struct returned by ``summarize_distribution``."""
    return bounds["lower"] + (bounds["upper"] - bounds["lower"]) * bounds["fraction"]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    No range partitioning is needed because Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def _range_partition(df: DataFrame, sort_key: SortOrder) -> tuple[DataFrame, int]:
    # Range boundaries are sampled, so materialize the result to give every reader the same partitions.
    materialized = materialize(
        df.repartitionByRange(*sort_key).withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    return materialized, max(len(materialized.inputFiles()), 1)


def _range_partition_with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    partitioned, partition_count = _range_partition(df, [*group_cols, *order_by])
    # Copy each partition's last row to the next. Boundaries are actual rows, so no intermediate partition is empty.
    boundary_rows = (
        partitioned.groupBy(_SLICE_COLUMN)
        .agg(max_by(struct(*df.columns), struct(*group_cols, *order_by)).alias("last"))
        .select(
            "last.*",
            (col(_SLICE_COLUMN) + 1).alias(_SLICE_COLUMN),
            lit(True).alias("_lent"),
        )
    )
    partition_window = Window.partitionBy(_SLICE_COLUMN, *group_cols).orderBy(*order_by)
    return (
        partitioned.withColumn("_lent", lit(False))
        .unionByName(boundary_rows)
        .repartitionById(partition_count, _SLICE_COLUMN)
        .withColumns(
            {
                f"previous_{column}": lag(column).over(partition_window)
                for column in value_cols
            }
        )
        .filter(~col("_lent"))
        .drop("_lent")
    )


def _compute_carryover_sums(
    partitioned: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute sums over preceding partitions and overall totals for groups that span multiple partitions.

    The result has at most two rows per partition.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(_SLICE_COLUMN, *group_cols)
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .select(
            _SLICE_COLUMN,
            *group_cols,
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(column).over(preceding_window).alias(f"_before_{column}")
                for column in value_cols
            ),
            *(
                F.sum(column).over(group_window).alias(f"_all_{column}")
                for column in value_cols
            ),
        )
        .filter(col("_slices") > 1)
    )


def _add_running_sums(
    partitioned: DataFrame,
    carryover_sums: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    partition_window = Window.partitionBy(_SLICE_COLUMN, *group_cols).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = []
    for column in value_cols:
        preceding_sum = coalesce(f"_before_{column}", lit(0))
        sum_exprs.append(
            (preceding_sum + F.sum(column).over(running_window)).alias(
                f"running_{column}"
            )
        )
        sum_exprs.append(
            coalesce(f"_all_{column}", F.sum(column).over(full_window)).alias(
                f"group_{column}"
            )
        )
    return partitioned.join(
        broadcast(carryover_sums), [_SLICE_COLUMN, *group_cols], "left"
    ).select(*partitioned.columns, *sum_exprs)
