"""Row numbers and running totals over a global sort order, without shuffling a whole group to a single task.

Rows are range-partitioned on the full sort key, so skewed values and large groups span many partitions. Each
partition's offset is computed from the subtotals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns, integer_array
from tablelearn.operators.joins import join_group_summary
from tablelearn.runtime import materialize

# monotonically_increasing_id puts the partition ID in the upper bits and the local row index in the lower 33 bits.
_ROW_BITS = 33
_SORT_POSITION = "_sort_place"


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive 1-based row numbers within each group. End ``order_by`` with a unique key to break ties.

    The result is materialized and sorted, so it is cheap to count and is written in order.
    """
    sorted_df = _sort_with_positions(df, [*by, *order_by])
    increments = {output_col: F.lit(1)}
    local_row_number = F.col(_SORT_POSITION).bitwiseAND(2**_ROW_BITS - 1) + 1
    numbered_df = sorted_df.withColumn(
        output_col,
        _partition_offsets(sorted_df, increments)[output_col] + local_row_number,
    )
    return _subtract_group_offsets(numbered_df, increments, by)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums within each group. ``totals`` maps output column names to non-null integer columns."""
    sorted_df = _sort_with_positions(df, [*by, *order_by])
    values = dict(zip(totals, columns(totals.values())))
    window = (
        Window.partitionBy(_partition_id())
        .orderBy(_SORT_POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = _partition_offsets(sorted_df, values)
    totals_df = sorted_df.withColumns(
        {
            name: offsets[name] + F.sum(value).over(window)
            for name, value in values.items()
        }
    )
    return _subtract_group_offsets(materialize(totals_df), values, by)


def first_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with 1-based row numbers in ``output_col``."""
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = number_rows(df, order_by, output_col, by)
    else:
        # Up to this threshold, Spark applies the per-group limit within each task before the shuffle.
        window = Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
        numbered_df = df.withColumn(output_col, F.row_number().over(window))
    return numbered_df.filter(column(output_col) <= limit).withColumn(
        output_col, column(output_col).cast("int")
    )


def latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest ``version_cols``. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*columns(value_cols)), F.struct(*columns(version_cols)))
    return (
        df.groupBy(*columns(key_cols))
        .agg(latest.alias("_row"))
        .select(*columns(key_cols), "_row.*")
    )


def _sort_with_positions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort, add position IDs and materialize, so the IDs are stable across task retries and later reads."""
    return materialize(
        df.orderBy(*columns(order_by)).withColumn(
            _SORT_POSITION, F.monotonically_increasing_id()
        )
    )


def _partition_id() -> Column:
    return F.shiftright(_SORT_POSITION, _ROW_BITS).cast("int")


def _partition_offsets(
    sorted_df: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an offset expression for each value column: its sum over all preceding partitions."""
    subtotals_df = sorted_df.groupBy(_partition_id()).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    subtotals = {row[0]: row for row in subtotals_df.collect()}
    offsets = {}
    for name in values:
        ordered_subtotals = (
            subtotals[i][name] if i in subtotals else 0
            for i in range(max(subtotals, default=0))
        )
        offsets[name] = integer_array(accumulate(ordered_subtotals, initial=0))[
            _partition_id()
        ]
    return offsets


def _subtract_group_offsets(
    totals_df: DataFrame, values: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Convert global running totals to per-group totals by subtracting the sum of all preceding groups."""
    if by:
        offsets = [
            F.min_by(column(name) - value, _SORT_POSITION).alias(name)
            for name, value in values.items()
        ]
        offsets_df = totals_df.groupBy(*columns(by)).agg(
            F.struct(*offsets).alias("_start")
        )
        group_totals = {name: column(name) - F.col("_start")[name] for name in values}
        totals_df = join_group_summary(totals_df, offsets_df, by).withColumns(
            group_totals
        )
    return totals_df.drop(_SORT_POSITION, "_start")
