"""DataFrame reshaping: union, unpivot and row replication."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, columns
from tablelearn.runtime import shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_tables(tables: Mapping[object, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, tagging rows with their table's key in ``source_col``. Missing columns are null."""
    tagged_dfs = [df.withColumn(source_col, F.lit(name)) for name, df in tables.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def unpivot_measures(
    df: DataFrame,
    measures: Mapping[object, ColumnOrName] | Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot into ``name_col`` and ``value_col``, with one row per input row and measure. Nulls are preserved."""
    if not isinstance(measures, Mapping):
        measures = {measure: measure for measure in measures}
    pairs = [
        F.struct(F.lit(name).alias(name_col), column(measure).alias(value_col))
        for name, measure in measures.items()
    ]
    return df.select(*columns(keep), F.inline(F.array(*pairs)))


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering copies from 1. Drop rows with a null or non-positive count.

    Counts are first split into chunks and repartitioned, so a very large count does not cause task skew.
    """
    num_copies = column(count_col).cast("bigint")
    chunks_df = df.filter(num_copies > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK)))
    )
    # Set the partition count explicitly, because AQE would size partitions from the data before it is exploded.
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), *columns(chunks_df.columns)
    )
    chunk_end = F.least(num_copies, F.col("_first") + (_COPIES_PER_CHUNK - 1))
    return repartitioned_df.withColumn(
        output_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")
