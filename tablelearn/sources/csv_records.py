"""Splittable reader for CSV files with a header row, including files with newlines in quoted values.

Spark reads a multiline file in a single task, because a task starting mid-file cannot tell whether it is inside quotes.
That depends on the parity of the preceding quotes. An initial scan counts them per split, and a running sum over those
counts identifies the splits that start mid-record. Only their leading lines are shuffled, to the split where the record
began. Every task then holds complete records and merges their lines locally.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import MaterializedTable, materialize_with_stats

# A quote is treated as unclosed if the splits it fully spans exceed this total size.
MAX_RECORD_BYTES = 64 * 2**20

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Fast path: most lines have no embedded commas or quotes, and can be split without parsing each field.
_PLAIN_FIELD = r'"[^",]*+"|[^",]*+'
_PLAIN_RECORD = rf"\A(?:{_PLAIN_FIELD})(?:,(?:{_PLAIN_FIELD}))*+\z"

_SPLIT_KEY = ["file", "start", "length"]


class Records(NamedTuple):
    """Parsed CSV records with their source ``file`` and ``fields``, which is null if the quoting is malformed.

    Attributes:
        headers: The first line of each file.
        body: The remaining non-empty records, with ``place`` as a sort key for file and line order. Evaluating it
            rescans the files and fails if the input splits change, so materialize what you need immediately.
    """

    headers: DataFrame
    body: DataFrame


def read_records(spark: SparkSession, path: str, multi_line: bool) -> Records:
    """Read a file or directory tree, storing only per-split stats. Each line is a record unless ``multi_line``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    row_id = F.col("serial")
    has_odd_quotes = _has_odd_quotes() if multi_line else F.lit(False)
    splits = materialize_with_stats(
        lines.groupBy(*_SPLIT_KEY).agg(
            F.min(row_id).alias("first"),
            F.max(row_id).alias("last"),
            F.when(
                F.col("start") == 0,
                F.min_by(F.when(F.col("start") == 0, F.col("line_text")), row_id),
            ).alias("top"),
            F.count_if(has_odd_quotes).alias("odd_lines"),
            F.min(F.when(has_odd_quotes, row_id)).alias("first_odd"),
        )
    )
    if multi_line and not splits.rows.filter(F.col("odd_lines") > 0).isEmpty():
        records = _assemble_records(lines, splits)
    else:
        records = _drop_headers(lines, splits)
    headers = splits.rows.filter(F.col("start") == 0).select(
        "file", F.col("top").alias("line_text")
    )
    body = split_fields(records).select(
        "file", F.struct("file", "start", row_id).alias("place"), "fields"
    )
    return Records(split_fields(headers).select("file", "fields"), body)


def split_fields(lines: DataFrame) -> DataFrame:
    """Drop empty lines and parse ``line_text`` into unquoted ``fields``, or null if the quoting is malformed."""
    text, line = F.col("line_text"), F.col("_line")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    fields = F.when(
        ~line.contains('"') | line.rlike(_PLAIN_RECORD),
        F.split(F.replace(line, F.lit('"')), ","),
    )
    fields = fields.when(line.rlike(_RECORD), F.transform(raw_fields, _unquote))
    return (
        lines.filter(~text.isin("", "\r"))
        .withColumn(
            "_line",
            F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
                text
            ),
        )
        # Use explode so each line is parsed once; a plain alias would be inlined into every downstream filter.
        .withColumn("fields", F.explode(F.array(fields)))
        .drop("_line")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("line_text") - F.octet_length(F.replace("line_text", F.lit('"')))
    ) % 2 == 1


def _drop_headers(lines: DataFrame, splits: MaterializedTable) -> DataFrame:
    """Join each line to its split's metadata and drop the header line of each file."""
    row_id = F.col("serial")
    joined = lookup_join(
        lines, splits.rows.drop("top"), _SPLIT_KEY, "left", splits.small, lines
    )
    is_body = F.when(
        row_id.between(F.col("first"), F.col("last")),
        (F.col("start") > 0) | (row_id > F.col("first")),
    )
    return joined.filter(
        is_body.otherwise(
            F.raise_error("The files changed or were split anew between two scans.")
        )
    )


def _assemble_records(lines: DataFrame, splits: MaterializedTable) -> DataFrame:
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_in_quotes = F.sum("odd_lines").over(preceding_window) % 2 == 1
    owner_start = F.max(F.when(F.col("odd_lines") > 0, F.col("start"))).over(
        preceding_window
    )
    splits = materialize_with_stats(
        splits.rows.withColumn("owner", F.when(starts_in_quotes, owner_start))
    )
    spanned_bytes = F.sum(
        F.when(F.col("owner").isNotNull() & (F.col("odd_lines") == 0), F.col("length"))
    )
    is_oversized = (
        spanned_bytes.over(Window.partitionBy("file", "owner")) > MAX_RECORD_BYTES
    )
    flagged = splits.rows.withColumn(
        "fault", (F.sum("odd_lines").over(file_window) % 2 == 1) | is_oversized
    )
    if invalid := flagged.filter("fault").first():
        raise ValueError(f"File {invalid.file} has a quote that is not closed.")

    is_continuation = F.col("owner").isNotNull() & (
        F.col("serial") <= F.coalesce("first_odd", "last")
    )
    suffix = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "serial", "line_text")))[
            "line_text"
        ],
        "\n",
    )
    has_suffixes = F.lit(not splits.rows.dropna(subset="owner").isEmpty())
    suffixes = (
        _drop_headers(lines, splits)
        .filter(has_suffixes & is_continuation)
        .groupBy("file", "owner")
        .agg(suffix)
    )
    splits = materialize_with_stats(
        splits.rows.join(
            suffixes.toDF("file", "start", "ending"), ["file", "start"], "left"
        )
    )

    merged_text = F.concat_ws(
        "\n", "line_text", F.when(F.col("serial") == F.col("last"), F.col("ending"))
    )
    local_lines = (
        _drop_headers(lines, splits)
        .filter(~is_continuation)
        .withColumn("line_text", merged_text)
    )
    local_lines = local_lines.select("file", "start", "serial", "line_text")
    ordered = (
        local_lines
        if splits.small
        else local_lines.repartition("file", "start").sortWithinPartitions("serial")
    )
    return ordered.mapInArrow(_merge_quoted_lines, local_lines.schema.toNullable())


def _merge_quoted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive lines into one record until its quotes are balanced."""
    pending = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        quote_counts = pc.count_substring(lines["line_text"], '"').to_numpy()
        offsets = np.append(0, np.flatnonzero(quote_counts.cumsum() % 2 == 0) + 1)
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["line_text"]), "\n"
        )
        pending = [lines[offsets[-1] :]]
        yield lines.drop_columns("line_text").take(offsets[:-1]).append_column(
            "line_text", records
        )
