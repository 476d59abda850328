"""Line-level deduplication of boilerplate, such as menus and footers, by sorting line hashes instead of text.

Line hashes are range-partitioned and sorted with their document and position, so the occurrence to keep comes first
and the duplicates can be dropped in one streaming pass. The partition key includes the document, which avoids skew
by spreading very frequent lines over many tasks. The result is a run-length encoded bitmap per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column, unique_column_name
from tablelearn.llm.corpus import document_key, join_by_document
from tablelearn.llm.texts import map_texts, lengths_to_offsets, text_or_empty
from tablelearn.runtime import materialize

_MAX_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for duplicate lines. Lines are split on ``\\n`` and compared after ASCII trimming and lowercasing.

    Attributes:
        min_chars: Lines shorter than this are always kept.
        min_documents: A line found in at least this many documents is removed from all but one, which keeps all copies.
        keep_in_largest_id: Whether the document with the largest id keeps the line, rather than the smallest.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_in_largest_id: bool = True


def build_keep_bitmaps(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``document`` and ``bitmap`` for each document that has lines to drop.

    A bitmap has one bit per line, set if the line is kept. It is encoded as ``flips``, the zero-based start and
    exclusive end of each run of dropped lines, along with ``n_dropped``. See :func:`drop_repeated_lines` for edge cases.
    """
    hashed = docs.select(
        document_key(key, text).alias("document"),
        _line_hashes(text, rule.min_chars).alias("lines"),
    )
    # Materialize, because range partitioning reads its input twice.
    lines = materialize(hashed.select("document", F.inline("lines")))
    document_order = (
        F.desc("document") if rule.keep_in_largest_id else F.asc("document")
    )
    sorted_lines = lines.repartitionByRange(
        "high", "low", document_order
    ).sortWithinPartitions("high", "low", document_order, "position")
    schema = f"{lines.schema.toDDL()}, settled boolean"
    candidates = materialize(
        sorted_lines.mapInArrow(
            partial(_find_duplicate_occurrences, min_documents=rule.min_documents),
            schema,
        )
    )

    line_window = Window.partitionBy("high", "low")
    ranked = candidates.filter(~F.col("settled")).withColumn(
        "rank", F.dense_rank().over(line_window.orderBy(document_order))
    )
    counted = ranked.withColumn("documents", F.max("rank").over(line_window))
    boundary_duplicates = counted.filter(
        (F.col("rank") > 1) & (F.col("documents") >= rule.min_documents)
    )
    duplicates = candidates.filter("settled").unionByName(
        boundary_duplicates.drop("rank", "documents")
    )

    per_document = duplicates.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )
    dropped_positions = F.col("dropped")
    next_positions = F.transform("dropped", lambda position: position + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except(dropped_positions, next_positions),
            F.array_except(next_positions, dropped_positions),
        )
    )
    bitmap = F.struct(
        flips.alias("flips"),
        F.array_size(dropped_positions).cast("bigint").alias("n_dropped"),
    )
    return per_document.select("document", bitmap.alias("bitmap"))


def apply_bitmap(text: ColumnOrName, bitmap: Column) -> Column:
    """Return the lines of ``text`` kept by the bitmap, joined by ``\\n``. A null bitmap leaves the text unchanged."""

    def filter_lines(lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = F.coalesce(F.get(bitmap["flips"], 2 * run_index - 1), F.lit(0))
            end = F.coalesce(F.get(bitmap["flips"], 2 * run_index), F.array_size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.shiftright(F.array_size(bitmap["flips"]), 1)),
                slice_run,
            )
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per run.
    kept_lines = F.transform(F.array(F.split(column(text), "\n")), filter_lines)[0]
    return F.when(bitmap.isNull(), column(text)).otherwise(
        F.array_join(kept_lines, "\n")
    )


def line_count(text: ColumnOrName) -> Column:
    """Count the lines in ``text``. A null or empty text counts as one empty line."""
    text_col = text_or_empty(text)
    return (
        F.octet_length(text_col) - F.octet_length(F.replace(text_col, F.lit("\n"))) + 1
    ).cast("bigint")


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    key: str = "doc_id",
    text: str = "text",
    dropped: str | None = None,
) -> DataFrame:
    """Remove lines duplicated across documents from ``text``, preserving all rows and columns of ``docs``.

    Null and empty texts are unchanged, long texts are not truncated, and a text with every line dropped becomes empty.
    Duplicate rows count as one document and get the same result. Different texts with the same id are separate
    documents, ordered by hash, and a null id sorts lowest. Empty input produces empty output.

    Args:
        dropped: Name of a column to add or replace with the number of lines dropped from each row.
    """
    bitmap_col = unique_column_name("bitmap", [*docs.columns, dropped or ""])
    bitmaps = build_keep_bitmaps(docs, rule, key, text).withColumnRenamed(
        "bitmap", bitmap_col
    )
    updated_columns = {text: apply_bitmap(text, F.col(bitmap_col))}
    if dropped:
        updated_columns[dropped] = F.coalesce(F.col(bitmap_col)["n_dropped"], F.lit(0))
    return (
        join_by_document(docs, bitmaps, "left", key, text)
        .withColumns(updated_columns)
        .drop(bitmap_col)
    )


def _line_hashes(text: str, min_chars: int) -> Column:
    """Return the position and both halves of a 128-bit hash for each line of at least ``min_chars`` characters."""

    def hash_lines(texts: pa.Array) -> pa.Array:
        counts, positions, digests = [], [], []
        for text_bytes in texts.cast(pa.binary()).to_pylist():
            start_offset = len(positions)
            for position, line in enumerate(
                map(bytes.strip, text_bytes.lower().split(b"\n"))
            ):
                if (
                    len(line) >= _MAX_BYTES_PER_CHAR * min_chars
                    or len(line.decode()) >= min_chars
                ):
                    positions.append(position)
                    digests.append(xxhash.xxh3_128_digest(line))
            counts.append(len(positions) - start_offset)
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        lines = pa.StructArray.from_arrays(
            [pa.array(positions, pa.int32()), high, low], ["position", "high", "low"]
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), lines)

    return map_texts(
        partial(map, hash_lines),
        text,
        "array<struct<position: int, high: bigint, low: bigint>>",
    )


def _find_duplicate_occurrences(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and yield confirmed duplicates with ``settled`` set to true.

    The partition's first and last lines may also occur in adjacent partitions. Only their first ``min_documents``
    documents matter for that check, so those rows are carried across batches and yielded with ``settled`` set to false.
    """
    boundary_rows = None
    for batch in batches:
        rows = (
            batch
            if boundary_rows is None
            else pa.concat_batches([boundary_rows, batch])
        )
        is_new_line = _changes(rows["high"]) | _changes(rows["low"])
        is_new_document = is_new_line | _changes(rows["document"].field("digest"))
        is_distinct = is_new_document | _changes(rows["position"])
        line_id = np.cumsum(is_new_line) - 1
        cumulative_documents = np.cumsum(is_new_document)
        rank = cumulative_documents - cumulative_documents[is_new_line][line_id]
        is_frequent = np.bincount(line_id, is_new_document)[line_id] >= min_documents
        yield _with_settled_flag(
            rows.filter(is_distinct & is_frequent & (rank > 0)), True
        )
        boundary_rows = rows.filter(
            is_distinct
            & (rank < min_documents)
            & ((line_id == 0) | (line_id == line_id[-1]))
        )
    if boundary_rows is not None:
        yield _with_settled_flag(boundary_rows, False)


def _changes(values: pa.Array) -> np.ndarray:
    numbers = values.to_numpy()
    return np.concatenate([[True], numbers[1:] != numbers[:-1]])


def _with_settled_flag(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return batch.append_column("settled", pa.repeat(settled, len(batch)))
