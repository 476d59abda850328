"""Benchmark decontamination: find benchmark items in a corpus, allowing word substitutions, insertions and deletions.

An item with a maximum edit distance of ``k`` words is split into ``k + 1`` segments. By the pigeonhole principle, every
match contains at least one segment exactly. Each task searches for the segments and computes edit distance only around
the hits. The benchmark is broadcast in blocks of bounded size to avoid shuffling the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, unique_column_name
from tablelearn.llm.edit_distance import Match, approximate_matches
from tablelearn.llm.texts import map_texts, extract_normalised_words, lengths_to_offsets
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, materialize_with_stats

BLOCK_BYTES = 16 * 2**20

_LEAK_FIELDS = ("item_id", "start", "end", "words", "distance")
_LEAKS = f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection. Texts are compared word by word, ignoring case and punctuation.

    Attributes:
        min_words: Minimum item length in words. Shorter items match by chance and do not indicate a leak.
        error_share: Edits allowed per word beyond ``min_words``; the total is rounded down.
        min_line_words: Item lines with at least this many words are also matched on their own, so a question is
            found without its answer, or after its other lines were removed. None matches whole items only.
        list_short: Also report exact matches of items shorter than ``min_words``.
    """

    min_words: int = 5
    error_share: float = 0.25
    min_line_words: int | None = 13
    list_short: bool = False

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 <= self.error_share < 1:
            raise ValueError(
                "min_words must be positive, and error_share at least 0 and below 1."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
    output: str = "leaks",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each row's text, sorted by item.

    Each leak is the item's best match: zero-based ``start`` and ``end`` word offsets in the document, the number of
    ``words`` in the matched item or line, and the edit ``distance``. Ties go to the earliest match.

    Null and empty texts or items never match, and long ones are not truncated. Rows are processed independently of
    their ids, so duplicate rows get identical results. Duplicate items count once, and a null ``item_id`` is reported
    as null. An empty benchmark yields no leaks. An existing column named by ``output`` is replaced.

    Args:
        block_bytes: Approximate size of the benchmark block a task holds in memory. Each additional block costs
            another scan, from which only the leaks are materialized.
    """
    *earlier_blocks, last_block = _blocks(benchmark, rule, block_bytes)
    hash_col, partial_col = (
        unique_column_name(stem, [*docs.columns, output])
        for stem in ("checksum", "earlier")
    )
    hashed_df = docs.withColumn(hash_col, F.sha2(column(text_col), 256))
    sc = docs.sparkSession.sparkContext
    partial_dfs = []
    for passages in earlier_blocks:
        block = sc.broadcast(passages.toArrow())
        block_leaks = hashed_df.select(
            hash_col,
            map_texts(partial(_search_block, block, rule), text_col, _LEAKS).alias(
                partial_col
            ),
        )
        partial_dfs.append(
            materialize(block_leaks.filter(F.array_size(partial_col) > 0).distinct())
        )
        block.destroy()
    leaks = map_texts(
        partial(_search_block, sc.broadcast(last_block.toArrow()), rule),
        text_col,
        _LEAKS,
    )
    if not partial_dfs:
        return docs.withColumn(output, F.sort_array(leaks))
    leaks_by_hash = (
        reduce(DataFrame.union, partial_dfs)
        .groupBy(hash_col)
        .agg(F.flatten(F.collect_list(partial_col)).alias(partial_col))
    )
    all_leaks = F.sort_array(F.concat(F.coalesce(partial_col, F.array()), leaks))
    return (
        lookup_join(hashed_df, leaks_by_hash, hash_col, keys_from=hashed_df)
        .withColumn(output, all_leaks)
        .drop(hash_col, partial_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, preserving all columns."""
    leaks_col = unique_column_name("leaks", docs.columns)
    return (
        find_leaks(docs, benchmark, rule, text_col, leaks_col)
        .filter(F.array_size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _blocks(
    benchmark: DataFrame, rule: LeakRule, block_bytes: int
) -> Iterator[DataFrame]:
    """Hash-partition the benchmark passages into one or more blocks, keeping each item with its lines."""
    items = materialize_with_stats(
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    lines = F.split("text", "\n") if rule.min_line_words else F.array()
    passage = F.explode(F.array_union(F.array("text"), lines)).alias("passage")
    num_blocks = max(1, math.ceil(2 * items.size_bytes / block_bytes))
    for block_id in range(num_blocks):
        block_df = items.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).select("*", passage)
        yield block_df.select(
            "item_id", "passage", (F.col("passage") == F.col("text")).alias("whole")
        )


def _search_block(
    block: Broadcast, rule: LeakRule, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    index = _SegmentIndex(block.value, rule)
    leak_type = pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS])
    for texts in slices:
        yield pa.array(index.leaks(texts), pa.list_(leak_type))


class _SegmentIndex:
    """Index of one block's dictionary-encoded passages, with their segments sorted by hash."""

    def __init__(self, passages: pa.Table, rule: LeakRule) -> None:
        words = extract_normalised_words(passages["passage"].combine_chunks())
        encoded = words.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = words.offsets.to_numpy()
        self.item_ids, self.sizes = passages["item_id"].to_pylist(), np.diff(
            self.bounds
        ).astype(np.int64)
        self.budgets = (
            (self.sizes - rule.min_words).clip(0) * rule.error_share
        ).astype(np.int64)
        self.patterns = pa.ListArray.from_arrays(self.bounds, self.codes)

        min_item_words = 1 if rule.list_short else rule.min_words
        min_sizes = np.where(
            passages["whole"].to_numpy(),
            min_item_words,
            max(rule.min_words, rule.min_line_words or 0),
        )
        segment_counts = np.where(self.sizes >= min_sizes, self.budgets + 1, 0)
        passage_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_idx = (
            np.arange(len(passage_ids))
            - lengths_to_offsets(segment_counts)[passage_ids]
        )
        start, end = (
            (segment_idx + side)
            * self.sizes[passage_ids]
            // segment_counts[passage_ids]
            for side in (0, 1)
        )
        self.piece_lengths = set((end - start).tolist())
        hashes = np.zeros(len(passage_ids), np.uint64)
        for length, ngram_hashes in _rolling_hashes(self.codes, self.piece_lengths):
            mask = end - start == length
            hashes[mask] = ngram_hashes[(self.bounds[passage_ids] + start)[mask]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = np.column_stack([passage_ids, start])[order]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match of each item found in each text."""
        words = extract_normalised_words(texts)
        codes = pc.index_in(words.flatten(), self.vocabulary).fill_null(-1).to_numpy()
        offsets = words.offsets.to_numpy()
        matches_by_row: list[dict] = [defaultdict(list) for _ in range(len(texts))]
        for (row, passage_id), starts in self._candidates(codes, offsets).items():
            size, item_id = int(self.sizes[passage_id]), self.item_ids[passage_id]
            for start, end, distance in self._verified(
                passage_id, codes[offsets[row] : offsets[row + 1]], starts
            ):
                matches_by_row[row][item_id].append(
                    (distance - size, start, end, size, distance)
                )
        return [
            [(item_id, *min(matches)[1:]) for item_id, matches in by_item.items()]
            for by_item in matches_by_row
        ]

    def _candidates(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (row, passage) to candidate start offsets, assuming no shift before the matched segment."""
        candidates = defaultdict(set)
        for _, ngram_hashes in _rolling_hashes(codes, self.piece_lengths):
            hits = np.flatnonzero(
                pc.is_in(pa.array(ngram_hashes), pa.array(self.hashes)).to_numpy(
                    zero_copy_only=False
                )
            )
            rows = np.searchsorted(offsets, hits, "right") - 1
            ranges = [
                np.searchsorted(self.hashes, ngram_hashes[hits], side).tolist()
                for side in ("left", "right")
            ]
            for row, position, low, high in zip(
                rows.tolist(), (hits - offsets[rows]).tolist(), *ranges
            ):
                postings = self.places[low:high]
                if len(postings) > 1:
                    postings = postings[
                        self._plausible(
                            postings[:, 0],
                            codes[offsets[row] : offsets[row + 1]],
                            position,
                        )
                    ]
                for passage_id, start in postings.tolist():
                    candidates[row, passage_id].add(position - start)
        return candidates

    def _plausible(
        self, passage_ids: np.ndarray, text: np.ndarray, position: int
    ) -> np.ndarray:
        """Return a mask of the passages with enough words near their shared segment; each missing word costs an edit.

        Thousands of items may share a prefix. This vectorized filter prunes them for the cost of verifying a few.
        """
        radius = (self.sizes[passage_ids] + self.budgets[passage_ids]).max()
        patterns = self.patterns.take(passage_ids)
        is_missing = np.ones(len(self.vocabulary) + 1, bool)
        is_missing[text[max(0, position - radius) : position + radius]] = False
        num_missing = np.add.reduceat(
            is_missing[patterns.values.to_numpy()],
            patterns.offsets.to_numpy()[:-1],
            dtype=int,
        )
        return num_missing <= self.budgets[passage_ids]

    def _verified(
        self, passage_id: int, text: np.ndarray, starts: set[int]
    ) -> Iterator[Match]:
        """Yield the matches near ``starts``. Overlapping regions are merged to avoid comparing any word twice."""
        pattern = self.codes[self.bounds[passage_id] : self.bounds[passage_id + 1]]
        max_edits = int(self.budgets[passage_id])
        regions: list[list[int]] = []
        for start in sorted(starts):
            if not regions or start - max_edits > regions[-1][1]:
                regions.append([max(0, start - max_edits), 0])
            regions[-1][1] = start + len(pattern) + max_edits
        for low, high in regions:
            for start, end, distance in approximate_matches(
                pattern.tolist(), text[low:high].tolist(), max_edits
            ):
                yield Match(low + start, low + end, distance)


def _rolling_hashes(
    codes: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the rolling hashes of all n-grams of that length in ``codes``."""
    terms = (codes + 2).astype(np.uint64)
    hashes = terms
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + terms[length:]
