"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance one.

Matches are found by scanning a sorted list. Words with a common prefix are adjacent and share that prefix's rows of
the edit matrix, of which only a three-cell band is needed. Any range whose prefix is already two edits away is pruned
(Shang and Merrett, 1996).

A vocabulary can be too large for one task, so it is first partitioned into many lists. A single edit leaves half of a
word intact, so matching words share the list keyed by either their first or their second half. Oversized lists are
split recursively in the same way. This avoids skew without losing pairs, even if a third of all words share a prefix.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import column, columns, unique_column_name
from tablelearn.llm.sorted_lists import SortedLists
from tablelearn.llm.texts import ascii_lower
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, shuffle_partitions, materialize_with_stats

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MAX_LIST_WORDS = 20_000

# Words in a list share a prefix (head) and a suffix (tail). The stem between them has length width or width + 1.
_LIST_KEY_COLUMNS = ["head", "tail", "width"]
_PAIRS_SCHEMA = "word string, n bigint, near string, near_n bigint"


def word_occurrences(
    docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Explode each full text into one row per ASCII-lowercased ``word``, retaining the columns in ``keep``.

    Null and empty texts produce no rows, duplicate rows are counted separately, and other columns are ignored.
    """
    words = F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)
    words_col = unique_column_name("words", keep)
    return docs.select(*columns(keep), words.alias(words_col)).select(
        *columns(keep), F.explode(words_col).alias("word")
    )


def count_words(
    occurrences: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each non-null ``word`` and its count ``n``, filtered by ``min_length`` (code points) and ``min_count``."""
    words = occurrences.select(column(word).alias("word")).filter(
        F.length("word") >= min_length
    )
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_spellings(
    vocabulary: DataFrame, ratio: float = 5, max_list_words: int = MAX_LIST_WORDS
) -> DataFrame:
    """Return each ``word`` and count ``n`` with its preferred ``form`` and count ``form_n``, ``root`` and ``n_near``.

    ``form`` is the most frequent word one edit away, with ties broken by code point order. It is null unless that word
    is at least ``ratio`` times as frequent. ``root`` is the last word in the chain of forms, and ``n_near`` counts all
    words one edit away.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are ignored, as are other
    columns. Words may be empty or of any length, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or the forms could run in a circle."
        )
    valid_counts = vocabulary.select("word", "n").filter(
        F.col("word").isNotNull() & (F.col("n") > 0)
    )
    words = materialize(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    most_frequent = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias(
        "best"
    )
    match_stats = (
        find_single_edit_pairs(words, max_list_words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent)
    )
    form = F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best"))
    with_forms = materialize(
        words.join(match_stats, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            (-form["minus_n"]).alias("form_n"),
        )
    )
    with_roots = with_forms.join(
        _resolve_roots(with_forms.select("word", F.col("form").alias("root")).dropna()),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(
    words: DataFrame, max_list_words: int = MAX_LIST_WORDS
) -> DataFrame:
    """Return all (``word``, ``near``) pairs that differ by one inserted, deleted or substituted code point.

    Pairs appear in both directions. Matches per word are bounded by its length times twice the alphabet size.

    Args:
        words: Materialized, distinct words with their count ``n``, which is returned as ``n`` and ``near_n``.
        max_list_words: Larger lists are split, down to stems of one code point. Does not affect the result.
    """
    widths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("width")
    initial_entries = words.select(
        F.lit("").alias("head"),
        F.lit("").alias("tail"),
        widths,
        F.col("word").alias("stem"),
        "n",
    )
    entries, completed = (
        _split_lists_by_stem(initial_entries.filter(F.col("width") >= 0)),
        [],
    )
    while True:
        list_sizes = (
            entries.filter(F.col("width") > 1).groupBy(*_LIST_KEY_COLUMNS).count()
        )
        skewed_keys = materialize_with_stats(
            list_sizes.filter(F.col("count") > max_list_words).drop("count")
        )
        if not skewed_keys.size:
            break
        within_limit, oversized = (
            lookup_join(
                entries,
                skewed_keys.rows,
                _LIST_KEY_COLUMNS,
                how,
                skewed_keys.small,
                entries,
            )
            for how in ("left_anti", "left_semi")
        )
        entries = materialize(_split_lists_by_stem(oversized))
        completed.append(within_limit)
    partitioned = reduce(DataFrame.union, completed, entries).repartition(
        shuffle_partitions(words.sparkSession), *_LIST_KEY_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_LIST_KEY_COLUMNS, "stem").mapInArrow(
        _scan, _PAIRS_SCHEMA
    )


def _split_lists_by_stem(entries: DataFrame) -> DataFrame:
    """Reassign each entry to two lists, keyed by the first and second halves of its stem."""
    head, tail, width, stem = columns([*_LIST_KEY_COLUMNS, "stem"])
    left_width = F.shiftright(width, 1)
    right_width = F.shiftright(width + 1, 1)
    projections = [
        (head, tail, width, stem),
        (
            F.concat(head, F.left(stem, left_width)),
            tail,
            right_width,
            F.substr(stem, left_width + 1),
        ),
        (
            head,
            F.concat(F.right(stem, right_width), tail),
            left_width,
            F.left(stem, F.length(stem) - right_width),
        ),
    ]
    unsplit, *halves = (
        F.struct(
            *[value.alias(name) for value, name in zip(projection, entries.columns)]
        )
        for projection in projections
    )
    return entries.select(
        F.inline(F.when(width > 1, F.array(*halves)).otherwise(F.array(unsplit))), "n"
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-edit pairs. To avoid duplicates, only the list covering a pair's first difference emits it."""
    for entries, starts in _rebatch_by_list(batches):
        stems, tails, counts, width = (
            entries["stem"],
            entries["tail"],
            entries["n"],
            entries["width"].to_numpy(),
        )
        words = pc.binary_join_element_wise(entries["head"], stems, tails, "")
        is_longer = pc.utf8_length(stems).to_numpy() > width
        has_empty_tail = pc.binary_length(tails).to_numpy() == 0
        for left, right, prefix_lengths in SortedLists(stems, starts).one_edit_from(
            np.flatnonzero(~is_longer)
        ):
            differs_in_stem = (prefix_lengths < width[left]) | has_empty_tail[left]
            left, right = left[differs_in_stem], right[differs_in_stem]
            # Equal-length pairs are found in both directions. Longer words are never queries, so add their reverse pairs.
            left, right = np.append(left, right[is_longer[right]]), np.append(
                right, left[is_longer[right]]
            )
            fields = [
                values.take(indices)
                for indices in (left, right)
                for values in (words, counts)
            ]
            yield pa.record_batch(fields, ["word", "n", "near", "near_n"])


def _rebatch_by_list(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted entries so that no list spans batches, yielding each batch with its lists' start offsets."""
    carryover = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*carryover, batch])
        key_changes = reduce(
            pc.or_,
            (
                pc.not_equal(entries[name][1:], entries[name][:-1])
                for name in _LIST_KEY_COLUMNS
            ),
        )
        *starts, last_start = 0, *(np.flatnonzero(key_changes) + 1)
        carryover = [entries[last_start:]]
        if starts:
            yield entries[:last_start], np.array(starts)
    if carryover:
        yield pa.concat_batches(carryover), np.zeros(1, int)


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each word's final ``root`` by pointer jumping, doubling the distance covered in each iteration."""
    while True:
        next_edges = lookup_join(
            edges, edges.toDF("root", "beyond"), "root", keys_from=edges
        )
        next_edges = materialize(
            next_edges.select(
                "word", F.coalesce("beyond", "root").alias("root"), "beyond"
            )
        )
        edges = next_edges.drop("beyond")
        if next_edges.dropna(subset="beyond").isEmpty():
            return edges
