import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm import sorted_lists
from tablelearn.llm.sorted_lists import SortedLists
from tablelearn.llm.spelling import (
    count_words,
    group_spellings,
    find_single_edit_pairs,
    word_occurrences,
)
from tablelearn.runtime import small_table
from tablelearn.session import session_setting
from tests.llm.support import (
    ASCII_LOWER,
    documents,
    edit_distance,
    spelling_groups,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plans


def vocabulary(spark, rows):
    return small_table(spark, rows, "word string, n bigint")


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.text("ab\0😀", max_size=4), min_size=1), min_size=1, max_size=3
    ),
    st.sampled_from([3, 999]),
)
def test_scan_finds_exactly_the_single_edit_pairs_within_each_list(lists, batch_size):
    entries = [
        (list_id, string)
        for list_id, strings in enumerate(lists)
        for string in sorted(strings)
    ]
    offsets = np.cumsum([0, *map(len, lists)])[:-1]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sorted_lists, "MAX_ROWS_AT_ONCE", batch_size)
        batches = SortedLists(
            pa.array([string for _, string in entries]), offsets
        ).one_edit_from(np.arange(len(entries)))
        actual = sorted(
            pair
            for query_indices, match_indices, _ in batches
            for pair in zip(query_indices, match_indices)
        )
    assert actual == [
        (query_index, candidate_index)
        for query_index, (query_list, query) in enumerate(entries)
        for candidate_index, (candidate_list, candidate) in enumerate(entries)
        if query_list == candidate_list
        and len(candidate) >= len(query)
        and edit_distance(query, candidate) == 1
    ]


@pytest.mark.parametrize("list_words", [4, 10_000])
def test_each_pair_is_found_once_regardless_of_oversized_list_splitting(
    spark, many_partitions, list_words
):
    rng = random.Random(1)
    stems = ["".join(rng.choices("aé😀", k=rng.randint(0, 6))) for _ in range(260)]
    words = sorted({*stems[:160], *(f"samebeginning{stem}" for stem in stems[160:])})
    expected = [
        (left, 1, right, 1)
        for left in words
        for right in words
        if edit_distance(left, right) == 1
    ]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ), executed_plans(spark) as plans:
        assert_same_rows(
            find_single_edit_pairs(
                vocabulary(spark, [(word, 1) for word in words]), list_words
            ),
            expected,
        )
    assert not any(
        join in plan for plan in plans for join in ("CartesianProduct", "NestedLoop")
    )


def test_group_spellings_handles_ties_chains_duplicates_and_long_words(spark):
    chain = {"c" * length: 5 ** (length - 6) for length in range(6, 16)}
    counts = chain | {
        "tiedxa": 2,
        "tiedéa": 10,
        "tiedza": 10,
        "nearly": 3,
        "nearlx": 14,
        "": 1,
        "i": 5,
    }
    counts |= {"long" * 2_000: 50, "long" * 1_000 + "ong" + "long" * 999: 1}
    rows = [
        *(counts | {"tiedza": 5}).items(),
        ("tiedza", 5),
        (None, 3),
        ("nearlz", None),
        ("nearlw", 0),
    ]
    groups_df = group_spellings(with_conflicting_columns(vocabulary(spark, rows)))
    assert_same_rows(groups_df, expected := spelling_groups(counts))
    assert {
        ("cccccc", "ccccccc", "c" * 15, 1, 1, 5),
        ("tiedxa", "tiedza", "tiedza", 2, 2, 10),
    } < set(expected)
    with pytest.raises(ValueError, match="circle"):
        group_spellings(groups_df, ratio=1)


def test_count_words_handles_null_empty_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [(None, "ÉCOLE École,école×"), (1, None), (2, ""), (3, "Twice"), (3, "Twice")],
    )
    counts_df = count_words(
        word_occurrences(docs, keep=("a.b",)), min_length=5, min_count=1
    )
    assert dict(counts_df.collect()) == {"École": 2, "école×": 1, "twice": 2}
