import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tablelearn.llm.decontamination import (
    BLOCK_BYTES,
    LeakRule,
    _SegmentIndex,
    drop_contaminated,
    find_leaks,
)
from tablelearn.llm.jobs import contamination_report
from tablelearn.runtime import small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    random_prose,
)
from tests.support import physical_plan


def items_table(spark, rows):
    return small_table(spark, rows, "item_id bigint, text string")


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return words


def test_shared_prefix_does_not_trigger_verification_of_every_item():
    items = [
        f"which of the following is {random_prose(seed, 20)}" for seed in range(5_000)
    ]
    index = _SegmentIndex(
        pa.table({"item_id": range(5_000), "passage": items, "whole": [True] * 5_000}),
        LeakRule(),
    )
    # Replace one word in every segment of the item except the shared prefix.
    edited = " ".join(
        "other" if pos % 4 == 1 and pos > 4 else word
        for pos, word in enumerate(items[7].split())
    )
    with patch.object(index, "_verified", wraps=index._verified) as verify_spy:
        leaks = index.leaks(
            pa.array(
                [
                    f"{random_prose(9_000, 50)} which of the following is {random_prose(9_001, 50)}",
                    edited,
                ]
            )
        )
    assert leaks == [[], [(7, 0, 25, 25, 5)]] and verify_spy.call_count < 100


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1500])
def test_finds_all_leaks_within_max_edits_and_reports_distance(spark, block_bytes):
    rng = random.Random(1)
    items = {
        size: random_prose(size, size).split()
        for size in (5, 8, 9, 13, 21, 40, 70, 100)
    }
    docs = {
        doc_id: [
            *random_prose(-doc_id, rng.choice([0, 9])).split(),
            *apply_random_edits(item, rng.randint(0, len(item) // 2), rng),
            *random_prose(1000 + doc_id, rng.choice([0, 9])).split(),
        ]
        for doc_id, item in enumerate(list(items.values()) * 12, 200)
    }
    distances = {
        (doc, size): edit_distance(item, docs[doc], True)
        for doc in docs
        for size, item in items.items()
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= (pair[1] - 5) // 4
    }
    leaks_df = find_leaks(
        documents(
            spark,
            [(doc_id, ", ".join(words).upper()) for doc_id, words in docs.items()],
        ),
        items_table(spark, [(size, " ".join(words)) for size, words in items.items()]),
        block_bytes=block_bytes,
    )
    assert 20 < len(expected) < len(docs)
    assert {
        (row.doc_id, leak.item_id): leak.distance
        for row in leaks_df.collect()
        for leak in row.leaks
    } == expected


def test_finds_single_long_item_line_at_end_of_long_document(spark):
    question = random_prose(1, 20)
    answer = random_prose(2, 12)
    docs = documents(
        spark, [(1, f"{random_prose(3, 100_000)} {question}"), (2, answer)]
    )
    items = items_table(spark, [(7, f"{question}\n{answer}")])
    assert [row.leaks for row in find_leaks(docs, items).collect()] == [
        [(7, 100_000, 100_020, 20, 0)],
        [],
    ]
    assert drop_contaminated(docs, items, LeakRule(min_line_words=None)).count() == 2


def test_null_empty_and_duplicate_rows_are_checked_independently_in_one_pass(spark):
    item = random_prose(1, 20)
    other_item = random_prose(2, 20)
    items = items_table(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    docs = documents(
        spark,
        [
            (1, item),
            (1, item),
            (1, "too short"),
            (None, other_item),
            (None, None),
            (2, ""),
        ],
    )
    leaked_item_ids = [
        [leak.item_id for leak in row.leaks]
        for row in find_leaks(docs, items).collect()
    ]
    assert leaked_item_ids == [[1], [1], [], [None], [], []]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and [
        row.text for row in clean_df.collect()
    ] == ["too short", None, ""]
    assert_conflicting_columns_preserved(clean_df.collect())
    assert physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(clean_df)
    assert drop_contaminated(docs, items.limit(0)).count() == 6
