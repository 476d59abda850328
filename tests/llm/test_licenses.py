import random
import re

import pytest

from tablelearn.llm.edit_distance import approximate_matches
from tablelearn.llm.jobs import license_report
from tablelearn.llm.license_templates import NOTICES, Template
from tablelearn.llm.licenses import scan_licenses
from tests.llm.support import ASCII_LOWER, documents, edit_distance, random_prose
from tests.support import assert_same_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def spans_by_id(spark, rows, templates):
    scanned = scan_licenses(documents(spark, rows), templates).collect()
    return {
        row.doc_id: [
            (span.start, span.end, span.label, span.similarity) for span in row.spans
        ]
        for row in scanned
    }


def test_diagonals_are_merged_across_insertions_and_deletions_then_verified(spark):
    words = [f"w{i}" for i in range(50)]
    texts = {
        1: ["before"] * 7
        + words[:15]
        + ["extra"] * 3
        + words[15:30]
        + words[32:40]
        + ["changed"]
        + words[41:],
        2: words[:39],
        3: [
            word
            for start in range(0, 50, 10)
            for word in words[start + 5 : start + 10] + words[start : start + 5]
        ],
        4: words + words,
        5: words[:25] + ["apart"] * 100 + words[25:],
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    actual = spans_by_id(spark, rows, [Template("own", " ".join(words), 0.8)])
    assert actual == {
        1: [(7, 58, "own", 0.88)],
        2: [],
        3: [],
        4: [(0, 50, "own", 1), (50, 100, "own", 1)],
        5: [],
    }


def test_detects_reworded_notices_in_block_comments(spark):
    reworded = [
        re.sub(r"\bth(is|e)\b", "our", notice.text, count=2).replace("\n", "\n * ")
        for notice in NOTICES
    ]
    actual = spans_by_id(
        spark,
        [(i, f"{random_prose(i, 50)} /* {text} */") for i, text in enumerate(reworded)],
        NOTICES,
    )
    assert [[span[2] for span in actual[doc_id]] for doc_id in sorted(actual)] == [
        [notice.label] for notice in NOTICES
    ]
    assert all(0.8 <= span[3] < 1 for spans in actual.values() for span in spans)


def test_matching_words_between_nearby_edits_are_not_counted_as_edits(spark):
    words = [f"w{i}" for i in range(87)]
    edited = [
        "changed" if i in range(30, 54, 3) else word for i, word in enumerate(words)
    ]
    actual = spans_by_id(
        spark, [(1, " ".join(edited))], [Template("own", " ".join(words), 0.9)]
    )
    assert actual == {1: [(0, 87, "own", 1 - 8 / 87)]}


def test_spans_match_exhaustive_search(spark, no_broadcast, many_partitions):
    rng, max_edits = random.Random(1), 8
    patterns = [rng.choices("abcdefghijkl", k=40) for _ in range(2)]

    def make_noisy_notice():
        words = list(rng.choice(patterns))
        for _ in range(rng.randint(0, 16)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcxyz", k=rng.randint(0, 1)
            )
        return rng.choices("abcxyz", k=rng.choice([0, 3, 30])) + words

    def reference_spans(words):
        return sorted(
            (start, end, template_id, str(template_id), 1 - distance / 40)
            for template_id, pattern in enumerate(patterns)
            for start, end, distance in approximate_matches(pattern, words, max_edits)
        )

    texts = {
        i: [word for _ in range(rng.randint(1, 3)) for word in make_noisy_notice()]
        for i in [None, *range(200)]
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    templates = [
        Template(str(i), " ".join(pattern), 0.8) for i, pattern in enumerate(patterns)
    ]
    scanned = scan_licenses(documents(spark, rows + rows[:5]), templates).collect()
    assert (
        len(scanned) == len(rows) + 5
        and 10 < sum(not row.spans for row in scanned) < 150
    )
    for row in scanned:
        words = texts[row.doc_id]
        expected_ids = {
            i
            for i, pattern in enumerate(patterns)
            if edit_distance(pattern, words, True) <= max_edits
        }
        assert (
            row.spans == reference_spans(words)
            and {span.template for span in row.spans} == expected_ids
        )


def test_handles_overlapping_matches_and_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, "la la la la"),
        (1, "la la la la"),
        (1, "la la"),
        (None, "La-la-LA"),
        (None, None),
        (2, ""),
    ]
    scanned_df = scan_licenses(documents(spark, rows), [Template("song", "la la la")])
    expected = [
        (1, 4, [0, 1]),
        (1, 4, [0, 1]),
        (1, 2, []),
        (None, 3, [0]),
        (None, 0, []),
        (2, 0, []),
    ]
    assert_same_rows(scanned_df.select("doc_id", "n_words", "spans.start"), expected)


@pytest.mark.parametrize(
    "template", [Template("mit", "MIT License"), Template("own", "a b c d e", 0.8)]
)
def test_rejects_template_that_could_match_without_a_shared_ngram(spark, template):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [template])
