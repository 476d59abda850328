import random
from collections import defaultdict

import duckdb
import pytest

from tablelearn.llm.jobs import repeated_line_report
from tablelearn.llm.line_dedup import (
    LineDedupRule,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tablelearn.session import session_setting
from tests.llm.support import assert_conflicting_columns_preserved, documents
from tests.support import assert_same_rows

FOOTER = "a footer that is long enough"


@pytest.mark.parametrize(
    "rule",
    [LineDedupRule(0, 3, True), LineDedupRule(0, 2, False), LineDedupRule(0, 40, True)],
)
def test_lines_are_counted_globally_across_batches_and_partitions(
    spark, rule, many_partitions, no_broadcast
):
    rng = random.Random(1)
    line_docs = defaultdict(set)
    doc_lines = {
        doc: [str(int(rng.paretovariate(0.5))) for _ in range(rng.randint(1, 9))]
        for doc in range(90)
    }
    for doc, lines in doc_lines.items():
        for line in lines:
            line_docs[line].add(doc)
    select_id = max if rule.keep_in_largest_id else min
    expected = [
        (
            doc,
            "\n".join(
                line
                for line in lines
                if len(line_docs[line]) < rule.min_documents
                or select_id(line_docs[line]) == doc
            ),
        )
        for doc, lines in doc_lines.items()
    ]
    docs = documents(
        spark, [(doc, "\n".join(lines)) for doc, lines in doc_lines.items()]
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        assert_same_rows(
            drop_repeated_lines(docs, rule).select("doc_id", "text"), expected
        )


def test_bitmaps_are_run_length_encoded(spark):
    docs = documents(
        spark,
        [
            (1, "\n".join(["own"] * 50_000 + [FOOTER] * 50_000 + ["own"])),
            (2, FOOTER),
            (3, FOOTER),
        ],
    )
    bitmaps = build_keep_bitmaps(docs).select("document.id", "bitmap.*")
    assert_same_rows(bitmaps, [(1, [50_000, 100_000], 50_000), (2, [0, 1], 1)])


def test_preserves_null_and_duplicate_rows_and_extra_columns(spark):
    rare = "this is in two documents only"
    rows = [
        (1, rare),
        (1, rare),
        (2, rare),
        (None, f"x\n{FOOTER}"),
        (3, FOOTER),
        (3, "y"),
        (4, FOOTER),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs, dropped="lost")
    assert deduped_df.columns == [*docs.columns, "lost"]
    expected_changes = {rows[3]: (None, "x", 1), rows[4]: (3, "", 1)}
    assert_same_rows(
        deduped_df.select("doc_id", "text", "lost"),
        [expected_changes.get(row, (*row, 0)) for row in rows],
    )
    assert_conflicting_columns_preserved(deduped_df.collect())
