import hashlib
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tablelearn.llm.fingerprints import (
    LANES,
    combine,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    replace_span,
    to_hex,
)
from tablelearn.runtime import small_table
from tests.llm.support import documents
from tests.support import physical_plan


def random_text(rng):
    return "".join(rng.choices("aé😀\n\n", k=rng.randint(0, 9)))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "x" * 10**6,
        "x" * 10**6 + "y",
        "a\n" * 2**16,
        *(random_text(rng) for _ in range(500)),
    ]
    fingerprints_df = documents(spark, [(None, text) for text in texts]).select(
        to_hex(fingerprint("text"))
    )
    fingerprints = [row[0] for row in fingerprints_df.collect()]
    multisets = [tuple(sorted((text or "").split())) for text in texts]
    assert (
        len(set(zip(fingerprints, multisets)))
        == len(set(fingerprints))
        == len(set(multisets))
        < len(set(texts))
    )
    assert fingerprints[0] == "0" * 8 * LANES and "Python" not in physical_plan(
        fingerprints_df
    )


def test_incremental_updates_match_recomputed_fingerprint(spark):
    rng = random.Random(2)
    edits = [
        (random_text(rng), *sorted(rng.choices(range(11), k=2)), random_text(rng))
        for _ in range(300)
    ]
    rows = [
        (text, start, end, new, text[:start] + new + text[end:])
        for text, start, end, new in edits
    ]
    df = small_table(
        spark,
        [*rows, (None, 0, 0, None, "")],
        "old string, a int, b int, new string, edited string",
    )
    original = fingerprint("old")
    combined = fingerprint(F.concat_ws("\n", "new", "old"))
    invariants_df = df.select(
        insert_paragraphs(original, "new") == combined,
        combine(original, fingerprint("new")) == combined,
        delete_paragraphs(combined, "new") == original,
        replace_span(original, "old", F.col("a"), F.col("b"), "new")
        == fingerprint("edited"),
    )
    assert set(invariants_df.collect()) == {(True,) * 4}


def test_fingerprint_equals_sum_of_reference_paragraph_hashes(spark):
    def hash_paragraph(paragraph, lane):
        digest = hashlib.sha256(paragraph.encode()).digest()
        salt = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        return int.from_bytes(xxhash.xxh64_digest(digest, salt)[:1], signed=True) | 1

    rng = random.Random(3)
    texts = [random_text(rng) for _ in range(100)]
    fingerprints = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", fingerprint("text"))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert fingerprints[doc_id] == [
            sum(hash_paragraph(p, lane) for p in text.split()) for lane in range(LANES)
        ]


def test_out_of_bounds_positions_are_clamped(spark):
    spans = [
        (-4, 1, "xb\ncd"),
        (4, 2**40, "ab\ncx"),
        (None, None, "ab\ncdx"),
        (1, None, "ax"),
        (4, 1, "ab\ncxd"),
    ]
    df = small_table(spark, spans, "a bigint, b bigint, edited string")
    old_text = F.lit("ab\ncd")
    updated = replace_span(
        fingerprint(old_text), old_text, F.col("a"), F.col("b"), F.lit("x")
    )
    assert df.select(updated == fingerprint("edited")).collect() == [(True,)] * len(
        spans
    )


def test_lanes_wrap_on_overflow(spark):
    assert spark.range(1).select(
        combine(F.lit([2**31 - 1, -5]), F.lit([2, 3]))
    ).first()[0] == [1 - 2**31, -2]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(start):
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_text(0), make_text(offset)) for offset in (0, 10, 50, 100)] + [
        ("", None),
        ("", "a"),
    ]
    df = small_table(spark, pairs, "one string, other string")
    actual = [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("one", 1024), fingerprint("other", 1024))
        ).collect()
    ]
    assert actual == [
        1,
        *[pytest.approx(overlap, abs=0.1) for overlap in (0.9, 0.5, 0)],
        1,
        0,
    ]
